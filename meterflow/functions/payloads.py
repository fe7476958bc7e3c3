"""Parsing of device payloads.

Payloads are parsed one level at a time with every field read as text. That
keeps three cases apart that a single typed parse would merge: text that is
not a JSON object, an object without a field, and a field that is not a
number. Numbers may arrive quoted; ``try_cast`` accepts both forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.schemas import METER_VALUES, PAYLOAD_METER, PAYLOAD_PLUG, PAYLOAD_TOP, PLUG_ENERGY, PLUG_TEMPERATURE

_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse `text` with `schema`; the ``_corrupt`` field holds the text when it is not a JSON object.

    This is the expensive step; `valid_object` is the cheap check on its result.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.from_json(text, schema + ", _corrupt string", _PERMISSIVE)


def valid_object(parsed: Column) -> Column:
    """The parsed object, or null if the text was null or not a JSON object."""
    return F.when(parsed.isNotNull() & parsed.getField("_corrupt").isNull(), parsed)


def _object(text: Column, schema: str) -> Column:
    return valid_object(parse_object(text, schema))


def meter_values(mt681_text: Column) -> Column:
    """The MT681 object of a meter payload."""
    return _object(mt681_text, METER_VALUES)


def parse_numbers(text: Column) -> Column:
    """Elements of a JSON array as doubles (null where not a number); null if not an array."""
    return F.transform(F.from_json(text, "array<string>"), lambda x: x.try_cast("double"))


def all_numbers(values: Column) -> Column:
    """`values` if every element is a number, else null."""
    return F.when(F.forall(values, lambda v: v.isNotNull()), values)


def as_number(text: Column) -> Column:
    """A JSON number, quoted or not, as double; null otherwise."""
    return text.try_cast("double")


def as_integer(text: Column) -> Column:
    """A whole JSON number, quoted or not, as bigint; null otherwise. ``12.0`` is whole."""
    exact = text.try_cast("decimal(38,9)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def single_object(payload: Column | str) -> Column:
    """Whether nothing but one JSON value is in the text; parsers stop at its end and ignore what follows."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1, F.lit(False))


def quoted_meter_value(payload: Column | str) -> Column:
    """Whether a meter payload has a reading in quotes; meters send plain numbers."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(payload.rlike(r'"(Power_cur|Total_in|Total_out)"\s*:\s*"'), F.lit(False))
