"""Scalar column functions.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.constants import LOCAL_ZONE

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Wall-clock text the meter sends: yyyy-MM-ddTHH:mm:ss, two-digit fields.
_LOCAL_TEXT = r"^\d{4}-\d{2}-\d{2}T[0-2]\d:[0-5]\d:[0-5]\d$"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_half_even(x: Column | str, digits: int | Column | str) -> Column:
    """Round the way pandas does: scale by 10**digits, round half to even, unscale.

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal value,
    which differs from scaling a double on a few values per ten thousand.
    """
    if isinstance(digits, int):
        scale = F.lit(10.0**digits)
    else:
        scale = F.pow(F.lit(10.0), _c(digits).cast("double"))
    return F.rint(_c(x) * scale) / scale


def topic_device(topic: Column | str) -> Column:
    """First '/'-separated level of a topic: the device name."""
    return F.substring_index(_c(topic), "/", 1)


def topic_matches(topic: Column | str, topic_filter: str) -> Column:
    """MQTT topic-filter match: '+' is exactly one level, '#' all remaining levels."""
    levels = topic_filter.split("/")
    parts = []
    for i, level in enumerate(levels):
        if level == "#" and i == len(levels) - 1:
            # 'a/#' also matches the parent level 'a'.
            parts.append("(/.*)?" if parts else ".*")
            break
        piece = "[^/]*" if level == "+" else re.escape(level)
        parts.append(("/" if i else "") + piece)
    return _c(topic).rlike("^" + "".join(parts) + r"\z")


def is_plug_status_topic(topic: Column | str) -> Column:
    """Topic of a plug status message: DEVICE/status/switch:0, exactly three levels."""
    t = _c(topic)
    return t.endswith("/status/switch:0") & (F.size(F.split(t, "/", -1)) == 3)


def epoch_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds to an instant."""
    return F.timestamp_seconds(_c(seconds))


def local_to_utc(text: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ss' wall-clock text of `zone` into an instant.

    A time repeated when clocks go back takes the earlier instant; a time
    skipped when clocks go forward is read with the offset before the change.
    Text that does not match, or names no real date, gives null.
    """
    t = _c(text)
    parsed = F.try_make_timestamp(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.substring(t, 12, 2).cast("int"),
        F.substring(t, 15, 2).cast("int"),
        F.substring(t, 18, 2).cast("decimal(8,6)"),
        F.lit(zone),
    )
    return F.when(t.rlike(_LOCAL_TEXT), parsed)


def utc_to_local(time: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time of `zone` for an instant, as TIMESTAMP_NTZ.

    Independent of the session time zone: the shifted epoch value is added
    to the NTZ epoch instead of being cast.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(_c(time), zone))
    return F.timestamp_add("MICROSECOND", shifted, F.expr(_NTZ_EPOCH))


def local_date(time: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date of an instant in `zone` (days of 23, 24 or 25 hours)."""
    return F.to_date(utc_to_local(time, zone))


def format_utc(time: Column | str) -> Column:
    """Render an instant as 'yyyy-MM-ddTHH:mm:ssZ' in UTC; fractions are dropped."""
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(_c(time)), F.expr(_NTZ_EPOCH))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def _truncate(time: Column, micros: int) -> Column:
    m = F.unix_micros(time)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def minute_start(time: Column | str) -> Column:
    """Start of the one-minute bucket [m, m + 60 s) holding an instant."""
    return _truncate(_c(time), _MICROS_PER_MINUTE)


def second_start(time: Column | str) -> Column:
    """An instant truncated to whole seconds."""
    return _truncate(_c(time), _MICROS_PER_SECOND)


def wh_to_kwh(wh: Column | str, digits: int = 3) -> Column:
    """Watt-hours to kilowatt-hours, rounded half to even."""
    return round_half_even(_c(wh) / 1000, digits)


def minute_energy_to_watts(mwh: Column | str) -> Column:
    """Per-minute energy in mWh to the mean power of each minute in W, 1 decimal."""
    return F.transform(_c(mwh), lambda x: round_half_even(x * 60 / 1000, 1))


def extract_power(payload: Column | str) -> Column:
    """Whole watts from the text after the first '"Power_cur":', read without JSON.

    The number runs up to the next ',' or '}' and is truncated toward zero;
    a missing key or text that is not a number gives null.
    """
    raw = F.regexp_extract(_c(payload), r'"Power_cur":([^,}]*)', 1)
    value = F.when(_c(payload).contains('"Power_cur":'), raw.try_cast("double"))
    return value.try_cast("int")


def fill_from(measured: Column | str, estimate: Column | str, digits: int = 1) -> Column:
    """The measurement where present, else the estimate, rounded half to even."""
    return round_half_even(F.coalesce(_c(measured), _c(estimate)), digits)


def clip_lower(x: Column | str, bound: float = 0.0) -> Column:
    """Raise values below `bound` to it; null stays null (unlike ``greatest``)."""
    c = _c(x)
    return F.when(c < bound, F.lit(bound)).otherwise(c)


def row_min(a: Column | str, b: Column | str) -> Column:
    """Smaller of two values, skipping a null one."""
    return F.least(_c(a), _c(b))


def watt_minutes_to_kwh(watts: Column | str) -> Column:
    """Energy of one minute at this power, in kWh."""
    return _c(watts) / 60 / 1000
