"""Raw meter registers: scaling by the register dimension and pivoting to meter rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.constants import METER_REGISTER_NAMES
from meterflow.functions.scalars import round_half_even


def scale_registers(raw: DataFrame, registers: DataFrame) -> DataFrame:
    """Name and scale each raw reading: value = raw_value / divisor, rounded to the register's digits.

    The register dimension is a fixed list of meter codes, so it is always
    broadcast. Unknown codes give no row; repeats are kept.
    """
    dim = F.broadcast(registers.select("code", "name", "divisor", "digits"))
    joined = raw.join(dim, "code", "inner")
    value = round_half_even(F.col("raw_value") / F.col("divisor"), F.col("digits"))
    return joined.select("site_id", "time", "code", "name", value.alias("value"))


def pivot_registers(scaled: DataFrame, names: Sequence[str] = METER_REGISTER_NAMES) -> DataFrame:
    """One row per (site_id, time) with one column per wanted register name.

    Repeated codes keep the largest non-null value. Written as conditional
    maxima rather than ``pivot`` so that the aggregation stays partial
    before the shuffle and needs no list of values collected first.
    """
    wanted = scaled.filter(F.col("name").isin(list(names)))
    return wanted.groupBy("site_id", "time").agg(
        *[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names]
    )


def register_meter_rows(raw: DataFrame, registers: DataFrame) -> DataFrame:
    """Meter rows (site_id, time, watt, kwh_total_in, kwh_total_out) from raw registers."""
    return pivot_registers(scale_registers(raw, registers)).select(
        "site_id", "time", "watt", "kwh_total_in", "kwh_total_out"
    )
