"""Energy accounting: daily counter deltas, self-consumption and the daily report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.constants import KWH_DIGITS, LOCAL_ZONE, REPORT_LOOKBACK_SECONDS, SAVED_DIGITS
from meterflow.functions.scalars import clip_lower, round_half_even, row_min, watt_minutes_to_kwh
from meterflow.operators.filters import filter_time
from meterflow.operators.joins import align_days, align_minutes
from meterflow.operators.timeseries import daily_first, daily_sum, drop_last_day, next_day_delta, rolling_mean, total_positive, with_chunk
from meterflow.plans.repair import fill_meter_gaps, fill_pv_gaps


def daily_first_counters(meter: DataFrame, keys: Sequence[str] = ("site_id",), zone: str = LOCAL_ZONE) -> DataFrame:
    """First non-null import and export reading per local day: (keys, day, first_in, first_out)."""
    d = daily_first(meter, keys, ["kwh_total_in", "kwh_total_out"], zone)
    return d.withColumnsRenamed({"first_kwh_total_in": "first_in", "first_kwh_total_out": "first_out"})


def meter_daily_delta(meter: DataFrame, keys: Sequence[str] = ("site_id",), zone: str = LOCAL_ZONE) -> DataFrame:
    """Daily import and export: next local day's first counter minus this day's, unrounded."""
    return next_day_delta(daily_first_counters(meter, keys, zone), keys, {"kwh_in": "first_in", "kwh_out": "first_out"})


def daily_import_export(meter: DataFrame, keys: Sequence[str] = ("site_id",), zone: str = LOCAL_ZONE) -> DataFrame:
    """kWh imported and exported per series and local day, 3 decimals, the last day left out."""
    return import_export_of_firsts(daily_first_counters(meter, keys, zone), keys)


def import_export_of_firsts(firsts: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Daily import and export from the first readings (``first_in``, ``first_out``) of every day, empty ones included."""
    keys = list(keys)
    d = next_day_delta(firsts, keys, {"kwh_in": "first_in", "kwh_out": "first_out"})
    d = d.select(*keys, "day", round_half_even("kwh_in", KWH_DIGITS).alias("kwh_in"), round_half_even("kwh_out", KWH_DIGITS).alias("kwh_out"))
    return drop_last_day(d, keys)


def pv_daily_delta(pv: DataFrame, keys: Sequence[str] = ("site_id",), zone: str = LOCAL_ZONE) -> DataFrame:
    """Daily PV production from the plug's energy counter, unrounded."""
    return next_day_delta(daily_first(pv, keys, ["kwh_total"], zone), keys, {"kwh_pv": "first_kwh_total"})


def daily_energy(meter: DataFrame, pv: DataFrame, keys: Sequence[str] = ("site_id",), zone: str = LOCAL_ZONE) -> DataFrame:
    """Daily grid import, export and PV production from raw counters, 3 decimals.

    One row per series and day in either day set; the missing side is null.
    """
    keys = list(keys)
    joined = align_days(meter_daily_delta(meter, keys, zone), pv_daily_delta(pv, keys, zone), keys)
    return joined.select(*keys, "day", *[round_half_even(c, KWH_DIGITS).alias(c) for c in ("kwh_in", "kwh_out", "kwh_pv")])


def self_consumption(meter_grid: DataFrame, pv_grid: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Per minute: household load and the part of it the PV covered, in W and kWh.

    load = max(meter + pv, 0), null if either is null; saving = the smaller
    of load and pv, skipping a null one, so PV without a meter value counts
    wholly as saved.
    """
    keys = list(keys)
    aligned = align_minutes(meter_grid, pv_grid, keys)
    load = clip_lower(F.col("meter") + F.col("pv"))
    return (
        aligned.withColumn("load", load)
        .withColumn("saving", row_min("load", "pv"))
        .withColumn("kwh_saved", watt_minutes_to_kwh("saving"))
    )


def repaired_minutes(meter: DataFrame, pv: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Self-consumption over the repaired meter and PV minute series."""
    return self_consumption(fill_meter_gaps(meter, keys), fill_pv_gaps(pv, keys), keys)


def total_import(minutes: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """kWh drawn from the grid per series over all its minutes; unrounded."""
    return total_positive(minutes, keys, "meter", "kwh_import")


def daily_saved_energy(minutes: DataFrame, keys: Sequence[str] = ("site_id",), zone: str = LOCAL_ZONE) -> DataFrame:
    """PV energy used on site per local day, 1 decimal; a day without minutes gives 0."""
    return daily_sum(minutes, keys, "kwh_saved", "kwh_saved", SAVED_DIGITS, zone)


def smooth_power(minutes: DataFrame, keys: Sequence[str] = ("site_id",), rows: int = 9) -> DataFrame:
    """Trailing means over `rows` minutes of meter + pv and of pv, before clipping.

    The minute series of one site is complete, so this window is
    partitioned by site and day like every other and carries the previous
    rows across midnight.
    """
    keys = list(keys)
    m = with_chunk(minutes.withColumn("_sum", F.col("meter") + F.col("pv")))
    return rolling_mean(m, keys, {"smooth_sum": "_sum", "smooth_pv": "pv"}, rows).select(*keys, "time", "smooth_sum", "smooth_pv")


def daily_table(meter: DataFrame, pv: DataFrame, keys: Sequence[str] = ("site_id",), zone: str = LOCAL_ZONE) -> DataFrame:
    """Daily energy and daily savings aligned on the union of their days."""
    keys = list(keys)
    energy = daily_energy(meter, pv, keys, zone)
    saved = daily_saved_energy(repaired_minutes(meter, pv, keys), keys, zone)
    return align_days(energy, saved, keys).select(*keys, "day", "kwh_in", "kwh_out", "kwh_pv", "kwh_saved")


def report_window(df: DataFrame, after, now, lookback_seconds: int = REPORT_LOOKBACK_SECONDS) -> DataFrame:
    """Readings inside the report window: time > after and time > now - look-back."""
    return filter_time(df, after=after, now=now, lookback_seconds=lookback_seconds)
