"""Gap repair: irregular readings to a complete one-minute power series.

Missing minutes are estimated from the cumulative energy counters. A gap
takes the mean counter-derived power of the next minute that has one, not a
linear fill across the gap; counters themselves are never filled, which is
how a backfill recognises the minutes it synthesised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.constants import PV_SMOOTHING_ROWS, SMOOTHED_DIGITS, WATT_DIGITS
from meterflow.functions.scalars import fill_from, round_half_even
from meterflow.operators.timeseries import (
    counter_power,
    fill_backward,
    resample_minutes,
    rolling_mean,
    with_chunk,
    with_minutes_before,
    with_previous,
)


def meter_counter_power(meter: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Add ``derived``: net grid watts from the import and export counters since the previous row."""
    rows = with_previous(with_chunk(meter), keys, ["kwh_total_in", "kwh_total_out"])
    return rows.withColumn("derived", counter_power("kwh_total_in", "kwh_total_out"))


def pv_counter_power(pv: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Add ``derived``: PV watts from the energy counter since the previous row."""
    rows = with_previous(with_chunk(pv), keys, ["kwh_total"])
    return rows.withColumn("derived", counter_power("kwh_total"))


def pv_rate_smoothing(pv: DataFrame, keys: Sequence[str] = ("site_id",), rows: int = PV_SMOOTHING_ROWS) -> DataFrame:
    """Add ``smoothed``: trailing mean of ``derived`` over `rows` readings, 3 decimals.

    A counter with 0.001 kWh resolution makes one-minute power jump in 60 W
    steps; the mean over nine readings hides them.
    """
    derived = pv_counter_power(pv, keys)
    smoothed = rolling_mean(derived, keys, {"smoothed": "derived"}, rows)
    return smoothed.withColumn("smoothed", round_half_even("smoothed", SMOOTHED_DIGITS))


def resample_meter(meter: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Minute buckets of the meter: mean watt, mean derived watt, last counters."""
    return resample_minutes(meter_counter_power(meter, keys), keys, ["watt", "derived"], ["kwh_total_in", "kwh_total_out"])


def resample_pv(pv: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Minute buckets of PV: mean watt_last, mean smoothed estimate, last counter."""
    return resample_minutes(pv_rate_smoothing(pv, keys), keys, ["watt_last", "smoothed"], ["kwh_total"])


def _repair(buckets: DataFrame, keys: Sequence[str], power: str, estimate_of: str, counters: Sequence[str]) -> DataFrame:
    """Complete a bucket series: measured power where present, else the backward-filled estimate.

    Each bucket expands into the empty minutes before it, which take its
    estimate, and itself; counters exist only on the bucket's own minute.
    """
    keys = list(keys)
    est = fill_backward(buckets, keys, estimate_of, "_estimate")
    grid = with_minutes_before(est)
    own = F.col("_own")
    return grid.select(
        *keys,
        "time",
        F.when(own, fill_from(power, "_estimate", WATT_DIGITS))
        .otherwise(round_half_even("_estimate", WATT_DIGITS))
        .alias(power),
        *[F.when(own, F.col(c)).alias(c) for c in counters],
    )


def fill_meter_gaps(meter: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Complete one-minute meter series: (keys, time, watt, kwh_total_in, kwh_total_out).

    Input is the merged meter series. Measured minutes keep their mean
    watt; empty or watt-less minutes take the counter estimate. Counters
    stay null where there was no reading.
    """
    return _repair(resample_meter(meter, keys), keys, "watt", "derived", ["kwh_total_in", "kwh_total_out"])


def fill_pv_gaps(pv: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Complete one-minute PV series: (keys, time, watt_last, kwh_total).

    The estimate is smoothed over readings before resampling, so it may
    include rates from before a gap.
    """
    return _repair(resample_pv(pv, keys), keys, "watt_last", "smoothed", ["kwh_total"])


def densified_meter(meter: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Meter minute buckets with the empty minutes between them listed as nulls."""
    keys = list(keys)
    grid = with_minutes_before(resample_meter(meter, keys))
    values = ["watt", "derived", "kwh_total_in", "kwh_total_out"]
    return grid.select(*keys, "time", *[F.when(F.col("_own"), F.col(v)).alias(v) for v in values])


def backward_estimate(meter: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Each meter minute's estimate: its derived mean, else the next later minute's.

    Empty minutes have no derived value, so they take the estimate of the
    bucket after them; the fill runs over the buckets before they expand.
    """
    keys = list(keys)
    est = fill_backward(resample_meter(meter, keys), keys, "derived", "estimate")
    return with_minutes_before(est).select(*keys, "time", "estimate")


def meter_gap_estimates(meter: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Repaired meter minutes without a real counter reading: what a backfill writes."""
    keys = list(keys)
    return fill_meter_gaps(meter, keys).filter(F.col("kwh_total_in").isNull()).select(*keys, "time", "watt")


def pv_gap_estimates(pv: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Repaired PV minutes without a real counter reading."""
    keys = list(keys)
    return fill_pv_gaps(pv, keys).filter(F.col("kwh_total").isNull()).select(*keys, "time", "watt_last")
