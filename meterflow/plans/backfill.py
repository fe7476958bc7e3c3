"""Backfill: write estimates for the last day's gaps back into the stores.

Only minutes without a real counter reading are written, with their
estimated power and null counters, stamped after every stored row. Later
runs find the same estimates and write only what changed, so repeating a
backfill appends nothing; a real reading written later still replaces an
estimate.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.constants import BACKFILL_LOOKBACK_SECONDS
from meterflow.operators.filters import as_utc, filter_time, scalar_instant
from meterflow.plans.ingest import METER_STORE, as_meter_store, as_plug_store
from meterflow.plans.repair import meter_gap_estimates, pv_gap_estimates
from meterflow.session import materialize
from meterflow.sources.store import append_rows, pv_rooms


def day_before(now) -> dt.datetime | None:
    """Where the last day before `now` begins."""
    return now and as_utc(now) - dt.timedelta(seconds=BACKFILL_LOOKBACK_SECONDS)


def last_day(rows: DataFrame, now) -> DataFrame:
    """Readings of the day before `now`, which a backfill looks at."""
    return filter_time(rows, now=now, lookback_seconds=BACKFILL_LOOKBACK_SECONDS)


def meter_backfill_rows(meter: DataFrame, now, lookback_seconds: int = BACKFILL_LOOKBACK_SECONDS) -> DataFrame:
    """Estimates for the merged meter's gap minutes inside (now - look-back, ...]."""
    return meter_gap_estimates(filter_time(meter, now=now, lookback_seconds=lookback_seconds))


def pv_backfill_rows(pv: DataFrame, sites: DataFrame, now, lookback_seconds: int = BACKFILL_LOOKBACK_SECONDS) -> DataFrame:
    """Estimates for the merged PV series' gap minutes, tagged with the site's PV room."""
    est = pv_gap_estimates(filter_time(pv, now=now, lookback_seconds=lookback_seconds))
    return est.join(pv_rooms(sites), "site_id", "inner").select("site_id", "room", "time", "watt_last")


def write_estimates(spark: SparkSession, estimates: DataFrame, path: str, store_schema, written_at, held: DataFrame | None = None) -> int:
    """Append estimates to a store; write nothing if there are none. Returns the number of rows written.

    Estimates that the merged series `held` has already are not written again.
    """
    if held is not None:
        own = [c for c in estimates.columns if c in held.columns]
        same = held.select(*[F.col(c).alias(f"_{c}") for c in own])
        estimates = estimates.join(same, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in own]), "left_anti")
    new = materialize(estimates)
    n = new.count()
    if n:
        shaped = (as_meter_store if store_schema is METER_STORE else as_plug_store)(new, written_at)
        append_rows(shaped, path, store_schema)
    return n


def stamp_after(*stores: DataFrame, step_seconds: int = 1) -> dt.datetime:
    """A write stamp strictly after every row of some stores (one scalar aggregate each); the epoch if all are empty."""
    latest = [scalar_instant(rows.agg(F.max("written_at"))) for rows in stores]
    return max([x for x in latest if x], default=dt.datetime.fromtimestamp(0, dt.timezone.utc)) + dt.timedelta(seconds=step_seconds)
