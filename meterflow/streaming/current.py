"""Results that stay current while messages arrive, late ones included.

Each result is a small table of partial summaries. A micro-batch adds one
summary for each site, or site and day, that it touched; summaries of one key
merge into one, in any order and however often they repeat. So neither a late
message nor a replay makes anything but its own day change, no reading is read
again, and the result can be asked for at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.constants import LOCAL_ZONE
from meterflow.functions.scalars import clip_lower, local_date
from meterflow.operators.filters import filter_time
from meterflow.operators.timeseries import densify_days
from meterflow.plans.energy import import_export_of_firsts
from meterflow.plans.ingest import Upkeep
from meterflow.sources.store import append_rows, compact, pv_rooms, read_appended

def _summary(*names: str, rank: T.DataType) -> list[T.StructField]:
    """Columns that hold one reading each, with what ranks its write (see `store.STORE_ORDER`)."""
    order = [T.StructField("written_at", rank), T.StructField("received_at", rank), T.StructField("seq", T.LongType())]
    reading = T.StructType([T.StructField("time", T.TimestampType()), *order, T.StructField("value", T.DoubleType())])
    return [T.StructField(name, reading) for name in names]


_KEYS = [T.StructField("site_id", T.LongType()), T.StructField("day", T.DateType())]

#: First readings of a day; all but the time is negated, so that the smallest is the latest write of the earliest time.
FIRSTS = T.StructType([*_KEYS, *_summary("first_in", "first_out", rank=T.LongType())])
#: Latest readings of a site.
STATUS = T.StructType([*_KEYS, *_summary("meter", "pv", rank=T.TimestampType())])


def _first(counter: str) -> Column:
    minus = lambda c: -F.coalesce(c, F.lit(-(1 << 62)))
    ranked = F.struct("time", minus(F.unix_micros("written_at")).alias("written_at"), minus(F.unix_micros("received_at")).alias("received_at"), minus(F.col("seq")).alias("seq"), (-F.col(counter)).alias("value"))
    return F.min(F.when(F.col(counter).isNotNull(), ranked))


def first_readings(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """The first reading of each counter per site and local day, from meter store rows as they were written."""
    days = rows.withColumn("day", local_date("time", zone))
    return days.groupBy("site_id", "day").agg(_first("kwh_total_in").alias("first_in"), _first("kwh_total_out").alias("first_out"))


def _merged_firsts(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("site_id", "day").agg(F.min("first_in").alias("first_in"), F.min("first_out").alias("first_out"))


def keep_days(path: str, after=None) -> Upkeep:
    """Keep the days under `path` current with every new meter reading later than `after`."""

    def keep(meter: DataFrame, plug: DataFrame) -> None:
        append_rows(first_readings(filter_time(meter, after=after)), path, FIRSTS, on="day")

    return keep


def current_days(spark: SparkSession, path: str) -> DataFrame:
    """Daily import and export as of now: all days but each site's last."""
    firsts = _merged_firsts(read_appended(spark, path, FIRSTS))
    firsts = firsts.select("site_id", "day", (-F.col("first_in.value")).alias("first_in"), (-F.col("first_out.value")).alias("first_out"))
    return import_export_of_firsts(densify_days(firsts, ["site_id"]))


def _latest(value: str) -> Column:
    return F.max(F.when(F.col(value).isNotNull(), F.struct("time", "written_at", "received_at", "seq", F.col(value).alias("value"))))


def keep_status(path: str, sites: DataFrame) -> Upkeep:
    """Keep each site's latest grid and PV power under `path` current."""

    def keep(meter: DataFrame, plug: DataFrame) -> None:
        grid = meter.groupBy("site_id").agg(_latest("watt").alias("meter"))
        pv = plug.join(pv_rooms(sites), ["site_id", "room"], "left_semi").groupBy("site_id").agg(_latest("watt_now").alias("pv"))
        # one partition: there is one row a site and batch, whatever the time of its readings
        append_rows(grid.unionByName(pv, allowMissingColumns=True).withColumn("day", F.lit("1970-01-01").cast("date")), path, STATUS, on="day")

    return keep


def _merged_status(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("site_id", "day").agg(F.max("meter").alias("meter"), F.max("pv").alias("pv"))


def current_status(spark: SparkSession, path: str) -> DataFrame:
    """Each site's latest grid power, PV power and the load that follows from them."""
    now = _merged_status(read_appended(spark, path, STATUS)).where("meter is not null or pv is not null")
    return now.select(
        "site_id",
        F.col("meter.time").alias("meter_time"),
        F.col("meter.value").alias("grid_watt"),
        F.col("pv.time").alias("pv_time"),
        F.col("pv.value").alias("pv_watt"),
        clip_lower(F.col("meter.value") + F.col("pv.value")).alias("load_watt"),
    )


def compact_days(spark: SparkSession, path: str) -> DataFrame:
    """Hold one summary per site and day; run between two micro-batches."""
    return compact(spark, path, FIRSTS, _merged_firsts, on="day")


def compact_status(spark: SparkSession, path: str) -> DataFrame:
    """Hold one summary per site; run between two micro-batches."""
    return compact(spark, path, STATUS, _merged_status, on="day")
