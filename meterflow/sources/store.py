"""Point stores: append-only reading logs, merged on read.

A store is a Parquet table of readings with a ``written_at`` stamp. Writers
only append; readers merge all rows of one point (series key and time) field
by field, and the latest write with a non-null value wins. That makes every
write idempotent: repeating rows, or replaying a whole batch, changes nothing.

Stores that the library writes have one partition per UTC date, so a time
window reads its days only. `compact` merges the rows of a date into a new
generation of it. Each field keeps the stamp of its own write, so a row that
arrives later but was written earlier still loses. Old generations are no
longer read, but stay until the owner of the folder removes them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.constants import (
    METER_FIELD_KEYS,
    METER_FIELDS,
    METER_MEASUREMENT,
    PLUG_FIELD_KEYS,
    PLUG_FIELDS,
    PLUG_MEASUREMENT,
    PV_FIELDS,
)
from meterflow.functions.scalars import second_start
from meterflow.operators.filters import instant


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


#: What ranks the writes of one point: write stamp, then landing time and log position.
STORE_ORDER = ("written_at", "received_at", "seq")

_STAMP = T.StructType([T.StructField("written_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()), T.StructField("seq", T.LongType())])


def store_schema(readings: T.StructType, fields: Sequence[str]) -> T.StructType:
    """Columns of a store: the readings, where they come from, and the ``stamps`` of merged fields."""
    stamps = T.StructType([T.StructField(f, _STAMP) for f in fields])
    return T.StructType([*readings.fields, *_STAMP.fields[1:], T.StructField("stamps", stamps)])


def _latest_write(df: DataFrame, field: str, order: Sequence[str]) -> Column:
    """(``_rank``, ``_v``) of the latest write of `field`; null when the field is null in every row."""
    rank = F.struct(*[F.col(c) for c in order])
    if "stamps" in df.columns:
        own = F.col("stamps").getField(field)
        rank = F.when(own.isNotNull(), F.struct(*[own.getField(c).alias(c) for c in order])).otherwise(rank)
    return F.max(F.when(F.col(field).isNotNull(), F.struct(rank.alias("_rank"), F.col(field).alias("_v"))))


def merge_points(df: DataFrame, keys: Sequence[str], fields: Sequence[str], order: Sequence[str] = ("written_at",)) -> DataFrame:
    """One row per point: each field takes its latest non-null write.

    Writes equal in `order` resolve to the larger value, so the result does not
    depend on row order. The aggregation is partial before the shuffle, so
    copies of one point, however many, are collapsed where they are read.
    """
    return df.groupBy(*keys).agg(*[_latest_write(df, f, order)["_v"].alias(f) for f in fields])


def merge_writes(rows: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Store rows merged into one row per point that any later write still merges with exactly."""
    latest = rows.groupBy(*keys).agg(F.max("written_at").alias("written_at"), *[_latest_write(rows, f, STORE_ORDER).alias(f) for f in fields])
    stamps = F.struct(*[F.col(f)["_rank"].alias(f) for f in fields]).alias("stamps")
    lineage = [F.lit(None).cast(f.dataType).alias(f.name) for f in _STAMP.fields[1:]]
    return latest.select(*keys, *[F.col(f)["_v"].alias(f) for f in fields], "written_at", *lineage, stamps)


def merge_meter(readings: DataFrame, order: Sequence[str] = ("written_at",)) -> DataFrame:
    """Merged meter series: one row per (site_id, time)."""
    return merge_points(readings, ["site_id", "time"], METER_FIELDS, order)


def merge_plug(readings: DataFrame, order: Sequence[str] = ("written_at",)) -> DataFrame:
    """Merged plug series: one row per (site_id, room, time); rooms compare exactly."""
    return merge_points(readings, ["site_id", "room", "time"], PLUG_FIELDS, order)


def pv_rooms(sites: DataFrame) -> DataFrame:
    """(site_id, room) of each site's PV plug; sites without PV have none."""
    return sites.filter(F.col("pv_room").isNotNull()).select("site_id", F.col("pv_room").alias("room")).distinct()


def select_pv_room(plug_readings: DataFrame, sites: DataFrame, fields: Sequence[str] = PLUG_FIELDS,
                   order: Sequence[str] = ("written_at",)) -> DataFrame:
    """Merged series of each site's PV plug, without the room column.

    The room test is a semi-join, applied before the merge so that only PV
    rows are shuffled. Spark broadcasts the site dimension when its measured
    size allows and otherwise splits skewed sites adaptively.
    """
    pv = plug_readings.join(pv_rooms(sites), ["site_id", "room"], "left_semi")
    return merge_points(pv, ["site_id", "time"], fields, order)


def merged_pv(plug_readings: DataFrame, sites: DataFrame, order: Sequence[str] = ("written_at",)) -> DataFrame:
    """Merged PV series with the two fields the repair and report use."""
    return select_pv_room(plug_readings, sites, PV_FIELDS, order)


def _field_map(columns: dict[str, str]) -> Column:
    entries = F.array(*[F.struct(F.lit(k).alias("key"), F.col(c).cast("double").alias("value")) for c, k in columns.items()])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def to_points(df: DataFrame, measurement: str, tags: dict[str, str], fields: dict[str, str]) -> DataFrame:
    """Wrap readings as generic points at one-second precision.

    `tags` and `fields` map column names to point keys; null fields are left
    out of the map rather than stored as null.
    """
    tag_map = F.create_map(*[x for c, k in tags.items() for x in (F.lit(k), F.col(c))]) if tags else F.create_map()
    return df.select(
        "site_id",
        F.lit(measurement).alias("measurement"),
        tag_map.cast("map<string,string>").alias("tags"),
        _field_map(fields).alias("fields"),
        second_start("time").alias("time"),
    )


def meter_points(readings: DataFrame) -> DataFrame:
    """Stored meter readings as points of the meter measurement, no tags."""
    return to_points(readings, METER_MEASUREMENT, {}, METER_FIELD_KEYS)


def plug_points(readings: DataFrame) -> DataFrame:
    """Stored plug readings as points of the plug measurement, tagged with the room."""
    return to_points(readings, PLUG_MEASUREMENT, {"room": "room"}, PLUG_FIELD_KEYS)


def _folder(spark: SparkSession, path: str):
    """The file system and the path object of a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _generations(spark: SparkSession, path: str) -> dict[dt.date, int]:
    """The generation of each date that was compacted; other dates are in generation 0."""
    fs, folder = _folder(spark, f"{path}/date=*/generation=*/_CURRENT")
    found = fs.globStatus(folder) or []
    places = [str(f.getPath().getParent()).rsplit("/", 2)[1:] for f in found]
    current: dict[dt.date, int] = {}
    for date, generation in places:
        date, generation = dt.date.fromisoformat(date.partition("=")[2]), int(generation.partition("=")[2])
        current[date] = max(generation, current.get(date, 0))
    return current


def _generation_of(current: dict[dt.date, int]) -> Column:
    """The generation that the ``date`` of a row is in."""
    if not current:
        return F.lit(0)
    return F.coalesce(F.create_map(*[F.lit(x) for pair in current.items() for x in pair])[F.col("date")], F.lit(0))


def _write(rows: DataFrame, path: str) -> None:
    """Add files of even size; each holds as few dates as possible."""
    rows.hint("rebalance", "date", "generation").write.mode("append").partitionBy("date", "generation").parquet(path)


def append_rows(df: DataFrame, path: str, schema: T.StructType, on: str = "time") -> None:
    """Append rows to a store, one partition per UTC date of `on`. A store has one writer at a time."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    out = df.select(*cols, F.lit(False).alias("merged")).withColumn("date", F.to_date(F.col(on)))
    _write(out.withColumn("generation", _generation_of(_generations(df.sparkSession, path))), path)


def _dated(spark: SparkSession, path: str, schema: T.StructType, after=None, before=None) -> DataFrame:
    extra = [T.StructField("merged", T.BooleanType()), T.StructField("date", T.DateType()), T.StructField("generation", T.IntegerType())]
    full = T.StructType([*schema.fields, *extra])
    fs, folder = _folder(spark, path)
    if not fs.exists(folder):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).parquet(path).where(F.col("generation") == _generation_of(_generations(spark, path)))
    if after is not None:
        rows = rows.where(F.col("date") >= F.to_date(instant(after)))
    return rows if before is None else rows.where(F.col("date") <= F.to_date(instant(before)))


def read_appended(spark: SparkSession, path: str, schema: T.StructType, after=None, before=None) -> DataFrame:
    """Rows of a store written by `append_rows`; none if nothing was written yet.

    With `after` or `before` (instants), only dates that can hold such rows are
    read; the rows themselves still need `filter_time`.
    """
    return _dated(spark, path, schema, after, before).select(*schema.names)


def compact(spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], after=None, before=None, on: str = "time") -> DataFrame:
    """Merge the rows of each date that got new ones; return (``date``, ``rows_before``, ``rows_after``) for all dates.

    `merge` must give the same rows again from its own result. The merged rows
    of a date are read back and compared before they take the place of the old.
    """
    rows = _dated(spark, path, schema, after, before)
    counts = rows.groupBy("date").agg(F.count(F.lit(1)).alias("rows_before"), F.count(F.when(~F.col("merged"), 1)).alias("new")).collect()
    open_ = [r["date"] for r in counts if r["new"]]
    after_ = {r["date"]: r["rows_before"] for r in counts}
    if open_:
        current = _generations(spark, path)
        old = merge(rows.where(F.col("date").isin(open_)).select(*schema.names))
        dated = lambda df: df.withColumn("date", F.to_date(F.col(on)))
        tried = {d: _next_generation(spark, path, d, current) for d in open_}
        _write(dated(old).withColumns({"merged": F.lit(True), "generation": _generation_of(tried)}), path)
        full = T.StructType([*schema.fields, T.StructField("date", T.DateType()), T.StructField("generation", T.IntegerType())])
        written = spark.read.schema(full).parquet(path).where(F.col("date").isin(open_) & (F.col("generation") == _generation_of(tried)))
        digest = [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*schema.names).cast("decimal(20,0)")).alias("digest")]
        want, got = ({r["date"]: (r["n"], r["digest"]) for r in dated(df).groupBy("date").agg(*digest).collect()} for df in (old, merge(written.select(*schema.names))))
        if want != got:
            raise RuntimeError(f"merged rows under {path} differ from those they were made of; the old ones stay in use")
        for date, generation in tried.items():
            fs, marker = _folder(spark, f"{path}/date={date}/generation={generation}/_CURRENT")
            fs.createNewFile(marker)
            after_[date] = got[date][0]
    report = [(r["date"], r["rows_before"], after_[r["date"]]) for r in counts]
    return spark.createDataFrame(report, "date date, rows_before long, rows_after long")


def _next_generation(spark: SparkSession, path: str, date: dt.date, current: dict[dt.date, int]) -> int:
    """A generation without files, those of an interrupted run included."""
    generation = current.get(date, 0) + 1
    while True:
        fs, folder = _folder(spark, f"{path}/date={date}/generation={generation}")
        if not fs.exists(folder):
            return generation
        generation += 1
