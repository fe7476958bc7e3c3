"""Ingest: the message log and raw registers into the meter and plug stores.

Ingested rows are appended to store tables with a write stamp and the
message's (received_at, seq); readers merge on read, so the latest landed
message wins per field, replays and reruns change nothing, and a later
write stamp ranks the whole ingest after rows already stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import schemas
from meterflow.constants import METER_FIELDS, PLUG_FIELDS
from meterflow.operators.decode import classify, decoded_meter, decoded_plug, outcomes, rejects
from meterflow.operators.registers import register_meter_rows
from meterflow.sources.staging import staged
from meterflow.sources.store import STORE_ORDER, append_rows, compact, merge_points, merge_writes, read_appended, store_schema

METER_STORE = store_schema(schemas.METER_READINGS, METER_FIELDS)
PLUG_STORE = store_schema(schemas.PLUG_READINGS, PLUG_FIELDS)

#: Takes the new meter and plug rows of a batch to keep a result current.
Upkeep = Callable[[DataFrame, DataFrame], None]


def as_meter_store(rows: DataFrame, written_at=None) -> DataFrame:
    """Rows in the meter store layout; missing lineage columns are null."""
    return _as_store(rows, METER_STORE, written_at)


def as_plug_store(rows: DataFrame, written_at=None) -> DataFrame:
    """Rows in the plug store layout; missing lineage columns are null."""
    return _as_store(rows, PLUG_STORE, written_at)


def _as_store(rows: DataFrame, schema: T.StructType, written_at) -> DataFrame:
    cols = []
    for f in schema.fields:
        if f.name == "written_at" and written_at is not None:
            # a message that lands later than the stamp replaces what was written in between, estimates included
            stamp = F.lit(written_at).cast(f.dataType)
            cols.append((F.greatest(stamp, "received_at") if "received_at" in rows.columns else stamp).alias(f.name))
        elif f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def merged_meter_store(rows: DataFrame) -> DataFrame:
    """Merge meter store rows, lineage columns breaking ties between equal stamps."""
    return merge_points(rows, ["site_id", "time"], METER_FIELDS, STORE_ORDER)


def merged_plug_store(rows: DataFrame) -> DataFrame:
    """Merge plug store rows, lineage columns breaking ties between equal stamps."""
    return merge_points(rows, ["site_id", "room", "time"], PLUG_FIELDS, STORE_ORDER)


def ingested_points(meter_rows: DataFrame, plug_rows: DataFrame) -> DataFrame:
    """Merged meter and plug points in one table: kind, site_id, room, time and all fields.

    Meter points have a null room; columns of the other kind are null.
    """
    m = merged_meter_store(meter_rows).select(F.lit("meter").alias("kind"), "*", F.lit(None).cast("string").alias("room"))
    p = merged_plug_store(plug_rows).select(F.lit("plug").alias("kind"), "*")
    cols = [f.name for f in schemas.INGESTED_POINTS.fields]
    return m.unionByName(p, allowMissingColumns=True).select(*cols)


def ingest_batch(messages: DataFrame, devices: DataFrame, folder: str, written_at, upkeep: Sequence[Upkeep] = ()) -> None:
    """Decode messages, append them to the stores and the quarantine under `folder`, and tell `upkeep` of the new rows.

    Each payload is parsed once: what the messages turned into is written to a
    staging table, from which the stores, the quarantine and the upkeep read.
    """
    with staged(outcomes(classify(messages, devices)), f"{folder}/staging", "outcome") as part:
        meter, plug = as_meter_store(decoded_meter(part("meter")), written_at), as_plug_store(decoded_plug(part("plug")), written_at)
        append_rows(meter, f"{folder}/meter_readings", METER_STORE)
        append_rows(plug, f"{folder}/plug_readings", PLUG_STORE)
        rejects(part("reject")).write.mode("append").parquet(f"{folder}/quarantine")
        for keep in upkeep:
            keep(meter, plug)


def ingest_messages(spark: SparkSession, messages: DataFrame, devices: DataFrame, folder: str, written_at) -> DataFrame:
    """Decode the whole log, upsert its points into the stores under `folder`, return the merged points."""
    ingest_batch(messages, devices, folder, written_at)
    return read_ingested(spark, folder)


def compact_meter_store(spark: SparkSession, path: str, after=None, before=None) -> DataFrame:
    """Hold each meter point once; see `store.compact`."""
    return compact(spark, path, METER_STORE, lambda rows: merge_writes(rows, ["site_id", "time"], METER_FIELDS), after, before)


def compact_plug_store(spark: SparkSession, path: str, after=None, before=None) -> DataFrame:
    """Hold each plug point once; see `store.compact`."""
    return compact(spark, path, PLUG_STORE, lambda rows: merge_writes(rows, ["site_id", "room", "time"], PLUG_FIELDS), after, before)


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Merged points of the stores under `folder`."""
    meter = read_appended(spark, f"{folder}/meter_readings", METER_STORE)
    plug = read_appended(spark, f"{folder}/plug_readings", PLUG_STORE)
    return ingested_points(meter, plug)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine under `folder`, one row per seq (a rerun appends the same rejects again)."""
    return spark.read.schema(schemas.REJECTS).parquet(f"{folder}/quarantine").dropDuplicates(["seq"])


def ingest_registers(raw: DataFrame, registers: DataFrame, folder: str, written_at) -> None:
    """Append meter rows scaled from raw registers to the meter table under `folder`."""
    append_rows(as_meter_store(register_meter_rows(raw, registers), written_at), f"{folder}/meter_readings", METER_STORE)
