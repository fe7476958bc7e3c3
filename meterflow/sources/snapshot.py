"""Reuse of a stored query result while it is recent.

A snapshot folder holds, per query key, append-only build records and one
data folder per build. A build is reused while ``now - built_at`` is
strictly below the maximum age; otherwise the query runs again and a new
build is added. Nothing is overwritten, so a reader never sees a half
written snapshot: a build's record is written only after its data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.constants import SNAPSHOT_MAX_AGE_SECONDS
from meterflow.operators.filters import scalar_instant

_RECORD = T.StructType([
    T.StructField("build_id", T.StringType()),
    T.StructField("built_at", T.TimestampType()),
])


def snapshot_key(params: dict) -> str:
    """Stable key of a query's parameters, so a changed query never reads a stale result."""
    text = json.dumps(params, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def _utc(value: dt.datetime) -> dt.datetime:
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def latest_build(spark: SparkSession, folder: str, key: str):
    """(build_id, built_at) of the newest build of `key`, or None."""
    records = f"{folder}/{key}/builds"
    if not _path_exists(spark, records):
        return None
    newest = spark.read.schema(_RECORD).parquet(records).agg(F.max(F.struct("built_at", "build_id")).alias("last"))
    at = scalar_instant(newest.select("last.built_at"))
    return None if at is None else (newest.first()["last"]["build_id"], at)


def cached_snapshot(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    folder: str,
    params: dict,
    now: dt.datetime,
    max_age_seconds: int = SNAPSHOT_MAX_AGE_SECONDS,
) -> DataFrame:
    """Rows of a recent enough stored build of the query, else of a fresh build.

    A build `max_age_seconds` old or older is rebuilt; the new build is
    stamped with `now`.
    """
    now = _utc(now)
    key = snapshot_key(params)
    found = latest_build(spark, folder, key)
    if found is not None and (now - found[1]).total_seconds() < max_age_seconds:
        return spark.read.parquet(f"{folder}/{key}/data/{found[0]}")
    build_id = uuid.uuid4().hex
    data = f"{folder}/{key}/data/{build_id}"
    build().write.parquet(data)
    spark.createDataFrame([(build_id, now)], _RECORD).coalesce(1).write.mode("append").parquet(f"{folder}/{key}/builds")
    return spark.read.parquet(data)
