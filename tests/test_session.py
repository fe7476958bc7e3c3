"""Intermediate results that are written once and read again."""

import glob
import os
import time

from pyspark.sql import functions as F

from meterflow.session import SHUFFLE_CLEANUP, materialize


def shuffle_files(spark):
    folders = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")
    return {f for folder in folders.split(",") for f in glob.glob(f"{folder}/blockmgr-*/*/shuffle_*")}


def test_materialized_results_leave_no_shuffle_files(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    assert counts.count() == 10
    plain = shuffle_files(spark)
    assert plain - before  # they are looked for in the right place

    kept = materialize(counts)
    until = time.time() + 20
    while shuffle_files(spark) - plain and time.time() < until:  # Spark removes them in the background
        time.sleep(0.1)
    assert not shuffle_files(spark) - plain
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert {tuple(r) for r in kept.collect()} == {(k, 100) for k in range(10)} == {tuple(r) for r in counts.collect()}
