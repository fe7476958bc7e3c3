"""Joins: device lookup and alignment of series on time or day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.scalars import is_plug_status_topic, topic_device


def unique_devices(devices: DataFrame) -> DataFrame:
    """One row per (site_id, device); repeated device rows are copies."""
    return devices.groupBy("site_id", "device").agg(F.max("room").alias("room"))


def lookup_room(messages: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split plug status messages into (known with room, unknown devices).

    Devices compare exactly. The device table is small per site; Spark
    broadcasts it when its measured size allows and otherwise splits skewed
    sites in the sort-merge join adaptively.
    """
    plugs = messages.filter(is_plug_status_topic("topic")).withColumn("device", topic_device("topic"))
    devs = unique_devices(devices)
    known = plugs.join(devs, ["site_id", "device"], "inner")
    unknown = plugs.join(devs, ["site_id", "device"], "left_anti")
    return known, unknown


def align_minutes(meter_grid: DataFrame, pv_grid: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Meter and PV minutes on the union of their times; null where a side is absent."""
    keys = list(keys)
    m = meter_grid.select(*keys, "time", F.col("watt").alias("meter"))
    p = pv_grid.select(*keys, "time", F.col("watt_last").alias("pv"))
    return m.join(p, [*keys, "time"], "full_outer")


def align_days(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Two daily tables on the union of their days; null where a side lacks the day."""
    return left.join(right, [*list(keys), "day"], "full_outer")
