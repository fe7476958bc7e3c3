"""Summaries over the repaired series: totals per site, PV cover, rooms, and a check of the repair itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.constants import KWH_DIGITS, LOCAL_ZONE
from meterflow.functions.scalars import clip_lower, round_half_even
from meterflow.operators.timeseries import daily_first, drop_last_day, next_day_delta, with_local_day
from meterflow.plans.energy import daily_energy, meter_daily_delta, self_consumption
from meterflow.plans.repair import fill_meter_gaps, fill_pv_gaps
from meterflow.session import materialize
from meterflow.sources.store import pv_rooms

#: Watt-minutes in a kilowatt-hour.
WATT_MINUTES = 60_000


def _total(watts: Column) -> Column:
    """Energy of one-minute powers in kWh; 0 without values."""
    return F.coalesce(F.sum(watts), F.lit(0.0)) / WATT_MINUTES


def site_totals(meter: DataFrame, pv: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Import, export, PV and saved kWh of each series, with the number of repaired minutes of both kinds.

    Every series with a meter or a PV reading has a row. Nothing is rounded.
    """
    keys = list(keys)
    meter_grid, pv_grid = materialize(fill_meter_gaps(meter, keys)), materialize(fill_pv_gaps(pv, keys))
    energy = self_consumption(meter_grid, pv_grid, keys).groupBy(*keys).agg(
        _total(clip_lower("meter")).alias("kwh_import"),
        _total(clip_lower(-F.col("meter"))).alias("kwh_export"),
        _total(F.col("pv")).alias("kwh_pv"),
        F.coalesce(F.sum("kwh_saved"), F.lit(0.0)).alias("kwh_saved"),
    )
    repaired = meter_grid.groupBy(*keys).agg(F.count_if(F.col("kwh_total_in").isNull()).alias("repaired_minutes"))
    repaired_pv = pv_grid.groupBy(*keys).agg(F.count_if(F.col("kwh_total").isNull()).alias("repaired_pv_minutes"))
    return energy.join(repaired, keys, "left").join(repaired_pv, keys, "left").fillna(0, ["repaired_minutes", "repaired_pv_minutes"])


def pv_cover(minutes: DataFrame, keys: Sequence[str] = ("site_id",), zone: str = LOCAL_ZONE) -> DataFrame:
    """Household load per local day, what PV covered of it, and that share.

    Only minutes with both a meter and a PV value count. The share is null on
    a day without load.
    """
    keys = list(keys)
    both = with_local_day(minutes.where("load is not null"), zone)
    days = both.groupBy(*keys, "day").agg(_total(F.col("load")).alias("kwh_load"), _total(F.col("saving")).alias("kwh_covered"))
    return days.withColumn("share", F.when(F.col("kwh_load") != 0, F.col("kwh_covered") / F.col("kwh_load")))


def repair_check(meter: DataFrame, keys: Sequence[str] = ("site_id",), zone: str = LOCAL_ZONE) -> DataFrame:
    """Each local day's import by the meter's counter and by the repaired power series.

    Every day from the first to the last with readings has a row. The two
    need not agree: a gap takes the rate of the minute after it.
    """
    keys = list(keys)
    counter = meter_daily_delta(meter, keys, zone).select(*keys, "day", F.col("kwh_in").alias("kwh_counter"))
    power = with_local_day(fill_meter_gaps(meter, keys), zone).groupBy(*keys, "day").agg(
        _total(clip_lower("watt")).alias("kwh_power"), F.count_if(F.col("kwh_total_in").isNull()).alias("repaired_minutes")
    )
    return counter.join(power, [*keys, "day"], "left").fillna(0, ["kwh_power", "repaired_minutes"])


def room_energy(plugs: DataFrame, meter: DataFrame, pv: DataFrame, sites: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Daily kWh of each metered room and its share of the household's use.

    `plugs` is the merged plug series without PV plugs. The household uses
    what it draws and produces less what it exports; a site without a PV plug
    produces nothing. Each room's last, incomplete day is left out.
    """
    room = ["site_id", "room"]
    delta = next_day_delta(daily_first(plugs, room, ["kwh_total"], zone), room, {"kwh_room": "first_kwh_total"})
    rooms = drop_last_day(delta, room).withColumn("kwh_room", round_half_even("kwh_room", KWH_DIGITS))
    with_pv = pv_rooms(sites).select("site_id", F.lit(True).alias("_has_pv")).distinct()
    produced = F.coalesce("kwh_pv", F.when(F.col("_has_pv").isNull(), 0.0))
    house = daily_energy(meter, pv, ["site_id"], zone).join(with_pv, "site_id", "left").withColumn("_house", F.col("kwh_in") - F.col("kwh_out") + produced)
    house = house.select("site_id", "day", round_half_even("_house", KWH_DIGITS).alias("kwh_house"))
    joined = rooms.join(house, ["site_id", "day"], "left")
    share = F.when(F.col("kwh_house") > 0, F.col("kwh_room") / F.col("kwh_house"))
    return joined.select(*room, "day", "kwh_room", "kwh_house", share.alias("share"))
