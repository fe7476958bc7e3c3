"""Summaries over the repaired series, on hand-worked cases."""

import pytest

from meterflow.plans.energy import repaired_minutes
from meterflow.plans.summary import pv_cover, repair_check, room_energy, site_totals
from tests.test_repair_report import METER, PV, at, meter_f4, pv_f5


def test_site_totals(spark):
    (r,) = site_totals(meter_f4(spark), pv_f5(spark)).collect()
    watt_minutes = [x * 60_000 for x in (r.kwh_import, r.kwh_export, r.kwh_pv, r.kwh_saved)]
    assert watt_minutes == pytest.approx([1030, 280, 840, 560])
    assert (r.repaired_minutes, r.repaired_pv_minutes) == (3, 2)


def test_site_without_pv_has_zeros(spark):
    (r,) = site_totals(meter_f4(spark), spark.createDataFrame([], PV)).collect()
    assert (r.kwh_pv, r.kwh_saved, r.repaired_minutes, r.repaired_pv_minutes) == (0.0, 0.0, 3, 0)


def test_pv_cover_counts_minutes_with_both_values(spark):
    (r,) = pv_cover(repaired_minutes(meter_f4(spark), pv_f5(spark))).collect()
    assert (r.kwh_load * 60_000, r.kwh_covered * 60_000, r.share) == pytest.approx((1320, 410, 410 / 1320))


def test_repair_check(spark):
    (r,) = repair_check(meter_f4(spark)).collect()
    assert r.kwh_counter is None and r.repaired_minutes == 3
    assert r.kwh_power * 60_000 == pytest.approx(1030)


def test_room_energy_shares(spark):
    days = [at("2024-06-10T10:00"), at("2024-06-11T10:00")]
    plugs = spark.createDataFrame([(s, "desk", t, k) for s in (1, 2) for t, k in zip(days, (1.0, 1.5))], "site_id long, room string, time timestamp, kwh_total double")
    meter = spark.createDataFrame([(s, t, 0.0, i, o) for s in (1, 2) for t, i, o in zip(days, (10.0, 12.0), (5.0, 5.5))], METER)
    sites = spark.createDataFrame([(1, None), (2, "balcony")], "site_id long, pv_room string")
    got = {r.site_id: (r.day.isoformat(), r.kwh_room, r.kwh_house, r.share) for r in room_energy(plugs, meter, spark.createDataFrame([], PV), sites).collect()}
    assert got == {1: ("2024-06-10", 0.5, 1.5, 0.5 / 1.5), 2: ("2024-06-10", 0.5, None, None)}
