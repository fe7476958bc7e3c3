"""Gap repair, self-consumption and daily tables on hand-derived cases, and the carries across midnight."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from meterflow.jobs import write_report
from meterflow.operators.timeseries import fill_backward, rolling_mean, with_previous
from meterflow.plans.energy import daily_first_counters, meter_daily_delta, self_consumption, total_import
from meterflow.plans.repair import fill_meter_gaps, fill_pv_gaps
from meterflow.session import scratch_folder

UTC = dt.timezone.utc
METER = "site_id long, time timestamp, watt double, kwh_total_in double, kwh_total_out double"
PV = "site_id long, time timestamp, watt_last double, kwh_total double"


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def meter_f4(spark):
    rows = [("10:00:00", 100.0, 10.0, 5.0), ("10:00:30", 140.0, 10.001, 5.0), ("10:03:30", 300.0, 10.011, 5.0),
            ("10:03:50", 400.0, 10.013, 5.0), ("10:04:20", -60.0, 10.013, 5.0005), ("10:06:20", -100.0, 10.013, 5.0045)]
    return spark.createDataFrame([(1, at("2024-06-10T" + t), w, i, o) for t, w, i, o in rows], METER)


def pv_f5(spark):
    rows = [("10:01", 60.0, 1.0), ("10:02", 90.0, 1.001), ("10:03", 120.0, 1.003), ("10:06", 180.0, 1.012), ("10:07", 150.0, 1.014)]
    return spark.createDataFrame([(1, at("2024-06-10T" + t), w, k) for t, w, k in rows], PV)


def test_fill_meter_gaps_takes_next_minute_rate(spark):
    got = [(r.time.strftime("%H:%M"), r.watt, r.kwh_total_in) for r in fill_meter_gaps(meter_f4(spark)).orderBy("time").collect()]
    assert got == [("10:00", 120.0, 10.001), ("10:01", 280.0, None), ("10:02", 280.0, None), ("10:03", 350.0, 10.013),
                   ("10:04", -60.0, 10.013), ("10:05", -120.0, None), ("10:06", -100.0, 10.013)]


def test_fill_pv_gaps_uses_smoothed_rate(spark):
    got = [(r.time.strftime("%H:%M"), r.watt_last, r.kwh_total) for r in fill_pv_gaps(pv_f5(spark)).orderBy("time").collect()]
    assert got == [("10:01", 60.0, 1.0), ("10:02", 90.0, 1.001), ("10:03", 120.0, 1.003), ("10:04", 120.0, None),
                   ("10:05", 120.0, None), ("10:06", 180.0, 1.012), ("10:07", 150.0, 1.014)]


def test_self_consumption_and_totals(spark):
    sc = self_consumption(fill_meter_gaps(meter_f4(spark)), fill_pv_gaps(pv_f5(spark)))
    got = [(r.time.strftime("%H:%M"), r.load, r.saving) for r in sc.orderBy("time").collect()]
    assert got == [("10:00", None, None), ("10:01", 340.0, 60.0), ("10:02", 370.0, 90.0), ("10:03", 470.0, 120.0),
                   ("10:04", 60.0, 60.0), ("10:05", 0.0, 0.0), ("10:06", 80.0, 80.0), ("10:07", None, 150.0)]
    saved = sc.agg(F.sum("kwh_saved")).first()[0]
    assert abs(saved - 560 / 60000) < 1e-12
    assert abs(total_import(sc).first().kwh_import - 1030 / 60000) < 1e-12


def test_daily_deltas_with_missing_day(spark):
    rows = [("2024-03-29T23:00", 100.0, 50.0), ("2024-03-30T12:00", 102.0, 51.0), ("2024-03-30T23:00", None, None),
            ("2024-03-30T23:01", 104.5, 52.0), ("2024-03-31T22:00", 108.0, 55.25), ("2024-04-02T22:30", 115.0, 60.0),
            ("2024-04-03T22:00", 118.0, 61.0)]
    df = spark.createDataFrame([(1, at(t), 0.0, i, o) for t, i, o in rows], METER)
    got = {r.day.isoformat(): (r.kwh_in, r.kwh_out) for r in meter_daily_delta(df).collect()}
    assert got == {"2024-03-30": (4.5, 2.0), "2024-03-31": (3.5, 3.25), "2024-04-01": (None, None),
                   "2024-04-02": (None, None), "2024-04-03": (3.0, 1.0), "2024-04-04": (None, None)}
    assert daily_first_counters(df).count() == 6


def _day_of_minutes(spark, local_day):
    start = pd.Timestamp(local_day, tz="Europe/Berlin")
    end = start + pd.DateOffset(days=1)
    minutes = pd.date_range(start, end, freq="1min")
    n = len(minutes)
    meter = [(7, m.to_pydatetime(), -120.0, 100.0, 10.0 + 0.002 * i) for i, m in enumerate(minutes)]
    pv = [(7, m.to_pydatetime(), 300.0, 50.0 + 0.005 * i) for i, m in enumerate(minutes)]
    return spark.createDataFrame(meter, METER), spark.createDataFrame(pv, PV), n - 1


def test_whole_report_on_long_and_short_days(spark):
    expected = {"2024-06-10": (1440, 2.88, 7.2, 4.3), "2024-03-31": (1380, 2.76, 6.9, 4.1), "2024-10-27": (1500, 3.0, 7.5, 4.5)}
    for day, (minutes, kwh_out, kwh_pv, kwh_saved) in expected.items():
        m, p, n = _day_of_minutes(spark, day)
        assert n == minutes
        rows = write_report(spark, m, p, scratch_folder(spark, "test-report")).collect()
        assert len(rows) == 1
        r = rows[0]
        assert (r.day.isoformat(), r.kwh_in, r.kwh_out, r.kwh_pv, r.kwh_saved) == (day, 0.0, kwh_out, kwh_pv, kwh_saved)


def test_carries_across_midnight_match_whole_series(spark):
    # Random readings over four days with gaps, nulls and a day without rows.
    rnd = random.Random(7)
    t = at("2024-10-25T21:00")
    rows = []
    while t < at("2024-10-29T03:00"):
        if not (at("2024-10-27T00:00") <= t < at("2024-10-28T00:00")):
            rows.append((1, t, rnd.choice([None, rnd.uniform(-5, 5)])))
        t += dt.timedelta(seconds=rnd.choice([10, 30, 60, 600, 7200]))
    df = spark.createDataFrame(rows, "site_id long, time timestamp, v double")
    out = fill_backward(rolling_mean(with_previous(df, ["site_id"], ["v"]), ["site_id"], {"mean9": "v"}, 9), ["site_id"], "v", "next")
    got = out.orderBy("time").toPandas()
    ref = pd.DataFrame(rows, columns=["site_id", "time", "v"]).sort_values("time").reset_index(drop=True)
    ref["prev_v"] = ref["v"].shift(1)
    ref["mean9"] = ref["v"].rolling(9, min_periods=1).mean()
    ref["next"] = ref["v"].bfill()
    assert len(got) == len(ref)
    for col in ("prev_v", "mean9", "next"):
        a, b = got[col].astype(float), ref[col].astype(float)
        assert ((a - b).abs().fillna(0) < 1e-9).all() and (a.isna() == b.isna()).all(), col
