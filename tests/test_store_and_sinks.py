"""Merge-on-read stores, backfill idempotence, snapshots and TSV round trips."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.plans import backfill as bf
from meterflow.plans import ingest
from meterflow.session import scratch_folder
from meterflow.sources import snapshot, store, tsv

UTC = dt.timezone.utc
READINGS = schemas.METER_READINGS


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_merge_latest_write_per_field(spark):
    rows = [
        (1, at("2024-06-10T10:00:00"), 100.0, 10.0, 5.0, at("2024-06-10T10:00:01")),
        (1, at("2024-06-10T10:00:00"), 150.0, None, None, at("2024-06-11T00:00:00")),
        (1, at("2024-06-10T10:00:00"), 100.0, 10.0, 5.0, at("2024-06-10T10:00:01")),
        (1, at("2024-06-10T10:01:00"), 1.0, None, None, at("2024-06-10T12:00:00")),
        (1, at("2024-06-10T10:01:00"), 3.0, None, None, at("2024-06-10T12:00:00")),
        (1, at("2024-06-10T10:02:00"), None, None, None, at("2024-06-10T12:00:00")),
    ]
    merged = {r.time.strftime("%H:%M"): (r.watt, r.kwh_total_in, r.kwh_total_out)
              for r in store.merge_meter(spark.createDataFrame(rows, READINGS)).collect()}
    assert merged == {"10:00": (150.0, 10.0, 5.0), "10:01": (3.0, None, None), "10:02": (None, None, None)}


def _f4_store(spark):
    rows = [("10:00:00", 100.0, 10.0, 5.0), ("10:00:30", 140.0, 10.001, 5.0), ("10:03:30", 300.0, 10.011, 5.0),
            ("10:03:50", 400.0, 10.013, 5.0), ("10:04:20", -60.0, 10.013, 5.0005), ("10:06:20", -100.0, 10.013, 5.0045)]
    return ingest.as_meter_store(spark.createDataFrame(
        [(1, at("2024-06-10T" + t), w, i, o, at("2024-06-10T11:00:00")) for t, w, i, o in rows], READINGS))


def test_backfill_writes_gaps_once_and_real_readings_win(spark):
    rows = _f4_store(spark)
    now = at("2024-06-10T12:00:00")
    folder = scratch_folder(spark, "test-backfill")
    path = f"{folder}/meter_readings"
    merged = ingest.merged_meter_store(rows)
    assert bf.write_estimates(spark, bf.meter_backfill_rows(merged, now), path, ingest.METER_STORE, bf.stamp_after(rows)) == 3
    first = rows.unionByName(store.read_appended(spark, path, ingest.METER_STORE))
    written = sorted(r.time.strftime("%H:%M") for r in store.read_appended(spark, path, ingest.METER_STORE).collect())
    assert written == ["10:01", "10:02", "10:05"]
    again = bf.meter_backfill_rows(ingest.merged_meter_store(first), now)
    bf.write_estimates(spark, again, path, ingest.METER_STORE, bf.stamp_after(first))
    second = rows.unionByName(store.read_appended(spark, path, ingest.METER_STORE))
    a, b = ingest.merged_meter_store(first), ingest.merged_meter_store(second)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    late = spark.createDataFrame([(1, at("2024-06-10T10:01:00"), 999.0, 10.005, 5.0, at("2024-06-12T00:00:00"))], READINGS)
    third = ingest.merged_meter_store(second.unionByName(ingest.as_meter_store(late)))
    r = third.filter(F.col("time") == at("2024-06-10T10:01:00")).first()
    assert (r.watt, r.kwh_total_in) == (999.0, 10.005)


def test_backfill_writes_nothing_without_gaps(spark):
    rows = ingest.as_meter_store(spark.createDataFrame(
        [(1, at("2024-06-10T10:00:00"), 1.0, 1.0, 1.0, at("2024-06-10T11:00:00")),
         (1, at("2024-06-10T10:01:00"), 1.0, 1.0, 1.0, at("2024-06-10T11:00:00"))], READINGS))
    folder = scratch_folder(spark, "test-nogap")
    n = bf.write_estimates(spark, bf.meter_backfill_rows(ingest.merged_meter_store(rows), at("2024-06-10T12:00:00")),
                           f"{folder}/meter_readings", ingest.METER_STORE, bf.stamp_after(rows))
    assert n == 0


def test_snapshot_age_boundary(spark):
    folder = scratch_folder(spark, "test-snapshot")
    built = at("2024-06-10T00:00:00")
    calls = []

    def build(value):
        def run():
            calls.append(value)
            return spark.createDataFrame([(value,)], "v long")
        return run

    params = {"query": "meter", "after": "2024-06-01"}
    assert snapshot.cached_snapshot(spark, build(1), folder, params, built).first().v == 1
    assert snapshot.cached_snapshot(spark, build(2), folder, params, built + dt.timedelta(seconds=10799)).first().v == 1
    assert snapshot.cached_snapshot(spark, build(3), folder, params, built + dt.timedelta(seconds=10800)).first().v == 3
    assert snapshot.cached_snapshot(spark, build(4), folder, {**params, "after": "2024-06-02"}, built).first().v == 4
    assert calls == [1, 3, 4]


def test_tsv_round_trip_keeps_nulls_and_times(spark):
    rows = [(1, at("2024-03-17T07:12:35"), 80.0, 21.5108, None), (2, at("2024-10-27T00:30:00"), None, 0.0001, 1.5)]
    df = spark.createDataFrame(rows, schemas.METER)
    folder = scratch_folder(spark, "test-tsv") + "/" + uuid.uuid4().hex
    tsv.tsv_sink(df, folder, single_file=True)
    text = spark.read.text(folder).collect()
    assert text[0].value == "site_id\ttime\twatt\tkwh_total_in\tkwh_total_out"
    assert "2024-03-17T07:12:35Z" in text[1].value
    back = tsv.tsv_scan(spark, folder, schemas.METER)
    assert sorted(back.collect()) == sorted(df.collect())


def test_points_leave_out_null_fields(spark):
    rows = [(1, at("2024-06-10T10:00:00.700"), 80.0, None, 5.0, at("2024-06-10T11:00:00"))]
    p = store.meter_points(spark.createDataFrame(rows, READINGS)).first()
    assert p.measurement == "tasmota_MT681" and p.tags == {}
    assert p.fields == {"watt": 80.0, "kWh_total_out": 5.0}
    assert p.time == dt.datetime(2024, 6, 10, 10, 0, 0)
    plug = [(1, "Küche", at("2024-06-10T10:00:00"), None, 12.5, 1.25, at("2024-06-10T11:00:00"))]
    q = store.plug_points(spark.createDataFrame(plug, schemas.PLUG_READINGS)).first()
    assert q.measurement == "Shelly3" and q.tags == {"room": "Küche"} and q.fields == {"watt_last": 12.5, "kWh_total": 1.25}
