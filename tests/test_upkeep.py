"""Stores that are compacted and pruned by date, repeated backfills, and results kept current by streams."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from meterflow import jobs, schemas
from meterflow.operators.filters import filter_time
from meterflow.plans import ingest
from meterflow.session import scratch_folder
from meterflow.sources import store
from meterflow.streaming import current

UTC = dt.timezone.utc


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def files(path):
    return [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]


def meter(spark, *rows):
    return ingest.as_meter_store(spark.createDataFrame([(1, at(t), w, i, o, at(s)) for t, w, i, o, s in rows], schemas.METER_READINGS))


def merged(spark, path):
    return sorted(ingest.merged_meter_store(store.read_appended(spark, path, ingest.METER_STORE)).collect())


def test_compaction_keeps_what_later_and_stale_writes_decide(spark):
    path = scratch_folder(spark, "test-compact") + "/meter_readings"
    first = meter(
        spark,
        ("2024-06-10T10:00", 100.0, 10.0, 5.0, "2024-06-10T10:00:01"),
        ("2024-06-10T10:00", 150.0, None, None, "2024-06-12T00:00"),
        ("2024-06-10T10:01", None, None, None, "2024-06-10T12:00"),
        ("2024-06-11T10:00", 1.0, 1.0, 1.0, "2024-06-11T12:00"),
    )
    for _ in range(5):
        store.append_rows(first, path, ingest.METER_STORE)
    before = merged(spark, path)
    counts = {str(r.date): (r.rows_before, r.rows_after) for r in ingest.compact_meter_store(spark, path).collect()}
    assert counts == {"2024-06-10": (15, 2), "2024-06-11": (5, 1)}
    assert merged(spark, path) == before
    assert store.read_appended(spark, path, ingest.METER_STORE).count() == 3
    again = ingest.compact_meter_store(spark, path)
    assert all(r.rows_before == r.rows_after for r in again.collect())

    # written between the two writes of the first point: newer than its counters, older than its power
    stale = meter(spark, ("2024-06-10T10:00", 7.0, 11.0, None, "2024-06-11T00:00"))
    store.append_rows(stale, path, ingest.METER_STORE)
    want = (150.0, 11.0, 5.0)
    assert tuple(merged(spark, path)[0])[2:] == want
    kept = files(f"{path}/date=2024-06-11")
    ingest.compact_meter_store(spark, path)
    assert tuple(merged(spark, path)[0])[2:] == want
    assert files(f"{path}/date=2024-06-11") == kept  # only dates with new rows are written again


def test_interrupted_compaction_is_ignored(spark):
    path = scratch_folder(spark, "test-interrupted") + "/meter_readings"
    row = meter(spark, ("2024-06-10T10:00", 100.0, 10.0, 5.0, "2024-06-10T10:00:01"))
    store.append_rows(row, path, ingest.METER_STORE)
    half = row.withColumn("watt", F.lit(0.0)).withColumns({"merged": F.lit(True), "date": F.to_date("time"), "generation": F.lit(1)})
    half.write.mode("append").partitionBy("date", "generation").parquet(path)  # files without the mark that a finished run leaves
    store.append_rows(row, path, ingest.METER_STORE)
    ingest.compact_meter_store(spark, path)
    assert [tuple(r)[2:] for r in merged(spark, path)] == [(100.0, 10.0, 5.0)]


def test_time_windows_read_their_dates_only(spark, data_root):
    folder = scratch_folder(spark, "test-pruned")
    data = os.path.join(data_root, "sf0.001")
    store.append_rows(ingest.as_meter_store(jobs.table(spark, data, "meter_readings")), f"{folder}/meter_readings", ingest.METER_STORE)
    store.append_rows(ingest.as_plug_store(jobs.table(spark, data, "plug_readings")), f"{folder}/plug_readings", ingest.PLUG_STORE)
    for name, schema in (("meter_readings", ingest.METER_STORE), ("plug_readings", ingest.PLUG_STORE)):
        whole = store.read_appended(spark, f"{folder}/{name}", schema)
        after = jobs.latest_time(whole) - dt.timedelta(days=2)
        part = store.read_appended(spark, f"{folder}/{name}", schema, after)
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "date#" in plan.split("PartitionFilters: [")[1].split("]")[0]
        assert 0 < len(part.inputFiles()) < len(whole.inputFiles()) or part.count() < whole.count()
        assert filter_time(part, after=after).exceptAll(filter_time(whole, after=after)).isEmpty()
        assert filter_time(whole, after=after).exceptAll(filter_time(part, after=after)).isEmpty()


def test_repeated_backfill_appends_nothing(spark, tmp_path):
    rows = [("10:00", 100.0, 10.0, 5.0), ("10:03", 300.0, 10.011, 5.0), ("10:06", -100.0, 10.013, 5.0045)]
    readings = spark.createDataFrame([(1, at("2024-06-10T" + t), w, i, o, at("2024-06-10T11:00")) for t, w, i, o in rows], schemas.METER_READINGS)
    readings.write.parquet(f"{tmp_path}/meter_readings.parquet")
    spark.createDataFrame([], schemas.PLUG_READINGS).write.parquet(f"{tmp_path}/plug_readings.parquet")
    folder, now = scratch_folder(spark, "test-repeat"), at("2024-06-10T12:00")
    first = sorted(jobs.backfill_meter_gaps(spark, str(tmp_path), now, folder).collect())
    written = files(f"{folder}/meter_readings")
    assert [r.time.strftime("%H:%M") for r in first] == ["10:01", "10:02", "10:04", "10:05"] and written
    assert sorted(jobs.backfill_meter_gaps(spark, str(tmp_path), now, folder).collect()) == first
    assert files(f"{folder}/meter_readings") == written


# Messages made up for the test: a meter that counts on, and a plug on the roof.
METER_TOPIC = "tele/tasmota_MT681/SENSOR"


def message(seq, landed, local, watt, total_in):
    payload = {"Time": local, "MT681": {"Total_in": total_in, "Power_cur": watt, "Total_out": 2.0}}
    return (1, METER_TOPIC, json.dumps(payload), at(landed), seq)


def plug_message(seq, landed, epoch, watt):
    payload = {"apower": watt, "aenergy": {"total": 5000, "by_minute": [1.0, 2.0, 3.0], "minute_ts": epoch}, "temperature": {"tC": 20}}
    return (1, "roof/status/switch:0", json.dumps(payload), at(landed), seq)
