"""Scalar conversions, topic matching and message decoding on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions import scalars as S
from meterflow.operators import decode

UTC = dt.timezone.utc


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.15,), (0.25,), (0.35,), (0.45,), (-0.25,)], "x double")
    assert [r[0] for r in df.select(S.round_half_even("x", 1)).collect()] == [0.2, 0.2, 0.4, 0.4, -0.2]


def test_clip_and_row_min(spark):
    df = spark.createDataFrame([(None, 5.0), (-1.0, None), (2.0, 1.0)], "a double, b double")
    out = df.select(S.clip_lower("a").alias("c"), S.row_min("a", "b").alias("m")).collect()
    assert [r.c for r in out] == [None, 0.0, 2.0]
    assert [r.m for r in out] == [5.0, -1.0, 1.0]


def test_local_to_utc_clock_changes(spark):
    cases = [
        ("2024-03-17T08:12:35", dt.datetime(2024, 3, 17, 7, 12, 35)),
        ("2024-03-31T02:30:00", dt.datetime(2024, 3, 31, 1, 30)),
        ("2024-03-31T03:30:00", dt.datetime(2024, 3, 31, 1, 30)),
        ("2024-10-27T01:30:00", dt.datetime(2024, 10, 26, 23, 30)),
        ("2024-10-27T02:30:00", dt.datetime(2024, 10, 27, 0, 30)),
        ("2024-10-27T03:30:00", dt.datetime(2024, 10, 27, 2, 30)),
        ("1970-01-01T00:03:12", dt.datetime(1969, 12, 31, 23, 3, 12)),
        ("2024-10-17T18:15", None),
        ("2024-02-30T10:00:00", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(S.local_to_utc("t")).collect()]
    assert got == [e for _, e in cases]


def test_utc_to_local_and_format(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 10, 27, 0, 30, tzinfo=UTC),), (dt.datetime(2024, 10, 27, 1, 30, tzinfo=UTC),)],
                               "t timestamp")
    rows = df.select(S.utc_to_local("t").alias("l"), S.local_date("t").alias("d"), S.format_utc("t").alias("f")).collect()
    assert [r.l for r in rows] == [dt.datetime(2024, 10, 27, 2, 30), dt.datetime(2024, 10, 27, 2, 30)]
    assert [r.f for r in rows] == ["2024-10-27T00:30:00Z", "2024-10-27T01:30:00Z"]
    assert rows[0].d == dt.date(2024, 10, 27)


def test_extract_power(spark):
    payloads = [
        '{"Time":"2024-03-17T08:12:35","MT681":{"Total_in":21.5108,"Power_cur":95,"Total_out":9.0725}}',
        '{"Time":"2024-07-19T11:26:04","MT681":{"Total_in":203.4417,"Power_cur":64.7,"Total_out":311.0962}}',
        '{"MT681":{"Power_cur":-341.6}}',
        '{"MT681":{"Total_in":1}}',
        '{"Time":"2024-10-19T14:20:00","MT681":{"Total_in":8023.5512,"Power_cur":13.9,"Tot',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    assert [r[0] for r in df.select(S.extract_power("p")).collect()] == [95, 64, -341, None, 13]


def test_topics(spark):
    topics = ["Plug2/status/switch:0", "a/b/status/switch:0", "/status/switch:0", "tele/tasmota_MT681/SENSOR",
              "Plug2/status/switch:0/x", "plug2/STATUS/switch:0"]
    df = spark.createDataFrame([(t,) for t in topics], "t string")
    rows = df.select(S.is_plug_status_topic("t").alias("a"), S.topic_matches("t", "+/status/switch:0").alias("b"),
                     S.topic_device("t").alias("d")).collect()
    assert [r.a for r in rows] == [True, False, True, False, False, False]
    assert [r.a for r in rows] == [r.b for r in rows]
    assert [r.d for r in rows] == ["Plug2", "a", "", "tele", "Plug2", "plug2"]


def _messages(spark, rows):
    return spark.createDataFrame(
        [(1, t, p, dt.datetime(2024, 3, 16, 5, 45, tzinfo=UTC), i) for i, (t, p) in enumerate(rows)], schemas.MESSAGES)


def test_decode_and_rejects(spark):
    # Payloads made up for the test, shaped like the devices' messages.
    plug = '{"apower":81.5,"aenergy":{"total":12345.678,"by_minute":[310.2,1345.5,1290.0],"minute_ts":1710567840},"temperature":{"tC":31.4}}'
    quoted = '{"apower":"81.5","aenergy":{"total":"12345.678","by_minute":["310.2","1345.5","1290.0"],"minute_ts":1710567840}}'
    rows = [
        ("tele/tasmota_MT681/SENSOR", '{"Time":"2024-03-17T08:12:35","MT681":{"Total_in":21.5108,"Power_cur":95,"Total_out":9.0725}}'),
        ("Plug2/status/switch:0", plug),
        ("Plug2/status/switch:0", quoted),
        ("Plug9/status/switch:0", plug),
        ("Plug2/status/switch:0", '{"apower":1'),
        ("Plug2/status/switch:0", '{"apower":1.0}'),
        ("Plug2/status/switch:0", '{"apower":1,"aenergy":{"total":2,"by_minute":[3],"minute_ts":1710567840}}'),
        ("Plug2/status/switch:0", '{"apower":1,"aenergy":"flat"}'),
        ("tele/tasmota_MT681/SENSOR", '{"Time":"2024-03-16T06:44","MT681":{"Total_in":1,"Power_cur":2,"Total_out":3}}'),
        ("tele/tasmota_MT681/SENSOR", None),
        ("tele/tasmota_MT681/SENSOR", '[1, 2]'),
        ("tele/tasmota_MT681/STATE", '{"Time":"2024-03-17T08:12:35"}'),
        ("a/b/status/switch:0", plug),
    ]
    devices = spark.createDataFrame([(1, "Plug2", "office"), (1, "Plug3", "living_room"), (1, "Plug2", "office")],
                                    schemas.DEVICES)
    c = decode.classify(_messages(spark, rows), devices)
    reasons = {r.seq: r.reason for r in c.select("seq", "reason").collect()}
    assert reasons == {0: None, 1: None, 2: None, 3: "unknown_device", 4: "invalid_json", 5: "missing_field",
                       6: "short_by_minute", 7: "missing_field", 8: "bad_time", 9: "invalid_json", 10: "invalid_json"}
    m = decode.decoded_meter(c).collect()[0]
    assert (m.time, m.watt, m.kwh_total_in, m.kwh_total_out) == (dt.datetime(2024, 3, 17, 7, 12, 35), 95.0, 21.5108, 9.0725)
    p = {r.seq: r for r in decode.decoded_plug(c).collect()}
    for seq in (1, 2):
        assert (p[seq].room, p[seq].time, p[seq].watt_now, p[seq].watt_last, p[seq].kwh_total) == (
            "office", dt.datetime(2024, 3, 16, 5, 44), 81.5, 80.7, 12.346)
    full = c.filter("seq = 1").select("watts", "temperature").collect()[0]
    assert full.watts == [18.6, 80.7, 77.4] and full.temperature == 31.4
