"""Jobs that read single values from plug payloads, on one invented message."""

import datetime as dt

from meterflow import jobs, schemas

# made up for this test
PAYLOAD = '{"apower": 12.5, "aenergy": {"total": 1234.5678, "by_minute": [100.0, 600.0, 0.0], "minute_ts": 1718000040}, "temperature": {"tC": 41.5}}'
LANDED = dt.datetime(2024, 6, 10, 6, 15, tzinfo=dt.timezone.utc)


def test_values_of_a_plug_payload(spark, tmp_path):
    message = {"site_id": 1, "topic": "plug1/status/switch:0", "payload": PAYLOAD, "received_at": LANDED, "seq": 5}
    rows = [message, message, message | {"payload": "{}", "seq": 6}]
    spark.createDataFrame([tuple(r[f.name] for f in schemas.MESSAGES.fields) for r in rows], schemas.MESSAGES).write.parquet(f"{tmp_path}/messages.parquet")

    (time,) = jobs.epoch_to_utc(spark, str(tmp_path)).collect()
    assert (time.seq, time.minute_ts, time.time.timestamp()) == (5, 1718000040, 1718000040)
    (watts,) = jobs.minute_energy_to_watts(spark, str(tmp_path)).collect()
    assert (watts.watts, watts.watt_last) == ([6.0, 36.0, 0.0], 36.0)
    (energy,) = jobs.wh_to_kwh(spark, str(tmp_path)).collect()
    assert energy.kwh_total == 1.235
    assert {r.seq: r.temperature for r in jobs.plug_temperature(spark, str(tmp_path)).collect()} == {5: 41.5, 6: None}


def test_payloads_are_parsed_once(spark, tmp_path):
    """A parse in a filter or a projection is one that the optimizer has copied; those in generators stay single."""
    spark.createDataFrame([(1, "plug1/status/switch:0", PAYLOAD, LANDED, 5)], schemas.MESSAGES).write.parquet(f"{tmp_path}/messages.parquet")
    for job in (jobs.minute_energy_to_watts, jobs.epoch_to_utc, jobs.plug_temperature, jobs.wh_to_kwh, jobs.local_to_utc):
        plan = job(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
        parses = [line for line in plan.splitlines() if "from_json" in line]
        assert parses and all("Generate inline" in line for line in parses)
