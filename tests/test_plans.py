"""Physical plans: no Python in the hot path, filters reach the scan, windows are bounded by day."""

import os
import re

from meterflow import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    for name in ("daily_savings_report", "decode_plug", "message_rejects", "fill_pv_gaps", "ingest_register_readings"):
        text = plan(getattr(jobs, name)(spark, data))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_time_filter_is_pushed_to_the_scan(spark, data_root):
    text = plan(jobs.filter_time(spark, os.path.join(data_root, "sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(time", text)


def test_series_windows_are_partitioned_by_day(spark, data_root):
    text = plan(jobs.fill_meter_gaps(spark, os.path.join(data_root, "sf0.001")))
    windows = [line for line in text.splitlines() if "Window [" in line and "time" in line.split("windowspecdefinition")[-1]]
    assert windows
    for line in windows:
        # Every window either splits the series by day or runs over day summaries ordered by day.
        assert "_chunk" in line.split("windowspecdefinition(")[1], line
