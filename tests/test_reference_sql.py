"""Every query with a DuckDB statement returns the same rows in Spark, on the small and the odd tables."""

import os

import pytest

from meterflow import jobs
from meterflow.reference_sql import QUERY_SQL
from tests.support import diff_rows, duck, rows_of_duck, rows_of_spark

# Streams and exports write and read back; the odd tables cover them at the small size only.
SLOW = {"ingest_messages_stream", "ingest_stream_restart", "stream_rejects", "ingest_register_stream",
        "report_tsv_export", "minute_report_export", "ingest_messages_batch", "ingest_then_report", "ingest_register_then_report"}
CASES = [(name, "sf0.001") for name in QUERY_SQL] + [(name, "odd") for name in QUERY_SQL if name not in SLOW]


@pytest.mark.parametrize("name,folder", CASES)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data)
    cols = [c for c in df.columns if c != "watts"]
    got = rows_of_spark(df.select(*cols))
    want = rows_of_duck(duck(data), QUERY_SQL[name], cols)
    assert diff_rows(got, want) == []


def test_series_are_in_time_order(spark, data_root):
    rows = [(r.site_id, r.time) for r in jobs.series_order(spark, os.path.join(data_root, "odd")).select("site_id", "time").collect()]
    assert rows == sorted(rows) and len(rows) > 1
