"""Tab-separated text with a header line: snapshots and report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "lineSep": "\n",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "timeZone": "UTC",
}


def tsv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write `df` as TSV with a header, LF line ends and empty fields for nulls.

    Times are written as 'yyyy-MM-ddTHH:mm:ssZ' in UTC, days as 'yyyy-MM-dd'.
    The folder must not exist yet; nothing is overwritten. `single_file`
    gathers the rows into one file, which only suits small outputs such as
    the daily report.
    """
    out = df.repartition(1) if single_file else df  # only the write runs in one task
    out.write.options(**_OPTIONS).csv(path)


def tsv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read TSV written by `tsv_sink` with a declared schema (no inference)."""
    return spark.read.schema(schema).options(**_OPTIONS).csv(path)
