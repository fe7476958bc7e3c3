"""Declared schemas of every table the jobs read or write.

Nothing is inferred: sources are read with these schemas so that a bad file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

METER_READINGS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("watt", T.DoubleType()),
    T.StructField("kwh_total_in", T.DoubleType()),
    T.StructField("kwh_total_out", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
])

PLUG_READINGS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("room", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("watt_now", T.DoubleType()),
    T.StructField("watt_last", T.DoubleType()),
    T.StructField("kwh_total", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
])

REGISTER_READINGS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("code", T.StringType()),
    T.StructField("raw_value", T.DoubleType()),
])

REGISTERS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("divisor", T.DoubleType()),
    T.StructField("digits", T.IntegerType()),
])

DEVICES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("device", T.StringType()),
    T.StructField("room", T.StringType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("pv_room", T.StringType()),
    T.StructField("meter_kind", T.StringType()),
    T.StructField("commissioned_on", T.DateType()),
])

POINTS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("fields", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("time", T.TimestampType()),
])

# Merged meter series: one row per (site_id, time).
METER = T.StructType([f for f in METER_READINGS.fields if f.name != "written_at"])

# Output of the ingest: meter and plug points in one table.
INGESTED_POINTS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("room", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("watt", T.DoubleType()),
    T.StructField("kwh_total_in", T.DoubleType()),
    T.StructField("kwh_total_out", T.DoubleType()),
    T.StructField("watt_now", T.DoubleType()),
    T.StructField("watt_last", T.DoubleType()),
    T.StructField("kwh_total", T.DoubleType()),
])

REJECTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

DAILY_REPORT = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("kwh_in", T.DoubleType()),
    T.StructField("kwh_out", T.DoubleType()),
    T.StructField("kwh_pv", T.DoubleType()),
    T.StructField("kwh_saved", T.DoubleType()),
])

MINUTE_REPORT = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("meter", T.DoubleType()),
    T.StructField("pv", T.DoubleType()),
    T.StructField("load", T.DoubleType()),
    T.StructField("saving", T.DoubleType()),
])

# Payloads are parsed with every leaf as text, so that quoted and unquoted
# numbers both arrive and nested objects can be checked one level at a time.
PAYLOAD_TOP = "Time string, MT681 string, apower string, aenergy string, temperature string"
METER_VALUES = "Total_in string, Power_cur string, Total_out string"
# The whole payload of each kind; one that the schema rejects is parsed level by level.
PAYLOAD_METER = "Time string, MT681 struct<Total_in: string, Power_cur: string, Total_out: string>"
PAYLOAD_PLUG = (
    "apower string, aenergy struct<total: string, by_minute: array<string>, minute_ts: string>, temperature struct<tC: string>"
)
PLUG_ENERGY = "total string, by_minute string, minute_ts string"
PLUG_TEMPERATURE = "tC string"
