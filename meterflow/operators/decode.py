"""Decoding of device messages into meter and plug readings, with a reason for each reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.constants import KWH_DIGITS, LOCAL_ZONE, METER_TOPIC
from meterflow.functions import payloads as P
from meterflow.functions.scalars import epoch_to_utc, local_to_utc, minute_energy_to_watts, topic_device, wh_to_kwh
from meterflow.operators.filters import filter_topics
from meterflow.operators.joins import unique_devices

# Reasons a subscribed message is quarantined, in the order they are tested.
REJECT_REASONS = ("unknown_device", "invalid_json", "missing_field", "short_by_minute", "bad_time")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns`, computed exactly once per row, however later steps filter on them."""
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def _parsed(messages: DataFrame, schema: str) -> DataFrame:
    """Add ``_full``, the payload parsed with `schema`, ``_ok``, whether that worked, and ``_j``, its top level if not.

    Each payload is parsed once. Only a payload that the parse rejects is parsed
    again level by level, which tells text that is not a JSON object apart from
    an object with a malformed field. Parses are produced by one-row generators:
    the optimizer does not push later filters (on the reject reason, say) below a
    generator, so it cannot rewrite them to run the parses again inside the filter.
    """
    full = evaluate_once(messages, _full=P.parse_object("payload", schema))
    full = full.withColumn("_ok", F.col("_full").isNotNull() & F.col("_full._corrupt").isNull())
    top = evaluate_once(full, _jr=F.when(_retry(), P.parse_object("payload", P.PAYLOAD_TOP)))
    return top.withColumn("_j", P.valid_object(F.col("_jr"))).drop("_jr")


def _retry() -> Column:
    return ~F.col("_ok") & F.col("payload").isNotNull()


def _field(full: str, retried: str) -> Column:
    return F.when(F.col("_ok"), F.col(full)).otherwise(F.col(retried))


def _is_object() -> Column:
    return (F.col("_ok") | F.col("_j").isNotNull()) & P.single_object("payload")


def _classified_meter(messages: DataFrame, zone: str) -> DataFrame:
    """Meter messages with their values and reject reason."""
    parsed = evaluate_once(_parsed(messages, P.PAYLOAD_METER), _mtr=F.when(_retry(), P.parse_object(F.col("_j.MT681"), P.METER_VALUES)))
    parsed = parsed.withColumn("_mt", P.valid_object(F.col("_mtr")))
    values = parsed.select(
        *messages.columns,
        _is_object().alias("_object"),
        _field("_full.Time", "_j.Time").alias("local_text"),
        P.as_number(_field("_full.MT681.Power_cur", "_mt.Power_cur")).alias("watt"),
        P.as_number(_field("_full.MT681.Total_in", "_mt.Total_in")).alias("kwh_total_in"),
        P.as_number(_field("_full.MT681.Total_out", "_mt.Total_out")).alias("kwh_total_out"),
    )
    values = values.withColumn("time", local_to_utc("local_text", zone))
    missing = F.col("local_text").isNull() | F.col("watt").isNull() | F.col("kwh_total_in").isNull() | F.col("kwh_total_out").isNull()
    reason = (
        F.when(~F.col("_object"), "invalid_json")
        .when(missing | P.quoted_meter_value("payload"), "missing_field")
        .when(F.col("time").isNull(), "bad_time")
    )
    return values.select(*messages.columns, F.lit("meter").alias("kind"), "local_text", "time", "watt", "kwh_total_in", "kwh_total_out", reason.alias("reason"))


def plug_values(messages: DataFrame) -> DataFrame:
    """Add what the payloads of plug status messages hold, each parsed once.

    New columns: ``is_json`` (the payload starts with a JSON object), ``watt_now``,
    ``total`` (Wh), ``by_minute`` (mWh, null unless all are numbers),
    ``minute_ts`` and ``temperature``; null where missing or not a number.
    """
    parsed = evaluate_once(
        _parsed(messages, P.PAYLOAD_PLUG),
        _enr=F.when(_retry(), P.parse_object(F.col("_j.aenergy"), P.PLUG_ENERGY)),
        _tempr=F.when(_retry(), P.parse_object(F.col("_j.temperature"), P.PLUG_TEMPERATURE)),
    )
    parsed = parsed.withColumns({"_en": P.valid_object(F.col("_enr")), "_temp": P.valid_object(F.col("_tempr"))})
    whole = F.transform(F.col("_full.aenergy.by_minute"), lambda x: x.try_cast("double"))
    parsed = evaluate_once(parsed, _bm=F.when(F.col("_ok"), whole).otherwise(F.when(_retry(), P.parse_numbers(F.col("_en.by_minute")))))
    return parsed.select(
        *messages.columns,
        (F.col("_ok") | F.col("_j").isNotNull()).alias("is_json"),
        P.as_number(_field("_full.apower", "_j.apower")).alias("watt_now"),
        P.as_number(_field("_full.aenergy.total", "_en.total")).alias("total"),
        P.all_numbers(F.col("_bm")).alias("by_minute"),
        P.as_integer(_field("_full.aenergy.minute_ts", "_en.minute_ts")).alias("minute_ts"),
        P.as_number(_field("_full.temperature.tC", "_temp.tC")).alias("temperature"),
    )


def _classified_plug(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Plug messages with their room, values and reject reason."""
    plugs = messages.withColumn("device", topic_device("topic")).join(unique_devices(devices), ["site_id", "device"], "left")
    values = plug_values(plugs)
    missing = F.col("watt_now").isNull() | F.col("total").isNull() | F.col("by_minute").isNull() | F.col("minute_ts").isNull()
    reason = (
        F.when(F.col("room").isNull(), "unknown_device")
        .when(~(F.col("is_json") & P.single_object("payload")), "invalid_json")
        .when(missing, "missing_field")
        .when(F.size("by_minute") < 2, "short_by_minute")
    )
    watts = minute_energy_to_watts("by_minute")
    return values.select(
        *messages.columns, F.lit("plug").alias("kind"), "device", "room", "minute_ts", epoch_to_utc("minute_ts").alias("time"), "watt_now",
        watts.alias("watts"), F.get(watts, 1).alias("watt_last"), wh_to_kwh("total", KWH_DIGITS).alias("kwh_total"), "temperature", reason.alias("reason"),
    )


def classify(messages: DataFrame, devices: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Parse every subscribed message once and add its decoded values and reject reason.

    Output columns: the message columns, ``kind`` ('meter' or 'plug'),
    ``room``, ``time``, the value columns of both kinds, ``temperature``,
    ``watts`` (the per-minute power array) and ``reason`` (null when the
    message decodes). Repeated messages stay repeated. Each kind has a plan of
    its own, so a filter on ``kind`` leaves the other kind unparsed.
    """
    subs = filter_topics(messages)
    is_meter = F.col("topic") == METER_TOPIC
    meter, plug = _classified_meter(subs.where(is_meter), zone), _classified_plug(subs.where(~is_meter), devices)
    return meter.unionByName(plug, allowMissingColumns=True)


def decoded_meter(classified: DataFrame) -> DataFrame:
    """Meter messages that decode: (seq, site_id, time, watt, kwh_total_in, kwh_total_out, received_at)."""
    ok = classified.filter((F.col("kind") == "meter") & F.col("reason").isNull())
    return ok.select("seq", "site_id", "time", "watt", "kwh_total_in", "kwh_total_out", "received_at")


def decoded_plug(classified: DataFrame) -> DataFrame:
    """Plug messages that decode: (seq, site_id, room, time, watt_now, watt_last, kwh_total, received_at)."""
    ok = classified.filter((F.col("kind") == "plug") & F.col("reason").isNull())
    return ok.select("seq", "site_id", "room", "time", "watt_now", "watt_last", "kwh_total", "received_at")


def rejects(classified: DataFrame) -> DataFrame:
    """The quarantine: subscribed messages that cannot be decoded, with one reason each."""
    bad = classified.filter(F.col("reason").isNotNull())
    return bad.select("seq", "site_id", "topic", "payload", "received_at", "reason")




def outcomes(classified: DataFrame) -> DataFrame:
    """All messages with their ``outcome`` ('meter', 'plug' or 'reject') and the columns that any of them needs.

    Topic and payload, the bulk of a message, stay with rejects only.
    """
    failed = F.col("reason").isNotNull()
    values = ["time", "watt", "kwh_total_in", "kwh_total_out", "watt_now", "watt_last", "kwh_total"]
    return classified.select(
        "seq", "site_id", "received_at", "kind", "room", *values, "reason",
        *[F.when(failed, F.col(c)).alias(c) for c in ("topic", "payload")],
        F.when(failed, "reject").otherwise(F.col("kind")).alias("outcome"),
    )
