"""Row filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.constants import METER_TOPIC, PLUG_TOPIC_FILTER
from meterflow.functions.scalars import is_plug_status_topic, topic_matches


def subscribed(topic: Column | str = "topic") -> Column:
    """True for the topics the ingest subscribes to: the meter and plug status topics."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return (t == METER_TOPIC) | is_plug_status_topic(t)


def filter_topics(messages: DataFrame) -> DataFrame:
    """Keep messages on subscribed topics, repeats kept, columns unchanged."""
    return messages.filter(subscribed())


def route_topics(messages: DataFrame, routes: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``kind``: the decoder the topic selects, by MQTT topic filter; null if none."""
    routes = routes or [(METER_TOPIC, "meter"), (PLUG_TOPIC_FILTER, "plug")]
    kind = None
    for topic_filter, name in routes:
        test = topic_matches("topic", topic_filter)
        kind = F.when(test, name) if kind is None else kind.when(test, name)
    return messages.withColumn("kind", kind)


def scalar_instant(df: DataFrame) -> dt.datetime | None:
    """The single timestamp that `df` holds, as an aware UTC value whatever the zone of this machine."""
    micros = df.select(F.unix_micros(df.columns[0])).first()[0]
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """An aware datetime; ISO text and datetimes without a zone count as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def instant(value) -> Column:
    """A point in time as a column, from a column, ISO text or a datetime."""
    return value if isinstance(value, Column) else F.lit(as_utc(value)).cast("timestamp")


def filter_time(df: DataFrame, after=None, now=None, lookback_seconds: int | None = None, before=None,
                time: str = "time") -> DataFrame:
    """Keep rows with time > after, time > now - lookback and, if given, time < before.

    All bounds are strict, so a row exactly at a bound is excluded. The
    predicates compare the raw column with literals, so they reach the
    Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(time) > instant(after))
    if now is not None and lookback_seconds is not None:
        cond = cond & (F.col(time) > instant(now) - F.make_dt_interval(secs=F.lit(lookback_seconds)))
    if before is not None:
        cond = cond & (F.col(time) < instant(before))
    return df.filter(cond)
