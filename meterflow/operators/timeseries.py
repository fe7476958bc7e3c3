"""Ordered operations on time series, partitioned so that no task holds a whole series.

A series is identified by its key columns (``site_id``, or ``site_id`` and
``room``). One household or gateway can hold a large share of all rows, so
windows are never partitioned by the series key alone. Every window below is
partitioned by the key *and* the UTC day of the row (the "chunk"). A merged
series has at most one row per second, so a chunk holds at most 86,400 rows
whatever the skew between sites.

What a row needs from earlier or later days (the previous reading, the last
eight rows, the next non-null estimate) comes from a one-row-per-chunk summary.
The summary is windowed per series over days, which is bounded by the time
span rather than by the data, and then joined back on ``(key, chunk)``. The
big side already has that partitioning, so only the summary moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.constants import LOCAL_ZONE
from meterflow.functions.scalars import clip_lower, local_date, minute_start, round_half_even

CHUNK = "_chunk"
_DAY_MICROS = 86_400_000_000
_MINUTE_MICROS = 60_000_000


def with_chunk(df: DataFrame, time: str = "time") -> DataFrame:
    """Add the UTC day number of each row, the unit that bounds window partitions."""
    if CHUNK in df.columns:
        return df
    m = F.unix_micros(F.col(time))
    return df.withColumn(CHUNK, ((m - F.pmod(m, F.lit(_DAY_MICROS))) / _DAY_MICROS).cast("long"))


def _in_chunk(keys: Sequence[str], time: str = "time"):
    return Window.partitionBy(*keys, CHUNK).orderBy(time)


def _over_chunks(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(CHUNK)


def with_previous(df: DataFrame, keys: Sequence[str], cols: Sequence[str], time: str = "time") -> DataFrame:
    """Add ``prev_<c>`` for `time` and each of `cols`: the value on the series' previous row.

    The previous row is taken whatever its values; a null there stays null.
    The first row of a series gets nulls.
    """
    keys = list(keys)
    names = [time, *[c for c in cols if c != time]]
    df = with_chunk(df, time)
    w = _in_chunk(keys, time)
    df = df.withColumn("_rn", F.row_number().over(w)).withColumn("_next", F.lead(time).over(w))
    for c in names:
        df = df.withColumn(f"_lag_{c}", F.lag(c).over(w))
    tails = df.filter(F.col("_next").isNull()).select(*keys, CHUNK, *names)
    carry = tails.select(
        *keys,
        F.lead(CHUNK).over(_over_chunks(keys)).alias(CHUNK),
        *[F.col(c).alias(f"_carry_{c}") for c in names],
    ).filter(F.col(CHUNK).isNotNull())
    out = df.join(carry, [*keys, CHUNK], "left")
    for c in names:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}"))
        )
    return out.drop("_rn", "_next", *[f"_lag_{c}" for c in names], *[f"_carry_{c}" for c in names])


def elapsed_seconds(time: str = "time") -> Column:
    """Real seconds since the previous row; needs ``prev_<time>`` from `with_previous`."""
    return (F.unix_micros(F.col(time)) - F.unix_micros(F.col(f"prev_{time}"))) / 1e6


def counter_rate(counter: str, time: str = "time") -> Column:
    """Counter increase per second since the previous row; null if either value is null."""
    return F.try_divide(F.col(counter) - F.col(f"prev_{counter}"), elapsed_seconds(time))


def counter_power(plus: str, minus: str | None = None, time: str = "time") -> Column:
    """Watts implied by kWh counters: (rate(plus) - rate(minus)) x 1000 x 3600."""
    rate = counter_rate(plus, time)
    if minus is not None:
        rate = rate - counter_rate(minus, time)
    return rate * 1000 * 3600


def rolling_mean(df: DataFrame, keys: Sequence[str], means: dict[str, str], rows: int, time: str = "time") -> DataFrame:
    """For each `means` item out <- col: trailing mean of the non-null values of `col` over this row and ``rows - 1`` before it.

    Rows, not time: a gap does not shorten the frame. Null when the frame has
    no value. The frame may reach back across days; the last ``rows - 1`` rows
    of each day are carried forward through one day summary for all columns.
    """
    keys = list(keys)
    back = rows - 1
    df = with_chunk(df, time)
    w = _in_chunk(keys, time)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = {f"_c{k}": (out, col) for k, (out, col) in enumerate(means.items())}
    df = df.withColumns({"_rn": F.row_number().over(w), "_n": F.count(F.lit(1)).over(whole)})
    df = df.withColumns({f"{c}_vals": F.collect_list(col).over(w.rowsBetween(-back, 0)) for c, (_, col) in cols.items()})
    row = F.struct(F.col(time), *[F.col(col).alias(c) for c, (_, col) in cols.items()])
    tails = df.filter(F.col("_rn") > F.col("_n") - back).groupBy(*keys, CHUNK).agg(F.sort_array(F.collect_list(row)).alias("_tail"))
    before = _over_chunks(keys).rowsBetween(-back, -1)
    carry = tails.select(*keys, CHUNK, F.flatten(F.collect_list("_tail").over(before)).alias("_carry"))
    df = df.join(carry, [*keys, CHUNK], "left")
    need = F.greatest(F.lit(rows) - F.col("_rn"), F.lit(0))

    def mean(c: str) -> Column:
        carried = F.coalesce(F.col("_carry").getField(c), F.array().cast("array<double>"))
        earlier = F.when(need > 0, F.slice(carried, F.greatest(F.size(carried) - need + 1, F.lit(1)), need)).otherwise(F.array().cast("array<double>"))
        values = F.concat(F.filter(earlier, lambda v: v.isNotNull()), F.col(f"{c}_vals"))
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v) / F.size(values))

    return df.withColumns({out: mean(c) for c, (out, _) in cols.items()}).drop("_rn", "_n", "_carry", *[f"{c}_vals" for c in cols])


def fill_backward(df: DataFrame, keys: Sequence[str], col: str, out: str, time: str = "time") -> DataFrame:
    """`col` where non-null, else the next later non-null value of the series, at any distance.

    Trailing nulls stay null. Uses a running ``last(ignorenulls)`` over
    descending time, which is linear, instead of ``first`` over an
    unbounded-following frame, which is quadratic.
    """
    keys = list(keys)
    df = with_chunk(df, time)
    desc = Window.partitionBy(*keys, CHUNK).orderBy(F.col(time).desc())
    df = df.withColumn("_fill", F.last(col, ignorenulls=True).over(desc.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn("_earliest", F.lead(time).over(desc).isNull())
    heads = df.filter("_earliest").select(*keys, CHUNK, F.col("_fill").alias("_head"))
    later = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = heads.select(*keys, CHUNK, F.last("_head", ignorenulls=True).over(later).alias("_carry"))
    df = df.join(carry, [*keys, CHUNK], "left")
    return df.withColumn(out, F.coalesce(F.col("_fill"), F.col("_carry"))).drop("_fill", "_earliest", "_carry")


def resample_minutes(
    df: DataFrame,
    keys: Sequence[str],
    means: Sequence[str] = (),
    lasts: Sequence[str] = (),
    time: str = "time",
) -> DataFrame:
    """One row per series and one-minute bucket [m, m + 60 s) that holds rows, labelled m.

    `means` take the unweighted mean of their non-null values; `lasts` the
    value of the latest row where they are non-null. When the rows carry
    ``prev_<time>``, each bucket gets the label of the previous bucket as
    ``prev_<time>``. The grouping includes
    the day chunk, which a minute never crosses, so it reuses the chunk
    partitioning instead of shuffling again.
    """
    keys = list(keys)
    df = with_chunk(df, time)
    aggs = [F.avg(c).alias(c) for c in means]
    aggs += [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(time))).alias(c) for c in lasts]
    if f"prev_{time}" in df.columns:
        # The bucket before this one holds the row before this bucket's first row.
        aggs.append(minute_start(F.min_by(f"prev_{time}", time)).alias(f"prev_{time}"))
    return df.groupBy(*keys, CHUNK, minute_start(time).alias("_minute")).agg(*aggs).withColumnRenamed("_minute", time)


def with_minutes_before(buckets: DataFrame, time: str = "time") -> DataFrame:
    """Expand each bucket into the empty minutes since the previous bucket plus itself.

    Adds ``_own``: true on the bucket's own row. One pass over the buckets,
    with long gaps split by day first so no generated array exceeds a day
    of minutes. Needs ``prev_<time>``.
    """
    at = F.unix_micros(F.col(time))
    lo = F.coalesce(F.unix_micros(F.col(f"prev_{time}")) + _MINUTE_MICROS, at)
    day = F.col("_d")
    days = F.sequence(lo - F.pmod(lo, F.lit(_DAY_MICROS)), at - F.pmod(at, F.lit(_DAY_MICROS)), F.lit(_DAY_MICROS))
    pieces = buckets.withColumn("_lo", lo).withColumn("_at", at).withColumn("_d", F.explode(days))
    minutes = F.sequence(F.greatest(F.col("_lo"), day), F.least(F.col("_at"), day + (_DAY_MICROS - _MINUTE_MICROS)),
                         F.lit(_MINUTE_MICROS))
    out = pieces.withColumn("_m", F.explode(minutes))
    return (
        out.withColumn("_own", F.col("_m") == F.col("_at"))
        .withColumn(time, F.timestamp_micros("_m"))
        .drop("_lo", "_at", "_d", "_m")
    )


def with_local_day(df: DataFrame, zone: str = LOCAL_ZONE, time: str = "time", day: str = "day") -> DataFrame:
    """Add the local calendar day of each row."""
    return df.withColumn(day, local_date(time, zone))


def densify_days(daily: DataFrame, keys: Sequence[str], day: str = "day") -> DataFrame:
    """Add the missing days between each series' first and last day, with null values.

    The input has one row per series and day, so a per-series window here
    holds at most the number of days in the time span.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(day)
    prev = F.lag(day).over(w)
    values = [c for c in daily.columns if c not in (*keys, day)]
    with_prev = daily.withColumn("_prev_day", prev)
    gaps = with_prev.filter(F.date_add("_prev_day", 1) <= F.date_sub(day, 1)).select(
        *keys, F.explode(F.sequence(F.date_add("_prev_day", 1), F.date_sub(day, 1))).alias(day)
    )
    schema = {f.name: f.dataType for f in daily.schema.fields}
    gaps = gaps.select(*keys, day, *[F.lit(None).cast(schema[v]).alias(v) for v in values])
    return with_prev.drop("_prev_day").unionByName(gaps)


def daily_first(
    df: DataFrame, keys: Sequence[str], counters: Sequence[str], zone: str = LOCAL_ZONE, time: str = "time", prefix: str = "first_"
) -> DataFrame:
    """First non-null value of each counter per series and local day, every day listed.

    Each counter is chosen separately. Days from the first to the last day
    with rows are all present; days without a value hold null.
    """
    keys = list(keys)
    d = with_local_day(df, zone, time)
    aggs = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col(time))).alias(f"{prefix}{c}") for c in counters]
    return densify_days(d.groupBy(*keys, "day").agg(*aggs), keys)


def next_day_delta(daily: DataFrame, keys: Sequence[str], cols: dict[str, str], day: str = "day") -> DataFrame:
    """For each `cols` item out <- col: next day's value minus this day's, over densified days."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(day)
    return daily.select(*keys, day, *[(F.lead(c).over(w) - F.col(c)).alias(o) for o, c in cols.items()])


def daily_sum(
    df: DataFrame, keys: Sequence[str], col: str, out: str, digits: int, zone: str = LOCAL_ZONE, time: str = "time"
) -> DataFrame:
    """Sum of `col` per series and local day, every day listed; a day without values sums to 0."""
    keys = list(keys)
    d = with_local_day(df, zone, time)
    summed = densify_days(d.groupBy(*keys, "day").agg(F.sum(col).alias(out)), keys)
    return summed.withColumn(out, round_half_even(F.coalesce(F.col(out), F.lit(0.0)), digits))


def drop_last_day(daily: DataFrame, keys: Sequence[str], day: str = "day") -> DataFrame:
    """Drop each series' last day, which is still incomplete; a partial first day stays."""
    last = F.max(day).over(Window.partitionBy(*keys))
    return daily.withColumn("_last", last).filter(F.col(day) < F.col("_last")).drop("_last")


def counter_span(df: DataFrame, keys: Sequence[str], counters: dict[str, str]) -> DataFrame:
    """Increase of each counter over the whole period: max - min of its non-null values."""
    return df.groupBy(*keys).agg(*[(F.max(c) - F.min(c)).alias(o) for o, c in counters.items()])


def total_positive(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Σ max(col, 0) / 1000 / 60 per series: watt-minutes above zero as kWh; 0 without values."""
    total = F.coalesce(F.sum(clip_lower(col)), F.lit(0.0)) / 1000 / 60
    return df.groupBy(*keys).agg(total.alias(out))


def order_by_time(df: DataFrame, keys: Sequence[str], time: str = "time") -> DataFrame:
    """Present a series in time order (a global sort; use only for output)."""
    return df.orderBy(*keys, time)
