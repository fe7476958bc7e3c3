"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a word budget. Its whole passes over all documents come
first; the fraction that is left is drawn without replacement: a document's
key is exponential with its quality weight as rate, and documents are taken in
key order until their words fill the budget.

The order is never materialized. Keys are cut into ranges of a bounded number
of documents; range totals show in which range the budget runs out, and only
that range is sorted. The outcome is one row per source, small enough to join
to the documents without moving their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import materialize

WORD = r"[^\x20\x09-\x0D]++"

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)

#: A source is used this many times at most.
MOST_PASSES = 3

#: Documents per range of sampling keys.
RANGE_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Number of words, which ASCII white space separates; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Quality weight from 0.5 to 1: how much of the text's first-class content is letters.

    Runs of symbols and digits mark boilerplate and extraction debris.
    """
    odd = F.coalesce(F.regexp_count(text, F.lit(r"[^\p{L}\s]")), F.lit(0))
    return F.lit(1.0) - F.least(F.lit(0.5), odd / F.greatest(F.char_length(text), F.lit(1)))


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Append ``target`` to rows of (source, source_size): weighted shares of all sizes, each capped.

    What a capped source cannot take is shared anew by weight among the
    others. So every open source has the same target per unit of weight, and
    in order of cap / weight the capped sources come first.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    rows = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_passes))
    rows = rows.withColumn("fill", F.col("cap") / F.col("weight"))
    before = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    rows = rows.withColumn("level", level)
    water = F.min(F.when(F.col("fill") >= F.col("level"), F.struct("fill", "level"))).over(everything)["level"]
    return rows.withColumn("target", F.least(F.col("cap"), F.coalesce(water, F.col("fill")) * F.col("weight"))).drop("cap", "fill", "level", "weight")


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[int, ...] = WEIGHTS,
    most_passes: int = MOST_PASSES,
    seed: int = 17,
) -> DataFrame:
    """Append ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats counted) to `docs`.

    A document is taken once per whole pass over its source. The document on
    which the budget runs out gives its last pass only the words that are
    left, so that sources meet their targets. Reruns agree, as the keys come
    from a hash of the id and the seed. Null sources form a source of their
    own; null and empty texts have size 0 and are never taken. Rows that share
    an id are drawn together.
    """
    uniform = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    own = ("size", "source_size", "target", "taken")
    rows = docs.drop(*[c for c in docs.columns if c.lower() in own])
    sized = rows.withColumn("size", word_count(F.col(text))).withColumn("_draw", -F.log(uniform) / letter_share(F.col(text)))
    small = materialize(sized.select(F.col(source).alias("source"), F.col(key).alias("key"), "size", F.col("_draw").alias("draw")))

    totals = small.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    plan = source_targets(totals, weights, most_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("passes", passes).withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    plan = materialize(plan.withColumn("ranges", F.ceil(F.col("n") / RANGE_ROWS)).withColumnRenamed("source", "of"))

    # rates lie in 0.5 to 1, so this spreads keys over the ranges at no more than twice the even density
    spread = F.floor((1 - F.exp(-F.col("draw") / 2)) * F.col("ranges"))
    ranged = small.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("range", spread)
    sums = ranged.groupBy("of", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    upto = Window.partitionBy("of").orderBy("range")
    sums = sums.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    last = sums.where("before < rest and before + words >= rest").select(F.col("of").alias("cut_of"), F.col("range").alias("cut_range"), "before")
    inside = ranged.join(last, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("range") == F.col("cut_range")))
    upto = Window.partitionBy("of").orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("left", F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(upto), F.lit(0)))
    cut = inside.where("left > 0 and left <= size").select(F.col("of").alias("cut_of"), F.col("draw").alias("cut_draw"), F.col("key").alias("cut_key"), "left")
    plan = materialize(plan.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of", "n", "ranges"))
    plan = plan.select(F.struct("*").alias("_plan"))

    order = F.struct(F.col("_draw"), F.col(key))
    of = lambda name: F.col(f"_plan.{name}")
    edge = F.struct(of("cut_draw"), of("cut_key"))
    more = F.when(of("cut_draw").isNull(), 0).when(order < edge, F.col("size")).when(order == edge, of("left")).otherwise(0)
    out = sized.join(plan, F.col(source).eqNullSafe(of("of")))
    taken = (of("passes") * F.col("size") + more).cast("long")
    return out.select(*rows.columns, "size", of("source_size"), of("target"), taken.alias("taken"))
