"""Near-duplicate documents by ProbMinHash signatures of word shingles.

A shingle of weight w sends arrivals at rate w to random registers of its
document's signature; each register keeps the shingle that arrives first. Once
a shingle's next arrival comes after the latest entry of a full signature, it
cannot win a register any more and stops. Two signatures agree in a register
with the probability Jaccard similarity of the documents. All shingles of a
document weigh the same here, however often they occur, which makes this the
Jaccard similarity of the sets, by which links are judged.

Documents that agree in a whole band of registers are candidates. Within such
a bucket each text is compared with two others first, its hub and a random one.
Where that leaves several classes in a bucket, texts with the same shared
passages are represented by the smallest of them, and representatives are
compared if they share a rare passage. What counts as rare is widened until no
pair that was not compared can reach the threshold. So a template that fills a
bucket costs no comparison of all its texts, and closer pairs among them are
found. Links are the pairs whose exact Jaccard similarity of shingles reaches
the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.arrays import map_batches, mix, row_runs, slices, span_hashes, words
from meterflow.llm.links import components
from meterflow.session import materialize

#: Words per shingle; a shorter text is one shingle.
SHINGLE = 5
THRESHOLD = 0.8

#: At similarity 0.8 a pair shares one of 24 bands of 5 registers with probability 0.9999.
BANDS = 24
BAND_ROWS = 5

#: A passage in more texts than this does not make two of them candidates at first; each round widens it by the factor.
RARE = 32
WIDER = 8

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (number of the text, hash), by text and hash."""
    start, end, first = words(data, offsets)
    count = np.diff(first)
    width = np.minimum(count, size)
    number = np.repeat(np.arange(len(count)), np.maximum(count - width + 1, 0) * (count > 0))
    at = np.arange(len(number)) - np.searchsorted(number, number) + first[:-1][number]
    hashes = span_hashes(span_hashes(data, start, end), at, at + width[number])
    order = np.lexsort((hashes, number))
    number, hashes = number[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (number[1:] != number[:-1]) | (hashes[1:] != hashes[:-1])
    return number[new], hashes[new]


def signatures(number: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures (texts x registers) of weighted elements, all texts at once."""
    earliest = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time, step = np.zeros(len(hashes)), 0
    while len(hashes):
        draw = mix(hashes + np.uint64((2 * step + 1) * int(_GOLDEN) % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights
        at = number * registers + (mix(draw ^ _GOLDEN) % np.uint64(registers)).astype(np.int64)
        better = np.flatnonzero(time < earliest[at])
        better = better[np.argsort(-time[better], kind="stable")]  # the earliest is written last
        earliest[at[better]], winner[at[better]] = time[better], hashes[better]
        alive = time < earliest.reshape(texts, registers).max(1)[number]
        number, hashes, weights, time = number[alive], hashes[alive], weights[alive], time[alive]
        step += 1
    return winner.reshape(texts, registers)


def bands(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Return (``id``, ``h1``, ``h2``, ``bands``): a digest of each text, and band hashes; none without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for whole in batches for rows in row_runs(whole)):
            lists = []
            for _, data, offsets in slices(batch.column("text")):
                number, hashes = shingles(data, offsets)
                found = signatures(number, hashes, np.ones(len(hashes)), len(offsets) - 1, BANDS * BAND_ROWS)
                found = found.reshape(-1, BANDS, BAND_ROWS)
                code = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), found.shape[:2])
                for k in range(BAND_ROWS):
                    code = mix(code * _GOLDEN + found[:, :, k])
                filled = np.isin(np.arange(len(found)), number)
                ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(code[filled].view(np.int64).ravel())))
            column = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("h1"), batch.column("h2"), column], names=["id", "h1", "h2", "bands"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(text, F.lit(1)).alias("h1"), F.xxhash64(text, F.lit(2)).alias("h2"), F.col(text).alias("text"))
    return map_batches(rows, run, "id long, h1 long, h2 long, bands array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
                common = len(np.intersect1d(x, y, assume_unique=True)) if min(len(x), len(y)) >= threshold * max(len(x), len(y)) else 0
                keep.append(common >= threshold * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return map_batches(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y"), run, "a long, b long")


def _shingle_sets(docs: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for whole in batches for rows in row_runs(whole)):
            sets = []
            for _, data, offsets in slices(batch.column("text")):
                number, hashes = shingles(data, offsets)
                ends = np.searchsorted(number, np.arange(len(offsets)))
                sets += [hashes[a:b].view(np.int64).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
    return map_batches(rows, run, "id long, shingles binary")


def _elements(sets: DataFrame) -> DataFrame:
    """One row (``id``, ``shingle``) for each shingle of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, one in zip(batch.column("id").to_pylist(), batch.column("shingles"), strict=True):
                found = np.frombuffer(one.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number)), pa.array(found)], names=["id", "shingle"])

    return map_batches(sets.select("id", "shingles"), run, "id long, shingle long")


def _unsettled(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The texts (``id``, ``class``) in buckets (``band``, ``code``) that hold several classes."""
    rows = rows.join(found.select(F.col("node").alias("id"), "component"), "id", "left").withColumn("class", F.coalesce("component", "id")).drop("component")
    mixed = rows.groupBy("band", "code").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    return rows.join(mixed.select("band", "code"), ["band", "code"], "left_semi").select("id", "class").distinct()


def _common(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``common``, the weight of the parts that both texts of a pair (``a``, ``b``) hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = []
            for x, y, weights in zip(batch.column("x"), batch.column("y"), batch.column("weights"), strict=True):
                _, at, _ = np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True, return_indices=True)
                common.append(int(weights.values.to_numpy()[at].sum()))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(common, pa.int64())], names=["a", "b", "common"])

    x = texts.select(F.col("id").alias("a"), F.col("parts.list").alias("x"), F.col("parts.weight").alias("weights"))
    y = texts.select(F.col("id").alias("b"), F.col("parts.list").alias("y"))
    return map_batches(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y", "weights"), run, "a long, b long, common long")


def _shared_parts(entries: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Texts (``id``, ``class``, ``size``) with the ``parts`` they share with others, if those can reach the threshold.

    Entries (``id``, ``part``, ``weight``) held by exactly the same texts become
    one part, so a passage counts as one however long it is.
    """
    lists = entries.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("list")).where("n > 1")
    merged = entries.join(lists, "part").groupBy("id", "n", "list").agg(F.sum("weight").alias("weight"))
    parts = merged.groupBy("id").agg(F.sum("weight").alias("shared"), F.sort_array(F.collect_list(F.struct("n", "list", "weight"))).alias("parts"))
    return parts.join(texts, "id").where(F.col("shared") >= F.col("size") * threshold - 1e-6)


def _remaining_links(texts: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) that join all of `texts` (``id``, ``class``) which a chain of similar texts joins.

    Texts that share the same parts with others differ only in what nobody
    else has. The smallest of them is at least as similar to any other text as
    they are, so it stands for them: only such representatives are compared, by
    the rarest parts they have in common. Then parts that were rare enough to
    be compared are left out, and the rest is merged and represented anew.

    At the end each text gets the partner that leaves it most room: the size up
    to which a text with its parts is linked. If that partner is too far, all are.
    """
    reach = 1 + 1 / threshold
    texts = sets.join(texts, "id").select("id", "class", (F.octet_length("shingles") / 8).cast("long").alias("size"))
    entries = _elements(sets.join(texts, "id", "left_semi")).select("id", F.col("shingle").alias("part"), F.lit(1).cast("long").alias("weight"))
    levels, rare = [], RARE
    while True:
        level = materialize(_shared_parts(entries, texts, threshold).withColumn("h1", F.xxhash64("parts")).withColumn("h2", F.xxhash64("parts", F.lit(1))))
        if level.isEmpty():
            break
        alike = level.groupBy("h1", "h2").agg(F.min(F.struct("size", "id")).alias("least"), F.min("class").alias("low"), F.max("class").alias("high"))
        members = materialize(level.select("id", "size", "shared", "class", "h1", "h2").join(alike, ["h1", "h2"]).drop("h1", "h2"))
        # a representative of several classes has none, so that it is compared with all
        chosen = members.where("id = least.id").select("id", F.when(F.col("low") == F.col("high"), F.col("low")).alias("class"))
        chosen = level.drop("class").join(chosen, "id")

        upto = F.sum("part.weight").over(Window.partitionBy("id").orderBy("part.n", "part.list")) - F.col("part.weight")
        keys = chosen.select("id", "class", "size", "shared", F.explode("parts").alias("part")).withColumn("before", upto)
        keys = keys.where((F.col("part.n") <= rare) & (F.col("before") <= F.col("shared") - F.ceil(F.col("size") * threshold - 1e-6)))
        keys = keys.select("id", "class", "size", "part.list", (F.col("shared") - F.col("before")).alias("left"))
        x, y = keys.alias("x"), keys.alias("y")
        # nothing before the first common part is common, so the rest has to be enough
        close = F.least("x.left", "y.left") * reach >= F.col("x.size") + F.col("y.size") - 1e-6
        apart = F.coalesce(F.col("x.class") != F.col("y.class"), F.lit(True))
        pairs = x.join(y, (F.col("x.list") == F.col("y.list")) & (F.col("x.id") < F.col("y.id")) & apart & close)
        pairs = _common(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), level)
        sizes = lambda name: members.select(F.col("id").alias(name), F.col("size").alias(f"{name}_size"))
        pairs = pairs.join(sizes("a"), "a").join(sizes("b"), "b").where(F.col("common") * reach >= F.col("a_size") + F.col("b_size") - 1e-6)
        levels.append((members, materialize(pairs)))

        texts = chosen.select("id", "class", "size")
        entries = chosen.select("id", F.explode("parts").alias("part")).where(F.col("part.n") > rare).select("id", F.col("part.list").alias("part"), "part.weight")
        rare *= WIDER

    # empty tables made by Spark itself; rows from Python, even none, would start further Python workers that stay
    none = texts.sparkSession.range(0)
    best = none.selectExpr("id", "cast(null as struct<room: double, partner: long>) as best")
    links = none.selectExpr("id as a", "id as b")
    room = lambda common, size, partner: F.struct((F.col(common) * reach - F.col(size)).alias("room"), F.col(partner).alias("partner"))
    for members, pairs in reversed(levels):
        ways = pairs.select(F.col("a").alias("id"), room("common", "b_size", "b").alias("best"))
        ways = ways.union(pairs.select(F.col("b").alias("id"), room("common", "a_size", "a").alias("best"))).union(best)
        ways = ways.groupBy("id").agg(F.max("best").alias("best"))
        others = members.where("id <> least.id")
        within = others.select("id", room("shared", "least.size", "least.id").alias("best"))
        second = others.groupBy(F.col("least.id").alias("id")).agg(F.max(room("shared", "size", "id")).alias("best"))
        through = others.select(F.col("id").alias("member"), F.col("least.id").alias("id")).join(ways, "id").select(F.col("member").alias("id"), "best")
        best = materialize(ways.union(within).union(second).union(through).groupBy("id").agg(F.max("best").alias("best")))
        near = best.join(members.select("id", "size"), "id").where(F.col("size") <= F.col("best.room") + 1e-6)
        links = links.union(pairs.select("a", "b")).union(near.select("id", "best.partner"))
    return links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Return (``id``, ``class_id``) for every row: the smallest id of its class of near duplicates.

    Equal texts are in one class and are compared once. Null texts and texts
    without words link with nothing. A null id stays alone, with a null class.
    Rows that share an id share a class.
    """
    signed = materialize(bands(docs, key, text))
    distinct = signed.where("size(bands) > 0 and id is not null").groupBy("h1", "h2").agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    entries = distinct.select(F.col("first").alias("id"), F.posexplode("bands").alias("band", "code"))
    shared = entries.groupBy("band", "code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialize(entries.join(shared, ["band", "code"]))

    # the text that shares most buckets is closest to the others: edits of one text agree less with each other
    weight = members.groupBy("id").agg(F.sum("n").alias("weight"))
    ranked = members.join(weight, "id")
    hubs = ranked.groupBy("band", "code").agg(
        F.max(F.struct("weight", -F.col("id"), "id"))["id"].alias("hub"), F.min(F.struct(F.xxhash64("id", "band"), "id"))["id"].alias("other")
    )
    placed = materialize(members.join(hubs, ["band", "code"]).select("band", "code", "id", "hub", "other"))
    pairs = placed.select("id", "hub", "other").distinct()
    sets = materialize(_shingle_sets(docs, key, text, members.select("id").distinct()))
    ordered = lambda b: [F.least("id", b).alias("a"), F.greatest("id", b).alias("b")]
    first = pairs.where("id <> hub").select(*ordered("hub")).distinct()
    links = materialize(_verified(first, sets, threshold))

    # random partners are compared only where the hubs have not joined the two already
    found = components(links)
    side = lambda name: found.select(F.col("node").alias(name), F.col("component").alias(f"{name}_in"))
    rest = pairs.where("id <> other and other <> hub").select(*ordered("other")).distinct().join(first, ["a", "b"], "left_anti")
    rest = rest.join(side("a"), "a", "left").join(side("b"), "b", "left").where("not (a_in <=> b_in) or a_in is null").select("a", "b")
    more = materialize(_verified(rest, sets, threshold))
    if not more.isEmpty():
        links = links.union(more)
        found = components(links)
    rest = materialize(_unsettled(placed.where("id <> hub").select("band", "code", "id"), found))
    if not rest.isEmpty():
        found = components(links.union(_remaining_links(rest, sets, threshold)))

    firsts = signed.where("size(bands) > 0").groupBy("h1", "h2").agg(F.min("id").alias("first")).join(found, F.col("first") == F.col("node"), "left")
    firsts = firsts.select("h1", "h2", F.coalesce("component", "first").alias("class_id"))
    out = signed.select("id", F.when(F.size("bands") > 0, F.col("h1")).alias("h1"), "h2").join(firsts, ["h1", "h2"], "left")
    return out.select("id", F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"))
