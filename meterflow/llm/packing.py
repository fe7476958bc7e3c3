"""Packing tokenized documents into as few training sequences as possible.

Documents longer than a sequence are cut. The pieces that leave room are dealt
into regions of bounded size, and a grouping genetic algorithm packs each. Its
genes are whole sequences: crossover injects well-filled sequences of one
packing into another, takes out the pieces that are there twice with the
sequences they were in, and puts the displaced ones where they fit best.
Several islands evolve each region apart and hand their best packing on.
Regions that a plain best fit packs with no sequence to spare are done at once.

What is in poorly filled sequences at the end is pooled over all regions and
packed again, so that only the last region has a sequence left half empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from meterflow.llm import bpe
from meterflow.llm.arrays import map_batches
from meterflow.session import materialize

#: Tokens of a sequence, and the token that ends each document.
CAPACITY = 2048
END = 0

#: Pieces that are packed together.
REGION = 4096

#: Regions that one task packs.
TASK_REGIONS = 16

#: Islands of each region, packings on an island, times that the best migrate, and crossovers in between.
ISLANDS = 3
POPULATION = 4
EPOCHS = 2
CROSSOVERS = 40

#: Sequences with more room than this part of them are packed again.
LOOSE = 0.02


def best_fit(items: np.ndarray, sizes: np.ndarray, bins: np.ndarray, room: list[int], capacity: int) -> None:
    """Put `items`, largest first, where each leaves the least room; a new bin if it fits nowhere. Fills `bins` and `room`."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for number, left in enumerate(room):
        if left:
            waiting[left].append(number)
            free |= 1 << left
    items = items[np.argsort(-sizes[items], kind="stable")]
    for item, size in zip(items.tolist(), sizes[items].tolist(), strict=True):
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            number = waiting[left].pop()
            if not waiting[left]:
                free ^= 1 << left
        else:
            left, number = capacity, len(room)
            room.append(capacity)
        bins[item], room[number] = number, left - size
        if left > size:
            waiting[left - size].append(number)
            free |= 1 << (left - size)


def _repaired(keep: np.ndarray, bins: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A packing that has the kept items where `bins` says and the others where they fit best."""
    out = np.full(len(sizes), -1)
    _, out[keep] = np.unique(bins[keep], return_inverse=True)
    room = (capacity - np.bincount(out[keep], sizes[keep])).astype(int).tolist() if keep.any() else []
    best_fit(np.flatnonzero(~keep), sizes, out, room, capacity)
    return out


def crossover(mother: np.ndarray, father: np.ndarray, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """The mother's packing with some of the father's well-filled bins in it."""
    filled = np.bincount(father, sizes)
    good = filled >= np.median(filled)
    injected = (good & (rng.random(len(filled)) < rng.uniform(0.1, 0.6)))[father]
    hit = np.zeros(mother.max() + 1, bool)
    hit[mother[injected]] = True  # they hold pieces that are now there twice
    rest = np.bincount(mother, sizes)
    hit |= rng.random(len(hit)) < 0.5 * (1 - rest / capacity)  # poorly filled bins are broken up, too
    child = np.where(injected, father + len(hit), mother)
    return _repaired(injected | ~hit[mother], child, sizes, capacity)


def cost(bins: np.ndarray, sizes: np.ndarray, capacity: int) -> float:
    """Bins used; of packings with equally many, the one with fuller and emptier bins costs less."""
    filled = np.bincount(bins, sizes) / capacity
    return len(filled) + 1 - float((filled**2).mean())


def least_bins(sizes: np.ndarray, capacity: int) -> int:
    """No packing needs fewer bins: by the sum of sizes, and by pieces of which no two fit together."""
    return max(-(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum()))


def evolve(population: list[np.ndarray], sizes: np.ndarray, capacity: int, rng: np.random.Generator, steps: int = CROSSOVERS) -> list[np.ndarray]:
    """The population, best first, after some crossovers; a child replaces the worst packing if it is better.

    A small population is filled up with newcomers: half of the pieces of the
    first packing stay where they are, the others go where they fit best.
    """
    newcomers = [_repaired(rng.random(len(sizes)) < 0.5, population[0], sizes, capacity) for _ in range(POPULATION - len(population))]
    population = [*population, *newcomers]
    ranked = sorted(((cost(b, sizes, capacity), k, b) for k, b in enumerate(population)), key=lambda x: x[:2])
    least = least_bins(sizes, capacity)
    for step in range(steps):
        if ranked[0][0] < least + 1:
            break
        mother, father = rng.choice(len(ranked), 2, replace=len(ranked) < 2)
        child = crossover(ranked[mother][2], ranked[father][2], sizes, capacity, rng)
        ranked.append((cost(child, sizes, capacity), len(population) + step, child))
        ranked.sort(key=lambda x: x[:2])
        if len(ranked) > POPULATION:
            ranked.pop()
    return [b for _, _, b in ranked]


def _rows(df: DataFrame, schema: str, make) -> DataFrame:
    """`make` turns each row (a dict of Arrow scalars) into a dict of values."""
    kinds = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = make({name: batch.column(n)[k] for n, name in enumerate(batch.schema.names)})
                yield pa.RecordBatch.from_pylist([row], kinds)

    return map_batches(df, run, schema)


def _numbers(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False)


def _packed_regions(regions: DataFrame, capacity: int, tasks: int) -> DataFrame:
    """Append ``bins``, the bin of each item, to regions (``region``, ``items``, ``sizes``)."""

    def start(row: dict) -> dict:
        sizes = _numbers(row["sizes"])
        bins = _repaired(np.zeros(len(sizes), bool), np.zeros(len(sizes), int), sizes, capacity)
        return {"region": row["region"].as_py(), "bins": bins.astype(np.int32), "done": bool(bins.max() + 1 == least_bins(sizes, capacity))}

    def island(row: dict) -> dict:
        sizes, own = _numbers(row["sizes"]), row["island"].as_py()
        rng = np.random.default_rng([row["region"].as_py(), own, row["epoch"].as_py()])
        found = [_numbers(b) for b in row["population"].values]
        found = evolve(found, sizes, capacity, rng)
        return {"region": row["region"].as_py(), "island": own, "population": [b.astype(np.int32) for b in found], "cost": cost(found[0], sizes, capacity)}

    started = materialize(_rows(regions.select("region", "sizes"), "region long, bins array<int>, done boolean", start))
    best = started.where("done").select("region", "bins")
    open_ = started.where("not done")
    if not open_.isEmpty():
        sizes = regions.select("region", "sizes")
        islands = open_.select("region", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.array("bins").alias("population"))
        for epoch in range(EPOCHS):
            ready = islands.join(sizes, "region").withColumn("epoch", F.lit(epoch)).repartition(ISLANDS * tasks, "region", "island")
            evolved = materialize(_rows(ready, "region long, island int, population array<array<int>>, cost double", island))
            elites = evolved.select("region", ((F.col("island") + 1) % ISLANDS).alias("island"), F.get("population", F.lit(0)).alias("elite"))
            islands = evolved.join(elites, ["region", "island"]).select("region", "island", F.concat("population", F.array("elite")).alias("population"))
        best = best.unionByName(evolved.groupBy("region").agg(F.min_by(F.get("population", F.lit(0)), F.struct("cost", "island")).alias("bins")))
    return regions.join(best, "region")


def pack(items: DataFrame, capacity: int = CAPACITY, region: int = REGION) -> DataFrame:
    """Return (``item``, ``sequence_id``, ``offset``) for items (``item`` long, ``size`` int).

    Item numbers must be unique and sizes from 1 to `capacity`. Offsets follow
    each other without gaps, longest item first. Reruns on the same items agree.
    """

    def place(row: dict) -> dict:
        sizes, bins = _numbers(row["sizes"]), _numbers(row["bins"])
        order = np.lexsort((-sizes, bins))
        ends = np.cumsum(sizes[order])
        first = np.searchsorted(bins[order], bins[order])
        offset = np.empty(len(sizes), np.int64)
        offset[order] = ends - sizes[order] - np.where(first > 0, ends[first - 1], 0)
        filled = np.bincount(bins, sizes)
        return {"region": row["region"].as_py(), "items": _numbers(row["items"]), "sizes": sizes, "bins": bins, "offset": offset, "loose": filled[bins] < (1 - LOOSE) * capacity}

    settled, turn, before = None, 0, None
    while True:
        count = items.count()
        regions = -(-count // region)
        tasks = -(-regions // TASK_REGIONS) or 1
        dealt = items.withColumn("region", F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(max(regions, 1)))).repartition(tasks, "region")
        gathered = dealt.groupBy("region").agg(F.sort_array(F.collect_list(F.struct("item", "size"))).alias("x"))
        gathered = materialize(gathered.select("region", F.col("x.item").alias("items"), F.col("x.size").alias("sizes")))
        kind = "region long, items array<long>, sizes array<int>, bins array<int>, offset array<long>, loose array<boolean>"
        placed = _rows(_packed_regions(gathered, capacity, tasks), kind, place)
        placed = materialize(placed.select("region", F.inline(F.arrays_zip("items", "sizes", "bins", "offset", "loose"))))
        again = regions > 1 and (before is None or count <= before // 2)  # where hardly anything fits together, more turns don't help
        number = (F.lit(turn) * F.lit(1 << 56) + F.col("region") * F.lit(1 << 14) + F.col("bins")).alias("sequence_id")
        done = (placed.where("not loose") if again else placed).select(F.col("items").alias("item"), number, "offset")
        settled = done if settled is None else settled.unionByName(done)
        if not again:
            return settled
        items, before, turn = placed.where("loose").select(F.col("items").alias("item"), F.col("sizes").alias("size")), count, turn + 1


def pieces(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The tokens of each document and its end, cut into pieces that fit a sequence.

    Columns: the key, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids``. Only documents longer than a sequence are cut; their
    first piece takes what is left over whole sequences. A null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()} | ({"ids": pa.list_(pa.int32())} if with_ids else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe.shared_codec(shared.value)
        for batch in batches:
            of, found = [], []
            for k, value in enumerate(batch.column("text")):
                ids = np.append(codec.encode_array(value.as_py() or ""), np.uint32(END)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)] if len(ids) > capacity else [0, len(ids)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    of.append(k)
                    found.append((piece, a, b - a, crc32(ids[a:b].tobytes()), *([ids[a:b].astype(np.int32)] if with_ids else [])))
            values = zip(*found, strict=True) if found else [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(of, pa.int64())), *[pa.array(v, t) for v, t in zip(values, kinds.values(), strict=True)]], names=["key", *kinds])

    schema = f"key {rows.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_batches(rows, run, schema).withColumnRenamed("key", key)


def pack_documents(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Return the `pieces` of all documents with the ``sequence_id`` and ``offset`` where each is packed.

    Whole sequences stay as they are; their ids are negative. Rows that share a
    key are packed as documents of their own. An empty table gives no rows.
    """
    cut = materialize(pieces(docs, spec, key, text, capacity, with_ids).withColumn("_item", F.monotonically_increasing_id()))
    whole = F.col("length") == capacity
    packed = pack(cut.where(~whole).select(F.col("_item").alias("item"), F.col("length").cast("int").alias("size")), capacity)
    placed = cut.where(~whole).join(packed, F.col("_item") == F.col("item")).drop("item")
    full = cut.where(whole).withColumns({"sequence_id": -F.col("_item") - 1, "offset": F.lit(0).cast("long")})
    return placed.unionByName(full).drop("_item")


def sequences(packed: DataFrame) -> DataFrame:
    """Put packed pieces together: (``sequence_id``, ``ids``), one row per training sequence."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))
