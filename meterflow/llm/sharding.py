"""Dealing documents into shards of near equal bytes by minimax contiguous partition.

Documents with equal texts form one group, which stays together. Groups stand
in order of a hash of their text, large ones first. The smallest capacity for which a greedy
pass fits all groups into the shards is found by binary search, and the shards
are cut where that pass cuts.

The driver never sees all groups. It gets the total of each hash range, a
bounded number, and then the single groups of only those ranges in which some
pass of the search makes a cut.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate, zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import materialize

SHARDS = 16

#: Number of hash ranges whose totals the driver reads.
RANGES = 1 << 16

#: Ranges on either side of a cut that are opened with it.
NEAR = 32

#: Groups above this part of an even shard stand first, so that small ones even out what they leave.
FINE = 256

#: Documents numbered by one task.
SLOT_ROWS = 20_000


class _Atoms:
    """Prefix sums over ordered ranges, some of which are opened to their single groups."""

    def __init__(self, totals: dict[int, int]):
        self.parts = {r: [(r, None if r >= 0 else (), n)] for r, n in totals.items()}
        self.refresh()

    def refresh(self) -> None:
        self.atoms = [x for r in sorted(self.parts) for x in sorted(self.parts[r])]
        self.upto = [0, *accumulate(x[2] for x in self.atoms)]

    def cuts(self, capacity: int, shards: int) -> tuple[bool, list[int]]:
        """Whether a greedy pass fits all atoms, and the atom each of its shards starts with."""
        starts = [0]
        for _ in range(shards):
            end = bisect_right(self.upto, self.upto[starts[-1]] + capacity) - 1
            if end == len(self.atoms):
                return True, starts
            starts.append(end)
        return False, starts

    def search(self, shards: int) -> tuple[list[int], set[int]]:
        """Starts for the smallest capacity that fits, and the closed ranges that may still change it.

        Those are the ranges between the cuts of the smallest capacity that
        fits and those of the largest that does not. With none left closed,
        both passes cut as they would over single groups, so the capacity is
        the least possible.
        """
        low, high = -(-self.upto[-1] // shards), self.upto[-1]
        (_, best), short = self.cuts(high, shards), []
        while low <= high:
            middle = (low + high) // 2
            fits, starts = self.cuts(middle, shards)
            if fits:
                best, high = starts, middle - 1
            else:
                short, low = starts, middle + 1
        hit = {k for k in best[1:] + short[1:] if self.atoms[k][1] is None}
        if not hit:
            return best, set()
        # an opened range moves the cuts after it a little, so neighbours are opened with it
        spans = [(min(x), max(x)) for x in zip_longest(best[1:], short[1:], fillvalue=0) if min(x)] + [(k, k) for k in hit]
        return best, {a[0] for x, y in spans for a in self.atoms[max(0, x - NEAR) : y + NEAR + 1] if a[1] is None}


def shard(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """Return (key, ``size``, ``text_crc32``, ``shard``, ``slot``) for every row of `docs`.

    ``size`` is the UTF-8 length plus 1, ``slot`` numbers the rows of a shard
    from 0 without gaps. Null texts count as one group of size 1 a row. Shards
    may stay empty if there are fewer groups than shards; a single group
    larger than an even share fills a shard of its own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), F.xxhash64(F.col(text), F.lit(1)).alias("h1"), F.xxhash64(F.col(text), F.lit(2)).alias("h2")
    )
    rows = materialize(rows.withColumn("range", F.shiftrightunsigned("h1", 64 - (RANGES.bit_length() - 1)).cast("int")))
    groups = rows.groupBy("range", "h1", "h2").agg(F.sum("size").alias("size"))
    counted = rows.groupBy("range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    totals = {r["range"]: r["size"] for r in counted}
    # at most shards * FINE groups can be this large
    large = groups.where(F.col("size") > sum(totals.values()) // (shards * FINE)).collect()
    if large:
        first = {(g.h1, g.h2): k - len(large) for k, g in enumerate(sorted(large, key=lambda g: (-g["size"], g.h1, g.h2)))}
        for g in large:
            totals[g["range"]] -= g["size"]
        totals |= {first[g.h1, g.h2]: g["size"] for g in large}
        places = docs.sparkSession.createDataFrame([(*k, v) for k, v in first.items()], "h1 long, h2 long, own int")
        rows = rows.join(F.broadcast(places), ["h1", "h2"], "left").withColumn("range", F.coalesce("own", "range")).drop("own")
        groups = rows.groupBy("range", "h1", "h2").agg(F.sum("size").alias("size"))
    atoms = _Atoms({r: n for r, n in totals.items() if n})
    while True:
        starts, closed = atoms.search(shards)
        if not closed:
            break
        for r in closed:
            atoms.parts[r] = []
        for g in groups.where(F.col("range").isin(sorted(closed))).collect():
            atoms.parts[g["range"]].append((g["range"], (g.h1, g.h2), g["size"]))
        atoms.refresh()

    edges = [(atoms.atoms[s][0], *(atoms.atoms[s][1] or (-(1 << 63), -(1 << 63)))) for s in starts if s < len(atoms.atoms)]
    order = F.struct("range", "h1", "h2")
    number = F.lit(-1)
    for edge in edges:
        at = F.struct(F.lit(edge[0]).cast("int").alias("range"), F.lit(edge[1]).cast("long").alias("h1"), F.lit(edge[2]).cast("long").alias("h2"))
        number = number + F.when(order >= at, 1).otherwise(0)
    # rows of a shard are numbered in parts of bounded size, whose counts give each part its first slot
    parts = max(1, sum(r["n"] for r in counted) // SLOT_ROWS)
    placed = rows.withColumn("shard", number.cast("int")).withColumn("part", F.pmod(F.xxhash64(key, "h1"), F.lit(parts)))
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    first = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(key, "h1", "h2"))
    placed = placed.withColumn("within", within).join(first, ["shard", "part"])
    return placed.select(key, "size", "text_crc32", "shard", (F.col("first") + F.col("within") - 1).cast("long").alias("slot"))
