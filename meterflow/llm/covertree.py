"""Exact near-duplicate vectors by dual traversal of cover trees.

Vectors with equal labels are compared by cosine. On unit vectors that is a
distance, so two groups whose centres lie further apart than their covering
radii and the threshold distance together hold no pair. The vectors of a label
are cut into blocks around centres; pairs of blocks that pass this test are
compared in one task each, by trees whose levels halve the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.arrays import map_batches
from meterflow.llm.links import components
from meterflow.session import materialize

THRESHOLD = 0.98

#: Vectors in a block, and centres that all executors get at most (about).
BLOCK = 2_000
MOST_CENTRES = 4_096

#: Vectors that are compared directly instead of being divided further.
LEAF = 64

#: Added to distance bounds against rounding.
SLACK = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision, scaled to length 1."""
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares of very large or small values leave the range
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


class Node:
    """Vectors around a centre, and children whose radius is at most half as large."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows, self.centre = rows, points[rows[0]]
        away = _distance(points[rows], self.centre)
        self.radius, self.children = float(away.max()), []
        if len(rows) <= LEAF or self.radius < SLACK:
            return
        left, parts = rows, []
        while len(left):
            near = _distance(points[left], points[left[0]]) <= self.radius / 2
            parts.append(left[near])
            left = left[~near]
            if len(parts) > len(rows) // LEAF + 1:  # too scattered to gain from halves
                return
        self.children = [Node(points, part) for part in parts]


def _distance(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(-1))


def close_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of `x` and of `y` (unit vectors) whose cosine reaches the threshold."""
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    waiting = [(Node(x, np.arange(len(x))), Node(y, np.arange(len(y))))]
    while waiting:
        a, b = waiting.pop()
        if np.sqrt(((a.centre - b.centre) ** 2).sum()) > a.radius + b.radius + reach:
            continue
        if a.children and (a.radius >= b.radius or not b.children):
            waiting += [(child, b) for child in a.children]
        elif b.children:
            waiting += [(a, child) for child in b.children]
        else:
            i, j = np.nonzero(x[a.rows] @ y[b.rows].T >= threshold)
            yield a.rows[i], b.rows[j]


def _joined(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches over the pairs (i, j)."""
    label = ids.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, before[i])
        if (label == before).all():
            return label


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block: label, number, ids, copies and vectors as bytes, centre and radius."""
    total = nodes.count()
    share = min(1.0 / BLOCK, MOST_CENTRES / max(total, 1))
    chosen = nodes.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) < share * (1 << 30)).select("label", "id", "vector").collect()
    centres: dict[int, np.ndarray] = {}
    for label in {r.label for r in chosen}:
        centres[label] = unit(np.array([r.vector for r in sorted(chosen, key=lambda r: r.id) if r.label == label]))
    shared = nodes.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, cell = batch.column("label").to_numpy(), np.zeros(len(batch), np.int32)
            for label in np.unique(labels):
                if label in shared.value:
                    rows = np.flatnonzero(labels == label)
                    points = unit(np.array(batch.column("vector").take(pa.array(rows)).to_pylist()))
                    cell[rows] = (points @ shared.value[label].T).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=[*batch.schema.names, "cell"])

    placed = materialize(map_batches(nodes.select("label", "id", "copies", "vector"), assign, "label long, id long, copies long, vector array<double>, cell int"))
    parts = placed.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    placed = placed.join(parts, ["label", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        points = unit(np.array(frame["vector"].tolist()))
        centre = points.mean(0)
        return pd.DataFrame(
            {
                "label": frame["label"].iloc[:1],
                "block": [int(frame["id"].min())],
                "ids": [frame["id"].to_numpy(np.int64).tobytes()],
                "copies": [frame["copies"].to_numpy(np.int64).tobytes()],
                "points": [points.tobytes()],
                "centre": [centre.tolist()],
                "radius": [float(_distance(points, centre).max())],
            }
        )

    schema = "label long, block long, ids binary, copies binary, points binary, centre array<double>, radius double"
    return materialize(placed.groupBy("label", "cell", "part").applyInPandas(pack, schema))


def near_duplicates(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """Return (key, ``n_links``, ``component_id``, ``kept``) for every row.

    Rows link if their labels are equal and not null and the cosine of their
    vectors reaches the threshold. Null and zero vectors, and vectors with
    null or non-finite components, link with nothing. Equal vectors are
    compared once and counted as often as they occur.
    """
    usable = F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    nodes = materialize(rows.where("usable").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    blocks = _blocks(nodes)

    gap = F.sqrt(F.aggregate(F.zip_with("a_centre", "b_centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    side = lambda name, columns: blocks.select("label", *[F.col(c).alias(f"{name}_{c}") for c in columns])
    outline = ["block", "centre", "radius"]
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK
    close = side("a", outline).join(side("b", outline), "label").where("a_block <= b_block").where(gap <= F.col("a_radius") + F.col("b_radius") + reach)
    held = ["block", "ids", "copies", "points"]
    tasks = close.select("label", "a_block", "b_block").join(side("a", held), ["label", "a_block"]).join(side("b", held), ["label", "b_block"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                value = lambda name, kind=np.int64: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                ids, copies = (np.concatenate([value(f"a_{c}"), value(f"b_{c}")]) for c in ("ids", "copies"))
                n, same = len(value("a_ids")), batch.column("a_block")[row].as_py() == batch.column("b_block")[row].as_py()
                x, y = value("a_points", np.float64).reshape(n, -1), value("b_points", np.float64).reshape(len(ids) - n, -1)
                links, found = np.zeros(len(ids), np.int64), []
                for i, j in close_pairs(x, y, threshold):
                    if same:
                        i, j = i[i != j], j[i != j]
                    np.add.at(links, i, copies[n + j])
                    if not same:
                        np.add.at(links, n + j, copies[i])
                    found.append((i, j if same else n + j))
                i, j = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found, strict=True) if found else ((), ())))
                reached, linked = _joined(ids, i, j), np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(reached[linked]), pa.array(links[linked])], names=["a", "b", "links"])

    found = materialize(map_batches(tasks.repartition("a_block", "b_block"), compare, "a long, b long, links long"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = components(found.select("a", "b"))
    nodes = nodes.join(counts, "id", "left").join(joined, F.col("id") == F.col("node"), "left")
    nodes = nodes.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.where("usable").join(nodes, ["label", "vector"]).select("id", "n_links", "component_id")
    out = out.union(rows.where("not usable").select("id", F.lit(0).cast("long"), "id"))
    return out.select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
