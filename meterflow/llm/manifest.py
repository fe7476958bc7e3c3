"""Merkle manifest of a table: one digest for all its rows, and a proof for each.

Rows are leaves of one hash tree per group; the roots of these trees are the
leaves of a last one. The trees are worked out by time-forward processing: a
node's digest is a message to its parent, and messages wait in a queue ordered
by the parent's place in the trees. Each step takes the lowest level out of the
queue, and puts the digests of its parents in. The queue is external: it is a
table in the shared checkpoint folder, ordered by Spark's sorted shuffle, so no
task or driver ever holds a tree. A sweep in reverse order then hands every
node what its ancestors' proofs have in common, down to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import materialize

#: Consecutive nodes that have one parent.
FANOUT = 16

#: Columns that a leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over the values, each written as its length in bytes, a colon and its text; null is a dash."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Append ``at``, the row's place in its group from 0, and ``n``, the size of the group.

    Rows are dealt out by ranges of group and order, so a large group is spread
    over many tasks. Only one count per task and group is added up.
    """
    order = [F.col(group).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_run", F.shiftright("_row", 33))
    runs = placed.groupBy(F.col(group).alias("_group"), F.col("_run").alias("_of")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy("_group")
    before = F.sum("_size").over(whole.orderBy("_of")) - F.col("_size")
    runs = runs.select("_group", "_of", (before - F.col("_first")).alias("_shift"), F.sum("_size").over(whole).alias("n"))
    joined = placed.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_run") == F.col("_of")))
    return joined.select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("at"), "n")


def _above(n: Column) -> Column:
    """Nodes on the next level of a tree; 0 above its root."""
    return F.when(n > 1, F.ceil(n / FANOUT)).otherwise(F.lit(0)).cast("long")


def _forward(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above `nodes` (``tree``, ``n``, ``at``, ``digest``), and the ``digest`` of each tree's root."""
    levels, roots = [], nodes.where("n = 1")
    while True:
        parent = [F.col("tree"), _above(F.col("n")).alias("n"), F.floor(F.col("at") / FANOUT).alias("at")]
        received = nodes.where("n > 1").groupBy(*parent).agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("children"))
        received = received.withColumn("children", F.col("children.digest"))
        level = materialize(received.withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        if level.isEmpty():
            return levels, roots.select("tree", "digest")
        levels.append(level)
        nodes = level.drop("children")
        roots = roots.unionByName(nodes.where("n = 1"))


def _reverse(nodes: DataFrame, levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """Append ``root`` and ``path`` to `nodes`: the siblings left and right of it and of each ancestor, upwards.

    `top` has ``root`` and ``path`` as they go on above the root of each ``tree``.
    """
    top = top.select(F.col("tree").alias("_tree"), F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_at"), F.lit(None).cast("array<string>").alias("_children"), "root", F.col("path").alias("_path"))
    place = (F.col("at") % FANOUT).cast("int")
    beside = F.struct(
        F.array_join(F.slice("_children", F.lit(1), place), "").alias("left"), F.array_join(F.slice("_children", place + 2, F.lit(FANOUT)), "").alias("right")
    )
    path = F.when(F.col("_children").isNull(), F.col("_path")).otherwise(F.concat(F.array(beside), "_path")).alias("path")
    messages = top
    for level in [*reversed(levels), nodes]:
        key = (F.col("tree") == F.col("_tree")) & (_above(F.col("n")) == F.col("_n")) & (F.floor(F.col("at") / FANOUT) == F.col("_at"))
        told = level.join(messages, key).select(*level.columns, "root", path)
        if level is not nodes:
            messages = top.unionByName(told.select(*[F.col(c).alias(f"_{c}") for c in ("tree", "n", "at", "children", "path")], "root"))
    return told


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda digest, x: F.sha2(F.concat(x["left"], digest, x["right"]), 256))


def manifest(docs: DataFrame, key: str = "doc_id", group: str = "source", covered: tuple[str, ...] = COVERED, extra: dict[str, Column] | None = None) -> tuple[DataFrame, str | None]:
    """Return one row per row of `docs`, and the root over all of them (None without rows).

    Columns: the key, ``leaf``, ``subroot`` (root of the group's tree) and
    ``path`` (for each level, the digests ``left`` and ``right`` of the node,
    joined). `extra` adds columns worked out from the same rows. Groups stand
    in bytewise order, null first; so do leaves by key. Rows that share a key
    stand in order of their digests; equal rows have equal digests, and any of
    them has one of their places. `fold(leaf, path)` gives the root.
    """
    extra = extra or {}
    leaves = docs.select(F.col(key).alias("_key"), F.col(group).alias("_of_group"), leaf_digest([F.col(c) for c in covered]).alias("digest"), *[c.alias(f"_extra_{name}") for name, c in extra.items()])
    leaves = materialize(leaves)
    groups = materialize(_numbered(leaves.select(F.col("_of_group").alias("name")).distinct().withColumn("all", F.lit(0)), "all", ["name"]))
    numbered = _numbered(leaves, "_of_group", ["_key", "digest"])
    own = groups.select("name", F.col("at").alias("tree"))
    nodes = materialize(numbered.join(own, F.col("_of_group").eqNullSafe(F.col("name"))).drop("name", "_of_group"))

    levels, subroots = _forward(nodes.select("tree", "n", "at", "digest"))
    members = materialize(subroots.join(groups.select(F.col("at").alias("tree"), F.col("at"), "n"), "tree").select(F.lit(0).cast("long").alias("tree"), "n", "at", "digest"))
    upper, root = _forward(members)
    start = docs.sparkSession.createDataFrame([(0, "", [])], f"tree long, root string, path {_PATH}")
    top = _reverse(members, upper, start).select(F.col("at").alias("tree"), F.col("digest").alias("root"), "path")
    out = _reverse(nodes, levels, materialize(top))
    found = root.first()
    columns = [F.col("_key").alias(key), F.col("digest").alias("leaf"), F.col("root").alias("subroot"), "path", *[F.col(f"_extra_{name}").alias(name) for name in extra]]
    return out.select(*columns), found and found["digest"]


def tampering_report(docs: DataFrame, key: str = "doc_id", text: str = "text", every: int = 5) -> DataFrame:
    """Check the proofs of all rows after the text of some was changed on purpose.

    Where `every` divides the CRC-32 of the key, the text's capital letters A-Z
    become small. Each row's root is worked out anew from its leaf as it is now
    and the proof made before; ``verified`` tells whether it is still the root.
    A row without a key, or without capitals, is not changed. Columns: the key,
    ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``, ``verified``.
    """
    changed = [F.translate(c, CAPITALS, CAPITALS.lower()) if c == text else F.col(c) for c in COVERED]
    now = F.when(F.crc32(F.col(key).cast("string")) % every == 0, leaf_digest(changed))
    rows, root = manifest(docs, key, extra={"now": now})
    proof = F.array_join(F.transform("path", lambda x: F.concat(x["left"], x["right"])), "")
    folded = rows.select(key, "leaf", "subroot", F.lit(root).cast("string").alias("root"), F.sha2(proof, 256).alias("proof_sha256"), fold(F.coalesce("now", "leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
