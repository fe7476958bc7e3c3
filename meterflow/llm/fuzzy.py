"""Fingerprints of documents by context-triggered piecewise hashing.

A rolling hash of eight bytes cuts a text wherever it ends in enough zero
bits, so an edit moves only the cuts around it. Each piece gives one
character. The block size doubles until at most 64 characters are needed, and
a second signature is made at twice that size; fingerprints are compared by
edit distance at a size that both have.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.arrays import add_columns, map_batches, mix, span_hashes

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
MOST_LETTERS = 64

#: Rows of a range of ids that one task compares with their successors at a time.
RANGE_ROWS = 5_000

_CODES = np.frombuffer(LETTERS.encode(), np.uint8)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def fingerprint(text: str) -> str:
    """``block size:signature:signature at twice the size``; the empty text has empty signatures."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return "1::"
    rolling = np.concatenate([np.zeros(7, np.uint64), _BYTE[data]])
    for width in (1, 2, 4):
        rolling = rolling[width:] + rolling[:-width] * np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
    rolling = mix(rolling)
    cuts, block, signatures = np.arange(len(data)), 1, []
    while len(signatures) < 2:
        if len(cuts) < MOST_LETTERS:
            ends = np.unique(np.append(cuts + 1, len(data)))
            pieces = span_hashes(data, np.append(0, ends[:-1]), ends)
            signatures.append(_CODES[pieces >> np.uint64(58)].tobytes().decode())
        if len(signatures) < 2:
            cuts = cuts[(rolling[cuts] & np.uint64(block)) == 0]
            block *= 2
    return f"{block // 2}:{signatures[0]}:{signatures[1]}"


def edit_distances(pairs: list[tuple[str, str]]) -> np.ndarray:
    """Levenshtein distances of strings of up to 64 letters, all pairs at once.

    A column of the distance table fits into two 64-bit words per pair: the
    places where it rises and where it falls.
    """
    n, one = len(pairs), np.uint64(1)
    sizes = np.array([[len(a), len(b)] for a, b in pairs]).reshape(n, 2)
    codes = np.zeros((2, n, MOST_LETTERS), np.uint8)
    for k in range(2):
        for row, pair in enumerate(pairs):
            codes[k, row, : len(pair[k])] = np.frombuffer(pair[k].encode(), np.uint8)
    places, rows = np.zeros((n, 128), np.uint64), np.arange(n)
    for i in range(MOST_LETTERS):
        inside = rows[i < sizes[:, 0]]
        places[inside, codes[0, inside, i]] |= np.uint64(1 << i)
    rises, falls = np.full(n, ~np.uint64(0)), np.zeros(n, np.uint64)
    last, distance = np.maximum(sizes[:, 0] - 1, 0).astype(np.uint64), sizes[:, 0].copy()
    for j in range(int(sizes[:, 1].max(initial=0))):
        same = places[rows, codes[1, :, j]]
        down = (((same & rises) + rises) ^ rises) | same
        up, lower = falls | ~(down | rises), rises & down
        change = ((up >> last) & one).astype(np.int64) - ((lower >> last) & one).astype(np.int64)
        distance += np.where(j < sizes[:, 1], change, 0)
        up, side = (up << one) | one, same | falls
        rises, falls = (lower << one) | ~(side | up), up & side
    return np.where(sizes[:, 0] == 0, sizes[:, 1], distance)


def likeness(pairs: list[tuple[str, str]]) -> np.ndarray:
    """Likeness (0 to 1) of pairs of fingerprints; 0 if their block sizes are not compatible."""
    compared, owners = [], []
    for k, (a, b) in enumerate(pairs):
        a, b = ({int(size) << i: s for i, s in enumerate(rest)} for size, *rest in (a.split(":"), b.split(":")))
        for size in a.keys() & b.keys():
            compared.append((a[size], b[size]))
            owners.append(k)
    longest = np.array([max(len(a), len(b), 1) for a, b in compared])
    out = np.zeros(len(pairs))
    if compared:
        np.maximum.at(out, owners, 1 - edit_distances(compared) / longest)
    return out


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Append the fingerprint of each whole text; null counts as empty."""
    return add_columns(docs, lambda batch: [pa.array([fingerprint(t.as_py() or "") for t in batch.column(text)], pa.string())], [T.StructField(name, T.StringType())])


def splice(text: str, other: str) -> str:
    """`text` with its second half replaced by as many characters from the start of `other`."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare each text with the next one by key, and with a splice of both.

    Returns the key, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. The last row is
    followed by the first. Null keys come first; rows with equal keys follow
    each other by text.

    Texts move once: ids are cut into ranges, and each range also gets the
    first row of the next one.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("id"), F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = max(1, rows.count() // RANGE_ROWS)
    firsts = rows.select("id").repartitionByRange(ranges, "id").groupBy(F.spark_partition_id()).agg(F.min("id").alias("id")).collect()
    starts = np.unique(np.array([r.id for r in firsts], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            part = np.searchsorted(starts, ids, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part), pa.array(np.zeros(len(ids), bool))], names=["id", "key", "text", "part", "ahead"])
            first = np.flatnonzero(starts[part] == ids)
            if len(first):
                again = batch.take(pa.array(first))
                before = (part[first] - 1) % len(starts)
                yield pa.RecordBatch.from_arrays([*again.columns, pa.array(before), pa.array(np.ones(len(first), bool))], names=["id", "key", "text", "part", "ahead"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for start in range(0, len(batch), 500):
                current, following, edited = [], [], []
                piece = batch.slice(start, 500)
                for k, value, ahead in zip(piece.column("key").to_pylist(), piece.column("text"), piece.column("ahead").to_pylist(), strict=True):
                    value = value.as_py()
                    row = (k, value, fingerprint(value), ahead)
                    if held and not held[3]:
                        spliced = splice(held[1], value)
                        current.append((held[0], len(held[1]), held[2]))
                        following.append(row[2])
                        edited.append((sha256(spliced.encode()).hexdigest(), fingerprint(spliced)))
                    held = row
                own = [c[2] for c in current]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([c[0] for c in current], pa.int64()),
                        pa.array([c[1] for c in current], pa.int64()),
                        pa.array([e[0] for e in edited], pa.string()),
                        pa.array(own, pa.string()),
                        pa.array([e[1] for e in edited], pa.string()),
                        pa.array(likeness(list(zip(own, (e[1] for e in edited), strict=True)))),
                        pa.array(likeness(list(zip(own, following, strict=True)))),
                    ],
                    names=names,
                )

    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    dealt = map_batches(rows, deal, "id long, key long, text string, part long, ahead boolean")
    dealt = dealt.repartition("part").sortWithinPartitions("part", "ahead", "id", "text")
    types = ["long", "long", "string", "string", "string", "double", "double"]
    return map_batches(dealt, compare, ", ".join(f"`{n}` {t}" for n, t in zip(names, types, strict=True)))
