"""Product quantization of vectors: each part of a vector becomes a number of its codebook.

Codebooks are learned by Lloyd's rounds over all vectors, in whole numbers. A
round only does what can have changed. A part whose entry stayed where it was
keeps its exact distance, and is compared with the entries that moved; a part
whose entry moved is compared with all. Both give the nearest entry, the lower
number if several are as near, just as comparing everything would.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.arrays import map_batches
from meterflow.session import materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6

#: Components are multiplied by this and rounded down.
SCALE = 4096

#: Whole numbers beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def assign(vectors: np.ndarray, books: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> None:
    """Bring `code` and `distance` (vectors x parts) up to date after the entries in `moved` (parts x entries) moved.

    `vectors` has (vectors x parts x width) whole numbers, `books` (parts x
    entries x width). A code of -1 has no distance yet.
    """
    for part, book in enumerate(books):
        if not moved[part].any():
            continue
        values, own = vectors[:, part], code[:, part]
        stale = (own < 0) | moved[part][own]
        fixed, active = np.flatnonzero(~stale), np.flatnonzero(moved[part])
        for rows, entries in ((np.flatnonzero(stale), np.arange(len(book))), (fixed, active)):
            if not len(rows):
                continue
            to = ((values[rows, None, :] - book[entries]) ** 2).sum(2)
            best = to.argmin(1)
            near, entry = to[np.arange(len(rows)), best], entries[best]
            if rows is fixed:
                closer = (near < distance[rows, part]) | ((near == distance[rows, part]) & (entry < own[rows]))
                rows, near, entry = rows[closer], near[closer], entry[closer]
            code[rows, part], distance[rows, part] = entry, near


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(0, values.size + 1, values.shape[1] or 1, dtype=np.int32) if values.shape[1] else np.zeros(len(values) + 1, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()).cast(kind))


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """`rows` with ``code`` and ``distance`` brought up to date.

    Each task adds one row that has only ``sums``: for each entry the number of its parts, then their sums.
    """
    parts, entries, width = books.shape
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, schema = np.zeros((parts, entries, 1 + width), np.int64), None
        for batch in batches:
            vectors = _matrix(batch.column("vector"), parts * width, np.int64).reshape(-1, parts, width)
            code, distance = _matrix(batch.column("code"), parts, np.int64), _matrix(batch.column("distance"), parts, np.int64)
            assign(vectors, books, moved, code, distance)
            for part in range(parts):
                sums[part, :, 0] += np.bincount(code[:, part], minlength=entries)
                np.add.at(sums[part, :, 1:], code[:, part], vectors[:, part])
            new = {"code": _lists(code, pa.int32()), "distance": _lists(distance, pa.int64()), "sums": pa.nulls(len(batch), pa.list_(pa.int64()))}
            out = pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in names], names=names)
            schema = out.schema
            yield out
        if schema is not None:
            yield pa.RecordBatch.from_arrays([_lists(sums.reshape(1, -1), pa.int64()) if f.name == "sums" else pa.nulls(1, f.type) for f in schema], schema=schema)

    return map_batches(rows, run, T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]))


def _updated(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's mean over its parts, rounded down; entries without parts stay."""
    parts, entries, width = books.shape
    added = rows.where("sums is not null").select(F.posexplode("sums").alias("at", "value"))
    total = {r["at"]: int(r["value"]) for r in added.groupBy("at").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("value")).collect()}
    sums = np.array([total.get(k, 0) for k in range(parts * entries * (1 + width))], object).reshape(parts, entries, 1 + width)
    new = books.copy()
    for part, entry in np.argwhere(sums[:, :, 0] > 0):
        new[part, entry] = [int(x) // int(sums[part, entry, 0]) for x in sums[part, entry, 1:]]
    return new


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", carry: tuple[str, ...] = ("label",), parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Return (key, `carry`, ``code``, ``distance``) for each usable vector, and the codebooks (parts x entries x width).

    ``code`` and ``distance`` are arrays with one value per part. Null vectors
    and those with null or non-finite components are left out. Codebooks start
    as the vectors with the smallest keys (null last, ties by the vector); with
    fewer vectors than entries they are smaller. Vectors shorter than the
    longest, or than the next multiple of `parts`, count as filled up with
    zeros. Rows that share a key are vectors of their own.
    """
    value = F.col(vector)
    usable = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    longest = vectors.where(usable).agg(F.max(F.size(value)).alias("n")).first()["n"] or 0
    width = -(-longest // parts)
    whole = F.transform(value, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    filled = F.concat(whole, F.array_repeat(F.lit(0), F.lit(parts * width) - F.size(value)))
    rows = vectors.where(usable).select(
        F.col(key).alias("_key"), *[F.col(c).alias(f"_carry_{c}") for c in carry], filled.alias("vector"),
        F.array_repeat(F.lit(-1), parts).alias("code"), F.array_repeat(F.lit(0).cast("long"), parts).alias("distance"), F.lit(None).cast("array<long>").alias("sums"),
    )
    first = rows.orderBy(F.col("_key").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)
    if len(first):
        for _ in range(rounds):
            rows = materialize(_assigned(rows.where("sums is null"), books, moved))
            new = _updated(rows, books)
            moved, books = (new != books).any(2), new
        rows = _assigned(rows.where("sums is null"), books, moved).where("sums is null")
    return rows.select(F.col("_key").alias(key), *[F.col(f"_carry_{c}").alias(c) for c in carry], "code", "distance"), books


def compression_report(vectors: DataFrame, key: str = "vec_id", label: str = "label") -> DataFrame:
    """Code and error of each usable vector, the error of all that share its label, and a digest of the codebooks."""
    rows, books = compress(vectors, key, carry=(label,))
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b)
    rows = materialize(rows.select(key, label, code.alias("code"), error.alias("error")))
    totals = rows.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = rows.join(totals, F.col(label).eqNullSafe(F.col("_label")))
    return joined.select(key, "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
