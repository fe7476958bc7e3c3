"""Texts as byte arrays: slices of Arrow batches, words, spans and their hashes, in numpy."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that numpy handles at a time; temporaries take up to about 40 times as much.
SLICE_BYTES = 1 << 18

#: True for the bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finisher of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def slices(column: pa.Array, at_most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, offsets of each text and the end) for runs of rows.

    A run has about `at_most` bytes; a longer text comes alone and whole. Null counts as empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + at_most, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def row_runs(batch: pa.RecordBatch, at_most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of equally many rows that have about `at_most` bytes on average; an empty batch stays one."""
    rows = max(1, batch.num_rows * at_most // max(batch.nbytes, 1))
    for first in range(0, max(batch.num_rows, 1), rows):
        yield batch.slice(first, rows)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end] for many spans; data holds bytes or 64-bit hashes.

    Prefix sums of a polynomial modulo 2^64, whose odd base has an inverse,
    give every span in constant time.
    """
    n = len(data)
    if len(_powers[0]) < n + 1:
        for k, base in enumerate((_STEP, _STEP_INVERSE)):
            row = np.full(max(n + 1, SLICE_BYTES), base)
            row[0] = 1
            _powers[k] = np.cumprod(row)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((BYTE_HASH[data] if data.dtype == np.uint8 else data) * _powers[0][:n], out=total[1:])
    return mix((total[end] - total[start]) * _powers[1][start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in `data`, and for each text the number of the first word (and their count)."""
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    return start, end, np.searchsorted(start, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """`df.mapInArrow` whose Python workers look for this library where the driver found it, too."""
    environment, home = df.sparkSession.sparkContext.environment, str(Path(__file__).resolve().parents[2])
    paths = [x for x in environment.get("PYTHONPATH", "").split(os.pathsep) if x]
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, home])
    return df.mapInArrow(run, schema)


def add_columns(docs: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], fields: list[T.StructField]) -> DataFrame:
    """Append columns that `compute` makes from runs of rows; input columns of the same names are replaced.

    Spark sends thousands of texts in a batch. What is made from them would take
    several times their size, in the Python worker and again where Spark reads it.
    """
    taken = {f.name.lower() for f in fields}
    base = docs.select(*[docs[c] for c in docs.columns if c.lower() not in taken])
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_runs(batch):
                yield pa.RecordBatch.from_arrays([*rows.columns, *compute(rows)], names=[*rows.schema.names, *names])

    return map_batches(base, run, T.StructType([*base.schema.fields, *fields]))
