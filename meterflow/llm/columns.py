"""Removing repeated byte strings, found by sorting suffixes column by column.

Passages that may repeat arrive in shards (see `repeats`), aligned at their
anchors. Going from the last column to the first, each round puts one byte
before the suffix of every passage. A stable sort by that byte turns the
order of the old suffixes into that of the new ones, as in a Burrows-Wheeler
transform of the collection, and the common prefixes of neighbours follow from
the old ones. Neighbours that share a whole window are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.arrays import BYTE_HASH, map_batches
from meterflow.llm.repeats import Passages, covered, mark_repeats

#: Bytes in a window, and in its anchor.
WINDOW = 100
ANCHOR = 24


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as units of repeats."""
    start = np.arange(len(data))
    return start, start + 1, offsets, BYTE_HASH[data]


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of values[low:high] for many non-empty ranges, from minima over powers of two."""
    width = high - low
    levels = np.frexp(width)[1] - 1
    table, out = values, np.empty(len(low), values.dtype)
    for level in range(int(levels.max(initial=-1)) + 1):
        if level:
            table = np.minimum(table[: -(1 << (level - 1))], table[1 << (level - 1) :])
        rows = np.flatnonzero(levels == level)
        out[rows] = np.minimum(table[low[rows]], table[high[rows] - (1 << level)])
    return out


def match_bytes(passages: Passages, window: int = WINDOW, anchor: int = ANCHOR) -> np.ndarray:
    """Whether each window starts earlier, too, in any of the passages."""
    n, before = len(passages.text), window - anchor
    sizes = np.array([len(t) for t in passages.text])
    shift = before - passages.at
    column = np.full((before + window, n), -1, np.int16)
    row = np.repeat(np.arange(n), sizes)
    column[shift[row] + np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row], row] = np.frombuffer(b"".join(passages.text), np.uint8)
    rank = np.empty(n, np.int64)
    rank[np.lexsort((passages.first, passages.document))] = np.arange(n)

    again, offsets = np.zeros(int(passages.windows.sum()), bool), passages.offsets
    order, common = np.arange(n), np.zeros(n, np.int16)  # common[i]: prefix that suffix i of the order shares with the one before
    for at in range(before + window - 1, -1, -1):
        symbol = column[at, order]
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        shared = np.zeros(n, np.int16)
        pairs = np.flatnonzero((symbol[1:] == symbol[:-1]) & (symbol[1:] >= 0)) + 1
        shared[pairs] = _least_between(common, moved[pairs - 1] + 1, moved[pairs] + 1) + 1
        order, common = order[moved], shared
        if at > before or not (common >= window).any():
            continue
        starts = np.flatnonzero(common < window)
        first = np.repeat(np.minimum.reduceat(rank[order], starts), np.diff([*starts, n]))
        late = order[rank[order] != first]
        again[offsets[late] + at - shift[late]] = True
    return again


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``) for every row: what is left without repeated strings.

    ``kept`` holds the bytes that stay, which may cut characters. Null and
    empty texts have none; a text shorter than a window, or without an id,
    stays whole.
    """
    rows = mark_repeats(docs, key, text, byte_units, match_bytes, WINDOW, ANCHOR, split=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, found in zip(batch.column("body"), batch.column("spans"), strict=True):
                raw = (value.as_py() or "").encode()
                if found.as_py():
                    gone = covered([(s["start"], s["end"]) for s in found.as_py()], len(raw), WINDOW)
                    left = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                    out.append((len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), left))
                else:
                    out.append((len(raw), 0, 0, raw))
            total, removed, count, left = zip(*out, strict=True) if out else ((), (), (), ())
            arrays = [pa.array(x, pa.int64()) for x in (total, removed, count)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays, pa.array(left, pa.binary())], names=names)

    names = [key, "n_bytes", "n_removed", "n_spans", "kept"]
    return map_batches(rows, cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")
