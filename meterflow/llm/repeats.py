"""Finding passages that occur before, in any number of documents, without comparing documents.

A window is a number of consecutive units (words or bytes). Equal windows
share their anchor, the short run of units in them with the least hash. So

1. every run of windows with one anchor is listed, and anchors that occur once
   in the corpus are dropped;
2. the passage under each remaining run is sent to the shard of its anchor,
   where a matcher tells which of its windows start earlier, too;
3. the answers return to their documents as spans.

An anchor may occur in a third of all documents. Its passages are dealt over
several shards. Windows that are the first of their shard are then compared
across shards by a digest of their content; repeated ones are few by then.

Whole copies of an earlier text take no part in this: all their windows repeat,
and none of them tells anything about other texts that the first copy doesn't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.arrays import map_batches, sliding_min, slices, span_hashes
from meterflow.session import materialize

#: Passages with one anchor that one shard takes.
SHARD_PASSAGES = 1_000

#: Passages that a matcher gets at a time; groups are never divided.
BATCH_PASSAGES = 8_000

#: End of a span that reaches to the end of its text.
OPEN = 1 << 62

#: Units of `data`: start and end of each, number of the first of each text (and their count), a hash of each.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class Passages:
    """Passages in shards: sorted by anchor, then by place. `at` is where in its passage the anchor is."""

    group: np.ndarray
    document: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    at: np.ndarray
    text: list[bytes]

    @property
    def offsets(self) -> np.ndarray:
        """Number of each passage's first window among all windows (and their count)."""
        return np.concatenate([[0], np.cumsum(self.windows)])


#: Tells for each window of some passages whether an equal one starts earlier.
Matcher = Callable[[Passages], np.ndarray]


def runs(units: Units, data: np.ndarray, offsets: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, number of windows, place of the anchor, its hash."""
    _, _, first, hashes = units(data, offsets)
    empty = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    if len(hashes) < window:
        return empty
    places = np.arange(len(hashes) - anchor + 1)
    grams = span_hashes(hashes, places, places + anchor)
    bits = np.uint64(len(grams).bit_length())
    least = sliding_min((grams >> bits << bits) | places.astype(np.uint64), window - anchor + 1)
    least = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + window <= first[1:][text])
    if not len(inside):
        return empty
    text, least = text[inside], least[inside]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])]))
    text, start, at = text[new], inside[new] - first[text[new]], least[new]
    return text, start, np.diff([*new, len(inside)]), at - first[text], grams[at]


def _occurrences(docs: DataFrame, units: Units, window: int, anchor: int) -> DataFrame:
    """Every run of windows: anchor, document and ``place``, which packs first window, windows and anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for row, data, offsets in slices(batch.column("body")):
                text, start, count, at, key = runs(units, data, offsets, window, anchor)
                place = (start << 20) | (count << 10) | (at - start)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[row + text]), pa.array(place)], names=["key", "id", "place"])

    return map_batches(docs, run, "key long, id long, place long")


def _passages(chosen: DataFrame, units: Units, window: int) -> DataFrame:
    """The bytes under each chosen run, with the number of its shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("runs")
            for row, data, offsets in slices(batch.column("body")):
                start, end, first, _ = units(data, offsets)
                rows = lists.slice(row, len(offsets) - 1)
                owner = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
                fields = rows.flatten()
                key, place, copies = (fields.field(k).to_numpy() for k in range(3))
                low, count = (place >> 20) + first[owner], (place >> 10) & 1023
                fits = low + count + window - 1 <= first[owner + 1]  # rows that share an id may differ in text
                key, place, copies, owner, low, count = (x[fits] for x in (key, place, copies, owner, low, count))
                raw, left, right = data.tobytes(), start[low].tolist(), end[low + count + window - 2].tolist()
                text = pa.array([raw[a:b] for a, b in zip(left, right, strict=True)], pa.binary())
                ids = batch.column("id").take(pa.array(row + owner))
                shard = np.where(copies > SHARD_PASSAGES, ids.to_numpy() % (copies // SHARD_PASSAGES + 1) + 1, 0)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(shard), ids, pa.array(place), text], names=["key", "shard", "id", "place", "passage"])

    return map_batches(chosen.select("id", "body", "runs"), run, "key long, shard long, id long, place long, passage binary")


def _window_codes(passages: Passages, rows: np.ndarray, windows: np.ndarray, window: int, split: bool) -> list[bytes]:
    """Digests of the content of single windows."""
    codes, held, parts = [], -1, []
    for row, k in zip(rows.tolist(), windows.tolist(), strict=True):
        if row != held:
            held, parts = row, passages.text[row].split() if split else passages.text[row]
        part = parts[k : k + window]
        codes.append(blake2b(b" ".join(part) if split else part, digest_size=16).digest())
    return codes


def _copies(docs: DataFrame) -> DataFrame:
    """Return (``copy_id``, ``copied``): documents whose text a smaller id has, too, with the hashes of those texts."""
    codes = docs.select("id", F.xxhash64("body", F.lit(1)).alias("h1"), F.xxhash64("body", F.lit(2)).alias("h2"))
    firsts = codes.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = codes.join(firsts, ["h1", "h2"]).where("id <> first")
    return materialize(later.groupBy(F.col("id").alias("copy_id")).agg(F.collect_set("h1").alias("copied")))


def mark_repeats(docs: DataFrame, key: str, text: str, units: Units, matcher: Matcher, window: int, anchor: int, split: bool) -> DataFrame:
    """Return (``id``, ``body``, ``spans``) for every row: the units of its text that repeated windows cover.

    A window is repeated if an equal one starts earlier: in a document with a
    smaller id, or before it in the same one. Spans are (start, end), sorted,
    and null where there are none, as for rows without id or text; that of a
    whole copy has an open end. Rows that share an id count as one document.
    `split` tells that units are words.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    whole = "id is not null and body is not null"
    copies = _copies(rows.where(whole))
    copy = F.coalesce(F.array_contains("copied", F.xxhash64("body", F.lit(1))), F.lit(False))
    docs = rows.where(whole).join(copies, F.col("id") == F.col("copy_id"), "left").select("id", "body", copy.alias("copy"))
    single = docs.where("not copy").select("id", "body")
    found = _occurrences(single, units, window, anchor)
    repeated = found.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    chosen = found.join(repeated, "key").groupBy("id").agg(F.collect_list(F.struct("key", "place", "copies")).alias("runs"))
    passages = _passages(single.join(chosen, "id"), units, window)
    passages = passages.repartition("key", "shard").sortWithinPartitions("key", "shard", "id", "place")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            group = np.cumsum(np.concatenate([[0], np.any([np.diff(table.column(c).to_numpy()) != 0 for c in ("key", "shard")], axis=0)]))
            place, shard = table.column("place").to_numpy(), table.column("shard").to_numpy()
            block = Passages(group, table.column("id").to_numpy(), place >> 20, (place >> 10) & 1023, place & 1023, table.column("passage").to_pylist())
            again = matcher(block)
            owner = np.repeat(np.arange(len(place)), block.windows)
            number = np.arange(len(owner)) - block.offsets[owner]
            hits = np.flatnonzero(again)
            new = np.concatenate([[True], (np.diff(hits) != 1) | (np.diff(owner[hits]) != 0)])[: len(hits)]
            heads = hits[new]
            tails = hits[np.append(np.flatnonzero(new)[1:], len(hits)) - 1] if len(hits) else hits
            starts = block.first[owner]
            yield _spans(block.document[owner[heads]], starts[heads] + number[heads], starts[tails] + number[tails] + window, None)
            open_ = np.flatnonzero(~again & (shard[owner] > 0))
            codes = _window_codes(block, owner[open_], number[open_], window, split)
            low = starts[open_] + number[open_]
            yield _spans(block.document[owner[open_]], low, low + window, codes)

    spans = map_batches(passages, match, "id long, start long, end long, code binary")
    # a digest occurs once per shard at most; spans without one have their id as code and stand for themselves
    across = Window.partitionBy("code").orderBy("id", "start")
    spans = spans.withColumn("place", F.rank().over(across)).where("octet_length(code) = 8 or place > 1")
    spans = spans.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    # every join deals out the same rows by id, so that texts move once
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(OPEN).alias("end")))
    marked = docs.join(spans, "id", "left").select("id", "body", F.when(F.col("copy"), everything).otherwise(F.col("spans")).alias("spans"))
    return marked.union(rows.where(f"not ({whole})").withColumn("spans", F.lit(None)))


def _spans(ids: np.ndarray, start: np.ndarray, end: np.ndarray, codes: list[bytes] | None) -> pa.RecordBatch:
    own = pa.Array.from_buffers(pa.binary(8), len(ids), [None, pa.py_buffer(ids.astype(np.int64).tobytes())])
    codes = own.cast(pa.binary()) if codes is None else pa.array(codes, pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start), pa.array(end), codes], names=["id", "start", "end", "code"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole (key, shard) groups from sorted rows; repeated rows come once."""

    def ready(rows: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(rows)
        same = np.all([np.diff(table.column(c).to_numpy()) == 0 for c in ("key", "shard", "id", "place")], axis=0)
        return table.filter(pa.array(np.concatenate([[True], ~same])))

    held, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += len(batch)
        if size < BATCH_PASSAGES:
            continue
        table = pa.Table.from_batches(held)
        key, shard = table.column("key").to_numpy(), table.column("shard").to_numpy()
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (shard[1:] != shard[:-1])) + 1
        done = 0
        while len(later := cuts[cuts >= done + BATCH_PASSAGES]) or (len(cuts) and cuts[-1] > done):
            end = int(later[0] if len(later) else cuts[-1])
            yield ready(table.slice(done, end - done).to_batches())
            done = end
        held, size = table.slice(done).to_batches(), len(table) - done
    if size:
        yield ready(held)


def covered(spans: list[tuple[int, int]], length: int, window: int) -> np.ndarray:
    """Which of `length` units lie in any of the spans; none if no window fits."""
    change = np.zeros(length + 1, np.int64)
    if len(spans) and length >= window:
        start, end = np.minimum(np.asarray(spans).reshape(-1, 2), length).T
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
    return np.cumsum(change)[:length] > 0
