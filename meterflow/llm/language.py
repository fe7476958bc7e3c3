"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes. In a context,
a symbol seen n times of N, with D distinct symbols, has probability
n / (N + D); the rest, D / (N + D), is the escape to the context one byte
shorter, whose seen symbols are excluded. Statistics are frozen after the fit,
so the code length of every (context, byte) is worked out once, and scoring a
text is a sum over its bytes. The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.arrays import add_columns, slices

UNDETERMINED = "und"

#: Bytes of distinct training texts per language that the fit reads; more add little to contexts of three bytes.
SAMPLE_BYTES = 1_000_000

#: Characters of a text that are drawn together, so that long texts cannot leave a language without any.
PIECE = 8_000

#: Entries (contexts x symbols) that each language has in the table sent to executors, 4 bytes each.
TABLE_ENTRIES = 1_000_000

ORDER = 3

#: Bytes of text that are scored together; each takes about 50 bytes of memory, and 12 more for each language.
SCORED_BYTES = 1 << 18


@dataclass
class LanguageModel:
    """Code lengths in nats: `cost[context * symbols + symbol]` holds one value per language."""

    languages: list[str]
    symbols: int
    symbol: np.ndarray
    context: np.ndarray
    cost: np.ndarray

    def lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text under each language."""
        total = np.zeros((len(data) + 1, len(self.languages)))
        np.cumsum(self.cost[_positions(self, data, offsets)], axis=0, dtype=np.float64, out=total[1:])
        return total[offsets[1:]] - total[offsets[:-1]]


def _contexts(symbols: np.ndarray, offsets: np.ndarray, order: int, n: int, pad: int) -> np.ndarray:
    """Number of the `order` symbols before each position, in base n; `pad` stands before each text."""
    code = np.zeros(len(symbols), np.int64)
    for back in range(order, 0, -1):
        shifted = np.full(len(symbols), pad, np.int64)
        shifted[back:] = symbols[:-back]
        for k in range(back):
            at = offsets[:-1] + k
            shifted[at[at < len(symbols)]] = pad
        code = code * n + shifted
    return code


def _positions(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    symbols, n = model.symbol[data], model.symbols
    return model.context[_contexts(symbols, offsets, ORDER, n, int(model.symbol[0x20]))] * np.int64(n) + symbols


def sample_texts(labelled: DataFrame, text: str, lang: str, sample_bytes: int = SAMPLE_BYTES) -> list[tuple[str, str]]:
    """Distinct pieces of texts in the order of their hashes, until each language has `sample_bytes`.

    Copies of a piece count once, so that a text which fills a third of the
    table neither crowds out others nor reaches the driver more than once.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null and text != ''")
    rows = rows.select("lang", F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("text"))
    rows = rows.withColumn("h", F.xxhash64("text"))
    sizes = rows.groupBy("lang", "h").agg(F.max(F.octet_length("text")).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    # twice the bytes are drawn, as the draw may fall short of its mean; what is too much goes below
    share = F.least(F.lit(1.0), F.lit(2.0 * max(sample_bytes, 100 * PIECE)) / F.col("n"))
    chosen = rows.join(F.broadcast(sizes.select("lang", share.alias("share"))), "lang")
    chosen = chosen.where(F.pmod(F.xxhash64("h"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    taken, texts = {}, []
    for r in sorted(chosen.select("lang", F.xxhash64("h").alias("order"), "text").distinct().collect()):
        if taken.get(r.lang, 0) < sample_bytes:
            taken[r.lang] = taken.get(r.lang, 0) + len(r.text.encode())
            texts.append((r.lang, r.text))
    return sorted(texts)


def fit(texts: list[tuple[str, str]], table_entries: int = TABLE_ENTRIES) -> LanguageModel | None:
    """Build the context trees of (language, text) pairs; None without any."""
    if not texts:
        return None
    languages = sorted({lang for lang, _ in texts})
    corpora = []
    for lang in languages:
        raw = [t.encode() for x, t in texts if x == lang]
        corpora.append((np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])))
    used = np.unique(np.concatenate([[0x20], *[np.unique(d) for d, _ in corpora]]))
    n, symbol = len(used) + 1, np.full(256, len(used), np.int64)  # the last symbol stands for bytes never seen
    symbol[used] = np.arange(len(used))
    pad, room = int(symbol[0x20]), max(1, table_entries // n)

    cost = np.full((1, n, len(languages)), 1 / n)
    parents = np.zeros(1, np.int64)  # row of each context of the order before
    rows = 0
    for order in range(ORDER + 1):
        codes = [_contexts(symbol[d], o, order, n, pad) for d, o in corpora]
        seen, count = np.unique(np.concatenate(codes), return_counts=True)
        if len(seen) > room - rows and order:  # the most frequent contexts stay; the others use their shorter one
            seen = np.sort(seen[np.argsort(-count, kind="stable")[: max(0, room - rows)]])
        table = np.empty((len(seen), n, len(languages)))
        shorter = parents[seen % n ** max(order - 1, 0)] if order else np.zeros(len(seen), np.int64)
        for k, (data, _) in enumerate(corpora):
            at = np.minimum(np.searchsorted(seen, codes[k]), max(len(seen) - 1, 0))
            kept = seen[at] == codes[k] if len(seen) else np.zeros(len(codes[k]), bool)
            hits = np.bincount(at[kept] * n + symbol[data][kept], minlength=len(seen) * n).reshape(len(seen), n)
            total, distinct = hits.sum(1, keepdims=True), (hits > 0).sum(1, keepdims=True)
            low = np.where(hits > 0, 0, cost[shorter, :, k])
            escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1) / np.maximum(low.sum(1, keepdims=True), 1e-12)
            table[:, :, k] = np.where(hits > 0, hits / np.maximum(total + distinct, 1), low * escape)
        # every context of this order: its own row, or that of its shorter context
        where = parents[np.arange(n**order) % n ** max(order - 1, 0)] if order else np.zeros(1, np.int64)
        base = 0 if order == 0 else len(cost)
        where[seen] = base + np.arange(len(seen))
        cost = table if order == 0 else np.concatenate([cost, table])
        parents, rows = where, len(cost)
    np.maximum(cost, 1e-12, out=cost)  # in place, as the table is the largest thing the driver holds
    np.log(cost, out=cost)
    flat = np.negative(cost, out=cost).astype(np.float32).reshape(-1, len(languages))
    return LanguageModel(languages, n, symbol, parents.astype(np.int32), flat)


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1), from the whole text.

    ``score`` is the share of the best language when code lengths are read as
    likelihoods. A null text, or one without a letter, is ``und`` with score 0;
    so is every text if nothing was learned.
    """
    flagged = docs.withColumn("_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    if model is None:
        return flagged.drop("_letters").withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        m, best, score = shared.value, [], []
        for _, data, offsets in slices(batch.column(text), SCORED_BYTES):
            lengths = m.lengths(data, offsets)
            best.append(lengths.argmin(1))
            score.append(1 / np.exp(np.minimum(lengths.min(1, keepdims=True) - lengths, 0)).sum(1))
        letters = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
        best, score = (np.concatenate(x) if x else np.zeros(0) for x in (best, score))
        names = np.array([*m.languages, UNDETERMINED], dtype=object)
        return [pa.array(names[np.where(letters, best, -1).astype(int)], pa.string()), pa.array(np.where(letters, score, 0.0))]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return add_columns(flagged, compute, fields).drop("_letters")
