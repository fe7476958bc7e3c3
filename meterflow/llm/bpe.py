"""Byte-level BPE encoding and decoding of whole texts.

Ordinary text is cut between a character that is no white space and white
space: no pre-token crosses such a place, so pieces encode independently. A
long stretch without white space, or of white space only, has no such place. It
is encoded by tree concatenation: its halves are encoded, in parallel where
cores are free, and a window around the join is encoded anew. The window grows
until it agrees with the tokens of both halves; what it holds then replaces
what they held there.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meterflow.llm.arrays import add_columns

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of unsplit text that are encoded at once; longer stretches are halved.
LEAF_CHARS = 4096

#: Tokens that a window must share with each half before it is trusted.
AGREE = 4

#: Characters that the split takes for white space; Python's own class has four control characters more.
SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _byte_of_character() -> dict[str, int]:
    """The alphabet of byte-level vocabularies: printable Latin-1 stands for itself, other bytes follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Codec:
    """Encodes and decodes with the vocabulary of a byte-level tokenizer file (JSON)."""

    def __init__(self, spec: str, leaf_chars: int = LEAF_CHARS):
        spec = json.loads(spec)
        letters = _byte_of_character()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in k): v for k, v in spec["model"]["vocab"].items() if k not in added}
        self.core = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.leaf = leaf_chars
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.long = re.compile(rf"[^{SPACE}]{{{leaf_chars + 1},}}|[{SPACE}]{{{leaf_chars + 1},}}")
        self.space = re.compile(rf"[{SPACE}]")
        self.ranks = ranks

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """For long stretches of white space only; few tables have any, and it takes as much memory as `core`."""
        return tiktoken.Encoding("white_space", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids; strings of added tokens in the text become those tokens."""
        if len(text) <= self.leaf or not self.long.search(text):
            return self.core.encode(text, allowed_special="all")
        ids, done = [], 0
        for found in self.special.finditer(text):
            ids += self._plain(text[done : found.start()]) + [self.core.encode_single_token(found[0])]
            done = found.end()
        return ids + self._plain(text[done:])

    def encode_array(self, text: str) -> np.ndarray:
        """As `encode`, as unsigned 32-bit integers."""
        if len(text) <= self.leaf:
            return self.core.encode_to_numpy(text, allowed_special="all")
        return np.array(self.encode(text), np.uint32)

    def _plain(self, text: str) -> list[int]:
        """Text without added tokens: long stretches by tree, what lies between them directly."""
        ids, done = [], 0
        for found in self.long.finditer(text):
            start, end = found.span()
            if self.space.match(text, start):
                end -= end < len(text)  # the last white space goes with what follows
                ids += self.core.encode_ordinary(text[done:start]) + self._tree(text[start:end], self.unsplit.encode_ordinary)
            else:
                while start > done and self.space.match(text, start - 1):  # the split of white space looks at what follows it
                    start -= 1
                ids += self.core.encode_ordinary(text[done:start]) + self._tree(text[start:end], self.core.encode_ordinary)
            done = end
        return ids + self.core.encode_ordinary(text[done:])

    def _tree(self, text: str, encode: Callable[[str], list[int]]) -> list[int]:
        parts = [encode(text[k : k + self.leaf]) for k in range(0, len(text), self.leaf)]
        while len(parts) > 1:
            joined = [self._join(a, b, encode) for a, b in zip(parts[::2], parts[1::2], strict=False)]
            parts = joined + parts[len(parts) - len(parts) % 2 :]
        return parts[0]

    def _join(self, left: list[int], right: list[int], encode: Callable[[str], list[int]]) -> list[int]:
        """Ids of the joined texts, from those of each."""
        width = 4 * AGREE
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            raw = self.core.decode_bytes(left[a:] + right[:b])
            try:
                window = encode(raw.decode())
            except UnicodeDecodeError:  # a window must not start or end inside a character
                window = []
            starts = a == 0 or window[:AGREE] == left[a : a + AGREE]
            ends = b == len(right) or window[-AGREE:] == right[b - AGREE : b]
            if window and starts and ends:
                return left[:a] + window + right[b:]
            if a == 0 and b == len(right):
                return window
            width *= 2

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, added tokens included; bytes that are no UTF-8 become U+FFFD."""
        return self.core.decode(ids, errors="replace")


@lru_cache(maxsize=2)
def shared_codec(spec: str) -> Codec:
    """The codec of a tokenizer file's text, made once in each Python worker."""
    return Codec(spec)


def read_spec(path: str) -> str:
    """The text of a tokenizer file on the driver."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, spec: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Append the token ids of each whole text; a null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = shared_codec(shared.value)
        coded = [np.array(codec.encode(t.as_py() or ""), np.int32) for t in batch.column(text)]  # lists of ints take nine times the room
        ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*coded, np.zeros(0, np.int32)])))]

    return add_columns(docs, compute, [T.StructField(ids, T.ArrayType(T.IntegerType()))])


def decode(docs: DataFrame, spec: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Append the text of each row's token ids; null ids give the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = shared_codec(shared.value)
        return [pa.array([codec.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in batch.column(ids)], pa.string())]

    return add_columns(docs, compute, [T.StructField(text, T.StringType())])


def round_trip(docs: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """Append counts and digests of each text's ids and of the text they decode to.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8. Ids stay in the Python
    worker, so nothing but the digests returns to Spark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        codec, rows = shared_codec(shared.value), []
        for value in batch.column(text):
            ids = codec.encode(value.as_py() or "")
            rows.append((len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()))
        counts, coded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
        return [pa.array(counts, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())]

    names = (("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType()))
    return add_columns(docs, compute, [T.StructField(*x) for x in names])
