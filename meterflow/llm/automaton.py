"""Removing repeated passages of words, found by suffix automata.

Passages that may repeat arrive in shards (see `repeats`). Each shard is a
reference: its passages are read in order of place through a suffix automaton
that grows with them. After each word the automaton knows the longest suffix
that it has read before; if that is as long as a window, the window repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.arrays import map_batches, span_hashes, words
from meterflow.llm.repeats import Passages, covered, mark_repeats

#: Words in a window, and in its anchor.
WINDOW = 20
ANCHOR = 8


def word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words as units of repeats."""
    start, end, first = words(data, offsets)
    return start, end, first, span_hashes(data, start, end)


class SuffixAutomaton:
    """All substrings of the sequences read so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _split(self, state: int, symbol: bytes, target: int) -> int:
        """The state for what `state` and `symbol` spell, taken out of `target` if that also stands for longer strings."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = len(self.next)
        self.next.append(self.next[target].copy())
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def read(self, sequence: list[bytes]) -> list[int]:
        """Add a sequence; for each symbol, the length of the longest suffix up to it that was there before."""
        known, last = [], 0
        for symbol in sequence:
            target = self.next[last].get(symbol)
            if target is not None:
                last = self._split(last, symbol, target)
                known.append(self.length[last])
                continue
            new, state = len(self.next), last
            self.next.append({})
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, symbol, self.next[state][symbol])
            known.append(self.length[self.link[new]])
            last = new
        return known


def match_words(passages: Passages, window: int = WINDOW) -> np.ndarray:
    """Whether each window was read before in its shard."""
    again, offsets = np.zeros(int(passages.windows.sum()), bool), passages.offsets.tolist()
    group, automaton, seen = -1, SuffixAutomaton(), set()
    for row, (owner, text) in enumerate(zip(passages.group.tolist(), passages.text, strict=True)):
        if owner != group:
            group, automaton, seen = owner, SuffixAutomaton(), set()
        if text in seen:  # a copy of a whole passage adds nothing to the automaton
            again[offsets[row] : offsets[row + 1]] = True
            continue
        seen.add(text)
        again[offsets[row] : offsets[row + 1]] = np.array(automaton.read(text.split())[window - 1 :]) >= window
    return again


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, ``n_words``, ``n_removed``, ``kept``) for every row: what is left without repeated windows.

    ``kept`` joins the words that stay by one space. Null and empty texts have
    no words; a text shorter than a window, or without an id, stays whole.
    """
    rows = mark_repeats(docs, key, text, word_units, match_words, WINDOW, ANCHOR, split=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, found in zip(batch.column("body"), batch.column("spans"), strict=True):
                parts = (value.as_py() or "").encode().split()
                gone = covered([(s["start"], s["end"]) for s in found.as_py() or []], len(parts), WINDOW)
                kept = [parts[k] for k in np.flatnonzero(~gone)] if gone.any() else parts
                out.append((len(parts), len(parts) - len(kept), b" ".join(kept).decode()))
            total, removed, left = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())], names=names)

    names = [key, "n_words", "n_removed", "kept"]
    return map_batches(rows, cut, f"`{key}` long, n_words long, n_removed long, kept string")
