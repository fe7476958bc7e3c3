"""Removal of repeated word windows and byte strings, compared with brute force."""

import random
from hashlib import sha256

import numpy as np
import pytest

from meterflow.llm import automaton, columns
from meterflow.llm.repeats import Passages


def brute_force(rows, window, split):
    """Units left and removed of each (id, text), when windows that start earlier, too, go."""
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        units = raw.split() if split else [raw[k : k + 1] for k in range(len(raw))]
        gone = [False] * len(units)
        for k in range(len(units) - window + 1):
            code = tuple(units[k : k + window])
            if code in seen:
                gone[k : k + window] = [True] * window
            seen.add(code)
        left = [u for u, g in zip(units, gone) if not g]
        out[key] = ((b" " if split else b"").join(left), sum(gone))
    return out


def documents(seed=1):
    """Random texts that share passages, next to null, empty, short and long ones."""
    rng = random.Random(seed)
    words = ["ä", "b", "cc", "dé", "fgh", "日本"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    shared = [prose(n) for n in (19, 20, 21, 60, 150)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "short text"), (4, "x" * 5_000), (5, "again " * 400), (6, prose(20_000))]
    for key in range(7, 60):
        parts = [prose(rng.randrange(30)), rng.choice(shared), prose(rng.randrange(30)), rng.choice(shared)]
        rows.append((key, rng.choice(["  ", "\n", " "]).join(parts)))
    rows += [(k, rows[20][1]) for k in range(60, 90)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_passages", [1_000, 5])
def test_words_equal_brute_force(spark, monkeypatch, shard_passages):
    monkeypatch.setattr("meterflow.llm.repeats.SHARD_PASSAGES", shard_passages)
    rows = documents()
    df = spark.createDataFrame([(t, k, "clash") for k, t in rows], "text string, doc_id long, id string")
    got = {r.doc_id: (r.kept.encode(), r.n_removed) for r in automaton.remove_repeats(df).collect()}
    assert got == brute_force(rows, automaton.WINDOW, split=True)


@pytest.mark.parametrize("shard_passages", [1_000, 5])
def test_bytes_equal_brute_force(spark, monkeypatch, shard_passages):
    monkeypatch.setattr("meterflow.llm.repeats.SHARD_PASSAGES", shard_passages)
    rows = documents(2)
    df = spark.createDataFrame([(t, k, "clash") for k, t in rows], "text string, doc_id long, spans string")
    got = {r.doc_id: (bytes(r.kept), r.n_removed) for r in columns.remove_repeats(df).collect()}
    assert got == brute_force(rows, columns.WINDOW, split=False)


@pytest.mark.parametrize("remove", [automaton.remove_repeats, columns.remove_repeats])
def test_empty_tables_and_odd_ids(spark, remove):
    text = " ".join(f"word{k}" for k in range(60))
    assert remove(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = remove(spark.createDataFrame([(None, text), (None, text), (1, text), (1, text)], "doc_id long, text string")).collect()
    assert len(rows) == 4
    assert [r.n_removed for r in rows if r.doc_id is None] == [0, 0]


def test_automaton_knows_every_earlier_suffix():
    rng = random.Random(3)
    machine, read = automaton.SuffixAutomaton(), []
    for _ in range(40):
        sequence = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 25))]
        for k, known in enumerate(machine.read(sequence)):
            texts = [b"".join(s) for s in read] + [b"".join(sequence[:k])]
            longest = max(n for n in range(k + 2) if n == 0 or any(b"".join(sequence[k + 1 - n : k + 1]) in t for t in texts))
            assert known == longest
        read.append(sequence)


def test_column_sort_finds_windows_that_start_earlier():
    texts = [b"0123456789abcdef", b"x123456789abcdex", b"0123456789abcdef"]  # anchors of 4 bytes, windows of 10
    found = Passages(np.zeros(3, np.int64), np.array([3, 4, 5]), np.zeros(3, np.int64), np.array([7, 7, 7]), np.array([6, 6, 6]), texts)
    again = columns.match_bytes(found, window=10, anchor=4).reshape(3, 7)
    assert again.tolist() == [[False] * 7, [False, True, True, True, True, True, False], [True] * 7]


def test_digest_of_a_whole_text_is_unchanged(spark):
    text = "  one\ttwo  "
    row = columns.remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert sha256(row.kept).digest() == sha256(text.encode()).digest()
    assert automaton.remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().kept == "one two"
