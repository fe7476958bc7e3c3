"""Token codes, shards and source mixes, compared with plain versions; and the whole pipeline."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meterflow.llm import bpe, mixing, sharding


def odd_texts(rng):
    pieces = ["the", " the", "inab", "ab", "a", "b", "ä", "日", "🙂", " ", "  ", "\n", "12", "'s", "!", "<|end|>", "<|en", " ", "　"]
    return ["", " ", "ab" * 9_000, "ä" * 5_001, "a" * 4_097, "  " * 3_000] + ["".join(rng.choices(pieces, k=rng.randrange(1, 400))) for _ in range(60)]


@pytest.mark.parametrize("leaf", [8, 50, bpe.LEAF_CHARS])
def test_ids_equal_the_tokenizers_library(spec, leaf):
    reference, codec = Tokenizer.from_str(spec), bpe.Codec(spec, leaf)
    for text in odd_texts(random.Random(leaf)):
        want = reference.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == want, text[:80]
        assert codec.decode(want) == reference.decode(want, skip_special_tokens=False) == text


@pytest.mark.parametrize("leaf", [8, bpe.LEAF_CHARS])
def test_long_white_space_and_control_characters(spec, leaf):
    reference, codec, rng = Tokenizer.from_str(spec), bpe.Codec(spec, leaf), random.Random(leaf)
    pieces = ["a", " ", "\n", "\r\n", " the", "!", "\x1c", "\x85", "\u3000", "<|end|>", "12", "'s"]
    texts = ["".join(rng.choice(pieces) * rng.choice([1, 1, 2, rng.randrange(1, 3 * leaf)]) for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    texts += [" " * 1_000_000, "a" + "\n" * 800_000 + "b"] if leaf == bpe.LEAF_CHARS else []
    for text in texts:
        assert codec.encode(text) == codec.encode_array(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_round_trip_of_rows(spark, spec):
    texts = [None, *odd_texts(random.Random(1))]
    df = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    coded = {r.doc_id: r for r in bpe.decode(bpe.encode(df, spec), spec).collect()}
    digests = {r.doc_id: r for r in bpe.round_trip(df, spec).collect()}
    for k, text in enumerate(texts):
        assert coded[k].decoded == (text or "")
        assert digests[k].n_tokens == len(coded[k].ids)
        assert digests[k].ids_sha256 == sha256(np.array(coded[k].ids, "<u4").tobytes()).hexdigest()
        assert digests[k].decoded_sha256 == sha256((text or "").encode()).hexdigest()
    assert bpe.round_trip(df.limit(0), spec).count() == 0


def greedy(sizes, capacity):
    """Number of contiguous shards that a greedy pass fills."""
    shards, room = 0, -1
    for size in sizes:
        if size > room:
            shards, room = shards + 1, capacity
        room -= size
    return shards


def test_shards_have_the_least_capacity(spark):
    rng = random.Random(2)
    texts = ["x" * rng.randrange(200) + str(k) for k in range(400)] + ["copy" * 20] * 50 + [None, "", "y" * 3_000]
    df = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard(df, shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shard_of, slots, filled = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        shard_of[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        filled[r.shard] += r.size
        assert r.size == len(texts[r.doc_id] or "") + 1
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    hashes = df.selectExpr("text", "xxhash64(text, 1) as h1", "xxhash64(text, 2) as h2").distinct().collect()
    sizes = Counter()
    for t in texts:
        sizes[t] += len(t or "") + 1
    large = sum(sizes.values()) // (5 * sharding.FINE)
    bits = sharding.RANGES.bit_length() - 1
    place = lambda r: (0, -sizes[r.text], r.h1, r.h2) if sizes[r.text] > large else (1, (r.h1 % (1 << 64)) >> (64 - bits), r.h1, r.h2)
    ordered = [sizes[r.text] for r in sorted(hashes, key=place)]
    least = next(c for c in range(max(ordered), sum(ordered) + 1) if greedy(ordered, c) <= 5)
    assert max(filled.values()) <= least


def test_shards_of_few_rows(spark):
    assert sharding.shard(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = sharding.shard(spark.createDataFrame([(None, "a"), (None, "a"), (1, None)], "doc_id long, text string")).collect()
    assert len(rows) == 3 and all(0 <= r.shard < sharding.SHARDS for r in rows)


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing the excess of capped sources until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    capped = {}
    while True:
        left, open_ = sum(sizes.values()) - sum(capped.values()), [s for s in order if s not in capped]
        target = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s: most * sizes[s] for s in open_ if target[s] > most * sizes[s]}
        if not above:
            return {**capped, **target}
        capped |= above


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    sources = ["a", "b", "c", "d", None, "f"]
    rows = [(k, rng.choices(sources, [1, 9, 5, 30, 4, 2])[0], "word " * rng.randrange(60)) for k in range(3_000)]
    rows += [(3_000, "a", None), (3_001, "only nulls", None), (3_002, "d", ""), (3_003, "b", "long " * 4_000)]
    df = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], "doc_id long, source string, text string, rest string, passes int, size int")
    got = mixing.mix(df).collect()
    again = {r.doc_id: r.taken for r in mixing.mix(df.repartition(7)).collect()}
    sizes, taken = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.taken == again[r.doc_id] and r.source_size == sizes[r.source]
        assert (r.rest, r.passes) == ("clash", 1)
    want = plain_targets(sizes)
    assert len(got) == len(rows)
    assert all(abs(r.target - want[r.source]) < 1e-6 for r in got)
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_mix_of_few_rows(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", "z")]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert sum(r.taken for r in got) == 5


def test_pipeline_applies_every_stage(spark, spec, tmp_path, monkeypatch):
    # Texts and addresses made up for the test.
    rng = random.Random(4)
    words = {"en": "the house of my friend is near the river and we walk there".split(), "de": "das haus von meinem freund ist nahe dem fluss und wir gehen".split()}
    rows = []
    for k in range(120):
        lang = ("en", "de")[k % 2]
        rows.append((k, " ".join(rng.choice(words[lang]) + rng.choice(["", f" {k}"]) for _ in range(60)), lang, f"source{k % 3}"))
    rows += [(200, rows[0][1], "en", "source0"), (201, rows[1][1] + " ende", "de", "source0"), (202, "1 2 3", None, "source1"), (203, None, None, None)]
    rows += [(204, rows[2][1] + " at someone@mail.example now and " + rows[4][1], "en", None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "byte_bpe_50k.json").write_text(spec)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))

    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, None)
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in known.collect()} == {202, 203}
    single = stages["near_duplicates"](spark, docs, None)
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in single.collect()} == {200, 201}
    masked = stages["personal_data"](spark, docs, None).where("doc_id = 204").first()
    assert "at <email> now" in masked.text and masked.n_chars == len(masked.text)
    assert stages["mixing"](spark, docs, None).columns == docs.columns

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert out and all(r.exact for r in out)
    assert not {r.doc_id for r in out} & {200, 201, 202, 203}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), None).count() == 0


def test_no_task_needs_two_workers_with_the_vocabulary(spark, spec, tmp_path, monkeypatch):
    """Encoding and decoding in one task would hold it twice, in Python workers that later steps keep."""
    (tmp_path / "byte_bpe_50k.json").write_text(spec)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    rows = [(k, "en", None, text) for k, text in enumerate([None, "", "the inab", "ä" * 9])]
    coded = corpus_pipeline.encode(spark, spark.createDataFrame(rows, "doc_id long, lang string, source string, text string"), "")
    steps = re.findall("MapInArrow|Exchange", coded._jdf.queryExecution().executedPlan().toString())
    assert steps == ["MapInArrow", "Exchange", "MapInArrow"]
    assert sorted((r.doc_id, r.exact) for r in coded.collect()) == [(k, True) for k in range(4)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_ids_of_the_full_vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, codec = Tokenizer.from_file(path), bpe.Codec(bpe.read_spec(path), 64)
    for text in [*odd_texts(random.Random(7)), "antidisestablishmentarianism" * 300]:
        assert codec.encode(text) == reference.encode(text, add_special_tokens=False).ids
