"""Sequence packing, Merkle manifests and vector codes, compared with plain versions."""

import math
import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from meterflow.llm import bpe, manifest, packing, quantize
from tests.llm.test_codes_and_shares import odd_texts


# ---------------------------------------------------------------- packing

def test_documents_are_packed_whole(spark, spec):
    rng = random.Random(1)
    texts = [None, "", *odd_texts(rng), *[" the inab" * rng.randrange(700) for _ in range(300)]]
    docs = spark.createDataFrame([(min(k, 300), t, 1) for k, t in enumerate(texts)], "doc_id long, text string, piece int")
    packed = packing.pack_documents(docs, spec, with_ids=True).cache()
    rows = packed.collect()
    codec = bpe.Codec(spec)
    want = sorted((min(k, 300), tuple([*codec.encode(t or ""), packing.END])) for k, t in enumerate(texts))
    groups, cut = defaultdict(list), defaultdict(int)
    for r in rows:
        assert r.length == len(r.ids) <= packing.CAPACITY and r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes())
        groups[r.sequence_id].append((r.offset, r.length))
        cut[r.doc_id] += r.length
        assert r.piece == 0 or r.length == packing.CAPACITY
    for members in groups.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    total = defaultdict(int)
    for key, ids in want:
        total[key] += len(ids)
    assert cut == total
    assert len(groups) <= math.ceil(sum(total.values()) / packing.CAPACITY) + 1
    single = [r for r in rows if total[r.doc_id] == r.length]
    assert all((r.doc_id, tuple(r.ids)) in want for r in single) and single
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(whole[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)
    assert packing.pack_documents(docs.limit(0), spec).count() == 0


def test_regions_share_their_last_sequences(spark):
    rng = random.Random(2)
    sizes = [rng.choice([rng.randrange(1, 100), rng.randrange(30, 60)]) for _ in range(2_000)]
    items = spark.createDataFrame(list(enumerate(sizes)), "item long, size int")
    rows = packing.pack(items, 100, 150).collect()
    filled = defaultdict(int)
    for r in rows:
        filled[r.sequence_id] += sizes[r.item]
    assert sorted(r.item for r in rows) == list(range(len(sizes))) and max(filled.values()) <= 100
    plain = packing._repaired(np.zeros(len(sizes), bool), np.zeros(len(sizes), int), np.array(sizes), 100)
    assert len(filled) <= 1.01 * (plain.max() + 1)


def test_evolution_finds_packings_that_best_fit_misses():
    """Items of which exactly three fill a bin: best fit pairs the wrong ones."""
    rng = np.random.default_rng(3)
    for _ in range(5):
        first = rng.integers(380, 490, 40)
        second = np.array([rng.integers(250, (1_000 - a) // 2 + 1) for a in first])
        sizes = np.concatenate([first, second, 990 - first - second])
        start = packing._repaired(np.zeros(len(sizes), bool), np.zeros(len(sizes), int), sizes, 1_000)
        found = packing.evolve([start], sizes, 1_000, rng, 200)[0]
        assert np.bincount(found, sizes).max() <= 1_000
        assert 40 <= found.max() + 1 < start.max() + 1


# ---------------------------------------------------------------- manifest

def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves):
    """Root of a tree and, for each leaf, the digests left and right of it on every level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for k, place in enumerate(at):
            run = level[place // 16 * 16 : place // 16 * 16 + 16]
            paths[k].append(("".join(run[: place % 16]), "".join(run[place % 16 + 1 :])))
        at = [x // 16 for x in at]
        level = [digest(*level[k : k + 16]) for k in range(0, len(level), 16)]
    return level[0], paths


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(4)
    sources = [None, "", "a", "ä", "B", *[f"s{k}" for k in range(20)]]
    rows = [(k, rng.choice(sources[:4]) if k < 900 else rng.choice(sources), rng.choice([None, "en"]), rng.choice([None, k]), rng.choice([None, "", "small ä", "With CAPITALS Ä"])) for k in range(1_000)]
    rows += [(2_000, "alone", "de", 3, "One leaf"), (None, "a", None, None, None), (5, "a", None, None, "repeated id")]
    shuffled = rng.sample(rows, len(rows))
    docs = spark.createDataFrame([(*r, "clash", 7) for r in shuffled], "doc_id long, source string, lang string, n_chars long, text string, path string, n int")
    got = {r.leaf: r for r in manifest.tampering_report(docs.repartition(7)).collect()}
    assert len(got) == len(rows)

    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        own = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees.append((own, *plain_tree([plain_leaf(r) for r in own])))
    root, upper = plain_tree([subroot for _, subroot, _ in trees])
    for (own, subroot, paths), above in zip(trees, upper, strict=True):
        for r, path in zip(own, paths, strict=True):
            found, changed = got[plain_leaf(r)], list(r)
            if r[0] is not None and r[4] and crc32(str(r[0]).encode()) % 5 == 0:
                changed[4] = "".join(c.lower() if "A" <= c <= "Z" else c for c in r[4])
            folded = plain_leaf(changed)
            for left, right in [*path, *above]:
                folded = digest(left, folded, right)
            assert (found.subroot, found.root, found.folded_root) == (subroot, root, folded)
            assert found.proof_sha256 == digest(*[a + b for a, b in [*path, *above]])
            assert found.verified == (changed == list(r))


def test_manifest_of_few_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert manifest.tampering_report(spark.createDataFrame([], schema)).count() == 0
    one = manifest.tampering_report(spark.createDataFrame([(1, None, None, None, "x")], schema)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest("")
    same = manifest.tampering_report(spark.createDataFrame([(1, "a", None, None, "x")] * 40, schema)).collect()
    assert len(same) == 40 and all(r.verified for r in same) and len({r.root for r in same}) == 1


# ---------------------------------------------------------------- vector codes

def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Lloyd's rounds that compare every part with every entry."""
    whole = np.array([[math.floor(x * 4096) for x in v] for v in vectors]).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        to = ((whole[:, :, None, :] - books[None]) ** 2).sum(3)
        code = to.argmin(2)
        if turn == rounds:
            return code, to.min(2).sum(1), books
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = whole[code[:, part] == entry, part]
                if len(own):
                    books[part, entry] = [int(x) // len(own) for x in own.sum(0)]


@pytest.mark.parametrize("kind", ["spread", "ties"])
def test_codes_equal_plain_rounds(spark, kind):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(500, 24)).astype("f4") if kind == "spread" else rng.integers(-1, 2, (500, 24)).astype("f4") / 4096
    rows = [(k, v.tolist(), k % 3 or None, "clash") for k, v in enumerate(vectors)]
    bad = [(900, None, 1, ""), (901, [math.nan] * 24, 1, ""), (902, [None] * 24, 1, ""), (903, [math.inf] + [0.0] * 23, 1, ""), (-1, None, 2, "")]
    df = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<float>, label int, code string").repartition(5)
    got = {r.vec_id: r for r in quantize.compression_report(df).collect()}
    code, error, books = plain_codes(vectors)
    by_label = defaultdict(int)
    for k in range(500):
        by_label[k % 3 or None] += int(error[k])
    want = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert sorted(got) == list(range(500))
    for k in range(500):
        assert (got[k].code, got[k].error) == ("".join(f"{c:02x}" for c in code[k]), error[k])
        assert (got[k].label_error, got[k].codebooks_sha256) == (by_label[k % 3 or None], want)


def test_codes_of_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert quantize.compression_report(spark.createDataFrame([], schema)).count() == 0
    few = [(1, [0.5] * 9, None), (1, [0.5] * 9, None), (None, [3e38], 4), (2, [], 4)]
    rows = quantize.compression_report(spark.createDataFrame(few, schema)).collect()
    assert len(rows) == 4 and all(r.error == 0 and len(r.code) == 16 for r in rows)
