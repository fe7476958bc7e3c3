"""Near duplicates of texts and vectors, and components of links, compared with brute force."""

import random

import numpy as np

from meterflow.llm import covertree, minhash
from meterflow.llm.links import components


def smallest(nodes, links):
    """The smallest node that each node reaches."""
    label, changed = {n: n for n in nodes}, True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(200, 260)]
    cycle = [(301, 302), (302, 303), (303, 301), (5, 5)]
    links = chain + star + cycle
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == smallest({x for link in links[:-1] for x in link}, links[:-1])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_text_classes_equal_brute_force(spark):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(3_000)}" for _ in range(n)]
    rows = [(0, None), (1, ""), (2, " "), (3, "one"), (4, "one"), (5, "one two"), (6, "same " * 3_000)]
    for group in range(12):
        text = prose(rng.randrange(40, 300))
        for _ in range(rng.randrange(1, 9)):
            edited = list(text)
            for _ in range(rng.randrange(3)):
                edited[rng.randrange(len(edited))] = f"edit{rng.random()}"
            rows.append((len(rows), " ".join(edited)))
    rows += [(len(rows) + k, rows[9][1]) for k in range(40)]
    sets = {k: shingle_set(t) for k, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, bands int")
    got = {r.id: r.class_id for r in minhash.near_duplicates(df).collect()}
    assert got == smallest(sets, links)


def test_closer_pairs_within_a_large_template(spark, monkeypatch):
    monkeypatch.setattr(minhash, "RARE", 4)
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template, slots = prose(265), [prose(10) for _ in range(9)]
    rows = []
    for _ in range(250):
        passage = prose(12)
        rows += [(len(rows) + k, " ".join(template + passage + prose(26))) for k in range(2)]
    for _ in range(60):  # all passages are common ones here
        rows.append((len(rows), " ".join(template + [w for slot in rng.sample(slots, 4) for w in slot])))
    sets = {k: shingle_set(t) for k, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    got = {r.id: r.class_id for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == smallest(sets, links) and len(set(got.values())) > 200


def test_texts_that_differ_only_in_words_of_their_own(spark, monkeypatch):
    """Passages that fill buckets without linking all their texts; a text may be linked only through one of another passage."""
    monkeypatch.setattr(minhash, "RARE", 4)
    rng = random.Random(13)
    prose = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    rows = []
    for _ in range(6):
        passage, further = prose(200), prose(12)
        for _ in range(50):
            shared = passage[: rng.choice([185, 200])] + further * rng.randrange(2)
            rows.append((len(rows), " ".join(shared + prose(rng.randrange(18, 50)))))
    sets = {k: shingle_set(t) for k, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    got = {r.id: r.class_id for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == smallest(sets, links) and 20 < len(set(got.values())) < 290


def test_repeated_passages_do_not_hide_near_duplicates(spark):
    rng = random.Random(12)
    prose = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    rows = []
    for k in range(0, 160, 2):
        often, once = prose(60), prose(60)
        rows += [(k, " ".join(often * 50 + once + prose(8))), (k + 1, " ".join(often + once + prose(8)))]
    got = {r.id: r.class_id for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: k - k % 2 for k in range(160)}


def test_text_classes_of_odd_tables(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, "a b c d e f")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.class_id or 0) for r in got) == [(0, 0), (2, 2), (2, 2), (3, 2)]


def test_signatures_estimate_probability_jaccard():
    weights = {0: {1: 1.0, 2: 2.0, 3: 3.0}, 1: {2: 2.0, 3: 1.0, 4: 4.0}}
    number = np.repeat([0, 1], 3)
    keys = minhash.mix(np.array([k for text in weights.values() for k in text], np.uint64))
    found = minhash.signatures(number, keys, np.array([w for text in weights.values() for w in text.values()]), 2, 4096)
    shared = weights[0].keys() & weights[1].keys()
    total = lambda d: sum(max(weights[0].get(x, 0) / weights[0].get(d, 1), weights[1].get(x, 0) / weights[1].get(d, 1)) for x in range(1, 5))
    assert abs((found[0] == found[1]).mean() - sum(1 / total(d) for d in shared)) < 0.04


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(covertree, "BLOCK", 40)
    monkeypatch.setattr(covertree, "LEAF", 4)
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1, None):
        for _ in range(15):
            centre = rng.normal(size=8)
            rows += [(label, (centre + rng.normal(size=8) * 0.08).tolist()) for _ in range(rng.integers(1, 12))]
    rows += [(1, rows[0][1])] + [(0, rows[0][1])] * 30 + [(0, (np.array(rows[0][1]) * 1e200).tolist())]
    bad = [None, [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] * 8, []]
    rows = [(k, label, v) for k, (label, v) in enumerate(rows + [(0, v) for v in bad])]
    usable = {k: (label, covertree.unit(np.array([v]))[0]) for k, label, v in rows if label is not None and k < len(rows) - len(bad)}
    links = [(a, b) for a in usable for b in usable if a < b and usable[a][0] == usable[b][0] and usable[a][1] @ usable[b][1] >= 0.98]
    label = smallest([r[0] for r in rows], links)
    count = {k: sum(k in link for link in links) for k in label}
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = covertree.near_duplicates(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {k: (count[k], label[k], label[k] == k) for k in label}


def test_vectors_of_an_empty_table(spark):
    assert covertree.near_duplicates(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0
