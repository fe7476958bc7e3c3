"""Language identification, fingerprints and personal data on small rows made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from meterflow.llm import arrays, fuzzy, language, pii

ENGLISH = "the house of my friend is near the river and we walk there with her dog when it does not rain".split()
GERMAN = "das haus von meinem freund ist nahe dem fluss und wir gehen dort mit ihrem hund wenn es nicht regnet".split()


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    train = [(w, prose(rng, words, 30)) for w, words in (("en", ENGLISH), ("de", GERMAN)) for _ in range(40)]
    model = language.fit(train)
    rows = [(k, prose(rng, words, 12), w) for k, (w, words) in enumerate([("en", ENGLISH), ("de", GERMAN)] * 50)]
    rows += [(200, None, None), (201, "", None), (202, "12 34 !?", None), (203, "the river " * 50_000, "en"), (204, "日本語", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language.identify(df, model).collect()}
    right = [got[k].lang_pred == want for k, _, want in rows if want]
    assert np.mean(right) >= 0.98
    assert [(got[k].lang_pred, got[k].score) for k in (200, 201, 202)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in got.values())


def test_texts_are_worked_on_in_small_runs(spark):
    """However many texts Spark sends at once, what is made from them at a time stays small."""
    df = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('text ', 400) || id AS text")
    sized = arrays.add_columns(df, lambda rows: [pa.array([rows.nbytes] * rows.num_rows, pa.int64())], [T.StructField("together", T.LongType())])
    got = sized.collect()
    assert [(r.id, r.text) for r in got] == [(k, "text " * 400 + str(k)) for k in range(3000)]
    assert max(r.together for r in got) <= 1.1 * arrays.SLICE_BYTES


def test_language_probabilities_sum_to_one():
    model = language.fit([("en", prose(random.Random(2), ENGLISH, 300)), ("de", "äöü ß")])
    total = np.exp(-model.cost.astype(float)).reshape(-1, model.symbols, 2).sum(1)
    assert np.abs(total - 1).max() < 1e-4


def test_language_without_labels_or_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert language.fit(language.sample_texts(empty, "text", "lang")) is None
    assert language.identify(spark.createDataFrame([("word",)], "text string"), None).first().lang_pred == "und"
    assert language.identify(empty, language.fit([("en", "word")])).count() == 0


def test_every_language_gets_its_sample(spark):
    rng = random.Random(3)
    rows = [(prose(rng, [f"{lang}{k}" for k in range(900)], 200_000), lang) for lang in ("a", "b", "c", "d", "e", "f") for _ in range(3)]
    texts = language.sample_texts(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    size = {lang: sum(len(t) for x, t in texts if x == lang) for _, lang in rows}
    assert all(1_000_000 <= n <= 1_010_000 for n in size.values())


def test_more_languages_leave_room_for_contexts():
    rng = random.Random(3)
    texts = [(f"l{k}", prose(rng, ENGLISH + GERMAN, 300)) for k in range(12)]
    few, many = (language.fit(t, table_entries=9_000) for t in (texts[:1], texts))
    assert len(many.cost) >= len(few.cost)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a):
        last, row = row, [i + 1]
        for j, d in enumerate(b):
            row.append(min(last[j + 1] + 1, row[j] + 1, last[j] + (c != d)))
    return row[-1]


def test_edit_distances_equal_brute_force():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("ABCd") for _ in range(rng.randrange(65)))
    pairs = [(word(), word()) for _ in range(200)] + [("", ""), ("A" * 64, ""), ("", "A" * 64), ("A" * 64, "A" * 64)]
    assert fuzzy.edit_distances(pairs).tolist() == [levenshtein(a, b) for a, b in pairs]


def test_fingerprints_follow_edits():
    rng = random.Random(6)
    text = prose(rng, [f"w{k}" for k in range(500)], 3_000)
    edited, other = text[:4_000] + " inserted words " + text[4_000:], prose(rng, [f"x{k}" for k in range(500)], 3_000)
    near, far = fuzzy.likeness([(fuzzy.fingerprint(text), fuzzy.fingerprint(x)) for x in (edited, other)])
    assert near > 0.8 and far < 0.5
    assert fuzzy.likeness([(fuzzy.fingerprint(x), fuzzy.fingerprint(x)) for x in ("", "a", text)]).tolist() == [1, 1, 1]


def test_comparison_with_the_next_text(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "RANGE_ROWS", 7)
    rng = random.Random(8)
    rows = [(3 * k, rng.choice([None, "", "é", prose(rng, GERMAN, 200)])) for k in range(50)]
    shuffled = rng.sample(rows, len(rows))
    df = spark.createDataFrame([(k, t, "clash") for k, t in shuffled], "doc_id long, text string, part string")
    got = {r.doc_id: r for r in fuzzy.compare_with_next(df).collect()}
    assert len(got) == len(rows)
    for k, (key, text) in enumerate(rows):
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (got[key].n_chars, got[key].fingerprint, got[key].edited_fingerprint) == (len(text), fuzzy.fingerprint(text), fuzzy.fingerprint(edited))
    assert fuzzy.compare_with_next(df.limit(0)).count() == 0
    assert fuzzy.compare_with_next(df.limit(1)).first().near_next == 1


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def plain_spans(text):
    """Spans of the fixed forms, found one by one."""
    out = []
    for number, (kind, form) in enumerate(PLAIN.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if valid[kind]:
                out.append((m.start(), number, m.end()))
    return sorted(out)


def test_fixed_forms_equal_a_plain_search(spark):
    # Addresses and numbers made up for the test.
    pieces = ["a.b@mail.example", "x@y", "@", "a@b.c@d.e", "a@b.c.", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+49 30 (123) 4567", "+1", "++49 301234567", "4111111111111111", "0" * 15, "é", "日", ".", "-", " ", "7", "+4111111111111111", "1.1.1.1@a.b"]
    rng = random.Random(9)
    texts = [None, "", "1" * 20_000, "a" * 20_000, "a@" * 5_000, "1." * 5_000] + ["".join(rng.choice(pieces) + rng.choice(["", " ", ","]) for _ in range(12)) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.base] for r in pii.find(df).collect()}
    wrong = [(texts[k], plain_spans(texts[k]), got[k]) for k in got if got[k] != plain_spans(texts[k])]
    assert len(got) == len(texts) and wrong[:3] == []


def test_labels_of_seeds_lead_to_other_forms(spark):
    # Numbers made up for the test.
    texts = [f"mobile: +49-171-55500{k:02d} is mine" for k in range(40)] + ["so mobile: 0171-5550999 it is", "room: 0171-5550999 here", None]
    df = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in pii.report(pii.find(df)).collect()}
    assert (found[0].spans, found[0].n_phone) == ("phone:8:23", 1)
    assert (found[40].spans, found[40].n_phone) == ("phone:11:23", 0)
    assert (found[42].spans, found[42].n_phone) == ("", 0)
    masked = {r.doc_id: r.text for r in pii.mask(df).collect()}
    assert (masked[0], masked[40], masked[42]) == ("mobile: <phone> is mine", "so mobile: <phone> it is", None)
    assert pii.mask(df.limit(0)).count() == 0


def test_spaced_numbers_nested_labels_and_plain_words(spark):
    # Numbers made up for the test.
    seeds = [f"{before} +1 (017) 555-77{k:02d}" for k in range(30) for before in ("mobile:", "well, my number is")]
    texts = ["mobile: 0171 5550999, yes", "Contact: mobile: 0171-5550999", "my number is 0171 555 0999 now", "the year is 2024 now"]
    df = spark.createDataFrame(list(enumerate(seeds + texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.mask(df).collect()}
    assert [masked[k] for k in range(60, 64)] == ["mobile: <phone>, yes", "Contact: mobile: <phone>", "my number is <phone> now", "the year is 2024 now"]


def test_repeated_rows_are_masked_once(spark):
    rows = [(1, "write to a@b.example"), (1, "write to a@b.example"), (None, "at c@d.example"), (1, "nothing")]
    got = pii.mask(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in got) == ["at <email>", "nothing", "write to <email>", "write to <email>"]


def test_found_values_lead_to_further_patterns(spark):
    """Numbers and labels made up for the test: 'handy' never stands before a fixed form, only before numbers that 'mobile' shows to be phones."""
    rng = random.Random(8)
    national = [f"0171 {rng.randrange(10**6, 10**7)}" for _ in range(12)]
    texts = [f"mobile: +49 171 {rng.randrange(10**6, 10**7)}" for _ in range(60)]
    texts += [f"mobile: {n}" for n in national] + [f"handy: {n}" for n in national] + [f"handy: 0160 {rng.randrange(10**6, 10**7)}"]
    masked = pii.mask(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["mobile: <phone>"] * 72 + ["handy: <phone>"] * 13


def test_whole_values_and_labels_of_any_length(spark):
    label = "my_very_long_label_for_addresses_of_mail"
    known = [f"{label}: somebody{k}@mail.example" for k in range(30)]
    texts = [*known, f"{label}: {'z' * 300}1(at)mail.example now", f"{label}: " + "9" * 100_000]
    rows = pii.mask(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"{label}: <email>"] * 30 + [f"{label}: <email> now", f"{label}: <email>"]


def test_recall_of_labelled_values(spark):
    """Labelled numbers made up for the test, half of them in forms that only their label gives away."""
    rng = random.Random(9)
    filler = "we meet at the river in spring and talk about the garden".split()
    texts, wanted = [], []
    for _ in range(400):
        plain = rng.random() < 0.5
        number = f"0{rng.randrange(150, 180)}{rng.choice(['-', ' ', '/'])}{rng.randrange(10**6, 10**7)}" if plain else f"+49 {rng.randrange(150, 180)} {rng.randrange(10**6, 10**7)}"
        before, after = (" ".join(rng.choices(filler, k=5)) for _ in range(2))
        texts.append(f"{before}. {rng.choice(['Mobile', 'phone no', 'call'])}: {number}, {after}")
        wanted.append(number)
    rows = pii.mask(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    missed = [w for w, r in zip(wanted, rows, strict=True) if w in r.text]
    assert not missed
    assert all(r.text.startswith(t.split(".")[0]) and r.text.endswith(t.split(",")[-1]) for t, r in zip(texts, rows, strict=True))
