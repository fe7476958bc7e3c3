"""Personal data in texts: fixed forms first, then bootstrapped contextual extraction.

Four kinds have a fixed form: e-mail addresses, IPv4 addresses, payment cards
and international phone numbers. They are the seeds. A seed that follows a
label ("mobile: +49 ...") or words ("my number is +49 ...") makes them a pattern. Patterns and the values
they introduce form a graph: a pattern is as good as the values after it, a
value as good as the patterns before it. Patterns of high confidence give new
values that no fixed form covers ("mobile: 0171 ..."), and these give new
patterns ("handy: 0171 ..."), until no pattern is added.

Everything is SQL expressions and joins; only matches are shuffled, not texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Each form starts only where a longer match could not have begun earlier, and
# keeps what it has read (++), so that long runs of digits or letters take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: What a match must fulfil besides its form; `digits` are those of the match.
VALID = {
    "email": lambda value, digits: F.lit(True),
    "ip": lambda value, digits: F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda value, digits: F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
    "phone": lambda value, digits: F.length(digits).between(10, 15),
}

#: What introduces a value: a label with its sign, or the one or two words before it.
WORD = r"\p{L}[\p{L}\p{N}_-]*+"
LABEL = rf"(?<![\p{{L}}\p{{N}}_-])(?:{WORD}\x20?[:=#]\x20?|(?:{WORD}\x20)?{WORD}\x20)"

#: A value is a number with all its groups of digits, or else a run without spaces that has a digit or an @.
NUMBER = r"[+(]{0,2}[0-9](?:[\x20()./-]{0,3}[0-9]){3,}+(?![\p{L}\p{N}@_])"
LABELLED = rf"{LABEL}(?:{NUMBER}|(?=[^\s,;:=#0-9@]*+[0-9@])[^\s,;:=#]{{4,}}+)"

#: Distinct known values that a pattern needs, and the mean score of its values that it needs.
LEAST_SEEDS = 5
CONFIDENCE = 0.4

#: Score of values that only a pattern makes known; those of a fixed form score 1, unknown ones 0.
HEARSAY = 0.5


def _located(text: Column, values: Column, pattern: str) -> Column:
    """Start, end (code points) and text of each match, from the matches and what lies between them."""
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)").alias("spans"))

    def step(seen: Column, x: Column) -> Column:
        begin = seen["at"] + F.char_length(x["gap"])
        end = (begin + F.char_length(x["value"])).alias("end")
        return F.struct(end.alias("at"), F.array_append(seen["spans"], F.struct(begin.alias("start"), end, x["value"].alias("value"))).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(F.size(values) > 0, F.aggregate(pairs, start, step, lambda seen: seen["spans"])).otherwise(start["spans"])


def _valid(number: int, kind: str) -> Column:
    """The matches of a kind that fulfil its condition, as (start, number of the kind, end)."""
    kept = F.filter(f"_{kind}", lambda x: VALID[kind](x["value"], F.regexp_replace(x["value"], "[^0-9]", "")))
    return F.transform(kept, lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end")))


def _base(docs: DataFrame, text: str) -> DataFrame:
    """Append ``_base``: spans (start, kind number, end) of the fixed forms, and ``_labelled``: labelled values."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({f"_{k}": F.regexp_extract_all(body, F.lit(p), F.lit(0)) for k, p in {**FORMS, "mention": LABELLED}.items()})
    found = found.withColumns({f"_{k}": _located(body, F.col(f"_{k}"), p) for k, p in {**FORMS, "mention": LABELLED}.items()})
    found = found.withColumn("_base", F.sort_array(F.concat(*[_valid(number, kind) for number, kind in enumerate(KINDS)])))

    def mention(x: Column) -> Column:
        value = F.regexp_replace(x["value"], f"^{LABEL}", "")
        label = F.regexp_replace(F.regexp_extract(x["value"], f"^{LABEL}", 0), r"[\x20:=#]+$", "")
        return F.struct(
            F.lower(label).alias("label"), value.alias("value"), (x["end"] - F.char_length(value)).alias("start"), x["end"].alias("end")
        )

    return found.withColumn("_labelled", F.transform("_mention", mention)).drop(*[f"_{k}" for k in (*KINDS, "mention")])


def _discovered(found: DataFrame) -> DataFrame:
    """Spans of unseen values behind trusted labels: (``_row``, ``_added``), one row per text that has any."""
    mentions = found.select("_row", "_base", F.explode("_labelled").alias("m")).select("_row", "_base", "m.*")
    covering = F.filter("_base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    mentions = materialize(mentions.withColumn("seed", F.get(covering, F.lit(0))["kind"]).drop("_base"))
    graph = materialize(mentions.groupBy("label", "value").agg(F.max("seed").alias("seed")))
    trusted = _trusted(graph)
    added = mentions.where(F.col("seed").isNull() & F.col("value").rlike("[0-9@]")).join(trusted, "label")
    return added.groupBy("_row").agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end"))).alias("_added"))


def _trusted(graph: DataFrame) -> DataFrame:
    """Patterns of high confidence (``label``, ``kind``) in a graph of ``label``, ``value`` and the ``seed`` kind of a value.

    A pattern's trust is the mean score of its values, one unknown value added.
    What is known only grows, so the rounds end when no pattern is added.
    """
    seeds = graph.where("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    sizes, known, before = graph.groupBy("label").agg(F.count(F.lit(1)).alias("n")), seeds, 0
    while True:
        votes = graph.join(known, "value").groupBy("label", "kind").agg(F.count(F.lit(1)).alias("known"), F.sum("score").alias("total"))
        votes = votes.where(F.col("known") >= LEAST_SEEDS).join(sizes, "label").withColumn("trust", F.col("total") / (F.col("n") + 1))
        best = votes.where(F.col("trust") >= CONFIDENCE).groupBy("label").agg(F.max(F.struct("trust", "kind")).alias("best"))
        trusted = materialize(best.select("label", "best.*"))
        count = trusted.count()
        if count == before:
            return trusted.select("label", "kind")
        found = graph.where(F.col("seed").isNull()).join(trusted, "label").select("value", "kind", F.lit(HEARSAY).alias("score")).distinct()
        known, before = materialize(seeds.unionByName(found)), count


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return the spans of personal data of every row of `docs`, without its text.

    Columns: the key, ``base`` and ``spans`` (arrays of start, number of the
    kind in KINDS, end; in code points, end exclusive), sorted. ``spans`` holds
    ``base`` and what labels led to. Null and empty texts have none. Rows
    that repeat both key and text have equal results.
    """
    rows = docs.select(F.col(key), F.struct(F.col(key), F.xxhash64(text).alias("h")).alias("_row"), F.col(text).alias("_text"))
    found = materialize(_base(rows, "_text").drop("_text"))
    out = found.join(_discovered(found), "_row", "left")
    spans = F.when(F.col("_added").isNull(), F.col("_base")).otherwise(F.sort_array(F.concat("_base", "_added")))
    return out.select(key, F.col("_row")["h"].alias("text_hash"), F.col("_base").alias("base"), spans.alias("spans"))


def report(spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per kind over the fixed forms, their digest, and all spans as ``kind:start:end`` text."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return spans.select(key, *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def mask(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with every span of personal data replaced by its kind in angle brackets."""
    spans = find(docs.select(key, text), key, text).where("size(spans) > 0").dropDuplicates([key, "text_hash"])
    spans = spans.select(F.col(key).alias("_key"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    joined = docs.join(spans, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_hash")), "left")
    names = F.array(*map(F.lit, KINDS))

    def step(seen: Column, s: Column) -> Column:
        """What overlaps the span before it is masked with it."""
        gap = F.substring(F.col(text), seen["at"] + 1, s["start"] - seen["at"])
        out = F.when(s["start"] < seen["at"], seen["out"]).otherwise(F.concat(seen["out"], gap, F.lit("<"), F.get(names, s["kind"]), F.lit(">")))
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("_spans", start, step, lambda seen: F.concat(seen["out"], F.substring(F.col(text), seen["at"] + 1, F.char_length(text))))
    columns = [F.when(F.col("_spans").isNull(), F.col(text)).otherwise(masked).alias(text) if c == text else F.col(c) for c in docs.columns]
    return joined.select(*columns)
