"""From raw documents to token ids for training, in five stages.

Documents without a recognizable language go; one document of each group of
near duplicates stays; personal data is masked; sources are mixed to their
weights; what is left is encoded. Each stage's result is written and read
again, so a lost executor costs a part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe, language, minhash, mixing, pii
from meterflow.session import scratch_folder

#: A document whose best language has a smaller share of the likelihood is rejected.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays open.

    If no document has a language label, nothing can be learned, and all stay.
    """
    model = language.fit(language.sample_texts(docs, "text", "lang"))
    if model is None:
        return docs
    known = language.identify(docs, model)
    return known.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, and one row per id."""
    classes = minhash.near_duplicates(docs)
    copies = classes.where("id <> class_id").select(F.col("id").alias("doc_id")).distinct()
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place, and count the characters anew."""
    masked = pii.mask(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target.

    A document of which the mix takes a part comes whole if that is half of it or more.
    """
    mixed = mixing.mix(docs)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.withColumn("_pass", F.explode(F.array_repeat(F.lit(1), times))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    spec = bpe.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # dealt out in between, as both steps in one task would take two Python workers, each with the vocabulary
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), spec).repartition("doc_id")
    coded = bpe.decode(coded, spec)
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; results go to the shared checkpoint folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
