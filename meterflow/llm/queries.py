"""Corpus jobs by name: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import automaton, bpe, columns, covertree, fuzzy, language, manifest, minhash, mixing, packing, pii, quantize, sharding


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language.fit(language.sample_texts(docs.where("not held_out"), "text", "lang"))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of what they decode to."""
    spec = bpe.read_spec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(docs, spec).drop("text")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards have near equal bytes and keep equal texts together."""
    placed = sharding.shard(_documents(spark, data_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = _documents(spark, data_dir).select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    found = minhash.near_duplicates(_documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.report(pii.find(_documents(spark, data_dir)))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited version and with the next document."""
    return fuzzy.compare_with_next(_documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return covertree.near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def remove_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps without windows of 20 words that start earlier, too."""
    left = automaton.remove_repeats(_documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps without strings of 100 bytes that start earlier, too."""
    left = columns.remove_repeats(_documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048."""
    spec = bpe.read_spec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(_documents(spark, data_dir), spec)


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle leaf, roots and proof of every document, checked after some texts were changed on purpose."""
    return manifest.tampering_report(_documents(spark, data_dir))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of eight numbers for every embedding, with its error."""
    return quantize.compression_report(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
