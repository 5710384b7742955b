"""The corpus operators applied to the standard tables; each job is a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm import (
    decontamination, lattice, licenses, near_duplicates, packing, personal_data, quality, ranked_search, secret_scan, token_files,
)
from loadcurve.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to binary files in doc_id order and list what the files hold."""
    folder = work_dir(spark, "token-files")
    shards = token_files.write_token_files(_table(spark, data_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), 2)
    return token_files.read_token_files(shards, folder)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document, tokenized, in sequences of 2048 ids."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices of every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of the rule table."""
    measured = quality.apply_rules(_table(spark, data_dir, "documents"))
    base = ("n_words", "repeat_ratio")
    return measured.select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        F.arrays_overlap("quality.failed", F.array(*map(F.lit, base))).alias("base_failed"), "quality.kept", "quality.failed")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("found.hits", F.lit(0).cast("bigint"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.size("found.near_items").cast("bigint").alias("n_near_items"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document by kind and place."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    formats = secret_scan.KINDS[:-1]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, formats),
        F.sha2(secret_scan.span_text("secrets", formats), 256).alias("base_sha256"),
        secret_scan.span_text("secrets").alias("spans"), count("value"),
        F.array_max("secrets.guesses").alias("log10_guesses"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "class_id", "n_links")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a subword model that a tenth of them is held out from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return lattice.score_documents(docs.withColumn("held_out", held_out), _tokenizer("piece_bpe_32k.model"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item, to find texts close to it."""
    return ranked_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document by kind and place."""
    found = personal_data.scan_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    formats = F.sha2(personal_data.span_text("personal", personal_data.FORMATS), 256)
    return found.select("doc_id", *counts[:4], formats.alias("base_sha256"), personal_data.span_text("personal").alias("spans"), *counts[4:])
