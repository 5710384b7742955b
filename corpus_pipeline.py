"""Documents to training sequences: quality rules, near-duplicates, benchmark text, secrets, packing.

Every stage takes (spark, docs, data_dir), works on all documents that the one before
it kept, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm import decontamination, near_duplicates, packing, quality, secret_scan
from loadcurve.llm.common import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule; those with a NULL or empty text do."""
    verdict = "quality"
    while verdict in docs.columns:
        verdict += "_"
    return quality.apply_rules(docs, output=verdict).where(f"{verdict}.kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every class of near-duplicates; texts without words are classes of their own."""
    found = near_duplicates.near_duplicates(docs).where("first")
    return found.select(*(F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item; texts without words stay."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc")
    found = decontamination.find_benchmark_text(docs.select(others, "text"), benchmark, keep_text=True)
    return found.where(F.size("found.hits") == 0).select("doc.*", "text").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count ``n_chars`` anew, if there is such a column; NULL texts stay."""
    hidden = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the texts and place them in sequences of 2048 ids; a NULL text is an empty one."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicate join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", hide_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
