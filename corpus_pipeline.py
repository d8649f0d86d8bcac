"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes and returns documents (doc_id, text, lang, source, n_chars); the
last one returns packed token sequences. ``run`` writes every stage's result as
Parquet to the shared checkpoint folder and hands the reread table to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import hosts, lines, packing, secrets, simhash
from strata.session import scratch_path


def _replace_text(docs: DataFrame, changed: DataFrame, text: Column) -> DataFrame:
    """``changed`` with the columns of ``docs``, its new text and that text's length."""
    new = changed.withColumn("text", text)
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length(F.coalesce("text", F.lit(""))).cast("long"))
    return new.select(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that mostly do."""
    return hosts.judge(docs).where("kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    return _replace_text(docs, lines.apply_bitmaps(docs, lines.drop_bitmaps(docs)), F.col("kept_text"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, with the smallest doc_id, of every group of near duplicates."""
    return simhash.keep_first(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return _replace_text(docs, secrets.scan_secrets(docs), F.col("redacted_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, vocabulary, scratch_path(spark, "packed"))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
