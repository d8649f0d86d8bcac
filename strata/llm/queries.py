"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import attention, bpe, chat, codes, exact, hosts, lines, packing, quality, secrets, simhash, transducer
from strata.llm.skew import join_per_key
from strata.llm.text import digest, text_of
from strata.session import checkpoint_dir, scratch_path

SHORT_WINDOW = 512    # tokens


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", *columns)


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the verdict of every document, its host's record included."""
    judged = hosts.decide(hosts.measure(_documents(spark, folder, "source")).drop("text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = _documents(spark, folder)
    kept = lines.apply_bitmaps(docs, lines.drop_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id."""
    groups = simhash.near_groups(simhash.with_fingerprint(_documents(spark, folder)).drop("text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact.mark_copies(_documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = F.col("secrets")
    base = F.filter(found, lambda s: s["kind"] != "checked")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.scan_secrets(_documents(spark, folder)).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(found).alias("spans"))


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and what they decode to, as digests."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = bpe.encode_texts(_documents(spark, folder), vocabulary).drop("text")
    return bpe.decode_ids(ids, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the packed training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(_documents(spark, folder), vocabulary, scratch_path(spark, "packed"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one repeats, rendered for training."""
    return chat.format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))


def _fold(folds: int) -> Column:
    """Fixed fold of a document, by the CRC-32 of its id (NULL: as empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text, learnt from the good texts outside the held-out fold."""
    docs = _documents(spark, folder)
    held_out = _fold(4) == 2
    good = spark.read.parquet(f"{folder}/labels.parquet").where((F.col("quality") == 1) & ~held_out)
    scored = quality.score(docs, quality.train(docs.where(~held_out), good))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every text is, by a model that has not seen the held-out fold."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return attention.score(_documents(spark, folder), _fold(7) == 2, vocabulary)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is too long for one short window."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = transducer.count_tokens(_documents(spark, folder), vocabulary)
    return counted.select("doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > SHORT_WINDOW).alias("over_limit"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as 16 codebook entries, with what that loses per vector and label."""
    checkpoint_dir(spark)
    coded, books = codes.compress(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    numbers = "" if books is None else ",".join(map(str, books.entries.ravel().tolist()))
    coded = coded.withColumn("group", digest(F.col("label"))).checkpoint()
    per_label = coded.groupBy("group").agg(F.count(F.lit(1)).alias("vectors"), F.sum("error").alias("label_error"))
    return join_per_key(coded, per_label, "group", "vectors").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
