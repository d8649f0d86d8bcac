"""Drops lines that many documents share, keeping the result as small bitmaps.

A line's key is the line without white space at its ends, A-Z lower-cased. Keys
travel as 128-bit hashes with their document and position, never as text:

1. rows (key, document, position) are partitioned by the hash of key and document
   and sorted, so one pass over a partition marks each document's first occurrence
   of a key; a line shared by a third of all documents spans many partitions.
   Ranges would do so too, but their bounds come from a sample, for which all
   texts would be split and hashed twice;
2. per key, the first occurrences are counted and the earliest is found, in one
   row per key and partition before the shuffle;
3. positions of dropped lines are packed into 64-line words per document. A
   bitmap ends at its last dropped line; documents that lose nothing have none.

Only :func:`apply_bitmaps` touches text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import SPACES, ascii_lower, digest, let, text_of
from strata.session import checkpoint_dir, shuffle_partitions


def _document_key() -> Column:
    return digest(F.col("doc_id"), text_of())


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (position % 64).cast("int"))


def drop_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                 keep_first: bool = False) -> DataFrame:
    """One row per document that loses lines: ``document`` key and ``dropped`` words.

    Bit ``i % 64`` of word ``i // 64`` is set when line ``i`` goes. Keys of at
    least ``min_chars`` characters found in ``min_documents`` documents or more
    lose all their lines, or all but the first (by doc_id, then position) with
    ``keep_first``. Every row counts as a document, also when rows repeat.
    """
    checkpoint_dir(docs.sparkSession)
    keys = F.transform(F.split(text_of(), "\n"), lambda x: F.btrim(x, F.lit(SPACES)))
    lines = (docs.select("doc_id", _document_key().alias("document"), F.posexplode(keys).alias("position", "line"))
             .where(F.length("line") >= max(1, min_chars))
             .select(F.unhex(F.md5(ascii_lower(F.col("line")))).alias("key"), "document", "doc_id", "position"))
    # the layout serves the window as it is: rows stream by, and those at a document's first position rank first
    # (repeated rows share a document key, and each has its own)
    found = (lines.repartition(shuffle_partitions(docs.sparkSession), "key", "document")
             .sortWithinPartitions("key", "document", "position")
             .withColumn("first", F.rank().over(Window.partitionBy("key", "document").orderBy("position")) == 1)
             .checkpoint())
    shared = (found.where("first").groupBy(F.col("key").alias("shared_key"))
              .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id", "document")).alias("earliest"))
              .where(F.col("documents") >= min_documents)
              .hint("rebalance"))  # off the aggregation's layout, so that the join may split a hot key's rows
    gone = found.join(shared, F.col("key") == F.col("shared_key"))
    if keep_first:
        gone = gone.where(~(F.col("first") & (F.col("earliest.document") == F.col("document"))))
    position = F.col("position")
    words = (gone.groupBy("document", F.floor(position / 64).cast("int").alias("word"))
             .agg(F.bit_or(_bit(position)).alias("bits")))
    packed = words.groupBy("document").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"), F.max("word").alias("last"))
    return packed.select("document", let(F.col("bits"), lambda m: F.transform(
        F.sequence(F.lit(0), F.col("last")), lambda w: F.coalesce(F.try_element_at(m, w), F.lit(0).cast("long"))))
        .alias("dropped"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` (before) and ``n_dropped``.

    NULL and empty texts are one empty line, which stays. A text that loses all
    its lines becomes empty.
    """
    joined = docs.withColumn("_document", _document_key()).join(
        bitmaps.select(F.col("document").alias("_of"), F.col("dropped").alias("_dropped")),
        F.col("_document") == F.col("_of"), "left")
    dropped = F.col("_dropped")
    stays = lambda _, i: F.coalesce(
        F.get(dropped, F.floor(i / 64).cast("int")).bitwiseAND(_bit(i)) == 0, F.lit(True))
    lines = F.split(text_of(), "\n")
    count = F.aggregate(F.coalesce(dropped, F.array().cast("array<bigint>")), F.lit(0).cast("long"),
                        lambda n, w: n + F.bit_count(w))
    return joined.withColumns({
        "kept_text": F.when(dropped.isNull(), text_of()).otherwise(F.array_join(F.filter(lines, stays), "\n")),
        "n_lines": F.size(lines).cast("long"), "n_dropped": count}).drop("_document", "_of", "_dropped")
