"""Continuous Silver upsert from streamed order lines.

Per (order_id, product_id) a streaming aggregation keeps, in Spark's state
store, the line with the greatest text ``row_id`` seen so far (``max_by``; a
line replaces the stored one only when its row id is strictly greater, and
late lines follow the same rule). In update mode each micro-batch emits the
current best line of every key it touched; those lines are converted and
checked, then written to a change-log folder named by batch id, overwritten if
the batch is replayed, so a restart never duplicates. Silver is the change log
merged on read: the greatest ``row_id`` per key, starting from the newest
snapshot that :func:`compact_silver` wrote. A line to be stored that does
not convert, or lacks a required field, raises inside the batch: the stream
stops and that batch (and its state) is not committed.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.clean import exclude_returns
from strata.operators.quality import CheckFailed
from strata.plans.schemas import ORDER_FIELDS, SILVER_SCHEMA
from strata.plans.silver import REQUIRED, typed
from strata.session import checkpoint_dir
from strata.sources import files
from strata.streaming.bronze import landed_line_stream


def best_lines(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per key of non-returned orders, the streamed line with the greatest text row id.

    Runs as a stateful aggregation in the JVM: partial aggregation collapses a
    key's lines inside a micro-batch before the shuffle, and the state holds one
    line per key.
    """
    earlier = F.coalesce(-F.unix_micros(F.col("landed_at").cast("timestamp")), F.lit(-(1 << 62)))
    candidates = exclude_returns(lines.select(*ORDER_FIELDS, earlier.alias("_earlier"), (-F.col("_row")).alias("_above")),
                                 returns).where(F.col("row_id").isNotNull())
    line = F.struct(*[F.col(c) for c in ORDER_FIELDS])
    rank = F.struct("row_id", "_earlier", "_above")  # of equal row ids, the line that landed first
    best = candidates.groupBy("order_id", "product_id").agg(F.max_by(line, rank).alias("_line"))
    return best.select(*[F.col(f"_line.{c}").alias(c) for c in ORDER_FIELDS])


def _store_batch(log: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        rows = typed(batch, ("row_id",)).toDF(*SILVER_SCHEMA.fieldNames(), "row_id_text")
        rows = rows.persist()
        missing = rows.where(reduce(operator.or_, [F.col(c).isNull() for c in REQUIRED])).limit(3).collect()
        if missing:
            rows.unpersist()
            raise CheckFailed("streamed silver line", [r.asDict() for r in missing])
        rows.write.mode("overwrite").parquet(f"{log}/batch={batch_id:012d}")
        rows.unpersist()
    return store


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on local disk and checkpoints it incrementally, so one line per key
# for every key of Silver does not have to fit in executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_merge(spark: SparkSession, landing: str, returns: DataFrame, store: Callable[[DataFrame, int], None],
                checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Start a query that hands ``store`` the best line of every key each micro-batch touches.

    The state store provider named by the session is used; when it names none,
    this query uses RocksDB (the choice is recorded in the checkpoint, and the
    session setting is left as it was). The number of state partitions is the
    session's ``spark.sql.shuffle.partitions`` at the first start.
    """
    ids = returns.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    lines = landed_line_stream(spark, landing, files_per_batch).withColumn("_row", F.col("_metadata.row_index"))
    writer = (best_lines(lines, ids).writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if spark.conf.get(STATE_STORE_PROVIDER, None) is not None:
        return writer.start()
    spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER)


def start_silver_upsert(spark: SparkSession, landing: str, returns: DataFrame, log: str,
                        checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Start merging streamed lines into the Silver change log at ``log`` (see :func:`start_merge`)."""
    return start_merge(spark, landing, returns, _store_batch(log), checkpoint, files_per_batch)


def committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last micro-batch id the query committed (-1 if none)."""
    done = [int(n) for n in files.list_names(spark, f"{checkpoint.rstrip('/')}/commits") if n.isdigit()]
    return max(done, default=-1)


def _snapshots(spark: SparkSession, log: str) -> list[tuple[int, str]]:
    """Complete snapshots under ``log``: (last batch they include, folder), oldest first."""
    base = f"{log.rstrip('/')}/_snapshots"
    found = []
    for name in files.list_names(spark, base):
        if name.startswith("upto=") and files.exists(spark, f"{base}/{name}/_SUCCESS"):
            found.append((int(name[5:].split("-", 1)[0]), f"{base}/{name}"))
    return sorted(found)


def _merged(spark: SparkSession, log: str, upto: int) -> DataFrame:
    """The greatest text row id per key over batches up to ``upto``, with ``row_id_text``.

    Reading starts from the newest snapshot taken at or before ``upto``; only
    change-log batches after it are merged in.
    """
    snaps = [s for s in _snapshots(spark, log) if s[0] <= upto]
    start = snaps[-1][0] if snaps else -1
    later = [n for n in files.list_names(spark, log) if n.startswith("batch=") and start < int(n[6:]) <= upto]
    changes = spark.read.parquet(log).where((F.col("batch") > F.lit(start)) & (F.col("batch") <= F.lit(upto)))
    if snaps:
        snapshot = spark.read.parquet(snaps[-1][1]).withColumn("batch", F.lit(start))
        changes = snapshot.unionByName(changes)
    if len(later) + bool(snaps) > 1:  # a batch, or a snapshot, holds each key once
        changes = _latest(changes)
    return changes.select(*SILVER_SCHEMA.fieldNames(), "row_id_text")


MOST_REPEATED = 2_000_000  # keys in several batches whose hashes (8 bytes each) are broadcast


def _latest(changes: DataFrame) -> DataFrame:
    """One line per key: the greatest text row id.

    Most keys are in one batch only. Hashes of the keys tell which may be in
    several, and only the lines of those are shuffled, unless they are too many
    to broadcast.
    """
    checkpoint_dir(changes.sparkSession)
    place = F.xxhash64("order_id", "product_id")
    again = (changes.groupBy(place.alias("_place")).agg(F.count(F.lit(1)).alias("_lines"))
             .where("_lines > 1").select("_place").checkpoint())
    # a key's best line is re-emitted by every batch that touches it: keep one copy
    w = Window.partitionBy("order_id", "product_id").orderBy(F.col("row_id_text").desc(), F.col("batch"))
    newest = lambda lines: lines.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")
    if again.count() > MOST_REPEATED:
        return newest(changes)
    repeated = place == F.col("_place")
    return (changes.join(F.broadcast(again), repeated, "left_anti")
            .unionByName(newest(changes.join(F.broadcast(again), repeated, "left_semi"))))


def current_silver(spark: SparkSession, log: str, checkpoint: str) -> DataFrame:
    """Silver as of the last committed batch: the greatest text row id per key.

    Change-log folders of a batch that failed before its commit are ignored.
    """
    return _merged(spark, log, committed_batch(spark, checkpoint)).select(*SILVER_SCHEMA.fieldNames())


def compact_silver(spark: SparkSession, log: str, checkpoint: str) -> int:
    """Write Silver as of the last committed batch as a snapshot; return that batch id.

    Readers then merge only the snapshot and later change-log batches, so the
    cost of reading Silver follows its size, not the length of the stream's
    history. It can run while the stream runs; a snapshot counts once it is
    complete, and an interrupted one is ignored.
    """
    last = committed_batch(spark, checkpoint)
    if last < 0 or any(s[0] == last for s in _snapshots(spark, log)):
        return last
    folder = f"{log.rstrip('/')}/_snapshots/upto={last:012d}-{uuid.uuid4().hex[:8]}"
    _merged(spark, log, last).write.parquet(folder)
    return last


def upsert_silver(spark: SparkSession, landing: str, returns: DataFrame, log: str,
                  checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    query = start_silver_upsert(spark, landing, returns, log, checkpoint, files_per_batch)
    query.awaitTermination()
    return current_silver(spark, log, checkpoint)
