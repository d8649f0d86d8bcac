"""Continuous Bronze ingest: newly landed order-line files appended exactly once.

A file source tracks which files it has read in its checkpoint, and the
Parquet file sink records each committed micro-batch in its own log; readers of
the sink folder see committed batches only. Restarting from the same
checkpoint therefore neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.plans.schemas import ORDER_FIELDS

LANDED_LINE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ORDER_FIELDS]
    + [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())])


# Landed Parquet read per micro-batch when no file count is given: batches track
# the data volume whatever the size of each landed file (at least one file each).
BATCH_BYTES = 1 << 30


def landed_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed Parquet files of order lines as a stream, oldest files first.

    A micro-batch takes ``files_per_batch`` new files when given, else about
    :data:`BATCH_BYTES` of them.
    """
    reader = spark.readStream.schema(LANDED_LINE_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(landing)


def start_bronze_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start appending landed lines to the Bronze folder ``table``.

    ``available_now`` processes what has landed (in several batches) and stops;
    otherwise the query polls every ``processing_time``.
    """
    writer = (landed_line_stream(spark, landing, files_per_batch).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start(table)


def ingest_bronze(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Ingest everything landed so far and return the Bronze table."""
    query = start_bronze_ingest(spark, landing, table, checkpoint, files_per_batch)
    query.awaitTermination()
    return spark.read.schema(LANDED_LINE_SCHEMA).parquet(table)


# Expected-result SQL: after the whole stream, Bronze equals the landed lines.
BRONZE_STREAM_SQL = "select * from order_lines_raw"
