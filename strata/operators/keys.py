"""Dense surrogate keys without a single-partition window.

``row_number() over (order by k)`` moves every row to one task. Instead the rows
are range-partitioned and sorted on the key, materialised once with a reliable
checkpoint (range bounds are sampled, so the layout must not be recomputed),
and numbered as ``offset of the partition + position inside it``. Only the
per-partition row counts (one row per partition) are combined, and that small
table is broadcast: its size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, shuffle_partitions

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_dense_keys(df: DataFrame, order: Sequence[str | Column], key_name: str,
                      start: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` = start + 1, start + 2, ... in ascending ``order``.

    ``order`` should be unique; equal values get distinct, arbitrary keys.
    """
    base = start if isinstance(start, Column) else F.lit(start)
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    laid_out = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    counts = laid_out.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(part, _POSITION_BITS)
    numbered = laid_out.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(
        key_name, (base + F.col("_offset") + position + 1).cast("bigint")
    ).drop("_mid", "_part", "_offset")
