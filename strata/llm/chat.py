"""Renders logged conversations as training text, after collapsing cumulative snapshots.

Chat logs often hold a conversation once per reply: each snapshot repeats all
earlier turns. Every turn gets a rolling hash of its conversation up to there
(the exclusive-or of 128-bit turn hashes, which include the turn number). A
conversation whose last hash equals an earlier hash of another one is a prefix
of it and goes; of identical conversations the smallest id stays. Only what
remains is rendered.

Hashes roll within blocks of turns and are then carried across blocks, so one
endless conversation is no single group, and it is rendered in several parts.
Many rows may share a turn number or have none: their hashes are joined before
they roll, and rows are numbered by slices of their order, each from where the
slice before it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, shuffle_partitions

BLOCK = 1024          # turns rolled up together, and most turns in one rendered part
_SUM = ("h1", "h2")
_ORDER = ("turn", "role", "text")


def _turns(conversations: DataFrame) -> DataFrame:
    turn = F.coalesce("turn", F.lit(-1)).cast("long").alias("turn")
    rows = conversations.select("conv_id", turn, "role", "text").distinct()
    rows = rows.withColumns({
        "block": F.floor(F.greatest("turn", F.lit(0)) / BLOCK),
        "h1": F.xxhash64(F.lit(1), "turn", "role", F.isnull("role"), "text", F.isnull("text")),
        "h2": F.xxhash64(F.lit(2), "turn", "role", F.isnull("role"), "text", F.isnull("text"))})
    slices = rows.repartitionByRange(shuffle_partitions(conversations.sparkSession), "conv_id", "block", *_ORDER)
    return slices.withColumn("slice", F.spark_partition_id())


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no other one repeats and continues."""
    turns = turns.groupBy("conv_id", "block", "turn").agg(*[F.bit_xor(h).alias(h) for h in _SUM])
    blocks = turns.groupBy("conv_id", "block").agg(*[F.bit_xor(h).alias(h) for h in _SUM], F.max("turn").alias("last"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    carried = blocks.select(
        F.col("conv_id").alias("of"), F.col("block").alias("at"), F.max("last").over(whole).alias("last"),
        *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"before_{h}") for h in _SUM])
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    rolled = (turns.select("conv_id", "block", "turn", *[F.bit_xor(h).over(so_far).alias(h) for h in _SUM])
              .join(carried, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
              .select("conv_id", (F.col("turn") == F.col("last")).alias("whole"),
                      *[F.col(h).bitwiseXOR(F.col(f"before_{h}")).alias(h) for h in _SUM]))
    prefixes = rolled.where(~F.col("whole")).select(*_SUM).distinct()
    ends = rolled.where("whole").groupBy(*_SUM).agg(F.min("conv_id").alias("conv_id"))
    return ends.join(prefixes, list(_SUM), "left_anti").select("conv_id")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``block``, ``part``, ``n_turns`` and the rendered ``text``.

    Turns are ordered by number, then role and text. Repeated rows count once, a
    NULL turn number comes first, a NULL text is empty, a NULL role is written
    ``unknown``, and rows without a conv_id form one conversation. Conversations
    of up to 1,024 turns numbered from zero are one row (block 0, part 0).
    """
    checkpoint_dir(conversations.sparkSession)
    turns = _turns(conversations).checkpoint()
    kept = maximal_conversations(turns).select(F.col("conv_id").alias("_kept"))
    before = Window.partitionBy("conv_id", "block").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = turns.groupBy("conv_id", "block", "slice").count().select(
        F.col("conv_id").alias("of"), F.col("block").alias("at"), F.col("slice").alias("piece"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("conv_id", "block", "slice").orderBy(*_ORDER)
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"),
                    F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n"))
    placed = (turns.join(kept, F.col("conv_id").eqNullSafe(F.col("_kept")), "left_semi")
              .select("conv_id", "block", "slice", F.row_number().over(order).alias("place"), line.alias("line"))
              .join(offsets, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
                    & (F.col("slice") == F.col("piece")))
              .select("conv_id", "block", (F.col("offset") + F.col("place")).alias("n"), "line")
              .withColumn("part", F.floor((F.col("n") - 1) / BLOCK)))
    parts = placed.groupBy("conv_id", "block", "part").agg(
        F.count(F.lit(1)).alias("n_turns"), F.sort_array(F.collect_list(F.struct("n", "line"))).alias("lines"))
    return parts.select("conv_id", "block", "part", "n_turns", F.array_join("lines.line", "").alias("text"))
