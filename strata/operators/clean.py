"""Cleaning operators of the Silver load: returns exclusion and keep-latest deduplication.

Both are keyed on the order: the exclusion is an anti join on ``order_id`` and
the deduplication a window over ``(order_id, product_id)``. When the anti join
shuffles the lines on ``order_id``, that hash partitioning already clusters every
``(order_id, product_id)`` group, so the window adds no second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.convert import folded


def exclude_returns(lines: DataFrame, returns: DataFrame, key: str = "order_id",
                    fold_case: bool = False) -> DataFrame:
    """Lines whose ``key`` equals no non-null ``key`` of ``returns``.

    The return flag is not read: every line of a listed order is dropped. With
    ``fold_case`` ids compare ignoring case and trailing spaces. Returned ids are
    deduplicated before the join, so repeated return rows cost nothing; the join
    strategy (broadcast or shuffle) is left to adaptive execution, which measures
    the returned-id side at run time.
    """
    ids = returns.where(F.col(key).isNotNull())
    if fold_case:
        ids = ids.select(folded(key).alias("_return_key")).distinct()
        return lines.join(ids, folded(lines[key]) == ids["_return_key"], "left_anti")
    ids = ids.select(F.col(key).alias("_return_key")).distinct()
    return lines.join(ids, lines[key] == ids["_return_key"], "left_anti")


def returned_lines(lines: DataFrame, returns: DataFrame, key: str = "order_id") -> DataFrame:
    """The complement of :func:`exclude_returns`: lines of returned orders, each once."""
    ids = returns.where(F.col(key).isNotNull()).select(F.col(key).alias("_return_key")).distinct()
    return lines.join(ids, lines[key] == ids["_return_key"], "left_semi")


def keep_latest(df: DataFrame, keys: Sequence[str | Column], order: str = "row_id",
                ties: str | None = None) -> DataFrame:
    """Rows whose ``order`` value is the greatest of their key group (NULL lowest).

    Ties all survive (``rank``, not ``row_number``): a key left with two rows is
    reported by the uniqueness check rather than resolved at random. Text
    ordering is binary, so ``'9'`` beats ``'10'``. Spark plans ``rank() = 1`` with
    a group limit on both sides of the shuffle. ``ties`` names an added column:
    the number of rows kept for the row's key (above 1 for a tie), counted by a
    window with the rank's own partitioning, so without another shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    kept = df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
    if ties:
        kept = kept.withColumn(ties, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return kept


def superseded(df: DataFrame, keys: Sequence[str | Column], order: str = "row_id",
               kept_name: str = "kept_row_id") -> DataFrame:
    """Rows that lose to a greater ``order`` value in their key group.

    Adds ``kept_name``, the winning value. Rows tied with the winner are not
    listed; a NULL loses whenever the group holds a non-null value.
    """
    w = Window.partitionBy(*keys)
    best = F.max(order).over(w)
    out = df.withColumn(kept_name, best)
    return out.where(F.col(kept_name).isNotNull()
                     & (F.col(order).isNull() | (F.col(order) < F.col(kept_name))))
