"""Joins of rows with what is known about their key, when one key may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 10_000     # keys with more than one in so many rows are joined by broadcast


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of ``per_key``, which has one row per non-null ``key``.

    ``size`` is a column of ``per_key``: how many ``rows`` have that key. Fewer
    than ``FREQUENT`` keys can have more than one in ``FREQUENT`` rows, so these
    are broadcast; the others are joined by key, with few rows each. ``rows`` is
    read twice: pass a written table.
    """
    total = per_key.agg(F.sum(size)).first()[0] or 0
    frequent = F.col(size) > total / FREQUENT
    few = F.broadcast(per_key.where(frequent))
    rest = rows.join(few.select(key), key, "left_anti").join(per_key.where(~frequent), key)
    return rows.join(few, key).unionByName(rest)
