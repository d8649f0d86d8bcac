"""Type-1 dimension maintenance: staging members, change detection and upserts.

An upsert is one full outer join of the stored dimension with the staged
members on the natural key. Matched members take the staged attributes and keep
their surrogate; stored members absent from the batch stay unchanged; new
members get surrogates after the current maximum, in natural-key order
(:func:`strata.operators.keys.assign_dense_keys`). Nothing is deleted and no
history is kept.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import assign_dense_keys
from strata.operators.quality import CheckFailed


def changed(old: Sequence[Column], new: Sequence[Column]) -> Column:
    """Null-safe change test: NULL to NULL is no change, NULL to a value is one."""
    return ~F.struct(*old).eqNullSafe(F.struct(*new))


def stage_members(silver: DataFrame, key: dict[str, Column], attrs: dict[str, Column],
                  required: Sequence[str], greatest: dict[str, Column] | None = None) -> DataFrame:
    """One row per natural key, staged in one aggregation (one shuffle on the key).

    ``key`` and ``attrs`` map dimension column names to Silver expressions.
    Adds ``_variants``, 1 when the key has one attribute tuple and 2 when it
    has several (a type-1 load needs exactly one), and ``_missing``, whether a
    required value is NULL. ``greatest`` attributes are not part of the tuple:
    they take the greatest value over the key's rows (their expression is the
    aggregate). The tuple's smallest and greatest values decide whether it
    varies, so the aggregation combines map-side: duplicates of a hot key
    collapse before the shuffle.
    """
    greatest = greatest or {}
    tuple_ = F.struct(*[c.alias(n) for n, c in attrs.items()])
    grouped = silver.groupBy(*[c.alias(n) for n, c in key.items()]).agg(
        F.min(tuple_).alias("_attrs"), F.max(tuple_).alias("_attrs_max"),
        *[agg.alias(n) for n, agg in greatest.items()])
    variants = F.when(F.col("_attrs").eqNullSafe(F.col("_attrs_max")), 1).otherwise(2)
    staged = grouped.select(*key, *[F.col(f"_attrs.{n}").alias(n) for n in attrs], *greatest,
                            variants.alias("_variants"))
    missing = reduce(operator.or_, [F.col(c).isNull() for c in required], F.lit(False))
    return staged.withColumn("_missing", missing)


@dataclass
class UpsertPlan:
    """The merged dimension and how many members changed or are new."""

    merged: DataFrame
    changed: int
    inserted: int
    cached: tuple = ()

    def release(self) -> None:
        """Drop the cached intermediate once the merged dimension is written."""
        for df in self.cached:
            df.unpersist()

    @property
    def is_noop(self) -> bool:
        return self.changed == 0 and self.inserted == 0


def scd1_upsert(current: DataFrame, staged: DataFrame, surrogate: str,
                natural_key: Sequence[str], attributes: Sequence[str], name: str = "dimension",
                new_order: Sequence[str] = ()) -> UpsertPlan:
    """Merge ``staged`` members (from :func:`stage_members`) into ``current`` (type 1).

    One aggregate job checks the staged members (one attribute tuple per key,
    no missing required value) and counts changes; it raises
    :class:`~strata.operators.quality.CheckFailed` before anything is written.
    New members are numbered in ``(*new_order, *natural_key)`` order, where
    ``new_order`` names staged columns (such as the batch a member first
    appears in) that rank ahead of the key.
    """
    cur = current.select(surrogate, *natural_key, *[F.col(a).alias(f"_old_{a}") for a in attributes])
    incoming = staged.select(*natural_key, *attributes, *new_order, "_variants", "_missing",
                             F.lit(True).alias("_staged"))
    joined = cur.join(incoming, list(natural_key), "full_outer")
    staged_flag = F.coalesce(F.col("_staged"), F.lit(False))
    # merged attributes: the staged values when the member is in the batch, else the stored ones
    merged_attrs = [F.when(staged_flag, F.col(a)).otherwise(F.col(f"_old_{a}")).alias(a)
                    for a in attributes]
    flagged = joined.select(
        surrogate, *natural_key, *merged_attrs, *new_order,
        (staged_flag & F.col(surrogate).isNotNull()
         & changed([F.col(f"_old_{a}") for a in attributes], [F.col(a) for a in attributes])
         ).alias("_changed"),
        (staged_flag & F.col(surrogate).isNull()).alias("_new"),
        ((F.col("_variants") > 1) | F.col("_missing")).alias("_bad"),
    ).persist()
    stats = flagged.agg(
        F.count_if(F.col("_changed")).alias("changed"),
        F.count_if(F.col("_new")).alias("inserted"),
        F.count_if(F.col("_bad")).alias("bad"),
        F.coalesce(F.max(surrogate), F.lit(0)).alias("top"),
    ).first()
    if stats["bad"]:
        examples = [r.asDict() for r in flagged.where("_bad").select(*natural_key).limit(5).collect()]
        flagged.unpersist()
        raise CheckFailed(f"{name} staging: several values or a missing value per key", examples)
    kept = flagged.where(~F.col("_new")).select(surrogate, *natural_key, *attributes)
    if stats["inserted"]:
        fresh = assign_dense_keys(
            flagged.where(F.col("_new")).select(*new_order, *natural_key, *attributes),
            [F.col(k) for k in (*new_order, *natural_key)], surrogate, start=int(stats["top"]))
        merged = kept.unionByName(fresh.select(surrogate, *natural_key, *attributes))
    else:
        merged = kept
    return UpsertPlan(merged, int(stats["changed"]), int(stats["inserted"]), (flagged,))
