"""Data-quality checks. Each returns a DataFrame of violations (empty when clean).

Row-level checks (missing values, over-long text, failed conversions) run as one
scan that emits an array of findings per row and explodes it: no shuffle, one
pass however many columns are checked. Key checks group once on the key;
Spark's partial aggregation collapses repeated keys before the shuffle, so a
hot key costs one row per map task, not one per line.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(Exception):
    """A load found violations and wrote nothing."""

    def __init__(self, check: str, examples: list):
        self.check = check
        self.examples = examples
        super().__init__(f"{check}: {len(examples)} violation(s), e.g. {examples[:3]}")


def _explode_findings(df: DataFrame, keep: Sequence[str], findings: list[Column],
                      fields: Sequence[str]) -> DataFrame:
    arr = F.filter(F.array(*findings), lambda x: x.isNotNull())
    out = df.select(*keep, F.explode(arr).alias("_f"))
    return out.select(*keep, *[F.col(f"_f.{f}").alias(f) for f in fields])


def missing_values(df: DataFrame, required: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per row and required column that is NULL (empty text is a value)."""
    findings = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name")))
                for c in required]
    return _explode_findings(df, keep, findings, ["column_name"])


def too_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str],
             limit: int = 255) -> DataFrame:
    """One row per value longer than ``limit`` characters (code points)."""
    findings = [F.when(F.length(c) > limit,
                       F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
                for c in columns]
    return _explode_findings(df, keep, findings, ["column_name", "length"])


def failed_conversions(df: DataFrame, converters: Mapping[str, Callable[[str], Column]],
                       keep: Sequence[str]) -> DataFrame:
    """One row per non-null value whose converter yields NULL: column name and raw value."""
    findings = [F.when(F.col(c).isNotNull() & conv(c).isNull(),
                       F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                for c, conv in converters.items()]
    return _explode_findings(df, keep, findings, ["column_name", "value"])


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Key values held by more than one row, with their row count. NULLs group together."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def dependency_violations(df: DataFrame, checks: Mapping[str, tuple[Sequence[str], str]]) -> DataFrame:
    """Left-hand values that map to more than one distinct non-null right-hand value.

    ``checks`` maps a check name to ``(lhs columns, rhs column)``. All checks run
    in one aggregation: each row emits one (check, lhs, rhs) triple per check;
    the distinct count is planned in two stages, so duplicates of a hot key are
    removed map-side.
    """
    triples = [F.struct(F.lit(name).alias("check"),
                        F.array(*[F.col(c).cast("string") for c in lhs]).alias("lhs"),
                        F.col(rhs).cast("string").alias("rhs"))
               for name, (lhs, rhs) in checks.items()]
    exploded = df.select(F.explode(F.array(*triples)).alias("t")).select("t.*")
    return (exploded.where(F.col("rhs").isNotNull())
            .groupBy("check", "lhs").agg(F.count_distinct("rhs").alias("distinct_values"))
            .where(F.col("distinct_values") > 1))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, simple type name and non-null count, in one pass."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"c{i}").alias("non_null"))
            for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows)))


def approximate_distinct(c, lg_k: int = 14) -> Column:
    """Estimated distinct non-null values of ``c`` from a mergeable HLL sketch.

    With ``lg_k`` = 14 the relative standard error is below 1%. The sketch is a
    fixed-size object per group, so the cost does not grow with the number of
    distinct values, and partial sketches merge across tasks.
    """
    value = F.col(c) if isinstance(c, str) else c
    hashed = F.when(value.isNotNull(), F.xxhash64(value.cast("string")))  # sketches skip empty text
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)), F.lit(0))


def approximate_profile(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column: exact non-null count and an estimate of distinct non-null values."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f.name)).alias(f"n{i}"))
        aggs.append(approximate_distinct(f.name, lg_k).alias(f"d{i}"))
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("non_null"),
                     F.col(f"d{i}").cast("double").alias("approx_distinct"))
            for i, f in enumerate(fields)]
    return stats.select(F.inline(F.array(*rows)))


QUANTILE_K = 2000  # size of a quantile sketch (about 28 kB): ranks are off by about a fifth of a percent at most


def quantiles_by_group(df: DataFrame, group: str, measures: Mapping[str, Column],
                       quantiles: Mapping[str, float]) -> DataFrame:
    """Estimated quantiles of every measure, per ``group`` and over all groups (``group`` NULL).

    ``measures`` maps names to expressions; NULL is left out, and a measure
    without values has no row. Values are read once into one sketch per group
    and measure; the sketches then merge into the overall ones. ``n`` is exact.
    """
    sketches = df.groupBy(group).agg(*[
        F.kll_sketch_agg_double(c.cast("double"), QUANTILE_K).alias(f"s{i}") for i, c in enumerate(measures.values())])
    listed = sketches.select(group, F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"s{i}").alias("sketch")) for i, name in enumerate(measures)])))
    merged = listed.rollup("measure", group).agg(
        F.kll_merge_agg_double("sketch", QUANTILE_K).alias("sketch"), F.grouping("measure").alias("_all"))
    counted = merged.where("_all = 0").withColumn("n", F.kll_sketch_get_n_double("sketch")).where("n > 0")
    return counted.select(group, "measure", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()])


ALIKE_ROWS = 2000  # rows looked at per column for two that agree in more


def _alike(members: DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    """A few rows for every column, as many as possible with the same value there."""
    as_text = [F.col(c).cast("string").alias(c) for c in columns]  # pandas would round whole numbers beside a NULL
    return pd.concat([members.orderBy(F.xxhash64(c)).limit(ALIKE_ROWS).select(*as_text).toPandas()
                      for c in columns]).drop_duplicates()


def _repeats(members: DataFrame, columns: Sequence[str]) -> bool:
    """Whether two rows agree in ``columns``. Hashes travel instead of values; those found twice are looked up."""
    place = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
    twice = [r[0] for r in duplicate_keys(members.select(place.alias("_place")), ["_place"], "_rows").limit(100).collect()]
    if not twice:
        return False
    return not (duplicate_keys(members.where(place.isin(twice)), columns, "_rows").isEmpty()
                and duplicate_keys(members, columns, "_rows").isEmpty())  # different values may share a hash


def minimal_keys(members: DataFrame, columns: Sequence[str]) -> list[tuple[str, ...]]:
    """The smallest column sets that no two rows of ``members`` agree in (NULL agrees with NULL).

    Sets are tried by size, leaving out those that hold a key already found. Two
    rows that agree rule a set out, and most sets are ruled out by a few rows
    that are alike; only the others are looked for in all rows. ``members`` holds
    distinct rows and is read several times: pass a written table.
    """
    alike, keys = _alike(members, columns), []
    for size in range(1, len(columns) + 1 if len(alike) else 1):
        for c in combinations(columns, size):
            if not any(set(k) <= set(c) for k in keys if len(k) < size) and not alike.duplicated(list(c)).any() \
                    and not _repeats(members, c):
                keys.append(c)
    return keys


def require_empty(violations: DataFrame, check: str, sample: int = 5) -> None:
    """Raise :class:`CheckFailed` if ``violations`` has any row."""
    found = violations.limit(sample).collect()
    if found:
        raise CheckFailed(check, [r.asDict() for r in found])
