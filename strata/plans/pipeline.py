"""End-to-end warehouse loads: one landed batch, or landed files one batch at a time.

``load_warehouse`` runs Bronze, Silver, the three dimensions, the calendar and
the fact in order; each step commits on its own and a failing step raises with
its table unchanged.

``load_by_file`` replays landed files as batches in file-name order. Its result
is the one a loop over the files would give (each file's Silver, dimension
upserts and new facts in turn), but pending batches are computed together as
one set: one shuffle of the lines on ``(order_id, product_id)`` yields every
batch's Silver rows and the first batch holding each key; per-batch checks are
one aggregation; each dimension is merged once from the latest batch values of
its members; new facts are appended once. The batches of a group commit
together in one write set that records their names, so a restart resumes at
the first uncommitted batch. A batch failing a check ends the run: the batches
before it are committed, then the failure is raised.
"""

from __future__ import annotations

import datetime as dt
import operator
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.clean import exclude_returns
from strata.operators.dimensions import scd1_upsert
from strata.operators.quality import CheckFailed
from strata.plans.bronze import load_bronze
from strata.plans.schemas import (BRONZE_ORDERS, BRONZE_RETURNS, DIM_DATE, FACT_SALES, ORDER_FIELDS,
                                    SILVER_ORDERS, SILVER_SCHEMA, SOURCE_ROW, WAREHOUSE_TABLES)
from strata.plans.gold import (CALENDAR_END, CALENDAR_START, DIMENSIONS, append_facts, build_calendar,
                               load_gold, merge_facts, table_counts)
from strata.plans.silver import REQUIRED, typed
from strata.sources import files
from strata.sources.tables import Warehouse, WriteSet

BATCH = "file_name"
FIRST_BATCH = "_first_batch"
TIES = "_ties"
# Landed files are computed as one set and committed together until they hold so many
# lines: the most a crash can lose. Every commit costs about a dozen short jobs.
LINES_PER_COMMIT = 20_000_000


def load_warehouse(warehouse: Warehouse, orders: DataFrame, returns: DataFrame,
                   calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END)) -> DataFrame:
    """Load one landed batch end to end into ``warehouse``; return each table's row count."""
    from strata.plans.silver import load_silver

    warehouse.create_namespaces()
    load_bronze(warehouse, orders, returns)
    silver = load_silver(warehouse, warehouse.read(BRONZE_ORDERS), warehouse.read(BRONZE_RETURNS))
    load_gold(warehouse, silver, calendar_range=calendar_range, keys_unique=True)
    return table_counts(warehouse, list(WAREHOUSE_TABLES))


def committed_batches(warehouse: Warehouse) -> set[str]:
    done: set[str] = set()
    for meta in warehouse.commits().values():
        done.update(meta.get("batches", []))
        if "batch" in meta:
            done.add(meta["batch"])
    return done


def stage_landing(warehouse: Warehouse, lines: DataFrame, names: list[str]) -> str:
    """This run's pending lines, partitioned by file name, in a new folder; returns it.

    Used when the pending files are loaded in several groups: each group then
    reads only its own partitions instead of scanning all lines again.
    """
    path = f"{warehouse.root}/_landing/orders-{uuid.uuid4().hex[:12]}"
    (lines.where(F.col(BATCH).isin(names)).select(*ORDER_FIELDS, BATCH)
     .write.partitionBy(BATCH).parquet(path))
    return path


def load_by_file(warehouse: Warehouse, lines: DataFrame, returns: DataFrame,
                 calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
                 stop_after: int | None = None, batches_per_commit: int | None = None,
                 corrections: bool = False) -> DataFrame:
    """Load landed order files as batches in ascending file name; return the fact table.

    Each batch's Silver excludes orders returned anywhere in ``returns``;
    dimensions are upserted (a changed member keeps its surrogate and takes the
    batch's values; new members are numbered after the current maximum in
    (first batch, natural key) order) and only facts whose (order_id, product)
    is not yet stored are appended, numbered in (batch, order_id, product)
    order. With ``corrections`` a line whose fact is stored replaces it if its
    row id is greater (:func:`strata.plans.gold.merge_facts`). Pending batches
    are computed and committed in groups of ``batches_per_commit``, by default as
    many as hold :data:`LINES_PER_COMMIT` lines; a restart skips committed
    batches. ``stop_after`` ends the run after that many new batches.
    """
    warehouse.create_namespaces()
    build_calendar(warehouse, *calendar_range)
    done = committed_batches(warehouse)
    # the list of landed files is one row per file, not per line
    sizes = lines.groupBy(BATCH).agg(F.count(F.lit(1))).orderBy(BATCH).collect()
    pending = [(name, n) for name, n in sizes if name not in done][:stop_after]
    groups = commit_groups(pending, batches_per_commit)
    if not groups:
        return warehouse.read(FACT_SALES)
    staged = stage_landing(warehouse, lines, [name for name, _ in pending]) if len(groups) > 1 else None
    source = lines if staged is None else warehouse.spark.read.parquet(staged)
    returned = returns.where(F.col("order_id").isNotNull()).select("order_id")
    try:
        for group in groups:
            load_batches(warehouse, source, returned, group, corrections)
    finally:
        if staged is not None:
            files.remove_tree(warehouse.spark, staged)
    return warehouse.read(FACT_SALES)


def commit_groups(batches: list[tuple[str, int]], size: int | None = None) -> list[list[str]]:
    """Batches (name, lines) in groups of ``size``, or of at most :data:`LINES_PER_COMMIT` lines where several."""
    groups, held = [], 0
    for name, n in batches:
        full = len(groups[-1]) == size if size and groups else held + n > LINES_PER_COMMIT
        if not groups or full:
            groups.append([])
            held = 0
        groups[-1].append(name)
        held += n
    return groups


def batch_silver(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Every batch's Silver rows at once, typed, with the batch, the first batch
    of the key and the number of lines the batch kept for the key (above 1 for
    a tie of the greatest row id).

    The windows are keyed on ``(order_id, product_id)`` (the per-batch ones add
    the batch), so the lines are shuffled once: hash partitioning on the order
    and product already clusters every (order, product, batch) group.
    """
    kept = exclude_returns(lines.select(*ORDER_FIELDS, BATCH), returns, "order_id")
    key = ["order_id", "product_id"]
    per_key = Window.partitionBy(*key)
    per_batch = Window.partitionBy(*key, BATCH).orderBy(F.col("row_id").desc_nulls_last())
    ranked = (kept.withColumn(FIRST_BATCH, F.min(BATCH).over(per_key))
              .withColumn("_rank", F.rank().over(per_batch))
              .where(F.col("_rank") == 1).drop("_rank")
              .withColumn(TIES, F.count(F.lit(1)).over(Window.partitionBy(*key, BATCH))))
    return typed(ranked.withColumn(SOURCE_ROW, F.col("row_id")), extra=(BATCH, FIRST_BATCH, TIES, SOURCE_ROW))


def batch_members(staged: DataFrame) -> dict[str, DataFrame]:
    """Each dimension's members staged per batch (one row per batch and natural key)."""
    return {which: d["stage"](staged, by=(BATCH,)) for which, d in DIMENSIONS.items()}


def batch_failures(staged: DataFrame, members: dict[str, DataFrame],
                   calendar: tuple[dt.date, dt.date]) -> DataFrame:
    """``(file_name, check, example)`` for each failed check of each batch.

    A batch fails when a kept line has a missing or unconvertible required
    value, a date outside the calendar, a repeated row id or order-product key,
    or when a dimension member is staged with several values or a missing one
    (``members`` from :func:`batch_members`).
    """
    lo, hi = (F.lit(d) for d in calendar)
    missing = reduce(operator.or_, [F.col(c).isNull() for c in REQUIRED])
    outside = reduce(operator.or_, [(F.col(c) < lo) | (F.col(c) > hi) for c in ("order_date", "ship_date")])
    example = F.concat_ws("|", F.col("order_id"), F.col("product_id"))
    parts = [
        staged.where(missing | outside).select(
            BATCH, F.when(missing, "silver required values").otherwise("fact date lookup").alias("check"),
            example.alias("example")),
        staged.groupBy(BATCH, "row_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(BATCH, F.lit("silver unique row_id").alias("check"),
                F.col("row_id").cast("string").alias("example")),
        staged.where(F.col(TIES) > 1).select(BATCH, F.lit("silver unique key").alias("check"),
                                             example.alias("example")),
    ]
    for which, d in DIMENSIONS.items():
        bad = members[which].where((F.col("_variants") > 1) | F.col("_missing"))
        parts.append(bad.select(BATCH, F.lit(f"{which} staging").alias("check"),
                                F.concat_ws("|", *d["key"]).alias("example")))
    return reduce(DataFrame.unionByName, parts)


def latest_members(per_batch: DataFrame, which: str) -> DataFrame:
    """Each member's values from the latest batch holding it, with its first batch."""
    d = DIMENSIONS[which]
    attrs = F.struct(*d["attrs"])
    latest = per_batch.groupBy(*d["key"]).agg(F.max_by(attrs, BATCH).alias("_latest"),
                                              F.min(BATCH).alias(FIRST_BATCH))
    return latest.select(*d["key"], *[F.col(f"_latest.{a}").alias(a) for a in d["attrs"]], FIRST_BATCH,
                         F.lit(1).alias("_variants"), F.lit(False).alias("_missing"))


def merge_dimension(warehouse: Warehouse, writes: WriteSet, which: str, per_batch: DataFrame) -> None:
    d = DIMENSIONS[which]
    plan = scd1_upsert(warehouse.read(d["spec"]), latest_members(per_batch, which), d["surrogate"],
                       d["key"], d["attrs"], which, new_order=(FIRST_BATCH,))
    if not plan.is_noop:
        writes.write(d["spec"], plan.merged)
    plan.release()


def calendar_bounds(warehouse: Warehouse) -> tuple[dt.date, dt.date]:
    row = warehouse.read(DIM_DATE).agg(F.min("date"), F.max("date")).first()
    return row[0], row[1]


def _before(df: DataFrame, batch: str | None) -> DataFrame:
    """Rows of batches sorting before ``batch`` (all rows when it is None)."""
    return df if batch is None else df.where(F.col(BATCH) < F.lit(batch))


def latest_of_batches(rows: DataFrame) -> DataFrame:
    """The line that stands for each order and product after all batches: the greatest row id, the earliest of equals."""
    order = Window.partitionBy("order_id", "product_id").orderBy(F.col(SOURCE_ROW).desc(), BATCH)
    return rows.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def load_batches(warehouse: Warehouse, lines: DataFrame, returned: DataFrame, batches: list[str],
                 corrections: bool = False) -> list[str]:
    """Load ``batches`` (ascending file names) as one write set; return those committed.

    The batches' typed Silver rows are written once to the write set's scratch
    folder, so the checks, the dimension merges and the fact append read
    Parquet instead of recomputing the shuffle (and survive lost executors).
    The per-batch dimension members, far fewer rows than the lines, are kept
    for both the checks and the merges.
    """
    in_group = F.col(BATCH).isin(batches)
    with warehouse.begin() as writes:
        scratch = writes.scratch("batches")
        batch_silver(lines.where(in_group), returned).write.parquet(scratch)
        staged = warehouse.spark.read.parquet(scratch)
        members = {k: m.persist() for k, m in batch_members(staged).items()}
        failures = batch_failures(staged, members, calendar_bounds(warehouse))
        first_failed = failures.agg(F.min(BATCH)).first()[0]
        good = [b for b in batches if first_failed is None or b < first_failed]
        if good:
            rows = _before(staged, first_failed)
            writes.write(SILVER_ORDERS, rows.where(F.col(BATCH) == F.lit(good[-1]))
                         .select(*SILVER_SCHEMA.fieldNames()))
            with ThreadPoolExecutor(max_workers=3) as pool:
                for merge in [pool.submit(merge_dimension, warehouse, writes, which,
                                          _before(members[which], first_failed))
                              for which in ("city", "customer", "product")]:
                    merge.result()
            if corrections:
                merge_facts(warehouse, writes, latest_of_batches(rows), new_order=(FIRST_BATCH,))
            else:
                append_facts(warehouse, writes, rows.where(F.col(BATCH) == F.col(FIRST_BATCH)),
                             skip_existing=True, new_order=(BATCH,), keys_unique=True)
            writes.commit(step="load_by_file", batches=good)
        else:
            writes.abort()
        found = [] if first_failed is None else \
            failures.where(F.col(BATCH) == F.lit(first_failed)).limit(5).collect()
        for m in members.values():
            m.unpersist()
    files.remove_tree(warehouse.spark, scratch)
    if first_failed is not None:
        raise CheckFailed(f"batch {first_failed}", [r.asDict() for r in found])
    return good
