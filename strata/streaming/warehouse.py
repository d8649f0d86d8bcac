"""Continuous load of the star schema from streamed order lines.

The state of the Silver stream tells the current line of every order and product
a micro-batch touches. Its customers, places and products are upserted and its
facts merged in one write set, whose commit also records the stream and the
number of the micro-batch. A micro-batch delivered again after a stop is found
there and skipped. A stream started anew replays all lines: each finds its fact
stored from the same line, and nothing changes.
"""

from __future__ import annotations

import datetime as dt
import json
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.quality import CheckFailed
from strata.plans.gold import CALENDAR_END, CALENDAR_START, DIMENSIONS, build_calendar, merge_facts
from strata.plans.pipeline import BATCH, calendar_bounds, merge_dimension
from strata.plans.schemas import DIM_CITY, DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, MEASURES, SOURCE_ROW
from strata.plans.silver import REQUIRED, SILVER_ORDERS_SQL, typed
from strata.sources import files
from strata.sources.tables import Warehouse
from strata.streaming.silver import start_merge

# What Silver or a dimension requires of a line.
REQUIRED_OF_MEMBERS = ("city", "country", "postal_code", "category", "sub_category", "product_name")
# What a line says of its member of each dimension.
MEMBER_COLUMNS = {
    "customer": ("customer_id", "customer_name", "segment"),
    "city": ("city", "postal_code", "country", "state", "region"),
    "product": ("product_id", "category", "sub_category", "product_name"),
}


def stored_batches(warehouse: Warehouse, stream: str) -> set[int]:
    """Micro-batches of a stream that the warehouse holds."""
    return {meta["stream_batch"] for meta in warehouse.commits().values() if meta.get("stream") == stream}


def outer_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Of lines that agree in ``columns``, those with the least and the greatest row id, which becomes their batch.

    They say all that a dimension takes from the lines, and most lines agree with
    others: these are left out before the shuffle.
    """
    ends = F.array(F.min(SOURCE_ROW), F.max(SOURCE_ROW))
    return lines.groupBy(*columns).agg(ends.alias("_ends")).select(*columns, F.explode("_ends").alias(BATCH))


def store_in(warehouse: Warehouse, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """What :func:`strata.streaming.silver.start_merge` does with each micro-batch."""
    spark = warehouse.spark

    def store(batch: DataFrame, number: int) -> None:
        # the checkpoint names its stream: one started anew counts its batches from 0 again
        stream = json.loads(files.read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]
        if number in stored_batches(warehouse, stream):
            batch.write.format("noop").mode("overwrite").save()  # the stream's state still needs the lines
            return
        with warehouse.begin() as writes:
            scratch = writes.scratch("lines")
            source = batch.withColumn(SOURCE_ROW, F.col("row_id"))
            typed(source, (SOURCE_ROW,)).write.parquet(scratch)
            lines = spark.read.parquet(scratch)
            first, last = (F.lit(d) for d in calendar_bounds(warehouse))
            bad = reduce(operator.or_, [F.col(c).isNull() for c in (*REQUIRED, *REQUIRED_OF_MEMBERS)]
                         + [~F.col(c).between(first, last) for c in ("order_date", "ship_date")])
            if found := lines.where(bad).limit(3).collect():
                raise CheckFailed("streamed line", [r.asDict() for r in found])
            for which, columns in MEMBER_COLUMNS.items():
                # members take the values of their line with the greatest row id
                members = DIMENSIONS[which]["stage"](outer_lines(lines, columns), by=(BATCH,))
                merge_dimension(warehouse, writes, which, members)
            merge_facts(warehouse, writes, lines)
            writes.commit(step="stream", stream=stream, stream_batch=number)
        files.remove_tree(spark, scratch)

    return store


def upsert_warehouse(warehouse: Warehouse, landing: str, returns: DataFrame, checkpoint: str,
                     files_per_batch: int | None = None,
                     calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END)) -> DataFrame:
    """Load every line landed so far and return :func:`current_sales`.

    A line to be stored that does not convert, lacks a value that Silver or a
    dimension requires, or has a date outside the calendar stops the stream;
    its micro-batch leaves no trace.
    """
    warehouse.create_namespaces()
    build_calendar(warehouse, *calendar_range)
    start_merge(warehouse.spark, landing, returns, store_in(warehouse, checkpoint), checkpoint,
                files_per_batch).awaitTermination()
    return current_sales(warehouse)


def current_sales(warehouse: Warehouse) -> DataFrame:
    """The facts with the source ids of their product, customer and place."""
    facts = warehouse.read(FACT_SALES)
    product = warehouse.read(DIM_PRODUCT).select("product_id", F.col("product_id_origin").alias("_product"))
    customer = warehouse.read(DIM_CUSTOMER).select("customer_id", F.col("customer_id_origin").alias("_customer"))
    city = warehouse.read(DIM_CITY).select("city_id", F.col("city_origin").alias("city"), "postal_code")
    return (facts.join(product, "product_id").join(customer, "customer_id").join(city, "city_id")
            .select("order_id", F.col("_product").alias("product_id"), F.col("_customer").alias("customer_id"), "city",
                    "postal_code", "order_date", "ship_date", "ship_mode", *MEASURES))


# Expected-result SQL: after the whole stream, the facts are the Silver lines.
WAREHOUSE_FACTS_SQL = f"""
select order_id, product_id, customer_id, city, postal_code,
       cast(strftime(order_date, '%Y%m%d') as integer) as order_date,
       cast(strftime(ship_date, '%Y%m%d') as integer) as ship_date, ship_mode, {', '.join(MEASURES)}
from ({SILVER_ORDERS_SQL})
"""
