"""What the order lines tell about products: return rates, joint purchases and attribute history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.quality import CheckFailed
from strata.plans.gold import _PER_FILE_LINES, CALENDAR_END, CALENDAR_START
from strata.plans.pipeline import BATCH, batch_failures, batch_members, batch_silver
from strata.plans.schemas import PRODUCT_HISTORY
from strata.plans.silver import KEPT_LINES_SQL
from strata.sources.tables import Warehouse


def return_rates(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per product: its orders, how many of them were returned, and their share.

    The warehouse drops returned orders, so this reads the raw lines. Lines are
    reduced to distinct (product, order) pairs before they meet the returns.
    """
    orders = lines.where("product_id is not null and order_id is not null").select("product_id", "order_id").distinct()
    returned = returns.where("order_id is not null").select(F.col("order_id").alias("_returned")).distinct()
    n, back = F.count(F.lit(1)), F.count("_returned")
    return (orders.join(returned, F.col("order_id") == F.col("_returned"), "left").groupBy("product_id")
            .agg(n.alias("orders"), back.alias("returned_orders"), (back / n).alias("return_rate")))


PRODUCT_RETURN_RATES_SQL = """
select product_id, count(distinct order_id) as orders,
       count(distinct order_id) filter (where back) as returned_orders,
       count(distinct order_id) filter (where back) / count(distinct order_id) as return_rate
from (select product_id, order_id,
             order_id in (select order_id from order_returns_raw where order_id is not null) as back
      from order_lines_raw where product_id is not null and order_id is not null)
group by product_id
"""


def bought_together(silver: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how far above chance they do.

    ``lift`` is the share of orders holding both over the product of the two
    shares. Silver has one row per order and product, so an order of n products
    makes n (n - 1) / 2 rows, which are counted before the shuffle. ``silver``
    is read several times and should be a stored table.
    """
    lines = silver.select("order_id", "product_id")
    total = lines.select("order_id").distinct().count()
    orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    side = lambda s: lines.select("order_id", F.col("product_id").alias(f"product_{s}"))
    count = lambda s: orders.select(F.col("product_id").alias(f"product_{s}"), F.col("n").alias(f"orders_{s}"))
    pairs = (side("a").join(side("b"), "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    lift = F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(count("a"), "product_a").join(count("b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
with kept as ({KEPT_LINES_SQL}),
counts as (select product_id, count(*) as n from kept group by product_id)
select a.product_id as product_a, b.product_id as product_b, count(*) as orders_together,
       any_value(x.n) as orders_a, any_value(y.n) as orders_b,
       count(*) * (select count(distinct order_id) from kept)::double / (any_value(x.n) * any_value(y.n)) as lift
from kept a join kept b on a.order_id = b.order_id and a.product_id < b.product_id
join counts x on x.product_id = a.product_id join counts y on y.product_id = b.product_id
group by a.product_id, b.product_id
"""


def product_history(warehouse: Warehouse, lines: DataFrame, returns: DataFrame,
                    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END)) -> DataFrame:
    """Write and return every version of a product's category, subcategory and name.

    Landed files are staged as the file-by-file load stages them, all in one
    pass. A version starts in the first file whose values differ from the
    product's previous file and ends where the next one starts. If any file
    fails a Silver or product check, nothing is written.
    """
    warehouse.create_namespaces()
    returned = returns.where("order_id is not null").select("order_id")
    with warehouse.begin() as writes:
        path = writes.scratch("batches")
        batch_silver(lines, returned).write.parquet(path)
        staged = warehouse.spark.read.parquet(path)
        members = batch_members(staged)
        check = F.col("check")
        failed = (batch_failures(staged, members, calendar)
                  .where(check.startswith("silver") | (check == "product staging")).limit(5).collect())
        if failed:
            raise CheckFailed("product history", [r.asDict() for r in failed])
        in_order = Window.partitionBy("product_id_origin").orderBy(BATCH)
        values = F.struct("category", "sub_category", "product_name")
        starts = (members["product"].withColumn("_before", F.lag(values).over(in_order))
                  .where(~values.eqNullSafe(F.col("_before"))))
        out = writes.write(PRODUCT_HISTORY, starts.select(
            "product_id_origin", F.row_number().over(in_order).alias("version"), "category", "sub_category",
            "product_name", F.col(BATCH).alias("valid_from_file"), F.lead(BATCH).over(in_order).alias("valid_to_file")))
        writes.commit(step="product_history")
    return out


PRODUCT_HISTORY_SQL = _PER_FILE_LINES + """,
staged as (
  select file_name, product_id, category, sub_category, max(product_name) as product_name
  from per_file group by file_name, product_id, category, sub_category),
starts as (
  select * from staged
  qualify row(category, sub_category, product_name) is distinct from
          lag(row(category, sub_category, product_name)) over (partition by product_id order by file_name))
select product_id as product_id_origin,
       cast(row_number() over (partition by product_id order by file_name) as integer) as version,
       category, sub_category, product_name, file_name as valid_from_file,
       lead(file_name) over (partition by product_id order by file_name) as valid_to_file
from starts
"""


def sales_by_version(history: DataFrame, silver: DataFrame) -> DataFrame:
    """Lines and sales of every product version, by the file each line of ``silver`` landed in.

    Lines are summed per product and file before they meet the versions, whose
    intervals [valid_from_file, valid_to_file) leave no gap and do not overlap.
    Versions whose lines were all superseded stay, with zeros.
    """
    measures = ("sales", "quantity", "profit")
    landed = silver.groupBy(F.col("product_id").alias("_product"), F.col(BATCH).alias("_file")).agg(
        F.count("*").alias("lines"), *[F.sum(m).alias(m) for m in measures])
    valid = ((F.col("product_id_origin") == F.col("_product")) & (F.col("_file") >= F.col("valid_from_file"))
             & (F.col("valid_to_file").isNull() | (F.col("_file") < F.col("valid_to_file"))))
    version = ["product_id_origin", "version", "category", "sub_category", "product_name"]
    return history.join(landed, valid, "left").groupBy(*version).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(28,4)").alias(m) for m in measures])


SALES_BY_PRODUCT_VERSION_SQL = f"""
with history as ({PRODUCT_HISTORY_SQL}), kept as ({KEPT_LINES_SQL}),
lines as (select product_id, file_name, {', '.join(
    f"cast(replace({m}, ',', '.') as decimal(18,4)) as {m}" for m in ("sales", "quantity", "profit"))} from kept)
select h.product_id_origin, h.version, h.category, h.sub_category, h.product_name, count(l.product_id) as lines,
       {', '.join(f"cast(coalesce(sum(l.{m}), 0) as decimal(28,4)) as {m}" for m in ("sales", "quantity", "profit"))}
from history h left join lines l on l.product_id = h.product_id_origin and l.file_name >= h.valid_from_file
                                 and (h.valid_to_file is null or l.file_name < h.valid_to_file)
group by all
"""
