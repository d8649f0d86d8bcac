"""Queries over the loaded star, and checks of the star against Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.quality import CheckFailed
from strata.plans.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES, MEASURES, TEXT_LIMIT
from strata.sources.tables import Warehouse

TOTAL = T.DecimalType(28, 4)


def star_join_sample(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """The ``n`` facts with the smallest ``id_sales``, with their customer's attributes.

    The n-th smallest id is found from the id column alone; as a range filter it
    then reaches the Parquet scan, which skips the row groups above it. Only n
    facts meet the dimension; the dimension side is cut to the customers of those n facts by a
    semi join against a broadcast of at most n keys.
    """
    fact = warehouse.read(FACT_SALES)
    last = fact.select("id_sales").orderBy("id_sales").limit(n).agg(F.max("id_sales")).first()[0]
    top = fact.where(F.col("id_sales") <= F.lit(last)).orderBy("id_sales").limit(n)
    wanted = F.broadcast(top.select("customer_id").distinct())
    customers = warehouse.read(DIM_CUSTOMER).join(wanted, "customer_id", "left_semi")
    cols = [f.name for f in FACT_SALES.schema.fields]
    return (top.join(customers, "customer_id", "left")
            .select(*cols, "customer_id_origin", "customer_name", "segment"))


def sales_by_month_category(warehouse: Warehouse) -> DataFrame:
    """Facts, quantity, sales and profit per order month and product category.

    Facts are first summed per (order day, product), map-side then by key, so
    the joins to the product dimension and the calendar see one row
    per day and product instead of one per line.
    """
    fact = warehouse.read(FACT_SALES)
    daily = fact.groupBy("order_date", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(m).alias(m) for m in ("sales", "quantity", "profit")])
    days = warehouse.read(DIM_DATE).select("id_date", "anno", "mese")
    products = warehouse.read(DIM_PRODUCT).select("product_id", "category")
    joined = (daily.join(days, daily["order_date"] == days["id_date"])
              .join(products, "product_id"))
    return joined.groupBy("anno", "mese", "category").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        *[F.sum(m).cast(TOTAL).alias(m) for m in ("sales", "quantity", "profit")])


def reconcile(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts and measure totals of Silver and the fact, in one pass over both."""
    cols = list(MEASURES)
    s = silver.select(F.lit(True).alias("_silver"), *cols)
    f = fact.select(F.lit(False).alias("_silver"), *cols)
    both = s.unionByName(f)
    side = F.col("_silver")
    totals = both.agg(
        F.count_if(side).alias("s_rows"), F.count_if(~side).alias("f_rows"),
        *[F.sum(F.when(side, F.col(m))).alias(f"s_{m}") for m in cols],
        *[F.sum(F.when(~side, F.col(m))).alias(f"f_{m}") for m in cols])
    rows = [("rows", "s_rows", "f_rows")] + [(m, f"s_{m}", f"f_{m}") for m in cols]
    structs = [F.struct(F.lit(name).alias("measure"),
                        F.coalesce(F.col(a).cast(TOTAL), F.lit(0).cast(TOTAL)).alias("silver_total"),
                        F.coalesce(F.col(b).cast(TOTAL), F.lit(0).cast(TOTAL)).alias("fact_total"))
               for name, a, b in rows]
    out = totals.select(F.inline(F.array(*structs)))
    return out.withColumn("difference", (F.col("fact_total") - F.col("silver_total")).cast(TOTAL))


def orphans(silver: DataFrame, members_from: DataFrame) -> DataFrame:
    """Silver lines whose customer, place or product is not a member of ``members_from``.

    Each dimension is one anti join against the distinct member keys (exact
    text; a NULL key has no member).
    """
    checks = {
        "customer": ["customer_id"],
        "city": ["city", "postal_code"],
        "product": ["product_id"],
    }
    out = None
    for name, keys in checks.items():
        members = members_from.select(*[F.col(k).alias(f"_m_{k}") for k in keys]).distinct()
        cond = None
        for k in keys:
            c = silver[k] == members[f"_m_{k}"]
            cond = c if cond is None else cond & c
        missing = (silver.join(members, cond, "left_anti")
                   .select("order_id", "product_id", F.lit(name).alias("dimension")))
        out = missing if out is None else out.unionByName(missing)
    return out


def require_customer_name(warehouse: Warehouse) -> DataFrame:
    """Make the customer name a required column: verify, then write a new snapshot.

    Fails (keeping the old snapshot) if a name is NULL or longer than the limit.
    The commit records the change, so later loads keep the column required.
    """
    dim = warehouse.read(DIM_CUSTOMER)
    bad = (dim.where(F.col("customer_name").isNull() | (F.length("customer_name") > TEXT_LIMIT))
           .limit(5).collect())
    if bad:
        raise CheckFailed("customer_name required", [r.asDict() for r in bad])
    with warehouse.begin() as writes:
        writes.require(DIM_CUSTOMER, "customer_name")
        out = writes.write(DIM_CUSTOMER, dim)
        writes.commit(step="alter_dim_column")
    return out


def _star_sql(body: str) -> str:
    from strata.plans.gold import _DIMS_SQL, _with_silver
    return _with_silver(_DIMS_SQL + body)


STAR_JOIN_SAMPLE_SQL = _star_sql("""
select f.*, c.customer_id_origin, c.customer_name, c.segment
from (select * from fact_sales order by id_sales limit 10) f
left join dim_customer c on c.customer_id = f.customer_id
""")

SALES_BY_MONTH_CATEGORY_SQL = _star_sql("""
select cast(f.order_date // 10000 as integer) as anno, cast(f.order_date // 100 % 100 as integer) as mese,
       p.category, count(*) as lines,
       cast(sum(f.sales) as decimal(28,4)) as sales, cast(sum(f.quantity) as decimal(28,4)) as quantity,
       cast(sum(f.profit) as decimal(28,4)) as profit
from fact_sales f join dim_product p on p.product_id = f.product_id
group by all
""")

RECONCILE_SQL = _star_sql("""
, totals as (
  select (select count(*) from silver) as s_rows, (select count(*) from fact_sales) as f_rows,
         (select sum(sales) from silver) as s_sales, (select sum(sales) from fact_sales) as f_sales,
         (select sum(quantity) from silver) as s_quantity, (select sum(quantity) from fact_sales) as f_quantity,
         (select sum(discount) from silver) as s_discount, (select sum(discount) from fact_sales) as f_discount,
         (select sum(profit) from silver) as s_profit, (select sum(profit) from fact_sales) as f_profit)
select measure, cast(s as decimal(28,4)) as silver_total, cast(f as decimal(28,4)) as fact_total,
       cast(f - s as decimal(28,4)) as difference
from totals, (values ('rows'), ('sales'), ('quantity'), ('discount'), ('profit')) m(measure),
lateral (select case measure when 'rows' then s_rows when 'sales' then s_sales when 'quantity' then s_quantity
                when 'discount' then s_discount else s_profit end as s,
                case measure when 'rows' then f_rows when 'sales' then f_sales when 'quantity' then f_quantity
                when 'discount' then f_discount else f_profit end as f)
""")
