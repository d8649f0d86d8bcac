"""Gold: the star schema (three type-1 dimensions, a calendar and the sales fact).

Dimension loads stage members from Silver with one aggregation each (map-side
partial aggregation collapses the hot customers and products before the
shuffle), check that each natural key has one staged row, and upsert.
The fact load swaps business keys for surrogates with left joins (the
calendar is broadcast: its size is fixed by its date range; the other
dimensions are joined by whatever strategy adaptive execution picks from their
measured size, and its skew handling splits a hot customer's partition), numbers
new facts after the current maximum and appends them in one commit.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.convert import date_key, folded
from strata.operators.dimensions import UpsertPlan, scd1_upsert, stage_members
from strata.operators.keys import assign_dense_keys
from strata.operators.quality import CheckFailed
from strata.plans.schemas import (DIM_CITY, DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES,
                                    MEASURES, SOURCE_ROW, SOURCED_FACTS, TableSpec)
from strata.sources import files
from strata.sources.tables import Warehouse, WriteSet

CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2050, 12, 31)
# A calendar of at most this many days is broadcast to the fact join.
CALENDAR_BROADCAST_DAYS = 1_000_000


# -- staging ------------------------------------------------------------------

def _batch_keys(by: Sequence[str]) -> dict[str, Column]:
    return {b: F.col(b) for b in by}


def _exact_only(fold_case: bool) -> None:
    if fold_case:
        raise ValueError("only products can be staged ignoring case")


def _stored_spelling(staged: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """``staged`` with the stored spelling of members that are equal but for case and trailing spaces."""
    known = stored.groupBy(folded(key).alias("_folded")).agg(F.min(key).alias("_spelling"))
    return (staged.join(known, folded(key) == F.col("_folded"), "left")
            .withColumn(key, F.coalesce("_spelling", key)).drop("_folded", "_spelling"))


def stage_customers(silver: DataFrame, fold_case: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """One row per customer (per ``by`` group, such as a batch column, when given)."""
    _exact_only(fold_case)
    return stage_members(silver, {**_batch_keys(by), "customer_id_origin": F.col("customer_id")},
                         {"customer_name": F.col("customer_name"), "segment": F.col("segment")},
                         ["customer_id_origin", "customer_name"])


def stage_cities(silver: DataFrame, fold_case: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """One row per place, keyed by city and postal code together."""
    _exact_only(fold_case)
    return stage_members(silver, {**_batch_keys(by), "city_origin": F.col("city"),
                                  "postal_code": F.col("postal_code")},
                         {"country": F.col("country"), "state": F.col("state"), "region": F.col("region")},
                         ["city_origin", "country", "postal_code"])


def stage_products(silver: DataFrame, fold_case: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """One row per product with its category, subcategory and greatest name.

    A product staged under two (category, subcategory) pairs has ``_variants``
    above 1. With ``fold_case`` ids, categories and names compare ignoring case
    and trailing spaces; a group stores its binary-smallest id, category and
    subcategory spelling and the name greatest under that comparison.
    """
    required = ["product_id_origin", "category", "sub_category", "product_name"]
    if not fold_case:
        return stage_members(silver, {**_batch_keys(by), "product_id_origin": F.col("product_id")},
                             {"category": F.col("category"), "sub_category": F.col("sub_category")},
                             required, greatest={"product_name": F.max("product_name")})
    grouped = silver.groupBy(*by, folded("product_id").alias("_k")).agg(
        F.min("product_id").alias("product_id_origin"),
        F.count_distinct(F.struct(folded("category"), folded("sub_category"))).alias("_variants"),
        F.min("category").alias("category"), F.min("sub_category").alias("sub_category"),
        F.max_by("product_name", F.struct(folded("product_name"), F.col("product_name"))).alias("product_name"))
    missing = reduce(operator.or_, [F.col(c).isNull() for c in required])
    return grouped.drop("_k").withColumn("_missing", missing)


DIMENSIONS = {
    "customer": dict(spec=DIM_CUSTOMER, surrogate="customer_id", key=["customer_id_origin"],
                     attrs=["customer_name", "segment"], stage=stage_customers),
    "city": dict(spec=DIM_CITY, surrogate="city_id", key=["city_origin", "postal_code"],
                 attrs=["country", "state", "region"], stage=stage_cities),
    "product": dict(spec=DIM_PRODUCT, surrogate="product_id", key=["product_id_origin"],
                    attrs=["category", "sub_category", "product_name"], stage=stage_products),
}


def upsert_dimension(warehouse: Warehouse, writes: WriteSet, which: str, silver: DataFrame,
                     fold_case: bool = False) -> UpsertPlan:
    """Stage, check and upsert one dimension into ``writes``.

    A batch that changes nothing writes no new version.
    """
    d = DIMENSIONS[which]
    staged, stored = d["stage"](silver, fold_case), warehouse.read(d["spec"])
    if fold_case:
        staged = _stored_spelling(staged, stored, d["key"][0])
    plan = scd1_upsert(stored, staged, d["surrogate"], d["key"], d["attrs"], which)
    if not plan.is_noop:
        plan.merged = writes.write(d["spec"], plan.merged)
    plan.release()
    return plan


def load_dimension(warehouse: Warehouse, which: str, silver: DataFrame,
                   fold_case: bool = False) -> DataFrame:
    """Upsert one dimension from Silver in its own commit and return it."""
    with warehouse.begin() as writes:
        upsert_dimension(warehouse, writes, which, silver, fold_case=fold_case)
        writes.commit(step=f"load_dim_{which}")
    return warehouse.read(DIMENSIONS[which]["spec"])


def dimension_members(warehouse: Warehouse) -> DataFrame:
    """Members of the three dimensions in one table: natural key, surrogate and attributes as lists."""
    return reduce(DataFrame.unionByName, [
        warehouse.read(d["spec"]).select(
            F.lit(which).alias("dimension"), F.array(*d["key"]).alias("natural_key"),
            F.col(d["surrogate"]).cast("bigint").alias("surrogate"), F.array(*d["attrs"]).alias("attributes"))
        for which, d in DIMENSIONS.items()])


# -- calendar -------------------------------------------------------------------

def calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in parallel."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("date"))
            .select(date_key("date").alias("id_date"), "date",
                    F.dayofmonth("date").alias("giorno"), F.month("date").alias("mese"),
                    F.year("date").alias("anno")))


def build_calendar(warehouse: Warehouse, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """Write the calendar if the warehouse has none."""
    if not warehouse.exists(DIM_DATE):
        with warehouse.begin() as writes:
            writes.write(DIM_DATE, calendar(warehouse.spark, start, end))
            writes.commit(step="build_calendar", calendar_days=(end - start).days + 1)
    return warehouse.read(DIM_DATE)


# -- facts ----------------------------------------------------------------------

def resolve_fact_keys(silver: DataFrame, customers: DataFrame, cities: DataFrame,
                      products: DataFrame, dates: DataFrame, broadcast_dates: bool = True,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Silver lines with surrogate keys and yyyymmdd date keys (NULL where a lookup misses).

    Keeps ``_product_origin`` (the Silver text id) for ordering new facts, and
    the ``carry`` columns of ``silver``.
    """
    s = silver.alias("s")
    cal = F.broadcast(dates) if broadcast_dates else dates
    od = cal.select(F.col("date").alias("_od"), F.col("id_date").alias("_od_key"))
    sd = cal.select(F.col("date").alias("_sd"), F.col("id_date").alias("_sd_key"))
    p = products.select(F.col("product_id").alias("_p_key"), F.col("product_id_origin").alias("_p_origin"))
    c = customers.select(F.col("customer_id").alias("_c_key"), F.col("customer_id_origin").alias("_c_origin"))
    ci = cities.select(F.col("city_id").alias("_ci_key"), F.col("city_origin").alias("_ci_origin"),
                       F.col("postal_code").alias("_ci_postal"))
    joined = (s.join(p, F.col("s.product_id") == F.col("_p_origin"), "left")
              .join(od, F.col("s.order_date") == F.col("_od"), "left")
              .join(sd, F.col("s.ship_date") == F.col("_sd"), "left")
              .join(c, F.col("s.customer_id") == F.col("_c_origin"), "left")
              .join(ci, (F.col("s.city") == F.col("_ci_origin"))
                    & (F.col("s.postal_code") == F.col("_ci_postal")), "left"))
    return joined.select(
        F.col("s.order_id").alias("order_id"), F.col("_p_key").alias("product_id"),
        F.col("_od_key").alias("order_date"), F.col("_c_key").alias("customer_id"),
        F.col("_ci_key").alias("city_id"), F.col("_sd_key").alias("ship_date"),
        F.col("s.ship_mode").alias("ship_mode"), *[F.col(f"s.{m}").alias(m) for m in MEASURES],
        F.col("s.product_id").alias("_product_origin"), *[F.col(f"s.{c}").alias(c) for c in carry])


FACT_KEYS = ("order_id", "product_id", "order_date", "customer_id", "city_id", "ship_date")


def _resolved(warehouse: Warehouse, silver: DataFrame, carry: Sequence[str]) -> DataFrame:
    """:func:`resolve_fact_keys` with the warehouse's dimensions."""
    small_calendar = calendar_days(warehouse) <= CALENDAR_BROADCAST_DAYS
    return resolve_fact_keys(silver, warehouse.read(DIM_CUSTOMER), warehouse.read(DIM_CITY),
                             warehouse.read(DIM_PRODUCT), warehouse.read(DIM_DATE), small_calendar, carry)


def _lookup_missed() -> Column:
    return reduce(operator.or_, [F.col(c).isNull() for c in FACT_KEYS])


def append_facts(warehouse: Warehouse, writes: WriteSet, silver: DataFrame,
                 skip_existing: bool = False, new_order: Sequence[str] = (),
                 keys_unique: bool = False) -> int:
    """Resolve, check and append Silver lines as new facts into ``writes``; returns the count.

    One aggregate job checks every lookup hit (a miss would break the not-null
    and foreign-key rules), that (order_id, product) is unique in the batch, and
    counts lines already stored. Without ``skip_existing`` a stored line fails
    the batch; with it such lines are skipped, so a rerun adds nothing. New
    facts are numbered in ``(*new_order, order_id, product)`` order, where
    ``new_order`` names Silver columns (such as the batch a line came from).
    ``keys_unique`` skips the uniqueness count (a shuffle of every key) when
    the caller's checks already guarantee one line per (order_id, product),
    as the Silver load's do.
    """
    resolved = _resolved(warehouse, silver, carry=new_order)
    # stored facts outside the batch's range of orders cannot clash: their row groups are skipped
    low, high = silver.agg(F.min("order_id"), F.max("order_id")).first()
    existing = (warehouse.read(FACT_SALES).where(F.col("order_id").between(F.lit(low), F.lit(high)))
                .select("order_id", "product_id", F.lit(True).alias("_stored")))
    scratch = writes.scratch("facts")
    resolved.join(existing, ["order_id", "product_id"], "left").write.parquet(scratch)
    flagged = warehouse.spark.read.parquet(scratch)
    missing = _lookup_missed()
    stats = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_stored").isNotNull()).alias("stored"),
        F.count_if(missing).alias("misses"),
        (F.count(F.lit(1)) if keys_unique else F.count_distinct("order_id", "_product_origin")).alias("keys"),
    ).first()
    try:
        if stats["misses"]:
            raise CheckFailed("fact key lookup", [r.asDict() for r in flagged.where(missing).limit(5).collect()])
        if stats["keys"] != stats["rows"]:
            raise CheckFailed("fact unique key", [{"rows": stats["rows"], "distinct keys": stats["keys"]}])
        if stats["stored"] and not skip_existing:
            clash = flagged.where(F.col("_stored").isNotNull()).select("order_id", "product_id").limit(5)
            raise CheckFailed("fact already loaded", [r.asDict() for r in clash.collect()])
        count = stats["rows"] - stats["stored"]
        if count:
            top = max_fact_id(warehouse)
            new = flagged.where(F.col("_stored").isNull()).drop("_stored")
            order = [*map(F.col, new_order), F.col("order_id"), F.col("_product_origin")]
            writes.write(FACT_SALES, assign_dense_keys(new, order, "id_sales", start=top))
            writes.note(fact_max_id=top + count)
    finally:
        files.remove_tree(warehouse.spark, scratch)
    return count


def merge_facts(warehouse: Warehouse, writes: WriteSet, silver: DataFrame, new_order: Sequence[str] = ()) -> None:
    """Add Silver lines as facts; a line with a greater row id replaces the stored fact of its order and product.

    ``silver`` has one line per order and product, with its row id as landed
    text in ``source_row_id``; row ids compare as text. A replaced fact keeps
    its ``id_sales``. Stored versions without a replaced fact stay as they are;
    the others are written anew, so readers need no merge. Merging a line again
    changes nothing. New facts are numbered as :func:`append_facts` does.
    """
    scratch = writes.scratch("merged-facts")
    low, high = silver.agg(F.min("order_id"), F.max("order_id")).first()
    stored = (warehouse.read_with_version(SOURCED_FACTS).where(F.col("order_id").between(F.lit(low), F.lit(high)))
              .select("order_id", "product_id", "id_sales", F.col(SOURCE_ROW).alias("_stored_row"), "_version"))
    _resolved(warehouse, silver, carry=(*new_order, SOURCE_ROW)).join(
        stored, ["order_id", "product_id"], "left").write.parquet(scratch)
    merged = warehouse.spark.read.parquet(scratch)
    newer = F.col("id_sales").isNotNull() & (
        F.col("_stored_row").isNull() | (F.col(SOURCE_ROW) > F.col("_stored_row")))
    stats = merged.agg(F.count_if(_lookup_missed()).alias("misses"), F.count_if(F.col("id_sales").isNull()).alias("new"),
                       F.collect_set(F.when(newer, F.col("_version"))).alias("versions")).first()
    try:
        if stats["misses"]:
            missed = merged.where(_lookup_missed()).limit(5).collect()
            raise CheckFailed("fact key lookup", [r.asDict() for r in missed])
        columns = SOURCED_FACTS.schema.fieldNames()
        parts = []
        if stats["new"]:
            top = max_fact_id(warehouse)
            order = [*map(F.col, new_order), F.col("order_id"), F.col("_product_origin")]
            parts.append(assign_dense_keys(merged.where(F.col("id_sales").isNull()).drop("id_sales"), order,
                                           "id_sales", start=top).select(*columns))
            writes.note(fact_max_id=top + stats["new"])
        if stats["versions"]:
            changed = merged.where(newer).select(*columns)
            same = (warehouse.read_with_version(SOURCED_FACTS).where(F.col("_version").isin(stats["versions"]))
                    .join(changed.select("id_sales"), "id_sales", "left_anti").select(*columns))
            parts += [changed, same]
        if parts:
            writes.write(SOURCED_FACTS, reduce(DataFrame.unionByName, parts))
            writes.replace(SOURCED_FACTS, stats["versions"])
    finally:
        files.remove_tree(warehouse.spark, scratch)


def recorded_fact_max_id(warehouse: Warehouse) -> int | None:
    """The greatest ``id_sales`` as recorded by the last commit that appended facts.

    None when no commit recorded one (no facts, or facts written by other means).
    Facts appended here take the ids after this maximum, so ids are dense from 1.
    """
    recorded = [m["fact_max_id"] for _, m in sorted(warehouse.commits().items()) if "fact_max_id" in m]
    return int(recorded[-1]) if recorded else None


def max_fact_id(warehouse: Warehouse) -> int:
    """The greatest stored ``id_sales``, from the commit log when recorded there."""
    recorded = recorded_fact_max_id(warehouse)
    if recorded is not None:
        return recorded
    if not warehouse.exists(FACT_SALES):
        return 0
    return int(warehouse.read(FACT_SALES).agg(F.coalesce(F.max("id_sales"), F.lit(0))).first()[0])


def calendar_days(warehouse: Warehouse) -> int:
    """Rows of the calendar, which bound its broadcast (recorded when it is built)."""
    recorded = [m["calendar_days"] for m in warehouse.commits().values() if "calendar_days" in m]
    if recorded:
        return int(recorded[-1])
    return warehouse.read(DIM_DATE).count()


def load_fact_sales(warehouse: Warehouse, silver: DataFrame, skip_existing: bool = False,
                    keys_unique: bool = False) -> DataFrame:
    with warehouse.begin() as writes:
        append_facts(warehouse, writes, silver, skip_existing, keys_unique=keys_unique)
        writes.commit(step="load_fact_sales")
    return warehouse.read(FACT_SALES)


# -- whole warehouse -------------------------------------------------------------

def load_gold(warehouse: Warehouse, silver: DataFrame, skip_existing: bool = False,
              calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
              keys_unique: bool = False) -> None:
    """The calendar if absent, the three dimensions, then the fact.

    The dimensions are independent of each other, so their jobs are submitted
    concurrently and committed together; the fact commits after them.
    ``keys_unique``: ``silver`` is the checked output of the Silver load.
    """
    build_calendar(warehouse, *calendar_range)
    with warehouse.begin() as writes:
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            for upsert in [pool.submit(upsert_dimension, warehouse, writes, which, silver)
                           for which in ("city", "customer", "product")]:
                upsert.result()
        writes.commit(step="load_dimensions")
    load_fact_sales(warehouse, silver, skip_existing, keys_unique=keys_unique)


def table_label(spec: TableSpec) -> str:
    """``bronze_orders``, ``silver_orders``; Gold tables by their own name (``dim_city``)."""
    return spec.table if spec.namespace == "gold" else f"{spec.namespace}_{spec.table}"


def table_counts(warehouse: Warehouse, specs: list[TableSpec]) -> DataFrame:
    """Row count of each table, computed in one job over all tables."""
    parts = [warehouse.read(s).select(F.lit(table_label(s)).alias("table_name")) for s in specs]
    union = reduce(DataFrame.unionByName, parts)
    counts = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = warehouse.spark.createDataFrame([(table_label(s),) for s in specs], "table_name string")
    return (names.join(counts, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


# Expected-result SQL over ``order_lines_raw`` and ``order_returns_raw``: one load into empty tables.
def _with_silver(body: str) -> str:
    from strata.plans.silver import SILVER_ORDERS_SQL
    return f"with silver as ({SILVER_ORDERS_SQL}),\n{body}"


_DIMS_SQL = """
dim_customer as (
  select cast(row_number() over (order by customer_id) as bigint) as customer_id,
         customer_id as customer_id_origin, customer_name, segment
  from (select distinct customer_id, customer_name, segment from silver)),
dim_city as (
  select cast(row_number() over (order by city, postal_code) as bigint) as city_id,
         city as city_origin, country, state, postal_code, region
  from (select distinct city, country, state, postal_code, region from silver)),
dim_product as (
  select cast(row_number() over (order by product_id) as bigint) as product_id,
         product_id as product_id_origin, category, sub_category, max(product_name) as product_name
  from silver group by product_id, category, sub_category),
fact_sales as (
  select cast(row_number() over (order by s.order_id, s.product_id) as bigint) as id_sales,
         s.order_id, p.product_id, cast(strftime(s.order_date, '%Y%m%d') as integer) as order_date,
         c.customer_id, ci.city_id, cast(strftime(s.ship_date, '%Y%m%d') as integer) as ship_date,
         s.ship_mode, s.sales, s.quantity, s.discount, s.profit
  from silver s
  join dim_product p on p.product_id_origin = s.product_id
  join dim_customer c on c.customer_id_origin = s.customer_id
  join dim_city ci on ci.city_origin = s.city and ci.postal_code = s.postal_code)
"""

DIM_CUSTOMER_SQL = _with_silver(_DIMS_SQL + "select * from dim_customer")
DIM_CITY_SQL = _with_silver(_DIMS_SQL + "select * from dim_city")
DIM_PRODUCT_SQL = _with_silver(_DIMS_SQL + "select * from dim_product")
FACT_SALES_SQL = _with_silver(_DIMS_SQL + "select * from fact_sales")

# Products grouped by id ignoring case and trailing spaces: the binary-smallest id,
# category and subcategory spelling, and the name greatest under the same comparison.
_DIM_PRODUCT_COLLATED = """
with silver as ({silver}),
products as (
  select min(product_id) as product_id_origin, min(category) as category, min(sub_category) as sub_category,
         arg_max(product_name, {{'folded': lower(upper(rtrim(product_name))), 'text': product_name}}) as product_name
  from silver group by lower(upper(rtrim(product_id))))
select cast(row_number() over (order by product_id_origin) as bigint) as product_id, *
from products
"""


def _collated_product_sql() -> str:
    from strata.plans.silver import SILVER_ORDERS_COLLATED_SQL
    return _DIM_PRODUCT_COLLATED.format(silver=SILVER_ORDERS_COLLATED_SQL)


DIM_PRODUCT_COLLATED_SQL = _collated_product_sql()


# Dimensions after loading files one at a time: a member's surrogate follows (first file,
# natural key); its values are those of the latest file holding it (NULL included).
_PER_FILE_LINES = """
with base as (
  select * from order_lines_raw
  where order_id is null
     or order_id not in (select order_id from order_returns_raw where order_id is not null)),
per_file as (
  select * from base
  qualify rank() over (partition by file_name, order_id, product_id order by row_id desc nulls last) = 1)
"""


def _dimension_by_file_sql(key: list[str], origin: list[str], attrs: list[str], surrogate: str,
                           output: list[str], greatest: str | None = None) -> str:
    extra = f", max({greatest}) as {greatest}" if greatest else ""
    values = attrs + ([greatest] if greatest else [])
    named = {o: k for k, o in zip(key, origin)}
    cols = ", ".join(f"{named.get(c, c)} as {c}" for c in output)
    group = ", ".join(["file_name", *key, *attrs])
    return _PER_FILE_LINES + f""",
staged as (select {group}{extra} from per_file group by {group}),
members as (
  select {', '.join(key)}, {', '.join(f'arg_max_null({v}, file_name) as {v}' for v in values)},
         row_number() over (order by min(file_name), {', '.join(key)}) as sk
  from staged group by {', '.join(key)})
select cast(sk as bigint) as {surrogate}, {cols} from members
"""


DIM_CUSTOMER_BY_FILE_SQL = _dimension_by_file_sql(
    ["customer_id"], ["customer_id_origin"], ["customer_name", "segment"], "customer_id",
    ["customer_id_origin", "customer_name", "segment"])
DIM_CITY_BY_FILE_SQL = _dimension_by_file_sql(
    ["city", "postal_code"], ["city_origin", "postal_code"], ["country", "state", "region"], "city_id",
    ["city_origin", "country", "state", "postal_code", "region"])
DIM_PRODUCT_BY_FILE_SQL = _dimension_by_file_sql(
    ["product_id"], ["product_id_origin"], ["category", "sub_category"], "product_id",
    ["product_id_origin", "category", "sub_category", "product_name"], greatest="product_name")

# Files loaded one at a time: a member's surrogate follows (first file, natural key);
# a fact comes from the first file holding its key; id_sales follows (file, key).
FACT_SALES_BY_FILE_SQL = """
with base as (
  select * from order_lines_raw
  where order_id is null
     or order_id not in (select order_id from order_returns_raw where order_id is not null)),
per_file as (
  select * from base
  qualify rank() over (partition by file_name, order_id, product_id order by row_id desc nulls last) = 1),
customers as (
  select customer_id, row_number() over (order by f, customer_id) as sk
  from (select customer_id, min(file_name) as f from per_file group by customer_id)),
cities as (
  select city, postal_code, row_number() over (order by f, city, postal_code) as sk
  from (select city, postal_code, min(file_name) as f from per_file group by city, postal_code)),
products as (
  select product_id, row_number() over (order by f, product_id) as sk
  from (select product_id, min(file_name) as f from per_file group by product_id)),
facts as (
  select * from per_file
  qualify row_number() over (partition by order_id, product_id order by file_name) = 1)
select cast(row_number() over (order by f.file_name, f.order_id, f.product_id) as bigint) as id_sales,
       f.order_id, cast(p.sk as bigint) as product_id,
       cast(strftime(strptime(f.order_date, '%d/%m/%Y'), '%Y%m%d') as integer) as order_date,
       cast(c.sk as bigint) as customer_id, cast(ci.sk as bigint) as city_id,
       cast(strftime(strptime(f.ship_date, '%d/%m/%Y'), '%Y%m%d') as integer) as ship_date,
       f.ship_mode,
       cast(replace(f.sales, ',', '.') as decimal(18,4)) as sales,
       cast(replace(f.quantity, ',', '.') as decimal(18,4)) as quantity,
       cast(replace(f.discount, ',', '.') as decimal(18,4)) as discount,
       cast(replace(f.profit, ',', '.') as decimal(18,4)) as profit
from facts f
join products p on p.product_id = f.product_id
join customers c on c.customer_id = f.customer_id
join cities ci on ci.city = f.city and ci.postal_code = f.postal_code
"""

# The same load when a line with a greater row id, from any file, replaces the fact of its key.
FACT_SALES_CORRECTED_SQL = FACT_SALES_BY_FILE_SQL.replace("""
  select * from per_file
  qualify row_number() over (partition by order_id, product_id order by file_name) = 1)""", """
  select *, min(file_name) over (partition by order_id, product_id) as first_file from per_file
  qualify row_number() over (partition by order_id, product_id order by row_id desc, file_name) = 1)""").replace(
    "order by f.file_name, f.order_id", "order by f.first_file, f.order_id")
