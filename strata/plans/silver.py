"""Silver orders: returned orders removed, one line per order and product, typed.

Plan shape (one shuffle of the lines): anti join on ``order_id`` against the
distinct returned ids (broadcast when adaptive execution finds them small),
then ``rank() = 1`` over ``(order_id, product_id)`` by text ``row_id`` (when the
anti join instead shuffles on ``order_id``, that partitioning already clusters
those groups), then per-column conversions inside generated code. The typed rows
are written once as an uncommitted table version; the checks read that Parquet
(only the columns they need) and the version is committed only if all pass.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.convert import comma_decimal, day_first_date, folded, whole_number
from strata.operators.clean import exclude_returns, keep_latest
from strata.operators.quality import CheckFailed, failed_conversions, missing_values
from strata.plans.schemas import MEASURES, ORDER_FIELDS, SILVER_ORDERS, SILVER_SCHEMA
from strata.sources.tables import Warehouse

REQUIRED = ("row_id", "order_id", "order_date", "ship_date", "customer_id", "customer_name",
            "product_id", *MEASURES)
CONVERTERS = {
    **{m: comma_decimal for m in MEASURES},
    "order_date": day_first_date,
    "ship_date": day_first_date,
}


def order_key(fold_case: bool = False):
    """The order-and-product key the Silver load groups by."""
    if fold_case:
        return [folded("order_id"), folded("product_id")]
    return [F.col("order_id"), F.col("product_id")]


def kept_lines(lines: DataFrame, returns: DataFrame, fold_case: bool = False,
               ties: str | None = None) -> DataFrame:
    """Raw lines the Silver load keeps, still as text (``ties``: see :func:`keep_latest`)."""
    remaining = exclude_returns(lines, returns, "order_id", fold_case=fold_case)
    return keep_latest(remaining, order_key(fold_case), "row_id", ties=ties)


# Marks the failure raised while writing a key that kept several lines.
TIED_KEY = "silver unique key"


def fail_on_tied_keys(rows: DataFrame, ties: str) -> DataFrame:
    """``rows`` whose ``order_id`` raises for a key that kept several lines.

    Evaluated while the rows are written, so a tie fails the write job itself
    instead of needing another grouping of the keys afterwards.
    """
    key = F.concat_ws(" | ", F.coalesce(F.col("order_id"), F.lit("NULL")),
                      F.coalesce(F.col("product_id"), F.lit("NULL")))
    error = F.raise_error(F.concat(F.lit(f"{TIED_KEY}: "), key))
    return rows.withColumn("order_id", F.when(F.col(ties) > 1, error).otherwise(F.col("order_id")))


def typed(kept: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Convert kept text lines to the Silver schema (NULL where a value does not convert).

    ``extra`` raw columns are carried along unchanged after the Silver columns.
    """
    out = []
    for f in SILVER_SCHEMA.fields:
        if f.name == "row_id":
            out.append(whole_number("row_id", "int").alias("row_id"))
        elif f.name in CONVERTERS:
            out.append(CONVERTERS[f.name](f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return kept.select(*out, *extra)


def unique_key_violations(df: DataFrame, fold_case: bool = False, ties: str | None = None) -> DataFrame:
    """Repeated ``row_id`` or ``(order_id, product_id)`` values, in one aggregation.

    With ``ties`` (the count of lines kept per key, see :func:`keep_latest`)
    only the tied keys' rows join the grouping, instead of every row's key.
    """
    by_row = df.select(F.lit("row_id").alias("key_name"),
                       F.array(F.col("row_id").cast("string")).alias("key_value"))
    keyed = df if ties is None else df.where(F.col(ties) > 1)
    by_key = keyed.select(F.lit("order_product").alias("key_name"),
                          F.array(*order_key(fold_case)).alias("key_value"))
    return (by_row.unionByName(by_key).groupBy("key_name", "key_value")
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def _explain_failure(kept: DataFrame) -> list:
    bad = failed_conversions(kept, {**CONVERTERS, "row_id": lambda c: whole_number(c, "int")},
                             ["row_id", "order_id", "product_id"])
    missing = missing_values(kept, REQUIRED, ["row_id", "order_id", "product_id"])
    return [r.asDict() for r in bad.limit(3).collect()] + [r.asDict() for r in missing.limit(3).collect()]


def load_silver(warehouse: Warehouse, lines: DataFrame, returns: DataFrame,
                fold_case: bool = False) -> DataFrame:
    """Replace Silver orders from Bronze lines and returns; raise and keep the old
    table if a kept value does not convert, a required field is NULL, or a key repeats."""
    kept = kept_lines(lines.select(*ORDER_FIELDS), returns, fold_case, ties="_ties")
    with warehouse.begin() as writes:
        try:
            written = writes.write(SILVER_ORDERS, fail_on_tied_keys(typed(kept, ("_ties",)), "_ties"))
        except Exception as err:
            if TIED_KEY not in str(err):
                raise
            found = (unique_key_violations(kept, fold_case, ties="_ties")
                     .where(F.col("key_name") == "order_product").limit(5).collect())
            raise CheckFailed("silver unique keys", [r.asDict() for r in found]) from None
        check_silver(written, kept, fold_case, keys_checked=True)
        writes.commit(step="load_silver")
    return warehouse.read(SILVER_ORDERS)


def check_silver(written: DataFrame, kept: DataFrame | None = None, fold_case: bool = False,
                 keys_checked: bool = False, ties: str | None = None) -> None:
    """Raise :class:`CheckFailed` unless the typed rows satisfy Silver's table rules.

    One aggregation finds repeated row ids, repeated order-product keys and rows
    with a missing required value (after conversion, a value that did not
    convert is missing too). ``keys_checked`` leaves out the order-product
    keys when the caller already made sure each kept one line; ``ties`` names a
    column of ``written`` counting the lines kept per key (from
    :func:`keep_latest`), so repeated keys are found by a filter, not a grouping.
    """
    any_missing = reduce(operator.or_, [F.col(c).isNull() for c in REQUIRED])
    missing = written.where(any_missing).select(
        F.lit("missing").alias("key_name"), F.array(F.col("row_id").cast("string")).alias("key_value"))
    by_row = written.select(F.lit("row_id").alias("key_name"),
                            F.array(F.col("row_id").cast("string")).alias("key_value"))
    parts = [missing, by_row]
    if ties is not None:
        # a tied key appears once per kept line: the grouping below counts them
        parts.append(written.where(F.col(ties) > 1).select(
            F.lit("order_product").alias("key_name"), F.array(*order_key(fold_case)).alias("key_value")))
    elif not keys_checked:
        parts.append(written.select(F.lit("order_product").alias("key_name"),
                                    F.array(*order_key(fold_case)).alias("key_value")))
    found = (reduce(DataFrame.unionByName, parts).groupBy("key_name", "key_value")
             .agg(F.count(F.lit(1)).alias("n"))
             .where((F.col("key_name") == "missing") | (F.col("n") > 1)).limit(5).collect())
    if any(r["key_name"] == "missing" for r in found):
        raise CheckFailed("silver required values", _explain_failure(kept) if kept is not None else [])
    if found:
        raise CheckFailed("silver unique keys", [r.asDict() for r in found])


# Expected-result SQL over ``order_lines_raw`` and ``order_returns_raw`` (the Silver rows).
KEPT_LINES_SQL = """
select * from order_lines_raw
where order_id is null
   or order_id not in (select order_id from order_returns_raw where order_id is not null)
qualify rank() over (partition by order_id, product_id order by row_id desc nulls last) = 1
"""

SILVER_ORDERS_SQL = f"""
with kept as ({KEPT_LINES_SQL})
select cast(row_id as integer) as row_id, order_id,
       cast(strptime(order_date, '%d/%m/%Y') as date) as order_date,
       cast(strptime(ship_date, '%d/%m/%Y') as date) as ship_date,
       ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region,
       product_id, category, sub_category, product_name,
       cast(replace(sales, ',', '.') as decimal(18,4)) as sales,
       cast(replace(quantity, ',', '.') as decimal(18,4)) as quantity,
       cast(replace(discount, ',', '.') as decimal(18,4)) as discount,
       cast(replace(profit, ',', '.') as decimal(18,4)) as profit
from kept
"""



# The same rows when order and product ids compare ignoring case and trailing spaces.
KEPT_LINES_COLLATED_SQL = """
select * from order_lines_raw
where order_id is null
   or lower(upper(rtrim(order_id))) not in (
        select lower(upper(rtrim(order_id))) from order_returns_raw where order_id is not null)
qualify rank() over (partition by lower(upper(rtrim(order_id))), lower(upper(rtrim(product_id)))
                     order by row_id desc nulls last) = 1
"""

SILVER_ORDERS_COLLATED_SQL = SILVER_ORDERS_SQL.replace(KEPT_LINES_SQL, KEPT_LINES_COLLATED_SQL)


def silver_sql(source: str) -> str:
    """:data:`SILVER_ORDERS_SQL` over ``source`` (a table name or a parenthesised query of raw lines)."""
    return SILVER_ORDERS_SQL.replace("from order_lines_raw", f"from {source}")


CHECK_UNIQUE_SQL = f"""
with kept as ({KEPT_LINES_SQL})
select 'row_id' as key_name, [row_id] as key_value, count(*) as occurrences from kept
group by row_id having count(*) > 1
union all
select 'order_product', [order_id, product_id], count(*) from kept
group by order_id, product_id having count(*) > 1
"""

DEPENDENCY_VIOLATIONS_SQL = f"""
with silver as ({SILVER_ORDERS_SQL})
select 'customer_city' as "check", [customer_id] as lhs, count(distinct city) as distinct_values
from silver group by customer_id having count(distinct city) > 1
union all
select 'city_state', [city], count(distinct state) from silver group by city having count(distinct state) > 1
union all
select 'city_state_postcode', [city, state], count(distinct postal_code) from silver
group by city, state having count(distinct postal_code) > 1
union all
select 'city_postcode_state', [city, postal_code], count(distinct state) from silver
group by city, postal_code having count(distinct state) > 1
union all
select 'product_name', [product_id], count(distinct product_name) from silver
group by product_id having count(distinct product_name) > 1
"""
