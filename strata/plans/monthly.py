"""Sales month by month of landing: what was known at each close, and facts that late returns mark.

A line *leads* its order and product from the month it lands until a line with a
greater row id lands. One window over the lines finds every such period, so a
backfill of many months shuffles the lines once instead of once per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.convert import comma_decimal, day_first_date, whole_number
from strata.plans.schemas import LINES_SET_ASIDE, ORDER_FIELDS, SALES_CHANGES, SOURCE_ROW
from strata.plans.silver import CONVERTERS, REQUIRED
from strata.session import scratch_path
from strata.sources import files
from strata.sources.tables import Warehouse

KEY = ("order_id", "product_id")
STEP = "load_by_month"


def month_of(day: str | Column) -> Column:
    """``yyyy-mm`` of a date or a timestamp without time zone."""
    return F.left(F.to_date(day).cast("string"), F.lit(7))


def problems() -> Column:
    """The required fields of a raw order line that are missing or do not convert."""
    converters = {**CONVERTERS, "row_id": lambda c: whole_number(c, "int")}
    return F.array_compact(F.array(*[
        F.when(converters.get(c, F.col)(c).isNull(), F.lit(c)) for c in REQUIRED]))


def return_months(returns: DataFrame) -> DataFrame:
    """Every returned order with the month in which a return first named it."""
    return (returns.where("order_id is not null").groupBy("order_id")
            .agg(F.min(month_of("landed_at")).alias("returned")))


def landing_months(lines: DataFrame, returns: DataFrame) -> list[str]:
    """The months in which lines or returns landed, ascending (a few per year of data)."""
    landed = lines.select("landed_at").unionByName(returns.select("landed_at"))
    return [m for m, in landed.select(month_of("landed_at").alias("m")).distinct().orderBy("m").collect() if m]


def leading_lines(rows: DataFrame) -> DataFrame:
    """Rows whose ``line`` is greater than all earlier ones of its order and product.

    ``rows`` has the key, ``month`` and ``line`` (a struct that orders lines).
    ``next_month`` is added: when the next such line lands, NULL for the last.
    """
    key = Window.partitionBy(*KEY)
    earlier = key.orderBy("month", F.col("line").desc()).rowsBetween(Window.unboundedPreceding, -1)
    leads = rows.withColumn("_best", F.max("line").over(earlier)).where("_best is null or line > _best").drop("_best")
    return leads.withColumn("next_month", F.lead("month").over(key.orderBy("month")))


def sales_as_reported(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Lines and sales of every order month as known at the close of each landing month.

    Returned orders and lines that Silver would refuse do not count. Each line
    adds to its order month when it starts to count and is taken off when it
    stops, so the lines are summed once, not once per close.
    """
    valid = lines.where(F.size(problems()) == 0).select(
        *KEY, month_of("landed_at").alias("month"),
        F.struct("row_id", comma_decimal("sales").alias("sales"), day_first_date("order_date").alias("day")).alias("line"))
    known = leading_lines(valid.join(return_months(returns), "order_id", "left"))
    until = F.least("next_month", "returned")  # the one that is known, if only one is
    counted = known.withColumn("until", until).where("until is null or month < until")
    steps = F.array(F.struct("month", F.lit(1).alias("lines"), F.col("line.sales").alias("sales")),
                    F.struct(F.col("until").alias("month"), F.lit(-1).alias("lines"), (-F.col("line.sales")).alias("sales")))
    changes = (counted.select(month_of("line.day").alias("order_month"), F.explode(steps).alias("step"))
               .select("order_month", "step.*").where("month is not null")
               .groupBy("order_month", "month").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales")))
    so_far = Window.partitionBy("order_month").orderBy("month")
    levels = changes.select("order_month", "month", F.sum("lines").over(so_far).alias("lines"),
                            F.sum("sales").over(so_far).cast("decimal(28,4)").alias("sales"),
                            F.lead("month").over(so_far).alias("until"))
    closes = F.array(*map(F.lit, landing_months(lines, returns))).cast("array<string>")
    valid_at = F.filter(closes, lambda m: (m >= F.col("month")) & (F.isnull("until") | (m < F.col("until"))))
    return (levels.where("lines > 0")
            .select(F.explode(valid_at).alias("closing_month"), "order_month", "lines", "sales"))


def monthly_facts(warehouse: Warehouse) -> DataFrame:
    """The sales facts loaded by :func:`load_by_month`, one per order and product.

    The table holds one row per change of a fact; the latest one counts.
    """
    return (warehouse.read(SALES_CHANGES).groupBy(*KEY)
            .agg(F.max(F.struct("month", SOURCE_ROW, "sales", "loaded_month", "returned_month")).alias("fact"))
            .select(*KEY, "fact.*"))


def _changes(stored: DataFrame, lines: DataFrame, returned: DataFrame, start: str) -> DataFrame:
    """Every change that new ``lines``, and returns from month ``start`` on, make to the facts."""
    line = lambda row, sales: F.struct(F.col(row).alias("row"), sales.alias("sales")).alias("line")
    new = lines.where(F.size("problems") == 0).select(
        *KEY, "month", line("row_id", comma_decimal("sales")), F.lit(None).cast("string").alias("loaded_month"))
    touched = new.select("order_id").unionByName(returned.where(F.col("returned") >= start).select("order_id")).distinct()
    old = (stored.where("returned_month is null").join(touched, "order_id", "left_semi")
           .select(*KEY, "month", line(SOURCE_ROW, F.col("sales")), "loaded_month"))
    leads = leading_lines(new.unionByName(old).join(returned, "order_id", "left")
                          .where("returned is null or month < returned"))
    first = F.min(F.coalesce("loaded_month", "month")).over(Window.partitionBy(*KEY))
    change = lambda month, back: F.struct(month.alias("month"), back.cast("string").alias("returned_month"))
    made = F.array(F.when(F.isnull("loaded_month"), change(F.col("month"), F.lit(None))),
                   F.when(F.isnull("next_month") & F.isnotnull("returned"), change(F.col("returned"), F.col("returned"))))
    return (leads.withColumn("_first", first).withColumn("_made", F.explode(F.array_compact(made)))
            .select(*KEY, F.col("line.row").alias(SOURCE_ROW), F.col("line.sales").alias("sales"),
                    F.col("_first").alias("loaded_month"), "_made.returned_month", "_made.month"))


def load_by_month(warehouse: Warehouse, lines: DataFrame, returns: DataFrame, stop_after: int | None = None) -> DataFrame:
    """Load orders and returns in the order they landed, one commit per month; return the facts.

    In each month returns come first: facts of a returned order stay and are
    marked, and its lines that land from then on are ignored. Of the other lines,
    those with a missing or unreadable required value are kept in a table of
    their own, with the names of the fields at fault; the rest add facts or
    replace those of a smaller row id (of equal ones, the greater sales count).

    Changes of all pending months are worked out and written together, into one
    folder per month; each month's commit moves its folder into the table. A restart goes on after the last committed month, so a month should
    be over before it is loaded. ``stop_after`` ends the run after that many months.
    """
    spark = warehouse.spark
    warehouse.create_namespaces()
    done = max((c["month"] for c in warehouse.commits().values() if c.get("step") == STEP), default="")
    pending = [m for m in landing_months(lines, returns) if m > done][:stop_after]
    if not pending:
        return monthly_facts(warehouse)
    back = return_months(returns).where(F.col("returned") <= pending[-1])
    new = (lines.select(*ORDER_FIELDS, "file_name", month_of("landed_at").alias("month"), problems().alias("problems"))
           .where(F.col("month").between(pending[0], pending[-1])))
    refused = (new.where(F.size("problems") > 0).join(back, "order_id", "left")
               .where("returned is null or month < returned"))
    staged = {SALES_CHANGES: _changes(monthly_facts(warehouse), new, back, pending[0]), LINES_SET_ASIDE: refused}
    root = scratch_path(spark, "months")
    try:
        for spec, rows in staged.items():
            # files of one month each, sized by adaptive execution
            (rows.select(*spec.schema.fieldNames(), F.col("month").alias("_month")).hint("rebalance", F.col("_month"))
             .write.partitionBy("_month").parquet(f"{root}/{spec.table}"))
        filled = {spec: set(files.list_names(spark, f"{root}/{spec.table}")) for spec in staged}
        for month in pending:
            with warehouse.begin() as writes:
                for spec in staged:
                    if f"_month={month}" in filled[spec]:
                        writes.adopt(spec, f"{root}/{spec.table}/_month={month}")
                writes.commit(step=STEP, month=month)
    finally:
        files.remove_tree(spark, root)
    return monthly_facts(warehouse)


# Expected results over ``order_lines_raw`` and ``order_returns_raw``.
_NUMBER = r"case when regexp_full_match(replace({0}, ',', '.'), '-?[0-9]+(\.[0-9]+)?') then try_cast(replace({0}, ',', '.') as decimal(18,4)) end"
_DAY = "case when regexp_full_match({0}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') then try_strptime({0}, '%d/%m/%Y') end"
_VALID_LINES_SQL = f"""
returned as (
  select order_id, min(strftime(landed_at, '%Y-%m')) as returned
  from order_returns_raw where order_id is not null group by order_id),
valid as (
  select order_id, product_id, row_id, strftime(landed_at, '%Y-%m') as month, {_NUMBER.format('sales')} as amount,
         cast({_DAY.format('order_date')} as date) as day
  from order_lines_raw
  where order_id is not null and product_id is not null and customer_id is not null and customer_name is not null
    and regexp_full_match(trim(row_id), '-?[0-9]+') and try_cast(trim(row_id) as integer) is not null
    and day is not null and {_DAY.format('ship_date')} is not null and amount is not null
    and {' and '.join(f"{_NUMBER.format(m)} is not null" for m in ('quantity', 'discount', 'profit'))})
"""

SALES_AS_REPORTED_SQL = f"""
with {_VALID_LINES_SQL},
closes as (
  select distinct strftime(landed_at, '%Y-%m') as closing_month
  from (select landed_at from order_lines_raw union all select landed_at from order_returns_raw)),
known as (
  select * from closes join valid on month <= closing_month
  where not exists (select 1 from returned r where r.order_id = valid.order_id and r.returned <= closing_month)
  qualify row_number() over (partition by closing_month, order_id, product_id
                             order by row_id desc, amount desc, day desc) = 1)
select closing_month, strftime(day, '%Y-%m') as order_month, count(*) as lines, cast(sum(amount) as decimal(28,4)) as sales
from known group by all
"""

FACTS_WITH_LATE_RETURNS_SQL = f"""
with {_VALID_LINES_SQL}
select order_id, product_id, arg_max(amount, {{'row_id': row_id, 'amount': amount}}) as sales,
       min(month) as loaded_month, any_value(returned) as returned_month
from valid left join returned using (order_id)
where returned is null or month < returned group by order_id, product_id
"""
