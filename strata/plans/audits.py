"""Audits of the raw order lines: what the Silver load drops, and why.

Each job takes the raw lines (and returns) as DataFrames and returns its report.
The ``*_SQL`` constants state the same result in plain SQL over tables named
``order_lines_raw`` and ``order_returns_raw``; the tests compare both.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.convert import comma_decimal, day_first_date
from strata.operators.clean import exclude_returns, returned_lines, superseded
from strata.operators.quality import (approximate_distinct, approximate_profile, column_profile,
                                      duplicate_keys, failed_conversions, minimal_keys, missing_values,
                                      quantiles_by_group, too_long)
from strata.plans.schemas import MEASURES, ORDER_FIELDS, RETURN_FIELDS, TEXT_LIMIT
from strata.session import scratch_path

# -- returns and deduplication ---------------------------------------------------

def excluded_returned_lines(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Every raw line the Silver load drops because its order was returned (each once)."""
    return returned_lines(lines, returns).select("row_id", "order_id", "product_id", "file_name")


EXCLUDED_RETURNED_LINES_SQL = """
select row_id, order_id, product_id, file_name from order_lines_raw
where order_id in (select order_id from order_returns_raw where order_id is not null)
"""


def superseded_lines(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Lines of kept orders that lose to a greater text row id of the same order and product."""
    remaining = exclude_returns(lines, returns)
    lost = superseded(remaining, ["order_id", "product_id"], "row_id", "kept_row_id")
    return lost.select("row_id", "order_id", "product_id", "file_name", "kept_row_id")


SUPERSEDED_LINES_SQL = """
with kept as (
  select * from order_lines_raw
  where order_id is null
     or order_id not in (select order_id from order_returns_raw where order_id is not null)),
ranked as (
  select *, max(row_id) over (partition by order_id, product_id) as kept_row_id from kept)
select row_id, order_id, product_id, file_name, kept_row_id from ranked
where kept_row_id is not null and (row_id is null or row_id < kept_row_id)
"""


def returns_unmatched(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Return rows that exclude nothing: NULL order ids and ids matching no line exactly."""
    known = lines.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_known")).distinct()
    nulls = returns.where(F.col("order_id").isNull()).withColumn("reason", F.lit("null"))
    unknown = (returns.where(F.col("order_id").isNotNull())
               .join(known, F.col("order_id") == F.col("_known"), "left_anti")
               .withColumn("reason", F.lit("unknown")))
    return nulls.unionByName(unknown).select("returned", "order_id", "file_name", "reason")


RETURNS_UNMATCHED_SQL = """
select returned, order_id, file_name, 'null' as reason from order_returns_raw where order_id is null
union all
select returned, order_id, file_name, 'unknown' as reason from order_returns_raw r
where order_id is not null
  and not exists (select 1 from order_lines_raw l where l.order_id = r.order_id)
"""


# -- lateness ----------------------------------------------------------------------

def late_lines(lines: DataFrame, days: int = 180) -> DataFrame:
    """Lines that landed more than ``days`` after their (convertible) order date."""
    od = day_first_date("order_date")
    late = F.datediff(F.to_date("landed_at"), F.col("_od"))
    return (lines.withColumn("_od", od).where(F.col("_od").isNotNull())
            .withColumn("days_late", late.cast("int")).where(F.col("days_late") > days)
            .select("row_id", "order_id", "product_id", "file_name",
                    F.col("_od").alias("order_date"), "days_late"))


LATE_LINES_SQL = """
with d as (
  select *, case when regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 then cast(try_strptime(order_date, '%d/%m/%Y') as date) end as od
  from order_lines_raw)
select row_id, order_id, product_id, file_name, od as order_date,
       cast(date_diff('day', od, cast(landed_at as date)) as integer) as days_late
from d where od is not null and date_diff('day', od, cast(landed_at as date)) > 180
"""


# -- keys ------------------------------------------------------------------------------

def duplicate_line_keys(lines: DataFrame) -> DataFrame:
    """(order_id, product_id) pairs on more than one raw line, returned orders included."""
    return duplicate_keys(lines, ["order_id", "product_id"], "line_count")


DUPLICATE_KEYS_SQL = """
select order_id, product_id, count(*) as line_count from order_lines_raw
group by order_id, product_id having count(*) > 1
"""


# -- row checks ---------------------------------------------------------------------------

MEASURE_AND_DATE_CONVERTERS = {**{m: comma_decimal for m in MEASURES},
                               "order_date": day_first_date, "ship_date": day_first_date}


def conversion_failures(lines: DataFrame) -> DataFrame:
    """Non-null measure and date values the Silver load cannot convert, one row per value."""
    return failed_conversions(lines, MEASURE_AND_DATE_CONVERTERS, ["row_id", "order_id", "product_id"])


def _conversion_sql(keep: str = "row_id, order_id, product_id") -> str:
    parts = []
    for m in MEASURES:
        parts.append(f"""select {keep}, '{m}' as column_name, {m} as value
from order_lines_raw where {m} is not null and not coalesce(
  regexp_full_match(replace({m}, ',', '.'), '-?[0-9]+(\\.[0-9]+)?')
  and abs(round(try_cast(replace({m}, ',', '.') as double), 4)) < 1e14, false)""")
    for d in ("order_date", "ship_date"):
        parts.append(f"""select {keep}, '{d}' as column_name, {d} as value
from order_lines_raw where {d} is not null and (not regexp_full_match({d}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
  or try_strptime({d}, '%d/%m/%Y') is null)""")
    return "\nunion all\n".join(parts)


CONVERSION_FAILURES_SQL = _conversion_sql()

SILVER_REQUIRED = ("row_id", "order_id", "order_date", "ship_date", "customer_id", "customer_name",
                   "product_id", *MEASURES)
GOLD_REQUIRED = ("city", "country", "postal_code", "category", "sub_category", "product_name")


def missing_required(lines: DataFrame) -> DataFrame:
    """One row per raw line and field required by Silver or Gold that is NULL."""
    return missing_values(lines, SILVER_REQUIRED + GOLD_REQUIRED, ["row_id", "order_id", "product_id"])


CHECK_NOT_NULL_SQL = "\nunion all\n".join(
    f"select row_id, order_id, product_id, '{c}' as column_name from order_lines_raw where {c} is null"
    for c in SILVER_REQUIRED + GOLD_REQUIRED)


def overlong_values(lines: DataFrame, returns: DataFrame, limit: int = TEXT_LIMIT) -> DataFrame:
    """Raw values longer than ``limit`` characters in either landed table."""
    a = too_long(lines, ORDER_FIELDS, ["row_id"], limit).withColumn("table_name", F.lit("order_lines_raw"))
    b = (too_long(returns, RETURN_FIELDS, [], limit).withColumn("table_name", F.lit("order_returns_raw"))
         .withColumn("row_id", F.lit(None).cast("string")))
    cols = ["table_name", "column_name", "row_id", "length"]
    return a.select(*cols).unionByName(b.select(*cols))


CHECK_LENGTH_SQL = "\nunion all\n".join(
    [f"select 'order_lines_raw' as table_name, '{c}' as column_name, row_id, cast(length({c}) as integer) as length "
     f"from order_lines_raw where length({c}) > 255" for c in ORDER_FIELDS]
    + [f"select 'order_returns_raw' as table_name, '{c}' as column_name, cast(null as varchar) as row_id, "
       f"cast(length({c}) as integer) as length from order_returns_raw where length({c}) > 255"
       for c in RETURN_FIELDS])


# -- profiles -------------------------------------------------------------------------------

def profile(lines: DataFrame) -> DataFrame:
    return column_profile(lines)


def profile_approx(lines: DataFrame) -> DataFrame:
    return approximate_profile(lines)


def customers_by_file_approx(lines: DataFrame) -> DataFrame:
    """Per landed file: exact line count and an estimate of distinct customers."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        approximate_distinct("customer_id").cast("double").alias("approx_customers"))


# -- spot check -----------------------------------------------------------------------------------

def busiest_customer(lines: DataFrame) -> str | None:
    """The non-null customer id on the most lines (ties: the smallest id)."""
    top = (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("customer_id").asc()).limit(1).collect())
    return top[0]["customer_id"] if top else None


def customer_lines(lines: DataFrame, customer_id: str | None = None) -> DataFrame:
    """All raw lines of one customer, by default the busiest account."""
    cid = customer_id if customer_id is not None else busiest_customer(lines)
    return lines.where(F.col("customer_id") == F.lit(cid))


CUSTOMER_SPOT_CHECK_SQL = """
with top as (
  select customer_id from order_lines_raw where customer_id is not null
  group by customer_id order by count(*) desc, customer_id limit 1)
select * from order_lines_raw where customer_id = (select customer_id from top)
"""


# -- first appearances ---------------------------------------------------------------------------

def first_seen_members(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per landed file, customers, places and products seen there for the first time."""
    kinds = {"new_customers": ["customer_id"], "new_places": ["city", "postal_code"], "new_products": ["product_id"]}
    members = [F.struct(F.lit(kind).alias("kind"), F.array(*keys).alias("key")) for kind, keys in kinds.items()]
    # a file counts as a member of its own, so that files without new members are listed
    own = F.struct(F.lit("file").alias("kind"), F.array("file_name").alias("key"))
    firsts = (exclude_returns(lines, returns).select("file_name", F.explode(F.array(own, *members)).alias("m"))
              .where((F.col("m.kind") == "file") | ~F.exists("m.key", F.isnull))
              .groupBy("m.kind", "m.key").agg(F.min("file_name").alias("file_name")))
    return firsts.groupBy("file_name").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])


FIRST_SEEN_MEMBERS_SQL = """
with base as (
  select * from order_lines_raw
  where order_id is null
     or order_id not in (select order_id from order_returns_raw where order_id is not null)),
c as (select f, count(*) n from (select customer_id, min(file_name) f from base
      where customer_id is not null group by 1) group by f),
p as (select f, count(*) n from (select city, postal_code, min(file_name) f from base
      where city is not null and postal_code is not null group by 1, 2) group by f),
r as (select f, count(*) n from (select product_id, min(file_name) f from base
      where product_id is not null group by 1) group by f),
files as (select distinct file_name from base)
select files.file_name, coalesce(c.n, 0) as new_customers, coalesce(p.n, 0) as new_places,
       coalesce(r.n, 0) as new_products
from files left join c on c.f = files.file_name left join p on p.f = files.file_name
left join r on r.f = files.file_name
"""


def _profile_sql() -> str:
    columns = [(c, "string") for c in ORDER_FIELDS] + [("file_name", "string"), ("landed_at", "timestamp_ntz")]
    return "\nunion all\n".join(
        f"select '{c}' as column_name, {i} as position, '{t}' as data_type, count({c}) as non_null "
        f"from order_lines_raw" for i, (c, t) in enumerate(columns, start=1))


COLUMN_PROFILE_SQL = _profile_sql()


# -- per-file load quality --------------------------------------------------------------------

def rejects_by_file(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per landed order file: its lines, and what the Silver load drops or cannot convert.

    ``returned_lines`` are lines of returned orders, ``superseded_lines`` lines
    of kept orders that lose to a greater text row id of the same order and
    product, ``failed_values`` non-null measure and date values that do not
    convert. The columns add up to the whole-table audits (excluded returned
    lines, superseded lines, conversion failures). One shuffle on the line key
    serves the returns flag and the keep-latest window; the per-file totals
    are a partial aggregation to one row per file.
    """
    ids = (returns.where(F.col("order_id").isNotNull())
           .select(F.col("order_id").alias("_return_key"), F.lit(True).alias("_returned")).distinct())
    flagged = lines.join(ids, lines["order_id"] == ids["_return_key"], "left")
    returned = F.coalesce(F.col("_returned"), F.lit(False))
    top = F.max("row_id").over(Window.partitionBy("order_id", "product_id"))
    lost = (~returned & F.col("_top").isNotNull()
            & (F.col("row_id").isNull() | (F.col("row_id") < F.col("_top"))))
    failed = reduce(operator.add, [(F.col(c).isNotNull() & conv(c).isNull()).cast("int")
                                   for c, conv in MEASURE_AND_DATE_CONVERTERS.items()])
    return (flagged.withColumn("_top", top)
            .groupBy("file_name").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(returned).alias("returned_lines"),
                F.count_if(lost).alias("superseded_lines"),
                F.coalesce(F.sum(failed), F.lit(0)).cast("bigint").alias("failed_values")))


REJECTS_BY_FILE_SQL = f"""
with ret as (select distinct order_id from order_returns_raw where order_id is not null),
l as (
  select l.*, r.order_id is not null as is_returned,
         max(l.row_id) over (partition by l.order_id, l.product_id) as top
  from order_lines_raw l left join ret r on l.order_id = r.order_id),
per_file as (
  select file_name, count(*) as lines, count(*) filter (where is_returned) as returned_lines,
         count(*) filter (where not is_returned and top is not null
                          and (row_id is null or row_id < top)) as superseded_lines
  from l group by file_name),
fails as (
  select file_name, count(*) as n from ({_conversion_sql("file_name")}) group by file_name)
select p.file_name, p.lines, p.returned_lines, p.superseded_lines, coalesce(f.n, 0) as failed_values
from per_file p left join fails f on f.file_name = p.file_name
"""


def late_facts_by_batch(lines: DataFrame, returns: DataFrame, days: int = 180) -> DataFrame:
    """Per landed file, the facts a file-by-file load adds from it and how many are late.

    A file's new facts are its Silver lines whose order and product appear in
    no earlier file (the first file holding a key wins). ``late_facts`` counts
    those whose order date lies more than ``days`` before the file landed (its
    earliest ``landed_at``): the rows an incremental reload must still place in
    old periods. Files adding no fact report zeros.
    """
    from strata.plans.pipeline import BATCH, FIRST_BATCH, batch_silver

    ids = returns.where(F.col("order_id").isNotNull()).select("order_id")
    new = batch_silver(lines, ids).where(F.col(BATCH) == F.col(FIRST_BATCH)).select(BATCH, "order_date")
    landed = lines.groupBy(BATCH).agg(F.min("landed_at").alias("landed_at"))
    late = F.datediff(F.to_date("landed_at"), F.col("order_date")) > days
    per_file = (new.join(landed, BATCH).groupBy(BATCH)
                .agg(F.count(F.lit(1)).alias("new_facts"), F.count_if(late).alias("late_facts"),
                     F.min("order_date").alias("oldest_order_date")))
    return (landed.join(per_file, BATCH, "left")
            .select(BATCH, "landed_at", F.coalesce("new_facts", F.lit(0)).alias("new_facts"),
                    F.coalesce("late_facts", F.lit(0)).alias("late_facts"), "oldest_order_date"))


LATE_FACTS_BY_BATCH_SQL = """
with base as (
  select * from order_lines_raw
  where order_id is null
     or order_id not in (select order_id from order_returns_raw where order_id is not null)),
per_file as (
  select * from base
  qualify rank() over (partition by file_name, order_id, product_id order by row_id desc nulls last) = 1),
facts as (
  select file_name, case when regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         then cast(try_strptime(order_date, '%d/%m/%Y') as date) end as od
  from per_file
  qualify file_name = min(file_name) over (partition by order_id, product_id)),
landed as (select file_name, min(landed_at) as landed_at from order_lines_raw group by file_name)
select l.file_name, l.landed_at, count(f.file_name) as new_facts,
       count(*) filter (where date_diff('day', f.od, cast(l.landed_at as date)) > 180) as late_facts,
       min(f.od) as oldest_order_date
from landed l left join facts f on f.file_name = l.file_name
group by l.file_name, l.landed_at
"""


def measure_quantiles(lines: DataFrame) -> DataFrame:
    """Median and 99th percentile of each measure, per landed file and over all files.

    Values that do not convert are left out, and lines of returned orders count.
    """
    return quantiles_by_group(lines, "file_name", {m: comma_decimal(m) for m in MEASURES}, {"median": 0.5, "p99": 0.99})


# Columns among which a natural key of each entity is looked for.
KEY_CANDIDATES = {
    "customer": ("customer_id", "customer_name", "segment"),
    "city": ("city", "country", "state", "postal_code", "region"),
    "product": ("product_id", "category", "sub_category", "product_name"),
    "line": ("order_id", "product_id", "order_date", "ship_date", "ship_mode", "customer_id", "city", "postal_code"),
}


def natural_keys(silver: DataFrame) -> DataFrame:
    """Every minimal natural key of each entity in Silver, with how many members lack a part of it."""
    spark = silver.sparkSession
    found = []
    for entity, columns in KEY_CANDIDATES.items():
        path = scratch_path(spark, f"{entity}-members")
        silver.select(*columns).distinct().write.parquet(path)
        members = spark.read.parquet(path)
        keys = minimal_keys(members, columns)
        if keys:
            lacking = [F.count_if(reduce(operator.or_, [F.isnull(c) for c in key])).alias(f"k{i}")
                       for i, key in enumerate(keys)]
            total, *nulls = members.agg(F.count("*"), *lacking).first()
            found += [(entity, list(key), total, n) for key, n in zip(keys, nulls)]
    return spark.createDataFrame(found, "entity string, key_columns array<string>, members bigint, null_members bigint")
