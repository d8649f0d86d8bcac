"""Runnable jobs: each takes a session and the folder holding the landed tables
(``order_lines_raw.parquet``, ``order_returns_raw.parquet``, ...) and returns its
result as a DataFrame.

Jobs that write warehouse tables do so into a fresh warehouse under the
session's checkpoint folder, so runs never disturb each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dimensions import changed
from strata.operators.quality import dependency_violations, require_empty
from strata.plans import audits, documents, gold, masters, monthly, payloads, products, star, workbooks
from strata.plans.schemas import FACT_SALES, ORDER_FIELDS, RETURN_FIELDS
from strata.plans.pipeline import load_by_file
from strata.plans.silver import (KEPT_LINES_SQL, check_silver, kept_lines, load_silver, silver_sql, typed,
                                 unique_key_violations)
from strata.session import scratch_path
from strata.sources.tables import Warehouse

FIRST_BATCH_END = "orders_2020-01.csv"  # landed files sorting before this name form the early batch

FUNCTIONAL_DEPENDENCIES = {
    "customer_city": (["customer_id"], "city"),
    "city_state": (["city"], "state"),
    "city_state_postcode": (["city", "state"], "postal_code"),
    "city_postcode_state": (["city", "postal_code"], "state"),
    "product_name": (["product_id"], "product_name"),
}


# -- inputs ------------------------------------------------------------------------

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines_raw")


def raw_returns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_returns_raw")


def landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The landed order lines as Bronze receives them: 21 text fields and the file name."""
    return raw_lines(spark, folder).select(*ORDER_FIELDS, "file_name")


def landed_returns(spark: SparkSession, folder: str) -> DataFrame:
    return raw_returns(spark, folder).select(*RETURN_FIELDS, "file_name")


def scratch_warehouse(spark: SparkSession, name: str) -> Warehouse:
    wh = Warehouse(spark, scratch_path(spark, name))
    wh.create_namespaces()
    return wh


def silver_rows(spark: SparkSession, folder: str, extra: tuple[str, ...] = (),
                lines: DataFrame | None = None) -> DataFrame:
    """Silver rows computed from the landed tables and checked as the Silver load
    checks them, without writing a warehouse table; ``extra`` raw columns ride
    along. The rows are written once to a scratch folder under the checkpoint
    folder, so the check and the caller read Parquet instead of recomputing
    the shuffle or holding the rows in executor memory."""
    source = raw_lines(spark, folder) if lines is None else lines
    kept = kept_lines(source.select(*ORDER_FIELDS, *extra), raw_returns(spark, folder), ties="_ties")
    path = scratch_path(spark, "silver-rows")
    typed(kept, (*extra, "_ties")).write.parquet(path)
    rows = spark.read.parquet(path)
    check_silver(rows, kept, ties="_ties")
    return rows.drop("_ties")


def _warehouse_from_tables(spark: SparkSession, folder: str, name: str) -> Warehouse:
    """The Silver and Gold tables the whole load writes from the landed tables.

    Bronze would be an exact copy of tables that are already Parquet, so Silver
    reads them directly.
    """
    wh = scratch_warehouse(spark, name)
    silver = load_silver(wh, raw_lines(spark, folder), raw_returns(spark, folder))
    gold.load_gold(wh, silver, keys_unique=True)
    return wh


# -- Silver ----------------------------------------------------------------------------

def load_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = scratch_warehouse(spark, "load-silver")
    return load_silver(wh, raw_lines(spark, folder), raw_returns(spark, folder))


def load_silver_collated_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = scratch_warehouse(spark, "load-silver-collated")
    return load_silver(wh, raw_lines(spark, folder), raw_returns(spark, folder), fold_case=True)


# -- audits ------------------------------------------------------------------------------

def excluded_returned_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.excluded_returned_lines(raw_lines(spark, folder), raw_returns(spark, folder))


def superseded_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.superseded_lines(raw_lines(spark, folder), raw_returns(spark, folder))


def late_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_lines(raw_lines(spark, folder), 180)


def duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_line_keys(raw_lines(spark, folder))


def dependency_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return dependency_violations(silver_rows(spark, folder), FUNCTIONAL_DEPENDENCIES)


def conversion_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.conversion_failures(raw_lines(spark, folder))


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.missing_required(raw_lines(spark, folder))


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated row ids or order-product keys among the lines Silver would keep (as text)."""
    kept = kept_lines(raw_lines(spark, folder), raw_returns(spark, folder), ties="_ties")
    return unique_key_violations(kept, ties="_ties")


def check_length_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.overlong_values(raw_lines(spark, folder), raw_returns(spark, folder))


def check_foreign_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver lines with no customer, place or product among members of earlier files."""
    rows = silver_rows(spark, folder, extra=("file_name",))
    early = rows.where(F.col("file_name") < F.lit(FIRST_BATCH_END))
    return star.orphans(rows, early)


CHECK_FOREIGN_KEY_SQL = f"""
with kept as ({KEPT_LINES_SQL}),
early as (select * from kept where file_name < '{FIRST_BATCH_END}')
select order_id, product_id, 'customer' as dimension from kept k
where not exists (select 1 from early e where e.customer_id = k.customer_id)
union all
select order_id, product_id, 'city' from kept k
where not exists (select 1 from early e where e.city = k.city and e.postal_code = k.postal_code)
union all
select order_id, product_id, 'product' from kept k
where not exists (select 1 from early e where e.product_id = k.product_id)
"""


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.profile(raw_lines(spark, folder))


def column_profile_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.profile_approx(raw_lines(spark, folder))


def distinct_customers_by_file_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.customers_by_file_approx(raw_lines(spark, folder))


def returns_unmatched_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.returns_unmatched(raw_returns(spark, folder), raw_lines(spark, folder))


def customer_spot_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.customer_lines(raw_lines(spark, folder))


def silver_rejects_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rejects_by_file(raw_lines(spark, folder), raw_returns(spark, folder))


def fact_late_arrivals_by_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_facts_by_batch(raw_lines(spark, folder), raw_returns(spark, folder), 180)


def measure_quantiles_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.measure_quantiles(raw_lines(spark, folder))


def natural_key_discovery_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.natural_keys(silver_rows(spark, folder))


def first_seen_members_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.first_seen_members(raw_lines(spark, folder), raw_returns(spark, folder))


# -- dimensions ------------------------------------------------------------------------------

def _dimension_job(spark: SparkSession, folder: str, which: str, fold_case: bool = False) -> DataFrame:
    wh = scratch_warehouse(spark, f"load-dim-{which}")
    silver = load_silver(wh, raw_lines(spark, folder), raw_returns(spark, folder), fold_case=fold_case)
    return gold.load_dimension(wh, which, silver, fold_case=fold_case)


def load_dim_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, "customer")


def load_dim_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, "city")


def load_dim_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, "product")


def load_dim_product_collated_job(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, "product", fold_case=True)


def _batches(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    lines = raw_lines(spark, folder)
    early = F.col("file_name") < F.lit(FIRST_BATCH_END)
    return lines.where(early), lines.where(~early)


def _dimension_two_batches(spark: SparkSession, folder: str, which: str) -> DataFrame:
    """One dimension after loading the early files, then upserting the later ones."""
    wh = scratch_warehouse(spark, f"dim-{which}-two-batches")
    first, second = _batches(spark, folder)
    returns = raw_returns(spark, folder)
    for batch in (first, second):
        silver = load_silver(wh, batch, returns)
        dim = gold.load_dimension(wh, which, silver)
    return dim


def dim_product_two_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_two_batches(spark, folder, "product")


def dim_city_two_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_two_batches(spark, folder, "city")


def _two_batches_sql(key: list[str], origin: list[str], attrs: list[str], surrogate: str,
                     output: list[str], greatest: str | None = None) -> str:
    """Expected dimension after two type-1 batches split at :data:`FIRST_BATCH_END`.

    A member's surrogate follows (first batch, natural key); its attributes are
    those of the latest batch holding it (``greatest`` is the maximum within a batch).
    """
    staged = []
    for b, cond in ((1, f"file_name < '{FIRST_BATCH_END}'"), (2, f"file_name >= '{FIRST_BATCH_END}'")):
        source = silver_sql(f"(select * from order_lines_raw where {cond})")
        extra = f", max({greatest}) as {greatest}" if greatest else ""
        staged.append(f"select {b} as b, {', '.join(key + attrs)}{extra} from ({source}) "
                      f"group by {', '.join(key + attrs)}")
    values = attrs + ([greatest] if greatest else [])
    latest = ", ".join(f"arg_max_null({v}, b) as {v}" for v in values)
    named = {o: k for k, o in zip(key, origin)}
    cols = ", ".join(f"{named.get(c, c)} as {c}" for c in output)
    return f"""
with staged as ({' union all '.join(staged)}),
members as (
  select {', '.join(key)}, min(b) as first_b, {latest}, row_number() over (order by min(b), {', '.join(key)}) as sk
  from staged group by {', '.join(key)})
select cast(sk as bigint) as {surrogate}, {cols}
from members
"""


DIM_PRODUCT_TWO_BATCHES_SQL = _two_batches_sql(
    ["product_id"], ["product_id_origin"], ["category", "sub_category"], "product_id",
    ["product_id_origin", "category", "sub_category", "product_name"], greatest="product_name")
DIM_CITY_TWO_BATCHES_SQL = _two_batches_sql(
    ["city", "postal_code"], ["city_origin", "postal_code"], ["country", "state", "region"], "city_id",
    ["city_origin", "country", "state", "postal_code", "region"])


def product_changes_between_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose staged attributes differ between the early and the later files."""
    first, second = _batches(spark, folder)
    old = gold.stage_products(silver_rows(spark, folder, lines=first))
    new = gold.stage_products(silver_rows(spark, folder, lines=second))
    attrs = ["category", "sub_category", "product_name"]
    for staged in (old, new):
        require_empty(staged.where((F.col("_variants") > 1) | F.col("_missing")).select("product_id_origin"),
                      "product staging: several values or a missing value per key")
    o = old.select("product_id_origin", *[F.col(a).alias(f"old_{a}") for a in attrs])
    n = new.select("product_id_origin", *[F.col(a).alias(f"new_{a}") for a in attrs])
    both = o.join(n, "product_id_origin")
    return both.where(changed([F.col(f"old_{a}") for a in attrs], [F.col(f"new_{a}") for a in attrs]))


def _staged_products_sql(cond: str) -> str:
    source = silver_sql(f"(select * from order_lines_raw where {cond})")
    return (f"select product_id, category, sub_category, max(product_name) as product_name from ({source}) "
            f"group by product_id, category, sub_category")


PRODUCT_CHANGES_BETWEEN_BATCHES_SQL = f"""
with a as ({_staged_products_sql(f"file_name < '{FIRST_BATCH_END}'")}),
b as ({_staged_products_sql(f"file_name >= '{FIRST_BATCH_END}'")})
select a.product_id as product_id_origin, a.category as old_category, a.sub_category as old_sub_category,
       a.product_name as old_product_name, b.category as new_category, b.sub_category as new_sub_category,
       b.product_name as new_product_name
from a join b on a.product_id = b.product_id
where a.category is distinct from b.category or a.sub_category is distinct from b.sub_category
   or a.product_name is distinct from b.product_name
"""


def alter_dim_column_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = scratch_warehouse(spark, "alter-dim-column")
    silver = load_silver(wh, raw_lines(spark, folder), raw_returns(spark, folder))
    gold.load_dimension(wh, "customer", silver)
    return star.require_customer_name(wh)


# -- facts and the star ---------------------------------------------------------------------

def load_fact_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = scratch_warehouse(spark, "load-fact-sales")
    silver = load_silver(wh, raw_lines(spark, folder), raw_returns(spark, folder))
    gold.load_gold(wh, silver, keys_unique=True)
    return wh.read(FACT_SALES)


def load_fact_sales_rerun_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load, then load the same Silver again with existing facts skipped: nothing changes."""
    wh = scratch_warehouse(spark, "load-fact-sales-rerun")
    silver = load_silver(wh, raw_lines(spark, folder), raw_returns(spark, folder))
    gold.load_gold(wh, silver, keys_unique=True)
    gold.load_gold(wh, silver, skip_existing=True, keys_unique=True)
    return wh.read(FACT_SALES)


def load_warehouse_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = scratch_warehouse(spark, "load-by-file")
    return load_by_file(wh, raw_lines(spark, folder), raw_returns(spark, folder))


def fact_sales_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after loading file by file, with lines that were sent again replacing their facts."""
    wh = scratch_warehouse(spark, "fact-corrections")
    return load_by_file(wh, raw_lines(spark, folder), raw_returns(spark, folder), corrections=True)


def fact_sales_late_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales facts loaded month by month of landing, marked when their order's return arrives later."""
    wh = scratch_warehouse(spark, "late-returns")
    return (monthly.load_by_month(wh, raw_lines(spark, folder), raw_returns(spark, folder))
            .select("order_id", "product_id", "sales", "loaded_month", "returned_month"))


def sales_as_reported_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per order month as known at the close of every landing month."""
    return monthly.sales_as_reported(raw_lines(spark, folder), raw_returns(spark, folder))


def by_file_dimensions_job(spark: SparkSession, folder: str) -> DataFrame:
    """All dimension members after the file-by-file load, with their surrogate keys."""
    wh = scratch_warehouse(spark, "by-file-dimensions")
    load_by_file(wh, raw_lines(spark, folder), raw_returns(spark, folder))
    return gold.dimension_members(wh)


def customer_identities_job(spark: SparkSession, folder: str) -> DataFrame:
    return documents.customer_identities(spark.read.parquet(f"{folder}/customer_docs.parquet"))


def customer_master_job(spark: SparkSession, folder: str) -> DataFrame:
    return masters.customer_master(scratch_warehouse(spark, "customer-master"), read_table(spark, folder, "customer_docs"),
                                   read_table(spark, folder, "invoice_docs"))


def invoice_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return masters.invoice_ledger(scratch_warehouse(spark, "invoice-ledger"), read_table(spark, folder, "invoice_docs"),
                                  read_table(spark, folder, "workbook_rows"))


def star_join_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return star.star_join_sample(_warehouse_from_tables(spark, folder, "star-join"), 10)


def sales_by_month_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return star.sales_by_month_category(_warehouse_from_tables(spark, folder, "sales-by-month"))


def reconcile_fact_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = scratch_warehouse(spark, "reconcile")
    silver = load_silver(wh, raw_lines(spark, folder), raw_returns(spark, folder))
    gold.load_gold(wh, silver, keys_unique=True)
    return star.reconcile(silver, wh.read(FACT_SALES))


# -- documents and payloads ----------------------------------------------------------------

def invoice_find_amount_job(spark: SparkSession, folder: str) -> DataFrame:
    return documents.find_above(read_table(spark, folder, "invoice_docs"), 25.0)


def expenses_at_instant_job(spark: SparkSession, folder: str) -> DataFrame:
    when = dt.datetime(2020, 3, 1, 8, 0, 0, tzinfo=dt.timezone.utc)
    return documents.at_instant(read_table(spark, folder, "expense_docs"), when)


def expenses_at_instant_subsecond_job(spark: SparkSession, folder: str) -> DataFrame:
    when = dt.datetime(2020, 3, 1, 8, 0, 0, 100_000, tzinfo=dt.timezone.utc)
    return documents.at_instant(read_table(spark, folder, "expense_docs"), when)


def customer_invoices_nested_job(spark: SparkSession, folder: str) -> DataFrame:
    return documents.invoices_per_customer(read_table(spark, folder, "customer_docs"),
                                           read_table(spark, folder, "invoice_docs"))


def customer_statements_job(spark: SparkSession, folder: str) -> DataFrame:
    return documents.customer_statements(read_table(spark, folder, "invoice_docs"),
                                         read_table(spark, folder, "expense_docs"))


def document_duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return documents.duplicate_business_keys(read_table(spark, folder, "customer_docs"),
                                             read_table(spark, folder, "invoice_docs"))


def invoice_line_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return documents.invoice_line_amounts(read_table(spark, folder, "invoice_docs"))


def customer_docs_flat_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer documents with nested objects flattened to dotted column names."""
    from strata.plans.imports import flatten
    return flatten(read_table(spark, folder, "customer_docs"))


def payload_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return documents.payload_fields(read_table(spark, folder, "repo_payloads"))


def payload_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    return documents.payload_topics(read_table(spark, folder, "repo_payloads"))


def payload_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.field_inventory(read_table(spark, folder, "repo_payloads"))


def owner_repositories_job(spark: SparkSession, folder: str) -> DataFrame:
    return documents.owner_repositories(read_table(spark, folder, "repo_payloads"))


# -- products --------------------------------------------------------------------------------

def product_return_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return products.return_rates(raw_lines(spark, folder), raw_returns(spark, folder))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return products.bought_together(silver_rows(spark, folder))


def product_history_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = scratch_warehouse(spark, "product-history")
    return products.product_history(wh, raw_lines(spark, folder), raw_returns(spark, folder))


def sales_by_product_version_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales under the category and name that were valid when the lines landed."""
    wh = scratch_warehouse(spark, "sales-by-version")
    history = products.product_history(wh, raw_lines(spark, folder), raw_returns(spark, folder))
    return products.sales_by_version(history, silver_rows(spark, folder, extra=("file_name",)))


# -- workbooks -------------------------------------------------------------------------------

def workbook_sheet_read_job(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.price_list(read_table(spark, folder, "workbook_rows"))


def workbook_sheet_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.sheet_counts(read_table(spark, folder, "workbook_rows"))


def workbook_invoices_job(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.invoice_sheet(read_table(spark, folder, "workbook_rows"))
