"""Dimensions, surrogate keys, calendar and facts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.keys import assign_dense_keys
from strata.operators.quality import CheckFailed
from strata.plans import gold, star
from strata.plans.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, SILVER_SCHEMA
from strata.sources.tables import Warehouse


def silver(spark, rows):
    """Silver rows from (row_id, order_id, customer_id, name, segment, product_id, category, product_name)."""
    out = []
    for row_id, order_id, cust, name, segment, prod, category, pname in rows:
        out.append((row_id, order_id, dt.date(2017, 3, 1), dt.date(2017, 3, 2), "Std", cust, name, segment,
                    "X", "Town", "St", "00001", "R", prod, category, "Sub", pname,
                    *[__import__("decimal").Decimal("1.0000")] * 4))
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in SILVER_SCHEMA.fields])
    return spark.createDataFrame(out, nullable)


def warehouse(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_namespaces()
    return wh


def test_dense_keys_match_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k"))
    expected = {r.k: r.n for r in df.select("k", F.row_number().over(Window.orderBy("k")).alias("n")).collect()}
    got = assign_dense_keys(df.repartition(7), [F.col("k")], "n", start=10, partitions=5)
    assert {r.k: r.n - 10 for r in got.collect()} == expected


def test_type1_upsert_two_batches(spark, scratch):
    wh = warehouse(spark, scratch)
    first = silver(spark, [(1, "O1", "C-b", "Bea", None, "P1", "Cat", "apple"),
                           (2, "O2", "C-a", "Al", "A", "P1", "Cat", "Zebra"),
                           (3, "O3", "C-c", "Cy", "A", "P2", "Cat", "x")])
    gold.load_dimension(wh, "customer", first)
    gold.load_dimension(wh, "product", first)
    dim = {r.customer_id_origin: r for r in wh.read(DIM_CUSTOMER).collect()}
    assert {k: v.customer_id for k, v in dim.items()} == {"C-a": 1, "C-b": 2, "C-c": 3}
    assert {r.product_id_origin: r.product_name for r in wh.read(DIM_PRODUCT).collect()}["P1"] == "apple"
    # NULL -> NULL unchanged, value -> NULL and NULL -> value change, C-c absent stays, C-0 is new
    second = silver(spark, [(4, "O4", "C-b", "Bea", None, "P1", "Cat", "apple"),
                            (5, "O5", "C-a", "Al", None, "P1", "Cat", "apple"),
                            (6, "O6", "C-0", "Zed", "B", "P3", "Cat", "y")])
    gold.load_dimension(wh, "customer", second)
    dim = {r.customer_id_origin: (r.customer_id, r.segment) for r in wh.read(DIM_CUSTOMER).collect()}
    assert dim == {"C-a": (1, None), "C-b": (2, None), "C-c": (3, "A"), "C-0": (4, "B")}


def test_unchanged_batch_writes_no_version(spark, scratch):
    wh = warehouse(spark, scratch)
    rows = silver(spark, [(1, "O1", "C-a", "Al", "A", "P1", "Cat", "n")])
    gold.load_dimension(wh, "customer", rows)
    before = wh.committed_versions(DIM_CUSTOMER)
    gold.load_dimension(wh, "customer", rows)
    assert wh.committed_versions(DIM_CUSTOMER) == before


def test_conflicting_members_fail_without_writing(spark, scratch):
    wh = warehouse(spark, scratch)
    rows = silver(spark, [(1, "O1", "C-a", "Al", "A", "P1", "Cat", "n"),
                          (2, "O2", "C-a", "Al", "A", "P1", "Other", "n")])
    with pytest.raises(CheckFailed):
        gold.load_dimension(wh, "product", rows)
    assert not wh.exists(DIM_PRODUCT)
    with pytest.raises(CheckFailed):
        gold.load_dimension(wh, "customer", silver(spark, [(1, "O1", "C-a", None, "A", "P1", "Cat", "n")]))


def test_collated_product_name_is_greatest_ignoring_case(spark):
    rows = silver(spark, [(1, "O1", "C", "N", "A", "P1", "Cat", "apple"),
                          (2, "O2", "C", "N", "A", "p1 ", "cat", "Zebra")])
    staged = gold.stage_products(rows, fold_case=True).collect()
    assert len(staged) == 1 and staged[0].product_name == "Zebra" and staged[0]._variants == 1
    binary = gold.stage_products(rows).collect()
    assert {r.product_id_origin: r.product_name for r in binary}["P1"] == "apple"


def test_calendar_default_range(spark):
    cal = gold.calendar(spark)
    stats = cal.agg(F.count("*"), F.min("id_date"), F.max("id_date"),
                    F.count_if(F.col("id_date") == 20000229)).first()
    assert tuple(stats) == (18628, 20000101, 20501231, 1)


def test_fact_load_rerun_and_calendar_miss(spark, scratch):
    wh = warehouse(spark, scratch)
    rows = silver(spark, [(1, "O1", "C-a", "Al", "A", "P1", "Cat", "n"),
                          (2, "O2", "C-b", "Bo", "A", "P2", "Cat", "m")])
    gold.load_gold(wh, rows)
    assert wh.read(FACT_SALES).count() == 2
    with pytest.raises(CheckFailed):
        gold.load_fact_sales(wh, rows)
    gold.load_gold(wh, rows, skip_existing=True)
    facts = sorted((r.id_sales, r.order_id, r.order_date) for r in wh.read(FACT_SALES).collect())
    assert facts == [(1, "O1", 20170301), (2, "O2", 20170301)]
    early = silver(spark, [(3, "O3", "C-a", "Al", "A", "P1", "Cat", "n")]).withColumn(
        "order_date", F.lit(dt.date(1999, 12, 31)))
    with pytest.raises(CheckFailed):
        gold.load_fact_sales(wh, early)
    assert wh.read(FACT_SALES).count() == 2


def test_a_later_collated_batch_keeps_the_stored_spelling(spark, scratch):
    wh = warehouse(spark, scratch)
    for product in ("P1", "p1 "):
        rows = silver(spark, [(1, "O1", "C-a", "Al", "A", product, "Cat", "apple")])
        out = gold.load_dimension(wh, "product", rows, fold_case=True)
    assert [r.product_id_origin for r in out.collect()] == ["P1"]
    with pytest.raises(ValueError):
        gold.load_dimension(wh, "customer", rows, fold_case=True)


def test_star_sample_with_gaps_in_ids(spark, scratch):
    from strata.plans.schemas import FACT_SALES
    from strata.plans.star import star_join_sample
    wh = warehouse(spark, scratch)
    facts = spark.range(1000, 1300, 3).select(
        *[(F.col("id") if f.name == "id_sales" else F.lit(1)).cast(f.dataType).alias(f.name) for f in FACT_SALES.schema.fields])
    with wh.begin() as writes:
        writes.write(FACT_SALES, facts)
        writes.commit(step="facts")
    assert sorted(r.id_sales for r in star_join_sample(wh).collect()) == list(range(1000, 1030, 3))


def declared_nullable(wh, spec, column):
    """Whether the newest version's files allow NULL in a column."""
    folder = f"{wh.table_path(spec)}/v={wh.committed_versions(spec)[-1]:08d}"
    schemas = [pq.read_schema(f"{folder}/{name}") for name in os.listdir(folder) if name.endswith(".parquet")]
    return any(s.field(column).nullable for s in schemas)


def test_required_column_stays_required_after_the_next_load(spark, scratch):
    wh = warehouse(spark, scratch)
    gold.load_dimension(wh, "customer", silver(spark, [(1, "O1", "C-b", "Bea", None, "P1", "Cat", "apple")]))
    assert declared_nullable(wh, DIM_CUSTOMER, "customer_name")
    star.require_customer_name(wh)
    assert not declared_nullable(wh, DIM_CUSTOMER, "customer_name")
    again = Warehouse(spark, scratch)  # as a later run sees it
    dim = gold.load_dimension(again, "customer", silver(spark, [(2, "O2", "C-c", "Cy", "S", "P1", "Cat", "apple")]))
    assert len(again.committed_versions(DIM_CUSTOMER)) == 3
    assert not declared_nullable(again, DIM_CUSTOMER, "customer_name")
    assert declared_nullable(again, DIM_CUSTOMER, "segment")
    assert sorted(r.customer_name for r in dim.collect()) == ["Bea", "Cy"]
    with pytest.raises(Exception, match="required column customer_name"), again.begin() as writes:
        writes.write(DIM_CUSTOMER, dim.withColumn("customer_name", F.lit(None).cast("string")))


@pytest.mark.parametrize("name", [None, "x" * 256])
def test_failing_migration_keeps_the_old_snapshot(spark, scratch, name):
    wh = warehouse(spark, scratch)
    with wh.begin() as writes:
        writes.write(DIM_CUSTOMER, spark.createDataFrame(
            [(1, "C-a", name, None)], "customer_id long, customer_id_origin string, customer_name string, segment string"))
        writes.commit()
    with pytest.raises(CheckFailed):
        star.require_customer_name(wh)
    assert len(wh.committed_versions(DIM_CUSTOMER)) == 1 and not wh.required_columns(DIM_CUSTOMER)
