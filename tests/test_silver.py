"""Silver load: returns exclusion, keep-latest by text row id, conversions, checks."""

import pytest
from pyspark.sql import functions as F

from strata.operators.quality import CheckFailed
from strata.plans.schemas import ORDER_FIELDS, SILVER_ORDERS
from strata.plans.silver import kept_lines, load_silver
from strata.sources.tables import Warehouse

RETURN_SCHEMA = "returned string, order_id string, file_name string"


def line(row_id, order_id="O-1", product_id="P-1", sales="1,5", order_date="1/3/2017", **kw):
    base = dict(row_id=row_id, order_id=order_id, order_date=order_date, ship_date="03/03/2017",
                ship_mode="Std", customer_id="C-1", customer_name="Ann", segment="S", country="X",
                city="Town", state="St", postal_code="00001", region="R", product_id=product_id,
                category="Cat", sub_category="Sub", product_name="Thing", sales=sales, quantity="2",
                discount="0,10", profit="-0,5")
    base.update(kw)
    return tuple(base[f] for f in ORDER_FIELDS) + ("orders_2017-03.csv",)


def frame(spark, rows):
    schema = ", ".join(f"{f} string" for f in ORDER_FIELDS) + ", file_name string"
    return spark.createDataFrame(rows, schema)


def test_greatest_text_row_id_wins_and_returns_drop_every_line(spark):
    lines = frame(spark, [line("9"), line("10"), line("5", order_id="O-2"), line("6", order_id="O-2"),
                          line(None, order_id="O-3"), line("1", order_id="O-3")])
    returns = spark.createDataFrame([("No", "O-2", "r.csv"), ("No", "O-2", "r.csv"), (None, None, "r.csv")],
                                    RETURN_SCHEMA)
    kept = kept_lines(lines.select(*ORDER_FIELDS), returns)
    assert sorted((r.order_id, r.row_id) for r in kept.collect()) == [("O-1", "9"), ("O-3", "1")]


def test_ties_survive_ranking_and_fail_the_load(spark, scratch):
    lines = frame(spark, [line("7"), line("7")])
    returns = spark.createDataFrame([], RETURN_SCHEMA)
    assert kept_lines(lines.select(*ORDER_FIELDS), returns).count() == 2
    wh = Warehouse(spark, scratch)
    wh.create_namespaces()
    with pytest.raises(CheckFailed):
        load_silver(wh, lines, returns)
    assert not wh.exists(SILVER_ORDERS)


def test_failed_load_keeps_previous_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_namespaces()
    returns = spark.createDataFrame([], RETURN_SCHEMA)
    first = load_silver(wh, frame(spark, [line("1")]), returns)
    assert first.count() == 1
    with pytest.raises(CheckFailed):
        load_silver(wh, frame(spark, [line("2", sales="1.234,56")]), returns)
    after = wh.read(SILVER_ORDERS).collect()
    assert [r.row_id for r in after] == [1]


def test_conversions_of_a_kept_line(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_namespaces()
    returns = spark.createDataFrame([], RETURN_SCHEMA)
    row = load_silver(wh, frame(spark, [line("007", sales="1,23455")]), returns).first()
    assert row.row_id == 7 and str(row.sales) == "1.2346" and str(row.profit) == "-0.5000"
    assert row.order_date.isoformat() == "2017-03-01"


def test_bad_values_on_returned_orders_do_not_fail(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_namespaces()
    lines = frame(spark, [line("1"), line("2", order_id="O-9", sales="n/a", order_date="31/02/2019")])
    returns = spark.createDataFrame([("Yes", "O-9", "r.csv")], RETURN_SCHEMA)
    assert load_silver(wh, lines, returns).count() == 1


def test_collated_load_matches_case_variants(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_namespaces()
    lines = frame(spark, [line("1", order_id="o-1 "), line("2", order_id="O-5"), line("3", order_id="o-5")])
    returns = spark.createDataFrame([("Yes", "O-1", "r.csv")], RETURN_SCHEMA)
    out = load_silver(wh, lines, returns, fold_case=True).collect()
    assert [(r.row_id, r.order_id) for r in out] == [(3, "o-5")]


def test_odd_tables_fail_the_load(spark, odd, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_namespaces()
    lines = spark.read.parquet(f"{odd}/order_lines_raw.parquet")
    returns = spark.read.parquet(f"{odd}/order_returns_raw.parquet")
    with pytest.raises(CheckFailed):
        load_silver(wh, lines, returns)
    assert not wh.exists(SILVER_ORDERS)
    assert lines.where(F.col("row_id").isNull()).count() > 0
