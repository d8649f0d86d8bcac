"""Approximate profiles against exact counts: within 5% relative error, exact counts exact."""

import os

import duckdb
import pytest

from strata.plans import jobs
from strata.plans.schemas import ORDER_FIELDS


def exact(folder, sql):
    con = duckdb.connect()
    con.execute(f"create view order_lines_raw as select * from read_parquet('{folder}/order_lines_raw.parquet')")
    return con.execute(sql).fetchall()


def close(estimate, truth):
    return abs(estimate - truth) <= 0.05 * truth


@pytest.mark.parametrize("table_dir", ["sf0.01", "odd"])
def test_column_profile_approx_is_within_bounds(spark, data_dir, table_dir):
    folder = os.path.join(data_dir, table_dir)
    got = {r.column_name: (r.non_null, r.approx_distinct)
           for r in jobs.column_profile_approx_job(spark, folder).collect()}
    columns = [*ORDER_FIELDS, "file_name", "landed_at"]
    assert sorted(got) == sorted(columns)
    for c in columns:
        non_null, distinct = exact(folder, f"select count({c}), count(distinct {c}) from order_lines_raw")[0]
        assert got[c][0] == non_null, c
        assert close(got[c][1], distinct), (c, got[c][1], distinct)


@pytest.mark.parametrize("table_dir", ["sf0.01", "odd"])
def test_distinct_customers_by_file_approx_is_within_bounds(spark, data_dir, table_dir):
    folder = os.path.join(data_dir, table_dir)
    got = {r.file_name: (r.lines, r.approx_customers)
           for r in jobs.distinct_customers_by_file_approx_job(spark, folder).collect()}
    truth = exact(folder, "select file_name, count(*), count(distinct customer_id) from order_lines_raw "
                          "group by file_name")
    assert len(got) == len(truth)
    for name, lines, customers in truth:
        assert got[name][0] == lines
        assert close(got[name][1], customers), (name, got[name][1], customers)


def test_empty_text_counts_as_a_value(spark):
    from pyspark.sql import functions as F

    from strata.operators.quality import approximate_distinct
    df = spark.createDataFrame([("a",), ("b",), ("",), (None,)], "v string")
    assert round(df.select(approximate_distinct(F.col("v"))).first()[0]) == 3
