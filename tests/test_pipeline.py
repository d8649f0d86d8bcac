"""File-by-file warehouse load: equality with the expected SQL, resume, and failing batches."""

import pytest
from pyspark.sql import functions as F

from strata.operators.quality import CheckFailed
from strata.plans import gold, jobs
from strata.plans.schemas import DIM_CITY, DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, ORDER_FIELDS, SILVER_ORDERS
from strata.plans.pipeline import commit_groups, committed_batches, load_by_file
from strata.sources.tables import Warehouse
from tests.compare import diff


def warehouse(spark, path):
    wh = Warehouse(spark, path)
    wh.create_namespaces()
    return wh


def facts(wh):
    return sorted(tuple(r) for r in wh.read(FACT_SALES).collect())


def test_by_file_matches_expected_sql(spark, sf, scratch):
    wh = warehouse(spark, f"{scratch}/all")
    out = load_by_file(wh, jobs.raw_lines(spark, sf), jobs.raw_returns(spark, sf))
    assert diff(out, sf, gold.FACT_SALES_BY_FILE_SQL) == ""
    assert diff(wh.read(DIM_CUSTOMER), sf, gold.DIM_CUSTOMER_BY_FILE_SQL) == ""
    assert diff(wh.read(DIM_CITY), sf, gold.DIM_CITY_BY_FILE_SQL) == ""
    assert diff(wh.read(DIM_PRODUCT), sf, gold.DIM_PRODUCT_BY_FILE_SQL) == ""


def test_resume_after_a_stop_equals_an_uninterrupted_run(spark, sf, scratch):
    lines, returns = jobs.raw_lines(spark, sf), jobs.raw_returns(spark, sf)
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    whole = warehouse(spark, f"{scratch}/whole")
    load_by_file(whole, lines, returns)
    stopped = warehouse(spark, f"{scratch}/stopped")
    load_by_file(stopped, lines, returns, stop_after=3, batches_per_commit=2)
    assert committed_batches(stopped) == set(names[:3])
    load_by_file(stopped, lines, returns, batches_per_commit=50)
    assert committed_batches(stopped) == set(names)
    assert facts(stopped) == facts(whole)
    assert sorted(map(tuple, stopped.read(DIM_CUSTOMER).collect())) == \
        sorted(map(tuple, whole.read(DIM_CUSTOMER).collect()))
    load_by_file(stopped, lines, returns)  # nothing pending: nothing changes
    assert facts(stopped) == facts(whole)


def line(file_name, row_id, order_id, product_id, product_name="apple", sales="1,5", customer="C-1"):
    values = dict(row_id=row_id, order_id=order_id, order_date="1/3/2017", ship_date="2/3/2017",
                  ship_mode="Std", customer_id=customer, customer_name="Ann", segment="S", country="IT",
                  city="Roma", state="LZ", postal_code="00100", region="C", product_id=product_id,
                  category="Cat", sub_category="Sub", product_name=product_name, sales=sales,
                  quantity="2", discount="0", profit="0,5")
    return (*[values[f] for f in ORDER_FIELDS], file_name)


def frame(spark, rows):
    schema = ", ".join(f"{f} string" for f in (*ORDER_FIELDS, "file_name"))
    return spark.createDataFrame(rows, schema)


def returns_of(spark, ids):
    return spark.createDataFrame([("Yes", i, "returns.csv") for i in ids],
                                 "returned string, order_id string, file_name string")


def test_later_batches_overwrite_values_and_skip_loaded_facts(spark, scratch):
    rows = [line("a.csv", "1", "O1", "P1", "apple"), line("a.csv", "2", "O2", "P2"),
            # O1/P1 again: already loaded, skipped; its name still updates the product
            line("b.csv", "7", "O1", "P1", "Zebra"), line("b.csv", "3", "O3", "P0", customer="C-0"),
            # a returned order adds nothing
            line("b.csv", "4", "O9", "P9")]
    wh = warehouse(spark, f"{scratch}/w")
    out = load_by_file(wh, frame(spark, rows), returns_of(spark, ["O9"]))
    got = sorted((r.id_sales, r.order_id, r.product_id, r.customer_id) for r in out.collect())
    assert got == [(1, "O1", 1, 1), (2, "O2", 2, 1), (3, "O3", 3, 2)]
    products = {r.product_id_origin: (r.product_id, r.product_name) for r in wh.read(DIM_PRODUCT).collect()}
    # P0 sorts first but first appears in the later batch, so it is numbered after P1 and P2
    assert products == {"P1": (1, "Zebra"), "P2": (2, "apple"), "P0": (3, "apple")}
    assert sorted(r.row_id for r in wh.read(SILVER_ORDERS).collect()) == [3, 7]


def test_failing_batch_stops_the_run_with_earlier_batches_committed(spark, scratch):
    # made-up files; b.csv holds an amount that does not convert
    rows = [line("a.csv", "1", "O1", "P1"), line("b.csv", "2", "O2", "P2", sales="n/a"),
            line("c.csv", "3", "O3", "P3")]
    wh = warehouse(spark, f"{scratch}/w")
    with pytest.raises(CheckFailed) as failure:
        load_by_file(wh, frame(spark, rows), returns_of(spark, []))
    assert "b.csv" in str(failure.value)
    assert committed_batches(wh) == {"a.csv"}
    assert [r.order_id for r in wh.read(FACT_SALES).collect()] == ["O1"]
    # bad values on a returned order do not fail its batch
    wh2 = warehouse(spark, f"{scratch}/w2")
    out = load_by_file(wh2, frame(spark, rows), returns_of(spark, ["O2"]))
    assert sorted(r.order_id for r in out.collect()) == ["O1", "O3"]
    assert out.where(F.col("id_sales") == 2).first().order_id == "O3"


def test_files_landing_between_runs_are_loaded_by_the_restart(spark, scratch):
    early = [line("a.csv", "1", "O1", "P1"), line("b.csv", "2", "O2", "P2"), line("c.csv", "3", "O3", "P3")]
    late = early + [line("d.csv", "4", "O4", "P4")]
    wh = warehouse(spark, f"{scratch}/w")
    # the first run loads two of its three files one commit at a time, then stops; d.csv lands after it
    load_by_file(wh, frame(spark, early), returns_of(spark, []), stop_after=2, batches_per_commit=1)
    assert committed_batches(wh) == {"a.csv", "b.csv"}
    out = load_by_file(wh, frame(spark, late), returns_of(spark, []), batches_per_commit=1)
    assert sorted((r.id_sales, r.order_id) for r in out.collect()) == [(1, "O1"), (2, "O2"), (3, "O3"), (4, "O4")]
    assert committed_batches(wh) == {"a.csv", "b.csv", "c.csv", "d.csv"}


def test_a_file_repeating_a_line_fails_on_the_tied_key(spark, scratch):
    rows = [line("a.csv", "1", "O1", "P1"), line("b.csv", "2", "O2", "P2"), line("b.csv", "2", "O2", "P2")]
    wh = warehouse(spark, f"{scratch}/w")
    with pytest.raises(CheckFailed) as failure:
        load_by_file(wh, frame(spark, rows), returns_of(spark, []))
    assert "b.csv" in str(failure.value) and "silver unique key" in str(failure.value)
    assert committed_batches(wh) == {"a.csv"}


def test_odd_tables_stop_at_the_first_failing_file(spark, odd, scratch):
    lines, returns = jobs.raw_lines(spark, odd), jobs.raw_returns(spark, odd)
    first = lines.select(F.min("file_name")).first()[0]
    wh = warehouse(spark, f"{scratch}/w")
    with pytest.raises(CheckFailed) as failure:
        load_by_file(wh, lines, returns)
    assert failure.value.check == f"batch {first}" and failure.value.examples
    assert committed_batches(wh) == set() and wh.read(FACT_SALES).count() == 0


def test_corrections_match_expected_sql_and_survive_a_stop(spark, sf, odd, scratch):
    for name, folder in (("sf", sf), ("odd", odd)):
        lines, returns = jobs.raw_lines(spark, folder), jobs.raw_returns(spark, folder)
        whole = warehouse(spark, f"{scratch}/{name}")
        try:
            load_by_file(whole, lines, returns, corrections=True)
        except CheckFailed:
            assert folder == odd
            continue
        assert diff(whole.read(FACT_SALES), folder, gold.FACT_SALES_CORRECTED_SQL) == ""
    stopped = warehouse(spark, f"{scratch}/stopped")
    lines, returns = jobs.raw_lines(spark, sf), jobs.raw_returns(spark, sf)
    load_by_file(stopped, lines, returns, stop_after=60, batches_per_commit=30, corrections=True)
    out = load_by_file(stopped, lines, returns, corrections=True)
    assert diff(out, sf, gold.FACT_SALES_CORRECTED_SQL) == ""


def test_only_versions_with_corrected_facts_are_rewritten(spark, scratch):
    wh = warehouse(spark, f"{scratch}/wh")
    landed = [line("a", "1", "O-1", "P-1"), line("b", "2", "O-2", "P-1"), line("c", "9", "O-1", "P-1", sales="7,5"),
              line("d", "10", "O-1", "P-1", sales="8,5"),  # as text, 10 is smaller than 9
              line("e", "9", "O-1", "P-1", sales="8,5"), line("f", "2", "O-2", "P-1")]
    returns = spark.createDataFrame([], "order_id string")
    load_by_file(wh, frame(spark, landed[:2]), returns, batches_per_commit=1, corrections=True)
    first, second = wh.committed_versions(FACT_SALES)
    for n in (3, 4, 5, 6):
        out = load_by_file(wh, frame(spark, landed[:n]), returns, corrections=True)
        kept, new = wh.committed_versions(FACT_SALES)
        assert kept == second and new > second
        assert [(r.id_sales, r.order_id, float(r.sales)) for r in out.orderBy("id_sales").collect()] == [
            (1, "O-1", 7.5), (2, "O-2", 1.5)]


def test_commits_hold_a_bounded_number_of_lines():
    assert commit_groups([("a", 15_000_000), ("b", 6_000_000), ("c", 1), ("d", 30_000_000)]) == [["a"], ["b", "c"], ["d"]]
    assert commit_groups([("a", 1), ("b", 1), ("c", 1)], 2) == [["a", "b"], ["c"]] and commit_groups([]) == []
