"""Sales by month of landing, and master records: expected SQL, restarts and made-up histories."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs, masters, monthly
from strata.plans.schemas import LINES_SET_ASIDE, ORDER_FIELDS
from strata.sources.tables import Warehouse
from tests.compare import diff, spark_rows

JOBS = [(jobs.sales_as_reported_job, monthly.SALES_AS_REPORTED_SQL),
        (jobs.fact_sales_late_returns_job, monthly.FACTS_WITH_LATE_RETURNS_SQL),
        (jobs.invoice_ledger_job, masters.INVOICE_LEDGER_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_expected_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert diff(job(spark, folder), folder, sql) == ""


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_customer_master_matches_expected_sql(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    jobs.customer_identities_job(spark, folder).coalesce(1).write.parquet(f"{scratch}/people")
    sql = masters.CUSTOMER_MASTER_SQL.replace("identities i", f"read_parquet('{scratch}/people/*.parquet') i")
    assert diff(jobs.customer_master_job(spark, folder), folder, sql) == ""


def line(month, row_id, sales="1,5", order="O-1", product="P-1", day="1/3/2017", customer="C-1"):
    values = dict(row_id=row_id, order_id=order, order_date=day, ship_date="2/3/2017", customer_id=customer,
                  customer_name="Ann", product_id=product, sales=sales, quantity="2", discount="0", profit="0,5")
    return (*[values.get(f) for f in ORDER_FIELDS], f"orders_{month}.csv", dt.datetime.fromisoformat(f"{month}-15"))


def landed(spark, lines, returns):
    schema = ", ".join(f"{f} string" for f in (*ORDER_FIELDS, "file_name")) + ", landed_at timestamp_ntz"
    back = [("Yes", order, dt.datetime.fromisoformat(f"{month}-20")) for month, order in returns]
    return (spark.createDataFrame(lines, schema),
            spark.createDataFrame(back, "returned string, order_id string, landed_at timestamp_ntz"))


# made-up history: a correction, a smaller row id, a tie, an unreadable line, and lines around a return
LINES = [line("2017-03", "5"), line("2017-04", "6", "2"), line("2017-05", "10", "9"), line("2017-05", "6", "3"),
         line("2017-04", "7", "n/a"), line("2017-03", "1", order="O-2"), line("2017-05", "8", "4", order="O-2"),
         line("2017-04", "2", "1e3", order="O-2"), line("2017-04", "2", "x", order="O-3"), line("2017-03", None)]
RETURNS = [("2017-04", "O-2"), ("2017-06", "O-2"), ("2017-06", "O-1"), ("2017-05", "O-9"), ("2017-05", None)]


def test_history_by_month(spark, scratch):
    lines, returns = landed(spark, LINES, RETURNS)
    wanted = [("O-1", "P-1", "3.0000", "2017-03", "2017-06"), ("O-2", "P-1", "1.5000", "2017-03", "2017-04")]
    aside = [("2017-03", None, ("row_id",)), ("2017-04", "2", ("sales",)), ("2017-04", "7", ("sales",))]
    for name, stops in (("whole", []), ("stopped", [1, 1, 1]), ("again", [2, None])):
        wh = Warehouse(spark, f"{scratch}/{name}")
        for stop in [*stops, None, None]:  # the last run finds nothing new
            facts = monthly.load_by_month(wh, lines, returns, stop)
        columns = ("order_id", "product_id", "sales", "loaded_month", "returned_month")
        assert sorted(spark_rows(facts.select(*columns))[1]) == wanted
        found = spark_rows(wh.read(LINES_SET_ASIDE).select("month", "row_id", "problems"))[1]
        assert sorted(found, key=str) == sorted(aside, key=str)
        assert sorted(c["month"] for c in wh.commits().values()) == ["2017-03", "2017-04", "2017-05", "2017-06"]
    reported = spark_rows(monthly.sales_as_reported(lines, returns))[1]
    assert sorted(reported) == [("2017-03", "2017-03", 2, "3.0000"), ("2017-04", "2017-03", 1, "2.0000"),
                                ("2017-05", "2017-03", 1, "3.0000")]


def test_a_stopped_month_leaves_nothing_behind(spark, sf, scratch):
    lines, returns = jobs.raw_lines(spark, sf), jobs.raw_returns(spark, sf)
    wh = Warehouse(spark, f"{scratch}/parts")
    first = monthly.load_by_month(wh, lines, returns, stop_after=40)
    known = monthly.landing_months(lines, returns)[:40]
    early = lambda df: df.where(monthly.month_of("landed_at") <= known[-1])
    same = monthly.load_by_month(Warehouse(spark, f"{scratch}/early"), early(lines), early(returns))
    assert sorted(map(str, first.collect())) == sorted(map(str, same.collect()))
    whole = monthly.load_by_month(wh, lines, returns).select(
        "order_id", "product_id", "sales", "loaded_month", "returned_month")
    assert diff(whole, sf, monthly.FACTS_WITH_LATE_RETURNS_SQL) == ""


def test_empty_tables(spark, sf, scratch):
    none = lambda df: df.where(F.lit(False))
    lines, returns = none(jobs.raw_lines(spark, sf)), none(jobs.raw_returns(spark, sf))
    assert monthly.sales_as_reported(lines, returns).count() == 0
    assert monthly.load_by_month(Warehouse(spark, f"{scratch}/none"), lines, returns).count() == 0


def test_unreadable_workbook_cell_fails_without_an_invoice_number(spark, sf, scratch):
    cells = spark.createDataFrame([("a.xlsx", "Fatture", 1, [None, "sale", "bad", "22", "1", "1/3/2017"])],
                                  "path string, sheet string, row_no int, cells array<string>")
    wh = Warehouse(spark, f"{scratch}/ledger")
    with pytest.raises(Exception, match="cannot convert Importo"):
        masters.invoice_ledger(wh, spark.read.parquet(f"{sf}/invoice_docs.parquet"), cells)
