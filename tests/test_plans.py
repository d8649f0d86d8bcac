"""Plan checks and order properties.

Queries over table-sized data must stay in the JVM (no Python evaluation) and
must not number or rank rows with a window that has no partition key (that
moves every row to one task). Keep-latest must not depend on input order.
"""

import pytest
from pyspark.sql import functions as F

from strata.operators.clean import keep_latest
from strata.plans import  jobs, star
from strata.plans.schemas import ORDER_FIELDS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "ApplyInPandasWithState")
PASS_THROUGH = ("Sort ", "AQEShuffleRead", "ShuffleQueryStage", "InputAdapter", "WholeStageCodegen")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators fed by a single-partition exchange."""
    lines = [(len(l) - len(l.lstrip(" +-:*(0123456789)")), l.strip(" +-:")) for l in plan.splitlines()]
    found = []
    for i, (depth, text) in enumerate(lines):
        if not text.startswith("Exchange SinglePartition"):
            continue
        level, j = depth, i - 1
        while j >= 0:
            d, t = lines[j]
            if d < level:
                level = d
                name = t.lstrip("*() 0123456789")
                if not name.startswith(PASS_THROUGH):
                    if name.startswith("Window"):
                        found.append(t)
                    break
            j -= 1
    return found


def test_plan_checker_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    df = spark.range(100).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_text(df))
    assert not unpartitioned_windows(plan_text(spark.range(100).agg(F.count("*"))))


def test_star_queries_over_a_loaded_warehouse(spark, sf):
    wh = jobs._warehouse_from_tables(spark, sf, "plan-check")
    for df in (star.star_join_sample(wh, 10), star.sales_by_month_category(wh)):
        plan = plan_text(df)
        assert not [n for n in PYTHON_NODES if n in plan] and not unpartitioned_windows(plan), plan


@pytest.mark.parametrize("seed", [1, 2])
def test_keep_latest_ignores_input_order(spark, sf, seed):
    lines = jobs.raw_lines(spark, sf).select(*ORDER_FIELDS)
    base = sorted(map(tuple, keep_latest(lines, ["order_id", "product_id"]).collect()), key=str)
    shuffled = lines.orderBy(F.rand(seed)).repartition(5)
    again = sorted(map(tuple, keep_latest(shuffled, ["order_id", "product_id"]).collect()), key=str)
    assert again == base
