"""Streaming Bronze ingest and Silver upsert: exactly once across a restart."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strata.plans.pipeline import BATCH, batch_members, latest_members
from strata.plans.schemas import FACT_SALES, SILVER_SCHEMA, SOURCE_ROW
from strata.sources.tables import Warehouse
from strata.streaming.bronze import LANDED_LINE_SCHEMA, ingest_bronze, start_bronze_ingest
from strata.streaming import silver
from strata.streaming.silver import compact_silver, current_silver, upsert_silver
from strata.plans.gold import DIMENSIONS
from strata.plans.silver import kept_lines, typed
from strata.streaming.warehouse import MEMBER_COLUMNS, WAREHOUSE_FACTS_SQL, outer_lines, upsert_warehouse
from tests.compare import diff


def land(spark, sf, folder, parts=4):
    lines = spark.read.parquet(os.path.join(sf, "order_lines_raw.parquet"))
    bucket = F.pmod(F.xxhash64("landed_at"), F.lit(parts))
    for i in range(parts):
        lines.where(bucket == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        for name in os.listdir(os.path.join(folder, f"part{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{i}", name), os.path.join(folder, f"{i}.parquet"))
    return lines


def multiset(df):
    return sorted(map(lambda r: tuple(str(v) for v in r), df.collect()))


def test_bronze_ingest_survives_a_restart(spark, sf, scratch):
    landing = os.path.join(scratch, "landing")
    lines = land(spark, sf, landing)
    table, checkpoint = os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt")
    first = start_bronze_ingest(spark, landing, table, checkpoint, files_per_batch=1,
                                available_now=False, processing_time="1 second")
    deadline = time.time() + 60
    while not first.recentProgress and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    out = ingest_bronze(spark, landing, table, checkpoint, files_per_batch=1)
    assert multiset(out) == multiset(lines.select(*[f.name for f in LANDED_LINE_SCHEMA.fields]))


def test_silver_upsert_equals_batch_silver(spark, sf, scratch):
    landing = os.path.join(scratch, "landing")
    lines = land(spark, sf, landing)
    returns = spark.read.parquet(os.path.join(sf, "order_returns_raw.parquet"))
    out = upsert_silver(spark, landing, returns, os.path.join(scratch, "log"),
                        os.path.join(scratch, "ckpt"), files_per_batch=2)
    expected = typed(kept_lines(lines, returns))
    assert multiset(out) == multiset(expected)
    again = current_silver(spark, os.path.join(scratch, "log"), os.path.join(scratch, "ckpt"))
    assert again.count() == expected.count()


def test_reading_silver_shuffles_only_keys_of_several_batches(spark, scratch, monkeypatch):
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    os.makedirs(os.path.join(ckpt, "commits"))

    def store(batch, row_ids):
        """A made-up change log: order n holds one line, with the row id given for it."""
        rows = spark.createDataFrame(list(row_ids.items()), "order_id string, row_id_text string").withColumns(
            {"row_id": F.col("row_id_text").cast("int"), "product_id": F.lit("p")})
        rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in SILVER_SCHEMA], "row_id_text").write.parquet(f"{log}/batch={batch:012d}")
        open(os.path.join(ckpt, "commits", str(batch)), "w").close()

    def read():
        out = current_silver(spark, log, ckpt)
        return out, {r.order_id: r.row_id for r in out.collect()}, out.count()

    store(0, {str(n): f"{n + 10}" for n in range(50)})
    out, found, rows = read()
    assert found == {str(n): n + 10 for n in range(50)} and rows == 50
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    store(1, {"7": "9", "8": "10", "9": "19", "new": "5"})  # as text: greater, less, equal
    expected = {str(n): n + 10 for n in range(50)} | {"7": 9, "new": 5}
    out, found, rows = read()
    assert found == expected and rows == 51
    assert "LeftAnti" in out._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(silver, "MOST_REPEATED", 0)
    assert read()[1:] == (expected, 51)


def test_silver_upsert_resumes_and_stops_on_a_bad_line(spark, sf, scratch):
    landing = os.path.join(scratch, "landing")
    lines = land(spark, sf, landing)
    returns = spark.read.parquet(os.path.join(sf, "order_returns_raw.parquet"))
    early = os.path.join(scratch, "early")
    os.makedirs(early)
    for name in ("0.parquet", "1.parquet"):
        os.link(os.path.join(landing, name), os.path.join(early, name))
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    upsert_silver(spark, early, returns, log, ckpt, files_per_batch=1)
    assert compact_silver(spark, log, ckpt) == 1
    # the remaining files land later; the same checkpoint picks up only those
    for name in ("2.parquet", "3.parquet"):
        os.link(os.path.join(landing, name), os.path.join(early, name))
    out = upsert_silver(spark, early, returns, log, ckpt, files_per_batch=1)
    assert multiset(out) == multiset(typed(kept_lines(lines, returns)))
    assert compact_silver(spark, log, ckpt) == 3
    assert multiset(current_silver(spark, log, ckpt)) == multiset(out)
    # a made-up late line with an unparseable amount beats the stored line: the stream stops
    bad = (lines.join(typed(kept_lines(lines, returns)).select("order_id", "product_id"),
                      ["order_id", "product_id"]).limit(1)
           .withColumn("row_id", F.lit("99999999")).withColumn("sales", F.lit("n/a"))
           .select(*[f.name for f in LANDED_LINE_SCHEMA.fields]))
    bad.coalesce(1).write.parquet(os.path.join(scratch, "bad"))
    for name in os.listdir(os.path.join(scratch, "bad")):
        if name.endswith(".parquet"):
            os.link(os.path.join(scratch, "bad", name), os.path.join(early, "4.parquet"))
    with pytest.raises(StreamingQueryException):
        upsert_silver(spark, early, returns, log, ckpt, files_per_batch=1)
    assert multiset(current_silver(spark, log, ckpt)) == multiset(out)


def test_warehouse_stream_restarts_and_replays(spark, sf, scratch):
    landing, wh = os.path.join(scratch, "landing"), Warehouse(spark, os.path.join(scratch, "warehouse"))
    lines = land(spark, sf, landing)
    returns = spark.read.parquet(os.path.join(sf, "order_returns_raw.parquet"))
    early, ckpt = os.path.join(scratch, "early"), os.path.join(scratch, "ckpt")
    os.makedirs(early)
    os.link(os.path.join(landing, "0.parquet"), os.path.join(early, "0.parquet"))
    upsert_warehouse(wh, early, returns, ckpt)
    ids = {(r.order_id, r.product_id): r.id_sales for r in wh.read(FACT_SALES).collect()}
    # as if the stop came after the warehouse commit and before the stream's own: the batch is delivered again
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    for name in ("1.parquet", "2.parquet", "3.parquet"):
        os.link(os.path.join(landing, name), os.path.join(early, name))
    wh = Warehouse(spark, wh.root)
    assert diff(upsert_warehouse(wh, early, returns, ckpt, files_per_batch=2), sf, WAREHOUSE_FACTS_SQL) == ""
    facts = multiset(wh.read(FACT_SALES))
    now = {(r.order_id, r.product_id): r.id_sales for r in wh.read(FACT_SALES).collect()}
    assert ids.items() <= now.items() and sorted(now.values()) == list(range(1, len(now) + 1))
    # a new stream over the same lines changes nothing
    versions = wh.committed_versions(FACT_SALES)
    upsert_warehouse(wh, early, returns, os.path.join(scratch, "anew"))
    assert wh.committed_versions(FACT_SALES) == versions and multiset(wh.read(FACT_SALES)) == facts
    # a made-up line with a date outside the calendar stops the stream without a trace
    bad = lines.where("order_id is not null and product_id is not null").join(returns, "order_id", "left_anti").limit(1)
    bad = bad.withColumns({"row_id": F.lit("99999999"), "ship_date": F.lit("1/1/2090")})
    bad.select(*LANDED_LINE_SCHEMA.fieldNames()).coalesce(1).write.parquet(os.path.join(scratch, "bad"))
    part = next(n for n in os.listdir(os.path.join(scratch, "bad")) if n.endswith(".parquet"))
    os.link(os.path.join(scratch, "bad", part), os.path.join(early, "4.parquet"))
    with pytest.raises(StreamingQueryException):
        upsert_warehouse(wh, early, returns, ckpt)
    assert multiset(Warehouse(spark, wh.root).read(FACT_SALES)) == facts


def test_few_lines_tell_the_members_of_a_micro_batch(spark):
    # made-up lines: a customer changes name twice, and two lines share the greatest row id
    rows = [(f"{n:03}", "c1", "Ann" if n < 50 else "Anna") for n in range(100)] + [("099", "c1", "Anne"), ("007", "c2", "Bo")]
    lines = spark.createDataFrame(rows, f"{SOURCE_ROW} string, customer_id string, customer_name string").withColumns(
        {c: F.lit("x") for columns in MEMBER_COLUMNS.values() for c in columns if not c.startswith("customer_")})
    few = outer_lines(lines, MEMBER_COLUMNS["customer"])
    assert few.count() == 8  # two for each of four sets of values
    every = batch_members(lines.withColumn(BATCH, F.col(SOURCE_ROW)))
    for which, columns in MEMBER_COLUMNS.items():
        some = DIMENSIONS[which]["stage"](outer_lines(lines, columns), by=(BATCH,))
        assert multiset(latest_members(some, which)) == multiset(latest_members(every[which], which))
