"""Reports that discover structure (payload fields, natural keys, value spread) against brute force."""

import json
import os
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from strata.functions.convert import comma_decimal
from strata.operators import quality
from strata.operators.quality import minimal_keys
from strata.plans import audits, jobs, payloads


def opened(value, path=()):
    yield path, {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    for step, inner in value.items() if isinstance(value, dict) else ((None, x) for x in value) if isinstance(value, list) else ():
        yield from opened(inner, (*path, step))


def brute_inventory(texts):
    found = defaultdict(Counter)
    for row, text in enumerate(texts):
        try:
            values = list(opened(json.loads(text, parse_constant=lambda name: int("not a number"))))
        except (TypeError, ValueError):
            values = [((), "invalid")]
        for v in values:
            found[v][row] += 1
    return {key: (len(rows), sum(rows.values())) for key, rows in found.items()}


def inventory(df):
    return {(tuple(r.path), r.type): (r.payloads, r.occurrences) for r in df.collect()}


def test_payload_inventory(spark, sf, odd):
    # made-up texts: cut off, followed by more text, with repeated and escaped names
    texts = [None, "", "3", "null", "{} x", "1,2", "1] x", "1} x", '1,"w":2', "NaN", "[1,]", '{"a"', "{'a':1}", " [ ] ",
             '{"a":{"b":[1,2.5,null,"x",true,[{}]]},"a\\u0041":1}', '{"a":1,"a":[{"a":null},{"a":"2"}]}', '{"a.b":1,"":2}']
    table = spark.createDataFrame([(t,) for t in texts], "payload string").repartition(3)
    assert inventory(payloads.field_inventory(table)) == brute_inventory(texts)
    assert payloads.field_inventory(table.limit(0)).count() == 0
    for folder in (sf, odd):
        rows = [r.payload for r in spark.read.parquet(f"{folder}/repo_payloads.parquet").collect()]
        got = inventory(jobs.payload_inventory_job(spark, folder))
        assert got == brute_inventory(rows)
        assert sum(n for (path, _), (n, _) in got.items() if not path) == len(rows)


def test_quantiles_stay_within_half_a_percent_of_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    values = defaultdict(list)
    lines = jobs.raw_lines(spark, folder)
    for name, *found in lines.select("file_name", *[comma_decimal(m).cast("double") for m in audits.MEASURES]).collect():
        for measure, value in zip(audits.MEASURES, found):
            if value is not None:
                values[name, measure].append(value)
                values[None, measure].append(value)
    got = {(r.file_name, r.measure): r for r in jobs.measure_quantiles_by_file_job(spark, folder).collect()}
    assert set(got) == set(values)
    for key, known in values.items():
        n = got[key].n
        assert n == len(known)
        for q, v in ((0.5, got[key]["median"]), (0.99, got[key].p99)):
            assert min(known) <= v <= max(known)
            assert sum(x <= v for x in known) >= (q - 0.005) * n - 1 and sum(x < v for x in known) <= (q + 0.005) * n + 1


def brute_keys(rows, columns):
    keys = []
    for size in range(1, len(columns) + 1):
        for c in combinations(range(len(columns)), size):
            if not any(set(k) <= set(c) for k in keys) and len({tuple(r[i] for i in c) for r in rows}) == len(rows):
                keys.append(c)
    return sorted(tuple(columns[i] for i in k) for k in keys)


def test_minimal_keys(spark):
    rows = [("a", 1, None, 1), ("a", 2, "x", 1), ("b", 1, "x", 1), ("b", 2, None, 1), (None, 1, "y", 1)]
    table = spark.createDataFrame(rows, "p string, q int, r string, s int")
    assert sorted(minimal_keys(table, table.columns)) == brute_keys(rows, table.columns)
    assert minimal_keys(table.limit(0), table.columns) == []


def test_keys_are_told_from_all_rows(spark, monkeypatch):
    # made-up rows: only one pair agrees in p, and few rows are looked at first
    monkeypatch.setattr(quality, "ALIKE_ROWS", 2)
    rows = [(max(i, 1), i % 7, 2 ** 60 + i if i % 5 else None) for i in range(300)]
    table = spark.createDataFrame(rows, "p int, q int, r bigint")
    assert sorted(minimal_keys(table, table.columns)) == brute_keys(rows, table.columns)


def test_few_sets_are_looked_for_in_all_rows(spark, monkeypatch):
    searched, repeats = [], quality._repeats
    monkeypatch.setattr(quality, "_repeats", lambda rows, columns: searched.append(columns) or repeats(rows, columns))
    table = spark.range(4000).selectExpr("id div 4 as a", "id % 4 as b", "id % 2 as c")
    assert minimal_keys(table, table.columns) == [("a", "b")] and searched == [("a", "b")]


def test_natural_keys_of_silver(spark, sf):
    silver = jobs.silver_rows(spark, sf)
    want = set()
    for entity, columns in audits.KEY_CANDIDATES.items():
        members = [tuple(r) for r in silver.select(*columns).distinct().collect()]
        for key in brute_keys(members, columns):
            nulls = sum(any(m[columns.index(c)] is None for c in key) for m in members)
            want.add((entity, key, len(members), nulls))
    assert {(r[0], tuple(r[1]), r[2], r[3]) for r in audits.natural_keys(silver).collect()} == want
    assert audits.natural_keys(silver.where(F.lit(False))).count() == 0
