"""Profiling, data-quality and report queries agree with their reference SQL."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tierforge.operators.intervals import overlapping_pairs
from tierforge.plans import profiling, reports

from .oracle import duckdb_rows


@pytest.fixture(params=["sf0.01", "odd"])
def src(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_overlapping_pairs_equal_brute_force(spark):
    rng = random.Random(7)
    rows = set()
    for _ in range(300):
        g = rng.choice(["a", "b", "c"])
        s = rng.randint(0, 60)
        rows.add((g, s, s + rng.choice([0, 0, 1, 3, 10, 40])))
    # A hot group: many intervals in one group.
    for s in range(0, 200, 2):
        rows.add(("hot", s, s + 5))
    rows = sorted(rows)
    df = spark.createDataFrame(rows, "g string, s int, e int")
    got = sorted(tuple(r) for r in overlapping_pairs(df, ["g"], "s", "e").collect())
    want = sorted((a[0], a[1], a[2], b[1], b[2]) for a in rows for b in rows
                  if a[0] == b[0] and (a[1], a[2]) < (b[1], b[2]) and b[1] <= a[2] and a[1] <= b[2])
    assert got == want


def test_profile_groups_values_by_column_number(spark):
    # Rows made up for this test: repeated, missing, blank and null-like values beside a column that is no text.
    rows = spark.createDataFrame([("NULL", 1), ("NULL", 1), ("", None), ("  ", None), (None, 2), ("a", 2), ("A", 3)],
                                 "`A long column name` string, n int")
    profile = profiling.profile_table(rows, "t")
    assert sorted(map(tuple, profile.collect())) == [("t", "A long column name", 7, 1, 2, 2, 5), ("t", "n", 7, 2, 0, 0, 3)]
    assert not profiling.profile_table(rows.limit(0), "t").collect()
    # The name would be held and sent with every distinct value.
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(position" in plan and "hashpartitioning(column_name" not in plan


def test_approx_column_profile_within_bounds(spark, src):
    got = {(r.table_name, r.column_name): r for r in profiling.approx_column_profile(spark, src).collect()}
    for table in profiling.LARGE_TABLES:
        cols = spark.read.parquet(os.path.join(src, f"{table}.parquet")).columns
        for c in cols:
            _, rows = duckdb_rows(
                f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM {table}', src)
            n, nulls, distinct = rows[0]
            r = got[(table, c)]
            assert (r.rows, r.nulls) == (n, nulls)
            if distinct < 100:
                assert r.approx_distinct == distinct
            else:
                assert abs(r.approx_distinct - distinct) <= 0.05 * distinct


def test_approx_distinct_customers_within_bounds(spark, src):
    got = {r.month: r for r in reports.approx_distinct_customers_by_month(spark, src).collect()}
    _, rows = duckdb_rows(
        "SELECT date_trunc('month', d)::DATE, count(DISTINCT CustomerCode), count(*) FROM ("
        "SELECT CAST(try_strptime(TransactionDate, '%d-%m-%Y') AS DATE) AS d, CustomerCode "
        "FROM primary_sales_actuals WHERE regexp_full_match(TransactionDate, "
        "'[0-9]{2}-[0-9]{2}-[0-9]{4}')) WHERE d IS NOT NULL GROUP BY 1", src)
    assert set(got) == {r[0] for r in rows}
    for month, distinct, n in rows:
        assert got[month].rows == n
        assert abs(got[month].distinct_customers - distinct) <= 0.05 * distinct


def test_approx_quantiles_within_rank_bounds(spark, src):
    rows = reports.dated_actuals(spark, src).select(
        "month", profiling.lenient_int(F.col("volumeactualcase")).alias("v")).where(
        F.col("v").isNotNull()).collect()
    by_month: dict = {}
    for r in rows:
        by_month.setdefault(r.month, []).append(r.v)
    got = {r.month: r for r in reports.approx_volume_quantiles(spark, src).collect()}
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month].n == n
        for q, value in [(0.5, got[month].p50), (0.95, got[month].p95)]:
            assert value in values
            lo = values.index(value)
            hi = n - 1 - values[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
