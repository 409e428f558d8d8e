"""Set-based load replays equal a brute-force, batch-by-batch simulation."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierforge.operators import loads as L
from tierforge.plans import loads as Q

UNK = dt.date(2999, 12, 31)


@pytest.fixture(params=["sf0.01", "odd"])
def src(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_incremental_matches_simulation(spark, src):
    rows = Q.actuals_batches(spark, src).select("extract_date", "invoiceno", "transactiondate",
                                                "extracted_at").collect()
    batches: dict = {}
    for r in rows:
        batches.setdefault(r.extract_date, []).append(r)
    stored, report = [], {}
    for day in sorted(batches):
        known = [r.transactiondate for r in stored if r.transactiondate != UNK]
        mark = max(known) if known else None
        if not stored:
            take = batches[day]
        else:
            take = [r for r in batches[day] if r.transactiondate != UNK
                    and (mark is None or r.transactiondate > mark)]
        stored.extend(take)
        report[day] = (len(batches[day]), len(take))
    got = Q.late_rows_report(spark, src).collect()
    assert {r.batch_date: (r.batch_rows, r.appended) for r in got} == report
    for r in got:
        assert r.appended + r.skipped_late + r.skipped_unknown == r.batch_rows
    final = Q.actuals_incremental_load(spark, src).select("invoiceno", "extracted_at")
    assert Counter(tuple(r) for r in final.collect()) == Counter(
        (r.invoiceno, r.extracted_at) for r in stored)


def _simulate_plan(rows, by_grain):
    issues: dict = {}
    for r in rows:
        issues.setdefault(r.extract_date, []).append(r)
    target: list = []
    for day in sorted(issues):
        known = [r.month for r in issues[day] if r.month != UNK]
        if not known:
            continue
        period = max(known)
        incoming = [r for r in issues[day] if r.month == period]
        if by_grain:
            skus = {r.skucode for r in incoming}
            target = [r for r in target if not (r.month == period and r.skucode in skus)]
        else:
            target = [r for r in target if r.month != period]
        target.extend(incoming)
    return Counter((r.statecode, r.skucode, r.month, r.extracted_at) for r in target)


@pytest.mark.parametrize("by_grain", [False, True])
def test_plan_replay_matches_simulation(spark, src, by_grain):
    rows = Q.plan_issues(spark, src).select("extract_date", "statecode", "skucode", "month",
                                            "extracted_at").collect()
    query = Q.plan_replace_period_by_grain if by_grain else Q.plan_replace_period
    got = query(spark, src).select("statecode", "skucode", "month", "extracted_at").collect()
    assert Counter(tuple(r) for r in got) == _simulate_plan(rows, by_grain)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "month string, sku int, qty int, extract_date int")


def test_period_golden_cases(spark):
    target = spark.createDataFrame([("2021-01-01", 1, 10), ("2021-02-01", 1, 20),
                                    ("2021-02-01", 2, 30)], "month string, sku int, qty int") \
        .withColumn("month", F.to_date("month"))
    source = spark.createDataFrame([("2021-01-01", 1, 11), ("2021-02-01", 1, 21),
                                    ("2021-02-01", 3, 40)], "month string, sku int, qty int") \
        .withColumn("month", F.to_date("month"))
    dropped = L.drop_latest_period(source, "month").collect()
    assert [(r.sku, r.qty) for r in dropped] == [(1, 11)]
    whole, period = L.replace_period(target, source, "month")
    assert period == dt.date(2021, 2, 1)
    assert sorted((r.sku, r.qty) for r in whole.collect()) == [(1, 21), (3, 40)]
    grain, _ = L.replace_period(target, source, "month", ["sku"])
    assert sorted((r.sku, r.qty) for r in grain.collect()) == [(1, 21), (2, 30), (3, 40)]


@pytest.mark.parametrize("stored,expected", [
    (["2021-01-10"], ["2021-01-11"]),
    (["2021-01-10", "2999-12-31"], ["2021-01-11"]),
    (["2999-12-31"], ["2021-01-09", "2021-01-10", "2021-01-11"]),
    ([], ["2021-01-09", "2021-01-10", "2021-01-11", "2999-12-31"]),
])
def test_incremental_golden_cases(spark, stored, expected):
    batch = spark.createDataFrame([(d,) for d in ["2021-01-09", "2021-01-10", "2021-01-11",
                                                  "2999-12-31"]], "d string") \
        .withColumn("d", F.to_date("d"))
    target = None
    if stored:
        target = spark.createDataFrame([(d,) for d in stored], "d string").withColumn(
            "d", F.to_date("d"))
    got = sorted(str(r.d) for r in L.incremental_rows(target, batch, "d").collect())
    assert got == expected


def test_drop_latest_rejects_empty_source(spark):
    empty = spark.createDataFrame([], "month date, sku int")
    with pytest.raises(ValueError):
        L.drop_latest_period(empty, "month")


def test_report_of_a_replay_does_not_read_the_rows_again(spark, tmp_path):
    # Rows made up for this test: two batches, the second with a late row.
    day = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    spark.createDataFrame([(day[1], day[0]), (day[1], day[1]), (day[2], day[0]), (day[2], day[2])],
                          "extract_date date, transactiondate date").write.parquet(f"{tmp_path}/rows")
    appended, report = L.replay_incremental(spark.read.parquet(f"{tmp_path}/rows"), "transactiondate")
    assert not report.inputFiles()
    assert appended.count() == 3
    assert {(r.extract_date, r.appended, r.skipped_late) for r in report.collect()} == {(day[1], 2, 0), (day[2], 1, 1)}
