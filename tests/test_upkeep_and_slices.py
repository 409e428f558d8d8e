"""Totals kept up to date, restated segments, brand distribution and excluded slices."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tierforge.operators import loads as L
from tierforge.plans import gold, loads, reports, upkeep
from tierforge.sources.readers import read_source
from tierforge.sources.warehouse import Warehouse

from .oracle import assert_same, normalized


@pytest.fixture(params=["sf0.01", "odd"])
def src(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_totals_equal_a_recount(spark, src, tmp_path):
    root = str(tmp_path / "wh")
    assert_same(upkeep.monthly_totals_upkeep(spark, src, 10, root), upkeep.MONTHLY_TOTALS_UPKEEP_SQL, src)
    # Loading batches again changes no total.
    wh = Warehouse(spark, root)
    raw = read_source(spark, src, "primary_sales_actuals")
    upkeep.add_to_totals(wh, raw.where(F.month("extracted_at") == 7))
    again = wh.read(upkeep.TOTALS)
    assert_same(again.select("batch_date", "month", "countrycode", *[c for c in again.columns if "_" in c and c != "batch_date"]),
                upkeep.MONTHLY_TOTALS_UPKEEP_SQL, src)


def test_only_touched_months_are_written(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    raw = read_source(spark, sf001, "primary_sales_actuals")
    day = F.col("extracted_at").cast("date")
    upkeep.add_to_totals(wh, raw.where(day < "2023-06-10"))
    before = set(wh.read(upkeep.TOTALS).inputFiles())
    batch = raw.where(day == "2023-06-10")
    upkeep.add_to_totals(wh, batch)
    months = {str(r[0]) for r in upkeep.counted_lines(batch).select("month").distinct().collect()}
    replaced = before - set(wh.read(upkeep.TOTALS).inputFiles())
    assert replaced and {f.split("month=")[1].split("/")[0] for f in replaced} <= months


def test_segments_are_restated(spark, src):
    assert_same(upkeep.segment_sales_restated(spark, src), upkeep.SEGMENT_SALES_RESTATED_SQL, src)


def test_brand_distribution(spark, src):
    got = reports.brand_distribution_monthly(spark, src).cache()
    assert_same(got, reports.BRAND_DISTRIBUTION_MONTHLY_SQL, src)
    held: dict[str, int] = {}
    for r in got.orderBy("month").collect():
        assert r.distributors == held.get(r.brandcode, 0) + r.gained - r.lost
        held[r.brandcode] = r.distributors


def test_slice_is_excluded(spark, src):
    assert_same(loads.plan_exclude_slice(spark, src), loads.PLAN_EXCLUDE_SLICE_SQL, src)


def test_slices_with_missing_values(spark):
    april, may = dt.date(2023, 4, 1), dt.date(2023, 5, 1)
    rows = [(april, 1), (april, None), (may, None), (may, 3), (may, 2), (may, 2), (None, 2), (None, None)]
    table = spark.createDataFrame(rows, "month date, sku int")
    for period, grain, want in [(None, None, (may, 2)), (april, None, (april, 1)), (None, 7, (may, 7)), (april, 1, (april, 1))]:
        chosen = L.choose_slice(table.repartition(3), "month", "sku", period, grain)
        assert chosen == want
        got = L.exclude_slice(table, "month", "sku", *chosen)
        assert normalized(map(tuple, got.collect())) == normalized(r for r in rows if r != want)
    empty = table.where("sku = 9")
    assert L.choose_slice(empty, "month", "sku") == (None, None)
    assert L.exclude_slice(table, "month", "sku", april, None).count() == len(rows)


def test_layers_are_reconciled(spark, sf0001, tmp_path):
    for _ in range(2):
        rows = {r.table_name: r for r in gold.warehouse_reconciliation(
            spark, sf0001, str(tmp_path / "wh"), "reconciled").collect()}
        log = gold.gold_warehouse_run(spark, sf0001).collect()
        assert {r.table_name: r.records_processed for r in log} == {n: r.gold_rows for n, r in rows.items()}
        for name, row in rows.items():
            assert row.bronze_rows == read_source(spark, sf0001, name).count()
            assert row.gold_rows == spark.table(f"reconciled.{name}").count() <= row.silver_rows <= row.bronze_rows
    assert spark.table("reconciled.control_log").count() == 24
