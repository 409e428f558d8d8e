"""Complete loads, key repair, small type 1 masters and tables read by name."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tierforge.operators import merge as M
from tierforge.operators.control import CONTROL_LOG
from tierforge.plans import gold, history, key_repair, loads, reports
from tierforge.plans.specs import SPECS
from tierforge.sources.readers import read_source
from tierforge.sources.warehouse import Warehouse

from .oracle import assert_same, normalized


@pytest.fixture(params=["sf0.001", "odd"])
def src(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_scorecard_matches_sql(spark, src):
    assert_same(reports.ytd_sales_scorecard(spark, src), reports.YTD_SALES_SCORECARD_SQL, src)


def test_sales_by_name_match_sql(spark, src):
    assert_same(gold.gold_catalog_sales_report(spark, src), gold.GOLD_CATALOG_SALES_REPORT_SQL, src)


def test_complete_load_matches_sql_and_reruns_add_nothing(spark, src, tmp_path):
    root = str(tmp_path / "wh")
    for _ in range(2):
        assert_same(loads.actuals_complete_load(spark, src, root), loads.ACTUALS_COMPLETE_LOAD_SQL, src)
    wh = Warehouse(spark, root)
    log = wh.read(CONTROL_LOG)
    assert log.count() == log.select("load_start_datetime").distinct().count()
    assert log.agg(F.sum("records_processed")).first()[0] == wh.read(loads.ACTUALS_TABLE).count()


def test_log_of_a_complete_load_does_not_read_the_raw_lines_again(spark, sf0001, monkeypatch):
    appended = {}

    def append(self, name, df, *args, kept=Warehouse.append, **options):
        appended[name] = df.inputFiles()
        kept(self, name, df, *args, **options)

    monkeypatch.setattr(Warehouse, "append", append)
    loads.actuals_complete_load(spark, sf0001)
    raw = read_source(spark, sf0001, loads.ACTUALS_TABLE).inputFiles()
    assert set(raw) <= set(appended[loads.ACTUALS_TABLE])
    assert not set(raw) & set(appended[CONTROL_LOG])


def test_batches_without_an_arrival_time_load_once(spark, sf0001, tmp_path):
    # Lines made up for this test: one comes twice, one has neither a date nor an arrival time.
    schema = read_source(spark, sf0001, loads.ACTUALS_TABLE).schema
    for name in ("geography_master", "company_master", "customer_master", "product_master", "plant_master"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    day = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    lines = [{"InvoiceNo": "a", "extracted_at": day[0]}, {"InvoiceNo": "a", "extracted_at": day[1]}, {"InvoiceNo": "b"}]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in lines], schema).write.parquet(
        str(tmp_path / f"{loads.ACTUALS_TABLE}.parquet"))
    root = str(tmp_path / "wh")
    for _ in range(2):
        found = loads.actuals_complete_load(spark, str(tmp_path), root).select(
            "invoiceno", F.unix_seconds("created_timestamp").alias("at")).collect()
        assert sorted(map(tuple, found)) == [("a", int(day[0].timestamp())), ("b", None)]


def test_small_masters_equal_a_loop_of_merges(spark, src):
    got = history.scd1_company_plant_competitor(spark, src).cache()
    for name, source in history.SMALL_MASTERS.items():
        spec = SPECS[name]
        rows = history.appearances(read_source(spark, src, source), name).cache()
        target = None
        for day, at in sorted(map(tuple, rows.select("extract_date", "load_ts").distinct().collect())):
            batch = rows.where(F.col("extract_date") == F.lit(day)).drop("extract_date", "load_ts")
            target = M.merge_type1(target, batch, list(spec.business_key), list(spec.tracked), spec.key,
                                   at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at
                                   ).checkpoint(eager=True)
        mine = got.where(F.col("table_name") == name)
        assert normalized(map(tuple, mine.select(
            F.col("surrogate_key").alias(spec.key), *[c for c in target.columns if c != spec.key]).collect())
        ) == normalized(map(tuple, target.select(
            spec.key, *[c for c in target.columns if c != spec.key]).collect()))


def test_repaired_keys_equal_a_lookup_per_row(spark, src):
    def day(t):
        return t.date()

    products = {r.skucode: r for r in history.scd1_product_master(spark, src).collect()}
    versions: dict = {}
    for r in history.scd2_dates_customer_master(spark, src).orderBy("start_date").collect():
        versions.setdefault(r.customercode, []).append(r)
    rows = key_repair.fact_key_repair(spark, src).collect()
    assert len(rows) == read_source(spark, src, "primary_sales_actuals").count()
    filled_later = 0
    for r in rows:
        product, known = products.get(r.skucode), versions.get(r.customercode)
        want = (None, None) if product is None else (
            product.product_master_key, max(day(r.extracted_at), day(product.created_at)))
        assert (r.product_master_key, r.product_keyed_on) == want
        want = (None, None)
        if known:
            held = [v for v in known if v.start_date <= r.extracted_at < v.end_date] or known[:1]
            want = held[0].customer_master_key, max(day(r.extracted_at), day(known[0].start_date))
            filled_later += want[1] > day(r.extracted_at)
        assert (r.customer_master_key, r.customer_keyed_on) == want
    assert filled_later
