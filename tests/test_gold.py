"""Bronze landing and the gold job: counts, idempotence and restart."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tierforge.sources.warehouse import Warehouse
from tierforge.plans import gold
from tierforge.plans.specs import DIMENSIONS, FACTS, SPECS

from .oracle import duckdb_rows, normalized

TABLES = DIMENSIONS + FACTS


@pytest.fixture(params=["sf0.01", "odd"])
def src(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _expected_records(src) -> dict:
    from tierforge.plans import silver
    from tierforge.plans.specs import conformed_select_sql
    want = {}
    for name in ["geography_master", "activation_mapping", "sales_org_tl", "sales_org_tse"]:
        want[name] = duckdb_rows(f"SELECT count(*) FROM ({getattr(silver, 'SILVER_' + name.upper() + '_SQL')})", src)[1][0][0]
    for name in ["company_master", "plant_master", "product_master", "competitor_product_master",
                 "customer_master", "outlet_master"]:
        key = SPECS[name].business_key[0]
        want[name] = duckdb_rows(
            f"SELECT count(DISTINCT {key}) FROM ({conformed_select_sql(name)})", src)[1][0][0]
    plan = conformed_select_sql("primary_sales_plan_aop", latest=False)
    want["primary_sales_plan_aop"] = duckdb_rows(
        f"SELECT count(*) FROM ({plan}) WHERE month = (SELECT max(month) FROM ({plan}) "
        f"WHERE month <> DATE '2999-12-31')", src)[1][0][0]
    want["primary_sales_actuals"] = duckdb_rows(
        "SELECT count(*) FROM primary_sales_actuals", src)[1][0][0]
    return want


def test_control_log_of_first_run(spark, src):
    rows = gold.control_log_run(spark, src).collect()
    assert sorted(r.table_name for r in rows) == sorted(TABLES)
    for r in rows:
        assert r.status == "Completed" and r.triggered_by == "loader"
        assert r.load_end_datetime >= r.load_start_datetime
        assert r.next_run == r.load_start_datetime + dt.timedelta(days=1)
    assert {r.table_name: r.records_processed for r in rows} == _expected_records(src)


def _snapshot(run):
    out = {}
    for name in TABLES:
        df = run.wh.read(name)
        cols = [c for c in df.columns if c not in ("created_at", "load_start_datetime")]
        out[name] = normalized(tuple(r) for r in df.select(*cols).collect())
    return out


def test_appends_at_the_same_time_keep_all_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: wh.append("log", spark.range(i * 10, i * 10 + 10)), range(12)))
    assert sorted(r.id for r in wh.read("log").collect()) == list(range(120))


def test_second_run_changes_nothing(spark, sf001, tmp_path):
    run = gold.GoldRun(spark, str(tmp_path / "wh"), gold.source_reader(spark, sf001))
    run.run()
    first = _snapshot(run)
    started = dt.datetime.now(dt.timezone.utc)
    run.run()
    assert _snapshot(run) == first
    again = run.log(started).collect()
    assert all(r.records_processed == 0 for r in again)


def test_restart_ends_as_clean_run(spark, sf001, tmp_path):
    clean = gold.GoldRun(spark, str(tmp_path / "clean"), gold.source_reader(spark, sf001))
    clean.run()
    log = gold.restart_after_failure(spark, sf001, "customer_master", str(tmp_path / "stopped"))
    stopped = gold.GoldRun(spark, str(tmp_path / "stopped"), gold.source_reader(spark, sf001))
    assert _snapshot(stopped) == _snapshot(clean)
    statuses = [(r.table_name, r.status) for r in log.orderBy("load_start_datetime").collect()]
    assert ("customer_master", "Failed") in statuses
    failed = [r for r in log.collect() if r.status == "Failed"]
    assert all(r.next_run is None and r.records_processed == 0 for r in failed)
    completed = [t for t, s in statuses if s == "Completed"]
    assert sorted(completed) == sorted(TABLES)


def test_daily_replay_builds_history(spark, sf001, tmp_path):
    log = gold.warehouse_daily_replay(spark, sf001, str(tmp_path / "replay"))
    runs = len(gold.extract_dates(spark, sf001))
    counts = {r.table_name: r["count"] for r in log.groupBy("table_name").count().collect()}
    assert counts == {t: runs for t in TABLES}
    assert log.where(F.col("status") != "Completed").count() == 0
    versions = Warehouse(spark, str(tmp_path / "replay" / "warehouse")).read("customer_master")
    open_rows = versions.where(F.year("end_date") == 9999).groupBy("customercode").count()
    assert open_rows.where(F.col("count") != 1).count() == 0


def test_warehouse_tables_summary(spark, sf0001):
    rows = {r.table_name: r for r in gold.gold_warehouse_tables(spark, sf0001).collect()}
    assert sorted(rows) == sorted(TABLES)
    for name, r in rows.items():
        if SPECS[name].key:
            # Keys are dense from 1 in a first run: one per stored row.
            assert (r.min_key, r.max_key) == (1, r.rows), name
        else:
            assert r.min_key is None and r.max_key is None
