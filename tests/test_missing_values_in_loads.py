"""Missing states and months, second runs: on copies of the tables with rows changed for the test."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tierforge.functions.defaults import UNKNOWN_DATE
from tierforge.operators.control import CONTROL_LOG
from tierforge.plans import history, loads, reports
from tierforge.plans.facts import conform_plan
from tierforge.sources.readers import read_source
from tierforge.sources.warehouse import Warehouse

from .oracle import assert_same, normalized


@pytest.fixture(scope="module")
def gaps(tmp_path_factory) -> str:
    """The smallest tables, with one state missing and one plan issue without a readable month."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = str(tmp_path_factory.mktemp("gaps"))
    for file in os.listdir(source):
        if os.path.isfile(os.path.join(source, file)):
            shutil.copyfile(os.path.join(source, file), os.path.join(folder, file))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    plan, actuals = f"'{source}/primary_sales_plan_aop.parquet'", f"'{source}/primary_sales_actuals.parquet'"
    state = f"(SELECT StateCode FROM {plan} JOIN (SELECT DISTINCT StateCode FROM {actuals}) USING (StateCode) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    issue = f"(SELECT min(extracted_at)::DATE + 40 FROM {plan})"
    con.execute(f"COPY (SELECT * REPLACE (nullif(StateCode, {state}) AS StateCode) FROM {actuals}) "
                f"TO '{folder}/primary_sales_actuals.parquet' (FORMAT parquet)")
    con.execute(f"COPY (SELECT * REPLACE (nullif(StateCode, {state}) AS StateCode) FROM {plan} UNION ALL "
                f"SELECT * REPLACE ('?' AS Month, {issue}::TIMESTAMPTZ AS extracted_at) FROM (SELECT * FROM {plan} LIMIT 2)) "
                f"TO '{folder}/primary_sales_plan_aop.parquet' (FORMAT parquet)")
    return folder


def test_plan_and_sales_meet_without_a_state(spark, gaps):
    got = reports.plan_vs_actual_monthly(spark, gaps).cache()
    assert_same(got, reports.PLAN_VS_ACTUAL_MONTHLY_SQL, gaps)
    assert got.groupBy("month", "statecode", "skucode").count().where("count > 1").count() == 0
    assert got.where("statecode IS NULL AND plan_cases IS NOT NULL").count()


def test_reissues_compare_without_a_state(spark, gaps):
    got = reports.plan_restatement_diff(spark, gaps).cache()
    assert_same(got, reports.PLAN_RESTATEMENT_DIFF_SQL, gaps)
    assert got.groupBy("month", "issue_date", "statecode", "skucode").count().where("count > 1").count() == 0


@pytest.mark.parametrize("load", [loads.plan_replace_period, loads.plan_replace_period_by_grain])
def test_every_plan_issue_is_logged(spark, gaps, load, tmp_path):
    load(spark, gaps, str(tmp_path))
    want: dict = {}
    for r in conform_plan(read_source(spark, gaps, "primary_sales_plan_aop")).collect():
        months = want.setdefault(r.extracted_at.date(), Counter())
        months[r.month] += r.month != UNKNOWN_DATE
    log = Warehouse(spark, str(tmp_path)).read(CONTROL_LOG).collect()
    assert {r.load_start_datetime.date(): r.records_processed for r in log} == {
        day: months[max((m for m in months if m != UNKNOWN_DATE), default=UNKNOWN_DATE)] for day, months in want.items()}
    assert len(log) == len(want) and 0 in {r.records_processed for r in log}


def test_every_batch_is_logged_once(spark, gaps, tmp_path):
    for _ in range(2):
        loads.actuals_complete_load(spark, gaps, str(tmp_path))
        batches = spark.read.parquet(f"{gaps}/primary_sales_actuals.parquet").select(F.to_date("extracted_at")).distinct()
        assert Warehouse(spark, str(tmp_path)).read(CONTROL_LOG).count() == batches.count()


def test_second_run_logs_no_event_again(spark, sf0001, tmp_path):
    def events() -> tuple:
        history.scd1_product_master(spark, sf0001, str(tmp_path))
        history.change_events_product_master(spark, sf0001, str(tmp_path))
        return normalized(map(tuple, Warehouse(spark, str(tmp_path)).read(history.CHANGE_EVENTS).collect()))
    first = events()
    assert first and events() == first and set(first.values()) == {1}
