"""Fact load queries: the plan loaders and the incremental actuals load.

Plan issues and actuals batches are the rows sharing a UTC arrival date;
each is conformed and keyed as the facts are, stamped with its own load
time, and applied in date order. The replays run set-based (see
:mod:`tierforge.operators.loads`) and store their result partitioned by
month with one control-log row per issue or batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.audit import DEFAULT_ACTOR, DEFAULT_RUN_TS
from ..functions.casts import month_start, utc_date
from ..functions.sqltext import utc_date_sql
from ..functions.defaults import UNKNOWN_DATE
from ..operators import loads as L
from ..operators.control import CONTROL_LOG, batch_control_rows, completed_row, control_rows, now
from ..session import checkpoint_dir, scratch_path
from ..sources.extracts import with_extract_date, with_load_time
from ..sources.readers import read_source
from ..sources.warehouse import Warehouse
from .facts import (ACTUALS_COLUMNS_SQL, ACTUALS_LOOKUPS, FACT_PLAN_SQL, PLAN_LOOKUPS, conform_actuals,
                    conform_plan, fact_plan, fact_sql, key_fact, silver_dims)
from .quality import dedupe_rows, with_line_id

PLAN_TABLE = "primary_sales_plan_aop"
ACTUALS_TABLE = "primary_sales_actuals"
ACTUALS_PARTITION = "transaction_month"


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or scratch_path(spark, "warehouse"))


def plan_issues(spark: SparkSession, src_dir: str) -> DataFrame:
    """Conformed plan rows keyed as the plan fact, stamped with their issue's load time."""
    rows = with_load_time(with_extract_date(conform_plan(read_source(spark, src_dir, PLAN_TABLE))))
    dims = silver_dims(spark, src_dir, [d for d, _, _ in PLAN_LOOKUPS])
    keyed = key_fact(rows, dims, PLAN_LOOKUPS, F.col("load_ts"))
    return keyed.drop("load_ts")


def actuals_batches(spark: SparkSession, src_dir: str) -> DataFrame:
    """Conformed actuals rows with their batch date and the batch's load time."""
    return with_load_time(with_extract_date(
        conform_actuals(read_source(spark, src_dir, ACTUALS_TABLE))))


def plan_drop_latest_period(spark: SparkSession, src_dir: str,
                            warehouse_root: str | None = None,
                            run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The plan loader as first written: store the source minus its latest month."""
    wh = _warehouse(spark, warehouse_root)
    start = now()
    before = wh.read(PLAN_TABLE).count() if wh.exists(PLAN_TABLE) else 0
    result = L.drop_latest_period(fact_plan(spark, src_dir, run_ts), "month")
    wh.overwrite(PLAN_TABLE, result)
    stored = wh.read(PLAN_TABLE)
    after = stored.count()
    wh.append(CONTROL_LOG, control_rows(spark, [
        completed_row(PLAN_TABLE, start, now(), DEFAULT_ACTOR, after - before)]))
    return stored.select(*result.columns)


def plan_exclude_slice(spark: SparkSession, src_dir: str, period: dt.date | None = None,
                       grain: int | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The keyed plan without the rows of one SKU (``grain``) in one month (``period``).

    By default the slice is the smallest SKU of the latest month, the unknown
    date included, so the same plan always gives the same slice.
    """
    rows = conform_plan(read_source(spark, src_dir, PLAN_TABLE))
    period, grain = L.choose_slice(rows, "month", "skucode", period, grain)
    return L.exclude_slice(fact_plan(spark, src_dir, run_ts), "month", "skucode", period, grain)


def _plan_replay(spark: SparkSession, src_dir: str, grain: list[str] | None,
                 warehouse_root: str | None) -> DataFrame:
    issues = plan_issues(spark, src_dir).cache()
    final = L.replay_replace_period(issues, "month", "extract_date", grain).drop("extract_date")
    wh = _warehouse(spark, warehouse_root)
    wh.overwrite_partitions(PLAN_TABLE, final, ["month"])
    # An issue without a readable month loads nothing, and is logged with 0 records.
    known = F.when(F.col("month") != F.lit(UNKNOWN_DATE), F.col("month"))
    per_month = issues.groupBy("extract_date", known.alias("__month")).agg(
        F.max("created_timestamp").alias("load_ts"), F.count("*").alias("__rows"))
    per_issue = per_month.groupBy("extract_date").agg(
        F.max("load_ts").alias("load_ts"),
        F.coalesce(F.max_by("__rows", "__month"), F.lit(0)).alias("records_processed"))
    wh.append(CONTROL_LOG, batch_control_rows(per_issue, PLAN_TABLE))
    columns = [c for c in issues.columns if c != "extract_date"]
    issues.unpersist()
    return wh.read(PLAN_TABLE).select(*columns)


def plan_replace_period(spark: SparkSession, src_dir: str,
                        warehouse_root: str | None = None) -> DataFrame:
    """Plan after every issue replaced the whole month it carries, in order."""
    return _plan_replay(spark, src_dir, None, warehouse_root)


def plan_replace_period_by_grain(spark: SparkSession, src_dir: str,
                                 warehouse_root: str | None = None) -> DataFrame:
    """Plan after every issue replaced only its SKUs within its month, in order."""
    return _plan_replay(spark, src_dir, ["skucode"], warehouse_root)


def actuals_incremental_load(spark: SparkSession, src_dir: str,
                             warehouse_root: str | None = None) -> DataFrame:
    """The actuals fact after every daily batch was appended past the high-water mark.

    Rows are filtered before the dimension lookups, so skipped rows never
    reach a join. The fact is stored partitioned by transaction month, the
    per-batch report of skipped rows is stored beside it, and each batch
    gets a control-log row with the rows it appended. Batches loaded before,
    in an earlier run into the same warehouse, append nothing.
    """
    wh = _warehouse(spark, warehouse_root)
    target = wh.read_or_none(ACTUALS_TABLE)
    empty = target is None or target.isEmpty()
    mark = None if empty else L.high_water_mark(target, "transactiondate")
    rows = actuals_batches(spark, src_dir)
    appended, report = L.replay_incremental(rows, "transactiondate", mark=mark, empty_target=empty)
    dims = silver_dims(spark, src_dir, [d for d, _, _ in ACTUALS_LOOKUPS])
    stamped = appended.withColumnRenamed("load_ts", "__load").drop("extract_date")
    keyed = key_fact(stamped, dims, ACTUALS_LOOKUPS, F.col("__load")).drop("__load")
    wh.append(ACTUALS_TABLE, keyed.withColumn(ACTUALS_PARTITION, month_start("transactiondate")),
              [ACTUALS_PARTITION])
    wh.append("actuals_load_report", report)
    times = rows.groupBy("extract_date").agg(F.max("load_ts").alias("load_ts"))
    wh.append(CONTROL_LOG, batch_control_rows(
        report.join(times, "extract_date").withColumnRenamed("appended", "records_processed"),
        ACTUALS_TABLE))
    return wh.read(ACTUALS_TABLE).select(*keyed.columns)


def actuals_complete_load(spark: SparkSession, src_dir: str,
                          warehouse_root: str | None = None) -> DataFrame:
    """The actuals fact with every distinct line once, however late or undated.

    A line is known by a digest of its raw values, stored beside it; lines that
    the stored fact holds are not loaded again. So a load that stopped, or a
    batch that comes again or in parts, neither loses nor doubles a line. Each
    batch gets one control-log row with its new lines in the stored fact, if only 0.
    """
    wh = _warehouse(spark, warehouse_root)
    raw = read_source(spark, src_dir, ACTUALS_TABLE)
    lines = with_line_id(dedupe_rows(raw).drop("copies"))
    if (stored := wh.read_or_none(ACTUALS_TABLE)) is not None:
        lines = lines.join(stored.select("line_id"), "line_id", "left_anti").select(*lines.columns)
    # One row per batch, kept for the rows and for the log.
    checkpoint_dir(spark)
    times = with_extract_date(raw).groupBy("extract_date").agg(F.max("extracted_at").alias("__load")).checkpoint()
    rows = conform_actuals(lines)
    stamped = rows.join(F.broadcast(times), utc_date("extracted_at") == F.col("extract_date"), "left")
    dims = silver_dims(spark, src_dir, [d for d, _, _ in ACTUALS_LOOKUPS])
    keyed = key_fact(stamped.drop("extract_date"), dims, ACTUALS_LOOKUPS, F.col("__load")).drop("__load")
    wh.append(ACTUALS_TABLE, keyed.withColumn(ACTUALS_PARTITION, month_start("transactiondate")),
              [ACTUALS_PARTITION])
    stored = wh.read(ACTUALS_TABLE)
    added = stored.groupBy(F.col("created_timestamp").alias("load_ts")).agg(F.count("*").alias("records_processed"))
    batches = times.select(F.col("__load").alias("load_ts")).join(added, "load_ts", "full_outer").fillna(
        0, ["records_processed"])
    if (log := wh.read_or_none(CONTROL_LOG)) is not None:
        logged = log.where(F.col("table_name") == ACTUALS_TABLE).select(F.col("load_start_datetime").alias("load_ts"))
        batches = batches.join(logged, "load_ts", "left_anti")
    wh.append(CONTROL_LOG, batch_control_rows(batches, ACTUALS_TABLE))
    return stored.select(*[c for c in keyed.columns if c != "line_id"])


def late_rows_report(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per daily batch: rows appended and rows skipped as late or undated."""
    _, report = L.replay_incremental(actuals_batches(spark, src_dir), "transactiondate")
    return report.select(F.col("extract_date").alias("batch_date"), "batch_rows", "appended",
                         "skipped_late", "skipped_unknown", "mark_before")


# Reference SQL: the same result in DuckDB over the raw tables.
ACTUALS_COMPLETE_LOAD_SQL = fact_sql(
    ACTUALS_TABLE, ACTUALS_LOOKUPS, ACTUALS_COLUMNS_SQL,
    source=f"(SELECT * EXCLUDE extracted_at, min(extracted_at) AS extracted_at FROM {ACTUALS_TABLE} GROUP BY ALL)",
    created=f"(SELECT max(a.extracted_at) FROM {ACTUALS_TABLE} a "
            f"WHERE {utc_date_sql('a.extracted_at')} = {utc_date_sql('f.extracted_at')})")

PLAN_EXCLUDE_SLICE_SQL = f"""
WITH f AS ({FACT_PLAN_SQL})
SELECT * FROM f WHERE NOT (month = (SELECT max(month) FROM f) AND skucode = (
  SELECT min(skucode) FROM f WHERE month = (SELECT max(month) FROM f)))
"""
