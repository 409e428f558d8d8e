"""The control log: one row per table load, with status and row counts.

Every loader runs inside :func:`logged_load`, which times the load, appends
a ``Completed`` row with the next run one day later, or on failure a
``Failed`` row with no next run and 0 records, and then re-raises.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.audit import DEFAULT_ACTOR

CONTROL_LOG = "control_log"
CONTROL_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("load_start_datetime", T.TimestampType()),
    T.StructField("load_end_datetime", T.TimestampType()),
    T.StructField("triggered_by", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("next_run", T.TimestampType()),
    T.StructField("records_processed", T.LongType()),
])


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def control_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Typed control rows from (table, start, end, actor, status, next_run, records)."""
    return spark.createDataFrame(rows, CONTROL_SCHEMA)


def completed_row(table: str, start: dt.datetime, end: dt.datetime, actor: str,
                  records: int) -> tuple:
    return (table, start, end, actor, "Completed", start + dt.timedelta(days=1), int(records))


def failed_row(table: str, start: dt.datetime, end: dt.datetime, actor: str) -> tuple:
    return (table, start, end, actor, "Failed", None, 0)


def logged_load(warehouse, table: str, load: Callable[[], int], actor: str = DEFAULT_ACTOR,
                log_name: str = CONTROL_LOG) -> int:
    """Run ``load`` (which returns records processed) and log the outcome."""
    start = now()
    try:
        records = load()
    except Exception:
        warehouse.append(log_name, control_rows(warehouse.spark, [failed_row(table, start, now(), actor)]))
        raise
    warehouse.append(log_name, control_rows(
        warehouse.spark, [completed_row(table, start, now(), actor, records)]))
    return records


def batch_control_rows(per_batch: DataFrame, table: str, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Control rows for loads computed together: one per batch.

    ``per_batch`` holds ``load_ts`` (the batch's load time) and
    ``records_processed``; start and end are the batch's load time.
    """
    return per_batch.select(
        F.lit(table).alias("table_name"),
        F.col("load_ts").alias("load_start_datetime"),
        F.col("load_ts").alias("load_end_datetime"),
        F.lit(actor).alias("triggered_by"),
        F.lit("Completed").alias("status"),
        (F.col("load_ts") + F.expr("INTERVAL 1 DAY")).alias("next_run"),
        F.col("records_processed").cast("bigint").alias("records_processed"),
    )
