"""Extract handling: snapshots and batches identified by their UTC arrival date.

Dimension extracts, plan issues and daily actuals batches are all the rows
that share the UTC calendar date of ``extracted_at``; a group's load time is
its greatest ``extracted_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casts import utc_date


def with_extract_date(df: DataFrame, ts_col: str = "extracted_at",
                      name: str = "extract_date") -> DataFrame:
    """Add the UTC arrival date of each row."""
    return df.withColumn(name, utc_date(F.col(ts_col)))


def latest_extract(df: DataFrame, ts_col: str = "extracted_at") -> DataFrame:
    """Rows whose arrival date is the greatest in the table.

    The start of the greatest date is a scalar subquery that Spark computes
    once with a partial aggregate. The arrival time itself is compared with
    it, so the scan can skip older extracts by their statistics.
    """
    day = 86_400_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros(F.max(ts_col)) / day) * day)
    return df.where(F.col(ts_col) >= df.agg(start).scalar())


def with_load_time(df: DataFrame, date_col: str = "extract_date", ts_col: str = "extracted_at",
                   name: str = "load_ts") -> DataFrame:
    """Add each group's load time: the greatest ``extracted_at`` of its date.

    The per-date maxima are a small aggregate (one row per date) joined back.
    """
    times = df.groupBy(date_col).agg(F.max(ts_col).alias(name))
    return df.join(F.broadcast(times), date_col, "left")


def keep_greatest_per_key(df: DataFrame, group_cols: list[str], key_cols: list[str]) -> DataFrame:
    """One row per ``group_cols + key_cols``: the greatest row, columns compared in order.

    A ``max`` over the row as a struct (NULL below any value) is combined
    in each task before the shuffle, so a key with many rows, or many
    copies of one row, costs one row per task.
    """
    rest = [c for c in df.columns if c not in group_cols and c not in key_cols]
    keys = list(group_cols) + list(key_cols)
    if not rest:
        return df.select(*keys).distinct().select(*df.columns)
    best = df.groupBy(*[F.col(f"`{c}`") for c in keys]).agg(
        F.max(F.struct(*[F.col(f"`{c}`") for c in rest])).alias("__best"))
    return best.select(*[F.col(f"`{c}`") if c in keys else F.col(f"__best.`{c}`").alias(c)
                         for c in df.columns])
