"""Fact loaders: full refresh, period replacement and high-water-mark appends.

Per-run loaders take the stored target and one source batch. Their replay
counterparts compute the end state of applying many batches in order in
one set-based plan: every batch's decision depends only on small per-batch
aggregates (one row per batch), which are computed with partial
aggregation, ordered in a tiny frame and broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.defaults import UNKNOWN_DATE
from ..session import checkpoint_dir
from .lookup import size_checked_broadcast


def _unknown():
    return F.lit(UNKNOWN_DATE)


def latest_period(source: DataFrame, period_col: str, include_unknown: bool = False):
    """Greatest period value of a source (one collected value), or None."""
    col = F.col(period_col)
    if not include_unknown:
        col = F.when(col != _unknown(), col)
    return source.agg(F.max(col)).first()[0]


def drop_latest_period(source: DataFrame, period_col: str) -> DataFrame:
    """The loader as first written: the source without its latest period.

    The unknown date counts as a period, so a single unreadable label makes
    the unknown rows the ones removed. An empty source fails the load.
    """
    if source.isEmpty():
        raise ValueError("empty source: nothing to load")
    latest = source.agg(F.max(period_col)).scalar()
    return source.where(F.col(period_col) != latest)


def choose_slice(source: DataFrame, period_col: str, grain_col: str, period=None, grain=None) -> tuple:
    """The given period and grain value, or the greatest period and the smallest grain value in it.

    The choice depends on the rows alone, not on their order. NULL is never chosen; a part
    that no row offers is None.
    """
    if period is None:
        period = latest_period(source, period_col, include_unknown=True)
    if grain is None and period is not None:
        grain = source.where(F.col(period_col) == F.lit(period)).agg(F.min(grain_col)).first()[0]
    return period, grain


def exclude_slice(source: DataFrame, period_col: str, grain_col: str, period, grain) -> DataFrame:
    """``source`` without the rows that have both this period and this grain value.

    Rows with NULL in either column stay; so do all rows if the period or grain is None.
    """
    if period is None or grain is None:
        return source
    inside = (F.col(period_col) == F.lit(period)) & (F.col(grain_col) == F.lit(grain))
    return source.where(~F.coalesce(inside, F.lit(False)))


def replace_period(target: DataFrame | None, source: DataFrame, period_col: str,
                   grain: list[str] | None = None) -> tuple[DataFrame | None, object]:
    """Replace the source's latest known period in the target.

    Returns the new rows of that period (to overwrite just that partition)
    and the period, or ``(None, None)`` when the source has no known period.
    With ``grain``, only target rows whose grain occurs in the source's
    period rows are replaced; the period's other rows stay.
    """
    period = latest_period(source, period_col)
    if period is None:
        return None, None
    incoming = source.where(F.col(period_col) == F.lit(period))
    if target is None:
        return incoming, period
    if not grain:
        return incoming.select(*target.columns), period
    current = target.where(F.col(period_col) == F.lit(period))
    kept = current.join(incoming.select(*grain).distinct(), grain, "left_anti")
    return kept.unionByName(incoming.select(*target.columns)), period


def high_water_mark(target: DataFrame | None, date_col: str):
    """Greatest real (known) date in the target, or None."""
    if target is None:
        return None
    return latest_period(target, date_col)


def incremental_rows(target: DataFrame | None, batch: DataFrame, date_col: str) -> DataFrame:
    """Rows of a batch an incremental load appends.

    Into an empty target the whole batch; otherwise rows with a known date
    strictly after the target's mark (every known-date row when the target
    holds no known date). Late, re-sent and undated rows are skipped.
    """
    if target is None or target.isEmpty():
        return batch
    mark = high_water_mark(target, date_col)
    known = F.col(date_col) != _unknown()
    if mark is None:
        return batch.where(known)
    return batch.where(known & (F.col(date_col) > F.lit(mark)))


def replay_replace_period(rows: DataFrame, period_col: str, issue_col: str = "extract_date",
                          grain: list[str] | None = None) -> DataFrame:
    """End state of applying every issue in ``issue_col`` order by :func:`replace_period`.

    An issue's period is its greatest known period value. Whole-period
    replacement keeps, per period, the rows of the last issue whose period
    it was; replacement by grain keeps, per period and grain value, the rows
    of the last such issue carrying that grain in the period.
    """
    known = F.when(F.col(period_col) != _unknown(), F.col(period_col))
    periods = rows.groupBy(issue_col).agg(F.max(known).alias("__period"))
    in_period = rows.join(F.broadcast(periods), issue_col).where(
        F.col(period_col) == F.col("__period")).drop("__period")
    keys = [period_col] + list(grain or [])
    # One row per period (and grain value): broadcast after a size check,
    # so the rows of a large period never meet in one task.
    winners = size_checked_broadcast(in_period.groupBy(*keys).agg(F.max(issue_col).alias("__winner")))
    return (in_period.join(winners, keys).where(F.col(issue_col) == F.col("__winner"))
            .drop("__winner"))


def replay_incremental(rows: DataFrame, date_col: str, batch_col: str = "extract_date",
                       mark=None, empty_target: bool = True) -> tuple[DataFrame, DataFrame]:
    """End state of applying every batch in order by :func:`incremental_rows`.

    The mark before a batch is the greatest known date of the stored target
    (``mark``) and of all earlier batches (an appended row never lowers it,
    and a batch's dates above the mark are exactly the ones it appends), so
    it is a running maximum over the per-batch maxima. The first batch
    loads whole only into an ``empty_target``. Returns (appended rows,
    per-batch report).
    """
    real = F.when(F.col(date_col) != _unknown(), F.col(date_col))
    # One row per batch and date: marks and report follow from this small table, so the rows are read once for it.
    checkpoint_dir(rows.sparkSession)
    days = rows.groupBy(batch_col, date_col).agg(F.count(F.lit(1)).alias("__n")).checkpoint()
    per_batch = days.groupBy(batch_col).agg(
        F.sum("__n").alias("batch_rows"), F.max(real).alias("__max_real"))
    order = Window.orderBy(batch_col)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    stored = F.lit(mark).cast("date")
    running = F.max("__max_real").over(earlier)
    marks = per_batch.select(
        batch_col, "batch_rows",
        ((F.row_number().over(order) == 1) & F.lit(empty_target)).alias("__first"),
        F.coalesce(F.greatest(running, stored), running, stored).alias("mark_before"))
    known = F.col(date_col) != _unknown()
    take = F.col("__first") | (known & (F.col("mark_before").isNull()
                                        | (F.col(date_col) > F.col("mark_before"))))

    def flagged(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(marks.drop("batch_rows")), batch_col).withColumn("__take", take)

    def total(condition) -> Column:
        return F.sum(F.when(condition, F.col("__n")).otherwise(0))

    appended = flagged(rows).where("__take").drop("__first", "mark_before", "__take")
    counts = flagged(days).groupBy(batch_col).agg(
        total(F.col("__take")).alias("appended"),
        total(~F.col("__take") & known).alias("skipped_late"),
        total(~F.col("__take") & ~known).alias("skipped_unknown"))
    report = marks.join(counts, batch_col).select(
        batch_col, F.col("batch_rows").cast("long"), "appended", "skipped_late",
        "skipped_unknown", F.when(~F.col("__first"), F.col("mark_before")).alias("mark_before"))
    return appended, report
