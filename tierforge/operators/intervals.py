"""Overlapping closed intervals within groups, without enumerating all pairs.

Within each group the intervals are numbered by (start, end). The intervals
overlapping interval ``a`` and ordered after it are exactly the following
ones that start on or before ``a``'s end, i.e. a run of numbers ``a+1 ..
last(a)``, where ``last(a)`` counts the group's starts up to ``a``'s end.

Both numbers come from one running count over a stream of start and end
events in (group, point) order. The running count is global and computed
over range partitions (see :mod:`tierforge.operators.ordering`), so a group
holding a third of all intervals is still split across many tasks; each
group's count before its first event is a per-group minimum (a partial
aggregate). Each run is then generated and its partners fetched by
equi-joins on unique keys, so the work is proportional to the intervals
plus the overlapping pairs that are the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookup import size_checked_broadcast
from .ordering import global_running_sum


def overlapping_pairs(intervals: DataFrame, group_cols: list[str], start: str, end: str) -> DataFrame:
    """Unordered pairs of distinct intervals of one group that share a point.

    ``intervals`` holds distinct (group, start, end) rows with start <= end.
    Output: the group columns, ``from_1``/``to_1`` (the smaller interval by
    (start, end)) and ``from_2``/``to_2``.
    """
    grp = list(group_cols)
    rows = intervals.select(*grp, F.col(start).alias("__s"), F.col(end).alias("__e"))
    # Starts (kind 0) sort before ends (kind 1) at the same point, so an
    # interval starting on another's last point counts as overlapping it.
    # The tie-breaker makes the order unique: starts by end, ends by start.
    events = rows.select(*grp, "__s", "__e", F.col("__s").alias("__at"), F.lit(0).alias("__kind"),
                         F.col("__e").alias("__tie"), F.lit(1).alias("__w")).unionByName(
        rows.select(*grp, "__s", "__e", F.col("__e").alias("__at"), F.lit(1).alias("__kind"),
                    F.col("__s").alias("__tie"), F.lit(0).alias("__w")))
    order = [F.col(c).asc_nulls_first() for c in grp + ["__at", "__kind", "__tie"]]
    counted = global_running_sum(events, order, "__w", "__cum").cache()
    base = counted.groupBy(*grp).agg(F.min(F.col("__cum") - F.col("__w")).alias("__base"))
    ranked = counted.join(size_checked_broadcast(base), grp).withColumn("__rank", F.col("__cum") - F.col("__base"))
    starts = ranked.where(F.col("__kind") == 0).select(*grp, "__s", "__e", F.col("__rank").alias("__n"))
    ends = ranked.where(F.col("__kind") == 1).select(*grp, "__s", "__e", F.col("__rank").alias("__last"))
    spans = starts.join(ends, grp + ["__s", "__e"]).where(F.col("__last") > F.col("__n"))
    firsts = spans.select(*grp, F.col("__s").alias("from_1"), F.col("__e").alias("to_1"),
                          F.explode(F.sequence(F.col("__n") + 1, F.col("__last"))).alias("__m"))
    partners = starts.select(*grp, F.col("__n").alias("__m"), F.col("__s").alias("from_2"),
                             F.col("__e").alias("to_2"))
    return firsts.join(partners, grp + ["__m"]).select(*grp, "from_1", "to_1", "from_2", "to_2")
