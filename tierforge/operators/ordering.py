"""Running sums over a global order, spread over the cluster.

A window ordered over a whole table, or over one huge group, runs in a
single task. Here the rows are range-partitioned on the order and sorted
within partitions, frozen by a checkpoint, and each partition's total (one
small row per partition) gives the offset that its own running sum starts
from. Every task handles one range of the order, so a group holding a third
of all rows is split across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def global_running_sum(df: DataFrame, order: list[Column], weight: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows up to and including each row.

    ``order`` must rank rows uniquely (ties would be summed in an arbitrary
    but fixed order).
    """
    checkpoint_dir(df.sparkSession)
    fixed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
             .checkpoint(eager=True)
             .withColumn("__pid", F.spark_partition_id())
             .withColumn("__pos", F.monotonically_increasing_id()))
    totals = {r["__pid"]: int(r["t"] or 0)
              for r in fixed.groupBy("__pid").agg(F.sum(weight).alias("t")).collect()}
    offsets, running = [], 0
    for pid in range(max(totals, default=-1) + 1):
        offsets.append(running)
        running += totals.get(pid, 0)
    if not offsets:
        return fixed.drop("__pid", "__pos").withColumn(out, F.lit(None).cast("bigint"))
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("__pid") + 1)
    # Partitioned by the partition id: each window partition is one range.
    within = Window.partitionBy("__pid").orderBy("__pos").rowsBetween(Window.unboundedPreceding, 0)
    return (fixed.withColumn(out, offset_of + F.sum(weight).over(within))
            .drop("__pid", "__pos"))
