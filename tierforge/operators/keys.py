"""Dense, repeatable surrogate keys without a single-task window.

A global ``row_number()`` over an unpartitioned window pulls the whole table
into one task. Here instead:

1. exact copies are collapsed first (``groupBy`` of every column with a
   count), so a huge group of identical rows costs one row in the sort;
2. the distinct rows are range-partitioned and sorted on the full order and
   checkpointed, which fixes partition membership and order;
3. per-partition totals (one small row per partition) give each partition's
   offset, and a running sum inside each partition gives the position;
4. copies are expanded back in bounded chunks, spread over the cluster, so a
   hot group never lands whole in one task.

The result equals ``row_number()`` over the order (ties broken by all
remaining columns), independent of input partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# Copies of one row expanded by a single generator row.
EXPAND_CHUNK = 1_000_000


def _order_columns(df: DataFrame, order_cols: list[str]) -> list[str]:
    lowered = [c.lower() for c in order_cols]
    rest = [c for c in df.columns if c.lower() not in lowered]
    return list(order_cols) + rest


def assign_keys(df: DataFrame, key_col: str, order_cols: list[str] | None = None,
                start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number every row ``start, start+1, ...`` in ascending order.

    ``order_cols`` lead the order; all remaining columns break ties, so only
    exact copies tie and those are interchangeable. NULL sorts first, text
    compares byte-wise. The key becomes the first column.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = df.columns
    order = _order_columns(df, order_cols or [])
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(f"`{c}`").asc_nulls_first() for c in order]

    distinct = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("__copies"))
    # Without a fixed count, adaptive execution merges neighbouring ranges
    # into partitions of a useful size, so a small table is not spread thin.
    ranged = (distinct.repartitionByRange(partitions, *sort_cols) if partitions
              else distinct.repartitionByRange(*sort_cols))
    ordered = ranged.sortWithinPartitions(*sort_cols)
    fixed = (ordered.checkpoint(eager=True)
             .withColumn("__pid", F.spark_partition_id())
             .withColumn("__pos", F.monotonically_increasing_id()))

    stats = (fixed.groupBy("__pid")
             .agg(F.sum("__copies").alias("rows"), F.max("__copies").alias("hot"))
             .collect())
    totals = {r["__pid"]: int(r["rows"]) for r in stats}
    hottest = max((int(r["hot"]) for r in stats), default=0)
    offsets, running = [], start
    for pid in range(max(totals, default=-1) + 1):
        offsets.append(running)
        running += totals.get(pid, 0)
    if not offsets:
        return df.select(F.lit(None).cast("bigint").alias(key_col), *[F.col(f"`{c}`") for c in cols]).limit(0)

    within = Window.partitionBy("__pid").orderBy("__pos").rowsBetween(Window.unboundedPreceding, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("__pid") + 1)
    numbered = fixed.withColumn(
        "__first", offset_of + F.sum("__copies").over(within) - F.col("__copies"))

    if hottest <= 1:
        keyed = numbered.withColumn(key_col, F.col("__first"))
    else:
        chunks = numbered.withColumn(
            "__chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("__copies") - 1) / EXPAND_CHUNK))))
        if hottest > EXPAND_CHUNK:
            chunks = chunks.repartition(n_parts)
        lo = F.col("__chunk") * EXPAND_CHUNK
        hi = F.least(F.col("__copies"), lo + EXPAND_CHUNK) - 1
        keyed = (chunks.withColumn("__i", F.explode(F.sequence(lo, hi)))
                 .withColumn(key_col, F.col("__first") + F.col("__i")))
    return keyed.select(F.col(key_col).cast("bigint").alias(key_col), *[F.col(f"`{c}`") for c in cols])


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key in a table, 0 when it is empty (one aggregate value)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def continue_keys(df: DataFrame, key_col: str, order_cols: list[str], after: int) -> DataFrame:
    """Keep existing keys; number rows whose key is NULL from ``after + 1``."""
    keyed = df.where(F.col(key_col).isNotNull())
    fresh = assign_keys(df.where(F.col(key_col).isNull()).drop(key_col), key_col, order_cols,
                        start=after + 1)
    return keyed.select(*fresh.columns).unionByName(fresh)


def key_first(df: DataFrame, key_col: str) -> DataFrame:
    """Move the key column to the front."""
    return df.select(key_col, *[c for c in df.columns if c != key_col])


def as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)
