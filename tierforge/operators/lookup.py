"""Surrogate-key lookups of facts against dimensions.

A lookup is a left join on exact equality: NULL never matches, sentinel
values ('UNK', -1) match only themselves, and when several dimension rows
share a lookup value the smallest key wins, so a lookup never multiplies
fact rows. The dimension side is first reduced to one row per lookup value
(a small aggregate). It is broadcast only after its size is checked; a
larger one is shuffle-joined and AQE splits skewed fact partitions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def size_checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``limit`` rows, else as is.

    The count is one partial aggregate; beyond the limit the join shuffles
    both sides and AQE handles skewed partitions.
    """
    return F.broadcast(df) if df.count() <= limit else df


def lookup_table(dim: DataFrame, dim_cols: list[str], key_col: str, out_name: str) -> DataFrame:
    """One row per lookup value with its smallest key."""
    return (dim.groupBy(*[F.col(c).alias(f"__lk_{i}") for i, c in enumerate(dim_cols)])
            .agg(F.min(key_col).cast("bigint").alias(out_name)))


def attach_key(fact: DataFrame, dim: DataFrame, pairs: list[tuple[str, str]], key_col: str,
               out_name: str, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``out_name``: the dimension key matching ``fact[f] == dim[d]`` for all pairs."""
    lookup = lookup_table(dim, [d for _, d in pairs], key_col, out_name)
    side = size_checked_broadcast(lookup, broadcast_limit)
    cond = None
    for i, (f, _) in enumerate(pairs):
        term = F.col(f) == F.col(f"__lk_{i}")
        cond = term if cond is None else cond & term
    joined = fact.join(side, cond, "left")
    return joined.drop(*[f"__lk_{i}" for i in range(len(pairs))])


def attach_keys(fact: DataFrame, lookups: list[tuple[DataFrame, list[tuple[str, str]], str, str]],
                broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Attach several dimension keys; each item is (dim, pairs, key column, output name).

    The lookup tables are independent, so their size checks run as
    concurrent jobs; the joins then form one plan.
    """
    tables = [lookup_table(dim, [d for _, d in pairs], key_col, out_name)
              for dim, pairs, key_col, out_name in lookups]
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        sides = list(pool.map(lambda t: size_checked_broadcast(t, broadcast_limit), tables))
    out = fact
    for side, (_, pairs, _, _) in zip(sides, lookups):
        cond = None
        for i, (f, _) in enumerate(pairs):
            term = F.col(f) == F.col(f"__lk_{i}")
            cond = term if cond is None else cond & term
        out = out.join(side, cond, "left").drop(*[f"__lk_{i}" for i in range(len(pairs))])
    return out


def hot_values(df: DataFrame, column: str, parts: int) -> list:
    """Values that more than one row in ``parts`` has; there are fewer than ``parts`` of them."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows")).persist()
    limit = (counts.agg(F.sum("rows")).first()[0] or 0) / parts
    hot = [r[0] for r in counts.where(F.col("rows") > limit).select(column).collect()]
    counts.unpersist()
    return hot


def join_bucketed(spark: SparkSession, fact: str, dimension: DataFrame, column: str, buckets: int) -> DataFrame:
    """Every row of the named table ``fact`` with its row of ``dimension``, without shuffling the fact.

    Both must be bucketed by ``column`` into as many ``buckets``, so equal values lie in
    files of equal number. A value that would fill its bucket (see :func:`hot_values`)
    would keep one task busy. Its rows are read apart, in parts of any size, and meet their
    few dimension rows by broadcast. ``dimension`` holds one row per value.
    """
    rows = spark.table(fact)
    hot = hot_values(rows, column, buckets)
    joined = rows.where(F.col(column).isNull() | ~F.col(column).isin(hot)).join(
        dimension.hint("merge"), column, "left")
    if not hot:
        return joined
    few = F.broadcast(dimension.where(F.col(column).isin(hot)))
    return joined.unionByName(rows.where(F.col(column).isin(hot)).join(few, column, "left"))
