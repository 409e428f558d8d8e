"""Change feeds of tables without a key, in which rows may be repeated.

Tables are compared as multisets: a row is all its values, and what counts is how
many copies of it there are. A feed lists the rows whose number changed. It also
holds the number after the change, so applying it twice does no harm.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = ("change_type", "copies", "copies_after")
# Copies of one row that a task writes at once.
COPIES_AT_ONCE = 1_000_000


def row_changes(old: DataFrame | None, new: DataFrame, group_by: tuple[str, ...] = ()) -> DataFrame:
    """Rows with more copies in ``new`` than in ``old`` (``insert``) or fewer (``delete``).

    ``copies`` is the difference and always positive. NULL equals NULL. Copies are
    counted in each task before the shuffle. Columns of ``group_by`` are part of the row.
    """
    both = new.withColumn("__new", F.lit(1))
    if old is not None:
        both = both.unionByName(old.withColumn("__new", F.lit(0)))
    after, before = F.sum("__new"), F.sum(1 - F.col("__new"))
    counts = both.groupBy(*group_by, *[c for c in new.columns if c not in group_by]).agg(
        after.alias("copies_after"), (after - before).alias("__more")).where("__more <> 0")
    return counts.select(*group_by, F.when(F.col("__more") > 0, "insert").otherwise("delete").alias("change_type"),
                         F.abs("__more").alias("copies"), "copies_after",
                         *[c for c in new.columns if c not in group_by])


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Every row as often as its column ``copies`` says, which is dropped.

    Many copies of a row are made by several tasks.
    """
    rest = [c for c in df.columns if c != copies]
    last = F.floor((F.col(copies) - 1) / COPIES_AT_ONCE)
    parts = df.where(F.col(copies) > 0).select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("__part"))
    if not parts.where("__part > 0").isEmpty():
        parts = parts.repartition(*rest, "__part")
    left = F.least(F.col(copies) - F.col("__part") * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE))
    return parts.select(*rest, F.explode(F.array_repeat(F.lit(True), left.cast("int"))).alias("__copy")).drop("__copy")


def apply_changes(table: DataFrame | None, feed: DataFrame) -> DataFrame:
    """``table`` after a feed of :func:`row_changes`: each listed row has its number of copies after the change.

    Rows that the feed does not list stay as they are.
    """
    rows = [c for c in feed.columns if c not in CHANGE]
    changed = repeat_rows(feed.select(*rows, "copies_after"), "copies_after")
    if table is None:
        return changed
    same = reduce(lambda a, b: a & b, [table[c].eqNullSafe(feed[c]) for c in rows])
    return table.join(feed, same, "left_anti").unionByName(changed)
