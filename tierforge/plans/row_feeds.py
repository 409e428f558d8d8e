"""Change feeds between outlet extracts that need no business key.

The feed lists each distinct row whose number of copies changed. It is stored by
extract date and applied, one extract after the other, to a stored copy of the
outlets, which then equals the latest extract with all its repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.conform import conform
from ..operators.history import snapshot_pairs
from ..operators.row_feed import apply_changes, row_changes
from ..session import scratch_path
from ..sources.extracts import with_extract_date
from ..sources.readers import read_source
from ..sources.warehouse import Warehouse
from .specs import SPECS

OUTLETS = "outlet_master"
FEED = "outlet_feed"
APPLIED = "outlet_feed_applied"


def extract_changes(rows: DataFrame) -> DataFrame:
    """Row changes of every extract against the one before it, the first against nothing.

    ``rows`` has an ``extract_date``. All extracts are compared in one pass: each
    counts for its own date and, as the earlier side, for the next one.
    """
    following = F.broadcast(snapshot_pairs(rows).where("__new_date IS NOT NULL"))
    earlier = rows.join(following, F.col("extract_date") == F.col("__old_date")).withColumn(
        "extract_date", F.col("__new_date")).select(*rows.columns)
    return row_changes(earlier, rows, ("extract_date",))


def apply_stored_feed(wh: Warehouse) -> DataFrame:
    """Bring the stored outlets up to the stored feed, date by date; return them.

    Dates that were applied before are skipped. A run that stopped between the two writes
    of a date applies it again, which changes nothing.
    """
    feed = wh.read(FEED)
    pending = feed.select("extract_date").distinct()
    if (applied := wh.read_or_none(APPLIED)) is not None:
        # Older dates are part of what is stored.
        pending = pending.where(F.col("extract_date") > applied.agg(F.max("extract_date")).scalar())
    for row in pending.orderBy("extract_date").collect():
        changes = feed.where(F.col("extract_date") == F.lit(row.extract_date)).drop("extract_date")
        wh.overwrite(OUTLETS, apply_changes(wh.read_or_none(OUTLETS), changes))
        wh.append(APPLIED, wh.spark.createDataFrame([row], "extract_date date"))
    return wh.read(OUTLETS)


def outlet_extract_feed(spark: SparkSession, src_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Inserted and deleted outlet rows between consecutive extracts, with their number of copies."""
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    rows = with_extract_date(conform(read_source(spark, src_dir, OUTLETS), SPECS[OUTLETS].rule)).drop("extracted_at")
    wh.overwrite_partitions(FEED, extract_changes(rows), ["extract_date"])
    apply_stored_feed(wh)
    feed = wh.read(FEED)
    return feed.select("extract_date", *[c for c in feed.columns if c not in ("extract_date", "copies_after")])
