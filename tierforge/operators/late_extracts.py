"""Version histories that stay right when extracts arrive out of order.

Whether an extract opens a version depends on the extract before it. So a late one
can split a stored version, move its start or make it needless, and the values that
an earlier merge took for unchanged are needed again. What is *known* of a table
is therefore one row per business key and distinct content, with the extracts that
had it: little more than the versions themselves, as most rows never change. The
validity periods follow from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.audit import OPEN_END_TS, ts_literal
from .history import META, mark_versions

# When an extract was loaded, and the arrival time that the row itself carries.
SEEN = ("extract_date", "load_ts", "extracted_at")


def merge_extracts(known: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """What is known after ``extracts`` arrived, in whatever order.

    ``extracts`` holds conformed rows with ``extract_date`` and ``load_ts``, at most one
    per business key and date. An extract replaces what an earlier delivery of the same
    date said, so merging it again changes nothing.
    """
    content = [c for c in extracts.columns if c not in SEEN]
    arrived = extracts.select(*content, F.array(F.struct(*SEEN)).alias("seen"))
    if known is not None:
        dates = [r[0] for r in extracts.select("extract_date").distinct().collect()]
        earlier = known.withColumn("seen", F.filter("seen", lambda s: ~s["extract_date"].isin(dates)))
        arrived = arrived.unionByName(earlier.where(F.size("seen") > 0))
    return arrived.groupBy(*content).agg(F.array_sort(F.flatten(F.collect_list("seen"))).alias("seen"))


def version_history(known: DataFrame, business_key: list[str], tracked: list[str]) -> DataFrame:
    """The history in date order: a row per version, with the values of the extract that opened it.

    Adds ``valid_from``, ``valid_to`` (the next version's start, or the end of time)
    and ``is_current``. A key's rows number at most one per extract.
    """
    seen = known.select("*", F.explode("seen").alias("at")).select(
        *[c for c in known.columns if c != "seen"], *[F.col(f"at.{c}").alias(c) for c in SEEN])
    opened = mark_versions(seen, business_key, tracked).where("__opens")
    following = F.lead("load_ts").over(Window.partitionBy(*business_key).orderBy("extract_date"))
    return opened.withColumn("__next", following).select(
        *[c for c in seen.columns if c not in META], F.col("load_ts").alias("valid_from"),
        F.coalesce("__next", ts_literal(OPEN_END_TS)).alias("valid_to"),
        F.col("__next").isNull().alias("is_current"))
