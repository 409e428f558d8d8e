"""Dimension history over a series of extracts, computed set-based.

Replaying extracts one after another through a merge gives each business key
a sequence of *appearances* (one per extract it occurs in). Every loader's
end state is a function of that sequence alone, so instead of looping over
extracts, these operators number each key's appearances with a window
partitioned by the business key and derive the loader's result from lags
and running maxima. Work grows with the rows, not with the number of
extracts, and no key's rows leave its partition. Each key has at most one
appearance per extract, so a window partition never exceeds the number of
extracts.

Input ``appearances``: conformed rows with ``extract_date`` (UTC arrival
date) and ``load_ts`` (the extract's greatest ``extracted_at``), at most one
row per business key and extract (see
:func:`tierforge.sources.extracts.keep_greatest_per_key`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.audit import DEFAULT_ACTOR, OPEN_END_TS, ts_literal
from ..functions.casts import utc_date
from .keys import assign_keys

META = ("extract_date", "load_ts")


def differs(cols: list[str], left: str, right: str) -> Column:
    """True when any column differs between two prefixed copies, NULL-safe."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return out


def _tracked_changed(cols: list[str], prev: dict[str, Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(c).eqNullSafe(prev[c])
    return out


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in META]


def mark_versions(appearances: DataFrame, business_key: list[str], tracked: list[str]) -> DataFrame:
    """Flag appearances that open a new version.

    An appearance opens a version when it is the key's first, or when its
    tracked values differ from the key's previous appearance (which always
    carries the open version's tracked values).
    """
    w = Window.partitionBy(*business_key).orderBy("extract_date")
    prev = {c: F.lag(F.col(c)).over(w) for c in tracked}
    seq = F.row_number().over(w)
    return (appearances.withColumn("__seq", seq)
            .withColumn("__opens", (F.col("__seq") == 1) | _tracked_changed(tracked, prev)))


def scd1_history(appearances: DataFrame, business_key: list[str], tracked: list[str],
                 key_col: str, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """End state of type 1 merges of every extract in date order.

    A key keeps the values and key of its first appearance, except the
    tracked columns, which hold the latest appearance's values; updated_at
    is the load time of the last appearance that changed them.
    """
    data = _data_columns(appearances)
    marked = mark_versions(appearances, business_key, tracked)
    per_key = marked.groupBy(*business_key).agg(
        F.min_by(F.struct(*[F.col(c) for c in data + ["extract_date", "load_ts"]]),
                 F.col("extract_date")).alias("__first"),
        F.max_by(F.struct(*[F.col(c) for c in tracked]), F.col("extract_date")).alias("__last"),
        F.max(F.when(F.col("__opens") & (F.col("__seq") > 1), F.col("load_ts"))).alias("updated_at"),
    )
    rows = per_key.select(
        *[(F.col(f"__last.{c}") if c in tracked else F.col(f"__first.{c}")).alias(c) for c in data],
        F.col("__first.extract_date").alias("__first_date"),
        F.col("__first.load_ts").alias("created_at"),
        F.lit(actor).alias("created_by"),
        F.col("updated_at"),
    )
    keyed = assign_keys(rows, key_col, ["__first_date", *business_key])
    return keyed.drop("__first_date")


def scd1_change_events(appearances: DataFrame, business_key: list[str], tracked: list[str],
                       history: DataFrame, key_col: str, table_name: str) -> DataFrame:
    """Prior values of each stored row that a type 1 merge changes.

    One event per appearance after a key's first whose tracked values differ
    from the stored ones. The event is read from the stored row before the
    merge: its key, its old tracked values joined by ', ' (NULLs skipped), its
    created_at and its updated_at then (the previous change, or NULL), and
    the age in days between the two.
    """
    w = Window.partitionBy(*business_key).orderBy("extract_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev = {c: F.lag(F.col(c)).over(w) for c in tracked}
    marked = mark_versions(appearances, business_key, tracked)
    marked = marked.withColumns({
        **{f"__old_{c}": prev[c] for c in tracked},
        "__created": F.first("load_ts").over(w),
    })
    marked = marked.withColumn(
        "__prev_update",
        F.max(F.when(F.col("__opens") & (F.col("__seq") > 1), F.col("load_ts"))).over(before))
    events = marked.where(F.col("__opens") & (F.col("__seq") > 1))
    keys = history.select(*business_key, key_col)
    joined = events.join(keys, business_key, "inner")
    return joined.select(
        F.col(key_col).cast("bigint").alias("surrogate_key"),
        F.lit(table_name).alias("table_name"),
        F.lit(tracked[0]).alias("scd_column"),
        F.concat_ws(", ", *[F.col(f"__old_{c}").cast("string") for c in tracked]).alias("records"),
        F.col("__created").alias("created_at"),
        F.col("__prev_update").alias("updated_at"),
        F.datediff(utc_date("__prev_update"), utc_date("__created")).alias("age"),
    )


def scd2_versions(appearances: DataFrame, business_key: list[str], tracked: list[str],
                  key_col: str) -> DataFrame:
    """Version rows of a type 2 history: one per appearance that opens a version.

    Adds ``__start`` (the opening load time), ``__next`` (the next version's
    start, NULL while open) and numbers versions in (extract date, business
    key) order, as a replay would.
    """
    data = _data_columns(appearances)
    marked = mark_versions(appearances, business_key, tracked).where(F.col("__opens"))
    w = Window.partitionBy(*business_key).orderBy("extract_date")
    versions = marked.select(
        *data, "extract_date",
        F.col("load_ts").alias("__start"),
        F.lead("load_ts").over(w).alias("__next"),
    )
    keyed = assign_keys(versions, key_col, ["extract_date", *business_key])
    return keyed.drop("extract_date")


def scd2_dated(appearances: DataFrame, business_key: list[str], tracked: list[str], key_col: str,
               actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Type 2 history with validity dates: closed versions end where the next starts."""
    versions = scd2_versions(appearances, business_key, tracked, key_col)
    data = [c for c in versions.columns if not c.startswith("__") and c != key_col]
    return versions.select(
        key_col, *data,
        F.col("__start").alias("created_at"),
        F.lit(actor).alias("created_by"),
        F.col("__next").alias("updated_at"),
        F.col("__start").alias("start_date"),
        F.coalesce(F.col("__next"), ts_literal(OPEN_END_TS)).alias("end_date"),
    )


def scd2_flagged(appearances: DataFrame, business_key: list[str], tracked: list[str], key_col: str,
                 flag: str = "is_active") -> DataFrame:
    """Type 2 history with an active flag: only each key's latest version is active."""
    versions = scd2_versions(appearances, business_key, tracked, key_col)
    data = [c for c in versions.columns if not c.startswith("__") and c != key_col and c != flag]
    return versions.select(
        key_col, *data,
        F.when(F.col("__next").isNull(), 1).otherwise(0).alias(flag),
        F.col("__start").alias("version_load"),
    )


def first_appearance_state(appearances: DataFrame, business_key: list[str], tracked: list[str],
                           key_col: str) -> DataFrame:
    """Each key's first appearance, plus when and whether a later one differed.

    Used by loaders that never store new values: the stored row is the
    first one, and later extracts can only stamp or deactivate it. Adds
    ``__created`` (first load time), ``__changed_at`` (last load time whose
    tracked values differ from the first) and the key in replay order.
    """
    data = _data_columns(appearances)
    w = Window.partitionBy(*business_key).orderBy("extract_date")
    first_vals = {c: F.first(F.col(c)).over(w) for c in tracked}
    marked = appearances.withColumn("__differs", _tracked_changed(tracked, first_vals))
    per_key = marked.groupBy(*business_key).agg(
        F.min_by(F.struct(*[F.col(c) for c in data + ["extract_date", "load_ts"]]),
                 F.col("extract_date")).alias("__first"),
        F.max(F.when(F.col("__differs"), F.col("load_ts"))).alias("__changed_at"),
    )
    rows = per_key.select(
        *[F.col(f"__first.{c}").alias(c) for c in data],
        F.col("__first.extract_date").alias("__first_date"),
        F.col("__first.load_ts").alias("__created"),
        "__changed_at",
    )
    return assign_keys(rows, key_col, ["__first_date", *business_key]).drop("__first_date")


def snapshot_pairs(appearances: DataFrame) -> DataFrame:
    """Map each extract date to the next one (a small frame, one row per date)."""
    dates = appearances.select("extract_date").distinct()
    w = Window.orderBy("extract_date")
    return dates.select(F.col("extract_date").alias("__old_date"),
                        F.lead("extract_date").over(w).alias("__new_date"))


def consecutive_diff(appearances: DataFrame, business_key: list[str]) -> DataFrame:
    """Full outer join of every extract with the one before it, per business key.

    Rows carry ``new_<col>`` and ``old_<col>`` copies and ``extract_date``
    (the later date of the pair); the first extract has no pair. The date
    map is one row per extract date, so it is broadcast.
    """
    data = _data_columns(appearances)
    pairs = F.broadcast(snapshot_pairs(appearances).where(F.col("__new_date").isNotNull()))
    old = (appearances.join(pairs, appearances["extract_date"] == pairs["__old_date"], "inner")
           .select(F.col("__new_date").alias("__pair_date"),
                   *[F.col(c).alias(f"old_{c}") for c in data]))
    first_date = appearances.agg(F.min("extract_date")).scalar()
    new = (appearances.where(F.col("extract_date") > first_date)
           .select(F.col("extract_date").alias("__pair_date"),
                   *[F.col(c).alias(f"new_{c}") for c in data]))
    cond = [new["__pair_date"] == old["__pair_date"]] + [
        new[f"new_{k}"] == old[f"old_{k}"] for k in business_key]
    joined = new.join(old, cond, "full_outer")
    return joined.select(
        F.coalesce(new["__pair_date"], old["__pair_date"]).alias("extract_date"),
        *[F.col(f"new_{c}") for c in data], *[F.col(f"old_{c}") for c in data])
