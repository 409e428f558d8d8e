"""Per-run dimension loaders: merge one source extract into a stored target.

Each loader is ``(target, source) -> new target``: a DataFrame plan made of
joins on the business key and a union, written back by the caller. No row
is ever deleted. ``target`` is ``None`` for a first load. The source must
hold one row per business key (see
:func:`tierforge.sources.extracts.keep_greatest_per_key`); merging a source
with repeated keys raises, because a join would silently multiply rows.

* type 1 - tracked columns take the source's values, updated_at = load time;
* type 2, dated - a changed current version is closed at the load time and
  a new open version added;
* type 2, flagged - a changed active version is deactivated and a new active
  version added;
* stamp only / expire only - the loaders as first written, which mark a
  changed row (updated_at, or is_active = 0) and keep no new values.

New rows get keys after the target's largest, in business-key order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.audit import DEFAULT_ACTOR, OPEN_END_TS, ts_literal
from ..functions.casts import utc_date
from .keys import assign_keys, max_key


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else ts_literal(value)


def check_unique(source: DataFrame, business_key: list[str]) -> None:
    """Raise when a business key occurs more than once in the source."""
    dup = source.groupBy(*business_key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"source repeats business key {business_key}: {dup[0].asDict()}")


def _changed(tracked: list[str], prefix: str) -> Column:
    out = F.lit(False)
    for c in tracked:
        out = out | ~F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return out


def _staged(source: DataFrame, business_key: list[str], prefix: str) -> DataFrame:
    return source.select(*[F.col(c).alias(f"{prefix}{c}") for c in source.columns])


def _match(business_key: list[str], prefix: str) -> Column:
    cond = None
    for k in business_key:
        term = F.col(k) == F.col(f"{prefix}{k}")
        cond = term if cond is None else cond & term
    return cond


def _insert_new(target: DataFrame | None, source: DataFrame, business_key: list[str],
                key_col: str, extra: dict[str, Column]) -> DataFrame:
    fresh = source if target is None else source.join(
        target.select(*business_key).distinct(), business_key, "left_anti")
    after = 0 if target is None else max_key(target, key_col)
    keyed = assign_keys(fresh, key_col, list(business_key), start=after + 1)
    return keyed.withColumns(extra)


def merge_type1(target: DataFrame | None, source: DataFrame, business_key: list[str],
                tracked: list[str], key_col: str, load_ts: dt.datetime | Column,
                actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Type 1: overwrite tracked columns of changed rows, insert new keys."""
    check_unique(source, business_key)
    t = _ts(load_ts)
    inserts = _insert_new(target, source, business_key, key_col, {
        "created_at": t, "created_by": F.lit(actor), "updated_at": F.lit(None).cast("timestamp")})
    if target is None:
        return inserts
    src = _staged(source, business_key, "__s_")
    joined = target.join(src, _match(business_key, "__s_"), "left")
    hit = F.col(f"__s_{business_key[0]}").isNotNull() & _changed(tracked, "__s_")
    updated = joined.select(*[
        (F.when(hit, F.col(f"__s_{c}")).otherwise(F.col(c)) if c in tracked
         else F.when(hit, t).otherwise(F.col(c)) if c == "updated_at"
         else F.col(c)).alias(c)
        for c in target.columns])
    return updated.unionByName(inserts.select(*target.columns))


def type1_change_events(target: DataFrame, source: DataFrame, business_key: list[str],
                        tracked: list[str], key_col: str, table_name: str) -> DataFrame:
    """Events for the rows a type 1 merge is about to change, read before it."""
    src = _staged(source, business_key, "__s_")
    hits = target.join(src, _match(business_key, "__s_"), "inner").where(_changed(tracked, "__s_"))
    return hits.select(
        F.col(key_col).cast("bigint").alias("surrogate_key"),
        F.lit(table_name).alias("table_name"),
        F.lit(tracked[0]).alias("scd_column"),
        F.concat_ws(", ", *[F.col(c).cast("string") for c in tracked]).alias("records"),
        F.col("created_at"), F.col("updated_at"),
        F.datediff(utc_date("updated_at"), utc_date("created_at")).alias("age"),
    )


def merge_type2_dated(target: DataFrame | None, source: DataFrame, business_key: list[str],
                      tracked: list[str], key_col: str, load_ts: dt.datetime | Column,
                      actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Type 2 with validity dates: close changed open versions, add new ones."""
    check_unique(source, business_key)
    t = _ts(load_ts)
    open_end = ts_literal(OPEN_END_TS)
    version_cols = {"created_at": t, "created_by": F.lit(actor),
                    "updated_at": F.lit(None).cast("timestamp"), "start_date": t, "end_date": open_end}
    if target is None:
        return _insert_new(None, source, business_key, key_col, version_cols)
    src = _staged(source, business_key, "__s_")
    is_open = F.col("end_date") == open_end
    joined = target.join(src, _match(business_key, "__s_") & is_open, "left")
    hit = F.col(f"__s_{business_key[0]}").isNotNull() & _changed(tracked, "__s_")
    closed = joined.select(*[
        (F.when(hit, t).otherwise(F.col(c)) if c in ("updated_at", "end_date") else F.col(c)).alias(c)
        for c in target.columns])
    changed_src = (joined.where(hit)
                   .select(*[F.col(f"__s_{c}").alias(c) for c in source.columns]))
    new_codes = source.join(target.select(*business_key).distinct(), business_key, "left_anti")
    after = max_key(target, key_col)
    opened = assign_keys(changed_src.unionByName(new_codes), key_col, list(business_key),
                         start=after + 1).withColumns(version_cols)
    return closed.unionByName(opened.select(*target.columns))


def merge_type2_flagged(target: DataFrame | None, source: DataFrame, business_key: list[str],
                        tracked: list[str], key_col: str, load_ts: dt.datetime | Column,
                        flag: str = "is_active") -> DataFrame:
    """Type 2 with an active flag: deactivate changed active versions, add new ones."""
    check_unique(source, business_key)
    t = _ts(load_ts)
    extra = {flag: F.lit(1), "version_load": t}
    if target is None:
        return _insert_new(None, source.drop(flag), business_key, key_col, extra)
    src = _staged(source.drop(flag), business_key, "__s_")
    joined = target.join(src, _match(business_key, "__s_") & (F.col(flag) == 1), "left")
    hit = F.col(f"__s_{business_key[0]}").isNotNull() & _changed(tracked, "__s_")
    kept = joined.select(*[
        (F.when(hit, F.lit(0)).otherwise(F.col(c)) if c == flag else F.col(c)).alias(c)
        for c in target.columns])
    data = [c for c in source.columns if c != flag]
    changed_src = joined.where(hit).select(*[F.col(f"__s_{c}").alias(c) for c in data])
    new_codes = source.drop(flag).join(target.select(*business_key).distinct(), business_key,
                                       "left_anti")
    opened = assign_keys(changed_src.unionByName(new_codes), key_col, list(business_key),
                         start=max_key(target, key_col) + 1).withColumns(extra)
    return kept.unionByName(opened.select(*target.columns))


def merge_stamp_only(target: DataFrame | None, source: DataFrame, business_key: list[str],
                     tracked: list[str], key_col: str, load_ts: dt.datetime | Column,
                     actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Stamp updated_at on changed rows (values kept), insert new keys."""
    check_unique(source, business_key)
    t = _ts(load_ts)
    inserts = _insert_new(target, source, business_key, key_col, {
        "created_at": t, "created_by": F.lit(actor), "updated_at": F.lit(None).cast("timestamp")})
    if target is None:
        return inserts
    src = _staged(source, business_key, "__s_")
    joined = target.join(src, _match(business_key, "__s_"), "left")
    hit = F.col(f"__s_{business_key[0]}").isNotNull() & _changed(tracked, "__s_")
    stamped = joined.select(*[
        (F.when(hit, t).otherwise(F.col(c)) if c == "updated_at" else F.col(c)).alias(c)
        for c in target.columns])
    return stamped.unionByName(inserts.select(*target.columns))


def merge_expire_only(target: DataFrame | None, source: DataFrame, business_key: list[str],
                      tracked: list[str], key_col: str, flag: str = "is_active") -> DataFrame:
    """Set the flag to 0 on changed rows (values kept), insert new keys active."""
    check_unique(source, business_key)
    inserts = _insert_new(target, source.drop(flag), business_key, key_col, {flag: F.lit(1)})
    if target is None:
        return inserts
    src = _staged(source.drop(flag), business_key, "__s_")
    joined = target.join(src, _match(business_key, "__s_"), "left")
    hit = F.col(f"__s_{business_key[0]}").isNotNull() & _changed(tracked, "__s_")
    expired = joined.select(*[
        (F.when(hit, F.lit(0)).otherwise(F.col(c)) if c == flag else F.col(c)).alias(c)
        for c in target.columns])
    return expired.unionByName(inserts.select(*target.columns))
