"""Dimension history queries over all stored extracts of a dimension.

Each query replays every extract of a dimension in arrival order, as the
daily loaders would, and returns the resulting table. The replay itself is
set-based (see :mod:`tierforge.operators.history`); where a loader also
stores its result, the query writes it to a warehouse folder and returns the
stored table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.audit import ts_literal
from ..functions.casts import lenient_int, utc_date
from ..functions.names import normalize_columns
from ..operators import history as H
from ..operators.conform import conform
from ..operators.control import CONTROL_LOG, batch_control_rows
from ..operators.late_extracts import merge_extracts, version_history
from ..operators.lookup import size_checked_broadcast
from ..session import scratch_path
from ..sources.extracts import keep_greatest_per_key, with_extract_date, with_load_time
from ..sources.readers import read_source
from ..sources.warehouse import Warehouse
from .specs import SPECS

DEFAULT_AS_OF = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)
# The stored log of values replaced by type 1 merges.
CHANGE_EVENTS = "change_events"
# Dated extracts of the small dimensions that merge by type 1.
SMALL_MASTERS = {"company_master": "company_extracts", "plant_master": "plant_extracts",
                 "competitor_product_master": "competitor_product_extracts"}


def appearances(raw: DataFrame, name: str) -> DataFrame:
    """Conformed rows of every extract, one per business key and extract date."""
    spec = SPECS[name]
    rows = with_load_time(with_extract_date(conform(raw, spec.rule)))
    return keep_greatest_per_key(rows, ["extract_date"], list(spec.business_key))


def table_appearances(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    return appearances(read_source(spark, src_dir, name), name)


def _spec_args(name: str):
    spec = SPECS[name]
    return list(spec.business_key), list(spec.tracked), spec.key


def _store(spark: SparkSession, name: str, result: DataFrame, per_extract: DataFrame,
           warehouse_root: str | None) -> DataFrame:
    """Write the dimension and one control row per extract; return the stored table."""
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    wh.overwrite(name, result)
    wh.append(CONTROL_LOG, batch_control_rows(per_extract, name))
    return wh.read(name).select(*result.columns)


def _per_extract_counts(app: DataFrame, business_key: list[str]) -> DataFrame:
    """Records processed per extract: keys the table holds after it minus before."""
    firsts = app.groupBy(*business_key).agg(F.min("extract_date").alias("extract_date"))
    new_keys = firsts.groupBy("extract_date").agg(F.count(F.lit(1)).alias("records_processed"))
    loads = app.groupBy("extract_date").agg(F.max("load_ts").alias("load_ts"))
    return loads.join(new_keys, "extract_date", "left").select(
        "load_ts", F.coalesce("records_processed", F.lit(0)).alias("records_processed"))


def log_change_events(wh: Warehouse, name: str, events: DataFrame) -> None:
    """Append events of a table to the stored log, but for those it holds already.

    So a load that is run again, whole or from where it stopped, logs no change twice.
    """
    if (logged := wh.read_or_none(CHANGE_EVENTS)) is not None:
        events = events.subtract(logged.where(F.col("table_name") == name).select(*events.columns))
    wh.append(CHANGE_EVENTS, events)


def _replay_type1(spark: SparkSession, raw: DataFrame, name: str, root: str) -> DataFrame:
    """Store a dimension after type 1 merges of all its extracts, with events and control rows."""
    app = appearances(raw, name).cache()
    bk, tracked, key = _spec_args(name)
    result = H.scd1_history(app, bk, tracked, key)
    log_change_events(Warehouse(spark, root), name, H.scd1_change_events(app, bk, tracked, result, key, name))
    stored = _store(spark, name, result, _per_extract_counts(app, bk), root)
    app.unpersist()
    return stored


def scd1_product_master(spark: SparkSession, src_dir: str,
                        warehouse_root: str | None = None) -> DataFrame:
    """Product dimension after type 1 merges of every extract in order.

    Stores the dimension, one control row per extract and the change-event
    log, then returns the stored dimension.
    """
    return _replay_type1(spark, read_source(spark, src_dir, "product_master"), "product_master",
                         warehouse_root or scratch_path(spark, "warehouse"))


def scd1_company_plant_competitor(spark: SparkSession, src_dir: str,
                                  warehouse_root: str | None = None) -> DataFrame:
    """Companies, plants and rival products after type 1 merges of every extract in order.

    Each table is stored as :func:`scd1_product_master` stores its own; the
    result holds the rows of all three, with NULL in columns a table lacks.
    """
    root = warehouse_root or scratch_path(spark, "warehouse")
    parts = []
    for name, source in SMALL_MASTERS.items():
        bk, _, key = _spec_args(name)
        stored = _replay_type1(spark, read_source(spark, src_dir, source), name, root)
        parts.append(stored.withColumns({
            "table_name": F.lit(name), "business_key": F.col(bk[0]).cast("string"),
            "surrogate_key": F.col(key)}))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select("table_name", "business_key", "surrogate_key", "companycode", "salesorgcode",
                       "salesorgname", "plantcode", "plantname", "statecode", "skucode",
                       "competitorname", "brandname", "reportingsegment", "productsegment",
                       "extracted_at", "created_at", "created_by", "updated_at")


def change_events_product_master(spark: SparkSession, src_dir: str,
                                 warehouse_root: str | None = None) -> DataFrame:
    """Prior values of every product row a type 1 merge changes, over all extracts.

    The events are appended to the stored event log, which may gain columns,
    and returned from it.
    """
    app = table_appearances(spark, src_dir, "product_master")
    bk, tracked, key = _spec_args("product_master")
    history = H.scd1_history(app, bk, tracked, key)
    events = H.scd1_change_events(app, bk, tracked, history, key, "product_master")
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    log_change_events(wh, "product_master", events)
    return wh.read(CHANGE_EVENTS).select(*events.columns)


def customer_versions(spark: SparkSession, src_dir: str) -> DataFrame:
    """Dated version history of the distributor dimension."""
    app = table_appearances(spark, src_dir, "customer_master")
    bk, tracked, key = _spec_args("customer_master")
    return H.scd2_dated(app, bk, tracked, key)


def scd2_dates_customer_master(spark: SparkSession, src_dir: str,
                               warehouse_root: str | None = None) -> DataFrame:
    """Every dated version of every distributor, with one open version per code."""
    app = table_appearances(spark, src_dir, "customer_master").cache()
    bk, tracked, key = _spec_args("customer_master")
    result = H.scd2_dated(app, bk, tracked, key)
    per_extract = (app.withColumn("__opens", F.lit(1))
                   .transform(lambda a: H.mark_versions(a, bk, tracked))
                   .groupBy("extract_date")
                   .agg(F.max("load_ts").alias("load_ts"),
                        F.sum(F.col("__opens").cast("int")).alias("records_processed")))
    return _store(spark, "customer_master", result, per_extract, warehouse_root)


def scd2_stamp_only_customer_master(spark: SparkSession, src_dir: str) -> DataFrame:
    """The distributor loader that only stamps changed rows and inserts new codes."""
    app = table_appearances(spark, src_dir, "customer_master")
    bk, tracked, key = _spec_args("customer_master")
    state = H.first_appearance_state(app, bk, tracked, key)
    data = [c for c in state.columns if not c.startswith("__") and c != key]
    return state.select(key, *data, F.col("__created").alias("created_at"),
                        F.lit("loader").alias("created_by"),
                        F.col("__changed_at").alias("updated_at"))


def scd2_flag_outlet_master(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every flagged version of every outlet; exactly one active per code."""
    app = table_appearances(spark, src_dir, "outlet_master")
    bk, tracked, key = _spec_args("outlet_master")
    return H.scd2_flagged(app, bk, tracked, key)


def scd2_expire_only_outlet_master(spark: SparkSession, src_dir: str) -> DataFrame:
    """The outlet loader that only deactivates changed outlets and inserts new ones."""
    app = table_appearances(spark, src_dir, "outlet_master")
    bk, tracked, key = _spec_args("outlet_master")
    state = H.first_appearance_state(app, bk, tracked, key)
    data = [c for c in state.columns if not c.startswith("__") and c != key]
    return state.select(key, *data,
                        F.when(F.col("__changed_at").isNotNull(), 0).otherwise(1).alias("is_active"))


def merge_late_extract(wh: Warehouse, name: str, extracts: DataFrame) -> DataFrame:
    """Merge extracts of a dimension into its stored history, whenever they arrive.

    ``extracts`` is as :func:`appearances` gives it. Stores what is known and the corrected
    history (``<name>_versions``), logs the versions gained or lost, and returns the history.
    """
    bk, tracked, _ = _spec_args(name)
    history, known = f"{name}_versions", f"{name}_known"
    before = wh.read(history).count() if wh.exists(history) else 0
    wh.overwrite(known, merge_extracts(wh.read_or_none(known), extracts))
    wh.overwrite(history, version_history(wh.read(known), bk, tracked))
    stored = wh.read(history)
    wh.append(CONTROL_LOG, batch_control_rows(extracts.groupBy("extract_date").agg(
        F.max("load_ts").alias("load_ts")).withColumn("records_processed", F.lit(stored.count() - before)), name))
    return stored


def arrival_order(dates: list[dt.date]) -> list[dt.date]:
    """The earliest first, then the others from the latest back."""
    return sorted(dates)[:1] + sorted(dates)[:0:-1]


def scd2_late_extracts(spark: SparkSession, src_dir: str,
                       order: Callable[[list[dt.date]], list[dt.date]] = arrival_order,
                       warehouse_root: str | None = None) -> DataFrame:
    """Distributor and outlet histories after extracts that arrived out of date order.

    ``order`` puts the extract dates in the order of arrival; it may repeat dates. The
    result does not depend on it.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    out = []
    for name, entity in (("customer_master", "customername"), ("outlet_master", "outlet_name")):
        rows = table_appearances(spark, src_dir, name).persist()
        for day in order([r[0] for r in rows.select("extract_date").distinct().collect()]):
            merge_late_extract(wh, name, rows.where(F.col("extract_date") == F.lit(day)))
        rows.unpersist()
        spec = SPECS[name]
        out.append(wh.read(f"{name}_versions").select(
            F.lit(name).alias("table_name"), F.col(spec.business_key[0]).alias("business_key"),
            "valid_from", "valid_to", "is_current", F.col(entity).alias("entity_name"), *spec.tracked))
    return out[0].unionByName(out[1], allowMissingColumns=True)


def customer_master_as_of(spark: SparkSession, src_dir: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The distributor dimension as it stood at ``as_of``."""
    versions = customer_versions(spark, src_dir)
    at = ts_literal(as_of)
    return versions.where((F.col("start_date") <= at) & (at < F.col("end_date")))


def outlet_master_as_of(spark: SparkSession, src_dir: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The outlet dimension as it stood at ``as_of``, from its flagged history.

    A flagged version is in force from its load until the next version of
    the same outlet is loaded; the next load comes from a window over each
    outlet's few versions. Outlets first loaded after ``as_of`` are absent.
    """
    app = table_appearances(spark, src_dir, "outlet_master")
    bk, tracked, key = _spec_args("outlet_master")
    versions = H.scd2_flagged(app, bk, tracked, key)
    nxt = F.lead("version_load").over(Window.partitionBy(*bk).orderBy("version_load"))
    at = ts_literal(as_of)
    return (versions.withColumn("__next", nxt)
            .where((F.col("version_load") <= at) & (F.col("__next").isNull() | (at < F.col("__next"))))
            .drop("__next", "is_active"))


def fact_actuals_point_in_time(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each actuals row tied to the distributor version in force when it arrived.

    The version table is small per code (at most one version per extract);
    the lookup is an equi-join on the code plus a range condition, so each
    fact row meets only its own code's few versions.
    """
    versions = customer_versions(spark, src_dir).select(
        F.col("customercode").alias("__code"), F.col("customer_master_key").alias("__key"),
        F.col("start_date").alias("__start"), F.col("end_date").alias("__end"))
    earliest = versions.agg(F.min("__start")).scalar()
    facts = (normalize_columns(read_source(spark, src_dir, "primary_sales_actuals"))
             .select("invoiceno", "customercode", "extracted_at")
             .where(F.col("extracted_at") >= earliest))
    cond = ((F.col("customercode") == F.col("__code")) & (F.col("__start") <= F.col("extracted_at"))
            & (F.col("extracted_at") < F.col("__end")))
    return facts.join(size_checked_broadcast(versions), cond, "left").select(
        "invoiceno", "customercode", "extracted_at",
        F.col("__key").cast("bigint").alias("customer_version_key"))


def change_feed_customer(spark: SparkSession, src_dir: str) -> DataFrame:
    """Inserts, deletes and before/after images between consecutive extracts."""
    app = table_appearances(spark, src_dir, "customer_master").drop("load_ts")
    app = app.withColumn("load_ts", F.lit(None).cast("timestamp"))
    data = [c for c in app.columns if c not in H.META]
    diff = H.consecutive_diff(app, ["customercode"])
    compared = [c for c in data if c != "extracted_at"]
    in_new = F.col("new_customercode").isNotNull()
    in_old = F.col("old_customercode").isNotNull()
    changed = H.differs(compared, "new_", "old_")
    kinds = (F.when(in_new & ~in_old, F.array(F.lit("insert")))
             .when(in_old & ~in_new, F.array(F.lit("delete")))
             .when(changed, F.array(F.lit("update_before"), F.lit("update_after"))))
    feed = diff.withColumn("change_type", F.explode(kinds))
    side_new = F.col("change_type").isin("insert", "update_after")
    return feed.select(
        "change_type", "extract_date",
        *[F.when(side_new, F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")).alias(c) for c in data])


def changed_rows_product(spark: SparkSession, src_dir: str) -> DataFrame:
    """SKUs whose reporting segment differs between consecutive extracts."""
    app = table_appearances(spark, src_dir, "product_master")
    diff = H.consecutive_diff(app, ["skucode"])
    both = F.col("new_skucode").isNotNull() & F.col("old_skucode").isNotNull()
    changed = ~F.col("new_reportingsegment").eqNullSafe(F.col("old_reportingsegment"))
    return diff.where(both & changed).select(
        F.col("new_skucode").alias("skucode"), "extract_date",
        F.col("old_reportingsegment").alias("old_value"),
        F.col("new_reportingsegment").alias("new_value"))


CHURN_TABLES = ["product_master", "customer_master", "outlet_master"]


def extract_churn_summary(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per dimension extract: keys inserted, deleted, changed in tracked or only untracked columns."""
    out = None
    for name in CHURN_TABLES:
        bk, tracked, _ = _spec_args(name)
        app = table_appearances(spark, src_dir, name)
        data = [c for c in app.columns if c not in H.META]
        untracked = [c for c in data if c not in tracked and c not in bk and c != "extracted_at"]
        diff = H.consecutive_diff(app, bk)
        in_new = F.col(f"new_{bk[0]}").isNotNull()
        in_old = F.col(f"old_{bk[0]}").isNotNull()
        t_changed = H.differs(tracked, "new_", "old_")
        u_changed = H.differs(untracked, "new_", "old_")
        both = in_new & in_old
        dates = H.snapshot_pairs(app).where(F.col("__new_date").isNotNull()).select(
            F.col("__new_date").alias("extract_date"))
        counts = diff.groupBy("extract_date").agg(
            F.sum((in_new & ~in_old).cast("long")).alias("inserted"),
            F.sum((in_old & ~in_new).cast("long")).alias("deleted"),
            F.sum((both & t_changed).cast("long")).alias("tracked_changed"),
            F.sum((both & ~t_changed & u_changed).cast("long")).alias("untracked_changed"))
        part = dates.join(counts, "extract_date", "left").select(
            F.lit(name).alias("table_name"), "extract_date",
            *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
              for c in ("inserted", "deleted", "tracked_changed", "untracked_changed")])
        out = part if out is None else out.unionByName(part)
    return out


DUPLICATE_KEYS = {"customer_master": "CustomerCode", "product_master": "SKUCode",
                  "outlet_master": "OUTLET_CODE"}


def duplicate_business_keys(spark: SparkSession, src_dir: str) -> DataFrame:
    """Business keys with conflicting rows inside one dimension extract.

    Exact copies collapse in the partial aggregate before the shuffle, so a
    key with a huge number of copies stays cheap.
    """
    out = None
    for name, key in DUPLICATE_KEYS.items():
        raw = read_source(spark, src_dir, name)
        if name == "product_master":
            bkey = lenient_int(F.col(key)).cast("string")
        else:
            bkey = F.col(key)
        rows = raw.select(utc_date("extracted_at").alias("extract_date"),
                          bkey.alias("business_key"),
                          F.struct(*[F.col(c) for c in raw.columns]).alias("__row"))
        per_row = rows.groupBy("extract_date", "business_key", "__row").agg(
            F.count(F.lit(1)).alias("__n"))
        per_key = per_row.groupBy("extract_date", "business_key").agg(
            F.count(F.lit(1)).alias("variants"), F.sum("__n").alias("rows"))
        part = per_key.where(F.col("variants") > 1).select(
            F.lit(name).alias("table_name"), "extract_date", "business_key",
            F.col("variants").cast("bigint"), F.col("rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out
