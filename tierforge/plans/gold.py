"""Gold layer: the warehouse job that applies each table's loader.

A run takes the raw sources (or their bronze snapshots), conforms them as
the silver layer does and applies one loader per table, dimensions before
facts, each inside the control log (a ``Completed`` or ``Failed`` row per
load). Tables are created when missing and never rebuilt, so history kept
by earlier runs survives:

* full refresh - geography, activations and the two territory sheets;
* type 1 merge - company, plant, product, competitor products (with a
  change-event log of the values a merge replaces);
* type 2 with validity dates - distributors; type 2 with a flag - outlets;
* period replacement - the plan (only the replaced month is rewritten);
* high-water-mark append - the actuals, partitioned by transaction month.

Facts look up keys in the stored dimensions' current rows. Every loader is
idempotent for a repeated source, so a run stopped part-way is resumed by
running again (see :func:`resume_run`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.audit import DEFAULT_ACTOR, DEFAULT_RUN_TS, OPEN_END_TS, ts_literal
from ..functions.casts import month_start, utc_date
from ..operators import loads as L
from ..operators import merge as M
from ..operators.conform import conform
from ..operators.control import CONTROL_LOG, batch_control_rows, logged_load
from ..operators.keys import assign_keys, max_key
from ..operators.lookup import join_bucketed, size_checked_broadcast
from ..session import scratch_path
from ..sources.extracts import keep_greatest_per_key, with_extract_date, with_load_time
from ..sources.readers import read_source
from ..sources.warehouse import TABLES_AT_ONCE, Warehouse
from .facts import ACTUALS_LOOKUPS, PLAN_LOOKUPS, conform_actuals, conform_plan, key_fact
from .history import log_change_events
from .silver import conform_dimension, silver_dimension
from .specs import ALL_SOURCES, DIMENSIONS, FACTS, SPECS, conformed_select_sql

PLAN = "primary_sales_plan_aop"
ACTUALS = "primary_sales_actuals"
ACTUALS_PARTITION = "transaction_month"
# The fact and its largest dimension can be bucketed alike, by this column.
BUCKET_COLUMN = "customercode"
BUCKETED = ("customer_master", ACTUALS)

SourceReader = Callable[[str], DataFrame]


def with_lasting_keys(wh: Warehouse, name: str, rows: DataFrame, business_key: list[str],
                      key: str) -> DataFrame:
    """``rows`` with the key that each business key was first given, for ever.

    A small table beside the dimension keeps every number ever given. New
    business keys continue from the largest, in order; none is reused, so
    stored facts keep pointing at their own rows after any refresh.
    """
    table = f"{name}_keys"
    known = wh.read_or_none(table)
    new = rows.select(*business_key).distinct()
    if known is not None:
        new = new.join(known, _same(new, known, business_key), "left_anti")
    start = 1 if known is None else max_key(known, key) + 1
    wh.append(table, assign_keys(new, key, business_key, start=start))
    given = wh.read(table)
    return rows.join(given, _same(rows, given, business_key), "left").select(
        given[key], *[rows[c] for c in rows.columns])


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equal in all columns; NULL equals NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


class GoldRun:
    """One run of the gold job against a warehouse root."""

    def __init__(self, spark: SparkSession, warehouse_root: str, read: SourceReader,
                 run_ts: dt.datetime = DEFAULT_RUN_TS, actor: str = DEFAULT_ACTOR,
                 every_arrival: bool = False, database: str | None = None, buckets: int = 0):
        """``database`` names the stored tables; with ``buckets``, those of ``BUCKETED`` have as many."""
        self.spark = spark
        self.wh = Warehouse(spark, warehouse_root, database)
        self.buckets = buckets
        self.read = read
        self.run_ts = run_ts
        self.actor = actor
        # Facts are loaded arrival day by arrival day, not as one delivery.
        self.every_arrival = every_arrival

    # -- helpers -----------------------------------------------------------

    def _count(self, name: str) -> int:
        return self.wh.read(name).count() if self.wh.exists(name) else 0

    def _dealt(self, name: str) -> dict:
        """How a table's rows are dealt to files."""
        return {"bucket_by": BUCKET_COLUMN, "buckets": self.buckets} if self.buckets and name in BUCKETED else {}

    def _source(self, name: str) -> DataFrame:
        spec = SPECS[name]
        rows = conform_dimension(self.read(name), spec)
        if spec.business_key and spec.loader != "full_refresh":
            rows = keep_greatest_per_key(rows, [], list(spec.business_key))
        return rows

    def current_dimension(self, name: str) -> DataFrame:
        """The stored dimension's current rows (open or active versions only)."""
        df = self.wh.read(name)
        loader = SPECS[name].loader
        if loader == "scd2_dates":
            df = df.where(F.col("end_date") == ts_literal(OPEN_END_TS))
        elif loader == "scd2_flag":
            df = df.where(F.col("is_active") == 1)
        return df

    # -- loaders -----------------------------------------------------------

    def full_refresh(self, name: str) -> int:
        spec, before = SPECS[name], self._count(name)
        rows = silver_dimension(self.read(name), spec, self.run_ts, self.actor)
        if spec.business_key:
            rows = with_lasting_keys(self.wh, name, rows.drop(spec.key), list(spec.business_key), spec.key)
        self.wh.overwrite(name, rows)
        return self._count(name) - before

    def merge(self, name: str) -> int:
        spec = SPECS[name]
        bk, tracked, key = list(spec.business_key), list(spec.tracked), spec.key
        source = self._source(name)
        target = self.wh.read_or_none(name)
        before = 0 if target is None else target.count()
        ts = self.run_ts
        if spec.loader == "scd1":
            if target is not None:
                log_change_events(self.wh, name, M.type1_change_events(target, source, bk, tracked, key, name))
            result = M.merge_type1(target, source, bk, tracked, key, ts, self.actor)
        elif spec.loader == "scd2_dates":
            result = M.merge_type2_dated(target, source, bk, tracked, key, ts, self.actor)
        elif spec.loader == "scd2_flag":
            result = M.merge_type2_flagged(target, source, bk, tracked, key, ts)
        else:
            raise ValueError(f"unknown merge loader {spec.loader!r} for {name}")
        self.wh.overwrite(name, result, **self._dealt(name))
        return self._count(name) - before

    def _dims(self, lookups) -> dict[str, DataFrame]:
        return {d: self.current_dimension(d) for d, _, _ in lookups}

    def _plan_issues(self) -> int:
        """Every issue in the source replaces the month it carries, in order."""
        rows = with_extract_date(conform_plan(self.read(PLAN)))
        keyed = key_fact(rows, self._dims(PLAN_LOOKUPS), PLAN_LOOKUPS, self.run_ts)
        before = self._count(PLAN)
        self.wh.overwrite_partitions(
            PLAN, L.replay_replace_period(keyed, "month", "extract_date").drop("extract_date"), ["month"])
        return self._count(PLAN) - before

    def plan(self) -> int:
        if self.every_arrival:
            return self._plan_issues()
        keyed = key_fact(conform_plan(self.read(PLAN)), self._dims(PLAN_LOOKUPS), PLAN_LOOKUPS,
                         self.run_ts)
        target = self.wh.read(PLAN).select(*keyed.columns) if self.wh.exists(PLAN) else None
        rows, period = L.replace_period(target, keyed, "month")
        if rows is None:
            return 0
        before = 0 if target is None else target.where(F.col("month") == F.lit(period)).count()
        self.wh.overwrite_partitions(PLAN, rows, ["month"])
        return self.wh.read(PLAN).where(F.col("month") == F.lit(period)).count() - before

    def actuals(self) -> int:
        rows = conform_actuals(self.read(ACTUALS))
        target = self.wh.read(ACTUALS) if self.wh.exists(ACTUALS) else None
        if self.every_arrival:
            empty = target is None or target.isEmpty()
            take, _ = L.replay_incremental(
                with_extract_date(rows), "transactiondate", empty_target=empty,
                mark=None if empty else L.high_water_mark(target, "transactiondate"))
            take = take.drop("extract_date")
        else:
            take = L.incremental_rows(target, rows, "transactiondate")
        keyed = key_fact(take, self._dims(ACTUALS_LOOKUPS), ACTUALS_LOOKUPS, self.run_ts)
        before = self._count(ACTUALS)
        self.wh.append(ACTUALS, keyed.withColumn(ACTUALS_PARTITION, month_start("transactiondate")),
                       [ACTUALS_PARTITION], **self._dealt(ACTUALS))
        return self._count(ACTUALS) - before

    def load(self, name: str) -> int:
        if name == PLAN:
            return self.plan()
        if name == ACTUALS:
            return self.actuals()
        if SPECS[name].loader == "full_refresh":
            return self.full_refresh(name)
        return self.merge(name)

    # -- the job -----------------------------------------------------------

    def run(self, tables: list[str] | None = None,
            before_load: Callable[[str], None] | None = None) -> None:
        """Load the tables (default: all), dimensions before facts, logging each load.

        Dimensions are loaded several at a time, then the facts. When a load fails,
        those begun with it are finished, no fact follows a failed dimension, and
        the error is raised.
        """
        def load(name: str) -> int:
            def step() -> int:
                if before_load is not None:
                    before_load(name)
                return self.load(name)
            return logged_load(self.wh, name, step, self.actor)

        for group in (DIMENSIONS, FACTS):
            with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
                list(pool.map(load, [t for t in group if tables is None or t in tables]))

    def log(self, since: dt.datetime | None = None) -> DataFrame:
        log = self.wh.read(CONTROL_LOG)
        if since is not None:
            log = log.where(F.col("load_start_datetime") >= ts_literal(since))
        return log


def source_reader(spark: SparkSession, src_dir: str) -> SourceReader:
    return lambda name: read_source(spark, src_dir, name)


def completed_since(run: GoldRun, since: dt.datetime) -> set[str]:
    """Tables with a ``Completed`` load logged at or after ``since``."""
    if not run.wh.exists(CONTROL_LOG):
        return set()
    done = run.log(since).where(F.col("status") == "Completed").select("table_name").distinct()
    return {r[0] for r in done.collect()}


def resume_run(run: GoldRun, started: dt.datetime) -> None:
    """Finish a run begun at ``started``: load only the tables not yet completed."""
    done = completed_since(run, started)
    run.run([t for t in DIMENSIONS + FACTS if t not in done])


def full_refresh_replay(spark: SparkSession, src_dir: str,
                        warehouse_root: str | None = None) -> DataFrame:
    """The geography dimension after every dated extract replaced it, in order.

    A state keeps its first key for ever, also when it is missing from an
    extract and comes back. Each extract overwrites the stored table and is
    logged with the rows it added or removed.
    """
    name, spec = "geography_master", SPECS["geography_master"]
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    rows = with_load_time(with_extract_date(conform(read_source(spark, src_dir, "geography_extracts"), spec.rule)))
    columns = [c for c in rows.columns if c not in ("extract_date", "extracted_at", "load_ts")]
    extracts = rows.groupBy("extract_date").agg(F.unix_micros(F.max("load_ts")).alias("at")).orderBy("extract_date")
    for extract in extracts.collect():
        part = keep_greatest_per_key(rows.where(F.col("extract_date") == F.lit(extract["extract_date"]))
                                     .select(*columns), [], list(spec.business_key))
        before = wh.read(name).count() if wh.exists(name) else 0
        wh.overwrite(name, with_lasting_keys(wh, name, part, list(spec.business_key), spec.key))
        wh.append(CONTROL_LOG, batch_control_rows(spark.range(1).select(
            F.timestamp_micros(F.lit(extract["at"])).alias("load_ts"),
            F.lit(wh.read(name).count() - before).alias("records_processed")), name))
    return wh.read(name)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def gold_warehouse_run(spark: SparkSession, src_dir: str,
                       warehouse_root: str | None = None) -> DataFrame:
    """Apply every table's loader once; return the control-log rows of the run."""
    run = GoldRun(spark, warehouse_root or scratch_path(spark, "warehouse"),
                  source_reader(spark, src_dir))
    started = _now()
    run.run()
    return run.log(started)


def warehouse_tables(run: GoldRun) -> DataFrame:
    """Row count and surrogate-key range of every stored table of a warehouse.

    One aggregate per table (counts combine in each task); tables without a
    surrogate key (the facts) report NULL key bounds.
    """
    parts = []
    for name in DIMENSIONS + FACTS:
        if not run.wh.exists(name):
            continue
        key = SPECS[name].key
        df = run.wh.read(name)
        lo = F.min(key) if key else F.lit(None)
        hi = F.max(key) if key else F.lit(None)
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).cast("bigint").alias("rows"),
                            lo.cast("bigint").alias("min_key"), hi.cast("bigint").alias("max_key")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def gold_warehouse_tables(spark: SparkSession, src_dir: str) -> DataFrame:
    """Run the gold job into an empty warehouse; report each table's rows and key range."""
    run = GoldRun(spark, scratch_path(spark, "warehouse"), source_reader(spark, src_dir))
    run.run()
    return warehouse_tables(run)


def sales_by_country(spark: SparkSession, database: str) -> DataFrame:
    """Lines and cases per country, sales organisation and category, from tables read by name.

    The fact is summed per combination of keys before it meets the dimensions.
    """
    names = {"geography_master": "countryname", "company_master": "salesorgname",
             "product_master": "category"}
    sales = spark.table(f"`{database}`.{ACTUALS}").groupBy(*[SPECS[d].key for d in names]).agg(
        F.count("*").alias("lines"), F.sum("volumeactualcase").alias("cases"))
    for dimension, name in names.items():
        rows, key = spark.table(f"`{database}`.{dimension}"), SPECS[dimension].key
        # Repeated rows of a business key share its surrogate key; the smallest one names it.
        first = F.min(F.struct(*[c for c in rows.columns if c != key]))
        sales = sales.join(size_checked_broadcast(rows.groupBy(key).agg(first[name].alias(name))), key, "left")
    return sales.groupBy(*names.values()).agg(
        F.sum("lines").alias("lines"), F.sum("cases").cast("bigint").alias("cases"))


def gold_catalog_sales_report(spark: SparkSession, src_dir: str, database: str | None = None,
                              warehouse_root: str | None = None) -> DataFrame:
    """Run the gold job, name its tables in a database and report sales from there.

    Without a name the database gets a new one.
    """
    run = named_run(spark, src_dir, database, warehouse_root)
    run.run()
    return sales_by_country(spark, run.wh.database)


def named_run(spark: SparkSession, src_dir: str, database: str | None = None,
              warehouse_root: str | None = None, buckets: int = 0) -> GoldRun:
    """A gold run whose tables can be read by name; without a database name it gets a new one."""
    return GoldRun(spark, warehouse_root or scratch_path(spark, "warehouse"), source_reader(spark, src_dir),
                   database=database or f"gold_{uuid.uuid4().hex[:12]}", buckets=buckets)


def cases_on_credit(spark: SparkSession, src_dir: str, on: dt.date = dt.date(2024, 3, 31),
                    buckets: int = 8) -> DataFrame:
    """Distributors with unpaid deliveries on a day: open lines and cases, by state.

    A line is open from its transaction date for the distributor's current credit days,
    both ends included; lines without a date, an agreed term or a known distributor
    are not. The stored fact and the distributors are bucketed alike, so
    each sales line finds its distributor without a shuffle.
    """
    run = named_run(spark, src_dir, buckets=buckets)
    run.run(["customer_master", ACTUALS, *(d for d, _, _ in ACTUALS_LOOKUPS)])
    return open_credit(run, on)


def open_credit(run: GoldRun, on: dt.date) -> DataFrame:
    """The report of :func:`cases_on_credit` over the tables that a run has stored."""
    customers = run.spark.table(run.wh.full_name("customer_master")).where(
        F.col("end_date") == ts_literal(OPEN_END_TS)).select(BUCKET_COLUMN, "creditdays")
    lines = join_bucketed(run.spark, run.wh.full_name(ACTUALS), customers, BUCKET_COLUMN, run.buckets)
    day = F.lit(on)
    is_open = ((F.col("creditdays") >= 0) & (F.col("transactiondate") <= day)
               & (F.date_add("transactiondate", F.col("creditdays")) >= day))
    return lines.where(is_open).groupBy("countrycode", "statecode").agg(
        F.countDistinct(BUCKET_COLUMN).alias("distributors"), F.count("*").alias("lines"),
        F.sum("volumeactualcase").cast("bigint").alias("cases"))


# How the reports call each loader.
LOAD_TYPES = {"scd1": "type 1", "scd2_dates": "type 2 dates", "scd2_flag": "type 2 flag",
              "replace_period": "delete and load", "incremental": "incremental", "full_refresh": "full refresh"}


def warehouse_reconciliation(spark: SparkSession, src_dir: str, warehouse_root: str | None = None,
                             database: str | None = None) -> DataFrame:
    """Rows of every table in the raw, conformed and final layer after one run of the whole job.

    All sources are landed as raw snapshots, and the gold tables are loaded from
    these and named. Rows that a loader leaves out or merges show as a difference
    between the layers. A second run over the same sources gives the same counts.
    """
    from .bronze import land_all

    root = warehouse_root or scratch_path(spark, "warehouse")
    landed = land_all(spark, {name: read_source(spark, src_dir, name) for name in ALL_SOURCES}, f"{root}/bronze")
    bronze = Warehouse(spark, f"{root}/bronze")
    run = GoldRun(spark, f"{root}/gold", bronze.read, database=database or f"gold_{uuid.uuid4().hex[:12]}")
    run.run()

    def layers(name: str) -> tuple[str, str, int, int]:
        return (name, LOAD_TYPES[SPECS[name].loader], conform_dimension(bronze.read(name), SPECS[name]).count(),
                spark.table(run.wh.full_name(name)).count())
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        counts = list(pool.map(layers, ALL_SOURCES))
    return landed.withColumnRenamed("row_count", "bronze_rows").join(
        spark.createDataFrame(counts, "table_name string, load_type string, silver_rows bigint, gold_rows bigint"),
        "table_name").select("table_name", "load_type", "bronze_rows", "silver_rows", "gold_rows")


def control_log_run(spark: SparkSession, src_dir: str) -> DataFrame:
    """The control log of a first full gold run into an empty warehouse."""
    return gold_warehouse_run(spark, src_dir, scratch_path(spark, "warehouse"))


class StopRequested(RuntimeError):
    """Raised to stop a run part-way."""


def restart_after_failure(spark: SparkSession, src_dir: str, stop_at: str = "customer_master",
                          warehouse_root: str | None = None) -> DataFrame:
    """Stop a gold run at ``stop_at``, then resume it; return the run's control log.

    The stop is logged as a ``Failed`` load; the resumed run loads only the
    tables not yet completed, so the warehouse ends as after one clean run.
    """
    run = GoldRun(spark, warehouse_root or scratch_path(spark, "warehouse"),
                  source_reader(spark, src_dir))
    started = _now()

    def stop(name: str) -> None:
        if name == stop_at:
            raise StopRequested(f"run stopped before loading {name}")

    try:
        run.run(before_load=stop)
    except StopRequested:
        pass
    resume_run(run, started)
    return run.log(started)


def extract_dates(spark: SparkSession, src_dir: str) -> list[dt.date]:
    """Arrival dates of the dimension extracts, plus the last arrival of any row."""
    def arrivals(name: str) -> set[dt.date | None]:
        raw = read_source(spark, src_dir, name)
        if (column := _arrival_column(raw)) is None:
            return set()
        day = utc_date(F.col(column))
        if SPECS[name].latest_extract:
            return {r[0] for r in raw.select(day).distinct().collect()}
        return {raw.agg(F.max(day)).first()[0]}

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        dates = set().union(*pool.map(arrivals, ALL_SOURCES))
    return sorted(d for d in dates if d is not None)


def _arrival_column(raw: DataFrame) -> str | None:
    return next((c for c in raw.columns if c.lower() == "extracted_at"), None)


def as_of_reader(spark: SparkSession, src_dir: str, day: dt.date) -> SourceReader:
    """Sources as they stood at the end of ``day``: rows that had arrived by then."""
    end = ts_literal(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))

    def read(name: str) -> DataFrame:
        raw = read_source(spark, src_dir, name)
        column = _arrival_column(raw)
        return raw if column is None else raw.where(F.col(column) < end)
    return read


# The run date that takes a fact row, by which later arrivals are stored.
TAKEN_ON = "taken_on"


def deal_later_facts(spark: SparkSession, src_dir: str, days: list[dt.date], root: str) -> Warehouse:
    """Store the facts that arrive after the first of ``days``, by the first day that has them.

    So the facts are read once for all later days, not once for each.
    """
    later = Warehouse(spark, root)
    for name in FACTS:
        raw = read_source(spark, src_dir, name)
        arrived = utc_date(F.col(_arrival_column(raw)))
        taken_on = F.coalesce(*[F.when(arrived <= F.lit(day), F.lit(day)) for day in days[1:]])
        later.overwrite(name, raw.where(arrived > F.lit(days[0])).withColumn(TAKEN_ON, taken_on), [TAKEN_ON])
    return later


def daily_sources(spark: SparkSession, src_dir: str, root: str) -> Iterator[tuple[dt.date, dict[str, DataFrame]]]:
    """Every extract date, in order, with the sources that its run lands.

    Master data is all that had arrived by the end of the day; of the facts, a day
    has the rows that are new since the day before it. ``root`` takes scratch tables.
    """
    days = extract_dates(spark, src_dir)
    later = deal_later_facts(spark, src_dir, days, root) if len(days) > 1 else None
    for day in days:
        read = as_of_reader(spark, src_dir, day)
        yield day, {name: later.read(name).where(F.col(TAKEN_ON) == F.lit(day)).drop(TAKEN_ON)
                    if name in FACTS and day > days[0] else read(name) for name in ALL_SOURCES}


def warehouse_daily_replay(spark: SparkSession, src_dir: str,
                           warehouse_root: str | None = None) -> DataFrame:
    """Run bronze, silver and gold once per extract date, in date order.

    On each date the master data that had arrived by then and the facts that
    are new since the last run are landed as bronze snapshots; gold then loads
    from bronze, every plan issue and daily batch of actuals in order, so
    dimension history, the plan and the actuals build up across runs.
    Returns the control log of all runs.
    """
    from .bronze import land_all

    root = warehouse_root or scratch_path(spark, "replay")
    wh_root = f"{root}/warehouse"
    for day, sources in daily_sources(spark, src_dir, f"{root}/arrivals"):
        bronze_root = f"{root}/bronze/{day.isoformat()}"
        land_all(spark, sources, bronze_root)
        bronze = Warehouse(spark, bronze_root)
        run_ts = dt.datetime.combine(day, dt.time(23, 59, 59), dt.timezone.utc)
        GoldRun(spark, wh_root, bronze.read, run_ts, every_arrival=True).run()
    return Warehouse(spark, wh_root).read(CONTROL_LOG)


# Reference SQL: the same result in DuckDB over the raw tables.
GOLD_CATALOG_SALES_REPORT_SQL = f"""
WITH f AS ({conformed_select_sql(ACTUALS)}),
g AS (SELECT * FROM ({conformed_select_sql('geography_master')}) QUALIFY row_number() OVER (
  PARTITION BY statecode, countrycode ORDER BY statename, countryname, zone) = 1),
c AS (SELECT * FROM ({conformed_select_sql('company_master')}) QUALIFY row_number() OVER (
  PARTITION BY companycode ORDER BY salesorgcode DESC, salesorgname DESC) = 1),
p AS (SELECT * FROM ({conformed_select_sql('product_master')}) QUALIFY row_number() OVER (
  PARTITION BY skucode ORDER BY skuname DESC, brandcode DESC, caseconfig DESC, conversionfactor DESC,
  reportingsegment DESC, category DESC) = 1)
SELECT countryname, salesorgname, category, count(*) AS lines, sum(volumeactualcase)::BIGINT AS cases
FROM f LEFT JOIN g USING (statecode, countrycode) LEFT JOIN c USING (companycode)
LEFT JOIN p USING (skucode) GROUP BY ALL
"""

CASES_ON_CREDIT_SQL = f"""
WITH f AS ({conformed_select_sql(ACTUALS)}),
c AS (SELECT customercode, creditdays FROM ({conformed_select_sql('customer_master')})
  QUALIFY row_number() OVER (PARTITION BY customercode ORDER BY customername DESC, division DESC, creditdays DESC) = 1)
SELECT countrycode, statecode, count(DISTINCT customercode) AS distributors, count(*) AS lines,
  sum(volumeactualcase)::BIGINT AS cases
FROM f JOIN c USING (customercode)
WHERE creditdays >= 0 AND transactiondate <= DATE '2024-03-31'
  AND transactiondate + creditdays::INTEGER >= DATE '2024-03-31'
GROUP BY ALL
"""
