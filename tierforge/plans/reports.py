"""Business reports over the sales warehouse's sources.

Monthly volumes, plan against actual, activation coverage of outlets,
overlapping activation periods, the sales hierarchy on a date, what each
plan re-issue changed, and approximate distinct counts and quantiles.

Sums of decimal text are exact (``decimal`` arithmetic) and only the result
is a double, so totals do not depend on the order rows are added in.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import sqltext as q
from ..functions.casts import (DECIMAL_PATTERN, lenient_int, month_label_date, month_start,
                               strict_date, utc_date)
from ..functions.defaults import UNKNOWN_DATE
from ..functions.names import normalize_columns
from ..operators.intervals import overlapping_pairs
from ..operators.lookup import size_checked_broadcast
from ..sources.readers import read_source
from .quality import dedupe_rows
from .silver import conform_dimension
from .specs import SPECS, conformed_select_sql

ACTUALS = "primary_sales_actuals"
PLAN = "primary_sales_plan_aop"
# Exact type for summing decimal quantities read from text.
QTY_DECIMAL = "decimal(38,12)"
# Months the activation coverage report spans (first days, inclusive).
COVERAGE_FIRST_MONTH = dt.date(2021, 4, 1)
COVERAGE_LAST_MONTH = dt.date(2024, 3, 1)
DEFAULT_ON_DATE = dt.date(2024, 3, 31)
# Relative standard deviation of distinct-count estimates.
DISTINCT_RSD = 0.01
# Rank accuracy of the approximate quantiles (error about 1 / accuracy of n).
QUANTILE_ACCURACY = 10_000


def decimal_qty(c: Column) -> Column:
    """Exact decimal reading of quantity text; empty or other text gives NULL."""
    text = F.trim(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(QTY_DECIMAL))


def shipped_lines(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distinct actuals lines with a real date and a volume reading.

    Adds ``txn_date``, ``volume`` and ``sku`` (integer reading of the SKU).
    The validity test only reads columns that are part of the distinct
    combination, so it runs before the de-duplicating shuffle.
    """
    raw = normalize_columns(read_source(spark, src_dir, ACTUALS))
    txn = strict_date(F.col("transactiondate"))
    vol = lenient_int(F.col("volumeactualcase"))
    valid = raw.where(txn.isNotNull() & vol.isNotNull())
    lines = dedupe_rows(valid)
    return lines.select("statecode", "countrycode", "skucode",
                        strict_date(F.col("transactiondate")).alias("txn_date"),
                        lenient_int(F.col("volumeactualcase")).alias("volume"),
                        lenient_int(F.col("skucode")).alias("sku"))


def product_brands(spark: SparkSession, src_dir: str) -> DataFrame:
    """Brand of each SKU in the latest product extract.

    Several rows for one SKU: the row the silver key numbers first, i.e. the
    smallest by all columns in order, found with one aggregate.
    """
    spec = SPECS["product_master"]
    dim = conform_dimension(read_source(spark, src_dir, "product_master"), spec)
    rest = [c for c in dim.columns if c != "skucode"]
    return dim.groupBy(F.col("skucode").alias("__sku")).agg(
        F.min_by(F.col("brandcode"), F.struct(*[F.col(c) for c in rest])).alias("brandcode"))


def monthly_volume_by_state_brand(spark: SparkSession, src_dir: str) -> DataFrame:
    """Cases and lines per transaction month, state, country and brand, copies removed."""
    lines = shipped_lines(spark, src_dir)
    brands = size_checked_broadcast(product_brands(spark, src_dir))
    joined = lines.join(brands, F.col("sku") == F.col("__sku"), "left")
    return joined.groupBy(month_start("txn_date").alias("month"), "statecode", "countrycode",
                          F.coalesce(F.col("brandcode"), F.lit("UNK")).alias("brandcode")).agg(
        F.sum("volume").cast("bigint").alias("cases"), F.count(F.lit(1)).alias("lines"))


# Months, the current one included, in which a delivery counts as carrying the brand.
CARRIED_MONTHS = 3


def brand_distribution_monthly(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distributors that carry each brand by month, and how many it gained and lost.

    A distributor carries a brand for three months from a month with a line of more
    than 0 cases. Lines are reduced to distributor, product and month before anything
    else; copies make no difference then. ``share`` is out of the distributors that
    carry any brand in the month.
    """
    raw = normalize_columns(read_source(spark, src_dir, ACTUALS))
    bought = (raw.where(lenient_int("volumeactualcase") > 0)
              .select("customercode", lenient_int("skucode").alias("sku"),
                      month_start(strict_date("transactiondate")).alias("bought"))
              .where("bought IS NOT NULL").distinct())
    brands = size_checked_broadcast(product_brands(spark, src_dir))
    bought = (bought.join(brands, F.col("sku") == F.col("__sku"), "left")
              .select(F.coalesce("brandcode", F.lit("UNK")).alias("brandcode"), "customercode", "bought")
              .distinct().checkpoint())
    last = bought.agg(F.max("bought")).scalar()
    carried = bought.select("brandcode", "customercode", F.explode(F.sequence(
        F.col("bought"), F.least(F.add_months("bought", CARRIED_MONTHS - 1), last), F.expr("INTERVAL 1 MONTH"))
    ).alias("month")).distinct()
    months = Window.partitionBy("brandcode", "customercode").orderBy("month")
    before, after = F.lag("month").over(months), F.lead("month").over(months)
    next_month = F.add_months("month", 1)
    # A month in which a distributor no longer carries the brand counts as one with a loss.
    events = carried.select(
        "brandcode", "month", before.eqNullSafe(F.add_months("month", -1)).alias("kept"),
        after.eqNullSafe(next_month).alias("stays")).select("brandcode", F.explode(F.array(
            F.struct("month", F.lit(1).alias("carries"), (~F.col("kept")).cast("int").alias("gained"), F.lit(0).alias("lost")),
            F.struct(next_month.alias("month"), F.lit(0).alias("carries"), F.lit(0).alias("gained"),
                     (~F.col("stays")).cast("int").alias("lost")))).alias("event")).select("brandcode", "event.*")
    counts = events.groupBy("brandcode", "month").agg(
        F.sum("carries").alias("distributors"), F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    any_brand = carried.select("customercode", "month").distinct().groupBy("month").agg(F.count("*").alias("all"))
    calendar = bought.groupBy("brandcode").agg(F.min("bought").alias("first")).select(
        "brandcode", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    rows = calendar.join(counts, ["brandcode", "month"], "left").join(F.broadcast(any_brand), "month", "left")
    count = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("distributors", "gained", "lost")}
    return rows.select("brandcode", "month", *[v.alias(c) for c, v in count.items()],
                       F.when(F.col("all") > 0, count["distributors"] / F.col("all")).otherwise(0.0).alias("share"))


def latest_plan_by_month(spark: SparkSession, src_dir: str) -> DataFrame:
    """Plan rows with a month reading from the latest issue carrying that month.

    Adds ``month``, ``issue_date``, ``sku`` and ``qty`` (exact decimal).
    """
    raw = normalize_columns(read_source(spark, src_dir, PLAN))
    rows = raw.select("statecode",
                      month_label_date(F.col("month")).alias("month"),
                      utc_date(F.col("extracted_at")).alias("issue_date"),
                      lenient_int(F.col("skucode")).alias("sku"),
                      decimal_qty(F.col("plan_qty")).alias("qty")).where(F.col("month").isNotNull())
    latest = rows.groupBy("month").agg(F.max("issue_date").alias("__latest"))
    return (rows.join(F.broadcast(latest), "month")
            .where(F.col("issue_date") == F.col("__latest")).drop("__latest"))


def plan_vs_actual_monthly(spark: SparkSession, src_dir: str) -> DataFrame:
    """Planned against shipped cases per month, state and SKU.

    Both sides are aggregated to the grain first; the full outer join then
    meets one row per grain from each side.
    """
    plan = latest_plan_by_month(spark, src_dir).groupBy("month", "statecode", "sku").agg(
        F.sum("qty").alias("plan_cases"))
    actual = shipped_lines(spark, src_dir).groupBy(
        month_start("txn_date").alias("month"), "statecode", "sku").agg(
        F.sum("volume").cast("bigint").alias("actual_cases"))
    p, a = plan.alias("p"), actual.alias("a")
    cond = ((F.col("p.month") == F.col("a.month")) & F.col("p.statecode").eqNullSafe(F.col("a.statecode"))
            & F.col("p.sku").eqNullSafe(F.col("a.sku")))
    joined = p.join(a, cond, "full_outer")
    plan_cases = F.col("p.plan_cases").cast("double")
    actual_cases = F.col("a.actual_cases")
    return joined.select(
        F.coalesce(F.col("p.month"), F.col("a.month")).alias("month"),
        F.coalesce(F.col("p.statecode"), F.col("a.statecode")).alias("statecode"),
        F.when(F.col("p.month").isNotNull(), F.col("p.sku")).otherwise(F.col("a.sku")).alias("skucode"),
        plan_cases.alias("plan_cases"),
        actual_cases.alias("actual_cases"),
        (F.col("a.actual_cases").cast(QTY_DECIMAL) - F.col("p.plan_cases")).cast("double").alias("gap"))


def ytd_sales_scorecard(spark: SparkSession, src_dir: str) -> DataFrame:
    """Year-to-date cases per state and brand against the plan and the year before.

    Fiscal years start in April. Lines and plan rows are summed to the month
    first; only those few rows are then spread over the periods that include
    them, in their own year and, for shipped cases, in the next one.
    """
    brands = size_checked_broadcast(product_brands(spark, src_dir))

    def by_month(rows: DataFrame, day: str, actual: Column, plan: Column) -> DataFrame:
        fiscal = F.add_months(day, -3)
        return rows.join(brands, F.col("sku") == F.col("__sku"), "left").groupBy(
            F.year(fiscal).alias("year"), F.month(fiscal).alias("month_no"), "statecode",
            F.coalesce("brandcode", F.lit("UNK")).alias("brandcode")).agg(
            F.sum(actual).alias("actual"), F.sum(plan).alias("plan"))

    months = by_month(shipped_lines(spark, src_dir), "txn_date", F.col("volume"),
                      F.lit(None).cast(QTY_DECIMAL)).unionByName(
        by_month(latest_plan_by_month(spark, src_dir), "month", F.lit(None).cast("int"), F.col("qty")))
    spread = (months.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
              .withColumn("period", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    own, included = F.col("later") == 0, F.col("month_no") <= F.col("period")

    def to_date(which: Column, value: str) -> Column:
        return F.coalesce(F.sum(F.when(which & included, F.col(value))), F.lit(0))

    return spread.groupBy((F.col("year") + F.col("later")).alias("fiscal_year"), "period",
                          "statecode", "brandcode").agg(
        to_date(own, "actual").cast("bigint").alias("actual_ytd"),
        to_date(own, "plan").cast("double").alias("plan_ytd"),
        to_date(~own, "actual").cast("bigint").alias("prior_year_ytd"),
        F.max(own).alias("__counted")).where("__counted").drop("__counted")


def activation_periods(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distinct (activation, outlet, from, to) periods with a real start.

    Rows are conformed as the silver table does; a missing or unreadable
    end is the unknown date, which counts as open. A period ending before
    it starts holds no day and is left out.
    """
    spec = SPECS["activation_mapping"]
    rows = conform_dimension(read_source(spark, src_dir, "activation_mapping"), spec)
    return (rows.where((F.col("effectivefrom") != F.lit(UNKNOWN_DATE))
                       & (F.col("effectivefrom") <= F.col("effectiveto")))
            .select("activationcode", "outletcode",
                    F.col("effectivefrom").alias("from_date"),
                    F.col("effectiveto").alias("to_date"))
            .distinct())


def activation_overlaps(spark: SparkSession, src_dir: str) -> DataFrame:
    """Pairs of distinct periods of one activation at one outlet that share a day.

    See :func:`tierforge.operators.intervals.overlapping_pairs`: only
    overlapping pairs are ever produced, never all pairs of a group.
    """
    periods = activation_periods(spark, src_dir)
    return overlapping_pairs(periods, ["activationcode", "outletcode"], "from_date", "to_date")


def outlet_activation_coverage(spark: SparkSession, src_dir: str,
                               first_month: dt.date = COVERAGE_FIRST_MONTH,
                               last_month: dt.date = COVERAGE_LAST_MONTH) -> DataFrame:
    """Per month: outlets with an activation in force, and those not open.

    Each period is expanded to the months it touches within the span (at
    most the span's length per row, no range join); outlets open in the
    latest outlet extract form a small set that is broadcast after a size
    check.
    """
    periods = activation_periods(spark, src_dir)
    lo, hi = F.lit(first_month), F.lit(last_month)
    start = F.greatest(F.trunc("from_date", "month"), lo)
    end = F.least(F.trunc("to_date", "month"), hi)
    months = (periods.where(start <= end)
              .select("outletcode",
                      F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
              .distinct())
    outlets = conform_dimension(read_source(spark, src_dir, "outlet_master"), SPECS["outlet_master"])
    open_codes = (outlets.where(F.upper(F.trim(F.col("outlet_status"))) == F.lit("OPEN"))
                  .select(F.col("outlet_code").alias("__open")).distinct())
    flagged = months.join(size_checked_broadcast(open_codes),
                          F.col("outletcode") == F.col("__open"), "left")
    counts = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.count(F.when(F.col("__open").isNull(), 1)).alias("not_open"))
    calendar = spark.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return calendar.join(F.broadcast(counts), "month", "left").select(
        "month", F.coalesce("outlets", F.lit(0)).cast("bigint").alias("outlets"),
        F.coalesce("not_open", F.lit(0)).cast("bigint").alias("not_open"))


def territory_hierarchy_at(spark: SparkSession, src_dir: str,
                           on_date: dt.date = DEFAULT_ON_DATE) -> DataFrame:
    """Each sales-executive territory in force on ``on_date`` with its team leader's.

    Several team-leader rows in force for one territory: the latest start,
    then the smallest code (then name, so the choice is repeatable).
    """
    day = F.lit(on_date)

    def in_force(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.where((F.col(start) != F.lit(UNKNOWN_DATE)) & (F.col(start) <= day)
                        & (F.col(end) >= day))

    tse = in_force(conform_dimension(read_source(spark, src_dir, "sales_org_tse"),
                                     SPECS["sales_org_tse"]).distinct(),
                   "tse_start_date", "tse_end_date")
    tl = in_force(conform_dimension(read_source(spark, src_dir, "sales_org_tl"),
                                    SPECS["sales_org_tl"]).distinct(),
                  "tl_start_date", "tl_end_date")
    pick = Window.partitionBy("tl_territory_id").orderBy(
        F.col("tl_start_date").desc(), F.col("tl_code").asc(), F.col("tl_name").asc())
    leaders = (tl.withColumn("__rank", F.row_number().over(pick)).where(F.col("__rank") == 1)
               .select(F.col("tl_territory_id").alias("__tl"), "tl_code", "tl_name"))
    return tse.join(size_checked_broadcast(leaders), F.col("tl_territory_id") == F.col("__tl"),
                    "left").select("tse_territory_id", "tse_code", "tl_territory_id",
                                   "tl_code", "tl_name")


def plan_issue_grains(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per (month, issue, state, SKU): the exact summed quantity, NULL when none is readable."""
    raw = normalize_columns(read_source(spark, src_dir, PLAN))
    rows = raw.select(
        month_label_date(F.col("month")).alias("month"),
        utc_date(F.col("extracted_at")).alias("issue_date"),
        F.col("statecode"),
        F.coalesce(lenient_int(F.col("skucode")), F.lit(-1)).alias("skucode"),
        decimal_qty(F.col("plan_qty")).alias("qty")).where(F.col("month").isNotNull())
    return rows.groupBy("month", "issue_date", "statecode", "skucode").agg(F.sum("qty").alias("qty"))


def plan_restatement_diff(spark: SparkSession, src_dir: str) -> DataFrame:
    """Lines each plan re-issue adds, drops or re-quantifies against the previous issue.

    Issues per month form a small frame (months times issues) whose ``lag``
    pairs each issue with the previous one carrying the month; grains of
    the two sides then meet in one full outer join.
    """
    grains = plan_issue_grains(spark, src_dir).cache()
    issues = grains.select("month", "issue_date").distinct()
    pairs = F.broadcast(issues.select(
        F.col("month").alias("__month"), F.col("issue_date").alias("__new"),
        F.lag("issue_date").over(Window.partitionBy("month").orderBy("issue_date")).alias("__old")
    ).where(F.col("__old").isNotNull()))

    def side(issue_col: str, qty_name: str) -> DataFrame:
        cond = (F.col("month") == F.col("__month")) & (F.col("issue_date") == F.col(issue_col))
        return grains.join(pairs, cond).select(
            "month", F.col("__new").alias("issue_date"), "statecode", "skucode",
            F.col("qty").alias(qty_name))

    new, old = side("__new", "new_qty"), side("__old", "old_qty")
    keys = ["month", "issue_date", "statecode", "skucode"]
    n, o = new.withColumn("__n", F.lit(True)).alias("n"), old.withColumn("__o", F.lit(True)).alias("o")
    same = reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in keys])
    marked = n.join(o, same, "full_outer").select(
        *[F.coalesce(f"n.{c}", f"o.{c}").alias(c) for c in keys], "__n", "__o", "new_qty", "old_qty")
    kind = (F.when(F.col("__o").isNull(), "added").when(F.col("__n").isNull(), "dropped")
            .when(~F.col("new_qty").eqNullSafe(F.col("old_qty")), "changed"))
    return marked.withColumn("change_type", kind).where(F.col("change_type").isNotNull()).select(
        *keys, "change_type", F.col("old_qty").cast("double").alias("old_qty"),
        F.col("new_qty").cast("double").alias("new_qty"))


def dated_actuals(spark: SparkSession, src_dir: str) -> DataFrame:
    """Actuals rows with a real transaction date, with its month."""
    raw = normalize_columns(read_source(spark, src_dir, ACTUALS))
    txn = strict_date(F.col("transactiondate"))
    return raw.where(txn.isNotNull()).withColumn("month", month_start(txn))


def approx_distinct_customers_by_month(spark: SparkSession, src_dir: str) -> DataFrame:
    """Estimated distinct buying distributors per month, from mergeable sketches."""
    return dated_actuals(spark, src_dir).groupBy("month").agg(
        F.approx_count_distinct("customercode", DISTINCT_RSD).cast("double").alias("distinct_customers"),
        F.count(F.lit(1)).alias("rows"))


def approx_volume_quantiles(spark: SparkSession, src_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile line volume per month.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    so no month's volumes are ever gathered in one place.
    """
    rows = dated_actuals(spark, src_dir).select(
        "month", lenient_int(F.col("volumeactualcase")).alias("volume")).where(
        F.col("volume").isNotNull())
    stats = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volume", [0.5, 0.95], QUANTILE_ACCURACY).alias("__q"))
    return stats.select("month", "n", F.col("__q")[0].cast("int").alias("p50"),
                        F.col("__q")[1].cast("int").alias("p95"))


# Reference SQL: the same results in DuckDB over the raw tables.

_LINES_SQL = f"""
lines AS (
  SELECT DISTINCT InvoiceNo, StateCode AS statecode, CountryCode AS countrycode, CompanyCode,
         CustomerCode, SKUCode, PlantCode, DistributionChannel, Division, VolumeActualCase,
         TransactionDate
  FROM primary_sales_actuals
  WHERE {q.strict_date_sql('TransactionDate')} IS NOT NULL
    AND {q.lenient_int_sql('VolumeActualCase')} IS NOT NULL),
shipped AS (
  SELECT statecode, countrycode, {q.strict_date_sql('TransactionDate')} AS txn_date,
         {q.lenient_int_sql('VolumeActualCase')} AS volume, {q.lenient_int_sql('SKUCode')} AS sku
  FROM lines)"""

_BRANDS_SQL = f"""product AS ({conformed_select_sql('product_master')}),
brands AS (
  SELECT skucode, brandcode FROM (
    SELECT skucode, brandcode, row_number() OVER (PARTITION BY skucode ORDER BY skuname, brandcode,
           caseconfig, conversionfactor, reportingsegment, category, extracted_at) AS rn
    FROM product) AS r WHERE rn = 1)"""

_PLAN_SQL = f"""plan_rows AS (
  SELECT StateCode AS statecode, {q.month_label_sql('Month')} AS month,
         CAST(timezone('UTC', extracted_at) AS DATE) AS issue_date,
         {q.lenient_int_sql('SKUCode')} AS sku,
         CASE WHEN regexp_full_match(trim(Plan_Qty), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(trim(Plan_Qty) AS DECIMAL(38,12)) END AS qty
  FROM primary_sales_plan_aop),
plan_latest AS (
  SELECT * FROM plan_rows p WHERE month IS NOT NULL
    AND issue_date = (SELECT max(issue_date) FROM plan_rows r WHERE r.month = p.month))"""

MONTHLY_VOLUME_BY_STATE_BRAND_SQL = f"""
WITH {_LINES_SQL},
{_BRANDS_SQL}
SELECT date_trunc('month', txn_date)::DATE AS month, statecode, countrycode,
       coalesce(b.brandcode, 'UNK') AS brandcode, sum(volume)::BIGINT AS cases, count(*) AS lines
FROM shipped s LEFT JOIN brands b ON s.sku = b.skucode
GROUP BY ALL
"""

BRAND_DISTRIBUTION_MONTHLY_SQL = f"""
WITH {_BRANDS_SQL},
bought AS (
  SELECT DISTINCT coalesce(b.brandcode, 'UNK') AS brandcode, CustomerCode AS customer,
         date_trunc('month', {q.strict_date_sql('TransactionDate')})::DATE AS month
  FROM primary_sales_actuals a LEFT JOIN brands b ON {q.lenient_int_sql('a.SKUCode')} = b.skucode
  WHERE {q.lenient_int_sql('VolumeActualCase')} > 0 AND month IS NOT NULL),
last AS (SELECT max(month) AS month FROM bought),
carried AS (
  SELECT DISTINCT brandcode, customer, (month + to_months(k::INTEGER))::DATE AS month FROM bought, range(3) AS r(k)),
calendar AS (
  SELECT brandcode, unnest(generate_series(min(month), (SELECT month FROM last), INTERVAL 1 MONTH))::DATE AS month
  FROM bought GROUP BY brandcode),
counts AS (
  SELECT brandcode, month, count(*) FILTER (now) AS distributors, count(*) FILTER (now AND NOT before) AS gained,
         count(*) FILTER (before AND NOT now) AS lost
  FROM (SELECT brandcode, customer, month, bool_or(now) AS now, bool_or(NOT now) AS before FROM (
          SELECT *, true AS now FROM carried
          UNION ALL SELECT brandcode, customer, (month + INTERVAL 1 MONTH)::DATE, false FROM carried) GROUP BY ALL)
  GROUP BY ALL)
SELECT brandcode, month, coalesce(distributors, 0)::BIGINT AS distributors, coalesce(gained, 0)::BIGINT AS gained,
  coalesce(lost, 0)::BIGINT AS lost, coalesce(distributors / (
    SELECT nullif(count(DISTINCT customer), 0) FROM carried c WHERE c.month = calendar.month), 0)::DOUBLE AS share
FROM calendar LEFT JOIN counts USING (brandcode, month)
"""

PLAN_VS_ACTUAL_MONTHLY_SQL = f"""
WITH {_LINES_SQL},
{_PLAN_SQL},
plan AS (SELECT month, statecode, sku, sum(qty) AS plan_cases FROM plan_latest GROUP BY ALL),
actual AS (
  SELECT date_trunc('month', txn_date)::DATE AS month, statecode, sku,
         sum(volume)::BIGINT AS actual_cases FROM shipped GROUP BY ALL)
SELECT coalesce(p.month, a.month) AS month, coalesce(p.statecode, a.statecode) AS statecode,
       CASE WHEN p.month IS NOT NULL THEN p.sku ELSE a.sku END AS skucode,
       CAST(p.plan_cases AS DOUBLE) AS plan_cases, a.actual_cases,
       CAST(CAST(a.actual_cases AS DECIMAL(38,12)) - p.plan_cases AS DOUBLE) AS gap
FROM plan p FULL OUTER JOIN actual a
  ON p.month = a.month AND p.statecode IS NOT DISTINCT FROM a.statecode AND p.sku IS NOT DISTINCT FROM a.sku
"""

YTD_SALES_SCORECARD_SQL = f"""
WITH {_LINES_SQL},
{_BRANDS_SQL},
{_PLAN_SQL},
counted AS (
  SELECT txn_date AS day, statecode, sku, volume AS actual, NULL::DECIMAL(38,12) AS plan FROM shipped
  UNION ALL SELECT month, statecode, sku, NULL, qty FROM plan_latest),
monthly AS (
  SELECT year(day - INTERVAL 3 MONTH)::INTEGER AS fy, month(day - INTERVAL 3 MONTH) AS m, statecode,
         coalesce(b.brandcode, 'UNK') AS brandcode, sum(actual) AS actual, sum(plan) AS plan
  FROM counted c LEFT JOIN brands b ON c.sku = b.skucode GROUP BY ALL)
SELECT k.fy AS fiscal_year, p.period::INTEGER AS period, k.statecode, k.brandcode,
       coalesce(sum(actual) FILTER (m.fy = k.fy), 0)::BIGINT AS actual_ytd,
       coalesce(sum(plan) FILTER (m.fy = k.fy), 0)::DOUBLE AS plan_ytd,
       coalesce(sum(actual) FILTER (m.fy = k.fy - 1), 0)::BIGINT AS prior_year_ytd
FROM (SELECT DISTINCT fy, statecode, brandcode FROM monthly) k CROSS JOIN range(1, 13) p(period)
LEFT JOIN monthly m ON m.statecode IS NOT DISTINCT FROM k.statecode AND m.brandcode = k.brandcode
 AND m.fy BETWEEN k.fy - 1 AND k.fy AND m.m <= p.period
GROUP BY ALL
"""

_PERIODS_SQL = f"""
periods AS (
  SELECT DISTINCT activationcode, outletcode, effectivefrom AS f, effectiveto AS t
  FROM ({conformed_select_sql('activation_mapping')}) AS c
  WHERE effectivefrom <> {q.UNKNOWN_DATE_SQL} AND effectivefrom <= effectiveto)"""

ACTIVATION_OVERLAPS_SQL = f"""
WITH {_PERIODS_SQL}
SELECT a.activationcode, a.outletcode, a.f AS from_1, a.t AS to_1, b.f AS from_2, b.t AS to_2
FROM periods a JOIN periods b
  ON a.activationcode = b.activationcode AND a.outletcode = b.outletcode
 AND (a.f < b.f OR (a.f = b.f AND a.t < b.t)) AND b.f <= a.t AND a.f <= b.t
"""

OUTLET_ACTIVATION_COVERAGE_SQL = f"""
WITH {_PERIODS_SQL},
months AS (
  SELECT CAST(generate_series AS DATE) AS month
  FROM generate_series(DATE '{COVERAGE_FIRST_MONTH}', DATE '{COVERAGE_LAST_MONTH}', INTERVAL 1 MONTH)),
active AS (
  SELECT DISTINCT m.month, p.outletcode FROM months m
  JOIN periods p ON p.f <= last_day(m.month) AND p.t >= m.month),
open_codes AS (
  SELECT DISTINCT outlet_code FROM ({conformed_select_sql('outlet_master')}) AS o
  WHERE upper(trim(outlet_status)) = 'OPEN')
SELECT m.month, count(a.outletcode) AS outlets,
       count(a.outletcode) FILTER (WHERE a.outletcode NOT IN (SELECT outlet_code FROM open_codes))
         AS not_open
FROM months m LEFT JOIN active a ON a.month = m.month GROUP BY m.month
"""

TERRITORY_HIERARCHY_AT_SQL = f"""
WITH tse AS (
  SELECT DISTINCT * FROM ({conformed_select_sql('sales_org_tse')}) AS c
  WHERE tse_start_date <> {q.UNKNOWN_DATE_SQL} AND tse_start_date <= DATE '{DEFAULT_ON_DATE}'
    AND tse_end_date >= DATE '{DEFAULT_ON_DATE}'),
tl AS (
  SELECT DISTINCT * FROM ({conformed_select_sql('sales_org_tl')}) AS c
  WHERE tl_start_date <> {q.UNKNOWN_DATE_SQL} AND tl_start_date <= DATE '{DEFAULT_ON_DATE}'
    AND tl_end_date >= DATE '{DEFAULT_ON_DATE}'),
leaders AS (
  SELECT tl_territory_id, tl_code, tl_name FROM (
    SELECT *, row_number() OVER (PARTITION BY tl_territory_id
                                 ORDER BY tl_start_date DESC, tl_code, tl_name) AS rn FROM tl) AS r
  WHERE rn = 1)
SELECT tse.tse_territory_id, tse.tse_code, tse.tl_territory_id, l.tl_code, l.tl_name
FROM tse LEFT JOIN leaders l ON l.tl_territory_id = tse.tl_territory_id
"""

PLAN_RESTATEMENT_DIFF_SQL = f"""
WITH rows AS (
  SELECT {q.month_label_sql('Month')} AS month,
         CAST(timezone('UTC', extracted_at) AS DATE) AS issue_date, StateCode AS statecode,
         coalesce({q.lenient_int_sql('SKUCode')}, -1) AS skucode,
         CASE WHEN regexp_full_match(trim(Plan_Qty), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(trim(Plan_Qty) AS DECIMAL(38,12)) END AS qty
  FROM primary_sales_plan_aop),
g AS (SELECT month, issue_date, statecode, skucode, sum(qty) AS qty FROM rows
      WHERE month IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT month, issue_date AS new_d,
         lag(issue_date) OVER (PARTITION BY month ORDER BY issue_date) AS old_d
  FROM (SELECT DISTINCT month, issue_date FROM g) AS i),
n AS (SELECT p.month, p.new_d AS issue_date, g.statecode, g.skucode, g.qty FROM pairs p
      JOIN g ON g.month = p.month AND g.issue_date = p.new_d WHERE p.old_d IS NOT NULL),
o AS (SELECT p.month, p.new_d AS issue_date, g.statecode, g.skucode, g.qty FROM pairs p
      JOIN g ON g.month = p.month AND g.issue_date = p.old_d)
SELECT coalesce(n.month, o.month) AS month, coalesce(n.issue_date, o.issue_date) AS issue_date,
       coalesce(n.statecode, o.statecode) AS statecode, coalesce(n.skucode, o.skucode) AS skucode,
       CASE WHEN o.month IS NULL THEN 'added' WHEN n.month IS NULL THEN 'dropped'
            ELSE 'changed' END AS change_type,
       CAST(o.qty AS DOUBLE) AS old_qty, CAST(n.qty AS DOUBLE) AS new_qty
FROM n FULL OUTER JOIN o
  ON n.month = o.month AND n.issue_date = o.issue_date AND n.statecode IS NOT DISTINCT FROM o.statecode
 AND n.skucode = o.skucode
WHERE o.month IS NULL OR n.month IS NULL OR n.qty IS DISTINCT FROM o.qty
"""
