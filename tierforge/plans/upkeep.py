"""Sales reports that are kept up to date instead of counted anew.

``monthly_totals_upkeep`` keeps monthly totals while batches arrive. Each load reads
and rewrites only the months that its lines belong to, late ones included.
``segment_sales_restated`` reports past sales by the segments of today's products,
each time the named product table is replaced.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import sqltext as q
from ..functions.casts import lenient_int, month_start, strict_date, utc_date
from ..functions.names import normalize_columns
from ..operators.lookup import size_checked_broadcast
from ..operators.merge import merge_type1
from ..session import scratch_path
from ..sources.readers import read_source
from ..sources.warehouse import Warehouse
from .history import table_appearances
from .quality import ARRIVAL, dedupe_rows, with_line_id
from .specs import SPECS, conformed_select_sql

ACTUALS = "primary_sales_actuals"
PRODUCTS = "product_master"
COUNTED = "counted_lines"
TOTALS = "monthly_totals"
LINES = "sales_lines"
SEGMENT_SALES = "segment_sales"


def counted_lines(raw: DataFrame) -> DataFrame:
    """Distinct actuals lines with a readable date and volume, by the day they first arrived."""
    rows = normalize_columns(raw)
    date, volume = strict_date("transactiondate"), lenient_int("volumeactualcase")
    lines = with_line_id(dedupe_rows(rows.where(date.isNotNull() & volume.isNotNull())).drop("copies"))
    return lines.select("line_id", "countrycode", lenient_int("skucode").alias("sku"), volume.alias("cases"),
                        utc_date(ARRIVAL).alias("batch_date"), month_start(date).alias("month"))


def add_to_totals(wh: Warehouse, raw: DataFrame) -> None:
    """Bring the stored monthly totals up to date with newly arrived actuals.

    ``raw`` holds one batch or several, in any order within the load. Lines counted
    before add nothing; a copy has its line's date, so only the months of the new lines
    are searched for it, and only these are counted and written again. A load that
    stopped part-way is made good by running it again.
    """
    arrived = counted_lines(raw).drop("sku").persist()
    months = [r[0] for r in arrived.select("month").distinct().collect()]
    new = arrived
    if (counted := wh.read_or_none(COUNTED)) is not None:
        new = arrived.join(counted.where(F.col("month").isin(months)).select("month", "line_id"),
                           ["month", "line_id"], "left_anti").select(*arrived.columns)
    wh.append(COUNTED, new, ["month"])
    added = wh.read(COUNTED).where(F.col("month").isin(months)).groupBy("batch_date", "month", "countrycode").agg(
        F.count("*").alias("lines_added"), F.sum("cases").cast("bigint").alias("cases_added"))
    so_far = Window.partitionBy("month", "countrycode").orderBy("batch_date")
    wh.overwrite_partitions(TOTALS, added.withColumns({
        "lines_total": F.sum("lines_added").over(so_far), "cases_total": F.sum("cases_added").over(so_far)}), ["month"])
    arrived.unpersist()


def monthly_totals_upkeep(spark: SparkSession, src_dir: str, deliveries: int = 4,
                          warehouse_root: str | None = None) -> DataFrame:
    """What each daily batch added to each month and country, and the totals after it.

    The batches are loaded in order, in ``deliveries`` loads of about as many days.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    raw = read_source(spark, src_dir, ACTUALS)
    days = raw.select(utc_date("extracted_at").alias("day")).distinct()
    spans = days.select("day", F.ntile(deliveries).over(Window.orderBy("day")).alias("delivery")).groupBy(
        "delivery").agg(F.min("day").alias("first"), F.max("day").alias("last")).orderBy("delivery").collect()
    for span in spans:
        add_to_totals(wh, raw.where(utc_date("extracted_at").between(span["first"], span["last"])))
    return wh.read(TOTALS).select("batch_date", "month", "countrycode", "lines_added", "cases_added",
                                  "lines_total", "cases_total")


def segment_sales(spark: SparkSession, lines: str, products: str, until: dt.date) -> DataFrame:
    """Lines and cases that had arrived by a day, by the segment their product has now.

    Both tables are read by name. Sales are summed by product before they meet the segments.
    """
    sold = spark.table(lines).where(F.col("batch_date") <= F.lit(until)).groupBy("sku").agg(
        F.count("*").alias("lines"), F.sum("cases").alias("cases"))
    segments = size_checked_broadcast(spark.table(products).select("skucode", "reportingsegment"))
    return (sold.join(segments, F.col("sku") == F.col("skucode"), "left")
            .groupBy(F.coalesce("reportingsegment", F.lit("UNK")).alias("reportingsegment"))
            .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("cases").cast("bigint").alias("cases")))


def segment_sales_restated(spark: SparkSession, src_dir: str, database: str | None = None,
                           warehouse_root: str | None = None) -> DataFrame:
    """Sales to date by reporting segment after each monthly product extract.

    Every extract is merged into the product table (type 1), which is replaced under its
    name; the report then restates all earlier sales. Without a database name it gets
    a new one.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"),
                   database or f"segments_{uuid.uuid4().hex[:12]}")
    wh.overwrite(LINES, counted_lines(read_source(spark, src_dir, ACTUALS)).drop("line_id", "countrycode", "month"))
    spec = SPECS[PRODUCTS]
    extracts = table_appearances(spark, src_dir, PRODUCTS).persist()
    for row in extracts.select("extract_date", "load_ts").distinct().orderBy("extract_date").collect():
        extract = extracts.where(F.col("extract_date") == F.lit(row.extract_date))
        at = F.lit(row.load_ts).cast("timestamp")
        wh.overwrite(PRODUCTS, merge_type1(wh.read_or_none(PRODUCTS), extract.drop("extract_date", "load_ts"),
                                           list(spec.business_key), list(spec.tracked), spec.key, at))
        report = segment_sales(spark, wh.full_name(LINES), wh.full_name(PRODUCTS), row.extract_date)
        wh.append(SEGMENT_SALES, report.select(F.lit(row.extract_date).alias("extract_date"), "*"))
    extracts.unpersist()
    return wh.read(SEGMENT_SALES)


# Reference SQL: the same results in DuckDB over the raw tables.
_COUNTED_SQL = f"""SELECT CountryCode AS countrycode, {q.lenient_int_sql('SKUCode')} AS sku,
  {q.lenient_int_sql('VolumeActualCase')} AS cases, {q.utc_date_sql('extracted_at')} AS batch_date,
  date_trunc('month', {q.strict_date_sql('TransactionDate')})::DATE AS month
FROM (SELECT * EXCLUDE extracted_at, min(extracted_at) AS extracted_at FROM {ACTUALS} GROUP BY ALL)
WHERE month IS NOT NULL AND cases IS NOT NULL"""

MONTHLY_TOTALS_UPKEEP_SQL = f"""
WITH a AS (SELECT batch_date, month, countrycode, count(*) AS lines_added, sum(cases)::BIGINT AS cases_added
  FROM ({_COUNTED_SQL}) GROUP BY ALL)
SELECT *, (sum(lines_added) OVER w)::BIGINT AS lines_total, (sum(cases_added) OVER w)::BIGINT AS cases_total
FROM a WINDOW w AS (PARTITION BY month, countrycode ORDER BY batch_date)
"""

SEGMENT_SALES_RESTATED_SQL = f"""
WITH c AS ({_COUNTED_SQL}),
p AS (SELECT *, {q.utc_date_sql('extracted_at')} AS day FROM ({conformed_select_sql(PRODUCTS, latest=False)})),
days AS (SELECT DISTINCT day AS extract_date FROM p),
-- The segment of a product is that of the last extract it was in; of several rows there, the greatest one.
s AS (SELECT extract_date, skucode, reportingsegment FROM p, days WHERE day <= extract_date
  QUALIFY row_number() OVER (PARTITION BY extract_date, skucode ORDER BY day DESC, skuname DESC, brandcode DESC,
    caseconfig DESC, conversionfactor DESC, reportingsegment DESC) = 1)
SELECT d.extract_date, coalesce(s.reportingsegment, 'UNK') AS reportingsegment, count(*) AS lines,
  sum(cases)::BIGINT AS cases
FROM c JOIN days d ON c.batch_date <= d.extract_date
LEFT JOIN s ON s.extract_date = d.extract_date AND s.skucode = c.sku GROUP BY ALL
"""
