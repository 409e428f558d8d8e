"""Profiling queries over the raw source tables, for load validation.

They answer what a loader is about to meet: how headers normalise, how the
lenient readings treat every distinct raw text, how many values are
missing or null-like per column, how many distinct values a column holds
(exactly or by a HyperLogLog estimate) and which values dominate a table.

Per-value work is a ``groupBy`` with partial aggregation, so repeated values
collapse in each task before the shuffle and a value that holds a third of
a table costs one row per task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import sqltext as q
from ..functions.casts import lenient_int, month_label_date, strict_date
from ..functions.defaults import NULL_TEXT, UNKNOWN_DATE, UNKNOWN_INT
from ..functions.names import colliding_names, find_column, normalize_header
from ..sources.readers import read_source
from .specs import ALL_SOURCES, RAW_COLUMNS

ACTUALS = "primary_sales_actuals"
PLAN = "primary_sales_plan_aop"
# Tables whose columns get the cheap distinct estimate.
LARGE_TABLES = [ACTUALS, PLAN, "outlet_master"]
# Power of two of a distinct sketch's size; estimates are off by about 1%.
SKETCH_LOG2_SIZE = 14
# Share of a table's rows from which a value counts as hot.
HOT_SHARE_PERCENT = 1


def normalize_headers(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every raw header of every source table with its normalised name.

    Reads only the tables' schemas; the result has one row per column.
    """
    rows = []
    for name in ALL_SOURCES:
        columns = read_source(spark, src_dir, name).columns
        clashes = colliding_names(columns)
        for pos, raw in enumerate(columns, start=1):
            norm = normalize_header(raw)
            rows.append((name, pos, raw, norm, norm in clashes))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("normalized_name", T.StringType()),
        T.StructField("collides", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(f"`{column}`").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))


def cast_integers(spark: SparkSession, src_dir: str) -> DataFrame:
    """The lenient integer reading of every distinct raw case-volume text.

    Values are counted first, so each distinct text is read once.
    """
    raw = read_source(spark, src_dir, ACTUALS)
    counts = _value_counts(raw, find_column(raw, "VolumeActualCase"))
    as_int = lenient_int(F.col("raw"))
    return counts.select("raw", "rows", as_int.alias("as_int"),
                         F.coalesce(as_int, F.lit(UNKNOWN_INT)).alias("defaulted"))


def cast_dates(spark: SparkSession, src_dir: str) -> DataFrame:
    """The strict day-first reading of every distinct raw transaction-date text."""
    raw = read_source(spark, src_dir, ACTUALS)
    counts = _value_counts(raw, find_column(raw, "TransactionDate"))
    as_date = strict_date(F.col("raw"))
    return counts.select("raw", "rows", as_date.alias("as_date"),
                         F.coalesce(as_date, F.lit(UNKNOWN_DATE)).alias("defaulted"))


def cast_month_labels(spark: SparkSession, src_dir: str) -> DataFrame:
    """The month-label reading of every distinct raw plan month label."""
    raw = read_source(spark, src_dir, PLAN)
    counts = _value_counts(raw, find_column(raw, "Month"))
    start = month_label_date(F.col("raw"))
    return counts.select("raw", "rows", start.alias("month_start"),
                         F.coalesce(start, F.lit(UNKNOWN_DATE)).alias("defaulted"))


def _as_text(c: Column, data_type: T.DataType) -> Column:
    """A text form of a value that keeps distinct values distinct."""
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("string")
    return c.cast("string")


def melt(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (column, value) of every row: ``position`` (from 1), ``column_name``, ``value``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = columns if columns is not None else df.columns
    cells = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                      _as_text(F.col(f"`{c}`"), types[c]).alias("value"))
             for i, c in enumerate(cols, start=1)]
    return df.select(F.inline(F.array(*cells)))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per raw column: rows, NULLs, exact 'NULL' text, blank text and distinct values.

    Tasks hold every distinct value with its column, so values are grouped by the
    column's number; its name and type are looked up once they are counted.
    """
    per_value = melt(df).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    text = F.col("position").isin([i for i, f in enumerate(df.schema, start=1) if isinstance(f.dataType, T.StringType)])
    column_name = F.element_at(F.array(*[F.lit(c) for c in df.columns]), F.col("position"))
    counted = per_value.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(text & (value == F.lit(NULL_TEXT)), F.col("n")).otherwise(0)).alias("null_text"),
        F.sum(F.when(text & value.rlike(r"^ *\z"), F.col("n")).otherwise(0)).alias("blank"),
        F.count(value).alias("distinct_values"))
    return counted.select(F.lit(table_name).alias("table_name"), column_name.alias("column_name"),
                          *[F.col(c).cast("bigint").alias(c)
                            for c in ("rows", "nulls", "null_text", "blank", "distinct_values")])


def column_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Missing, null-like, blank and exact distinct counts for every raw column."""
    parts = [profile_table(read_source(spark, src_dir, name), name) for name in ALL_SOURCES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


APPROX_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("nulls", T.LongType()),
    T.StructField("approx_distinct", T.DoubleType()),
])


def approx_profile_rows(df: DataFrame, table_name: str) -> list[tuple]:
    """Per raw column: exact rows and NULLs, estimated distinct values.

    The table is melted to (column, value) cells and grouped by column, so
    each task keeps one small sketch per column and merges it in the shuffle;
    one row per column comes back. A sketch of few values holds them all, so
    small counts are exact.
    """
    # Sketches skip empty text; the sign in front makes it a value like others.
    distinct = F.hll_sketch_agg(F.concat(F.lit("="), F.col("value").cast("string")), SKETCH_LOG2_SIZE)
    found = {r["column_name"]: r for r in melt(df).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count("value")).alias("nulls"),
        F.hll_sketch_estimate(distinct).alias("distinct")).collect()}
    return [(table_name, c, *((int(found[c]["rows"]), int(found[c]["nulls"]), float(found[c]["distinct"]))
                              if c in found else (0, 0, 0.0))) for c in df.columns]


def approx_column_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Exact row and NULL counts, estimated distinct values, for the large tables.

    The tables are profiled as concurrent jobs; the result has one row per
    column.
    """
    with ThreadPoolExecutor(max_workers=len(LARGE_TABLES)) as pool:
        parts = list(pool.map(
            lambda name: approx_profile_rows(read_source(spark, src_dir, name), name), LARGE_TABLES))
    return spark.createDataFrame([row for part in parts for row in part], APPROX_SCHEMA)


HOT_COLUMNS = ["CustomerCode", "SKUCode"]


def hot_key_report(spark: SparkSession, src_dir: str) -> DataFrame:
    """Customer and SKU values holding at least 1% of all actuals rows.

    One scan emits (column, value) pairs; the partial aggregate reduces them
    to one row per value and task before the shuffle.
    """
    raw = read_source(spark, src_dir, ACTUALS)
    total = raw.count()
    cols = [find_column(raw, c) for c in HOT_COLUMNS]
    counts = melt(raw, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    hot = counts.where(F.col("rows") * F.lit(100) >= F.lit(total * HOT_SHARE_PERCENT))
    return hot.select("column_name", "value", F.col("rows").cast("bigint"),
                      (F.col("rows") / F.lit(float(total))).alias("share"))


# Reference SQL: the same results in DuckDB over the raw tables.

def _union(parts: list[str]) -> str:
    return " UNION ALL ".join(parts)


NORMALIZE_HEADERS_SQL = (
    "SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name, "
    "lower(replace(trim(column_name, ' '), ' ', '_')) AS normalized_name, "
    "count(*) OVER (PARTITION BY table_name, lower(replace(trim(column_name, ' '), ' ', '_'))) > 1 "
    "AS collides FROM information_schema.columns WHERE table_name IN ("
    + ", ".join(f"'{t}'" for t in ALL_SOURCES) + ")")

CAST_INTEGERS_SQL = (
    f"SELECT VolumeActualCase AS raw, count(*) AS rows, {q.lenient_int_sql('VolumeActualCase')} AS as_int, "
    f"{q.int_default_sql(q.lenient_int_sql('VolumeActualCase'))} AS defaulted "
    f"FROM {ACTUALS} GROUP BY VolumeActualCase")

CAST_DATES_SQL = (
    f"SELECT TransactionDate AS raw, count(*) AS rows, {q.strict_date_sql('TransactionDate')} AS as_date, "
    f"{q.date_default_sql(q.strict_date_sql('TransactionDate'))} AS defaulted "
    f"FROM {ACTUALS} GROUP BY TransactionDate")

CAST_MONTH_LABELS_SQL = (
    f"SELECT Month AS raw, count(*) AS rows, {q.month_label_sql('Month')} AS month_start, "
    f"{q.date_default_sql(q.month_label_sql('Month'))} AS defaulted "
    f"FROM {PLAN} GROUP BY Month")


def _profile_sql(table: str, column: str, text: bool) -> str:
    c = f'"{column}"'
    null_text = f"count(*) FILTER (WHERE {c} = 'NULL')" if text else "0"
    blank = f"count(*) FILTER (WHERE regexp_full_match({c}, ' *'))" if text else "0"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) - count({c}) AS nulls, {null_text} AS null_text, {blank} AS blank, "
            f"count(DISTINCT {c}) AS distinct_values FROM {table}")


COLUMN_PROFILE_SQL = _union([
    _profile_sql(t, raw, kind not in ("b", "t")) for t in ALL_SOURCES for raw, kind in RAW_COLUMNS[t]])

HOT_KEY_REPORT_SQL = _union([
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows, "
    f"count(*) / (SELECT count(*) FROM {ACTUALS}) AS share FROM {ACTUALS} GROUP BY {c} "
    f"HAVING count(*) * 100 >= (SELECT count(*) FROM {ACTUALS}) * {HOT_SHARE_PERCENT}"
    for c in HOT_COLUMNS])
