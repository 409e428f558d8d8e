"""Readers for raw sources: stored snapshots, JDBC tables and CSV sheets.

Paths, URLs and credentials are always arguments. A large database table is
read by many tasks, each over its own connection, in ranges of about as many
rows, however unevenly the values of the range column lie.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_path(src_dir: str, name: str) -> str:
    """Location of a raw source table stored as parquet under ``src_dir``."""
    return f"{src_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    """Read one raw source table with the schema it was stored with."""
    return spark.read.parquet(source_path(src_dir, name))


def range_predicates(column: str, starts: list) -> list[str]:
    """SQL conditions that part a table by ``column``; every row, also with NULL, meets just one.

    ``starts`` holds the first value of each range in order. Ranges that would
    start with the same value are one.
    """
    def literal(value) -> str:
        return str(value) if isinstance(value, (int, float, Decimal)) else "'" + str(value).replace("'", "''") + "'"
    cuts = [literal(v) for v in sorted(set(starts))[1:]]
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              range_column: str | None = None, ranges: int = 1, fetch_size: int = 10_000,
              custom_schema: str | None = None) -> DataFrame:
    """Read a database table; with a range column, in parallel ranges of equal row count.

    The database itself finds where the ranges start, by ``NTILE`` over the column (a number,
    date, timestamp or text), so one with an index answers without reading the rows. ``custom_schema``
    (DDL such as ``"CompanyCode BIGINT, extracted_at TIMESTAMP"``) fixes the
    Spark types of the named columns. Filters and projections applied to the result are
    pushed into the generated SQL, so only needed rows and columns travel.
    """
    options = {"fetchsize": str(fetch_size), **(properties or {})}
    typed = options | ({"customSchema": custom_schema} if custom_schema else {})
    if range_column is None or ranges <= 1:
        return spark.read.jdbc(url, table, properties=typed)
    starts = (f"(SELECT MIN(range_value) AS range_start FROM (SELECT {range_column} AS range_value, "
              f"NTILE({ranges}) OVER (ORDER BY {range_column}) AS range_number FROM {table} "
              f"WHERE {range_column} IS NOT NULL) numbered GROUP BY range_number) starts")
    found = spark.read.jdbc(url, starts, properties=options).select(F.col("range_start")).collect()
    return spark.read.jdbc(url, table, predicates=range_predicates(range_column, [r[0] for r in found]),
                           properties=typed)


# Cells as delivered: an unquoted empty one is NULL (the NUL character stands for it), a quoted one is empty text.
SHEET_OPTIONS = {"nullValue": "\u0000", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def read_csv_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV sheet with a header row; every column is text, as delivered.

    No type inference and no trimming: values keep their spaces and case.
    An unquoted empty cell is a missing value (NULL) and a quoted empty
    cell ``""`` is empty text; the NUL character stands in as the null
    token so the two stay apart. A quote inside a quoted cell is doubled, and
    a quoted cell may hold line breaks.
    """
    return (spark.read.options(**SHEET_OPTIONS).option("header", "true").option("inferSchema", "false")
            .option("multiLine", "true").csv(path))
