"""Hand-kept sheets loaded line by line, so that no malformed row is lost.

People edit these sheets: columns come, move and get longer codes, and some
lines have a cell too few, one too many or a quote that is never closed. Good
lines are appended to one stored table, which gains the columns. The others go to
a side table with their text, to be mended by whoever keeps the sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.defaults import default_nulls
from ..functions.names import normalize_header
from ..operators.conform import ConformRule, apply_casts
from ..sources.readers import SHEET_OPTIONS
from ..sources.warehouse import Warehouse

REJECTED = "rejected_lines"
REPORT = "sheet_report"
LARGEST_INT = 2**31 - 1


def line_problem(line: Column, columns: int) -> Column:
    """What is wrong with a line of comma-separated cells: ``unclosed``, ``short``, ``long`` or NULL.

    Quotes inside a quoted cell are doubled, so a line with an odd number of them has an
    open one, and commas outside of quotes part the cells.
    """
    quotes = F.char_length(line) - F.char_length(F.replace(line, F.lit('"'), F.lit("")))
    cells = F.char_length(F.regexp_replace(F.regexp_replace(line, '"[^"]*"', ""), "[^,]", "")) + 1
    return F.when(quotes % 2 == 1, "unclosed").when(cells < columns, "short").when(cells > columns, "long")


def _typed(cells: DataFrame, rule: ConformRule) -> DataFrame:
    """Cells in the types of ``rule``; ``longs`` stay 32-bit until a sheet needs more."""
    typed = apply_casts(cells, rule)
    longs = [c for c in cells.columns if c in rule.longs]
    sizes = typed.agg(*[F.max(F.abs(c)).alias(c) for c in longs]).first() if longs else {}
    return typed.withColumns({c: F.col(c).cast("int") for c in longs if (sizes[c] or 0) <= LARGEST_INT})


def load_sheet(wh: Warehouse, table: str, sheet: int, lines: DataFrame, header: list[str], rule: ConformRule) -> None:
    """Append the lines of one sheet to ``table``, or to the side table if they are malformed.

    ``lines`` has a text column ``line`` without the header line; ``header`` names the
    cells in their order. Unquoted empty cells are missing values. A cell with a line break is
    not a line, so both its parts are rejected. One row of ``sheet_report`` counts the sheet's lines.
    """
    names = [normalize_header(name) for name in header]
    checked = lines.select("line", line_problem(F.col("line"), len(names)).alias("problem")).persist()
    cells = F.from_csv("line", ", ".join(f"`{name}` string" for name in names), SHEET_OPTIONS)
    good = checked.where("problem IS NULL").select(cells.alias("cell")).select("cell.*")
    wh.append(table, _typed(good, rule).withColumn("sheet", F.lit(sheet)))
    wh.append(REJECTED, checked.where("problem IS NOT NULL").select(
        F.lit(table).alias("table_name"), F.lit(sheet).alias("sheet"), "problem", "line"))
    wh.append(REPORT, checked.agg(F.lit(table).alias("table_name"), F.lit(sheet).alias("sheet"),
                                  F.count("*").alias("lines"), F.count("problem").alias("rejected")))
    checked.unpersist()


def sheet_rows(wh: Warehouse, table: str, rule: ConformRule) -> DataFrame:
    """A row per line of all sheets: its cells with defaults for missing values, or its problem and text."""
    stored = wh.read(table)
    wide = stored.withColumns({c: F.col(c).cast("bigint") for c in rule.longs if c in stored.columns})
    good = default_nulls(wide).withColumns(
        {"problem": F.lit(None).cast("string"), "rejected_line": F.lit(None).cast("string")})
    bad = wh.read(REJECTED).where(F.col("table_name") == table).select(
        "sheet", "problem", F.col("line").alias("rejected_line"))
    return good.unionByName(bad, allowMissingColumns=True)
