"""Readings of raw text under both ANSI settings, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierforge.functions.casts import decimal_reading, lenient_int, month_label_date, strict_date
from tierforge.functions.defaults import default_nulls
from tierforge.functions.names import normalize_header
from tierforge.plans import  loads

# Raw texts as they arrive, with the reading each rule must give.
INT_CASES = [("30", 30), (" 30 ", 30), ("30.0", 30), ("12.5", 12), ("-7", -7), ("007", 7),
             ("+4", 4), ("-2.9", -2), ("n/a", None), ("NULL", None), ("", None), (".5", None),
             ("1e3", None), ("12.", None), ("2147483647", 2147483647), ("2147483648", None),
             ("-2147483648", -2147483648), ("1 2", None), (None, None)]
DATE_CASES = [("15-07-2023", dt.date(2023, 7, 15)), ("31-02-2023", None), ("2023/07/15", None),
              ("1-2-2023", None), ("31-04-2022", None), ("29-02-2024", dt.date(2024, 2, 29)),
              ("29-02-2023", None), ("31-12-9999", dt.date(9999, 12, 31)), (" 15-07-2023", None),
              ("", None), (None, None)]
MONTH_CASES = [("Apr-21", dt.date(2021, 4, 1)), ("APR 21", dt.date(2021, 4, 1)),
               ("apr/21", dt.date(2021, 4, 1)), ("Apr-2021", dt.date(2020, 4, 1)),
               ("Dec-99", dt.date(2099, 12, 1)), ("Abc-21", None), ("Apr-2", None), ("NULL", None),
               ("Apr-x1", None), (None, None)]
DECIMAL_CASES = [("12.5", 12.5), (" 3 ", 3.0), ("-1", -1.0), (".5", 0.5), ("7.", 7.0), ("", None),
                 ("abc", None), ("1e3", None), (None, None)]


@pytest.fixture(params=["true", "false"], ids=["ansi", "non-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("reading,cases", [
    (lenient_int, INT_CASES), (strict_date, DATE_CASES), (month_label_date, MONTH_CASES),
    (decimal_reading, DECIMAL_CASES)], ids=["int", "date", "month", "decimal"])
def test_readings(spark, ansi, reading, cases):
    df = spark.createDataFrame([(raw,) for raw, _ in cases], "raw string")
    got = [r[0] for r in df.select(reading(F.col("raw"))).collect()]
    assert got == [want for _, want in cases]


def test_defaults(spark, ansi):
    df = spark.createDataFrame(
        [("NULL", None, None, None, None), (None, 3, 4, dt.date(2024, 1, 1), 1.5),
         ("null", None, None, None, None), ("", None, None, None, None)],
        "s string, i int, b bigint, d date, x double")
    got = [tuple(r) for r in default_nulls(df).collect()]
    assert got == [("UNK", -1, 0, dt.date(2999, 12, 31), 0.0), ("UNK", 3, 4, dt.date(2024, 1, 1), 1.5),
                   ("null", -1, 0, dt.date(2999, 12, 31), 0.0), ("", -1, 0, dt.date(2999, 12, 31), 0.0)]


def test_header_rule():
    assert normalize_header("  Sales Org  Code ") == "sales_org__code"
    assert normalize_header("TL_CODE") == "tl_code"
    assert normalize_header("Ünit Price") == "ünit_price"
    assert normalize_header("a.b-c") == "a.b-c"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    from tierforge.plans import profiling
    plan = _plan(profiling.cast_integers(spark, sf0001))
    assert "ReadSchema: struct<VolumeActualCase:string>" in plan


def test_late_rows_report_orders_only_batches(spark, sf0001):
    plan = _plan(loads.late_rows_report(spark, sf0001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
