"""The daily replay's sources, and the fast readings of text that its loads rely on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tierforge.functions.casts import lenient_int, strict_date
from tierforge.plans import gold
from tierforge.plans.specs import ALL_SOURCES, FACTS, RAW_COLUMNS


def _at(day: int, hour: int = 0, micros: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, 0, 0, micros, dt.timezone.utc)


def _write_sources(spark, folder, arrivals: dict[str, list]) -> None:
    """Made-up tables: each row has its number in the first text column and an arrival time."""
    for name in ALL_SOURCES:
        columns = [(raw, "timestamp" if kind == "t" else "bigint" if kind == "b" else "string")
                   for raw, kind in RAW_COLUMNS[name]]
        text = next(raw for raw, kind in columns if kind == "string")
        rows = [tuple(str(i) if raw == text else at if kind == "timestamp" else None for raw, kind in columns)
                for i, at in enumerate(arrivals.get(name, []))]
        spark.createDataFrame(rows, ", ".join(f"`{raw}` {kind}" for raw, kind in columns)).write.parquet(
            f"{folder}/{name}.parquet")


def test_each_day_has_its_own_facts_and_reads_no_others(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_sources(spark, src, {
        "customer_master": [_at(2), _at(5, 3), _at(9)],
        "primary_sales_actuals": [_at(1), dt.datetime(2024, 1, 2, 23, 59, 59, 999999, dt.timezone.utc), _at(3),
                                  _at(3), _at(5, 23), _at(6), _at(12, 1), None],
        "primary_sales_plan_aop": [_at(1), _at(2, 5)],
    })
    found = {}
    for day, sources in gold.daily_sources(spark, src, str(tmp_path / "arrivals")):
        assert list(sources) == ALL_SOURCES
        found[day.day] = [sorted(r[0] for r in sources[name].select(RAW_COLUMNS[name][0][0]).collect())
                          for name in ("customer_master", "primary_sales_actuals", "primary_sales_plan_aop")]
        for name in FACTS:
            assert sources[name].columns == [raw for raw, _ in RAW_COLUMNS[name]]
            if day.day > 2:
                assert not [f for f in sources[name].inputFiles() if "/src/" in f]
    assert found == {2: [["0"], ["0", "1"], ["0", "1"]], 5: [["0", "1"], ["2", "3", "4"], []],
                     9: [["0", "1", "2"], ["5"], []], 12: [["0", "1", "2"], ["6"], []]}


def test_integers_read_alike_with_and_without_pattern(spark):
    want = {"7": 7, "007": 7, " 12 ": 12, "+3": 3, "-4": -4, "5.9": 5, "-5.9": -5, "2147483647": 2147483647,
            "2147483648": None, "": None, " ": None, "5.": None, "\t5": None, "5\n": None, "1e3": None, "٣": None}
    rows = spark.createDataFrame([(t,) for t in [*want, None]], "t string").select("t", lenient_int("t").alias("i"))
    assert {r.t: r.i for r in rows.collect()} == want | {None: None}


def test_dates_read_as_by_their_format(spark):
    two = [f"{n:02d}" for n in range(40)]
    texts = spark.createDataFrame([(d, m) for d in two for m in two[:15]], "d string, m string").crossJoin(
        spark.createDataFrame([(y,) for y in ("0000", "0001", "1500", "1582", "1900", "2023", "2024", "9999")], "y string"))
    read = texts.select(F.concat_ws("-", "d", "m", "y").alias("t")).select(
        strict_date("t").alias("date"), F.try_to_date("t", "dd-MM-yyyy").alias("by_format"))
    assert read.where(~F.col("date").eqNullSafe(F.col("by_format"))).count() == 0
    assert read.where("date IS NOT NULL").count() == 8 * 365 + 2
    odd = spark.createDataFrame([(t,) for t in ("1-2-2020", " 01-02-2020", "01-02-2020\n", "01-02-20201", "")], "t string")
    assert odd.where(strict_date("t").isNotNull()).count() == 0
