"""Malformed, moving and widening sheets lose no line. The sheets are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tierforge.operators.conform import ConformRule
from tierforge.plans.sheet_lines import REPORT, load_sheet, sheet_rows
from tierforge.sources.warehouse import Warehouse

RULE = ConformRule(ints=("norm",), longs=("code",), dates=("start",))
FIRST = ['"1","Ann, ""A"" B","01-02-2024"', '2,,"32-01-2024"', '"3","short"', '"4","long","01-02-2024",',
         '"5","open","01-02-2024', '"6,"open","01-02-2024"', "", '"x","","NULL"', '"3","short"']
# A norm beyond 32 bits is unreadable; a code is not.
SECOND = ['"01-03-2024","88000000001","5",Eve', '"01-03-2024","7.0","88000000001",Eve', '"01-03-2024",,"-1",""', ",,,,", '"","","",""']


def test_no_line_is_lost(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def lines(texts: list[str]):
        return spark.createDataFrame([(t,) for t in texts], "line string")
    load_sheet(wh, "people", 1, lines(FIRST), ["CODE", "Name", "Start"], RULE)
    assert dict(wh.read("people").dtypes)["code"] == "int"
    load_sheet(wh, "people", 2, lines(SECOND), ["Start", "Norm", "Code", "Name"], RULE)
    load_sheet(wh, "people", 3, lines([]), ["Code"], RULE)
    got = sheet_rows(wh, "people", RULE)
    assert dict(got.dtypes)["code"] == "bigint" and dict(got.dtypes)["norm"] == "int"
    day, unknown = dt.date(2024, 2, 1), dt.date(2999, 12, 31)
    good = {(1, 1, 'Ann, "A" B', day, -1), (1, 2, "UNK", unknown, -1), (1, 0, "", unknown, -1),
            (2, 88000000001, "Eve", dt.date(2024, 3, 1), 7), (2, 5, "Eve", dt.date(2024, 3, 1), -1), (2, -1, "", dt.date(2024, 3, 1), -1), (2, 0, "", unknown, -1)}
    rows = got.select("sheet", "problem", "rejected_line", "code", "name", "start", "norm").collect()
    assert {(r.sheet, r.code, r.name, r.start, r.norm) for r in rows if r.problem is None} == good
    bad = sorted((r.sheet, r.problem, r.rejected_line) for r in rows if r.problem is not None)
    assert bad == sorted([(1, "short", FIRST[2]), (1, "short", FIRST[8]), (1, "long", FIRST[3]), (1, "unclosed", FIRST[4]),
                          (1, "unclosed", FIRST[5]), (1, "short", ""), (2, "long", ",,,,")])
    assert len(rows) == len(FIRST) + len(SECOND)
    report = {tuple(r) for r in wh.read(REPORT).select("sheet", "lines", "rejected").collect()}
    assert report == {(1, 9, 6), (2, 5, 1), (3, 0, 0)}
