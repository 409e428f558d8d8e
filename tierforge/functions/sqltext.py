"""The library's readings written as DuckDB SQL text.

Reference SQL beside each query restates what the query returns in plain
SQL over the raw tables; these helpers keep the readings identical to the
column expressions in :mod:`tierforge.functions.casts`.
"""

from __future__ import annotations

UNKNOWN_DATE_SQL = "DATE '2999-12-31'"
RUN_TS_SQL = "TIMESTAMPTZ '2024-04-02 00:00:00+00'"


def lenient_int_sql(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract(trim({x}), '^([+-]?[0-9]+)', 1) AS INTEGER) END)")


def strict_date_sql(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%d-%m-%Y') AS DATE) END)")


def month_label_sql(x: str) -> str:
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    pos = f"list_position({months}, lower(substr({x}, 1, 3)))"
    yy = f"substr({x}, 5, 2)"
    return (f"(CASE WHEN length({x}) >= 6 AND {pos} > 0 AND regexp_full_match({yy}, '[0-9]{{2}}') "
            f"THEN make_date(2000 + CAST({yy} AS INTEGER), {pos}, 1) END)")


def text_default_sql(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} = 'NULL' THEN 'UNK' ELSE {x} END)"


def int_default_sql(expr: str) -> str:
    return f"COALESCE({expr}, -1)"


def date_default_sql(expr: str) -> str:
    return f"COALESCE({expr}, {UNKNOWN_DATE_SQL})"


def utc_date_sql(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"
