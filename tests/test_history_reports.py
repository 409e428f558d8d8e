"""History, feed and refresh queries against plain replays of the extracts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from tierforge.plans import gold, history, loads
from tierforge.plans.specs import SPECS
from tierforge.sources.readers import read_source

from .oracle import assert_same, normalized


@pytest.fixture(params=["sf0.001", "odd"])
def src(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _extracts(spark, src: str, name: str) -> list[tuple[dt.date, dict]]:
    """Extract dates in order, each with its rows by business key."""
    found: dict[dt.date, dict] = defaultdict(dict)
    for r in history.table_appearances(spark, src, name).collect():
        found[r.extract_date][r[SPECS[name].business_key[0]]] = r
    return sorted(found.items())


def test_customers_as_of_a_moment(spark, src):
    versions = history.scd2_dates_customer_master(spark, src).collect()
    for at in (dt.datetime(2023, 12, 31), dt.datetime(2024, 2, 1, 6, 30), dt.datetime(2024, 2, 15)):
        got = history.customer_master_as_of(spark, src, at).collect()
        want = [r for r in versions if r.start_date <= at < r.end_date]
        assert normalized(map(tuple, got)) == normalized(map(tuple, want))


def test_sales_lines_find_the_version_of_their_arrival(spark, src):
    versions = defaultdict(list)
    for r in history.scd2_dates_customer_master(spark, src).collect():
        versions[r.customercode].append(r)
    first = min(r.start_date for rows in versions.values() for r in rows)
    want = []
    for r in read_source(spark, src, "primary_sales_actuals").collect():
        if r.extracted_at >= first:
            key = [v.customer_master_key for v in versions[r.CustomerCode] if v.start_date <= r.extracted_at < v.end_date]
            want.append((r.InvoiceNo, r.CustomerCode, r.extracted_at, key[0] if key else None))
    assert normalized(map(tuple, history.fact_actuals_point_in_time(spark, src).collect())) == normalized(want)


def test_customer_feed_and_churn(spark, src):
    columns = [c for c in history.table_appearances(spark, src, "customer_master").columns
               if c not in ("extract_date", "load_ts")]

    def values(row, skip=()) -> tuple:
        return tuple(row[c] for c in columns if c not in skip)
    extracts, want = _extracts(spark, src, "customer_master"), []
    for (_, old), (day, new) in zip(extracts, extracts[1:]):
        for code in old.keys() | new.keys():
            if code not in old:
                want.append(("insert", day, *values(new[code])))
            elif code not in new:
                want.append(("delete", day, *values(old[code])))
            elif values(old[code], ["extracted_at"]) != values(new[code], ["extracted_at"]):
                want += [("update_before", day, *values(old[code])), ("update_after", day, *values(new[code]))]
    assert normalized(map(tuple, history.change_feed_customer(spark, src).collect())) == normalized(want)

    want = []
    for name in history.CHURN_TABLES:
        spec, extracts = SPECS[name], _extracts(spark, src, name)
        for (_, old), (day, new) in zip(extracts, extracts[1:]):
            both = [(old[k], new[k]) for k in old.keys() & new.keys()]
            tracked = [any(a[c] != b[c] for c in spec.tracked) for a, b in both]
            other = [any(a[c] != b[c] for c in a.asDict() if c not in ("extracted_at", "extract_date", "load_ts"))
                     for a, b in both]
            want.append((name, day, len(new.keys() - old.keys()), len(old.keys() - new.keys()), sum(tracked),
                         sum(o and not t for o, t in zip(other, tracked))))
    assert normalized(map(tuple, history.extract_churn_summary(spark, src).collect())) == normalized(want)


def test_refreshed_states_keep_their_keys(spark, src):
    extracts: dict[dt.date, set] = defaultdict(set)
    for r in read_source(spark, src, "geography_extracts").collect():
        extracts[r.extracted_at.date()].add(tuple("UNK" if v in (None, "NULL") else v for v in tuple(r)[:-1]))
    keys: dict[tuple, int] = {}
    for _, rows in sorted(extracts.items()):
        for row in sorted(rows, key=lambda r: (r[0], r[2])):
            keys.setdefault((row[0], row[2]), len(keys) + 1)
    want = [(keys[row[0], row[2]], *row) for row in extracts[max(extracts)]]
    assert normalized(map(tuple, gold.full_refresh_replay(spark, src).collect())) == normalized(want)


def test_plan_without_its_latest_period(spark, src):
    sql = f"WITH f AS ({loads.FACT_PLAN_SQL}) SELECT * FROM f WHERE month <> (SELECT max(month) FROM f)"
    assert_same(loads.plan_drop_latest_period(spark, src), sql, src)
