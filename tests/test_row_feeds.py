"""Feeds of tables without a key: old table plus feed is the new table, repeats included."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from tierforge.operators import row_feed
from tierforge.operators.conform import conform
from tierforge.plans import row_feeds
from tierforge.plans.specs import SPECS
from tierforge.sources.warehouse import Warehouse

ROW = "a string, b int, copies_before int"


def _table(rng: random.Random) -> list[tuple]:
    return [(rng.choice(["x", "X", "", None]), rng.choice([1, 2, None]), 0) for _ in range(rng.randint(0, 25))]


@pytest.mark.parametrize("seed", range(4))
def test_old_and_feed_make_new(spark, seed, monkeypatch):
    monkeypatch.setattr(row_feed, "COPIES_AT_ONCE", 2)  # copies are then made in several parts
    rng = random.Random(seed)
    old, new = _table(rng), _table(rng)
    before, after = spark.createDataFrame(old, ROW), spark.createDataFrame(new, ROW)
    feed = row_feed.row_changes(before, after).cache()
    counts = {row: Counter(new)[row] - Counter(old)[row] for row in {*old, *new}}
    assert {(r.a, r.b, 0): r.copies if r.change_type == "insert" else -r.copies for r in feed.collect()} == {
        row: n for row, n in counts.items() if n}
    got = row_feed.apply_changes(before, feed)
    assert Counter(map(tuple, got.collect())) == Counter(new)
    assert Counter(map(tuple, row_feed.apply_changes(got, feed).collect())) == Counter(new)
    assert Counter(map(tuple, row_feed.apply_changes(None, row_feed.row_changes(None, after)).collect())) == Counter(new)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_applied_feed_is_the_last_extract(spark, folder, tmp_path):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = spark.read.parquet(f"{src}/outlet_master.parquet")
    rows: dict[dt.date, Counter] = {}
    for r in conform(raw, SPECS["outlet_master"].rule).collect():
        rows.setdefault(r.extracted_at.date(), Counter())[tuple(r)[:-1]] += 1
    want, last = Counter(), Counter()
    for day in sorted(rows):
        for row in {*rows[day], *last}:
            if more := rows[day][row] - last[row]:
                want[day, "insert" if more > 0 else "delete", abs(more), *row] += 1
        last = rows[day]
    for _ in range(2):
        got = row_feeds.outlet_extract_feed(spark, src, str(tmp_path / "wh"))
        assert Counter(map(tuple, got.collect())) == want
        wh = Warehouse(spark, str(tmp_path / "wh"))
        assert Counter(map(tuple, wh.read("outlet_master").collect())) == last
    assert wh.read(row_feeds.APPLIED).count() == len(rows)
