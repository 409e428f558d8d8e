"""Extracts in any order of arrival give the history of their date order."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tierforge.operators.control import CONTROL_LOG
from tierforge.operators.late_extracts import merge_extracts, version_history
from tierforge.plans import history
from tierforge.sources.warehouse import Warehouse

from .oracle import normalized

ROWS = "code string, name string, tracked string, extracted_at timestamp, extract_date date, load_ts timestamp"


def _extract(rng: random.Random, day: int) -> list[tuple]:
    """A made-up extract: keys come and go, values change and change back."""
    at = dt.datetime(2024, 1, day, 6)
    return [(f"k{k}", f"n{rng.randint(0, 1)}", rng.choice(["a", "b", None]), at, at.date(), at)
            for k in range(6) if rng.random() < 0.8]


def _replayed(extracts: dict[int, list[tuple]]) -> list[tuple]:
    out: dict[str, list[list]] = {}
    for day in sorted(extracts):
        for code, name, tracked, _, _, at in extracts[day]:
            held = out.setdefault(code, [])
            if not held or held[-1][2] != tracked:
                held.append([code, name, tracked, at])
    end = dt.datetime(9999, 12, 31)
    return [(*row, nxt[3] if nxt else end, nxt is None)
            for held in out.values() for row, nxt in zip(held, [*held[1:], None])]


@pytest.mark.parametrize("seed", range(3))
def test_any_order_of_random_extracts(spark, seed):
    rng = random.Random(seed)
    extracts = {day: _extract(rng, day) for day in range(1, 7)}
    days = rng.sample(list(extracts), 6)
    known, arrived = None, {}
    for day in [*days, days[2]]:
        known = merge_extracts(known, spark.createDataFrame(extracts[day], ROWS)).checkpoint()
        arrived[day] = extracts[day]
        got = version_history(known, ["code"], ["tracked"]).drop("extracted_at")
        assert normalized(map(tuple, got.collect())) == normalized(_replayed(arrived))
    # A corrected delivery replaces the extract of its date.
    extracts[3] = _extract(rng, 3)
    known = merge_extracts(known, spark.createDataFrame(extracts[3], ROWS))
    got = version_history(known, ["code"], ["tracked"]).drop("extracted_at")
    assert normalized(map(tuple, got.collect())) == normalized(_replayed(extracts))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_histories_equal_the_loaders_in_date_order(spark, folder, tmp_path):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = history.scd2_late_extracts(spark, src, warehouse_root=str(tmp_path / "wh")).cache()
    customers = history.scd2_dates_customer_master(spark, src).select(
        "customercode", "start_date", "end_date", "customername", "address1", "address2", "address3")
    columns = ["business_key", "valid_from", "valid_to", "entity_name"]
    mine = got.where("table_name = 'customer_master'").select(*columns, "address1", "address2", "address3")
    assert normalized(map(tuple, mine.collect())) == normalized(map(tuple, customers.collect()))
    outlets = history.scd2_flag_outlet_master(spark, src).select(
        "outlet_code", "version_load", F.col("is_active") == 1, "outlet_name", "outlet_status", "owner_code", "owner_name")
    mine = got.where("table_name = 'outlet_master'").select(
        "business_key", "valid_from", "is_current", "entity_name", "outlet_status", "owner_code", "owner_name")
    assert normalized(map(tuple, mine.collect())) == normalized(map(tuple, outlets.collect()))
    log = Warehouse(spark, str(tmp_path / "wh")).read(CONTROL_LOG)
    assert {tuple(r) for r in log.groupBy("table_name").agg(F.sum("records_processed")).collect()} == {
        tuple(r) for r in got.groupBy("table_name").count().collect()}
    assert log.count() == 8

    def shuffled(dates: list[dt.date]) -> list[dt.date]:
        return [*sorted(dates)[::-1], dates[0]]
    again = history.scd2_late_extracts(spark, src, shuffled)
    assert normalized(map(tuple, again.collect())) == normalized(map(tuple, got.collect()))
