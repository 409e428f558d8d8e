"""What changes between extracts, on hand-worked rows and against SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tierforge.plans import history

from .oracle import duckdb_rows, normalized


def test_changed_rows_of_products(spark, tmp_path):
    def row(sku: str, segment: str | None, month: int, hour: int = 6) -> tuple:
        return (sku, "Cola", "B1", "12", "4.5", segment, "Soft", dt.datetime(2024, month, 1, hour))
    rows = [row("10", "A", 1), row("10 ", "B", 2), row("10", "B", 3),       # changes once
            row("11", None, 1), row("11", "NULL", 2), row("11", "C", 3),    # two ways to say nothing, then a value
            row("12", "A", 1), row("12", "D", 3),                           # missing in between: no pair to compare
            row("13", "A", 2), row("13", "A", 2), row("13", "a", 3)]        # repeated row; case counts
    spark.createDataFrame(rows, (
        "SKUCode string, SKUName string, BrandCode string, CaseConfig string, ConversionFactor string, "
        "ReportingSegment string, Category string, extracted_at timestamp")).write.parquet(
            str(tmp_path / "product_master.parquet"))
    found = {tuple(r) for r in history.changed_rows_product(spark, str(tmp_path)).collect()}
    february, march = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    changed = {r for r in found if r[0] != 11}
    assert changed == {(10, february, "A", "B"), (13, march, "A", "a")}
    assert (11, march) in {r[:2] for r in found}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_business_keys(spark, folder):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = []
    for table, key in (("customer_master", "CustomerCode"), ("outlet_master", "OUTLET_CODE")):
        want += duckdb_rows(
            f"SELECT '{table}', CAST(extracted_at AS DATE) AS d, {key}, count(*), sum(n)::BIGINT "
            f"FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY d, {key} HAVING count(*) > 1", src)[1]
    found = history.duplicate_business_keys(spark, src).where("table_name <> 'product_master'").collect()
    assert want and normalized(tuple(r) for r in found) == normalized(want)
