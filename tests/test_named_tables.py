"""Tables read by name: replaced, grown, bucketed, emptied and dropped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tierforge.operators.lookup import join_bucketed
from tierforge.plans import gold
from tierforge.sources.warehouse import Warehouse

from .oracle import assert_same, normalized


def test_name_follows_a_replaced_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), "named_replace")
    held = []
    for value in (1, 2, 3):
        wh.overwrite("t", spark.createDataFrame([(value, "a")] * value, "v int, part string"), ["part"])
        assert spark.table("named_replace.t").select("v").distinct().collect() == [(value,)]
        held.append(spark.table("named_replace.t"))
    # Readers that began before a replacement go on with what they had.
    assert [h.count() for h in held] == [1, 2, 3]
    wh.overwrite("t", wh.read("t").unionByName(wh.read("t")), ["part"])
    assert spark.table("named_replace.t").count() == 6


def test_appends_with_other_columns(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), "named_grow")
    wh.append("t", spark.createDataFrame([(1, "a", 1)], "id int, name string, part int"), ["part"])
    wh.append("t", spark.createDataFrame([(2, 2**40, 2.5)], "part int, ID bigint, share float"), ["part"])
    wh.append("t", spark.createDataFrame([("c", 3, 3, 0.1)], "name string, id smallint, part int, share double"), ["part"])
    want = normalized([(1, "a", None, 1), (2**40, None, 2.5, 2), (3, "c", 0.1, 3)])
    for table in (wh.read("t"), spark.table("named_grow.t"), Warehouse(spark, str(tmp_path / "wh")).read("t")):
        assert table.dtypes == [("id", "bigint"), ("name", "string"), ("share", "double"), ("part", "int")]
        assert normalized(map(tuple, table.collect())) == want
    with pytest.raises(ValueError, match="name"):
        wh.append("t", spark.createDataFrame([(1,)], "name int"))
    assert wh.read("t").count() == 3


def test_truncate_and_drop(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), "named_drop")
    rows = spark.range(40).select("id", (F.col("id") % 3).alias("part"))
    wh.overwrite("t", rows, ["part"], "id", 4)
    reader = spark.table("named_drop.t")
    wh.truncate("t")
    assert wh.read("t").count() == spark.table("named_drop.t").count() == 0
    wh.append("t", rows, ["part"])
    assert spark.table("named_drop.t").count() == 40
    wh.drop("t")
    assert not wh.exists("t") and not spark.catalog.tableExists("named_drop.t") and reader.count() == 40
    wh.append("t", rows)
    assert spark.table("named_drop.t").count() == 40


def test_tables_can_be_named_later(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "wh")).overwrite("t", spark.range(3))
    Warehouse(spark, str(tmp_path / "wh"), "named_later").publish()
    assert spark.table("named_later.t").count() == 3


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_bucketed_lookup_does_not_shuffle(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), "named_buckets")
    # Code 7 has a third of all lines; some have no code or one without a master row.
    codes = [7] * 300 + [i % 60 for i in range(600)] + [None] * 20
    fact = spark.createDataFrame(list(enumerate(codes)), "line int, code int")
    dimension = {i: f"name {i}" for i in range(50)}
    wh.overwrite("fact", fact, bucket_by="code", buckets=8)
    wh.overwrite("dim", spark.createDataFrame(list(dimension.items()), "code int, name string"), bucket_by="code", buckets=8)
    joined = join_bucketed(spark, "named_buckets.fact", spark.table("named_buckets.dim"), "code", 8)
    assert not _exchanges(joined) and "BroadcastExchange" in joined._jdf.queryExecution().executedPlan().toString()
    want = normalized((code, line, dimension.get(code)) for line, code in enumerate(codes))
    assert normalized(map(tuple, joined.select("code", "line", "name").collect())) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cases_on_credit(spark, folder):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(gold.cases_on_credit(spark, src), gold.CASES_ON_CREDIT_SQL, src)
