"""Dense surrogate keys: equal to a row number over the order, whatever the skew or partitioning."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tierforge.operators.keys import assign_keys
from tierforge.operators.ordering import global_running_sum


def _rows():
    rng = random.Random(3)
    # Invented codes; a third of all rows are copies of one row.
    rows = [(f"C{rng.randint(0, 400):04d}", rng.choice(["a", "b", None]), rng.randint(0, 5))
            for _ in range(2000)]
    rows += [("C0001", "hot", 1)] * 1000
    return rows


def test_keys_equal_row_number_and_ignore_partitioning(spark):
    df = spark.createDataFrame(_rows(), "code string, name string, n int")
    order = Window.orderBy(F.col("code").asc_nulls_first(), F.col("name").asc_nulls_first(),
                           F.col("n").asc_nulls_first())
    want = sorted(tuple(r) for r in df.select(F.row_number().over(order).cast("bigint"), "*").collect())
    for shaped in (df, df.repartition(7), df.coalesce(1), df.repartition(3, "name")):
        got = sorted(tuple(r) for r in assign_keys(shaped, "k", ["code"]).collect())
        assert got == want
    start = sorted(r.k for r in assign_keys(df, "k", ["code"], start=101).collect())
    assert start == list(range(101, 101 + df.count()))


def test_global_running_sum_equals_cumulative_sum(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["g1", "g2"]), i, rng.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, i int, w int").repartition(5)
    got = {(r.g, r.i): r.c for r in global_running_sum(df, [F.col("g"), F.col("i")], "w", "c").collect()}
    total = 0
    for g, i, w in sorted(rows):
        total += w
        assert got[(g, i)] == total
