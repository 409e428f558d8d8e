"""Set-based history equals a loop of per-run merges over the extracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierforge.operators import merge as M
from tierforge.plans import history as Hq
from tierforge.plans.specs import SPECS

from .oracle import normalized


def _replay(spark, src, name, step):
    app = Hq.table_appearances(spark, src, name).cache()
    dates = sorted(r[0] for r in app.select("extract_date").distinct().collect())
    target, outputs = None, []
    for d in dates:
        batch = app.where(F.col("extract_date") == F.lit(d))
        load_ts = batch.agg(F.max("load_ts")).scalar()
        source = batch.drop("extract_date", "load_ts")
        target, extra = step(target, source, load_ts)
        target = target.checkpoint(eager=True)
        if extra is not None:
            outputs.append([tuple(r) for r in extra.collect()])
    return target, outputs


def _same(a, b):
    assert normalized(tuple(r) for r in a.collect()) == normalized(tuple(r) for r in b.collect())


@pytest.fixture(params=["sf0.01", "odd"])
def src(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_type1_replay(spark, src):
    spec = SPECS["product_master"]
    bk, tr, key = list(spec.business_key), list(spec.tracked), spec.key

    def step(target, source, ts):
        events = None if target is None else M.type1_change_events(
            target, source, bk, tr, key, "product_master")
        if events is not None:
            events = events.checkpoint(eager=True)
        return M.merge_type1(target, source, bk, tr, key, ts), events

    final, events = _replay(spark, src, "product_master", step)
    _same(final, Hq.scd1_product_master(spark, src))
    want = normalized(r for batch in events for r in batch)
    got = normalized(tuple(r) for r in Hq.change_events_product_master(spark, src).collect())
    assert got == want


def test_type2_dated_replay(spark, src):
    spec = SPECS["customer_master"]
    bk, tr, key = list(spec.business_key), list(spec.tracked), spec.key
    final, _ = _replay(spark, src, "customer_master",
                       lambda t, s, ts: (M.merge_type2_dated(t, s, bk, tr, key, ts), None))
    _same(final, Hq.scd2_dates_customer_master(spark, src))
    versions = Hq.scd2_dates_customer_master(spark, src)
    open_per_code = versions.where(F.year("end_date") == 9999).groupBy("customercode").count()
    assert open_per_code.where(F.col("count") != 1).count() == 0


def test_stamp_only_replay(spark, src):
    spec = SPECS["customer_master"]
    bk, tr, key = list(spec.business_key), list(spec.tracked), spec.key
    final, _ = _replay(spark, src, "customer_master",
                       lambda t, s, ts: (M.merge_stamp_only(t, s, bk, tr, key, ts), None))
    _same(final, Hq.scd2_stamp_only_customer_master(spark, src))


def test_type2_flag_replay(spark, src):
    spec = SPECS["outlet_master"]
    bk, tr, key = list(spec.business_key), list(spec.tracked), spec.key
    final, _ = _replay(spark, src, "outlet_master",
                       lambda t, s, ts: (M.merge_type2_flagged(t, s, bk, tr, key, ts), None))
    _same(final, Hq.scd2_flag_outlet_master(spark, src))


def test_expire_only_replay(spark, src):
    spec = SPECS["outlet_master"]
    bk, tr, key = list(spec.business_key), list(spec.tracked), spec.key
    final, _ = _replay(spark, src, "outlet_master",
                       lambda t, s, ts: (M.merge_expire_only(t, s, bk, tr, key), None))
    _same(final, Hq.scd2_expire_only_outlet_master(spark, src))


def test_merge_rejects_repeated_keys(spark):
    source = spark.createDataFrame([("A", "x"), ("A", "y")], "code string, name string")
    with pytest.raises(ValueError):
        M.merge_type1(None, source, ["code"], ["name"], "k", F.current_timestamp())


def test_outlet_as_of_equals_replay_up_to_that_moment(spark, src):
    import datetime as dt
    spec = SPECS["outlet_master"]
    bk, tr, key = list(spec.business_key), list(spec.tracked), spec.key
    as_of = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)
    app = Hq.table_appearances(spark, src, "outlet_master").cache()
    upto = app.where(F.col("load_ts") <= F.lit(as_of))
    dates = sorted(r[0] for r in upto.select("extract_date").distinct().collect())
    target = None
    for d in dates:
        batch = upto.where(F.col("extract_date") == F.lit(d))
        ts = batch.agg(F.max("load_ts")).scalar()
        target = M.merge_type2_flagged(target, batch.drop("extract_date", "load_ts"), bk, tr, key,
                                       ts).checkpoint(eager=True)
    want = target.where(F.col("is_active") == 1).drop("is_active")
    got = Hq.outlet_master_as_of(spark, src, as_of)
    _same(got.select(*want.columns), want)


def test_merges_on_built_rows_with_nulls(spark):
    import datetime as dt
    t1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    schema = "code string, seg string, other string"
    first = spark.createDataFrame([("A", None, "x"), ("B", "s1", "y"), ("C", "s2", "z")], schema)
    second = spark.createDataFrame([("A", "s9", "x2"), ("B", "s1", "y2"), ("D", None, "w")], schema)
    # Type 1: a change from NULL counts; untracked columns keep their stored values.
    t = M.merge_type1(None, first, ["code"], ["seg"], "k", t1)
    t = M.merge_type1(t.checkpoint(eager=True), second, ["code"], ["seg"], "k", t2)
    rows = {r.code: r for r in t.collect()}
    assert sorted(rows) == ["A", "B", "C", "D"]
    assert (rows["A"].seg, rows["A"].other, rows["A"].k) == ("s9", "x", 1)
    assert rows["A"].updated_at is not None and rows["B"].updated_at is None
    assert rows["D"].k == 4 and rows["C"].seg == "s2"
    # Type 2 with dates: A gets a second version, B and C keep one, D opens.
    v = M.merge_type2_dated(None, first, ["code"], ["seg"], "k", t1)
    v = M.merge_type2_dated(v.checkpoint(eager=True), second, ["code"], ["seg"], "k", t2)
    versions = sorted((r.code, r.k, r.seg, r.end_date.year) for r in v.collect())
    assert versions == [("A", 1, None, 2024), ("A", 4, "s9", 9999), ("B", 2, "s1", 9999),
                        ("C", 3, "s2", 9999), ("D", 5, None, 9999)]
