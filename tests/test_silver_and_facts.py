"""Silver dimensions and keyed facts agree with their reference SQL."""

from __future__ import annotations

import pytest

from tierforge.plans import facts, silver

from .oracle import assert_same

CASES = [
    ("silver_company_master", silver.SILVER_COMPANY_MASTER_SQL),
    ("silver_geography_master", silver.SILVER_GEOGRAPHY_MASTER_SQL),
    ("silver_plant_master", silver.SILVER_PLANT_MASTER_SQL),
    ("silver_product_master", silver.SILVER_PRODUCT_MASTER_SQL),
    ("silver_competitor_product_master", silver.SILVER_COMPETITOR_PRODUCT_MASTER_SQL),
    ("silver_customer_master", silver.SILVER_CUSTOMER_MASTER_SQL),
    ("silver_outlet_master", silver.SILVER_OUTLET_MASTER_SQL),
    ("silver_activation_mapping", silver.SILVER_ACTIVATION_MAPPING_SQL),
    ("silver_sales_org_tl", silver.SILVER_SALES_ORG_TL_SQL),
    ("silver_sales_org_tse", silver.SILVER_SALES_ORG_TSE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_silver_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(silver, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_silver_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(silver, name)(spark, odd), sql, odd)


def test_fact_actuals_matches_sql(spark, sf001):
    assert_same(facts.fact_actuals(spark, sf001), facts.FACT_ACTUALS_SQL, sf001)


def test_fact_plan_matches_sql(spark, sf001):
    assert_same(facts.fact_plan(spark, sf001), facts.FACT_PLAN_SQL, sf001)


def test_facts_on_odd_rows(spark, odd):
    assert_same(facts.fact_actuals(spark, odd), facts.FACT_ACTUALS_SQL, odd)
    assert_same(facts.fact_plan(spark, odd), facts.FACT_PLAN_SQL, odd)
