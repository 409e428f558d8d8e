"""Silver layer: conformed, defaulted and keyed dimensions.

Each builder reads one raw table (the latest extract where the table is a
series of snapshots), applies the table's typed readings and defaults, and
numbers the rows with a dense surrogate key in the table's key order. Audit
columns or an active flag follow the source columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.audit import DEFAULT_ACTOR, DEFAULT_RUN_TS, add_active_flag, add_audit_columns
from ..operators.conform import conform
from ..operators.keys import assign_keys
from ..sources.extracts import latest_extract
from ..sources.readers import read_source
from .specs import RAW_COLUMNS, SPECS, TableSpec, conformed_select_sql


def conform_dimension(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed and defaulted rows of a dimension, without key or audit columns."""
    if spec.latest_extract:
        raw = latest_extract(raw, _column(raw, "extracted_at"))
    return conform(raw, spec.rule)


def key_dimension(conformed: DataFrame, spec: TableSpec, run_ts: dt.datetime = DEFAULT_RUN_TS,
                  actor: str = DEFAULT_ACTOR, start: int = 1) -> DataFrame:
    """Number a conformed dimension and add its audit columns or flag."""
    keyed = assign_keys(conformed, spec.key, list(spec.key_order), start=start)
    if spec.audit:
        keyed = add_audit_columns(keyed, run_ts, actor)
    if spec.active_flag:
        keyed = add_active_flag(keyed)
    return keyed


def silver_dimension(raw: DataFrame, spec: TableSpec, run_ts: dt.datetime = DEFAULT_RUN_TS,
                     actor: str = DEFAULT_ACTOR) -> DataFrame:
    """The silver form of one dimension from its raw table."""
    return key_dimension(conform_dimension(raw, spec), spec, run_ts, actor)


def silver_table(spark: SparkSession, src_dir: str, name: str,
                 run_ts: dt.datetime = DEFAULT_RUN_TS, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Read raw table ``name`` under ``src_dir`` and return its silver form."""
    return silver_dimension(read_source(spark, src_dir, name), SPECS[name], run_ts, actor)


def _column(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise KeyError(name)


def silver_company_master(spark: SparkSession, src_dir: str) -> DataFrame:
    """Company table: defaults, audit columns, key in company-code order."""
    return silver_table(spark, src_dir, "company_master")


def silver_geography_master(spark: SparkSession, src_dir: str) -> DataFrame:
    """Geography: defaults and a key in (state, country) order."""
    return silver_table(spark, src_dir, "geography_master")


def silver_plant_master(spark: SparkSession, src_dir: str) -> DataFrame:
    """Plants: integer company code, defaults, audit columns, key by plant code."""
    return silver_table(spark, src_dir, "plant_master")


def silver_product_master(spark: SparkSession, src_dir: str) -> DataFrame:
    """Latest product extract: integer SKU, case and factor; key by SKU."""
    return silver_table(spark, src_dir, "product_master")


def silver_competitor_product_master(spark: SparkSession, src_dir: str) -> DataFrame:
    """Competitor SKUs: integer SKU, defaults, audit columns, key by SKU."""
    return silver_table(spark, src_dir, "competitor_product_master")


def silver_customer_master(spark: SparkSession, src_dir: str) -> DataFrame:
    """Latest distributor extract: integer division, credit days, post code."""
    return silver_table(spark, src_dir, "customer_master")


def silver_outlet_master(spark: SparkSession, src_dir: str) -> DataFrame:
    """Latest outlet extract: integer keys and flag, is_active = 1."""
    return silver_table(spark, src_dir, "outlet_master")


def silver_activation_mapping(spark: SparkSession, src_dir: str) -> DataFrame:
    """Activation periods: day-first dates, integer flag, key over all columns."""
    return silver_table(spark, src_dir, "activation_mapping")


def silver_sales_org_tl(spark: SparkSession, src_dir: str) -> DataFrame:
    """Team-leader territories: integer codes and norms, day-first dates."""
    return silver_table(spark, src_dir, "sales_org_tl")


def silver_sales_org_tse(spark: SparkSession, src_dir: str) -> DataFrame:
    """Sales-executive territories: integer codes and norms, day-first dates."""
    return silver_table(spark, src_dir, "sales_org_tse")


def _silver_sql(table: str) -> str:
    from ..functions import sqltext as q
    spec = SPECS[table]
    cols = [raw.lower() for raw, _ in RAW_COLUMNS[table]]
    order = list(spec.key_order) + [c for c in cols if c not in spec.key_order]
    order_sql = ", ".join(f"{c} ASC NULLS FIRST" for c in order)
    extra = ""
    if spec.audit:
        extra = (f", {q.RUN_TS_SQL} AS created_at, 'loader' AS created_by, "
                 "CAST(NULL AS TIMESTAMPTZ) AS updated_at")
    if spec.active_flag:
        extra = ", 1 AS is_active"
    return (f"SELECT CAST(row_number() OVER (ORDER BY {order_sql}) AS BIGINT) AS {spec.key}, "
            f"{', '.join(cols)}{extra} FROM ({conformed_select_sql(table)}) AS c")


SILVER_COMPANY_MASTER_SQL = _silver_sql("company_master")
SILVER_GEOGRAPHY_MASTER_SQL = _silver_sql("geography_master")
SILVER_PLANT_MASTER_SQL = _silver_sql("plant_master")
SILVER_PRODUCT_MASTER_SQL = _silver_sql("product_master")
SILVER_COMPETITOR_PRODUCT_MASTER_SQL = _silver_sql("competitor_product_master")
SILVER_CUSTOMER_MASTER_SQL = _silver_sql("customer_master")
SILVER_OUTLET_MASTER_SQL = _silver_sql("outlet_master")
SILVER_ACTIVATION_MAPPING_SQL = _silver_sql("activation_mapping")
SILVER_SALES_ORG_TL_SQL = _silver_sql("sales_org_tl")
SILVER_SALES_ORG_TSE_SQL = _silver_sql("sales_org_tse")
