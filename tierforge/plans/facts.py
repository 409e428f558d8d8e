"""Facts: conformed sales rows keyed against the silver dimensions.

The actuals take five dimension keys and the plan two. Every fact row is
kept: a lookup miss leaves a NULL key and several matching dimension rows
give the smallest key (see :mod:`tierforge.operators.lookup`).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession

from ..functions.audit import DEFAULT_RUN_TS, add_load_time
from ..operators.conform import conform
from ..functions.casts import month_start
from ..operators.lookup import attach_keys
from ..session import scratch_path
from ..sources.readers import read_source
from ..sources.warehouse import Warehouse
from .silver import silver_table
from .specs import SPECS, conformed_select_sql

ACTUALS_TABLE = "primary_sales_actuals"
# Month column the stored actuals fact is partitioned by.
ACTUALS_PARTITION = "transaction_month"

# (dimension, fact column -> dimension column pairs, key name) for each fact.
ACTUALS_LOOKUPS = [
    ("geography_master", [("statecode", "statecode"), ("countrycode", "countrycode")],
     "geography_master_key"),
    ("company_master", [("companycode", "companycode")], "company_master_key"),
    ("customer_master", [("customercode", "customercode")], "customer_master_key"),
    ("product_master", [("skucode", "skucode")], "product_master_key"),
    ("plant_master", [("plantcode", "plantcode")], "plant_master_key"),
]
PLAN_LOOKUPS = [
    ("geography_master", [("statecode", "statecode")], "geography_master_key"),
    ("product_master", [("skucode", "skucode"), ("brandcode", "brandcode")],
     "product_master_key"),
]


def conform_actuals(raw: DataFrame) -> DataFrame:
    """Typed and defaulted actuals rows, one per raw row."""
    return conform(raw, SPECS["primary_sales_actuals"].rule)


def conform_plan(raw: DataFrame) -> DataFrame:
    """Typed and defaulted plan rows (month label read, quantity dropped)."""
    return conform(raw, SPECS["primary_sales_plan_aop"].rule)


def key_fact(conformed: DataFrame, dims: dict[str, DataFrame], lookups,
             run_ts: dt.datetime | Column = DEFAULT_RUN_TS) -> DataFrame:
    """Attach each lookup's key, keys first, then the load time."""
    source_cols = conformed.columns
    keyed = attach_keys(conformed, [(dims[dim_name], pairs, key, key)
                                    for dim_name, pairs, key in lookups])
    keyed = keyed.select(*[k for _, _, k in lookups], *source_cols)
    return add_load_time(keyed, run_ts)


def silver_dims(spark: SparkSession, src_dir: str, names) -> dict[str, DataFrame]:
    """The silver form of the named dimensions, read from ``src_dir``.

    Keying a dimension runs a few small jobs; the dimensions are
    independent, so they are keyed concurrently.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        frames = list(pool.map(lambda n: silver_table(spark, src_dir, n), names))
    return dict(zip(names, frames))


def build_fact_actuals(spark: SparkSession, src_dir: str,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every actuals row with geography, company, customer, product and plant keys."""
    dims = silver_dims(spark, src_dir, [d for d, _, _ in ACTUALS_LOOKUPS])
    rows = conform_actuals(read_source(spark, src_dir, "primary_sales_actuals"))
    return key_fact(rows, dims, ACTUALS_LOOKUPS, run_ts)


def fact_actuals(spark: SparkSession, src_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                 warehouse_root: str | None = None) -> DataFrame:
    """The keyed actuals fact, stored partitioned by transaction month; returns the stored rows.

    Nothing is rejected: a lookup miss stays a NULL key. Partitioning by
    month lets later loads and reports prune to the months they touch.
    """
    keyed = build_fact_actuals(spark, src_dir, run_ts)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    wh.overwrite(ACTUALS_TABLE, keyed.withColumn(ACTUALS_PARTITION, month_start("transactiondate")),
                 [ACTUALS_PARTITION])
    return wh.read(ACTUALS_TABLE).select(*keyed.columns)


def fact_plan(spark: SparkSession, src_dir: str,
              run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every plan row with month dates and geography and product keys."""
    dims = silver_dims(spark, src_dir, [d for d, _, _ in PLAN_LOOKUPS])
    rows = conform_plan(read_source(spark, src_dir, "primary_sales_plan_aop"))
    return key_fact(rows, dims, PLAN_LOOKUPS, run_ts)


def fact_sql(fact: str, lookups, extra_cols: str, source: str | None = None,
             created: str | None = None) -> str:
    """DuckDB SQL of a keyed fact; ``source`` replaces its raw table, ``created`` its load time."""
    from ..functions import sqltext as q
    from .silver import _silver_sql
    conformed = conformed_select_sql(fact, source)
    ctes = [f"f AS ({conformed})"]
    joins, keys = [], []
    for i, (dim, pairs, key) in enumerate(lookups):
        dim_cols = ", ".join(d for _, d in pairs)
        ctes.append(f"d{i} AS (SELECT {dim_cols}, min({dim}_key) AS {key} "
                    f"FROM ({_silver_sql(dim)}) AS s GROUP BY {dim_cols})")
        cond = " AND ".join(f"f.{fc} = d{i}.{dc}" for fc, dc in pairs)
        joins.append(f"LEFT JOIN d{i} ON {cond}")
        keys.append(f"d{i}.{key}")
    return (f"WITH {', '.join(ctes)} SELECT {', '.join(keys)}, {extra_cols}, "
            f"{created or q.RUN_TS_SQL} AS created_timestamp FROM f {' '.join(joins)}")


ACTUALS_COLUMNS_SQL = (
    "f.invoiceno, f.statecode, f.countrycode, f.companycode, f.customercode, f.skucode, "
    "f.plantcode, f.distributionchannel, f.division, f.volumeactualcase, f.transactiondate, "
    "f.extracted_at")
FACT_ACTUALS_SQL = fact_sql("primary_sales_actuals", ACTUALS_LOOKUPS, ACTUALS_COLUMNS_SQL)
FACT_PLAN_SQL = fact_sql(
    "primary_sales_plan_aop", PLAN_LOOKUPS, "f.statecode, f.skucode, f.brandcode, f.month, f.extracted_at")
