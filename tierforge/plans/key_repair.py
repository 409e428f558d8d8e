"""Repair of fact keys that missed when their rows were loaded.

A sales line often arrives before the product or distributor it names is in
any extract. Its key then stays NULL until the first extract that holds the
code, which fills it in; a key once set is never changed.

The stored fact is partitioned by the month its rows were loaded in, and a
repair rewrites only the months in which it fills a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.casts import month_start, utc_date
from ..operators import history as H
from ..operators.lookup import size_checked_broadcast
from ..session import scratch_path
from ..sources.readers import read_source
from ..sources.warehouse import Warehouse
from .facts import ACTUALS_TABLE, conform_actuals
from .history import customer_versions, table_appearances
from .specs import SPECS

LOAD_MONTH = "load_month"
COLUMNS = ["invoiceno", "extracted_at", "skucode", "customercode", "product_master_key",
           "product_keyed_on", "customer_master_key", "customer_keyed_on"]


def product_codes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every product code with its key and the date of the first extract holding it."""
    spec = SPECS["product_master"]
    products = H.scd1_history(table_appearances(spark, src_dir, spec.name), list(spec.business_key),
                              list(spec.tracked), spec.key)
    return products.select(F.col("skucode").alias("__sku"), F.col(spec.key).alias("__product_key"),
                           utc_date("created_at").alias("__product_known"))


def distributor_codes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every distributor version with its validity and the date its code was first seen.

    The first version also stands for the time before it, so it has no start.
    """
    first = F.min("start_date").over(Window.partitionBy("customercode"))
    return customer_versions(spark, src_dir).select(
        F.col("customercode").alias("__customer"), F.col("customer_master_key").alias("__customer_key"),
        F.when(F.col("start_date") > first, F.col("start_date")).alias("__from"),
        F.col("end_date").alias("__to"), utc_date(first).alias("__customer_known"))


def with_known_keys(fact: DataFrame, products: DataFrame, distributors: DataFrame) -> DataFrame:
    """``fact`` with the key each code has by now and the date it was first known."""
    in_force = ((F.col("customercode") == F.col("__customer")) & (F.col("extracted_at") < F.col("__to"))
                & (F.col("__from").isNull() | (F.col("__from") <= F.col("extracted_at"))))
    return (fact.join(size_checked_broadcast(products), F.col("skucode") == F.col("__sku"), "left")
            .join(size_checked_broadcast(distributors), in_force, "left"))


def load_with_keys(wh: Warehouse, rows: DataFrame, products: DataFrame, distributors: DataFrame) -> None:
    """Store the fact with the keys that were known on each row's load date."""
    day = utc_date("extracted_at")
    known = with_known_keys(rows, products, distributors)
    columns = {}
    for name in ("product", "customer"):
        in_time = F.col(f"__{name}_known") <= day
        columns[f"{name}_master_key"] = F.when(in_time, F.col(f"__{name}_key"))
        columns[f"{name}_keyed_on"] = F.when(in_time, day)
    wh.overwrite(ACTUALS_TABLE, known.withColumns(columns | {LOAD_MONTH: month_start(day)})
                 .select(*COLUMNS, LOAD_MONTH), [LOAD_MONTH])


def repair_keys(wh: Warehouse, products: DataFrame, distributors: DataFrame) -> None:
    """Fill the stored fact's missing keys whose codes are known by now.

    The months to rewrite are staged first, so a repair that stops half-way
    is finished by running it again.
    """
    known = with_known_keys(wh.read(ACTUALS_TABLE), products, distributors)
    missed = {n: F.col(f"{n}_master_key").isNull() & F.col(f"__{n}_key").isNotNull()
              for n in ("product", "customer")}
    months = known.where(missed["product"] | missed["customer"]).select(LOAD_MONTH).distinct()
    columns = {}
    for name, fill in missed.items():
        for column, value in ((f"{name}_master_key", f"__{name}_key"), (f"{name}_keyed_on", f"__{name}_known")):
            columns[column] = F.when(fill, F.col(value)).otherwise(F.col(column))
    staged = scratch_path(wh.spark, "repaired")
    (known.withColumns(columns).select(*COLUMNS, LOAD_MONTH)
     .join(F.broadcast(months), known[LOAD_MONTH].eqNullSafe(months[LOAD_MONTH]), "left_semi")
     .write.parquet(staged))
    wh.overwrite_partitions(ACTUALS_TABLE, wh.spark.read.parquet(staged), [LOAD_MONTH])


def fact_key_repair(spark: SparkSession, src_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Every actuals row with its product and distributor key and the date each was set.

    Rows load with the keys known on their load date; later extracts fill in
    the rest. A code that no extract ever holds keeps a NULL key.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    products, distributors = product_codes(spark, src_dir), distributor_codes(spark, src_dir)
    rows = conform_actuals(read_source(spark, src_dir, ACTUALS_TABLE)).select(*COLUMNS[:4])
    load_with_keys(wh, rows, products, distributors)
    repair_keys(wh, products, distributors)
    return wh.read(ACTUALS_TABLE).select(*COLUMNS)
