"""The warehouse model: one spec per source table.

A spec names the raw table, its typed readings, the surrogate key and its
numbering order, the business key and tracked columns its loader merges on,
and which extras (audit columns, active flag) the silver layer adds.
"""

from __future__ import annotations

from dataclasses import dataclass

from ..operators.conform import ConformRule


@dataclass(frozen=True)
class TableSpec:
    name: str
    rule: ConformRule
    key: str | None = None
    key_order: tuple[str, ...] = ()
    business_key: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()
    audit: bool = False
    active_flag: bool = False
    latest_extract: bool = False
    loader: str = "full_refresh"
    kind: str = "dimension"


SPECS: dict[str, TableSpec] = {
    "company_master": TableSpec(
        "company_master", ConformRule(), key="company_master_key",
        key_order=("companycode",), business_key=("companycode",),
        tracked=("salesorgcode", "salesorgname"), audit=True, loader="scd1"),
    "geography_master": TableSpec(
        "geography_master", ConformRule(), key="geography_master_key",
        key_order=("statecode", "countrycode"), business_key=("statecode", "countrycode")),
    "plant_master": TableSpec(
        "plant_master", ConformRule(ints=("companycode",)), key="plant_master_key",
        key_order=("plantcode",), business_key=("plantcode",), tracked=("plantname",),
        audit=True, loader="scd1"),
    "product_master": TableSpec(
        "product_master", ConformRule(ints=("skucode", "caseconfig", "conversionfactor")),
        key="product_master_key", key_order=("skucode",), business_key=("skucode",),
        tracked=("reportingsegment",), audit=True, latest_extract=True, loader="scd1"),
    "competitor_product_master": TableSpec(
        "competitor_product_master", ConformRule(ints=("skucode",)),
        key="competitor_product_master_key", key_order=("skucode",), business_key=("skucode",),
        tracked=("reportingsegment", "productsegment"), audit=True, loader="scd1"),
    "customer_master": TableSpec(
        "customer_master", ConformRule(ints=("division", "creditdays", "postcode")),
        key="customer_master_key", key_order=("customercode",), business_key=("customercode",),
        tracked=("address1", "address2", "address3"), audit=True, latest_extract=True,
        loader="scd2_dates"),
    "outlet_master": TableSpec(
        "outlet_master", ConformRule(ints=("geo_key", "active_flag", "outlet_key")),
        key="outlet_master_key", key_order=("outlet_code",), business_key=("outlet_code",),
        tracked=("outlet_status", "owner_code", "owner_name"), active_flag=True,
        latest_extract=True, loader="scd2_flag"),
    "activation_mapping": TableSpec(
        "activation_mapping",
        ConformRule(ints=("isactive",), dates=("effectivefrom", "effectiveto")),
        key="activation_mapping_key"),
    "sales_org_tl": TableSpec(
        "sales_org_tl",
        ConformRule(ints=("tl_territory_id", "min_market_working_with_tse",
                          "market_working_norms", "active_flag", "tl_code"),
                    dates=("tl_start_date", "tl_end_date")),
        key="sales_org_tl_key"),
    "sales_org_tse": TableSpec(
        "sales_org_tse",
        ConformRule(ints=("tse_territory_id", "tse_code", "tl_territory_id",
                          "tse_call_norm", "active_flag"),
                    dates=("tse_start_date", "tse_end_date")),
        key="sales_org_tse_key"),
    "primary_sales_plan_aop": TableSpec(
        "primary_sales_plan_aop",
        ConformRule(ints=("skucode",), month_labels=("month",), drop=("plan_qty",)),
        loader="replace_period", kind="fact"),
    "primary_sales_actuals": TableSpec(
        "primary_sales_actuals",
        ConformRule(ints=("distributionchannel", "division", "skucode", "volumeactualcase"),
                    dates=("transactiondate",)),
        loader="incremental", kind="fact"),
}

# Dimensions in load order, then the two facts.
DIMENSIONS = ["company_master", "geography_master", "plant_master", "product_master",
              "competitor_product_master", "customer_master", "outlet_master",
              "activation_mapping", "sales_org_tl", "sales_org_tse"]
FACTS = ["primary_sales_plan_aop", "primary_sales_actuals"]
# Raw tables that land from the database, and the hand-kept sheets.
DATABASE_TABLES = ["company_master", "geography_master", "plant_master", "product_master",
                   "competitor_product_master", "customer_master", "outlet_master",
                   "activation_mapping", "primary_sales_plan_aop", "primary_sales_actuals"]
SHEETS = ["sales_org_tl", "sales_org_tse"]
ALL_SOURCES = DIMENSIONS + FACTS


# Raw columns of every source table, as the DuckDB SQL of the tests reads them. Each is
# (raw header, kind): s text, i lenient integer, b bigint, d day-first date,
# t passed through, m month label, x dropped.
RAW_COLUMNS = {
    "company_master": [("CompanyCode", "b"), ("SalesOrgCode", "s"), ("SalesOrgName", "s")],
    "geography_master": [("StateCode", "s"), ("StateName", "s"), ("CountryCode", "s"),
                         ("CountryName", "s"), ("Zone", "s")],
    "plant_master": [("PlantCode", "s"), ("PlantName", "s"), ("CompanyCode", "i"), ("StateCode", "s")],
    "product_master": [("SKUCode", "i"), ("SKUName", "s"), ("BrandCode", "s"), ("CaseConfig", "i"),
                       ("ConversionFactor", "i"), ("ReportingSegment", "s"), ("Category", "s"),
                       ("extracted_at", "t")],
    "competitor_product_master": [("SKUCode", "i"), ("CompetitorName", "s"), ("BrandName", "s"),
                                  ("ReportingSegment", "s"), ("ProductSegment", "s"),
                                  ("extracted_at", "t")],
    "customer_master": [("CustomerCode", "s"), ("CustomerName", "s"), ("Division", "i"),
                        ("CreditDays", "i"), ("PostCode", "i"), ("Address1", "s"), ("Address2", "s"),
                        ("Address3", "s"), ("StateCode", "s"), ("CountryCode", "s"),
                        ("extracted_at", "t")],
    "outlet_master": [("OUTLET_KEY", "i"), ("OUTLET_CODE", "s"), ("OUTLET_NAME", "s"),
                      ("OUTLET_STATUS", "s"), ("OWNER_CODE", "s"), ("OWNER_NAME", "s"),
                      ("geo_key", "i"), ("ACTIVE_FLAG", "i"), ("extracted_at", "t")],
    "activation_mapping": [("ActivationCode", "s"), ("OutletCode", "s"), ("ActivationType", "s"),
                           ("EffectiveFrom", "d"), ("EffectiveTo", "d"), ("IsActive", "i")],
    "sales_org_tl": [("TL_TERRITORY_ID", "i"), ("TL_CODE", "i"), ("TL_NAME", "s"),
                     ("MIN_MARKET_WORKING_WITH_TSE", "i"), ("MARKET_WORKING_NORMS", "i"),
                     ("ACTIVE_FLAG", "i"), ("TL_START_DATE", "d"), ("TL_END_DATE", "d")],
    "sales_org_tse": [("TSE_TERRITORY_ID", "i"), ("TSE_CODE", "i"), ("TSE_NAME", "s"),
                      ("TL_TERRITORY_ID", "i"), ("TSE_CALL_NORM", "i"), ("ACTIVE_FLAG", "i"),
                      ("TSE_START_DATE", "d"), ("TSE_END_DATE", "d")],
    "primary_sales_plan_aop": [("StateCode", "s"), ("SKUCode", "i"), ("BrandCode", "s"),
                               ("Month", "m"), ("Plan_Qty", "x"), ("extracted_at", "t")],
    "primary_sales_actuals": [("InvoiceNo", "s"), ("StateCode", "s"), ("CountryCode", "s"),
                              ("CompanyCode", "b"), ("CustomerCode", "s"), ("SKUCode", "i"),
                              ("PlantCode", "s"), ("DistributionChannel", "i"), ("Division", "i"),
                              ("VolumeActualCase", "i"), ("TransactionDate", "d"),
                              ("extracted_at", "t")],
}


def conformed_select_sql(table: str, source: str | None = None, latest: bool | None = None) -> str:
    """DuckDB SELECT of a table's conformed, defaulted columns."""
    from ..functions import sqltext as q
    parts = []
    for raw, kind in RAW_COLUMNS[table]:
        if kind == "x":
            continue
        name = raw.lower()
        col = f'"{raw}"'
        expr = {
            "s": q.text_default_sql(col),
            "i": q.int_default_sql(q.lenient_int_sql(col)),
            "b": f"COALESCE({col}, 0)",
            "d": q.date_default_sql(q.strict_date_sql(col)),
            "t": col,
            "m": q.date_default_sql(q.month_label_sql(col)),
        }[kind]
        parts.append(f"{expr} AS {name}")
    src = source or table
    where = ""
    if SPECS[table].latest_extract if latest is None else latest:
        where = (f" WHERE {q.utc_date_sql('extracted_at')} = "
                  f"(SELECT max({q.utc_date_sql('extracted_at')}) FROM {src})")
    return f"SELECT {', '.join(parts)} FROM {src}{where}"


