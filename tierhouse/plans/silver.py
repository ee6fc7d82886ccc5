"""Silver: cleansed, deduplicated Bronze rows under checked contracts.

Every Silver table carries ``dwh_create_date``, the run's as-of time, and its
contract (NOT NULL keys, text widths) is enforced as rows are produced.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import (
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    decode,
    decode_country,
    strip_chars,
    trim_spaces,
)
from tierhouse.functions.codes import UNKNOWN_CRM, UNKNOWN_ERP
from tierhouse.operators import enforce_contract, latest_per_key
from tierhouse.schemas import SILVER_CONTRACTS


def _publish(df: DataFrame, table: str, enforce: bool) -> DataFrame:
    """Rows in contract column order; with ``enforce`` a violation fails the row."""
    contract = SILVER_CONTRACTS[table]
    return enforce_contract(df, contract) if enforce else df.select(*contract.columns)

#: Open end of a product version's validity.
OPEN_END = "9999-12-31"


def as_of_timestamp(as_of: datetime | date | str) -> Column:
    """The load time as a ``timestamp_ntz`` literal (no time-zone shift)."""
    if isinstance(as_of, datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, date):
        text = as_of.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def as_of_date(as_of: datetime | date | str) -> Column:
    """The calendar date of the load time."""
    return F.to_date(as_of_timestamp(as_of))


def customer_version_order() -> list[Column]:
    """Newest version first: latest create date (NULL last), then the other
    columns ascending with NULLs last, so equal-date versions resolve the same
    way every run."""
    return [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
    ]


def cleanse_customers(df: DataFrame, as_of) -> DataFrame:
    """Trim names and decode marital status and gender (no deduplication)."""
    return df.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS, UNKNOWN_CRM).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER, UNKNOWN_CRM).alias("cst_gndr"),
        "cst_create_date",
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )


def cust_info(bronze: DataFrame, as_of, enforce: bool = True) -> DataFrame:
    """Newest version of each CRM customer, cleansed; NULL keys fail the load."""
    latest = latest_per_key(bronze, ["cst_id"], customer_version_order())
    return _publish(cleanse_customers(latest, as_of), "crm_cust_info", enforce)


def split_product_key(key: Column) -> tuple[Column, Column]:
    """``(cat_id, prd_key)``: characters 1-5 with '-' as '_', and character 7 on."""
    return F.translate(F.substring(key, 1, 5), "-", "_"), F.substr(key, F.lit(7))


def prd_info(bronze: DataFrame, as_of, enforce: bool = True) -> DataFrame:
    """Every product version with its key split, name trimmed, line decoded and
    missing cost and end date filled."""
    cat_id, prd_key = split_product_key(F.col("prd_key"))
    out = bronze.select(
        "prd_id",
        cat_id.alias("cat_id"),
        prd_key.alias("prd_key"),
        trim_spaces("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0).cast("decimal(10,2)")).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE, UNKNOWN_CRM).alias("prd_line"),
        "prd_start_dt",
        F.coalesce(F.col("prd_end_dt"), F.lit(OPEN_END).cast("date")).alias("prd_end_dt"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )
    return _publish(out, "crm_prod_info", enforce)


def sales_details(bronze: DataFrame, as_of, enforce: bool = True) -> DataFrame:
    """Bronze order lines unchanged, under NOT NULL keys, stamped with the load time."""
    out = bronze.withColumn("dwh_create_date", as_of_timestamp(as_of))
    return _publish(out, "crm_sales_details", enforce)


def loc_a101(bronze: DataFrame, as_of, enforce: bool = True) -> DataFrame:
    """ERP locations: hyphens removed from ids, countries standardised."""
    out = bronze.select(
        strip_chars("cid", "-").alias("cid"),
        decode_country("cntry").alias("cntry"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )
    return _publish(out, "erp_loc_a101", enforce)


def erp_customer_id(cid: Column) -> Column:
    """Ids starting ``NASAW`` (any case) become ``AW`` plus the rest."""
    return F.when(F.upper(cid).startswith("NASAW"), F.concat(F.lit("AW"), F.substr(cid, F.lit(6)))).otherwise(cid)


def cust_az12(bronze: DataFrame, as_of, enforce: bool = True) -> DataFrame:
    """ERP customers: id prefix fixed, future birth dates removed, gender decoded."""
    out = bronze.select(
        erp_customer_id(F.col("cid")).alias("cid"),
        F.when(F.col("bdate") <= as_of_date(as_of), F.col("bdate")).alias("bdate"),
        decode("gen", ERP_GENDER, UNKNOWN_ERP).alias("gen"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )
    return _publish(out, "erp_cust_az12", enforce)


def px_cat(bronze: DataFrame, as_of, enforce: bool = True) -> DataFrame:
    """Product categories unchanged, stamped with the load time."""
    out = bronze.withColumn("dwh_create_date", as_of_timestamp(as_of))
    return _publish(out, "exp_px_cat_g1v2", enforce)
