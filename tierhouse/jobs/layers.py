"""Jobs that build single Bronze, Silver and Gold tables from raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse import DEFAULT_AS_OF, DEFAULT_SUFFIX_WIDTH
from tierhouse.plans import bronze
from tierhouse.plans.warehouse import Warehouse


def bronze_cust_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed Bronze CRM customers (error rows dropped within a budget of 10)."""
    return Warehouse(spark, source_dir).bronze_cust_info


def bronze_prd_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed Bronze CRM product versions."""
    return Warehouse(spark, source_dir).bronze_prd_info


def bronze_sales_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed Bronze order lines from the current nine-field layout."""
    return Warehouse(spark, source_dir).bronze_sales_details


def bronze_sales_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed Bronze order lines from the older eight-field layout."""
    return Warehouse(spark, source_dir).bronze_sales_legacy


def bronze_loc_a101(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze ERP customer locations, as delivered."""
    return Warehouse(spark, source_dir).bronze_loc_a101


def bronze_cust_az12(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze ERP customers parsed from raw lines, malformed lines set aside."""
    return Warehouse(spark, source_dir).bronze_cust_az12


def bronze_px_cat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze ERP product categories, as delivered."""
    return Warehouse(spark, source_dir).bronze_px_cat


def cust_az12_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed data lines of the ERP customer file."""
    return bronze.cust_az12_quarantine(Warehouse(spark, source_dir).raw("cust_az12_lines"))


def sales_all_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current and legacy order lines in one typed set, tagged by layout."""
    wh = Warehouse(spark, source_dir)
    return bronze.sales_all_layouts(wh.raw("sales_details_raw"), wh.raw("sales_details_legacy"))


def silver_cust_info(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest version of each CRM customer, cleansed."""
    return Warehouse(spark, source_dir, as_of).silver_cust_info


def silver_prd_info(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product versions with split keys, decoded lines and filled gaps."""
    return Warehouse(spark, source_dir, as_of).silver_prd_info


def silver_sales_details(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order lines under Silver's NOT NULL key contract."""
    return Warehouse(spark, source_dir, as_of).silver_sales_details


def silver_loc_a101(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ERP locations with clean ids and standard country names."""
    return Warehouse(spark, source_dir, as_of).silver_loc_a101


def silver_cust_az12(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ERP customers with fixed id prefixes, no future birth dates, decoded gender."""
    return Warehouse(spark, source_dir, as_of).silver_cust_az12


def silver_px_cat(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product categories with the load timestamp."""
    return Warehouse(spark, source_dir, as_of).silver_px_cat


def dim_customers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The customer dimension with dense surrogate keys."""
    return Warehouse(spark, source_dir, as_of).dim_customers


def dimension_products(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The product dimension: latest version per business key, with category."""
    return Warehouse(spark, source_dir, as_of).dimension_products


def fact_sales(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, suffix_width: int = DEFAULT_SUFFIX_WIDTH
) -> DataFrame:
    """The sales fact with product and customer surrogate keys."""
    return Warehouse(spark, source_dir, as_of, suffix_width).fact_sales
