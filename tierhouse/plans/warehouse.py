"""One warehouse build over a folder of raw extracts.

``Warehouse`` reads each raw table once with its declared schema and exposes
every layer as a lazily built DataFrame.  Dimensions are keyed (and so
materialized) once per build; the fact and every report reuse them, which is
what keeps the fact's keys consistent with the published dimensions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierhouse import DEFAULT_AS_OF, DEFAULT_SUFFIX_WIDTH
from tierhouse.plans import bronze, gold, silver
from tierhouse.sources import read_extract, read_manifest
from tierhouse.sources.storage import LayerStore


class Warehouse:
    """Bronze, Silver and Gold DataFrames over the raw extracts in ``source_dir``.

    ``read`` gets a raw table by session, folder and name.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: datetime | date | str = DEFAULT_AS_OF,
        suffix_width: int = DEFAULT_SUFFIX_WIDTH,
        read: Callable[[SparkSession, str, str], DataFrame] = read_extract,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.suffix_width = suffix_width
        self.read = read

    def raw(self, name: str) -> DataFrame:
        """Raw extract table ``name``."""
        return self.read(self.spark, self.source_dir, name)

    @cached_property
    def manifest(self) -> DataFrame:
        return read_manifest(self.spark, self.source_dir)

    # Bronze -----------------------------------------------------------------
    @cached_property
    def bronze_cust_info(self) -> DataFrame:
        return bronze.cust_info(self.raw("cust_info_raw"))

    @cached_property
    def bronze_prd_info(self) -> DataFrame:
        return bronze.prd_info(self.raw("prd_info_raw"))

    @cached_property
    def bronze_sales_details(self) -> DataFrame:
        return bronze.sales_details(self.raw("sales_details_raw"))

    @cached_property
    def bronze_sales_legacy(self) -> DataFrame:
        return bronze.sales_legacy(self.raw("sales_details_legacy"))

    @cached_property
    def bronze_loc_a101(self) -> DataFrame:
        return bronze.loc_a101(self.raw("loc_a101_raw"))

    @cached_property
    def bronze_cust_az12(self) -> DataFrame:
        return bronze.cust_az12(self.raw("cust_az12_lines"))

    @cached_property
    def bronze_px_cat(self) -> DataFrame:
        return bronze.px_cat(self.raw("px_cat_g1v2_raw"))

    def bronze_tables(self, legacy_sales: bool = False) -> dict[str, DataFrame]:
        """The six Bronze tables by warehouse name."""
        return {
            "crm_cust_info": self.bronze_cust_info,
            "crm_prod_info": self.bronze_prd_info,
            "crm_sales_details": self.bronze_sales_legacy if legacy_sales else self.bronze_sales_details,
            "erp_loc_a101": self.bronze_loc_a101,
            "erp_cust_az12": self.bronze_cust_az12,
            "exp_px_cat_g1v2": self.bronze_px_cat,
        }

    # Silver -----------------------------------------------------------------
    @cached_property
    def silver_cust_info(self) -> DataFrame:
        return silver.cust_info(self.bronze_cust_info, self.as_of)

    @cached_property
    def silver_prd_info(self) -> DataFrame:
        return silver.prd_info(self.bronze_prd_info, self.as_of)

    @cached_property
    def silver_sales_details(self) -> DataFrame:
        return silver.sales_details(self.bronze_sales_details, self.as_of)

    @cached_property
    def silver_loc_a101(self) -> DataFrame:
        return silver.loc_a101(self.bronze_loc_a101, self.as_of)

    @cached_property
    def silver_cust_az12(self) -> DataFrame:
        return silver.cust_az12(self.bronze_cust_az12, self.as_of)

    @cached_property
    def silver_px_cat(self) -> DataFrame:
        return silver.px_cat(self.bronze_px_cat, self.as_of)

    def silver_tables(self) -> dict[str, DataFrame]:
        """The six Silver tables by warehouse name."""
        return {
            "crm_cust_info": self.silver_cust_info,
            "crm_prod_info": self.silver_prd_info,
            "crm_sales_details": self.silver_sales_details,
            "erp_loc_a101": self.silver_loc_a101,
            "erp_cust_az12": self.silver_cust_az12,
            "exp_px_cat_g1v2": self.silver_px_cat,
        }

    def silver_unchecked(self) -> dict[str, DataFrame]:
        """The six Silver tables' rows before their contracts are enforced."""
        return {
            "crm_cust_info": silver.cust_info(self.bronze_cust_info, self.as_of, enforce=False),
            "crm_prod_info": silver.prd_info(self.bronze_prd_info, self.as_of, enforce=False),
            "crm_sales_details": silver.sales_details(self.bronze_sales_details, self.as_of, enforce=False),
            "erp_loc_a101": silver.loc_a101(self.bronze_loc_a101, self.as_of, enforce=False),
            "erp_cust_az12": silver.cust_az12(self.bronze_cust_az12, self.as_of, enforce=False),
            "exp_px_cat_g1v2": silver.px_cat(self.bronze_px_cat, self.as_of, enforce=False),
        }

    # Gold -------------------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.silver_cust_info, self.silver_cust_az12, self.silver_loc_a101)

    @cached_property
    def dimension_products(self) -> DataFrame:
        return gold.dimension_products(self.silver_prd_info, self.silver_px_cat)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(
            self.silver_sales_details, self.dimension_products, self.dim_customers, self.suffix_width
        )

    @cached_property
    def customer_sales(self) -> tuple[DataFrame, DataFrame | None]:
        """The fact before its customer lookup, and the customers of each suffix."""
        lines = gold.sales_by_suffix(self.silver_sales_details, self.dimension_products)
        return lines, gold.customers_by_suffix(self.dim_customers, self.suffix_width)


class PublishedGold:
    """The star schema as last published to a stored warehouse."""

    def __init__(self, store: LayerStore):
        self.dim_customers = store.read("gold", "dim_customers")
        self.dimension_products = store.read("gold", "dimension_products")
        self.fact_sales = store.read("gold", "fact_sales")
        self.customer_sales = self.fact_sales, None
