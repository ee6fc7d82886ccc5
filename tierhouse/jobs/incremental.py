"""Incremental jobs: file-by-file sales loads, fact appends, customer merges
and the revenue restatement history.

``target_dir`` holds the stored table and its log of processed files; reruns
against the same folder only process files not yet logged.  When omitted, a
new folder under the session's shared working folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse import DEFAULT_AS_OF, DEFAULT_SUFFIX_WIDTH
from tierhouse.plans import incremental
from tierhouse.plans.warehouse import Warehouse
from tierhouse.session import fresh_dir


def sales_incremental_file_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load sales files (both layouts) not loaded before into the target."""
    wh = Warehouse(spark, source_dir)
    target = target_dir or fresh_dir(spark, "sales_incremental")
    return incremental.load_new_sales_files(
        spark, wh.raw("sales_details_raw"), wh.raw("sales_details_legacy"), target
    )


def fact_sales_incremental_append(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                  suffix_width: int = DEFAULT_SUFFIX_WIDTH,
                                  target_dir: str | None = None) -> DataFrame:
    """Append fact rows for new sales files against fixed dimensions."""
    wh = Warehouse(spark, source_dir, as_of, suffix_width)
    target = target_dir or fresh_dir(spark, "fact_incremental")
    return incremental.append_fact_for_new_files(
        spark, wh.raw("sales_details_raw"), wh.dimension_products, wh.dim_customers, target, as_of, suffix_width
    )


def customer_upsert_merge(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          target_dir: str | None = None) -> DataFrame:
    """Merge customer files into the stored Silver customer table by customer id."""
    wh = Warehouse(spark, source_dir, as_of)
    target = target_dir or fresh_dir(spark, "customer_merge")
    return incremental.merge_customer_files(spark, wh.raw("cust_info_raw"), target, as_of)


def monthly_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each order month's revenue grew file by file."""
    wh = Warehouse(spark, source_dir)
    return incremental.monthly_revenue_restatements(wh.raw("sales_details_raw"), wh.manifest)
