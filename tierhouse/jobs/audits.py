"""Data-quality, history and order-analytics jobs over raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse import DEFAULT_AS_OF, DEFAULT_SUFFIX_WIDTH
from tierhouse.plans import baskets, history, order_flow, quality
from tierhouse.plans.warehouse import Warehouse
from tierhouse.schemas import RAW_SCHEMAS


def _raw_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.raw(name) for name in RAW_SCHEMAS}


def extract_manifest_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared versus received rows per extract file."""
    wh = Warehouse(spark, source_dir)
    return quality.extract_manifest_reconcile(wh.manifest, _raw_tables(wh))


def sales_lines_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw sales lines with copies and first delivering file."""
    wh = Warehouse(spark, source_dir)
    return quality.sales_lines_deduplicated(wh.raw("sales_details_raw"), wh.manifest)


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every raw source column."""
    return quality.source_column_profile(_raw_tables(Warehouse(spark, source_dir)))


def date_parse_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed, missing and failed values per source date column."""
    return quality.date_parse_outcomes(_raw_tables(Warehouse(spark, source_dir)))


def sales_amount_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin of each Bronze sales amount."""
    return quality.sales_amount_sources(Warehouse(spark, source_dir).raw("sales_details_raw"))


def late_arriving_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per lateness bucket of their delivering file."""
    wh = Warehouse(spark, source_dir)
    return quality.late_arriving_lines(wh.raw("sales_details_raw"), wh.manifest)


def customer_version_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose newest version is ambiguous."""
    return quality.customer_version_ties(Warehouse(spark, source_dir).bronze_cust_info)


def birth_date_repairs(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What the birth-date repair rules did with every ERP line."""
    return quality.birth_date_repairs(Warehouse(spark, source_dir).raw("cust_az12_lines"), as_of)


def product_date_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with impossible or conflicting dates."""
    return quality.product_date_anomalies(Warehouse(spark, source_dir).bronze_prd_info)


def sales_reference_integrity(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales lines per file whose product or customer key has no master row."""
    wh = Warehouse(spark, source_dir, as_of)
    return quality.sales_reference_integrity(wh.raw("sales_details_raw"), wh.silver_prd_info, wh.silver_cust_info)


def code_map_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw code of the decoded columns with its label."""
    wh = Warehouse(spark, source_dir)
    return quality.code_map_coverage(wh.bronze_cust_info, wh.bronze_prd_info, wh.bronze_loc_a101, wh.bronze_cust_az12)


def silver_contract_audit(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Violations of the Silver contracts per table, column and rule."""
    return quality.silver_contract_audit(Warehouse(spark, source_dir, as_of).silver_unchecked())


def customer_source_match_rates(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How CRM customers match ERP demographics and locations."""
    wh = Warehouse(spark, source_dir, as_of)
    return quality.customer_source_match_rates(wh.silver_cust_info, wh.silver_cust_az12, wh.silver_loc_a101)


def dim_customers_grain_check(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers with several customer-dimension rows."""
    wh = Warehouse(spark, source_dir, as_of)
    return quality.dim_customers_grain_check(wh.dim_customers, wh.silver_cust_az12, wh.silver_loc_a101)


def fact_orphan_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                       suffix_width: int = DEFAULT_SUFFIX_WIDTH) -> DataFrame:
    """Fact rows by whether their key lookups matched."""
    return quality.fact_orphan_report(Warehouse(spark, source_dir, as_of, suffix_width).fact_sales)


def amount_reconciliation(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          suffix_width: int = DEFAULT_SUFFIX_WIDTH) -> DataFrame:
    """Order-line counts and amounts across Bronze, Silver and Gold."""
    wh = Warehouse(spark, source_dir, as_of, suffix_width)
    return quality.amount_reconciliation(wh.bronze_sales_details, wh.silver_sales_details, wh.fact_sales)


def fact_suffix_collisions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           suffix_width: int = DEFAULT_SUFFIX_WIDTH) -> DataFrame:
    """Sales customer keys matching no customer or several by suffix."""
    wh = Warehouse(spark, source_dir, as_of, suffix_width)
    return quality.fact_suffix_collisions(wh.silver_sales_details, wh.dim_customers, suffix_width)


def sales_with_product_version_asof(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each order line with the product version in effect on its order date."""
    wh = Warehouse(spark, source_dir, as_of)
    return history.sales_with_product_version_asof(wh.silver_sales_details, wh.silver_prd_info)


def margin_by_category_year(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gross margin per category and order year at point-in-time cost."""
    wh = Warehouse(spark, source_dir, as_of)
    rows = history.sales_with_product_version_asof(wh.silver_sales_details, wh.silver_prd_info, keep_category=True)
    return history.margin_by_category_year(rows, wh.silver_px_cat)


def below_cost_lines(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lines sold below point-in-time cost per year."""
    wh = Warehouse(spark, source_dir, as_of)
    return history.below_cost_lines(
        history.sales_with_product_version_asof(wh.silver_sales_details, wh.silver_prd_info)
    )


def product_cost_changes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cost history per product."""
    return history.product_cost_changes(Warehouse(spark, source_dir, as_of).silver_prd_info)


def product_version_intervals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product validity intervals derived from start dates."""
    return history.product_version_intervals(Warehouse(spark, source_dir, as_of).silver_prd_info)


def customer_history_scd2(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Full CRM customer version history."""
    return history.customer_history_scd2(Warehouse(spark, source_dir, as_of).bronze_cust_info, as_of)


def basket_size_distribution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders per (lines, distinct products) shape."""
    return baskets.basket_size_distribution(Warehouse(spark, source_dir, as_of).silver_sales_details)


def product_pair_affinity(spark: SparkSession, source_dir: str, min_orders: int = 10,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product pairs often bought together, with support and lift."""
    return baskets.product_pair_affinity(Warehouse(spark, source_dir, as_of).silver_sales_details, min_orders)


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct customers per order month."""
    return baskets.approx_distinct_customers_monthly(Warehouse(spark, source_dir, as_of).silver_sales_details)


def approx_line_amount_percentiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate amount percentiles per order year."""
    return baskets.approx_line_amount_percentiles(Warehouse(spark, source_dir, as_of).silver_sales_details)


def approx_top_products(spark: SparkSession, source_dir: str, share: float = 0.01,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products on at least ``share`` of all order lines."""
    return baskets.approx_top_products(Warehouse(spark, source_dir, as_of).silver_sales_details, share)


def customer_churn_flags(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers overdue for an order by their own habit."""
    return order_flow.customer_churn_flags(Warehouse(spark, source_dir).bronze_sales_details, as_of)


def product_return_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns and credit notes per product and month."""
    return order_flow.product_return_candidates(Warehouse(spark, source_dir).bronze_sales_details)


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines not yet shipped at the end of each day."""
    return order_flow.daily_order_backlog(Warehouse(spark, source_dir).bronze_sales_details)


def sales_data_freshness(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age of the latest file and order date of each source."""
    wh = Warehouse(spark, source_dir)
    return order_flow.sales_data_freshness(wh.manifest, wh.raw("sales_details_raw"), wh.raw("sales_details_legacy"), as_of)
