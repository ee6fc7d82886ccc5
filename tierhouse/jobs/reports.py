"""Sales report jobs over the Gold star schema.

With ``warehouse_dir`` a report reads the Gold layer published there; without it, the star
schema is built from the raw extracts in ``source_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse import DEFAULT_AS_OF, DEFAULT_SUFFIX_WIDTH
from tierhouse.jobs import loads
from tierhouse.plans import order_flow, reports, unusual_days
from tierhouse.plans.reload import GOLD_OBJECTS
from tierhouse.plans.warehouse import PublishedGold, Warehouse
from tierhouse.sources.storage import LayerStore


def _wh(spark, source_dir, as_of, suffix_width, warehouse_dir) -> Warehouse | PublishedGold:
    if warehouse_dir is not None:
        return PublishedGold(LayerStore(spark, warehouse_dir))
    return Warehouse(spark, source_dir, as_of, suffix_width)


def revenue_by_month(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Monthly orders, lines, quantity and revenue."""
    return reports.revenue_by_month(_wh(spark, source_dir, as_of, suffix_width, warehouse_dir).fact_sales)


def revenue_by_country_year(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Yearly revenue and active customers per customer country."""
    wh = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir)
    return reports.revenue_by_country_year(wh.fact_sales, wh.dim_customers)


def revenue_by_category_year(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Yearly revenue and quantity per product category and subcategory."""
    wh = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir)
    return reports.revenue_by_category_year(wh.fact_sales, wh.dimension_products)


def revenue_by_product_line_year(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                 suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Yearly revenue per product line with its share of the year."""
    wh = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir)
    return reports.revenue_by_product_line_year(wh.fact_sales, wh.dimension_products)


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 5, as_of=DEFAULT_AS_OF,
                              suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """The k best-selling products of each category."""
    wh = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir)
    return reports.top_products_per_category(wh.fact_sales, wh.dimension_products, k)


def top_customers_by_revenue(spark: SparkSession, source_dir: str, k: int = 100, as_of=DEFAULT_AS_OF,
                             suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """The k customers with the highest revenue."""
    wh = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir)
    lines, owners = wh.customer_sales
    return reports.top_customers_by_revenue(lines, wh.dim_customers, k, owners)


def customer_lifetime_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                              suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Each customer's first and last order, orders, lines and revenue."""
    lines, owners = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir).customer_sales
    return reports.customer_lifetime_summary(lines, owners)


def customer_rfm_scores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer."""
    lines, owners = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir).customer_sales
    return reports.customer_rfm_scores(lines, as_of, owners)


def cohort_retention(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Active customers per first-order cohort by months since."""
    return reports.cohort_retention(_wh(spark, source_dir, as_of, suffix_width, warehouse_dir).fact_sales)


def repeat_purchase_rate(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Share of customers per first-order year who order again."""
    lines, owners = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir).customer_sales
    return reports.repeat_purchase_rate(lines, owners)


def shipping_lead_times(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Order-to-shipment days per order month."""
    return reports.shipping_lead_times(_wh(spark, source_dir, as_of, suffix_width, warehouse_dir).fact_sales)


def avg_order_value_by_month(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Average order value and lines per order per month."""
    return reports.avg_order_value_by_month(_wh(spark, source_dir, as_of, suffix_width, warehouse_dir).fact_sales)


def running_revenue_ytd(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Monthly revenue with its year-to-date total."""
    return reports.running_revenue_ytd(_wh(spark, source_dir, as_of, suffix_width, warehouse_dir).fact_sales)


def revenue_mom_growth(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                       suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Month-over-month and year-over-year revenue growth."""
    return reports.revenue_mom_growth(_wh(spark, source_dir, as_of, suffix_width, warehouse_dir).fact_sales)


def demographic_revenue_mix(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Customers and revenue by gender and marital status."""
    wh = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir)
    return reports.demographic_revenue_mix(wh.fact_sales, wh.dim_customers)


def age_band_revenue(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Revenue by customer age band at order time."""
    wh = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir)
    return reports.age_band_revenue(wh.fact_sales, wh.dim_customers)


def sales_cube(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
               suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Revenue over year, country and category with every subtotal."""
    wh = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir)
    return reports.sales_cube(wh.fact_sales, wh.dim_customers, wh.dimension_products)


def customer_order_gaps(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Days between consecutive order days per customer."""
    return reports.customer_order_gaps(_wh(spark, source_dir, as_of, suffix_width, warehouse_dir).fact_sales)


def order_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                  suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """One row per order."""
    return reports.order_summary(_wh(spark, source_dir, as_of, suffix_width, warehouse_dir).fact_sales)


def revenue_concentration(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Cumulative revenue share of the top customers by percentile."""
    lines, owners = _wh(spark, source_dir, as_of, suffix_width, warehouse_dir).customer_sales
    return reports.revenue_concentration(lines, owners)


def new_vs_returning_revenue(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Monthly revenue from first-time versus returning customers."""
    return reports.new_vs_returning_revenue(_wh(spark, source_dir, as_of, suffix_width, warehouse_dir).fact_sales)


def customer_segments_kmeans(spark: SparkSession, source_dir: str, k: int = 4, as_of=DEFAULT_AS_OF,
                             suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Behavioural customer segments from recency, frequency and spend."""
    from tierhouse.plans import segments

    return segments.customer_segments_kmeans(_wh(spark, source_dir, as_of, suffix_width, warehouse_dir).fact_sales, as_of, k)


def monthly_revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 6, as_of=DEFAULT_AS_OF,
                             suffix_width: int = DEFAULT_SUFFIX_WIDTH, warehouse_dir: str | None = None) -> DataFrame:
    """Monthly revenue history with a trend-and-season forecast."""
    from tierhouse.plans import segments

    return segments.monthly_revenue_forecast(_wh(spark, source_dir, as_of, suffix_width, warehouse_dir).fact_sales, horizon)


def revenue_overstatement_by_month(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                   suffix_width: int = DEFAULT_SUFFIX_WIDTH) -> DataFrame:
    """Monthly revenue that comes from repeated lines and from lookups with several matches."""
    wh = Warehouse(spark, source_dir, as_of, suffix_width)
    return order_flow.revenue_overstatement_by_month(wh.fact_sales, wh.raw("sales_details_raw"))


def published_sales_flat(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """One flat sales table, read from the published Gold layer by its stable names.

    Without ``warehouse_dir`` the layer is first published from the extracts; with it, the
    names are pointed at the layer stored there.
    """
    if warehouse_dir is None:
        loads.gold_publish(spark, source_dir, as_of=as_of)
    else:
        LayerStore(spark, warehouse_dir).register_views("gold", list(GOLD_OBJECTS))
    customers, products, fact = (spark.table(f"gold.{name}") for name in GOLD_OBJECTS)
    return reports.sales_flat(fact, customers, products)


def category_unusual_days(spark: SparkSession, source_dir: str, factor: float = 8.0) -> DataFrame:
    """Days on which a category's revenue was unusually high or low for its weekday and season."""
    wh = Warehouse(spark, source_dir)
    categories = unusual_days.product_categories(wh.raw("prd_info_raw"), wh.raw("px_cat_g1v2_raw"))
    return unusual_days.category_unusual_days(wh.bronze_sales_details, categories, factor)
