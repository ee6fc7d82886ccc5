"""Order-level and approximate analytics over Silver order lines.

Approximate answers use Spark's sketches (HyperLogLog distinct counts and
Greenwald-Khanna quantiles), which merge partial results from every task and
never gather the data; where an exact answer is as cheap (plain counts with
map-side combining), it is computed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import fold_key
from tierhouse.plans.reports import order_month, ratio, zero

#: Binary logarithm of the buckets in the distinct-count sketch; its error is below 1 %.
DISTINCT_LOG_SIZE = 14
#: Accuracy of the quantile sketch (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Orders and revenue per (lines, distinct products) order shape."""
    per_order = sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(fold_key("sls_prd_key")).alias("distinct_products"),
        F.sum(F.coalesce("sls_amount", zero())).alias("_rev"),
    )
    return per_order.groupBy("lines", "distinct_products").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_rev").cast("decimal(20,2)").alias("revenue")
    )


def product_pair_affinity(sales: DataFrame, min_orders: int = 10) -> DataFrame:
    """Pairs of products bought in at least ``min_orders`` common orders, with support and lift.

    Only products themselves in at least ``min_orders`` orders can form such a
    pair, so infrequent products are removed before orders are paired up.
    """
    order_products = (
        sales.where(F.col("sls_prd_key").isNotNull())
        .select("sls_ord_num", fold_key("sls_prd_key").alias("product"))
        .distinct()
    )
    n_orders = sales.select(F.count_distinct("sls_ord_num")).scalar()
    per_product = order_products.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    frequent = per_product.where(F.col("orders") >= min_orders).select("product")
    candidates = order_products.join(frequent, "product", "left_semi")
    a = candidates.select("sls_ord_num", F.col("product").alias("product_a"))
    b = candidates.select("sls_ord_num", F.col("product").alias("product_b"))
    pairs = (
        a.join(b, "sls_ord_num")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_orders)
    )
    oa = per_product.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    ob = per_product.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    joined = pairs.join(oa, "product_a").join(ob, "product_b")
    return joined.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        ratio(F.col("pair_orders"), n_orders).alias("support"),
        ratio(F.col("pair_orders").cast("double") * n_orders, F.col("orders_a").cast("double") * F.col("orders_b")).alias("lift"),
    )


def approx_distinct_customers_monthly(sales: DataFrame) -> DataFrame:
    """Lines and estimated distinct customers per order month.

    The sketch is exact for months with few customers.
    """
    rows = sales.where(F.col("sls_order_dt").isNotNull())
    customers = F.hll_sketch_estimate(F.hll_sketch_agg("sls_cust_key", F.lit(DISTINCT_LOG_SIZE)))
    return rows.groupBy(order_month("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(customers, F.lit(0)).cast("bigint").alias("customers_approx")
    )


def approx_line_amount_percentiles(sales: DataFrame) -> DataFrame:
    """Line count and approximate 50th, 90th and 99th percentile amount per order year."""
    rows = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_amount").isNotNull())
    agg = rows.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("sls_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "order_year",
        "lines",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Per-product counts combine map-side, so exact counts cost no more than a
    sketch here; exact counts satisfy any allowed estimation error.
    """
    rows = sales.where(F.col("sls_prd_key").isNotNull()).select(fold_key("sls_prd_key").alias("product"))
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("product").agg(F.count(F.lit(1)).alias("lines_approx"))
    return counts.where(F.col("lines_approx") >= total * F.lit(share))
