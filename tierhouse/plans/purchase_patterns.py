"""Patterns in purchases: products bought together and episodes of buying."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.plans.reports import zero
from tierhouse.session import shared_dir


#: Products of an order up to which all its pairs and triples are counted.
SHORT_ORDER = 40


def product_sets(sales: DataFrame, min_orders: int = 10, min_size: int = 3) -> DataFrame:
    """``products``, ``set_size``, ``orders`` and ``support`` of sets that ``min_orders`` orders contain.

    A frequent-pattern tree finds them: every task holds the orders of some products only,
    so neither a large order nor a popular product is expanded into all its combinations.
    Before that, orders lose the products that can't belong to such a set there, since they
    are in no pair or triple that enough orders contain.  Few orders are left then.
    """
    lines = sales.where("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL")
    orders = lines.groupBy("sls_ord_num").agg(F.sort_array(F.collect_set(F.upper("sls_prd_key"))).alias("items"))
    shared_dir(sales.sparkSession)
    orders = orders.checkpoint(eager=True)  # the search passes over it several times
    total = orders.count()
    wanted = orders.where(F.size("items") >= min_size)
    for size in range(2, min(min_size, 3) + 1):
        wanted = _without_rare(wanted, size, min_orders).where(F.size("items") >= min_size).checkpoint(eager=True)
    left = wanted.count()
    if not left:
        return orders.limit(0).select(F.col("items").alias("products"), F.lit(0).alias("set_size"), F.lit(0).cast("bigint").alias("orders"), F.lit(0.0).alias("support"))
    share = max(min_orders - 0.5, 0) / left  # half an order less, so that rounding loses no set
    found = FPGrowth(itemsCol="items", minSupport=min(share, 1.0), minConfidence=1.0).fit(wanted.select("items")).freqItemsets
    sets = found.where((F.size("items") >= min_size) & (F.col("freq") >= min_orders))
    return sets.select(
        F.array_sort("items").alias("products"), F.size("items").alias("set_size"), F.col("freq").alias("orders"), (F.col("freq") / total).alias("support")
    )


def _without_rare(orders: DataFrame, size: int, min_orders: int) -> DataFrame:
    """Orders reduced to products in some combination of ``size`` that ``min_orders`` orders may contain.

    Combinations are counted by hash, so a collision can only keep a product.  Orders of more
    than ``SHORT_ORDER`` products stay whole, and each may hold any combination.
    """
    short = F.size("items") <= SHORT_ORDER
    long = orders.where(~short)
    enough = F.lit(min_orders) - long.select(F.count(F.lit(1))).scalar()
    parts = orders.where(short).select("sls_ord_num", F.posexplode("items").alias("at", "item"), "items")
    parts = parts.select("sls_ord_num", F.array("item").alias("part"), F.expr("slice(items, at + 2, size(items))").alias("rest"))
    for _ in range(size - 1):
        parts = parts.select("sls_ord_num", "part", "rest", F.posexplode("rest").alias("at", "item")).select(
            "sls_ord_num", F.concat("part", F.array("item")).alias("part"), F.expr("slice(rest, at + 2, size(rest))").alias("rest")
        )
    parts = parts.select("sls_ord_num", "part", F.xxhash64("part").alias("hash"))
    common = parts.groupBy("hash").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= enough).select("hash")
    kept = parts.join(common, "hash", "left_semi").select("sls_ord_num", F.explode("part").alias("item"))
    return kept.groupBy("sls_ord_num").agg(F.sort_array(F.collect_set("item")).alias("items")).unionByName(long)


def buying_episodes(sales: DataFrame, quiet_days: int = 30) -> DataFrame:
    """Each customer's purchases in episodes that end when ``quiet_days`` pass without an order.

    Lines are summed up by customer and day before days are put in order, so a customer
    with very many lines is no more than a few thousand rows in any task.
    """
    lines = sales.where("sls_cust_key IS NOT NULL AND sls_order_dt IS NOT NULL")
    days = lines.groupBy("sls_cust_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_amount"), zero()).alias("revenue")
    )
    by_date = Window.partitionBy("sls_cust_key").orderBy("sls_order_dt")
    gap = F.date_diff("sls_order_dt", F.lag("sls_order_dt").over(by_date))
    starts = days.withColumn("starts", (gap.isNull() | (gap > quiet_days)).cast("int"))
    placed = starts.withColumn("episode", F.sum("starts").over(by_date).cast("int"))

    numbers = lines.select("sls_cust_key", "sls_order_dt", "sls_ord_num").distinct()
    orders = numbers.join(placed.select("sls_cust_key", "sls_order_dt", "episode"), ["sls_cust_key", "sls_order_dt"])
    orders = orders.groupBy("sls_cust_key", "episode").agg(F.count_distinct("sls_ord_num").alias("orders"))
    return placed.groupBy("sls_cust_key", "episode").agg(
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_days"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    ).join(orders, ["sls_cust_key", "episode"]).select(
        "sls_cust_key", "episode", "first_order_date", "last_order_date", "order_days", "orders", "lines", "revenue"
    )
