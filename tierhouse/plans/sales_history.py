"""One trusted order-line table from both sales layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import parse_int, trim_spaces
from tierhouse.session import shared_dir
from tierhouse.sources.storage import LayerStore

#: Name of the layer that holds the tables ``usable`` and ``unusable``.
LAYER = "sales_history"


def checked_lines(sales: DataFrame, customer_ids: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct line of ``sales`` once, with its copies, customer and problems.

    ``sales`` holds the typed lines of all layouts, ``customer_ids`` has ``cst_id`` and
    ``products`` has ``prd_key`` with its category prefix.  A line is usable if ``problems``
    is empty; zero and negative values are no problem.  Copies are counted before the
    lookups, which then see every line once.
    """
    def text(name: str) -> Column:
        return F.nullif(trim_spaces(name), F.lit(""))

    lines = sales.select(
        "layout",
        text("sls_ord_num").alias("order_number"),
        F.upper(text("sls_prd_key")).alias("product"),
        text("sls_cust_key").alias("customer"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_delivery_dt").alias("delivery_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_amount").alias("amount"),
    )
    once = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    customers = customer_ids.select(F.col("cst_id").alias("customer_id")).distinct()
    known = products.select(F.rtrim(F.upper(F.substr("prd_key", F.lit(7)))).alias("known_product")).distinct()
    found = once.join(customers, parse_int("customer") == F.col("customer_id"), "left")
    found = found.join(known, F.col("product") == F.col("known_product"), "left")
    missing = {
        "order_number": "order_number", "order_date": "order_date", "quantity": "quantity", "amount": "amount",
        "customer": "customer_id", "product": "known_product",
    }
    problems = F.array_compact(F.array(*[F.when(F.col(column).isNull(), F.lit(problem)) for problem, column in missing.items()]))
    return found.select(*once.columns, "customer_id", problems.alias("problems"))


def store_history(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Store usable and unusable lines as two tables, replaced together or not at all; returns both."""
    shared_dir(spark)
    lines = lines.checkpoint(eager=True)  # both tables come from it
    usable = F.size("problems") == 0
    store = LayerStore(spark, target)
    store.publish(LAYER, {"usable": lines.where(usable).drop("problems"), "unusable": lines.where(~usable)})
    none = F.array().cast("array<string>")
    return store.read(LAYER, "usable").withColumn("problems", none).unionByName(store.read(LAYER, "unusable"))
