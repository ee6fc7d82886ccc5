"""Days on which a category's revenue stands out from the same weekday in the weeks around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions import fold_key
from tierhouse.plans.reports import zero
from tierhouse.plans.silver import split_product_key
from tierhouse.session import shared_dir

#: Weeks before and after a day that it is compared with.
WEEKS = 8


def product_categories(raw_products: DataFrame, raw_categories: DataFrame) -> DataFrame:
    """``_product`` (folded key) and its ``category``, the first by code point if several."""
    cat_id, key = split_product_key(F.col("prd_key"))
    products = raw_products.select(fold_key(key).alias("_product"), fold_key(cat_id).alias("_id")).distinct()
    names = raw_categories.select(fold_key("id").alias("_id"), F.col("cat").alias("category"))
    return products.join(names, "_id").where("_product IS NOT NULL").groupBy("_product").agg(F.min("category").alias("category"))


def _median(values: Column) -> Column:
    """The middle of an array, or the mean of the middle two; NULL for an empty array."""
    ordered, size = F.array_sort(values), F.size(values)
    middle = lambda at: F.get(ordered, F.floor(at).cast("int"))
    return F.when(size > 0, (middle((size - 1) / 2) + middle(size / 2)) / 2)


def category_unusual_days(sales: DataFrame, categories: DataFrame, factor: float = 8.0) -> DataFrame:
    """Every category and calendar day with its expected revenue and whether it is unusual.

    ``categories`` comes from ``product_categories``.  Expected is the median of the same weekday up
    to ``WEEKS`` weeks away; a day is unusual if it is off by more than ``factor`` times the
    median deviation of those days.
    """
    dated = sales.where("sls_order_dt IS NOT NULL").join(categories, fold_key("sls_prd_key") == F.col("_product"), "left")
    shared_dir(sales.sparkSession)
    sums = dated.groupBy("category", F.col("sls_order_dt").alias("day")).agg(F.coalesce(F.sum("sls_amount"), zero()).alias("sold"))
    sums = sums.checkpoint(eager=True)  # one row a category and day, read several times
    days = F.sequence(sums.select(F.min("day")).scalar(), sums.select(F.max("day")).scalar())
    every = sums.select(F.col("category").alias("_category")).distinct().select("_category", F.explode(days).alias("_day"))
    sold = sums.withColumnRenamed("category", "_of")
    grid = every.join(sold, F.col("_category").eqNullSafe(F.col("_of")) & (F.col("_day") == F.col("day")), "left").select(
        F.col("_category").alias("category"), F.col("_day").alias("day"), F.coalesce("sold", zero()).cast("decimal(20,2)").alias("revenue")
    )
    weeks = Window.partitionBy("category", F.weekday("day")).orderBy("day")
    amount = F.collect_list(F.col("revenue").cast("double"))
    near = grid.withColumn("near", F.concat(amount.over(weeks.rowsBetween(-WEEKS, -1)), amount.over(weeks.rowsBetween(1, WEEKS))))
    expected = near.withColumn("expected", _median(F.col("near")))
    spread = expected.withColumn("spread", _median(F.transform("near", lambda x: F.abs(x - F.col("expected")))))
    off = F.abs(F.col("revenue").cast("double") - F.col("expected"))
    return spread.select("category", "day", "revenue", "expected", "spread", (off > factor * F.col("spread")).alias("unusual"))
