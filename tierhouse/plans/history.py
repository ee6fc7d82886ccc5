"""Version history: product validity intervals, point-in-time product lookups,
cost history and the customer version history (type-2 dimension).

Point-in-time lookups avoid a join that fans each order line out to every
version.  Versions are first turned into non-overlapping intervals
``[start, next start)`` per product, so each line matches at most one interval
through an equi-join on the product key plus a range condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions import fold_key
from tierhouse.operators import latest_per_key
from tierhouse.plans.silver import OPEN_END, cleanse_customers, customer_version_order


def product_intervals(prd: DataFrame) -> DataFrame:
    """Per folded product key, the winning version of each start date and the
    start of the next version (``_until``, NULL for the newest).

    Versions sharing a start date resolve to the highest ``prd_id``.
    """
    versions = prd.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull()).withColumn(
        "_vk", fold_key("prd_key")
    )
    winners = latest_per_key(
        versions,
        ["_vk", "prd_start_dt"],
        [F.col("prd_id").desc_nulls_last(), F.col("prd_cost").asc_nulls_last(), F.col("cat_id").asc_nulls_last()],
    )
    following = Window.partitionBy("_vk").orderBy("prd_start_dt")
    return winners.select(
        "_vk", "prd_start_dt", F.lead("prd_start_dt").over(following).alias("_until"), "prd_id", "prd_cost", "cat_id"
    )


def sales_with_product_version_asof(
    sales: DataFrame, prd: DataFrame, keep_category: bool = False
) -> DataFrame:
    """Each order line with the product version in effect on its order date."""
    intervals = product_intervals(prd)
    d = F.col("sls_order_dt")
    cond = (
        (fold_key("sls_prd_key") == F.col("_vk"))
        & (d >= F.col("prd_start_dt"))
        & (F.col("_until").isNull() | (d < F.col("_until")))
    )
    joined = sales.join(intervals, cond, "left")
    cols = ["sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_amount", "prd_id", "prd_cost"]
    return joined.select(*cols, *(["cat_id"] if keep_category else []))


def _costed(rows: DataFrame) -> Column:
    return F.col("sls_amount").isNotNull() & F.col("sls_quantity").isNotNull() & F.col("prd_cost").isNotNull()


def margin_by_category_year(asof_rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, cost and margin per category and order year at point-in-time cost."""
    names = categories.groupBy(fold_key("id").alias("_ck")).agg(F.min("cat").alias("category"))
    rows = asof_rows.where(F.col("sls_order_dt").isNotNull()).join(
        names, fold_key("cat_id") == F.col("_ck"), "left"
    )
    costed = _costed(rows)
    line_cost = F.col("prd_cost") * F.col("sls_quantity")
    agg = rows.groupBy(F.year("sls_order_dt").alias("order_year"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(costed).alias("costed_lines"),
        F.sum(F.when(costed, F.col("sls_amount"))).cast("decimal(20,2)").alias("revenue"),
        F.sum(F.when(costed, line_cost)).cast("decimal(22,2)").alias("cost"),
    )
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(23,2)")
    return agg.select(
        "*",
        margin.alias("margin"),
        F.when(F.col("revenue") != 0, margin.cast("double") / F.col("revenue").cast("double")).alias("margin_pct"),
    )


def below_cost_lines(asof_rows: DataFrame) -> DataFrame:
    """Per order year: costed lines, lines sold below point-in-time cost and the shortfall."""
    rows = asof_rows.where(F.col("sls_order_dt").isNotNull() & _costed(asof_rows))
    line_cost = F.col("prd_cost") * F.col("sls_quantity")
    below = F.col("sls_amount") < line_cost
    return rows.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("costed_lines"),
        F.count_if(below).alias("below_cost"),
        F.sum(F.when(below, line_cost - F.col("sls_amount"))).cast("decimal(23,2)").alias("shortfall"),
        F.count_if(F.col("sls_amount") <= 0).alias("nonpositive"),
    )


def _version_order() -> Column:
    """Versions by start date then id, NULLs last; remaining columns break ties."""
    return F.struct(
        F.col("prd_start_dt").isNull(),
        F.col("prd_start_dt"),
        F.col("prd_id").isNull(),
        F.col("prd_id"),
        F.col("prd_cost"),
    )


def product_cost_changes(prd: DataFrame) -> DataFrame:
    """First, last, lowest and highest cost of each product's versions."""
    rows = prd.distinct()
    per = rows.groupBy("prd_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("prd_cost", _version_order()).alias("first_cost"),
        F.max_by("prd_cost", _version_order()).alias("last_cost"),
        F.min("prd_cost").alias("min_cost"),
        F.max("prd_cost").alias("max_cost"),
    )
    change = F.when(
        F.col("first_cost") != 0,
        (F.col("last_cost") - F.col("first_cost")).cast("double") / F.col("first_cost").cast("double"),
    )
    return per.select("*", change.alias("change_pct"))


def product_version_intervals(prd: DataFrame) -> DataFrame:
    """Validity intervals derived from start dates, with conflicts against recorded ends."""
    rows = prd.distinct().where(F.col("prd_start_dt").isNotNull())
    w = Window.partitionBy("prd_key").orderBy(
        "prd_start_dt", "prd_id", F.col("prd_cost").asc_nulls_last(), F.col("prd_nm").asc_nulls_last()
    )
    nxt = F.lead("prd_start_dt").over(w)
    valid_to = F.when(nxt.isNotNull(), F.greatest(F.date_sub(nxt, 1), F.col("prd_start_dt")))
    out = rows.select(
        "prd_key",
        "prd_id",
        F.col("prd_cost").alias("cost"),
        F.col("prd_start_dt").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.col("prd_end_dt").alias("recorded_end"),
    )
    recorded = F.when(F.col("recorded_end") != F.lit(OPEN_END).cast("date"), F.col("recorded_end"))
    return out.withColumn("end_conflict", ~recorded.eqNullSafe(F.col("valid_to")))


def customer_history_scd2(bronze_cust: DataFrame, as_of) -> DataFrame:
    """Every dated CRM customer version with validity interval and current flag."""
    dated = bronze_cust.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    per_day = latest_per_key(dated, ["cst_id", "cst_create_date"], customer_version_order()[1:])
    cleansed = cleanse_customers(per_day, as_of)
    w = Window.partitionBy("cst_id").orderBy("cst_create_date")
    nxt = F.lead("cst_create_date").over(w)
    return cleansed.select(
        "cst_id",
        F.row_number().over(w).alias("version"),
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )
