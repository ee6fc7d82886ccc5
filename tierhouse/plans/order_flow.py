"""Reports on order lines: returns, backlog, churn, freshness and overstated revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions import parse_compact_date, parse_day_first_date
from tierhouse.plans import bronze
from tierhouse.plans.reports import zero
from tierhouse.plans.silver import as_of_date, as_of_timestamp


def customer_churn_flags(sales: DataFrame, as_of) -> DataFrame:
    """Customers whose days since the last order exceed their median gap between order days.

    Orders after ``as_of`` are left out.  A customer with one order day has no gap and no flag.
    """
    bought = F.col("sls_cust_key").isNotNull() & (F.col("sls_order_dt") <= as_of_date(as_of))
    days = sales.where(bought).select("sls_cust_key", "sls_order_dt").distinct()
    before = F.lag("sls_order_dt").over(Window.partitionBy("sls_cust_key").orderBy("sls_order_dt"))
    per_customer = days.withColumn("gap", F.date_diff("sls_order_dt", before)).groupBy("sls_cust_key").agg(
        F.max("sls_order_dt").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_days"),
        F.median("gap").alias("typical_gap_days"),
    )
    since = F.date_diff(as_of_date(as_of), F.col("last_order_date"))
    return per_customer.select(
        "sls_cust_key",
        "last_order_date",
        "order_days",
        since.alias("days_since_last"),
        "typical_gap_days",
        (since > F.col("typical_gap_days")).alias("churned"),
    )


def product_return_candidates(sales: DataFrame) -> DataFrame:
    """Lines with a negative or zero amount per product and month, with the credited amount."""
    amount = F.col("sls_amount")
    month = F.date_format("sls_order_dt", "yyyy-MM").alias("order_month")
    return sales.where(amount <= 0).groupBy(F.upper("sls_prd_key").alias("product"), month).agg(
        F.count_if(amount < 0).alias("negative_lines"),
        F.count_if(amount == 0).alias("zero_lines"),
        F.sum(F.coalesce("sls_quantity", F.lit(0))).cast("bigint").alias("quantity"),
        (-F.sum(amount)).cast("decimal(20,2)").alias("credit_amount"),
    )


def daily_order_backlog(sales: DataFrame) -> DataFrame:
    """Lines ordered, shipped and still open at the end of every calendar day.

    Lines are summed to one row for each day before the running totals, so only days are
    ordered in one task.
    """
    lines = sales.where(F.col("sls_ship_dt") >= F.col("sls_order_dt"))
    amount = F.coalesce("sls_amount", zero())
    moves = F.array(
        F.struct(F.col("sls_order_dt").alias("day"), F.lit(1).alias("ordered"), F.lit(0).alias("shipped"), amount.alias("amount")),
        F.struct(F.col("sls_ship_dt").alias("day"), F.lit(0).alias("ordered"), F.lit(1).alias("shipped"), (-amount).alias("amount")),
    )
    moved = lines.select(F.inline(moves)).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("ordered", "shipped", "amount")])
    span = moved.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(moved, "day", "left")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    ordered, shipped = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("ordered", "shipped"))
    return days.select(
        "day",
        ordered.alias("ordered_lines"),
        shipped.alias("shipped_lines"),
        F.sum(ordered - shipped).over(so_far).alias("open_lines"),
        F.sum(F.coalesce("amount", zero())).over(so_far).cast("decimal(20,2)").alias("open_amount"),
    )


def sales_data_freshness(manifest: DataFrame, current: DataFrame, legacy: DataFrame, as_of) -> DataFrame:
    """Age of each source's latest file and, for the two sales layouts, latest order date.

    Files delivered after ``as_of`` are left out with their lines, and so are later order
    dates.  Lines of files that the manifest lacks count.
    """
    now, today = as_of_timestamp(as_of), as_of_date(as_of)
    files = manifest.withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
    newest = F.max(F.when(F.col("delivered_at") <= now, F.struct("delivered_at", "file_id")))
    delivered = files.groupBy("entity").agg(newest.alias("file"))

    def dates(raw: DataFrame, entity: str, order_date: Column) -> DataFrame:
        known = raw.select("file_id", order_date.alias("day")).where(F.col("day") <= today)
        return known.groupBy("file_id").agg(F.max("day").alias("day")).withColumn("entity", F.lit(entity))

    ordered = dates(current, "sales_details", parse_compact_date("sls_order_dt")).unionByName(
        dates(legacy, "sales_legacy", parse_day_first_date("sls_order_dt"))
    )
    latest = ordered.join(files.where(F.col("delivered_at") > now), "file_id", "left_anti").groupBy("entity").agg(
        F.max("day").alias("latest_order_date")
    )
    always = manifest.sparkSession.createDataFrame([("sales_details",), ("sales_legacy",)], "entity string")
    entities = manifest.select("entity").unionByName(always).distinct()
    age = now - F.col("file.delivered_at")
    hours = F.extract(F.lit("DAY"), age) * 24 + F.extract(F.lit("HOUR"), age)
    return entities.join(delivered, "entity", "left").join(latest, "entity", "left").select(
        "entity",
        "latest_order_date",
        F.date_diff(today, F.col("latest_order_date")).alias("order_age_days"),
        F.col("file.file_id").alias("latest_file_id"),
        F.col("file.delivered_at").alias("latest_delivered_at"),
        hours.cast("bigint").alias("delivery_age_hours"),
    )


def revenue_overstatement_by_month(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Split each month's fact revenue into net, repeated and fanned-out revenue.

    Lines equal in all their text fields count once in net revenue; further copies are
    repeated revenue.  What lookups with several matches add is fan-out revenue.
    """
    fields = [c for c in raw.columns if c != "file_id"]
    lines = raw.groupBy(*fields).agg(F.count(F.lit(1)).alias("copies"))
    once = bronze.sales_details(lines, "copies")
    amount = F.coalesce("sls_amount", zero())
    nothing = zero().cast("decimal(20,2)")
    stored = once.select(
        F.date_format("sls_order_dt", "yyyy-MM").alias("order_month"),
        nothing.alias("reported"),
        (amount * F.col("copies")).cast("decimal(20,2)").alias("stored"),
        amount.cast("decimal(20,2)").alias("net"),
    )
    reported = F.coalesce("sales_amount", zero()).cast("decimal(20,2)").alias("reported")
    facts = fact.select(F.date_format("order_date", "yyyy-MM").alias("order_month"), reported, nothing.alias("stored"), nothing.alias("net"))
    sums = facts.unionByName(stored).groupBy("order_month").agg(*[F.sum(c).alias(c) for c in ("reported", "stored", "net")])
    return sums.select(
        "order_month",
        F.col("reported").cast("decimal(20,2)").alias("reported_revenue"),
        (F.col("reported") - F.col("stored")).cast("decimal(20,2)").alias("fanout_revenue"),
        (F.col("stored") - F.col("net")).cast("decimal(20,2)").alias("repeated_revenue"),
        F.col("net").cast("decimal(20,2)").alias("net_revenue"),
    )
