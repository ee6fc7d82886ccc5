"""Sales reports over the Gold star schema.

Every report starts from fact rows and aggregates with partial (map-side)
aggregation, so a customer or product holding a large share of the lines never
lands whole on one task.  Per-customer sequences (order gaps) are first reduced
to distinct order days.  Global rankings use positions from the distributed
sort in ``dense_keys`` rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators import dense_keys, left_lookup
from tierhouse.operators.joins import CUSTOMER_COPIES
from tierhouse.plans.silver import as_of_date



def zero() -> Column:
    """0.00 as decimal(10,2), the type of fact amounts."""
    return F.lit(0).cast("decimal(10,2)")


def order_month(c: Column | str = "order_date") -> Column:
    """'yyyy-MM' of a date; NULL for a NULL date."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def revenue_or_zero(c: str = "sales_amount") -> Column:
    """Sum of amounts with NULL counted as 0, as decimal(20,2)."""
    return F.sum(F.coalesce(F.col(c), zero())).cast("decimal(20,2)")


def revenue(c: str = "sales_amount") -> Column:
    """Sum of amounts ignoring NULLs (NULL when all are NULL), as decimal(20,2)."""
    return F.sum(F.col(c)).cast("decimal(20,2)")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def with_customers(fact: DataFrame, customers: DataFrame, take=("customer_id", "country")) -> DataFrame:
    """Fact rows left-joined to customer attributes by surrogate key."""
    return left_lookup(fact, customers, F.col("customer_key"), "customer_key", list(take), "order_number", CUSTOMER_COPIES)


def with_products(fact: DataFrame, products: DataFrame, take=("category", "subcategory")) -> DataFrame:
    """Fact rows left-joined to product attributes by surrogate key."""
    return left_lookup(fact, products, F.col("product_key"), "surrogate_product_key", list(take), "order_number")


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Orders, lines, quantity and revenue per order month (NULL month for NULL dates)."""
    return fact.groupBy(order_month().alias("order_month")).agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        revenue().alias("revenue"),
    )


def revenue_by_country_year(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, active customers and revenue per order year and customer country."""
    rows = with_customers(fact, customers)
    return rows.groupBy(F.year("order_date").alias("order_year"), F.col("country")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        revenue().alias("revenue"),
    )


def revenue_by_category_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, products, quantity and revenue per order year, category and subcategory."""
    rows = with_products(fact, products)
    return rows.groupBy(F.year("order_date").alias("order_year"), "category", "subcategory").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_key").alias("products"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        revenue().alias("revenue"),
    )


def revenue_by_product_line_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per order year and product line, with its share of the year's revenue."""
    rows = with_products(fact, products, take=("product_line",))
    by_line = rows.groupBy(F.year("order_date").alias("order_year"), "product_line").agg(
        F.count(F.lit(1)).alias("lines"), revenue().alias("revenue")
    )
    year_total = F.sum("revenue").over(Window.partitionBy("order_year"))
    return by_line.select(
        "order_year", "product_line", "lines", "revenue", ratio(F.col("revenue"), year_total).alias("share")
    )


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue products of each category (NULL category is a group)."""
    per_product = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("lines"), revenue_or_zero().alias("revenue"))
    )
    named = per_product.join(
        products.select(
            F.col("surrogate_product_key").alias("product_key"), "category", "product_name"
        ),
        "product_key",
        "inner",
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    )
    return (
        named.withColumn("ranking", rank)
        .where(F.col("ranking") <= k)
        .select("category", "ranking", "product_key", "product_name", "lines", "revenue")
    )


def per_customer(fact: DataFrame, owners: DataFrame | None, *totals: Column) -> DataFrame:
    """``totals`` over the fact rows of each customer key.

    With ``owners`` (``customer_suffix``, ``customer_key``) the fact holds suffixes instead of
    keys.  Each suffix is then summed once for all its customers, whose number grows with the
    customer table, instead of repeating its lines for each of them.
    """
    key = "customer_key" if owners is None else "customer_suffix"
    summed = fact.where(F.col(key).isNotNull()).groupBy(key).agg(*totals)
    return summed if owners is None else owners.join(summed, key).drop(key)


def customer_totals(fact: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Per customer key: first and last order date, orders, lines and revenue.

    ``owners``: see ``per_customer``.
    """
    return per_customer(
        fact,
        owners,
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        revenue_or_zero().alias("revenue"),
    )


def top_customers_by_revenue(
    fact: DataFrame, customers: DataFrame, k: int = 100, owners: DataFrame | None = None
) -> DataFrame:
    """The ``k`` customers with the highest revenue, ranked 1..k."""
    totals = customer_totals(fact, owners)
    top = totals.orderBy(F.col("revenue").desc(), F.col("customer_key").asc()).limit(k)
    ranked = top.withColumn(
        "ranking", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_key").asc()))
    )
    named = left_lookup(ranked, customers, F.col("customer_key"), "customer_key", ["customer_id", "country"])
    return named.select("ranking", "customer_key", "customer_id", "country", "orders", "lines", "revenue")


def customer_lifetime_summary(fact: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Each customer's purchase history in one row."""
    return customer_totals(fact, owners).select(
        "customer_key",
        "first_order_date",
        "last_order_date",
        "orders",
        "lines",
        "revenue",
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        F.date_diff("last_order_date", "first_order_date").alias("active_days"),
    )


def tile(position: Column, n: Column, tiles: int) -> Column:
    """The ``ntile`` group of a 1-based ``position`` among ``n`` sorted rows.

    The first ``n % tiles`` groups hold one row more than the others.
    """
    q = F.floor(n / tiles)
    r = n % tiles
    big = r * (q + 1)
    return F.when(position <= big, F.ceil(position / (q + 1))).otherwise(
        r + F.ceil((position - big) / q)
    ).cast("int")


def customer_rfm_scores(fact: DataFrame, as_of, owners: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 (5 best) per customer."""
    base = customer_lifetime_summary(fact, owners).where(F.col("last_order_date").isNotNull()).select(
        "customer_key",
        F.date_diff(as_of_date(as_of), F.col("last_order_date")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    key = F.col("customer_key").asc()
    scored = dense_keys(base, [F.col("recency_days").desc(), key], "_r")
    scored = dense_keys(scored, [F.col("frequency").asc(), key], "_f")
    scored = dense_keys(scored, [F.col("monetary").asc(), key], "_m")
    n = scored.select(F.count(F.lit(1))).scalar()
    out = scored.select(
        "customer_key",
        "recency_days",
        "frequency",
        "monetary",
        tile(F.col("_r"), n, 5).alias("r_score"),
        tile(F.col("_f"), n, 5).alias("f_score"),
        tile(F.col("_m"), n, 5).alias("m_score"),
    )
    return out.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per first-order cohort and months since the cohort month."""
    active = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", _month_index(F.col("order_date")).alias("month_ix"))
        .distinct()
    )
    first = active.groupBy("customer_key").agg(F.min("month_ix").alias("cohort_ix"))
    sizes = first.groupBy("cohort_ix").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "customer_key")
        .groupBy("cohort_ix", (F.col("month_ix") - F.col("cohort_ix")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    cohort = F.format_string("%04d-%02d", F.floor(F.col("cohort_ix") / 12), F.col("cohort_ix") % 12 + 1)
    return counts.join(sizes, "cohort_ix").select(
        cohort.alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_rate(fact: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Per first-order year: customers and those with at least two orders."""
    customers = per_customer(
        fact.where(F.col("order_date").isNotNull() & F.col("order_number").isNotNull()),
        owners,
        F.year(F.min("order_date")).alias("first_year"),
        F.count_distinct("order_number").alias("orders"),
    )
    return (
        customers.groupBy("first_year")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") >= 2).alias("repeat_customers"))
        .withColumn("repeat_rate", ratio(F.col("repeat_customers"), F.col("customers")))
    )


def shipping_lead_times(fact: DataFrame) -> DataFrame:
    """Days from order to shipment per order month, with early and late shipments."""
    days = F.date_diff("ship_date", "order_date")
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(order_month().alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("ship_date").alias("shipped_lines"),
            F.avg(days).cast("double").alias("avg_ship_days"),
            F.max(days).cast("int").alias("max_ship_days"),
            F.count_if(F.col("ship_date") < F.col("order_date")).alias("ship_before_order"),
            F.count_if(F.col("ship_date") > F.col("delivery_date")).alias("late_lines"),
        )
    )


def avg_order_value_by_month(fact: DataFrame) -> DataFrame:
    """Orders, revenue, average order value and lines per order for each month."""
    orders = (
        fact.where(F.col("order_date").isNotNull() & F.col("order_number").isNotNull())
        .groupBy(order_month().alias("order_month"), "order_number")
        .agg(F.count(F.lit(1)).alias("lines"), revenue_or_zero().alias("value"))
    )
    return orders.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").cast("decimal(20,2)").alias("revenue"),
        (F.sum("value").cast("double") / F.count(F.lit(1))).alias("avg_order_value"),
        (F.sum("lines").cast("double") / F.count(F.lit(1))).alias("avg_lines_per_order"),
        F.max("value").cast("decimal(20,2)").alias("max_order_value"),
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue (NULL amounts as 0) per calendar month with rows."""
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(revenue_or_zero().alias("revenue"))
    )


def running_revenue_ytd(fact: DataFrame) -> DataFrame:
    """Monthly revenue with its running year-to-date total."""
    ytd = Window.partitionBy("order_year").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_revenue(fact).withColumn("ytd_revenue", F.sum("revenue").over(ytd).cast("decimal(20,2)"))


def revenue_mom_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue against the previous calendar month and the same month a year before."""
    months = monthly_revenue(fact).select(
        (F.col("order_year") * 12 + F.col("order_month") - 1).alias("ix"), "revenue"
    )
    prev = months.select((F.col("ix") + 1).alias("ix"), F.col("revenue").alias("prev_month_revenue"))
    yoy = months.select((F.col("ix") + 12).alias("ix"), F.col("revenue").alias("yoy_revenue"))
    joined = months.join(prev, "ix", "left").join(yoy, "ix", "left")
    label = F.format_string("%04d-%02d", F.floor(F.col("ix") / 12), F.col("ix") % 12 + 1)
    return joined.select(
        label.alias("order_month"),
        "revenue",
        "prev_month_revenue",
        (ratio(F.col("revenue"), F.col("prev_month_revenue")) - 1).alias("mom_growth"),
        "yoy_revenue",
        (ratio(F.col("revenue"), F.col("yoy_revenue")) - 1).alias("yoy_growth"),
    )


def demographic_revenue_mix(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, lines and revenue per gender and marital status."""
    # Dimension keys are unique and never NULL, so the inner join keeps exactly
    # the fact rows that carry a customer key.
    rows = with_customers(fact, customers, ("customer_id", "gender", "marital_status"))
    return rows.where(F.col("customer_key").isNotNull()).groupBy("gender", "marital_status").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
        revenue_or_zero().alias("revenue"),
    )


def age_in_years(birth: Column, on: Column) -> Column:
    """Whole years completed from ``birth`` to ``on`` (a birthday on ``on`` counts)."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull() | (age < 0), "unknown")
        .when(age < 25, "under 25")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .when(age < 65, "55-64")
        .otherwise("65 and over")
    )


def age_band_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, customers and revenue by age band at the time of each order."""
    rows = with_customers(fact, customers, ("customer_id", "birth_date"))
    band = age_band(age_in_years(F.col("birth_date"), F.col("order_date")))
    return rows.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        revenue_or_zero().alias("revenue"),
    )


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and revenue over year, country and category with all subtotals.

    The fact is first reduced to the finest grain; the cube then runs over
    those few rows.  ``totals`` is the grouping bitmask (4 year, 2 country,
    1 category).
    """
    rows = with_products(with_customers(fact, customers, ("country",)), products, ("category",))
    finest = rows.groupBy(F.year("order_date").alias("order_year"), "country", "category").agg(
        F.count(F.lit(1)).alias("lines"), revenue_or_zero().alias("revenue")
    )
    return finest.cube("order_year", "country", "category").agg(
        F.grouping_id().cast("int").alias("totals"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    ).select("order_year", "country", "category", "totals", "lines", "revenue")


def customer_order_gaps(fact: DataFrame) -> DataFrame:
    """Smallest, largest and mean days between a customer's consecutive order days."""
    days = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", "order_date")
        .distinct()
    )
    prev = F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date"))
    gaps = days.withColumn("gap", F.date_diff(F.col("order_date"), prev))
    per = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("gap").cast("int").alias("min_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
        F.date_diff(F.max("order_date"), F.min("order_date")).alias("_span"),
    )
    return per.where(F.col("order_days") >= 2).select(
        "customer_key",
        "order_days",
        "min_gap_days",
        "max_gap_days",
        (F.col("_span").cast("double") / (F.col("order_days") - 1)).alias("avg_gap_days"),
    )


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order number with customer, dates, lines, quantity and value."""
    return (
        fact.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("customer_key").alias("customer_key"),
            F.count_distinct("customer_key").alias("customers"),
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("last_ship_date"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            revenue_or_zero().alias("order_value"),
        )
    )


def revenue_concentration(fact: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Cumulative revenue share of the top ``pct`` percent of customers, pct 1..100.

    Each customer's rank position assigns it to the first percentile step that
    includes it; step sums and a running total over the 100 steps give the
    curve without collecting customers anywhere.
    """
    totals = customer_totals(fact, owners).select("customer_key", "revenue")
    ranked = dense_keys(totals, [F.col("revenue").desc(), F.col("customer_key").asc()], "_pos")
    n = ranked.select(F.count(F.lit(1))).scalar()
    total = ranked.select(F.sum("revenue")).scalar()
    step = (F.floor((F.col("_pos") - 1) * 100 / n) + 1).cast("int")
    per_step = ranked.groupBy(step.alias("pct")).agg(F.sum("revenue").alias("_step_revenue"))
    steps = ranked.sparkSession.range(1, 101).select(F.col("id").cast("int").alias("pct"))
    running = Window.orderBy("pct").rowsBetween(Window.unboundedPreceding, 0)
    curve = (
        steps.join(per_step, "pct", "left")
        .withColumn("top_revenue", F.sum(F.coalesce("_step_revenue", zero())).over(running).cast("decimal(20,2)"))
        .where(n > 0)
    )
    return curve.select(
        "pct",
        F.ceil(F.col("pct") * n / 100).cast("bigint").alias("top_customers"),
        "top_revenue",
        ratio(F.col("top_revenue"), total).alias("revenue_share"),
    )


def new_vs_returning_revenue(fact: DataFrame) -> DataFrame:
    """Each month's customers and revenue split into first-time and returning."""
    per_month = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_key", _month_index(F.col("order_date")).alias("ix"))
        .agg(revenue_or_zero().alias("rev"))
    )
    first = per_month.groupBy("customer_key").agg(F.min("ix").alias("first_ix"))
    tagged = per_month.join(first, "customer_key").withColumn("is_new", F.col("ix") == F.col("first_ix"))
    label = F.format_string("%04d-%02d", F.floor(F.col("ix") / 12), F.col("ix") % 12 + 1)
    return tagged.groupBy(label.alias("order_month")).agg(
        F.count_if("is_new").alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
        F.sum(F.when(F.col("is_new"), F.col("rev")).otherwise(zero())).cast("decimal(20,2)").alias("new_revenue"),
        F.sum(F.when(~F.col("is_new"), F.col("rev")).otherwise(zero())).cast("decimal(20,2)").alias("returning_revenue"),
    )


def sales_flat(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact row with the attributes of its customer and product."""
    own = ["order_number", "order_date", "ship_date", "delivery_date", "quantity", "sales_amount", "unit_price"]
    buyer = ["customer_id", "customer_number", "marital_status", "gender", "birth_date", "country"]
    item = ["business_product_key", "product_name", "category", "subcategory", "product_line"]
    return with_products(with_customers(fact, customers, buyer), products, item).select(*own, *buyer, *item)
