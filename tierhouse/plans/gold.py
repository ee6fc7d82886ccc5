"""Gold: the star schema — customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys in a total order, so a rebuild over the
same Silver rows gives the same keys.  The fact looks keys up with left joins:
unmatched lines keep a NULL key and several matches repeat the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse import DEFAULT_SUFFIX_WIDTH
from tierhouse.functions import fold_key, strip_chars
from tierhouse.operators import dense_keys, latest_per_key, left_lookup
from tierhouse.operators.joins import CUSTOMER_COPIES

DIM_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "marital_status",
    "gender",
    "birth_date",
    "country",
)

FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "ship_date",
    "delivery_date",
    "quantity",
    "sales_amount",
    "unit_price",
)

DIM_PRODUCT_COLUMNS = (
    "product_id",
    "business_product_key",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
)


def erp_match_key(cid_col: str = "cid"):
    """Comparison form of an ERP customer id: hyphens removed, then folded."""
    return fold_key(strip_chars(cid_col, "-"))


def enrich_customers(ci: DataFrame, ca: DataFrame, la: DataFrame) -> DataFrame:
    """CRM customers left-joined to ERP demographics and locations.

    Keys match ignoring case and trailing spaces; every matching ERP row yields
    an output row.  Both joins use the same key, so the CRM side is shuffled once.
    """
    crm = ci.withColumn("_k", fold_key("cst_key"))
    demo = ca.select(erp_match_key().alias("_k"), F.col("bdate"), F.col("gen")).where(F.col("_k").isNotNull())
    loc = la.select(erp_match_key().alias("_k"), F.col("cntry")).where(F.col("_k").isNotNull())
    return crm.join(demo, "_k", "left").join(loc, "_k", "left")


def dim_customers(ci: DataFrame, ca: DataFrame, la: DataFrame) -> DataFrame:
    """One row per CRM customer (per ERP match), with ERP birth date, gender
    fallback and country, numbered 1..N by customer id then the other columns."""
    enriched = enrich_customers(ci, ca, la)
    gender = F.when(fold_key("cst_gndr") != F.lit("N/A"), F.col("cst_gndr")).otherwise(
        F.coalesce(F.col("gen"), F.lit("n/a"))
    )
    rows = enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cntry").alias("country"),
    )
    order = [F.col(c).asc_nulls_last() for c in DIM_CUSTOMER_COLUMNS]
    return dense_keys(rows, order, "customer_key")


def latest_product_versions(prd: DataFrame) -> DataFrame:
    """The newest version per business key: latest start, then highest id."""
    order = [F.col("prd_start_dt").desc_nulls_last(), F.col("prd_id").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("cat_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")
    ]
    return latest_per_key(prd, ["prd_key"], order)


def dimension_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """The latest version of each product with its category, numbered 1..N."""
    latest = latest_product_versions(prd).withColumn("_k", fold_key("cat_id"))
    cats = cat.select(
        fold_key("id").alias("_k"), F.col("cat"), F.col("subcat"), F.col("maintainence")
    ).where(F.col("_k").isNotNull())
    joined = latest.join(cats, "_k", "left")
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("business_product_key"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintainence").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = [F.col(c).asc_nulls_last() for c in DIM_PRODUCT_COLUMNS]
    keyed = dense_keys(rows, order, "surrogate_product_key")
    return keyed.select("surrogate_product_key", *DIM_PRODUCT_COLUMNS)


def customer_suffix_key(width: int):
    """The last ``width`` characters of the customer number, folded."""
    return fold_key(F.right(F.col("customer_number"), F.lit(width)))


def customers_by_suffix(customers: DataFrame, suffix_width: int = DEFAULT_SUFFIX_WIDTH) -> DataFrame:
    """``customer_suffix`` and ``customer_key`` of each customer; several may share a suffix."""
    return customers.select(customer_suffix_key(suffix_width).alias("customer_suffix"), "customer_key")


def sales_by_suffix(sales: DataFrame, products: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The fact before its customer lookup: one row per order line and matching product.

    Rows hold ``customer_suffix``, by which ``customers_by_suffix`` gives their customers.
    """
    prod = products.select(fold_key("business_product_key").alias("_pk"), "surrogate_product_key")
    lines = sales.withColumn("_pk_fact", fold_key("sls_prd_key"))
    with_product = left_lookup(lines, prod, F.col("_pk_fact"), "_pk", ["surrogate_product_key"], "sls_ord_num")
    return with_product.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("surrogate_product_key").alias("product_key"),
        fold_key("sls_cust_key").alias("customer_suffix"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_delivery_dt").alias("delivery_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_amount").alias("sales_amount"),
        F.try_divide(F.col("sls_amount"), F.col("sls_quantity")).alias("unit_price"),
        *extra,
    )


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    suffix_width: int = DEFAULT_SUFFIX_WIDTH,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One row per order line and matching product and customer.

    The product matches on its business key and the customer on the last
    ``suffix_width`` characters of the customer number, both ignoring case and
    trailing spaces.  ``unit_price`` is amount over quantity, NULL for a zero
    or missing quantity.  ``extra`` names sales columns carried along.
    """
    lines = sales_by_suffix(sales, products, extra)
    owners = customers_by_suffix(customers, suffix_width)
    suffix = F.col("customer_suffix")
    fact = left_lookup(
        lines, owners.withColumnRenamed("customer_suffix", "_ck"), suffix, "_ck", ["customer_key"], "order_number", CUSTOMER_COPIES
    )
    return fact.select(*FACT_COLUMNS, *extra)
