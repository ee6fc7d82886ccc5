"""Data-quality audits of the raw extracts and of each warehouse layer.

Audits count and classify; they never fix.  Each is one or two aggregations
with map-side combining, so they scale with the data like the loads they check.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import (
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    birth_date_from_text,
    decode,
    decode_country,
    fold_key,
    parse_compact_date,
    parse_day_first_date,
    parse_decimal,
    parse_int,
    parse_iso_date,
    repair_date_text,
)
from tierhouse.functions.codes import UNKNOWN_CRM, UNKNOWN_ERP
from tierhouse.functions.parse import DATE_REPAIR_FROM, EARLIEST_BIRTH_DATE
from tierhouse.operators import contract_violations
from tierhouse.plans.bronze import _field, _well_formed, cust_az12_fields
from tierhouse.plans.gold import customer_suffix_key, erp_match_key
from tierhouse.plans.silver import as_of_date
from tierhouse.schemas import ENTITY_TABLES, SILVER_CONTRACTS

_PROFILED_TABLES = (
    "cust_info_raw",
    "prd_info_raw",
    "sales_details_raw",
    "sales_details_legacy",
    "loc_a101_raw",
    "cust_az12_lines",
    "px_cat_g1v2_raw",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def extract_manifest_reconcile(manifest: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Declared versus received row counts for every extract file."""
    received = []
    for entity, table in ENTITY_TABLES.items():
        df = raw[table]
        if table == "cust_az12_lines":
            df = df.where(F.col("line_no") > 1)
        received.append(
            df.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("entity", F.lit(entity))
        )
    counts = _union(received)
    listed = manifest.select("file_id", F.col("entity").alias("m_entity"), "declared_rows")
    in_manifest = listed.join(
        counts, (listed.file_id == counts.file_id) & (listed.m_entity == counts.entity), "left"
    ).select(
        listed.file_id,
        F.col("m_entity").alias("entity"),
        F.col("declared_rows").cast("bigint").alias("declared_rows"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("actual_rows"),
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == F.coalesce(F.col("rows"), F.lit(0)), "ok")
        .otherwise("count_mismatch")
        .alias("status"),
    )
    unlisted = (
        counts.join(listed.select("file_id"), "file_id", "left_anti")
        .groupBy("file_id")
        .agg(F.min("entity").alias("entity"), F.min_by("rows", "entity").alias("actual_rows"))
        .select(
            "file_id",
            "entity",
            F.lit(None).cast("bigint").alias("declared_rows"),
            F.col("actual_rows").cast("bigint"),
            F.lit("not_in_manifest").alias("status"),
        )
    )
    return in_manifest.unionByName(unlisted)


SALES_TEXT_COLUMNS = (
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
)


def delivery_rank() -> Column:
    """Ordering key of a file in delivery order: missing files last, then id."""
    return F.struct(F.col("delivered_at").isNull(), F.col("delivered_at"), F.col("file_id"))


def sales_lines_deduplicated(raw_sales: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per distinct raw sales line with copies, files and first delivering file.

    Few lines have copies, so combining them before a shuffle gains little.  Bringing copies
    together first lets the count of files and the other results share one shuffle.
    """
    files = manifest.select("file_id", "delivered_at")
    rows = raw_sales.join(files, "file_id", "left").repartition(*SALES_TEXT_COLUMNS)
    return rows.groupBy(*SALES_TEXT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_id").alias("files"),
        F.min(delivery_rank()).getField("file_id").alias("first_file_id"),
    )


def source_column_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls, blanks, exact distinct values and longest value of every raw column.

    Columns are unpivoted to ``(column_name, value)`` pairs and counted per
    distinct value first, so each distinct count is one more aggregation rather
    than one expanded copy of the table per column.
    """
    out = []
    for table in _PROFILED_TABLES:
        df = raw[table]
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]
        )
        per_value = (
            df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        )
        value = F.col("value")
        prof = per_value.groupBy("column_name").agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce(F.sum(F.when(F.trim(value) == "", F.col("n"))), F.lit(0)).cast("bigint").alias("blank_count"),
            F.count(value).cast("bigint").alias("distinct_count"),
            F.max(F.length(value)).cast("int").alias("max_length"),
        )
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "blank_count", "distinct_count")]
        out.append(names.join(prof, "column_name", "left").select(F.lit(table).alias("table_name"), "column_name", *counts, "max_length"))
    return _union(out)


def _outcome(raw_value: Column, parsed: Column, missing: Column | None = None) -> Column:
    empty = raw_value.isNull() | (raw_value == "") if missing is None else missing
    return F.when(empty, "null").when(parsed.isNotNull(), "parsed").otherwise("failed")


def date_parse_outcomes(raw: Mapping[str, DataFrame]) -> DataFrame:
    """How many values of each source date column convert, are missing or fail."""
    specs = {
        "cust_info_raw": [("cst_create_date", parse_iso_date)],
        "prd_info_raw": [("prd_start_dt", parse_iso_date), ("prd_end_dt", parse_iso_date)],
        "sales_details_raw": [(c, parse_compact_date) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        "sales_details_legacy": [
            (c, parse_day_first_date) for c in ("sls_order_dt", "sls_ship_dt", "sls_delivery_dt")
        ],
    }
    frames = []
    for table, cols in specs.items():
        outcomes = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), _outcome(F.col(c), parse(c)).alias("outcome"))
                for c, parse in cols
            ]
        )
        frames.append(raw[table].select(F.lit(table).alias("table_name"), F.inline(outcomes)))
    lines = cust_az12_fields(raw["cust_az12_lines"]).where(_well_formed(F.col("field_count")))
    text = _field(1)
    bdate = _outcome(text, birth_date_from_text(text), repair_date_text(text).isNull())
    frames.append(
        lines.select(
            F.lit("cust_az12_lines").alias("table_name"), F.lit("bdate").alias("column_name"), bdate.alias("outcome")
        )
    )
    return _union(frames).groupBy("table_name", "column_name", "outcome").agg(F.count(F.lit(1)).alias("row_count"))


def sales_amount_sources(raw_sales: DataFrame) -> DataFrame:
    """Where each Bronze sales amount came from: line amount, unit price, or nothing."""
    sales, price = parse_decimal("sls_sales"), parse_decimal("sls_price")
    rows = raw_sales.select(
        F.when(sales.isNotNull(), "sales").when(price.isNotNull(), "price").otherwise("none").alias("amount_source"),
        F.coalesce(sales, price).alias("amount"),
    )
    return rows.groupBy("amount_source").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").cast("decimal(20,2)").alias("amount_sum"),
        F.count_if(F.col("amount") <= 0).alias("negative_or_zero"),
    )


def lag_bucket(lag: Column) -> Column:
    return (
        F.when(lag.isNull(), "unknown")
        .when(lag < 0, "<0")
        .when(lag <= 7, "0-7")
        .when(lag <= 30, "8-30")
        .when(lag <= 90, "31-90")
        .when(lag <= 365, "91-365")
        .otherwise(">365")
    )


def late_arriving_lines(raw_sales: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines per lateness bucket: delivering file's extract date minus order date."""
    files = manifest.select("file_id", "extract_date")
    rows = raw_sales.select("file_id", "sls_ord_num", parse_compact_date("sls_order_dt").alias("d")).join(
        files, "file_id", "left"
    )
    return rows.groupBy(lag_bucket(F.date_diff("extract_date", "d")).alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("sls_ord_num").alias("orders")
    )


def customer_version_ties(bronze_cust: DataFrame) -> DataFrame:
    """Customers whose newest create date is shared by several different rows."""
    versions = bronze_cust.where(F.col("cst_id").isNotNull()).distinct()
    latest = versions.groupBy("cst_id").agg(
        F.max("cst_create_date").alias("latest_date"), F.count(F.lit(1)).alias("versions")
    )
    tied = (
        versions.join(latest, "cst_id")
        .where(F.col("cst_create_date").eqNullSafe(F.col("latest_date")))
        .groupBy("cst_id")
        .agg(F.count(F.lit(1)).alias("tied_versions"))
    )
    return (
        latest.join(tied, "cst_id")
        .where(F.col("tied_versions") > 1)
        .select("cst_id", "latest_date", "tied_versions", "versions")
    )


def birth_date_repairs(lines: DataFrame, as_of) -> DataFrame:
    """Lines per outcome of the birth-date repair and conversion rules."""
    parsed = cust_az12_fields(lines).where(_well_formed(F.col("field_count")))
    text = _field(1)
    repaired = repair_date_text(text)
    day = parse_day_first_date(repaired)
    floor = F.lit(EARLIEST_BIRTH_DATE).cast("date")
    needs_repair = text.rlike(f"[{DATE_REPAIR_FROM}]") | (text != F.trim(text))
    outcome = (
        F.when((day >= floor) & (day > as_of_date(as_of)), "future")
        .when(repaired.isNull(), "blank")
        .when(day < floor, "before_1753")
        .when(day.isNull(), "unparseable")
        .when(needs_repair, "repaired")
        .otherwise("clean")
    )
    return parsed.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))


def product_date_anomalies(bronze_prd: DataFrame) -> DataFrame:
    """Product versions ending before they start, open twice, or without a start."""
    rows = bronze_prd.distinct()
    open_counts = (
        rows.where(F.col("prd_end_dt").isNull())
        .groupBy(F.col("prd_key").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_open"))
    )
    joined = rows.join(open_counts, rows.prd_key.eqNullSafe(open_counts._key), "left")
    found = F.array(
        F.when(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit("end_before_start")),
        F.when(F.col("prd_end_dt").isNull() & (F.col("_open") > 1), F.lit("several_open")),
        F.when(F.col("prd_start_dt").isNull(), F.lit("start_missing")),
    )
    return joined.select(
        "prd_id",
        "prd_key",
        F.explode(F.filter(found, lambda a: a.isNotNull())).alias("anomaly"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
    )


def sales_reference_integrity(raw_sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines per file whose product or customer key has no master row."""
    known_products = products.select(fold_key("prd_key").alias("_pk"), F.lit(True).alias("_p_ok")).where(
        F.col("_pk").isNotNull()
    ).distinct()
    known_customers = customers.select(F.col("cst_id").alias("_cid"), F.lit(True).alias("_c_ok")).distinct()
    rows = raw_sales.select(
        "file_id",
        F.trim("sls_prd_key").alias("pk"),
        F.trim("sls_cust_id").alias("ck"),
    )
    rows = rows.join(known_products, fold_key("pk") == F.col("_pk"), "left")
    rows = rows.join(known_customers, parse_int("ck") == F.col("_cid"), "left")
    p_missing = F.col("_p_ok").isNull()
    c_missing = F.col("_c_ok").isNull()
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(p_missing).alias("p_missing"),
        F.count_distinct(F.when(p_missing, F.col("pk"))).alias("p_distinct"),
        F.count_if(c_missing).alias("c_missing"),
        F.count_distinct(F.when(c_missing, F.col("ck"))).alias("c_distinct"),
    )
    kinds = F.array(
        F.struct(F.lit("product").alias("key_type"), F.col("p_missing").alias("missing"),
                 F.col("p_distinct").alias("distinct_missing")),
        F.struct(F.lit("customer").alias("key_type"), F.col("c_missing").alias("missing"),
                 F.col("c_distinct").alias("distinct_missing")),
    )
    return (
        per_file.select("file_id", "lines", F.inline(kinds))
        .where(F.col("missing") > 0)
        .select("file_id", "key_type", "lines", "missing", "distinct_missing")
    )


def code_map_coverage(
    bronze_cust: DataFrame, bronze_prd: DataFrame, bronze_loc: DataFrame, bronze_az12: DataFrame
) -> DataFrame:
    """Every raw code of the five decoded columns with its label and row count."""
    specs = [
        ("cst_marital_status", bronze_cust, lambda c: decode(c, MARITAL_STATUS, UNKNOWN_CRM)),
        ("cst_gndr", bronze_cust, lambda c: decode(c, CRM_GENDER, UNKNOWN_CRM)),
        ("prd_line", bronze_prd, lambda c: decode(c, PRODUCT_LINE, UNKNOWN_CRM)),
        ("cntry", bronze_loc, decode_country),
        ("gen", bronze_az12, lambda c: decode(c, ERP_GENDER, UNKNOWN_ERP)),
    ]
    frames = []
    for column, df, label in specs:
        counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            counts.select(
                F.lit(column).alias("column_name"), "raw_value", label(F.col("raw_value")).alias("mapped_value"),
                "row_count",
            )
        )
    return _union(frames)


def silver_contract_audit(silver_rows: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per Silver table, column and rule, zero counts included."""
    return _union([contract_violations(silver_rows[t], c) for t, c in SILVER_CONTRACTS.items()])


def customer_source_match_rates(ci: DataFrame, ca: DataFrame, la: DataFrame) -> DataFrame:
    """How many CRM customers find ERP demographics and locations, and ERP rows left over."""
    crm = ci.select(fold_key("cst_key").alias("_k"))
    demo = ca.select(erp_match_key().alias("_k"))
    loc = la.select(erp_match_key().alias("_k"))
    demo_keys = demo.where(F.col("_k").isNotNull()).distinct().withColumn("_d", F.lit(True))
    loc_keys = loc.where(F.col("_k").isNotNull()).distinct().withColumn("_l", F.lit(True))
    crm_keys = crm.where(F.col("_k").isNotNull()).distinct()
    flags = crm.join(demo_keys, "_k", "left").join(loc_keys, "_k", "left")
    demo_only = demo.join(crm_keys, "_k", "left_anti").select(F.count(F.lit(1))).scalar()
    loc_only = loc.join(crm_keys, "_k", "left_anti").select(F.count(F.lit(1))).scalar()
    return flags.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_d").isNotNull()).alias("with_demographics"),
        F.count_if(F.col("_l").isNotNull()).alias("with_location"),
        F.count_if(F.col("_d").isNotNull() & F.col("_l").isNotNull()).alias("with_both"),
    ).select("*", demo_only.alias("erp_only_demographics"), loc_only.alias("erp_only_locations"))


def dim_customers_grain_check(dim: DataFrame, ca: DataFrame, la: DataFrame) -> DataFrame:
    """Customers with more than one dimension row, and the ERP matches behind them."""
    multi = (
        dim.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("customer_number").alias("_number"))
        .where(F.col("row_count") > 1)
    )
    demo = ca.groupBy(erp_match_key().alias("_dk")).agg(F.count(F.lit(1)).alias("demographic_matches"))
    loc = la.groupBy(erp_match_key().alias("_lk")).agg(F.count(F.lit(1)).alias("location_matches"))
    key = fold_key("_number")
    joined = multi.join(demo, key == F.col("_dk"), "left").join(loc, key == F.col("_lk"), "left")
    return joined.select(
        "customer_id",
        "row_count",
        F.coalesce("demographic_matches", F.lit(0)).cast("bigint").alias("demographic_matches"),
        F.coalesce("location_matches", F.lit(0)).cast("bigint").alias("location_matches"),
    )


def fact_orphan_report(fact: DataFrame) -> DataFrame:
    """Fact rows, amounts and orders by whether their product and customer lookups matched."""
    return fact.groupBy(
        F.col("product_key").isNotNull().alias("product_matched"),
        F.col("customer_key").isNotNull().alias("customer_matched"),
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("sales_amount").cast("decimal(20,2)").alias("sales_amount"),
        F.count_distinct("order_number").alias("distinct_orders"),
    )


def _layer_totals(df: DataFrame, layer: str, quantity: str, amount: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(quantity).cast("bigint").alias("quantity_sum"),
        F.sum(amount).cast("decimal(20,2)").alias("amount_sum"),
        F.count_if(F.col(amount).isNull()).alias("null_amounts"),
    ).select(F.lit(layer).alias("layer"), "*")


def amount_reconciliation(bronze_sales: DataFrame, silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts, quantities and amounts of order lines in Bronze, Silver and Gold."""
    return _union(
        [
            _layer_totals(bronze_sales, "bronze", "sls_quantity", "sls_amount"),
            _layer_totals(silver_sales, "silver", "sls_quantity", "sls_amount"),
            _layer_totals(fact, "gold", "quantity", "sales_amount"),
        ]
    )


def fact_suffix_collisions(silver_sales: DataFrame, dim: DataFrame, suffix_width: int) -> DataFrame:
    """Sales customer keys the suffix lookup matches to no customer or to several."""
    keys = (
        silver_sales.where(F.col("sls_cust_key").isNotNull())
        .groupBy("sls_cust_key")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    suffixes = dim.groupBy(customer_suffix_key(suffix_width).alias("_ck")).agg(
        F.count_distinct("customer_id").alias("_matches")
    )
    joined = keys.join(suffixes, fold_key("sls_cust_key") == F.col("_ck"), "left")
    matches = F.coalesce(F.col("_matches"), F.lit(0)).cast("bigint")
    return joined.select("sls_cust_key", matches.alias("matching_customers"), "lines").where(
        F.col("matching_customers") != 1
    )


