"""Bronze: raw extract text typed into warehouse columns.

Typed loads (customers, products, locations, categories) drop rows that cannot
be loaded and fail beyond an error budget, as a bulk load with a maximum error
count would.  The staged sales loads never drop a row: a bad value becomes
NULL.  The ERP customer file is parsed from raw lines; malformed lines are set
aside for the quarantine report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import (
    birth_date_from_text,
    parse_compact_date,
    parse_day_first_date,
    parse_decimal,
    parse_int,
    parse_iso_date,
    strip_chars,
    trim_spaces,
)
from tierhouse.operators import guard_error_budget
from tierhouse.schemas import BRONZE_SALES, BRONZE_WIDTHS

BRONZE_SALES_COLUMNS = BRONZE_SALES.fields
from tierhouse.sources.lines import split_delimited_line, unquote

#: Error rows a typed load tolerates before it fails.
TYPED_LOAD_MAX_ERRORS = 10
#: Malformed lines the ERP customer load tolerates before it fails.
CUST_AZ12_MAX_MALFORMED = 100_000


def _unconverted(raw: Column, typed: Column) -> Column:
    return raw.isNotNull() & typed.isNull()


def _too_wide(widths: dict[str, int]) -> list[Column]:
    return [F.coalesce(F.length(F.col(c)) > w, F.lit(False)) for c, w in widths.items()]


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def cust_info(raw: DataFrame, max_errors: int = TYPED_LOAD_MAX_ERRORS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed CRM customers: integer id and ISO create date; text and columns to keep as delivered."""
    cst_id = parse_int("cst_id")
    created = parse_iso_date("cst_create_date")
    errors = [
        _unconverted(F.col("cst_id"), cst_id),
        _unconverted(F.col("cst_create_date"), created),
        *_too_wide(BRONZE_WIDTHS["crm_cust_info"]),
    ]
    typed = raw.select(
        cst_id.alias("cst_id"),
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
        created.alias("cst_create_date"),
        *keep,
        _any(errors).alias("_error"),
    )
    return guard_error_budget(typed, F.col("_error"), max_errors, "crm_cust_info").drop("_error")


def prd_info(raw: DataFrame, max_errors: int = TYPED_LOAD_MAX_ERRORS) -> DataFrame:
    """Typed CRM product versions; end dates before start dates pass through."""
    prd_id = parse_int("prd_id")
    cost = parse_decimal("prd_cost")
    start = parse_iso_date("prd_start_dt")
    end = parse_iso_date("prd_end_dt")
    errors = [
        _unconverted(F.col("prd_id"), prd_id),
        _unconverted(F.col("prd_cost"), cost),
        _unconverted(F.col("prd_start_dt"), start),
        _unconverted(F.col("prd_end_dt"), end),
        *_too_wide(BRONZE_WIDTHS["crm_prod_info"]),
    ]
    typed = raw.select(
        prd_id.alias("prd_id"),
        "prd_key",
        "prd_nm",
        cost.alias("prd_cost"),
        "prd_line",
        start.alias("prd_start_dt"),
        end.alias("prd_end_dt"),
        _any(errors).alias("_error"),
    )
    return guard_error_budget(typed, F.col("_error"), max_errors, "crm_prod_info").drop("_error")


def sales_details(raw: DataFrame, *keep: str) -> DataFrame:
    """Current-layout order lines: nine text fields to eight typed columns, then those to keep.

    The amount is the line amount, or the unit price when the amount does not
    convert (the source's fallback, kept as it is).
    """
    return raw.select(*_sales_details_columns(), *keep)


def _sales_details_columns() -> list[Column]:
    return [
        F.col("sls_ord_num"),
        trim_spaces("sls_prd_key").alias("sls_prd_key"),
        trim_spaces("sls_cust_id").alias("sls_cust_key"),
        parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        parse_compact_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_compact_date("sls_due_dt").alias("sls_delivery_dt"),
        parse_int("sls_quantity").alias("sls_quantity"),
        F.coalesce(parse_decimal("sls_sales"), parse_decimal("sls_price")).alias("sls_amount"),
    ]


def sales_legacy(raw: DataFrame) -> DataFrame:
    """Older eight-field layout: integer order number, day-first dates, quoted amounts."""
    return raw.select(*_sales_legacy_columns())


def _sales_legacy_columns() -> list[Column]:
    return [
        parse_int("sls_ord_num").alias("sls_ord_num"),
        trim_spaces("sls_prd_key").alias("sls_prd_key"),
        trim_spaces("sls_cust_key").alias("sls_cust_key"),
        parse_day_first_date("sls_order_dt").alias("sls_order_dt"),
        parse_day_first_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_day_first_date("sls_delivery_dt").alias("sls_delivery_dt"),
        parse_int("sls_quantity").alias("sls_quantity"),
        parse_decimal(strip_chars("sls_amount", '"')).alias("sls_amount"),
    ]


def sales_all_layouts(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both sales layouts in one typed set, tagged ``layout`` 'v2' or 'v1'.

    Legacy order numbers become their decimal text.
    """
    v2 = sales_details(current).withColumn("layout", F.lit("v2"))
    v1 = sales_legacy(legacy).withColumn("sls_ord_num", F.col("sls_ord_num").cast("string"))
    return v2.unionByName(v1.withColumn("layout", F.lit("v1")))


def loc_a101(raw: DataFrame, max_errors: int = TYPED_LOAD_MAX_ERRORS) -> DataFrame:
    """ERP locations copied as delivered; over-wide rows are load errors."""
    typed = raw.select("cid", "cntry", _any(_too_wide(BRONZE_WIDTHS["erp_loc_a101"])).alias("_error"))
    return guard_error_budget(typed, F.col("_error"), max_errors, "erp_loc_a101").drop("_error")


def px_cat(raw: DataFrame, max_errors: int = TYPED_LOAD_MAX_ERRORS) -> DataFrame:
    """ERP product categories copied as delivered (``maintainence`` spelling kept)."""
    typed = raw.select(
        "id", "cat", "subcat", "maintainence", _any(_too_wide(BRONZE_WIDTHS["exp_px_cat_g1v2"])).alias("_error")
    )
    return guard_error_budget(typed, F.col("_error"), max_errors, "exp_px_cat_g1v2").drop("_error")


def cust_az12_fields(lines: DataFrame) -> DataFrame:
    """Data lines of the ERP customer file with their split fields.

    Line 1 of every file is the header and is skipped.  Adds ``_fields`` (raw
    fields) and ``field_count`` (NULL for an unclosed quote).
    """
    fields, count = split_delimited_line(F.col("line"))
    return lines.where(F.col("line_no") > 1).select(
        "file_id", "line_no", "line", fields.alias("_fields"), count.cast("int").alias("field_count")
    )


def _well_formed(field_count: Column) -> Column:
    return F.coalesce(field_count == 3, F.lit(False))


def _field(i: int) -> Column:
    """Field ``i`` without enclosing quotes; an empty field is NULL."""
    return F.nullif(unquote(F.col("_fields")[i]), F.lit(""))


def _bind(df: DataFrame, **columns: Column) -> DataFrame:
    """Only these columns, computed once for each row.

    A plain projection is merged into later ones, which then repeat its expressions wherever
    they use a column; with long expressions the code gets too large to compile.
    """
    return df.select(F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def cust_az12(lines: DataFrame, max_malformed: int = CUST_AZ12_MAX_MALFORMED) -> DataFrame:
    """Typed ERP customers from raw lines: trimmed id and gender, repaired birth date.

    Malformed lines yield no row; more than ``max_malformed`` fail the load.
    Future birth dates are kept here (Silver removes them).
    """
    parsed = cust_az12_fields(lines)
    guarded = guard_error_budget(parsed, ~_well_formed(F.col("field_count")), max_malformed, "erp_cust_az12")
    split = _bind(guarded, _fields=F.col("_fields"))
    parts = _bind(split, cid=_field(0), bdate=_field(1), gen=_field(2))
    return parts.select(
        trim_spaces("cid").alias("cid"), birth_date_from_text("bdate").alias("bdate"), trim_spaces("gen").alias("gen")
    )


def cust_az12_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed data lines of the ERP customer file, with their field counts."""
    parsed = cust_az12_fields(lines)
    return parsed.where(~_well_formed(F.col("field_count"))).select("file_id", "line_no", "line", "field_count")
