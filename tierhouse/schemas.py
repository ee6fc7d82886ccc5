"""Declared schemas and table contracts of the warehouse.

Raw extract tables are all text (plus the delivering ``file_id``); Bronze types
them; Silver adds NOT NULL keys, maximum text widths and a load timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


FILE_ID = StructField("file_id", LongType(), True)

# Raw extracts: one table per kind of CSV extract, text fields as delivered.
RAW_SCHEMAS: dict[str, StructType] = {
    "cust_info_raw": StructType(
        _text(
            "cst_id",
            "cst_key",
            "cst_firstname",
            "cst_lastname",
            "cst_marital_status",
            "cst_gndr",
            "cst_create_date",
        )
        + [FILE_ID]
    ),
    "prd_info_raw": StructType(
        _text("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt")
        + [FILE_ID]
    ),
    "sales_details_raw": StructType(
        _text(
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
        + [FILE_ID]
    ),
    "sales_details_legacy": StructType(
        _text(
            "sls_ord_num",
            "sls_prd_key",
            "sls_cust_key",
            "sls_order_dt",
            "sls_ship_dt",
            "sls_delivery_dt",
            "sls_quantity",
            "sls_amount",
        )
        + [FILE_ID]
    ),
    "loc_a101_raw": StructType(_text("cid", "cntry") + [FILE_ID]),
    "cust_az12_lines": StructType(
        [FILE_ID, StructField("line_no", LongType(), True), StructField("line", StringType(), True)]
    ),
    "px_cat_g1v2_raw": StructType(_text("id", "cat", "subcat", "maintainence") + [FILE_ID]),
}

# Extract entity named in the manifest -> raw table holding its rows.
ENTITY_TABLES: dict[str, str] = {
    "cust_info": "cust_info_raw",
    "prd_info": "prd_info_raw",
    "sales_details": "sales_details_raw",
    "sales_legacy": "sales_details_legacy",
    "loc_a101": "loc_a101_raw",
    "cust_az12": "cust_az12_lines",
    "px_cat_g1v2": "px_cat_g1v2_raw",
}

BRONZE_SALES = StructType(
    [
        StructField("sls_ord_num", StringType(), True),
        StructField("sls_prd_key", StringType(), True),
        StructField("sls_cust_key", StringType(), True),
        StructField("sls_order_dt", DateType(), True),
        StructField("sls_ship_dt", DateType(), True),
        StructField("sls_delivery_dt", DateType(), True),
        StructField("sls_quantity", IntegerType(), True),
        StructField("sls_amount", DecimalType(10, 2), True),
    ]
)

DWH_CREATE_DATE = StructField("dwh_create_date", TimestampNTZType(), True)


@dataclass(frozen=True)
class Contract:
    """What a stored table promises: NOT NULL columns and maximum text widths."""

    table: str
    columns: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)


# Bronze tables and the widths their typed loads enforce (error rows beyond).
BRONZE_WIDTHS: dict[str, dict[str, int]] = {
    "crm_cust_info": {
        "cst_key": 50,
        "cst_firstname": 100,
        "cst_lastname": 100,
        "cst_marital_status": 10,
        "cst_gndr": 10,
    },
    "crm_prod_info": {"prd_key": 50, "prd_nm": 200, "prd_line": 100},
    "erp_loc_a101": {"cid": 50, "cntry": 100},
    "exp_px_cat_g1v2": {"id": 50, "cat": 100, "subcat": 150, "maintainence": 10},
}

# Silver contracts, in declared column order.
SILVER_CONTRACTS: dict[str, Contract] = {
    "crm_cust_info": Contract(
        "crm_cust_info",
        (
            "cst_id",
            "cst_key",
            "cst_firstname",
            "cst_lastname",
            "cst_marital_status",
            "cst_gndr",
            "cst_create_date",
            "dwh_create_date",
        ),
        not_null=("cst_id", "cst_key"),
        widths={
            "cst_key": 50,
            "cst_firstname": 100,
            "cst_lastname": 100,
            "cst_marital_status": 20,
            "cst_gndr": 10,
        },
    ),
    "crm_prod_info": Contract(
        "crm_prod_info",
        (
            "prd_id",
            "cat_id",
            "prd_key",
            "prd_nm",
            "prd_cost",
            "prd_line",
            "prd_start_dt",
            "prd_end_dt",
            "dwh_create_date",
        ),
        not_null=("prd_id",),
        widths={"cat_id": 50, "prd_key": 50, "prd_nm": 200, "prd_line": 50},
    ),
    "crm_sales_details": Contract(
        "crm_sales_details",
        tuple(f.name for f in BRONZE_SALES.fields) + ("dwh_create_date",),
        not_null=("sls_ord_num", "sls_prd_key", "sls_cust_key"),
        widths={"sls_ord_num": 50, "sls_prd_key": 50, "sls_cust_key": 50},
    ),
    "erp_loc_a101": Contract(
        "erp_loc_a101",
        ("cid", "cntry", "dwh_create_date"),
        not_null=("cid",),
        widths={"cid": 50, "cntry": 100},
    ),
    "erp_cust_az12": Contract(
        "erp_cust_az12",
        ("cid", "bdate", "gen", "dwh_create_date"),
        not_null=("cid",),
        widths={"cid": 50, "gen": 20},
    ),
    "exp_px_cat_g1v2": Contract(
        "exp_px_cat_g1v2",
        ("id", "cat", "subcat", "maintainence", "dwh_create_date"),
        not_null=("id",),
        widths={"id": 50, "cat": 100, "subcat": 100, "maintainence": 200},
    ),
}

#: Bronze/Silver table names in load order.
WAREHOUSE_TABLES: tuple[str, ...] = (
    "crm_cust_info",
    "crm_prod_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "exp_px_cat_g1v2",
)
