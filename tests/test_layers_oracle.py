"""Each layer job against its reference SQL on the sf0.01 extracts."""

import pytest

from tierhouse.jobs import layers
from tierhouse.plans import bronze_sql, silver_sql
from tests.oracle import assert_same_rows

CASES = [
    (layers.bronze_cust_info, bronze_sql.BRONZE_CUST_INFO_SQL),
    (layers.bronze_prd_info, bronze_sql.BRONZE_PRD_INFO_SQL),
    (layers.bronze_sales_details, bronze_sql.BRONZE_SALES_DETAILS_SQL),
    (layers.bronze_sales_legacy, bronze_sql.BRONZE_SALES_LEGACY_SQL),
    (layers.bronze_loc_a101, bronze_sql.BRONZE_LOC_A101_SQL),
    (layers.bronze_cust_az12, bronze_sql.BRONZE_CUST_AZ12_SQL),
    (layers.bronze_px_cat, bronze_sql.BRONZE_PX_CAT_SQL),
    (layers.cust_az12_quarantine, bronze_sql.CUST_AZ12_QUARANTINE_SQL),
    (layers.sales_all_layouts, bronze_sql.SALES_ALL_LAYOUTS_SQL),
    (layers.silver_cust_info, silver_sql.SILVER_CUST_INFO_SQL),
    (layers.silver_prd_info, silver_sql.SILVER_PRD_INFO_SQL),
    (layers.silver_sales_details, silver_sql.SILVER_SALES_DETAILS_SQL),
    (layers.silver_loc_a101, silver_sql.SILVER_LOC_A101_SQL),
    (layers.silver_cust_az12, silver_sql.SILVER_CUST_AZ12_SQL),
    (layers.silver_px_cat, silver_sql.SILVER_PX_CAT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_layer_matches_reference_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)
