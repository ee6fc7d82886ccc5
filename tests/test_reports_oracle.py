"""Sales reports against their reference SQL on the sf0.01 extracts."""

import pytest

from tierhouse.jobs import reports
from tierhouse.plans import reports_sql as S
from tests.oracle import assert_same_rows

CASES = [
    (reports.revenue_by_month, S.REVENUE_BY_MONTH_SQL),
    (reports.revenue_by_country_year, S.REVENUE_BY_COUNTRY_YEAR_SQL),
    (reports.revenue_by_category_year, S.REVENUE_BY_CATEGORY_YEAR_SQL),
    (reports.revenue_by_product_line_year, S.REVENUE_BY_PRODUCT_LINE_YEAR_SQL),
    (reports.top_products_per_category, S.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (reports.top_customers_by_revenue, S.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (reports.customer_lifetime_summary, S.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (reports.customer_rfm_scores, S.CUSTOMER_RFM_SCORES_SQL),
    (reports.cohort_retention, S.COHORT_RETENTION_SQL),
    (reports.repeat_purchase_rate, S.REPEAT_PURCHASE_RATE_SQL),
    (reports.shipping_lead_times, S.SHIPPING_LEAD_TIMES_SQL),
    (reports.avg_order_value_by_month, S.AVG_ORDER_VALUE_BY_MONTH_SQL),
    (reports.running_revenue_ytd, S.RUNNING_REVENUE_YTD_SQL),
    (reports.revenue_mom_growth, S.REVENUE_MOM_GROWTH_SQL),
    (reports.demographic_revenue_mix, S.DEMOGRAPHIC_REVENUE_MIX_SQL),
    (reports.age_band_revenue, S.AGE_BAND_REVENUE_SQL),
    (reports.sales_cube, S.SALES_CUBE_SQL),
    (reports.customer_order_gaps, S.CUSTOMER_ORDER_GAPS_SQL),
    (reports.order_summary, S.ORDER_SUMMARY_SQL),
    (reports.revenue_concentration, S.REVENUE_CONCENTRATION_SQL),
    (reports.new_vs_returning_revenue, S.NEW_VS_RETURNING_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, small_dir, star_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir, star_dir)
