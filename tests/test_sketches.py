"""Approximate queries checked against exact counts computed by DuckDB."""

import math

from tierhouse.jobs import audits
from tierhouse.plans.silver_sql import SILVER_CTES
from tests.oracle import duckdb_rows


def test_distinct_customers_within_error(spark, small_dir):
    got = {r.order_month: (r.lines, r.customers_approx)
           for r in audits.approx_distinct_customers_monthly(spark, small_dir).collect()}
    _, exact = duckdb_rows(SILVER_CTES + """
        SELECT strftime(sls_order_dt, '%Y-%m'), count(*), count(DISTINCT sls_cust_key)
        FROM silver_sales_details WHERE sls_order_dt IS NOT NULL GROUP BY 1""", small_dir)
    assert len(got) == len(exact)
    for month, lines, distinct in exact:
        g_lines, g_est = got[month]
        assert g_lines == lines
        if distinct <= 100:
            assert g_est == distinct
        assert abs(g_est - distinct) <= 0.05 * distinct


def test_percentiles_within_rank_error(spark, small_dir):
    _, rows = duckdb_rows(SILVER_CTES + """
        SELECT year(sls_order_dt), sls_amount FROM silver_sales_details
        WHERE sls_order_dt IS NOT NULL AND sls_amount IS NOT NULL""", small_dir)
    by_year = {}
    for y, a in rows:
        by_year.setdefault(y, []).append(a)
    for r in audits.approx_line_amount_percentiles(spark, small_dir).collect():
        values = by_year[r.order_year]
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= math.ceil(q * n) + 0.01 * n
            assert at_or_below >= math.ceil(q * n) - 0.01 * n


def test_top_products_meet_share(spark, small_dir):
    _, rows = duckdb_rows(SILVER_CTES + """
        SELECT upper(rtrim(sls_prd_key, ' ')), count(*) FROM silver_sales_details
        WHERE sls_prd_key IS NOT NULL GROUP BY 1""", small_dir)
    total = sum(n for _, n in rows)
    got = {r.product: r.lines_approx for r in audits.approx_top_products(spark, small_dir).collect()}
    for product, n in rows:
        if n >= 0.01 * total:
            assert product in got and abs(got[product] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert product not in got
