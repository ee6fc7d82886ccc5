"""Reference SQL (DuckDB dialect) for the sales reports at default parameters.

It reads the star schema: the tables ``dim_customers``, ``dimension_products`` and
``fact_sales``.
"""

#: Opens the WITH clause that the queries continue.
_STAR = "WITH star AS (SELECT 1 AS ready)"

_REV0 = "CAST(sum(coalesce(sales_amount, 0)) AS DECIMAL(20,2))"
_MONTH_LABEL = "printf('%04d-%02d', {ix} // 12, {ix} % 12 + 1)"
_MONTH_IX = "(year(order_date) * 12 + month(order_date) - 1)"


def _label(ix: str) -> str:
    return _MONTH_LABEL.format(ix=ix)


REVENUE_BY_MONTH_SQL = _STAR + """
SELECT strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT order_number) AS orders, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_sales GROUP BY 1"""

REVENUE_BY_COUNTRY_YEAR_SQL = _STAR + """
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.country, count(*) AS lines,
       count(DISTINCT c.customer_id) AS customers, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2"""

REVENUE_BY_CATEGORY_YEAR_SQL = _STAR + """
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category, p.subcategory, count(*) AS lines,
       count(DISTINCT f.product_key) AS products, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_sales f LEFT JOIN dimension_products p ON f.product_key = p.surrogate_product_key GROUP BY 1, 2, 3"""

REVENUE_BY_PRODUCT_LINE_YEAR_SQL = _STAR + """,
by_line AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_line, count(*) AS lines,
         CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue
  FROM fact_sales f LEFT JOIN dimension_products p ON f.product_key = p.surrogate_product_key GROUP BY 1, 2)
SELECT order_year, product_line, lines, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY order_year) AS DOUBLE) END AS share
FROM by_line"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _STAR + f""",
per_product AS (
  SELECT product_key, count(*) AS lines, {_REV0} AS revenue FROM fact_sales
  WHERE product_key IS NOT NULL GROUP BY product_key),
ranked AS (
  SELECT p.category,
         CAST(row_number() OVER (PARTITION BY p.category ORDER BY pp.revenue DESC, pp.product_key ASC) AS INTEGER)
           AS ranking,
         pp.product_key, p.product_name, pp.lines, pp.revenue
  FROM per_product pp JOIN dimension_products p ON pp.product_key = p.surrogate_product_key)
SELECT * FROM ranked WHERE ranking <= 5"""

_LIFETIME = f"""
  SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         count(DISTINCT order_number) AS orders, count(*) AS lines, {_REV0} AS revenue,
         CASE WHEN count(DISTINCT order_number) <> 0
              THEN CAST(sum(coalesce(sales_amount, 0)) AS DOUBLE) / count(DISTINCT order_number) END AS avg_order_value,
         CAST(max(order_date) - min(order_date) AS INTEGER) AS active_days
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key"""

TOP_CUSTOMERS_BY_REVENUE_SQL = _STAR + f""",
life AS ({_LIFETIME}),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_key ASC) AS INTEGER) AS ranking, * FROM life)
SELECT r.ranking, r.customer_key, c.customer_id, c.country, r.orders, r.lines, r.revenue
FROM ranked r LEFT JOIN dim_customers c ON r.customer_key = c.customer_key WHERE r.ranking <= 100"""

CUSTOMER_LIFETIME_SUMMARY_SQL = _STAR + "\n" + _LIFETIME

CUSTOMER_RFM_SCORES_SQL = _STAR + f""",
life AS ({_LIFETIME}),
base AS (
  SELECT customer_key, CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS recency_days,
         orders AS frequency, revenue AS monetary
  FROM life WHERE last_order_date IS NOT NULL),
scored AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS INTEGER) AS r_score,
            CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_key) AS INTEGER) AS f_score,
            CAST(ntile(5) OVER (ORDER BY monetary ASC, customer_key) AS INTEGER) AS m_score
  FROM base)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM scored"""

COHORT_RETENTION_SQL = _STAR + f""",
active AS (SELECT DISTINCT customer_key, {_MONTH_IX} AS ix FROM fact_sales
           WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_key, min(ix) AS cix FROM active GROUP BY 1),
sizes AS (SELECT cix, count(*) AS cohort_size FROM firsts GROUP BY 1),
counts AS (SELECT f.cix, CAST(a.ix - f.cix AS INTEGER) AS months_since, count(*) AS active_customers
           FROM active a JOIN firsts f USING (customer_key) GROUP BY 1, 2)
SELECT {_label('c.cix')} AS cohort_month, months_since, cohort_size, active_customers,
       active_customers / cohort_size AS retention
FROM counts c JOIN sizes s USING (cix)"""

REPEAT_PURCHASE_RATE_SQL = _STAR + """,
pc AS (SELECT customer_key, year(min(order_date)) AS first_year, count(DISTINCT order_number) AS orders
       FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND order_number IS NOT NULL
       GROUP BY 1)
SELECT CAST(first_year AS INTEGER) AS first_year, count(*) AS customers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE orders >= 2)) / count(*) AS repeat_rate
FROM pc GROUP BY 1"""

SHIPPING_LEAD_TIMES_SQL = _STAR + """
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS lines, count(ship_date) AS shipped_lines,
       avg(ship_date - order_date) AS avg_ship_days, CAST(max(ship_date - order_date) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE ship_date < order_date) AS ship_before_order,
       count(*) FILTER (WHERE ship_date > delivery_date) AS late_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"""

AVG_ORDER_VALUE_BY_MONTH_SQL = _STAR + """,
o AS (SELECT strftime(order_date, '%Y-%m') AS order_month, order_number, count(*) AS lines,
             sum(coalesce(sales_amount, 0)) AS value
      FROM fact_sales WHERE order_date IS NOT NULL AND order_number IS NOT NULL GROUP BY 1, 2)
SELECT order_month, count(*) AS orders, CAST(sum(value) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_order_value, sum(lines) / count(*) AS avg_lines_per_order,
       CAST(max(value) AS DECIMAL(20,2)) AS max_order_value
FROM o GROUP BY 1"""

_MONTHLY = f"""
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
         {_REV0} AS revenue
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2"""

RUNNING_REVENUE_YTD_SQL = _STAR + f""",
m AS ({_MONTHLY})
SELECT *, CAST(sum(revenue) OVER (PARTITION BY order_year ORDER BY order_month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS ytd_revenue
FROM m"""

REVENUE_MOM_GROWTH_SQL = _STAR + f""",
m AS (SELECT order_year * 12 + order_month - 1 AS ix, revenue FROM ({_MONTHLY}))
SELECT {_label('m.ix')} AS order_month, m.revenue, p.revenue AS prev_month_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS mom_growth,
       y.revenue AS yoy_revenue,
       CASE WHEN y.revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(y.revenue AS DOUBLE) - 1 END AS yoy_growth
FROM m LEFT JOIN m p ON p.ix = m.ix - 1 LEFT JOIN m y ON y.ix = m.ix - 12"""

DEMOGRAPHIC_REVENUE_MIX_SQL = _STAR + """
SELECT c.gender, c.marital_status, count(DISTINCT c.customer_id) AS customers, count(*) AS lines,
       CAST(sum(coalesce(f.sales_amount, 0)) AS DECIMAL(20,2)) AS revenue
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2"""

AGE_BAND_REVENUE_SQL = _STAR + """,
a AS (
  SELECT f.sales_amount, c.customer_id,
         year(f.order_date) - year(c.birth_date)
           - CASE WHEN month(f.order_date) < month(c.birth_date)
                    OR (month(f.order_date) = month(c.birth_date) AND day(f.order_date) < day(c.birth_date))
                  THEN 1 ELSE 0 END AS age
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
            ELSE '65 and over' END AS age_band,
       count(*) AS lines, count(DISTINCT customer_id) AS customers,
       CAST(sum(coalesce(sales_amount, 0)) AS DECIMAL(20,2)) AS revenue
FROM a GROUP BY 1"""

SALES_CUBE_SQL = _STAR + """,
r AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.country, p.category, f.sales_amount
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dimension_products p ON f.product_key = p.surrogate_product_key)
SELECT order_year, country, category, CAST(GROUPING(order_year, country, category) AS INTEGER) AS totals,
       count(*) AS lines, CAST(sum(coalesce(sales_amount, 0)) AS DECIMAL(20,2)) AS revenue
FROM r GROUP BY CUBE (order_year, country, category)"""

CUSTOMER_ORDER_GAPS_SQL = _STAR + """,
d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales
      WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_key, order_date,
             order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap FROM d)
SELECT customer_key, count(*) AS order_days, CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS avg_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2"""

ORDER_SUMMARY_SQL = _STAR + f"""
SELECT order_number, count(*) AS lines, min(customer_key) AS customer_key,
       count(DISTINCT customer_key) AS customers, min(order_date) AS order_date, max(ship_date) AS last_ship_date,
       CAST(sum(quantity) AS BIGINT) AS quantity, {_REV0} AS order_value
FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1"""

REVENUE_CONCENTRATION_SQL = _STAR + """,
t AS (SELECT customer_key, sum(coalesce(sales_amount, 0)) AS revenue FROM fact_sales
      WHERE customer_key IS NOT NULL GROUP BY 1),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, customer_key) AS pos,
             count(*) OVER () AS n, sum(revenue) OVER () AS total FROM t),
p AS (SELECT range AS pct FROM range(1, 101))
SELECT CAST(p.pct AS INTEGER) AS pct, CAST(ceil(p.pct * r.n / 100) AS BIGINT) AS top_customers,
       CAST(sum(r.revenue) AS DECIMAL(20,2)) AS top_revenue,
       CASE WHEN max(r.total) <> 0 THEN CAST(sum(r.revenue) AS DOUBLE) / CAST(max(r.total) AS DOUBLE) END
         AS revenue_share
FROM p JOIN r ON r.pos <= ceil(p.pct * r.n / 100) GROUP BY p.pct, r.n"""

NEW_VS_RETURNING_REVENUE_SQL = _STAR + f""",
pm AS (SELECT customer_key, {_MONTH_IX} AS ix, sum(coalesce(sales_amount, 0)) AS rev FROM fact_sales
       WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
fm AS (SELECT customer_key, min(ix) AS fix FROM pm GROUP BY 1)
SELECT {_label('ix')} AS order_month, count(*) FILTER (WHERE ix = fix) AS new_customers,
       count(*) FILTER (WHERE ix > fix) AS returning_customers,
       CAST(coalesce(sum(rev) FILTER (WHERE ix = fix), 0) AS DECIMAL(20,2)) AS new_revenue,
       CAST(coalesce(sum(rev) FILTER (WHERE ix > fix), 0) AS DECIMAL(20,2)) AS returning_revenue
FROM pm JOIN fm USING (customer_key) GROUP BY ix"""
