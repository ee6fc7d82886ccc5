"""Reference SQL (DuckDB dialect) for data-quality audits at default parameters.

Audits of the star schema read its tables: ``dim_customers`` and ``fact_sales``.
"""

from tierhouse.plans.bronze_sql import BRONZE_CTES, compact_date_sql, decimal_sql
from tierhouse.plans.silver_sql import SILVER_CTES

EXTRACT_MANIFEST_RECONCILE_SQL = """
WITH counts AS (
  SELECT file_id, 'cust_info' AS entity, count(*) AS n FROM cust_info_raw GROUP BY 1
  UNION ALL SELECT file_id, 'prd_info', count(*) FROM prd_info_raw GROUP BY 1
  UNION ALL SELECT file_id, 'sales_details', count(*) FROM sales_details_raw GROUP BY 1
  UNION ALL SELECT file_id, 'sales_legacy', count(*) FROM sales_details_legacy GROUP BY 1
  UNION ALL SELECT file_id, 'loc_a101', count(*) FROM loc_a101_raw GROUP BY 1
  UNION ALL SELECT file_id, 'cust_az12', count(*) FROM cust_az12_lines WHERE line_no > 1 GROUP BY 1
  UNION ALL SELECT file_id, 'px_cat_g1v2', count(*) FROM px_cat_g1v2_raw GROUP BY 1),
listed AS (
  SELECT m.file_id, m.entity, CAST(m.declared_rows AS BIGINT) AS declared_rows,
         CAST(coalesce(c.n, 0) AS BIGINT) AS actual_rows
  FROM extract_files m LEFT JOIN counts c ON c.file_id = m.file_id AND c.entity = m.entity)
SELECT file_id, entity, declared_rows, actual_rows,
       CASE WHEN declared_rows IS NULL THEN 'undeclared' WHEN declared_rows = actual_rows THEN 'ok'
            ELSE 'count_mismatch' END AS status
FROM listed
UNION ALL
SELECT file_id, min(entity), CAST(NULL AS BIGINT), CAST(arg_min(n, entity) AS BIGINT), 'not_in_manifest'
FROM counts WHERE file_id NOT IN (SELECT file_id FROM extract_files) GROUP BY file_id"""

_LINE = "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price"

SALES_LINES_DEDUPLICATED_SQL = f"""
WITH j AS (SELECT s.*, m.delivered_at FROM sales_details_raw s LEFT JOIN extract_files m USING (file_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY {_LINE}
                                   ORDER BY delivered_at IS NULL, delivered_at, file_id) AS rn FROM j)
SELECT {_LINE}, count(*) AS copies, count(DISTINCT file_id) AS files,
       max(CASE WHEN rn = 1 THEN file_id END) AS first_file_id
FROM r GROUP BY ALL"""

SALES_AMOUNT_SOURCES_SQL = f"""
WITH a AS (
  SELECT CASE WHEN {decimal_sql('sls_sales')} IS NOT NULL THEN 'sales'
              WHEN {decimal_sql('sls_price')} IS NOT NULL THEN 'price' ELSE 'none' END AS amount_source,
         coalesce({decimal_sql('sls_sales')}, {decimal_sql('sls_price')}) AS amount
  FROM sales_details_raw)
SELECT amount_source, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum,
       count(*) FILTER (WHERE amount <= 0) AS negative_or_zero
FROM a GROUP BY 1"""

LATE_ARRIVING_LINES_SQL = f"""
WITH l AS (
  SELECT s.sls_ord_num, m.extract_date - {compact_date_sql('s.sls_order_dt')} AS lag
  FROM sales_details_raw s LEFT JOIN extract_files m USING (file_id))
SELECT CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN '<0' WHEN lag <= 7 THEN '0-7'
            WHEN lag <= 30 THEN '8-30' WHEN lag <= 90 THEN '31-90' WHEN lag <= 365 THEN '91-365'
            ELSE '>365' END AS lag_bucket,
       count(*) AS row_count, count(DISTINCT sls_ord_num) AS orders
FROM l GROUP BY 1"""

CUSTOMER_VERSION_TIES_SQL = BRONZE_CTES + """,
v AS (SELECT DISTINCT * FROM bronze_cust_info WHERE cst_id IS NOT NULL),
latest AS (SELECT cst_id, max(cst_create_date) AS latest_date, count(*) AS versions FROM v GROUP BY 1),
tied AS (SELECT v.cst_id, count(*) AS tied_versions FROM v JOIN latest l USING (cst_id)
         WHERE v.cst_create_date IS NOT DISTINCT FROM l.latest_date GROUP BY 1)
SELECT l.cst_id, l.latest_date, t.tied_versions, l.versions
FROM latest l JOIN tied t USING (cst_id) WHERE t.tied_versions > 1"""

CODE_MAP_COVERAGE_SQL = BRONZE_CTES + """
SELECT 'cst_marital_status' AS column_name, cst_marital_status AS raw_value,
       CASE WHEN upper(trim(cst_marital_status, ' ')) IN ('M', 'MARRIED') THEN 'Married'
            WHEN upper(trim(cst_marital_status, ' ')) IN ('S', 'SINGLE') THEN 'Single' ELSE 'N/A' END AS mapped_value,
       count(*) AS row_count
FROM bronze_cust_info GROUP BY 2
UNION ALL
SELECT 'cst_gndr', cst_gndr,
       CASE WHEN upper(trim(cst_gndr, ' ')) = 'M' THEN 'Male' WHEN upper(trim(cst_gndr, ' ')) = 'F' THEN 'Female'
            ELSE 'N/A' END, count(*)
FROM bronze_cust_info GROUP BY 2
UNION ALL
SELECT 'prd_line', prd_line,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'N/A' END, count(*)
FROM bronze_prd_info GROUP BY 2
UNION ALL
SELECT 'cntry', cntry,
       CASE WHEN cntry IS NULL THEN NULL WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN trim(cntry, ' ') = '' THEN 'n/a' ELSE trim(cntry, ' ') END, count(*)
FROM bronze_loc_a101 GROUP BY 2
UNION ALL
SELECT 'gen', gen,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END, count(*)
FROM bronze_cust_az12 GROUP BY 2"""

FACT_ORPHAN_REPORT_SQL = SILVER_CTES + """
SELECT product_key IS NOT NULL AS product_matched, customer_key IS NOT NULL AS customer_matched,
       count(*) AS row_count, CAST(sum(sales_amount) AS DECIMAL(20,2)) AS sales_amount,
       count(DISTINCT order_number) AS distinct_orders
FROM fact_sales GROUP BY 1, 2"""

AMOUNT_RECONCILIATION_SQL = SILVER_CTES + """
SELECT 'bronze' AS layer, count(*) AS row_count, CAST(sum(sls_quantity) AS BIGINT) AS quantity_sum,
       CAST(sum(sls_amount) AS DECIMAL(20,2)) AS amount_sum, count(*) FILTER (WHERE sls_amount IS NULL) AS null_amounts
FROM bronze_sales_details
UNION ALL
SELECT 'silver', count(*), CAST(sum(sls_quantity) AS BIGINT), CAST(sum(sls_amount) AS DECIMAL(20,2)),
       count(*) FILTER (WHERE sls_amount IS NULL) FROM silver_sales_details
UNION ALL
SELECT 'gold', count(*), CAST(sum(quantity) AS BIGINT), CAST(sum(sales_amount) AS DECIMAL(20,2)),
       count(*) FILTER (WHERE sales_amount IS NULL) FROM fact_sales"""

BASKET_SIZE_DISTRIBUTION_SQL = SILVER_CTES + """,
o AS (SELECT sls_ord_num, count(*) AS lines, count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS distinct_products,
             sum(coalesce(sls_amount, 0)) AS rev
      FROM silver_sales_details GROUP BY 1)
SELECT lines, distinct_products, count(*) AS orders, CAST(sum(rev) AS DECIMAL(20,2)) AS revenue FROM o GROUP BY 1, 2"""

FACT_SUFFIX_COLLISIONS_SQL = SILVER_CTES + """,
k AS (SELECT sls_cust_key, count(*) AS lines FROM silver_sales_details WHERE sls_cust_key IS NOT NULL GROUP BY 1),
s AS (SELECT upper(rtrim(right(customer_number, 5), ' ')) AS ck, count(DISTINCT customer_id) AS m
      FROM dim_customers GROUP BY 1)
SELECT k.sls_cust_key, CAST(coalesce(s.m, 0) AS BIGINT) AS matching_customers, k.lines
FROM k LEFT JOIN s ON upper(rtrim(k.sls_cust_key, ' ')) = s.ck WHERE coalesce(s.m, 0) <> 1"""
