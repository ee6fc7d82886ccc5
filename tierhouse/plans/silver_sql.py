"""Reference SQL (DuckDB dialect) for the Silver tables at the default as-of
time, 2026-01-01 00:00:00.  ``SILVER_CTES`` extends the Bronze WITH clause."""

from tierhouse.plans.bronze_sql import BRONZE_CTES

AS_OF_SQL = "TIMESTAMP '2026-01-01 00:00:00'"
AS_OF_DATE_SQL = "DATE '2026-01-01'"


def code_sql(x: str) -> str:
    return f"upper(trim({x}, ' '))"


def fold_sql(x: str) -> str:
    """Comparison form of a key: trailing spaces removed, upper-cased."""
    return f"upper(rtrim({x}, ' '))"


SILVER_CTES = BRONZE_CTES + f""",
silver_cust_info AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         CASE WHEN {code_sql('cst_marital_status')} IN ('M', 'MARRIED') THEN 'Married'
              WHEN {code_sql('cst_marital_status')} IN ('S', 'SINGLE') THEN 'Single' ELSE 'N/A' END AS cst_marital_status,
         CASE WHEN {code_sql('cst_gndr')} = 'M' THEN 'Male'
              WHEN {code_sql('cst_gndr')} = 'F' THEN 'Female' ELSE 'N/A' END AS cst_gndr,
         cst_create_date, {AS_OF_SQL} AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST,
               cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
    FROM bronze_cust_info)
  WHERE rn = 1
),
silver_prd_info AS (
  SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key,
         trim(prd_nm, ' ') AS prd_nm, coalesce(prd_cost, CAST(0 AS DECIMAL(10,2))) AS prd_cost,
         CASE WHEN {code_sql('prd_line')} = 'M' THEN 'Mountain' WHEN {code_sql('prd_line')} = 'R' THEN 'Road'
              WHEN {code_sql('prd_line')} = 'S' THEN 'Other Sales' WHEN {code_sql('prd_line')} = 'T' THEN 'Touring'
              ELSE 'N/A' END AS prd_line,
         prd_start_dt, coalesce(prd_end_dt, DATE '9999-12-31') AS prd_end_dt, {AS_OF_SQL} AS dwh_create_date
  FROM bronze_prd_info
),
silver_sales_details AS (
  SELECT *, {AS_OF_SQL} AS dwh_create_date FROM bronze_sales_details
),
silver_loc_a101 AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN cntry IS NULL THEN NULL
              WHEN {code_sql('cntry')} = 'DE' THEN 'Germany'
              WHEN {code_sql('cntry')} IN ('US', 'USA') THEN 'United States'
              WHEN trim(cntry, ' ') = '' THEN 'n/a'
              ELSE trim(cntry, ' ') END AS cntry,
         {AS_OF_SQL} AS dwh_create_date
  FROM bronze_loc_a101
),
silver_cust_az12 AS (
  SELECT CASE WHEN starts_with(upper(cid), 'NASAW') THEN 'AW' || substring(cid, 6) ELSE cid END AS cid,
         CASE WHEN bdate <= {AS_OF_DATE_SQL} THEN bdate END AS bdate,
         CASE WHEN {code_sql('gen')} IN ('F', 'FEMALE') THEN 'Female'
              WHEN {code_sql('gen')} IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
         {AS_OF_SQL} AS dwh_create_date
  FROM bronze_cust_az12
),
silver_px_cat AS (
  SELECT *, {AS_OF_SQL} AS dwh_create_date FROM bronze_px_cat
)"""

SILVER_CUST_INFO_SQL = SILVER_CTES + "\nSELECT * FROM silver_cust_info"
SILVER_PRD_INFO_SQL = SILVER_CTES + "\nSELECT * FROM silver_prd_info"
SILVER_SALES_DETAILS_SQL = SILVER_CTES + "\nSELECT * FROM silver_sales_details"
SILVER_LOC_A101_SQL = SILVER_CTES + "\nSELECT * FROM silver_loc_a101"
SILVER_CUST_AZ12_SQL = SILVER_CTES + "\nSELECT * FROM silver_cust_az12"
SILVER_PX_CAT_SQL = SILVER_CTES + "\nSELECT * FROM silver_px_cat"
