"""Reference SQL (DuckDB dialect) for the Bronze loads.

Each query reads the raw extract tables by name and states the same rules as
``tierhouse.plans.bronze`` independently, so tests can compare the two.
``BRONZE_CTES`` is a WITH clause later layers extend.
"""


def int_sql(x: str) -> str:
    """Space-trimmed sign-and-digits text as INTEGER."""
    t = f"trim({x}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def decimal_sql(x: str) -> str:
    """Space-trimmed plain decimal text as DECIMAL(10,2)."""
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST({t} AS DECIMAL(10,2)) END"
    )


def iso_date_sql(x: str) -> str:
    """Untrimmed yyyy-MM-dd text as DATE."""
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND left({x}, 4) <> '0000' "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
    )


def compact_date_sql(x: str) -> str:
    """Space-trimmed yyyyMMdd text as DATE."""
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') AND left({t}, 4) <> '0000' "
        f"THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END"
    )


def day_first_date_sql(x: str) -> str:
    """Space-trimmed d-M-yyyy text as DATE."""
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND right({t}, 4) <> '0000' "
        f"THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END"
    )


def birth_date_sql(x: str) -> str:
    """Repaired day-first birth date text as DATE, NULL before 1753."""
    # Slash, en dash and em dash to hyphen; no-break space to space; tab deleted.
    repaired = f"nullif(trim(translate({x}, '/\u2013\u2014\u00a0\t', '--- '), ' '), '')"
    d = day_first_date_sql(repaired)
    return f"CASE WHEN ({d}) >= DATE '1753-01-01' THEN ({d}) END"


def unquote_sql(f: str) -> str:
    return (
        f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
        f"THEN substring({f}, 2, length({f}) - 2) ELSE {f} END"
    )


def field_sql(i: int) -> str:
    """Field ``i`` (1-based) without enclosing quotes; empty is NULL."""
    return f"nullif({unquote_sql(f'fields[{i}]')}, '')"


def wide(col: str, width: int) -> str:
    return f"coalesce(length({col}) > {width}, false)"


BRONZE_CTES = f"""
WITH bronze_cust_info_typed AS (
  SELECT {int_sql('cst_id')} AS cst_id, cst_key, cst_firstname, cst_lastname,
         cst_marital_status, cst_gndr, {iso_date_sql('cst_create_date')} AS cst_create_date,
         cst_id AS raw_id, cst_create_date AS raw_date
  FROM cust_info_raw
),
bronze_cust_info AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
  FROM bronze_cust_info_typed
  WHERE NOT ((raw_id IS NOT NULL AND cst_id IS NULL) OR (raw_date IS NOT NULL AND cst_create_date IS NULL)
     OR {wide('cst_key', 50)} OR {wide('cst_firstname', 100)} OR {wide('cst_lastname', 100)}
     OR {wide('cst_marital_status', 10)} OR {wide('cst_gndr', 10)})
),
bronze_prd_info_typed AS (
  SELECT {int_sql('prd_id')} AS prd_id, prd_key, prd_nm, {decimal_sql('prd_cost')} AS prd_cost, prd_line,
         {iso_date_sql('prd_start_dt')} AS prd_start_dt, {iso_date_sql('prd_end_dt')} AS prd_end_dt,
         prd_id AS raw_id, prd_cost AS raw_cost, prd_start_dt AS raw_start, prd_end_dt AS raw_end
  FROM prd_info_raw
),
bronze_prd_info AS (
  SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
  FROM bronze_prd_info_typed
  WHERE NOT ((raw_id IS NOT NULL AND prd_id IS NULL) OR (raw_cost IS NOT NULL AND prd_cost IS NULL)
     OR (raw_start IS NOT NULL AND prd_start_dt IS NULL) OR (raw_end IS NOT NULL AND prd_end_dt IS NULL)
     OR {wide('prd_key', 50)} OR {wide('prd_nm', 200)} OR {wide('prd_line', 100)})
),
bronze_sales_details_filed AS (
  SELECT sls_ord_num, trim(sls_prd_key, ' ') AS sls_prd_key, trim(sls_cust_id, ' ') AS sls_cust_key,
         {compact_date_sql('sls_order_dt')} AS sls_order_dt, {compact_date_sql('sls_ship_dt')} AS sls_ship_dt,
         {compact_date_sql('sls_due_dt')} AS sls_delivery_dt, {int_sql('sls_quantity')} AS sls_quantity,
         coalesce({decimal_sql('sls_sales')}, {decimal_sql('sls_price')}) AS sls_amount, file_id
  FROM sales_details_raw
),
bronze_sales_details AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_key, sls_order_dt, sls_ship_dt, sls_delivery_dt,
         sls_quantity, sls_amount
  FROM bronze_sales_details_filed
),
bronze_sales_legacy_filed AS (
  SELECT {int_sql('sls_ord_num')} AS sls_ord_num, trim(sls_prd_key, ' ') AS sls_prd_key,
         trim(sls_cust_key, ' ') AS sls_cust_key, {day_first_date_sql('sls_order_dt')} AS sls_order_dt,
         {day_first_date_sql('sls_ship_dt')} AS sls_ship_dt, {day_first_date_sql('sls_delivery_dt')} AS sls_delivery_dt,
         {int_sql('sls_quantity')} AS sls_quantity, {decimal_sql("replace(sls_amount, '\"', '')")} AS sls_amount,
         file_id
  FROM sales_details_legacy
),
bronze_sales_legacy AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_key, sls_order_dt, sls_ship_dt, sls_delivery_dt,
         sls_quantity, sls_amount
  FROM bronze_sales_legacy_filed
),
sales_all_layouts AS (
  SELECT *, 'v2' AS layout FROM bronze_sales_details
  UNION ALL
  SELECT CAST(sls_ord_num AS VARCHAR), sls_prd_key, sls_cust_key, sls_order_dt, sls_ship_dt, sls_delivery_dt,
         sls_quantity, sls_amount, 'v1' FROM bronze_sales_legacy
),
bronze_loc_a101 AS (
  SELECT cid, cntry FROM loc_a101_raw WHERE NOT ({wide('cid', 50)} OR {wide('cntry', 100)})
),
bronze_px_cat AS (
  SELECT id, cat, subcat, maintainence FROM px_cat_g1v2_raw
  WHERE NOT ({wide('id', 50)} OR {wide('cat', 100)} OR {wide('subcat', 150)} OR {wide('maintainence', 10)})
),
cust_az12_split AS (
  SELECT file_id, line_no, line,
         regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*")*)', 1) AS fields,
         (length(line) - length(replace(line, '"', ''))) % 2 = 0 AS balanced
  FROM cust_az12_lines WHERE line_no > 1
),
cust_az12_fields AS (
  SELECT *, CAST(CASE WHEN balanced THEN len(fields) END AS INTEGER) AS field_count FROM cust_az12_split
),
cust_az12_quarantine AS (
  SELECT file_id, line_no, line, field_count FROM cust_az12_fields WHERE field_count IS DISTINCT FROM 3
),
bronze_cust_az12 AS (
  SELECT trim({field_sql(1)}, ' ') AS cid, {birth_date_sql(field_sql(2))} AS bdate,
         trim({field_sql(3)}, ' ') AS gen
  FROM cust_az12_fields WHERE field_count = 3
)"""

BRONZE_CUST_INFO_SQL = BRONZE_CTES + "\nSELECT * FROM bronze_cust_info"
BRONZE_PRD_INFO_SQL = BRONZE_CTES + "\nSELECT * FROM bronze_prd_info"
BRONZE_SALES_DETAILS_SQL = BRONZE_CTES + "\nSELECT * FROM bronze_sales_details"
BRONZE_SALES_LEGACY_SQL = BRONZE_CTES + "\nSELECT * FROM bronze_sales_legacy"
BRONZE_LOC_A101_SQL = BRONZE_CTES + "\nSELECT * FROM bronze_loc_a101"
BRONZE_CUST_AZ12_SQL = BRONZE_CTES + "\nSELECT * FROM bronze_cust_az12"
BRONZE_PX_CAT_SQL = BRONZE_CTES + "\nSELECT * FROM bronze_px_cat"
CUST_AZ12_QUARANTINE_SQL = BRONZE_CTES + "\nSELECT * FROM cust_az12_quarantine"
SALES_ALL_LAYOUTS_SQL = BRONZE_CTES + "\nSELECT * FROM sales_all_layouts"
BRONZE_ROW_COUNTS_SQL = BRONZE_CTES + """
SELECT 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM bronze_cust_info
UNION ALL SELECT 'crm_prod_info', count(*) FROM bronze_prd_info
UNION ALL SELECT 'crm_sales_details', count(*) FROM bronze_sales_details
UNION ALL SELECT 'erp_loc_a101', count(*) FROM bronze_loc_a101
UNION ALL SELECT 'erp_cust_az12', count(*) FROM bronze_cust_az12
UNION ALL SELECT 'exp_px_cat_g1v2', count(*) FROM bronze_px_cat"""
BRONZE_LEGACY_ROW_COUNTS_SQL = BRONZE_ROW_COUNTS_SQL.replace(
    "count(*) FROM bronze_sales_details", "count(*) FROM bronze_sales_legacy"
)
