"""Edge cases of the parsing, cleansing and keying rules on small literal rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tierhouse.functions import (
    CRM_GENDER,
    birth_date_from_text,
    decode,
    decode_country,
    parse_compact_date,
    parse_decimal,
    parse_int,
)
from tierhouse.operators import contract_violations, dense_keys, enforce_contract, latest_per_key, left_lookup, row_count
from tierhouse.plans import bronze, gold, silver
from tierhouse.schemas import SILVER_CONTRACTS
from tierhouse.sources.lines import split_delimited_line


def _one(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_parse_int(spark):
    assert _one(spark, [" 12 ", "1.5", "SO1", "2147483648", "", "+7", "\t3", None], parse_int) == [
        12, None, None, None, None, 7, None, None
    ]


def test_parse_decimal_rounds_half_away_from_zero(spark):
    got = _one(spark, ["1.005", "-1.005", "100000000", "1,35", "1e2", "99999999.99", ".5"], parse_decimal)
    assert got == [Decimal("1.01"), Decimal("-1.01"), None, None, None, Decimal("99999999.99"), None]


def test_compact_dates(spark):
    got = _one(spark, ["20240229", "20230229", "0", "5489", " 20240101 ", "2024-01-01", "00000101"],
               parse_compact_date)
    assert got == [date(2024, 2, 29), None, None, None, date(2024, 1, 1), None, None]


def test_compact_dates_need_eight_digits(spark):
    texts = ["2024011T", "202401T1", "2024 1 1", "2024-1-1", "+2024011", "2024011\t", "20241301", "20240100", "99991231", None]
    assert _one(spark, texts, parse_compact_date) == [None] * 8 + [date(9999, 12, 31), None]


def test_birth_date_repair(spark):
    values = ["05/03/1980", "5–3–1980", "31-02-1980", "1980-03-05", "05-03-1700",
              " 05-03-1980", "05-03-1980\t", " ", None]
    assert _one(spark, values, birth_date_from_text) == [
        date(1980, 3, 5), date(1980, 3, 5), None, None, None, date(1980, 3, 5), date(1980, 3, 5), None, None
    ]


def test_code_maps(spark):
    assert _one(spark, [" f", "Male", None, "m "], lambda c: decode(c, CRM_GENDER, "N/A")) == [
        "Female", "N/A", "N/A", "Male"
    ]
    assert _one(spark, ["de", " USA ", " ", None, " France"], decode_country) == [
        "Germany", "United States", "n/a", None, "France"
    ]


def test_split_lines_with_quotes(spark):
    lines = ["a,b,c", 'AW1,"05,03,1980",F', "", "a,,", 'a,"b,c', "a,b,c,d", ',"x",']
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    fields, count = split_delimited_line(F.col("line"))
    got = [(r[0], r[1]) for r in df.select(fields, count).collect()]
    assert [g[1] for g in got] == [3, 3, 1, 3, None, 4, 3]
    assert got[1][0] == ["AW1", '"05,03,1980"', "F"]


def test_cust_az12_lines_and_quarantine(spark):
    # Made-up ERP customer file lines for the test, header first.
    rows = [(1, 1, "﻿CID,BDATE,GEN"), (1, 2, 'NASAW00011000,"05/03/1980", M'), (1, 3, "AW00011001,,"),
            (1, 4, "AW00011002,01-01-1990"), (1, 5, ""), (1, 6, 'AW3,"1-1-1990,F')]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")
    good = [tuple(r) for r in bronze.cust_az12(lines).collect()]
    assert sorted(good, key=str) == sorted([("NASAW00011000", date(1980, 3, 5), "M"), ("AW00011001", None, None)],
                                           key=str)
    bad = {(r.line_no, r.field_count) for r in bronze.cust_az12_quarantine(lines).collect()}
    assert bad == {(4, 2), (5, 1), (6, None)}


def test_error_budget_fails_whole_load(spark):
    wide = "x" * 60
    rows = [(wide, "DE", 1)] * 11 + [("AW-1", "DE", 1)]
    raw = spark.createDataFrame(rows, "cid string, cntry string, file_id bigint")
    with pytest.raises(Exception, match="cannot be loaded"):
        bronze.loc_a101(raw).collect()
    assert bronze.loc_a101(raw.limit(11).union(raw.where("cid = 'AW-1'")), max_errors=11).count() == 1


def test_error_budget_fails_even_when_every_row_is_bad(spark):
    raw = spark.createDataFrame([("y" * 60, None, 1)] * 12, "cid string, cntry string, file_id bigint")
    with pytest.raises(Exception, match="cannot be loaded"):
        bronze.loc_a101(raw).collect()


def test_latest_customer_version(spark):
    rows = [(1, "AW1", "old", None, None, None, date(2020, 1, 1)),
            (1, "AW1", "new", None, None, None, date(2021, 1, 1)),
            (1, "AW1", "undated", None, None, None, None),
            (2, "AW2", "b", None, None, None, date(2021, 1, 1)),
            (2, "AW2", "a", None, None, None, date(2021, 1, 1))]
    df = spark.createDataFrame(rows, "cst_id int, cst_key string, cst_firstname string, cst_lastname string, "
                                     "cst_marital_status string, cst_gndr string, cst_create_date date")
    out = {r.cst_id: r.cst_firstname for r in silver.cust_info(df, datetime(2026, 1, 1)).collect()}
    assert out == {1: "new", 2: "a"}


def test_silver_contract_fails_on_null_key(spark):
    df = spark.createDataFrame([(None, "AW1", None, None, None, None, None)],
                               "cst_id int, cst_key string, cst_firstname string, cst_lastname string, "
                               "cst_marital_status string, cst_gndr string, cst_create_date date")
    with pytest.raises(Exception, match="must not be NULL"):
        silver.cust_info(df, datetime(2026, 1, 1)).collect()


def test_contract_violations_count_each_rule(spark):
    df = spark.createDataFrame([(None, "c", "x" * 101, "Yes")], "id string, cat string, subcat string, maintainence string")
    out = {(r.column_name, r.rule): r.violations
           for r in contract_violations(df.withColumn("dwh_create_date", F.lit(None)),
                                        SILVER_CONTRACTS["exp_px_cat_g1v2"]).collect()}
    assert out[("id", "not_null")] == 1 and out[("subcat", "max_length")] == 1 and out[("cat", "max_length")] == 0
    with pytest.raises(Exception):
        enforce_contract(df.withColumn("dwh_create_date", F.lit(None)), SILVER_CONTRACTS["exp_px_cat_g1v2"]).collect()


def test_split_product_key(spark):
    df = spark.createDataFrame([("AA-BB-CC-1",), ("AB",)], "k string")
    cat, key = silver.split_product_key(F.col("k"))
    assert [tuple(r) for r in df.select(cat, key).collect()] == [("AA_BB", "CC-1"), ("AB", "")]


def test_erp_id_prefix_and_future_birth_dates(spark):
    df = spark.createDataFrame([("NASAW001", date(2026, 1, 1), "f"), ("nasaw001", date(2026, 1, 2), "MALE "),
                                ("NAS001", None, "X"), (None, None, None)], "cid string, bdate date, gen string")
    rows = [tuple(r)[:3] for r in silver.cust_az12(df, datetime(2026, 1, 1), enforce=False).collect()]
    assert rows == [("AW001", date(2026, 1, 1), "Female"), ("AW001", None, "Male"), ("NAS001", None, "n/a"),
                    (None, None, "n/a")]


def test_dense_keys_follow_order_in_any_partitioning(spark):
    df = spark.createDataFrame([(30,), (10,), (20,), (20,)], "id int").repartition(3)
    keys = sorted((r.id, r.k) for r in dense_keys(df, [F.col("id").asc()], "k").collect())
    assert keys == [(10, 1), (20, 2), (20, 3), (30, 4)]
    big = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    keyed = dense_keys(big, [F.col("v").desc()], "k")
    assert keyed.where(F.col("k") != 5000 - F.col("v")).count() == 0


def test_row_count_of_empty_table(spark):
    empty = spark.createDataFrame([], "a int")
    assert [tuple(r) for r in row_count(empty, "t").collect()] == [("t", 0)]


def test_fact_lookups_fold_keys_and_suffix(spark):
    sales = spark.createDataFrame(
        [("SO1", "ab-1 ", "11000", 3, Decimal("10.00")), ("SO2", "X", "42", 0, Decimal("5.00"))],
        "sls_ord_num string, sls_prd_key string, sls_cust_key string, sls_quantity int, sls_amount decimal(10,2)",
    ).select("*", *[F.lit(None).cast("date").alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_delivery_dt")])
    products = spark.createDataFrame([(7, "AB-1")], "surrogate_product_key bigint, business_product_key string")
    customers = spark.createDataFrame([(1, "AW00011000"), (2, "AW00111000"), (3, "AW00000042")],
                                      "customer_key bigint, customer_number string")
    rows = gold.fact_sales(sales, products, customers).collect()
    so1 = sorted((r.product_key, r.customer_key, r.unit_price) for r in rows if r.order_number == "SO1")
    assert so1 == [(7, 1, Decimal("3.3333333333333")), (7, 2, Decimal("3.3333333333333"))]
    so2 = [(r.product_key, r.customer_key, r.unit_price) for r in rows if r.order_number == "SO2"]
    assert so2 == [(None, None, None)]


def test_lookup_deals_frequent_and_missing_keys_over_tasks(spark):
    lines = spark.range(6000).select(
        F.col("id").cast("string").alias("number"), F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 3 == 1, F.col("id").cast("string")).alias("key")
    )
    dim = spark.createDataFrame([("big", 1), ("big", 2), ("4", 3), (None, 4)], "k string, value int").hint("shuffle_merge")
    found = left_lookup(lines, dim, F.col("key"), "k", ["value"], "number", 16)
    assert found.columns == ["number", "key", "value"]
    counts = {(r.key, r.value): r["count"] for r in found.where("key = 'big' OR key IS NULL OR value = 3").groupBy("key", "value").count().collect()}
    assert counts == {("big", 1): 2000, ("big", 2): 2000, ("4", 3): 1, (None, None): 2000}
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for key in ("key = 'big'", "key IS NULL"):
            tasks = found.withColumn("task", F.spark_partition_id()).where(key).groupBy("task").count().collect()
            assert max(r["count"] for r in tasks) < 0.6 * sum(r["count"] for r in tasks)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_latest_per_key_keeps_null_key_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (1, 3)], "k int, v int")
    out = {tuple(r) for r in latest_per_key(df, ["k"], [F.col("v").desc()]).collect()}
    assert out == {(None, 2), (1, 3)}


def test_silver_contract_fails_even_when_only_counted(spark):
    df = spark.createDataFrame([(None, "AW1", None, None, None, None, None)],
                               "cst_id int, cst_key string, cst_firstname string, cst_lastname string, "
                               "cst_marital_status string, cst_gndr string, cst_create_date date")
    with pytest.raises(Exception, match="must not be NULL"):
        silver.cust_info(df, datetime(2026, 1, 1)).count()
