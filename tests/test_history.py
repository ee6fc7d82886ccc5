"""Versions in time, cost reports and audits, on rows made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tierhouse.plans import baskets, bronze, gold, history, incremental, quality, silver
from tierhouse.plans.warehouse import Warehouse
from tierhouse.schemas import RAW_SCHEMAS

AS_OF = "2025-06-01 00:00:00"
PRODUCTS = (
    "prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost decimal(10,2), prd_line string, prd_start_dt date, prd_end_dt date"
)
SALES = "sls_ord_num string, sls_prd_key string, sls_cust_key string, sls_order_dt date, sls_quantity int, sls_amount decimal(10,2)"


def _day(text):
    return None if text is None else date.fromisoformat(text)


def _products(spark, *rows):
    """Rows of id, key, cost, start and end; all are of the category ``C``."""
    return spark.createDataFrame([(i, "c ", k, "n", None if c is None else Decimal(c), "R", _day(s), _day(e)) for i, k, c, s, e in rows], PRODUCTS)


def _sales(spark, *rows):
    return spark.createDataFrame([(o, p, c, _day(d), q, None if a is None else Decimal(a)) for o, p, c, d, q, a in rows], SALES)


def _raw(spark, table, *rows):
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.fixture(scope="module")
def versioned(spark):
    products = _products(
        spark, (1, "A", "10", "2024-01-01", "2023-01-01"), (2, "a ", "20", "2025-01-01", None), (3, "A", "30", "2025-01-01", None), (4, "A", "99", None, None)
    )
    sales = _sales(
        spark,
        ("first day", "a", "1", "2024-01-01", 2, "15"),
        ("day before", "A", "1", "2024-12-31", 1, "10"),
        ("tie", "A ", "1", "2025-01-01", 1, "40"),
        ("too early", "A", "1", "2023-12-31", 1, "5"),
        ("no date", "A", "1", None, 1, "5"),
        ("unknown", "B", "1", "2025-01-01", 1, "5"),
        ("no amount", "A", "1", "2025-02-01", 1, None),
        ("gift", "A", "1", "2025-02-01", 1, "0"),
    )
    return history.sales_with_product_version_asof(sales, products, keep_category=True).cache()


def test_lines_get_the_version_of_their_day(versioned):
    got = {r.sls_ord_num: (r.prd_id, r.prd_cost and int(r.prd_cost)) for r in versioned.collect()}
    assert got == {
        "first day": (1, 10), "day before": (1, 10), "tie": (3, 30), "no amount": (3, 30), "gift": (3, 30),
        "too early": (None, None), "no date": (None, None), "unknown": (None, None),
    }
    assert versioned.count() == 8


def test_margins_count_only_lines_with_a_cost(spark, versioned):
    categories = spark.createDataFrame([("C", "Tools"), ("c", "Bikes")], "id string, cat string")
    got = {(r.order_year, r.category): tuple(r)[2:] for r in history.margin_by_category_year(versioned, categories).collect()}
    none = (1, 0, None, None, None, None)
    assert got == {
        (2024, "Bikes"): (2, 2, Decimal(25), Decimal(30), Decimal(-5), -0.2),
        (2025, "Bikes"): (3, 2, Decimal(40), Decimal(60), Decimal(-20), -0.5),
        (2023, None): none, (2025, None): none,
    }


def test_lines_below_cost(versioned):
    got = {tuple(r) for r in history.below_cost_lines(versioned).collect()}
    assert got == {(2024, 2, 1, Decimal(5), 0), (2025, 2, 1, Decimal(30), 1)}


def test_cost_changes_follow_start_dates(spark):
    rows = [(2, "A", "20", "2024-01-01", None), (1, "A", "10", "2024-01-01", None), (5, "A", "15", None, None), (9, "F", "0", "2024-01-01", None)]
    got = {r[0]: tuple(r)[1:] for r in history.product_cost_changes(_products(spark, *rows, rows[0])).collect()}
    assert got == {"A": (3, Decimal(10), Decimal(15), Decimal(10), Decimal(20), 0.5), "F": (1, *[Decimal(0)] * 4, None)}


def test_intervals_end_the_day_before_the_next_version(spark):
    rows = [
        (1, "A", "1", "2024-01-01", "2024-02-29"), (2, "A", "1", "2024-03-01", "2024-01-01"), (3, "A", "1", "2024-03-01", "9999-12-31"),
        (4, "A", "1", None, None), (5, "B", "1", "2024-03-01", "2024-04-01"),
    ]
    got = {r.prd_id: (r.valid_to and r.valid_to.isoformat(), r.end_conflict) for r in history.product_version_intervals(_products(spark, *rows, rows[0])).collect()}
    assert got == {1: ("2024-02-29", False), 2: ("2024-03-01", True), 3: (None, False), 5: (None, True)}


def test_customer_history_keeps_one_row_a_day(spark):
    rows = [("7", "B", "2024-01-01"), ("7", " A ", "2024-01-01"), ("7", "C", "2024-03-01"), ("7", "D", None), (None, "E", "2024-01-01"), ("8", "F", "2024-01-01")]
    raw = _raw(spark, "cust_info_raw", *[{"cst_id": i, "cst_key": "k", "cst_firstname": n, "cst_gndr": "f", "cst_create_date": d} for i, n, d in rows])
    got = [(r.cst_id, r.version, r.cst_firstname, r.valid_to, r.is_current) for r in history.customer_history_scd2(bronze.cust_info(raw), AS_OF).orderBy("cst_id", "version").collect()]
    assert got == [(7, 1, "A", date(2024, 2, 29), False), (7, 2, "C", None, True), (8, 1, "F", None, True)]


def test_pairs_count_orders_not_lines(spark):
    rows = [(o, p, "1", None, 1, "1") for o, items in {"1": "aAb", "2": "ab", "3": "abc", "4": "c"}.items() for p in items]
    got = [tuple(r) for r in baskets.product_pair_affinity(_sales(spark, *rows, ("5", None, "1", None, 1, "1")), min_orders=2).collect()]
    assert got == [("A", "B", 3, 3, 3, 0.6, 3 * 5 / 9)]


def test_restatements_add_up_in_delivery_order(spark):
    files = spark.createDataFrame([(1, datetime(2025, 5, 2)), (2, datetime(2025, 5, 1))], "file_id bigint, delivered_at timestamp")
    lines = [(1, "20250301", "5"), (2, "20250302", "1"), (2, "20250303", None), (9, "20250304", "2"), (9, "20250401", None), (1, "bad", "7")]
    raw = _raw(spark, "sales_details_raw", *[{"file_id": f, "sls_order_dt": d, "sls_sales": a} for f, d, a in lines])
    got = {(r[0], r[1]): tuple(r)[2:] for r in incremental.monthly_revenue_restatements(raw, files).collect()}
    money = lambda *row: tuple(Decimal(x) if i in (2, 4) else x for i, x in enumerate(row))
    assert got == {
        ("2025-03", 2): money(1, 2, 1, 2, 1), ("2025-03", 1): money(2, 1, 5, 3, 6), ("2025-03", 9): money(3, 1, 2, 4, 8), ("2025-04", 9): money(3, 1, 0, 1, 0),
    }


def test_date_outcomes_tell_missing_from_failed(spark):
    values = [None, "", "   ", "2024-02-29", "2023-02-29"]
    raw = {name: _raw(spark, name) for name in RAW_SCHEMAS}
    raw["prd_info_raw"] = _raw(spark, "prd_info_raw", *[{"prd_start_dt": v, "prd_end_dt": "2024-01-01"} for v in values])
    got = {tuple(r)[1:] for r in quality.date_parse_outcomes(raw).collect()}
    assert got == {("prd_start_dt", "null", 2), ("prd_start_dt", "parsed", 1), ("prd_start_dt", "failed", 2), ("prd_end_dt", "parsed", 5)}


def test_birth_dates_by_what_the_repair_did(spark):
    dates = ["01-02-1980", "01/02/1980", " 01-02-1980", "", "01-02-1700", "31-02-1980", "01-02-2030"]
    lines = spark.createDataFrame([(1, n, f"AW1,{d},M") for n, d in enumerate(dates, 2)] + [(1, 1, "CID,BDATE,GEN"), (1, 20, "AW1,01-02-1980")], "file_id bigint, line_no bigint, line string")
    got = dict(map(tuple, quality.birth_date_repairs(lines, AS_OF).collect()))
    assert got == {"clean": 1, "repaired": 2, "blank": 1, "before_1753": 1, "unparseable": 1, "future": 1}


def test_product_date_anomalies(spark):
    rows = [(1, "A", "1", "2024-02-01", "2024-01-01"), (2, "A", "1", None, None), (3, "A", "1", "2024-01-01", None), (4, "B", "1", "2024-01-01", None)]
    got = {(r.prd_id, r.anomaly) for r in quality.product_date_anomalies(_products(spark, *rows, rows[3])).collect()}
    assert got == {(1, "end_before_start"), (2, "several_open"), (2, "start_missing"), (3, "several_open")}


def test_lines_without_master_rows(spark):
    products = _products(spark, (1, "A", "1", None, None))
    customers = spark.createDataFrame([(7,)], "cst_id int")
    keys = [("a ", " 7"), ("x", "7"), ("x", "8"), (None, "y"), ("A", None)]
    raw = _raw(spark, "sales_details_raw", *[{"file_id": 1, "sls_prd_key": p, "sls_cust_id": c} for p, c in keys], {"file_id": 2, "sls_prd_key": "A", "sls_cust_id": "7"})
    got = {tuple(r) for r in quality.sales_reference_integrity(raw, products, customers).collect()}
    assert got == {(1, "product", 5, 3, 1), (1, "customer", 5, 3, 2)}


def _matched(spark):
    customers = spark.createDataFrame(
        [(i, k, "n", "n", "Single", "Male", date(2024, 1, 1)) for i, k in ((1, "AW1"), (2, "aw2 "), (3, "AW3"), (4, None))],
        "cst_id int, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    demographics = spark.createDataFrame([("AW1", None, "Male"), ("AW-2", None, "Male"), ("AW9", None, "Male")], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("AW1", "Germany"), ("AW1", "France"), ("AW8", "France"), (None, "x")], "cid string, cntry string")
    return customers, demographics, locations


def test_match_rates_between_sources(spark):
    assert [tuple(r) for r in quality.customer_source_match_rates(*_matched(spark)).collect()] == [(4, 2, 1, 1, 1, 2)]


def test_customers_with_several_dimension_rows(spark):
    customers, demographics, locations = _matched(spark)
    dim = gold.dim_customers(customers, demographics, locations)
    assert [tuple(r) for r in quality.dim_customers_grain_check(dim, demographics, locations).collect()] == [(1, 2, 1, 2)]


FACT = "order_number string, customer_key bigint, product_key bigint, order_date date, shipping_date date, due_date date, sales_amount decimal(10,2), quantity int, price decimal(10,2)"


def _fact(spark, *rows):
    return spark.createDataFrame([(o, c, 1, d, d, d, Decimal(a), 1, Decimal(a)) for o, c, d, a in rows], FACT)


def test_a_first_merge_that_stopped_while_writing_is_repeated(spark, tmp_path):
    raw = _raw(spark, "cust_info_raw", {"cst_id": "7", "cst_key": "AW7", "cst_create_date": "2024-01-01", "file_id": 1})
    (tmp_path / "state" / "_temporary").mkdir(parents=True)
    assert incremental.merge_customer_files(spark, raw, str(tmp_path), AS_OF).count() == 1
    assert incremental.merge_customer_files(spark, raw.limit(0), str(tmp_path / "none"), AS_OF).count() == 0
    assert silver.cust_info(bronze.cust_info(raw), AS_OF).count() == 1


def test_appended_facts_equal_a_fact_built_at_once(spark, tiny_dir, tmp_path):
    wh = Warehouse(spark, tiny_dir, AS_OF)
    raw, dims = wh.raw("sales_details_raw"), (wh.dimension_products, wh.dim_customers)
    first = raw.where("file_id % 2 = 0")
    append = lambda rows: incremental.append_fact_for_new_files(spark, rows, *dims, str(tmp_path), AS_OF, wh.suffix_width)
    assert 0 < append(first).count() < append(raw).count()
    stored, whole = append(raw).drop("file_id"), wh.fact_sales
    assert stored.exceptAll(whole.select(*stored.columns)).count() == 0 and stored.count() == whole.count()
