"""Returns, backlog, churn and the flat sales table, on rows made up for the tests."""

from datetime import date, datetime
from decimal import Decimal
from tierhouse.plans import baskets, order_flow, quality
from tierhouse.schemas import RAW_SCHEMAS

SALES = "sls_cust_key string, sls_prd_key string, sls_order_dt date, sls_ship_dt date, sls_quantity int, sls_amount decimal(10,2)"


def _sales(spark, *rows):
    return spark.createDataFrame([(c, p, o, s, q, None if a is None else Decimal(a)) for c, p, o, s, q, a in rows], SALES)


def _day(n):
    return date(2025, 3, n)


def test_churn_uses_the_median_gap_between_order_days(spark):
    sales = _sales(
        spark,
        *[("often", "p", _day(d), None, 1, "1") for d in (1, 1, 3, 7)],
        ("once", "p", _day(1), None, 1, "1"),
        ("later", "p", date(2027, 1, 1), None, 1, "1"),
        (None, "p", _day(1), None, 1, "1"),
    )
    got = {r[0]: tuple(r)[1:] for r in order_flow.customer_churn_flags(sales, "2025-03-10 00:00:00").collect()}
    assert got == {"often": (_day(7), 3, 3, 3.0, False), "once": (_day(1), 1, 9, None, None)}


def test_returns_count_negative_and_zero_lines(spark):
    sales = _sales(
        spark, (None, "a", _day(1), None, 2, "-5"), (None, "A", _day(2), None, None, "0"), (None, "a", None, None, 1, "-1"),
        (None, "a", _day(1), None, 1, None), (None, "a", _day(1), None, 1, "3"),
    )
    got = {tuple(r) for r in order_flow.product_return_candidates(sales).collect()}
    assert got == {("A", "2025-03", 1, 1, 2, Decimal("5.00")), ("A", None, 1, 0, 1, Decimal("1.00"))}


def test_backlog_covers_every_day_and_ends_empty(spark):
    sales = _sales(
        spark, ("c", "p", _day(1), _day(4), 1, "10"), ("c", "p", _day(1), _day(1), 1, "7"), ("c", "p", _day(2), _day(4), 1, None),
        ("c", "p", _day(3), _day(2), 1, "99"),
    )
    got = [(r.day.day, r.ordered_lines, r.shipped_lines, r.open_lines, r.open_amount) for r in order_flow.daily_order_backlog(sales).orderBy("day").collect()]
    assert got == [(1, 2, 1, 1, Decimal(10)), (2, 1, 0, 2, Decimal(10)), (3, 0, 0, 2, Decimal(10)), (4, 0, 2, 0, Decimal(0))]
    assert order_flow.daily_order_backlog(sales.limit(0)).count() == 0


def test_distinct_customers_are_exact_in_small_months(spark):
    rows = [(str(c), "p", date(2025, m, 1), None, 1, "1") for m, n in ((1, 1), (2, 37), (3, 100)) for c in range(n)]
    got = {r[0]: (r[1], r[2]) for r in baskets.approx_distinct_customers_monthly(_sales(spark, *rows, *rows)).collect()}
    assert got == {"2025-01": (2, 1), "2025-02": (74, 37), "2025-03": (200, 100)}


def test_profile_lists_the_columns_of_empty_tables(spark):
    raw = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
    rows = quality.source_column_profile(raw).collect()
    assert {r.table_name for r in rows} == set(quality._PROFILED_TABLES)
    assert all((r.row_count, r.distinct_count, r.max_length) == (0, 0, None) for r in rows)


def _raw(spark, table, *rows):
    """Raw rows of the given fields; all others are NULL."""
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_freshness_leaves_out_what_came_after_the_given_time(spark):
    at = datetime(2025, 3, 10, 12)
    files = spark.createDataFrame(
        [(1, "sales_details", datetime(2025, 3, 9, 12, 30)), (2, "sales_details", datetime(2025, 3, 9, 12, 30)),
         (3, "sales_details", datetime(2025, 3, 10, 13)), (4, "px_cat_g1v2", datetime(2025, 4, 1))],
        "file_id bigint, entity string, delivered_at timestamp_ntz",
    )
    days = [(1, "20250301"), (3, "20250309"), (99, "20250305"), (None, "20250304"), (1, "20250311"), (2, "20250230")]
    current = _raw(spark, "sales_details_raw", *[{"file_id": f, "sls_order_dt": d} for f, d in days])
    got = {r[0]: tuple(r)[1:] for r in order_flow.sales_data_freshness(files, current, _raw(spark, "sales_details_legacy"), at).collect()}
    nothing = (None,) * 5
    assert got == {
        "sales_details": (_day(5), 5, 2, datetime(2025, 3, 9, 12, 30), 23), "sales_legacy": nothing, "px_cat_g1v2": nothing,
    }


def test_overstated_revenue_splits_into_copies_and_fan_out(spark):
    line = {"sls_ord_num": "SO1", "sls_order_dt": "20250301", "sls_sales": "10"}
    raw = _raw(spark, "sales_details_raw", {**line, "file_id": 1}, {**line, "file_id": 2}, {**line, "sls_ord_num": "SO1 "}, {"sls_sales": "-4"}, {})
    fact = spark.createDataFrame([(_day(1), Decimal(10))] * 5 + [(None, Decimal(-4)), (None, None)], "order_date date, sales_amount decimal(10,2)")
    got = {r[0]: tuple(map(int, r[1:])) for r in order_flow.revenue_overstatement_by_month(fact, raw).collect()}
    assert got == {"2025-03": (50, 20, 10, 20), None: (-4, 0, 0, -4)}
