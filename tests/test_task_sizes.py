"""Steps whose tasks must not grow with the tables, on rows made up for the tests."""

from datetime import date
from decimal import Decimal

from tierhouse.plans import gold, incremental, load_changes, reports

SALES = (
    "sls_ord_num string, sls_prd_key string, sls_cust_key string, sls_order_dt date, sls_ship_dt date, "
    "sls_delivery_dt date, sls_quantity int, sls_amount decimal(10,2)"
)


def test_lines_are_summed_once_for_customers_that_share_a_suffix(spark):
    def line(order, customer, day, amount, product="p"):
        when = day and date(2024, 1, day)
        return order, product, customer, when, None, None, 1, amount and Decimal(amount)

    sales = spark.createDataFrame(
        [line("a", "11000", 1, "2"), line("a", "11000 ", 5, None), line("b", "11000", None, "3"), line("c", "7", 9, "4"),
         line(None, "22000", 3, "5", "none"), line("d", None, 2, "6")], SALES,
    )
    products = spark.createDataFrame([("p", 1), ("P ", 2)], "business_product_key string, surrogate_product_key long")
    customers = spark.createDataFrame(
        [("AW00011000", 1), ("AW00111000", 2), ("AW00022000", 3), ("AW00033000", 4), (None, 5)], "customer_number string, customer_key long"
    )
    fact = gold.fact_sales(sales, products, customers)
    lines, owners = gold.sales_by_suffix(sales, products), gold.customers_by_suffix(customers)
    for report in (reports.customer_lifetime_summary, reports.repeat_purchase_rate):
        expected = report(fact)
        assert report(lines, owners=owners).select(expected.columns).sort(expected.columns).collect() == expected.sort(expected.columns).collect()
    got = {r.customer_key: (r.orders, r.lines, r.revenue) for r in reports.customer_totals(lines, owners).collect()}
    assert got == {1: (2, 6, Decimal(10)), 2: (2, 6, Decimal(10)), 3: (0, 1, Decimal(5))}


def test_new_files_are_written_in_few_parts(spark, tmp_path):
    rows = spark.range(0, 60, 1, 6).selectExpr("id", "id % 2 as file_id")
    incremental._write_new_partitions(rows, str(tmp_path / "data"))
    assert len(list(tmp_path.glob("data/file_id=0/*.parquet"))) == 1
    assert spark.read.parquet(str(tmp_path / "data")).count() == 60


def test_loads_are_compared_after_their_rows_moved(spark):
    load = {"items": spark.range(4)}
    plan = load_changes.layer_changes(load, load)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.rindex("Aggregate") < plan.index("Exchange")
