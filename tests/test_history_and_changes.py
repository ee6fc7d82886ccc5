"""Changes between loads and the trusted sales history, on rows made up for the tests."""

from datetime import date
from decimal import Decimal

from tierhouse.plans import load_changes, sales_history

SALES = (
    "layout string, sls_ord_num string, sls_prd_key string, sls_cust_key string, sls_order_dt date, sls_ship_dt date, "
    "sls_delivery_dt date, sls_quantity int, sls_amount decimal(10,2)"
)
DAY = date(2024, 5, 1)


def test_changes_turn_the_old_load_into_the_new(spark):
    def load(run, *rows):
        table = spark.createDataFrame([(*r, run) for r in rows], "id int, name string, cost decimal(10,2), dwh_create_date int")
        return {"items": table, "same": table.limit(0)}

    one, two = Decimal("1.00"), Decimal("2.50")
    old = load(1, (1, "a", one), (2, None, None), (3, "é", two), (4, "x", one), (4, "x", one), (5, "gone", one))
    new = load(2, (1, "A", one), (2, None, None), (3, "é", two), (4, "x", one), (6, None, two))
    changes = lambda a, b: {(r.table_name, *r.row_values): (r.old_copies, r.new_copies) for r in load_changes.layer_changes(a, b).collect()}
    expected = {
        ("items", "1", "a", "1.00"): (1, 0), ("items", "1", "A", "1.00"): (0, 1),
        ("items", "3", "é", "2.50"): (1, 0), ("items", "3", "é", "2.50"): (0, 1),
        ("items", "4", "x", "1.00"): (2, 1), ("items", "5", "gone", "1.00"): (1, 0), ("items", "6", None, "2.50"): (0, 1),
    }
    assert changes(old, new) == expected
    assert changes(new, old) == {row: (b, a) for row, (a, b) in expected.items()}
    assert changes(old, old) == {}


def test_history_holds_each_line_once_with_its_problems(spark, tmp_path):
    good = ("v2", "SO1", "TR-1", "11000", DAY, DAY, None, 1, Decimal("-5.00"))
    rows = [
        good,
        ("v2", " SO1 ", "tr-1 ", " 11000", DAY, DAY, None, 1, Decimal("-5.00")),
        ("v1", *good[1:]),
        ("v2", " ", "TR-9", "12", None, None, None, None, None),
        ("v2", "SO2", None, "many", DAY, None, None, 0, Decimal("0.00")),
    ]
    ids = spark.createDataFrame([(11000,), (11000,), (None,)], "cst_id int")
    products = spark.createDataFrame([("CY-WH-tr-1 ",), ("CY-WH-TR-1",), (None,), ("CY",)], "prd_key string")
    lines = sales_history.checked_lines(spark.createDataFrame(rows, SALES), ids, products)
    stored = sales_history.store_history(spark, lines, str(tmp_path)).collect()
    found = {(r.layout, r.order_number, r["product"]): (r.copies, r.customer_id, r.problems) for r in stored}
    assert len(stored) == 4 and found == {
        ("v2", "SO1", "TR-1"): (2, 11000, []),
        ("v1", "SO1", "TR-1"): (1, 11000, []),
        ("v2", None, "TR-9"): (1, None, ["order_number", "order_date", "quantity", "amount", "customer", "product"]),
        ("v2", "SO2", None): (1, None, ["customer", "product"]),
    }
    assert sales_history.store_history(spark, lines.limit(0), str(tmp_path)).count() == 0
