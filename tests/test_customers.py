"""Durable keys, recommendations and purchase patterns on rows made up for the tests."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tierhouse.plans import customer_keys, purchase_patterns
from tierhouse.plans.warehouse import Warehouse
from tierhouse.schemas import RAW_SCHEMAS

SALES = "sls_ord_num string, sls_prd_key string, sls_cust_key string, sls_order_dt date, sls_amount decimal(10,2)"


def _customers(spark, *rows):
    return spark.createDataFrame([(i, "AW1", "Ann", "x", "M", "F", "2025-01-01", f) for i, f in rows], RAW_SCHEMAS["cust_info_raw"])


def _manifest(spark, **days):
    return spark.createDataFrame([(int(f[1:]), datetime(2025, 1, d)) for f, d in days.items()], "file_id bigint, delivered_at timestamp")


def test_keys_follow_delivery_and_never_change(spark, tmp_path):
    manifest, target = _manifest(spark, f1=9, f2=3, f5=20), str(tmp_path / "keys")
    first = _customers(spark, ("30", 1), ("20", 1), ("40", 2), ("20", 2), (None, 2), ("10", 7))
    keys = lambda df: {r.cst_id: (r.durable_key, r.first_file_id) for r in df.collect()}
    expected = {20: (1, 2), 40: (2, 2), 30: (3, 1), 10: (4, 7)}  # file 7 is not in the manifest
    assert keys(customer_keys.register_customers(spark, first, manifest, target)) == expected
    assert keys(customer_keys.register_customers(spark, first, manifest, target)) == expected
    later = first.union(_customers(spark, ("5", 5), ("1", 5), ("40", 5)))
    assert keys(customer_keys.register_customers(spark, later, manifest, target)) == expected | {1: (5, 5), 5: (6, 5)}


def test_a_stopped_run_gives_no_keys(spark, tmp_path):
    manifest, target = _manifest(spark, f1=1), str(tmp_path / "keys")
    rows = _customers(spark, ("20", 1), ("10", 1))
    # What a run leaves that stopped after it had written a batch, but before recording it.
    spark.createDataFrame([(99, 1, 1)], "cst_id int, durable_key bigint, first_file_id bigint").write.parquet(f"{target}/keys/batch=1")
    assert customer_keys.registered_keys(spark, target).count() == 0
    found = customer_keys.register_customers(spark, rows, manifest, target)
    assert sorted(map(tuple, found.collect())) == [(10, 1, 1), (20, 2, 1)]
    (tmp_path / "empty" / "keys").mkdir(parents=True)
    assert customer_keys.register_customers(spark, rows.limit(0), manifest, str(tmp_path / "empty")).count() == 0


@pytest.fixture(scope="module")
def typed_sales(spark, small_dir):
    return Warehouse(spark, small_dir).bronze_sales_details.where("sls_cust_key IS NOT NULL AND sls_prd_key IS NOT NULL").cache()


def test_product_sets_equal_brute_force(spark):
    rng = random.Random(2)
    orders = {f"SO{i}": set(rng.choices("abcdefg", k=rng.randint(1, 6))) for i in range(60)} | {"big": {f"p{i}" for i in range(1000)} | set("abc")}
    rows = [(o, p.upper() if rng.random() < 0.5 else p, "1", None, None) for o, items in orders.items() for p in [*items, min(items)]]
    rows += [(None, "a", "1", None, None), ("SO1", None, "1", None, None)]
    count = Counter(s for items in orders.values() if len(items) < 50 for n in range(3, 7) for s in combinations(sorted(items), n))
    count[tuple("abc")] += 1
    expected = {tuple(p.upper() for p in s): n for s, n in count.items() if n >= 4}
    found = purchase_patterns.product_sets(spark.createDataFrame(rows, SALES), min_orders=4).collect()
    assert {tuple(r.products): r.orders for r in found} == expected and len(found) == len(expected)
    assert all(r.set_size == len(r.products) and r.support == r.orders / 61 for r in found)
    assert purchase_patterns.product_sets(spark.createDataFrame([], SALES)).count() == 0


def test_orders_keep_only_products_of_common_sets(spark):
    orders = {f"SO{i}": ["A", "B", "C", f"X{i}"] for i in range(3)} | {"SO3": ["A", "B", "Y"], "SO4": ["A", "Y", "Z"]}
    rows = spark.createDataFrame(list(orders.items()), "sls_ord_num string, items array<string>")
    left = lambda df, size, least: {r[0]: r[1] for r in purchase_patterns._without_rare(df, size, least).collect()}
    assert left(rows, 2, 3) == {"SO0": ["A", "B", "C"], "SO1": ["A", "B", "C"], "SO2": ["A", "B", "C"], "SO3": ["A", "B"]}
    assert left(rows, 3, 3) == {f"SO{i}": ["A", "B", "C"] for i in range(3)}
    long = spark.createDataFrame([("long", [f"P{i:03}" for i in range(100)])], rows.schema)
    found = left(rows.union(long), 3, 4)  # the long order may hold A, B and C
    assert found.pop("long") == [f"P{i:03}" for i in range(100)] and set(found) == {"SO0", "SO1", "SO2"}


def test_episodes_equal_brute_force(spark):
    rng = random.Random(4)
    start = date(2024, 1, 1)
    rows = [(rng.choice(["SO1", "SO2", "SO3", None]), "p", rng.choice("ABC"), start + timedelta(rng.randint(0, 900)), rng.choice([None, Decimal("2.50")])) for _ in range(120)]
    rows += rows[:20] + [("SO9", "p", "A", None, None), ("SO9", "p", None, start, None), ("x", "p", "D", start, None), ("y", "p", "D", start + timedelta(30), None), ("z", "p", "D", start + timedelta(61), None)]
    expected = set()
    for customer in "ABCD":
        own = sorted((r for r in rows if r[2] == customer and r[3]), key=lambda r: r[3])
        parts = [[own[0]]]
        for row in own[1:]:
            if (row[3] - parts[-1][-1][3]).days > 30:
                parts.append([])
            parts[-1].append(row)
        for n, part in enumerate(parts, 1):
            days, orders = {r[3] for r in part}, {r[0] for r in part} - {None}
            expected.add((customer, n, min(days), max(days), len(days), len(orders), len(part), sum((r[4] or Decimal(0) for r in part), Decimal("0.00"))))
    found = purchase_patterns.buying_episodes(spark.createDataFrame(rows, SALES))
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected)
