"""Unusual days of categories, against the definition on rows made up for the test."""

import random
from datetime import date, timedelta
from decimal import Decimal
from statistics import median

from tierhouse.jobs import reports
from tierhouse.plans import unusual_days


def test_unusual_days_equal_the_definition(spark):
    rng, start = random.Random(5), date(2024, 1, 1)
    products = spark.createDataFrame([("AA-BB-p1",), ("aa-bb-P1 ",), ("CC-DD-p2",), ("ZZ-ZZ-p3",)], "prd_key string")
    names = spark.createDataFrame([("AA_BB ", "Tools"), ("aa_bb", "Bikes"), ("CC_DD", "Caps")], "id string, cat string")
    category = {"P1": "Bikes", "p2 ": "Caps", "p3": None, "p4": None}
    rows = [(rng.choice(list(category)), start + timedelta(rng.randint(0, 150)), rng.randint(1, 9)) for _ in range(700)]
    rows += [("P1", start + timedelta(70), 5000), ("P1", None, 7), ("P1", start, None)]
    sold = {}
    for product, day, amount in rows:
        if day:
            sold[category[product], day] = sold.get((category[product], day), 0) + (amount or 0)
    days = [start + timedelta(n) for n in range((max(d for _, d in sold) - min(d for _, d in sold)).days + 1)]
    expected = {}
    for name in set(category.values()):
        for day in days:
            near = [sold.get((name, day + timedelta(7 * w)), 0) for w in range(-8, 9) if w and day + timedelta(7 * w) in days]
            middle = median(near)
            spread, own = median(abs(x - middle) for x in near), sold.get((name, day), 0)
            expected[name, day] = (own, middle, spread, abs(own - middle) > 8 * spread)
    sales = spark.createDataFrame([(p, d, None if a is None else Decimal(a)) for p, d, a in rows], "sls_prd_key string, sls_order_dt date, sls_amount decimal(10,2)")
    categories = unusual_days.product_categories(products, names)
    got = unusual_days.category_unusual_days(sales, categories)
    assert {(r.category, r.day): tuple(r)[2:] for r in got.collect()} == expected
    assert expected["Bikes", start + timedelta(70)][3]
    assert unusual_days.category_unusual_days(sales.limit(0), categories).count() == 0


def test_a_single_day_has_nothing_to_compare_with(spark, tiny_dir):
    sales = spark.createDataFrame([("p", date(2024, 1, 1), Decimal(1))], "sls_prd_key string, sls_order_dt date, sls_amount decimal(10,2)")
    none = spark.createDataFrame([], "_product string, category string")
    assert [tuple(r)[3:] for r in unusual_days.category_unusual_days(sales, none).collect()] == [(None, None, None)]
    assert reports.category_unusual_days(spark, tiny_dir).count() > 0
