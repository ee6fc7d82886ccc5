"""Copies of sales lines collapse to one line each, in a single shuffle."""

from datetime import datetime

from tierhouse.plans.quality import SALES_TEXT_COLUMNS, sales_lines_deduplicated
from tierhouse.schemas import RAW_SCHEMAS


def test_copies_meet_in_one_shuffle(spark, tmp_path):
    # Made-up order lines for the test: an order with copies in three files, and one without any value.
    first = ("SO1", "PK-1", "11000", "20240101", "20240102", "20240103", "5.00", "1", "5.00")
    empty = (None,) * 9
    lines = [(*first, 3), (*first, 3), (*first, 1), (*first, 9), (*empty, 4), (*empty, 9)]
    files = [(1, datetime(2024, 2, 2)), (3, datetime(2024, 2, 1))]
    spark.createDataFrame(lines, RAW_SCHEMAS["sales_details_raw"]).write.parquet(str(tmp_path / "lines"))
    spark.createDataFrame(files, "file_id bigint, delivered_at timestamp").write.parquet(str(tmp_path / "files"))
    found = sales_lines_deduplicated(spark.read.parquet(str(tmp_path / "lines")), spark.read.parquet(str(tmp_path / "files")))
    rows = {tuple(r[c] for c in SALES_TEXT_COLUMNS): (r.copies, r.files, r.first_file_id) for r in found.collect()}
    assert rows == {first: (4, 3, 3), empty: (2, 2, 4)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1
