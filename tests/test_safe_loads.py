"""Loads that meet damaged input keep their stored tables usable."""

import pytest
from pyspark.sql import functions as F

from tierhouse.functions.parse import parse_compact_date, parse_decimal, parse_int
from tierhouse.plans import bronze, incremental
from tierhouse.schemas import RAW_SCHEMAS
from tierhouse.sources.lines import split_delimited_line
from tierhouse.sources.storage import LayerStore


def test_very_long_lines_are_split_or_set_aside(spark):
    lines = ["a,b," + "x" * 1_000_000, '"' + "y" * 1_000_000, ",,,", 'a,"b,c",d']
    fields, count = split_delimited_line(F.col("line"))
    got = [r[0] for r in spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").orderBy("i").select(count).collect()]
    assert got == [3, None, 4, 3]


def test_numbers_and_dates_end_with_the_text(spark):
    df = spark.createDataFrame([("12\n",), ("12",), ("20250101\r",), ("00000101",)], "t string")
    got = [tuple(map(str, r)) for r in df.select(parse_int("t"), parse_decimal("t"), parse_compact_date("t")).collect()]
    assert got == [("None",) * 3, ("12", "12.00", "None"), ("None",) * 3, ("101", "101.00", "None")]


def _customers(spark, *rows):
    return spark.createDataFrame([(i, f"AW{i}", n, "x", "M", "F", "2025-01-01", f) for i, n, f in rows], RAW_SCHEMAS["cust_info_raw"])


def test_a_bad_customer_file_leaves_the_merged_table_usable(spark, tmp_path):
    target, as_of = str(tmp_path / "customers"), "2026-01-01 00:00:00"
    first = _customers(spark, ("11000", "Ann", 1))
    assert incremental.merge_customer_files(spark, first, target, as_of).count() == 1
    with pytest.raises(Exception, match="must not be NULL"):
        incremental.merge_customer_files(spark, first.union(_customers(spark, (None, "Bad", 2))), target, as_of).count()
    merged = incremental.merge_customer_files(spark, first.union(_customers(spark, ("11001", "Bo", 3))), target, as_of)
    assert sorted(r.cst_firstname for r in merged.collect()) == ["Ann", "Bo"]


def test_rows_of_an_interrupted_file_stay_hidden(spark, tiny_dir, tmp_path):
    current = spark.read.parquet(f"{tiny_dir}/sales_details_raw.parquet")
    legacy = spark.read.parquet(f"{tiny_dir}/sales_details_legacy.parquet").limit(0)
    files = sorted(r[0] for r in current.select("file_id").distinct().collect())
    target = str(tmp_path / "sales")
    # A run that stopped after it had written part of a file.
    half = current.where(F.col("file_id") == files[0]).limit(2)
    columns = [*bronze._sales_details_columns(), F.lit("v2").alias("layout"), "file_id"]
    half.select(*columns).write.partitionBy("file_id").parquet(f"{target}/data")
    rest = current.where(F.col("file_id") != files[0])
    assert incremental.load_new_sales_files(spark, rest, legacy, target).count() == rest.count()
    assert incremental.load_new_sales_files(spark, current, legacy, target).count() == current.count()


def test_an_unreadable_commit_log_raises(spark, tmp_path):
    log = tmp_path / "bronze" / "_commits"
    log.mkdir(parents=True)
    (log / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        LayerStore(spark, str(tmp_path)).current_run("bronze")
