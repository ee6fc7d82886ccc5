"""Loading CSV extract files: padding, empty fields, line endings and error budgets."""

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tierhouse.sources.csv_files import ErrorBudgetExceeded, load_staged, load_tolerant, load_typed

SCHEMA = StructType(
    [StructField("prd_id", IntegerType()), StructField("prd_line", StringType()), StructField("prd_nm", StringType())]
)


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_crlf_padding_empty_field_and_missing_final_terminator(spark, tmp_path):
    path = _write(tmp_path, "prd.csv", "prd_id,prd_line,prd_nm\r\n1,R ,Bike\r\n2,,Helmet\r\n3,M,Tyre")
    rows = sorted(load_typed(spark, path, SCHEMA).collect())
    assert [tuple(r) for r in rows] == [(1, "R ", "Bike"), (2, None, "Helmet"), (3, "M", "Tyre")]


def test_staged_load_keeps_bad_values_as_text(spark, tmp_path):
    path = _write(tmp_path, "s.csv", "a,b\r\nx1,20240101\r\n,7\r\n")
    rows = {tuple(r) for r in load_staged(spark, path, ["a", "b"]).collect()}
    assert rows == {(None, "7"), ("x1", "20240101")}


def test_error_budget_boundary(spark, tmp_path):
    # Three bad rows: a value of the wrong type, an extra field and a missing field.
    text = "prd_id,prd_line,prd_nm\n1,R,Bike\nabc,R,Bad\n2,R,Extra,field\n3,R\n4,T,Tyre\n"
    path = _write(tmp_path, "bad.csv", text)
    kept = load_tolerant(spark, path, SCHEMA, max_errors=3)
    assert sorted(r.prd_id for r in kept.collect()) == [1, 4]
    with pytest.raises(ErrorBudgetExceeded):
        load_tolerant(spark, path, SCHEMA, max_errors=2)


def test_quoted_fields_only_when_asked(spark, tmp_path):
    path = _write(tmp_path, "q.csv", 'cid,bdate,gen\nAW1,"05,03,1980",F\n')
    schema = StructType([StructField(c, StringType()) for c in ("cid", "bdate", "gen")])
    quoted = load_tolerant(spark, path, schema, quote='"').collect()
    assert [tuple(r) for r in quoted] == [("AW1", "05,03,1980", "F")]
    with pytest.raises(ErrorBudgetExceeded):
        load_tolerant(spark, path, schema, max_errors=0)
