"""Counts, error budgets and table contracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.schemas import Contract


def row_count(df: DataFrame, label: str) -> DataFrame:
    """One row ``(table_name, rows_loaded)``; an empty table gives 0."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded")).select(
        F.lit(label).alias("table_name"), "rows_loaded"
    )


def load_summary(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row counts of several tables, one row each, in the given order."""
    return reduce(DataFrame.unionByName, [row_count(df, name) for name, df in tables])


def guard_error_budget(df: DataFrame, is_error: Column, max_errors: int, label: str) -> DataFrame:
    """Drop error rows, failing the whole result if there are more than ``max_errors``.

    The error count is a scalar subquery, computed once when the result runs;
    if it is over budget every output row raises, so nothing is returned or
    written.
    """
    flagged = df.withColumn("_is_error", is_error)
    errors = flagged.where(F.col("_is_error")).select(F.count(F.lit(1))).scalar()
    message = F.concat(
        F.lit(f"{label}: "), errors.cast("string"), F.lit(f" rows cannot be loaded (budget {max_errors})")
    )
    within = F.when(errors > F.lit(max_errors), F.raise_error(message)).otherwise(F.lit(True))
    return flagged.where(within).where(~F.col("_is_error")).drop("_is_error")


def enforce_contract(df: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """Select the contract's columns in order, raising on any row that breaks it.

    NULL keys and over-long text fail the row as it is read, inside a filter
    that column pruning cannot remove, so a write, collect or count of the
    result fails without an extra pass over the data.  ``keep`` names extra
    columns carried after the contract's.
    """
    problem = None
    for name in contract.columns:
        c = F.col(name)
        rules = []
        if name in contract.not_null:
            rules.append((c.isNull(), f"{contract.table}.{name} must not be NULL"))
        if name in contract.widths:
            w = contract.widths[name]
            rules.append((F.length(c) > w, f"{contract.table}.{name} is longer than {w} characters"))
        for cond, msg in rules:
            problem = F.when(cond, F.lit(msg)) if problem is None else problem.when(cond, F.lit(msg))
    checked = df if problem is None else df.where(
        F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(F.lit(True))
    )
    return checked.select(*contract.columns, *keep)


def contract_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows ``(table_name, column_name, rule, violations)`` for every check.

    One aggregation counts all checks in a single pass; every check yields a row,
    zero violations included.
    """
    checks: list[tuple[str, str, Column]] = []
    for name in contract.columns:
        if name in contract.not_null:
            checks.append((name, "not_null", F.col(name).isNull()))
        if name in contract.widths:
            checks.append((name, "max_length", F.length(F.col(name)) > contract.widths[name]))
    counts = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(contract.table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(f"_c{i}").cast("bigint").alias("violations"),
            )
            for i, (col, rule, _) in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows))
