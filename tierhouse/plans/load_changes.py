"""What changed between two loads of a layer, row by row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def layer_changes(old: dict[str, DataFrame], new: dict[str, DataFrame], ignore: tuple[str, ...] = ("dwh_create_date",)) -> DataFrame:
    """``table_name``, ``row_values``, ``old_copies`` and ``new_copies`` of rows whose number of copies differs.

    Both loads hold the same tables, by name.  Rows are compared as text in all columns but
    ``ignore``; NULL equals NULL.  An updated row counts as its old and its new version.
    Replacing the old copies by the new ones turns the old load into the new one.

    Both loads are counted together in one shuffle.  Rows move before they are counted: most
    differ, so counting them where they are read would hold whole files in memory.
    """
    def rows(name: str, table: DataFrame, is_new: int) -> DataFrame:
        columns = [F.col(f"`{c}`").cast("string") for c in new[name].columns if c not in ignore]
        return table.select(F.lit(name).alias("table_name"), F.array(*columns).alias("row_values"), F.lit(is_new).alias("is_new"))

    both = [rows(name, load[name], is_new) for is_new, load in enumerate((old, new)) for name in new]
    moved = reduce(DataFrame.union, both).repartition("table_name", "row_values")
    counted = moved.groupBy("table_name", "row_values").agg(
        F.count_if(F.col("is_new") == 0).alias("old_copies"), F.count_if(F.col("is_new") == 1).alias("new_copies")
    )
    return counted.where("old_copies != new_copies")
