"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordering(df: DataFrame, first: Sequence[Column], rest_after: Sequence[str] = ()) -> list[Column]:
    """``first`` followed by every other column of ``df`` ascending, NULLs last.

    Used as a complete tie-break: two rows only tie when they are equal, and
    text compares by Unicode code point (Spark compares UTF-8 bytes).
    """
    skip = set(rest_after)
    return list(first) + [F.col(c).asc_nulls_last() for c in df.columns if c not in skip]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    Written as ``row_number() = 1`` so Spark plans a group limit before the
    shuffle: each map task forwards one row per key, which keeps a key holding a
    large share of the rows from landing whole on one reducer.  NULL keys form
    one group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank_in_key", F.row_number().over(w))
        .where(F.col("_rank_in_key") == 1)
        .drop("_rank_in_key")
    )
