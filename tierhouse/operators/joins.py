"""Lookups from large fact rows into dimensions.

They are plain joins, so adaptive execution broadcasts a side whose measured size allows
it.  Otherwise lines that share a key meet in one task.  One reseller may place a tenth of all
order lines, and many lines may have no key; a lookup can deal those over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that share the lines of one customer.
CUSTOMER_COPIES = 16


def left_lookup(
    fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, take: Sequence[str], deal_by: str | None = None, copies: int = 1
) -> DataFrame:
    """Left-join ``fact`` to the narrow projection ``dim[dim_key, *take]``.

    ``dim_key`` names a column of ``dim`` already in comparison form; every
    matching dimension row yields an output row and unmatched fact rows keep
    NULLs.

    ``deal_by`` names a column of ``fact`` with many values, such as the order number.  By it,
    rows without a key are dealt over all tasks and rows of one key over up to ``copies``
    tasks, for which the dimension is sent that many times.
    """
    side = dim.select(F.col(dim_key).alias("_lookup_key"), *take).where(F.col("_lookup_key").isNotNull())
    if deal_by is None:
        return fact.join(side, fact_key == F.col("_lookup_key"), "left").drop("_lookup_key")
    side = side.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")))
    dealt = F.xxhash64(deal_by)
    lines = fact.withColumn("_share", F.when(fact_key.isNull(), dealt).otherwise(F.pmod(dealt, F.lit(copies))))
    same = (fact_key == F.col("_lookup_key")) & (F.col("_share") == F.col("_copy"))
    return lines.join(side, same, "left").drop("_lookup_key", "_share", "_copy")
