"""Dense surrogate keys 1..N in a total order, without a single-task sort.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned and sorted by Spark's distributed sort, each row is tagged
with ``monotonically_increasing_id`` (partition index in the upper bits,
position in the partition below), and the result is checkpointed so the tags
are fixed.  Per-partition counts give each partition's offset; the key is the
offset plus the position.  The counts table has one row per partition, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.session import shared_dir

_POSITION_BITS = 33


def dense_keys(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out`` (bigint): the row's 1-based position in ``order``.

    ``order`` should be a total order over the columns (equal rows are
    interchangeable).  The result is checkpointed into the session's shared
    folder, so later reads see the same keys.
    """
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True)

    part = F.shiftright(F.col("_tag"), _POSITION_BITS)
    pos = F.col("_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))

    keyed = tagged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    key = (F.col("_offset") + pos + F.lit(1)).cast("bigint").alias(out)
    return keyed.select(key, *[F.col(c) for c in df.columns])
