"""Shard assignment by descending a weighted hash tree.

Shards hang below racks, racks below regions.  At each level a row draws one
number for every child, from a hash of its key and the child's name, scaled by the
child's weight; the best draw wins.  A child's share of the rows is its share of the
weight.  A change of weight moves rows only into or out of the subtree whose weight
changed, so a shard added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered in one group when slots are given out.
ROWS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class ShardTree:
    """Weights of the shards as ``regions[region][rack][shard]``.

    Shards are numbered in this order.  A region is named by its place, so regions
    may be appended but not reordered; the same holds for racks and shards.
    """

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @classmethod
    def uniform(cls, regions: int, racks: int, shards: int) -> ShardTree:
        """A tree with equal weights and the given number of children at each level."""
        return cls((((1.0,) * shards,) * racks,) * regions)

    def grown(self, weight: float = 1.0) -> ShardTree:
        """This tree with one more shard, in a new region."""
        return ShardTree((*self.regions, ((weight,),)))

    @cached_property
    def shards(self) -> int:
        return sum(len(rack) for region in self.regions for rack in region)

    def assign(self, keys: np.ndarray) -> np.ndarray:
        """The shard of each key hash (uint64)."""
        out, first = np.zeros(len(keys), np.int32), 0
        region_of = _draw(keys, [sum(map(sum, region)) for region in self.regions], "region")
        for r, region in enumerate(self.regions):
            here = np.flatnonzero(region_of == r)
            rack_of = _draw(keys[here], [sum(rack) for rack in region], f"rack {r}")
            for k, rack in enumerate(region):
                rows = here[rack_of == k]
                out[rows] = first + _draw(keys[rows], rack, f"shard {r} {k}")
                first += len(rack)
        return out


def _draw(keys: np.ndarray, weights: list[float] | tuple[float, ...], level: str) -> np.ndarray:
    """The winning child of each key: smallest exponential draw at the child's rate."""
    best, winner = np.full(len(keys), np.inf), np.zeros(len(keys), np.int32)
    for child, weight in enumerate(weights):
        if weight > 0:
            name = np.frombuffer(f"{level} {child}".encode().ljust(32), np.uint64)
            draw = -np.log(_uniform(keys, name)) / weight
            ahead = draw < best
            best[ahead], winner[ahead] = draw[ahead], child
    return winner


def _uniform(keys: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] that depend on key and name alone."""
    x = keys.copy()
    for word in name:
        x = (x ^ word) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(32)
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def shard_of(key: Column, tree: ShardTree) -> Column:
    """The shard (int, from 0) of each key; null keys share one shard."""

    @F.arrow_udf("int")
    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(tree.assign(np.asarray(batch.to_numpy(zero_copy_only=False)).view(np.uint64)))

    return assign(F.xxhash64(key))


def number_slots(df: DataFrame, shard: str, key: str, out: str = "slot") -> DataFrame:
    """Add ``out``: a gapless number from 0 within each shard.

    Each shard is cut into blocks by a hash of the key and the row's other columns.
    Rows are numbered within their block, and the rows of earlier blocks are added.
    """
    blocks = df.count() // ROWS_PER_BLOCK + 1
    rest = [F.col(f"`{c}`") for c in df.columns]
    blocked = df.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), *rest), F.lit(blocks)))
    sizes = blocked.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(shard, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(shard, "_block").orderBy(key, *rest)
    numbered = blocked.withColumn("_place", F.row_number().over(inside) - 1)
    slot = (F.col("_offset") + F.col("_place")).cast("bigint").alias(out)
    return numbered.join(offsets, [shard, "_block"]).select(*rest, slot)
