"""Hard negatives for contrastive training: near rows of another label, exact and complete.

Vectors are rounded to integers, so scores (inner products) are exact.  An anchor's
positives are its best rows of the same label.  Its hard negatives for a positive are the
best rows of other labels whose scores lie in a window below the positive's score.

Rows are dealt to blocks, and every block is an inverted multi-index: one codebook for
each half of the components; the pair of nearest codes is a row's cell.  A half's score
with a code, plus the anchor's length times the code's radius, bounds the half-scores of
all rows under that code.  A heap visits the cells by the sum of both bounds, highest
first.  It stops when no cell left can reach the window or beat the rows found so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.graph import settle

#: Components of all rows, and of all anchors, in one block.
BLOCK_VALUES = 1 << 22
#: Rows for each cell of a block, on average.
CELL_ROWS = 32
#: Rounded components must stay below this, so that scores are exact in double precision.
LARGEST = 1 << 21


class MultiIndex:
    """Rows of one block in cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        codes = max(1, round((len(ids) / CELL_ROWS) ** 0.5))
        middle = vectors.shape[1] // 2
        self.halves = [slice(0, middle), slice(middle, None)]
        books = [_codebook(vectors[:, half], codes) for half in self.halves]
        self.centers, own, self.radii = zip(*books, strict=True)
        self.width = len(self.centers[1])
        cell = own[0] * self.width + own[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.centers[0]) * self.width + 1))
        self.longest = float(np.linalg.norm(vectors, axis=1).max(initial=0))

    def search(self, anchor: int, label: int, vector: np.ndarray, window: tuple[float, float], same: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows with, or without, the label and a score in the window."""
        low, high = window
        slack = 1 + 1e-12 * self.longest * float(np.linalg.norm(vector))
        order, most, least = [], [], []
        for half, centers, radii in zip(self.halves, self.centers, self.radii, strict=True):
            middle, spread = centers @ vector[half], np.linalg.norm(vector[half]) * radii
            rank = np.argsort(-(middle + spread))
            order.append(rank.tolist())
            most.append((middle + spread)[rank].tolist())
            least.append((middle - spread)[rank].tolist())
        heap, seen = [(-most[0][0] - most[1][0], 0, 0)], {(0, 0)}
        ids, scores = np.empty(0, np.int64), np.empty(0)
        batch = 1
        while heap:
            bound = slack - heap[0][0]
            if bound < low or len(ids) == k and bound < scores[-1]:
                break
            parts = []
            for _ in range(batch):
                if not heap:
                    break
                _, i, j = heapq.heappop(heap)
                for step in ((i + 1, j), (i, j + 1)):
                    if step not in seen and step[0] < len(most[0]) and step[1] < len(most[1]):
                        seen.add(step)
                        heapq.heappush(heap, (-most[0][step[0]] - most[1][step[1]], *step))
                cell = order[0][i] * self.width + order[1][j]
                if least[0][i] + least[1][j] - slack <= high and self.starts[cell] < self.starts[cell + 1]:
                    parts.append(np.arange(self.starts[cell], self.starts[cell + 1]))
            batch *= 2
            if not parts:
                continue
            rows = np.concatenate(parts)
            found = self.vectors[rows] @ vector
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor) & (found >= low) & (found <= high)
            ids, scores = np.concatenate([ids, self.ids[rows[fits]]]), np.concatenate([scores, found[fits]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def _codebook(points: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centers, the code of each point, and the radius of each code."""
    points = points.astype(np.float64)
    centers = points[np.random.default_rng(3).permutation(len(points))[:codes]]
    for _ in range(4):
        own = _nearest(points, centers)
        count = np.bincount(own, minlength=len(centers))
        total = np.zeros_like(centers)
        np.add.at(total, own, points)
        centers = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centers)
    own = _nearest(points, centers)
    radii = np.zeros(len(centers))
    np.maximum.at(radii, own, np.linalg.norm(points - centers[own], axis=1))
    return centers, own, radii


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centers).sum(axis=1) - 2 * points @ centers.T, axis=1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, key: str, vector: str, label: Column, scale: int) -> DataFrame:
    """``id``, ``label`` and rounded ``v`` of the rows that take part.

    Left out are rows with a null id, label or vector, an empty vector, a component that is
    null, not finite or too large to be scored exactly, and vectors of another length than most.
    """
    x = F.col(vector).cast("array<double>")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST // scale)) & (F.size(x) > 0)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), label.cast("bigint").alias("label"), F.when(fine, x).alias("x"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL")
    size = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rounded = F.transform("x", lambda c: F.floor(c * scale).cast("int"))
    return rows.where(F.size("x") == (size["n"] if size else 0)).select("id", "label", rounded.alias("v"))


def _search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same: bool, k: int, low: int, high: int) -> DataFrame:
    """``anchor``, ``positive``, ``positive_score``, ``id``, ``score`` of the ``k`` best rows in each block.

    ``anchors`` has ``anchor``, ``label``, ``v``, ``positive`` and ``positive_score``; without a
    positive score all rows are in the window.
    """

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {name: [] for name in ("anchor", "positive", "positive_score", "id", "score")}
        if len(asked) and len(held):
            index = MultiIndex(held["id"].to_numpy(), held["held_label"].to_numpy(), _matrix(held["held_v"]))
            for at, vector in enumerate(_matrix(asked["v"])):
                anchor, label, positive, score = (asked[c][at].as_py() for c in ("anchor", "label", "positive", "positive_score"))
                window = (-np.inf, np.inf) if score is None else (-(-low * score // 100), high * score // 100)
                ids, scores = index.search(anchor, label, vector, window, same, k)
                for name, values in zip(out, ([anchor] * len(ids), [positive] * len(ids), [score] * len(ids), ids.tolist(), scores.astype(np.int64).tolist()), strict=True):
                    out[name] += values
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    row_blocks, anchor_blocks = blocks
    asked = anchors.withColumns({"asker": F.pmod(F.xxhash64("anchor"), F.lit(anchor_blocks)).cast("int"), "block": F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))})
    held = rows.withColumnsRenamed({"label": "held_label", "v": "held_v"}).withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int"), "asker": F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))})
    found = asked.groupBy("block", "asker").cogroup(held.groupBy("block", "asker")).applyInArrow(
        search, "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint"
    )
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, label: Column, key: str = "vec_id", vector: str = "embedding",
    positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``is_anchor`` picks the anchors by ``key``; ``window`` gives the least and largest negative
    score in percent of the positive's.  Higher scores come first, ties by smaller id.  A
    positive without a negative in its window has no row.  See ``usable`` for rows left out.
    """
    spark = vectors.sparkSession
    rows = settle(usable(vectors, key, vector, label, scale))
    anchors = rows.withColumnRenamed("id", key).where(is_anchor).select(F.col(key).alias("anchor"), "label", "v")
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("v")).alias("width")).first()
    width = size["width"] or 1
    blocks = max(spark.sparkContext.defaultParallelism, ceil(size["rows"] * width / BLOCK_VALUES)), max(1, ceil(anchors.count() * width / BLOCK_VALUES))

    none = F.lit(None).cast("bigint")
    best = _search(anchors.withColumns({"positive": none, "positive_score": none}), rows, blocks, True, positives, *window)
    chosen = settle(best.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")))
    found = _search(anchors.join(chosen, "anchor"), rows, blocks, False, negatives, *window)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
