"""Approximate nearest neighbours by inner product over balanced posting lists.

A bounded sample of the vectors is halved again and again, at the median of a direction
of spread, into groups of equal size; their means are the centroids of the posting
lists.  Every vector goes to the list of its nearest centroid and, near a boundary, also
to lists that are almost as near.  A graph that links each centroid to its neighbours is
kept in memory and walked to find the centroids near a point.  A query searches the
lists whose centroid is within a ratio of its nearest centroid's distance.  The ratio is
measured: sample queries are answered exactly, and it is set so that their neighbours
are found at the wanted recall.

Vectors get one more component that makes all of them equally long, so that the largest
inner product is the smallest distance.  Lists that hold many vectors, and lists that
many queries search, are cut into blocks that are searched apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Posting lists for each unit of the square root of the number of vectors, which balances
#: the search for lists with the search in them, and the most lists made.
LISTS_PER_ROOT = 0.5
MOST_LISTS = 16_384
#: Sampled vectors for each list, from which centroids and sizes are learned.
SAMPLE_PER_LIST = 32
#: Queries answered exactly to set the search ratio, and the share of neighbours to reach.
TRIAL_QUERIES = 128
RECALL = 0.97
#: A vector also joins lists whose centroid is at most so much farther than the nearest ...
BOUNDARY_RATIO = 1.03
#: ... but no more than this many in all.
MOST_COPIES = 4
#: Vectors, and queries, in one block of a list.
BLOCK_ROWS = 4_096
_LINKS = 24


@dataclass
class ListIndex:
    """Centroids with their neighbour graph and what the sample says about the lists."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    radius: float  # the length that all vectors are brought to
    sampled: np.ndarray | None = None  # sample vectors whose nearest centroid is this one
    blocks: np.ndarray | None = None  # blocks of vectors and ...
    query_blocks: np.ndarray | None = None  # ... of queries in each list
    ratio: float = 1.0

    @classmethod
    def build(cls, sample: np.ndarray, lists: int, radius: float) -> ListIndex:
        centroids = np.array([part.mean(axis=0) for part in _halve(sample, lists)])
        rng, count = np.random.default_rng(5), len(centroids)
        near = min(_LINKS, count)
        links = np.empty((count, near + 4), np.int64)
        for at in range(0, count, 1024):
            apart = _distances(centroids[at : at + 1024], centroids)
            links[at : at + 1024, :near] = np.argpartition(apart, near - 1, axis=1)[:, :near]
        links[:, near:] = rng.integers(0, count, (count, 4))  # far links keep the graph connected
        entries = rng.permutation(count)[: max(16, int(count**0.5))]
        return cls(centroids, links, entries, radius)

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` centroids found nearest to each point, nearest first, and their distances."""
        count = len(self.centroids)
        if width >= count:
            apart = _distances(points, self.centroids)
            order = np.argsort(apart, axis=1, kind="stable")
            return order, np.take_along_axis(apart, order, axis=1)
        row = np.arange(len(points))[:, None]
        known = np.full((len(points), count), np.inf)
        known[:, self.entries] = _distances(points, self.centroids[self.entries])
        opened = np.zeros((len(points), count), bool)
        while True:
            best = np.argpartition(known, width - 1, axis=1)[:, :width]
            fresh = ~opened[row, best] & np.isfinite(known[row, best])
            if not fresh.any():
                break
            who, col = np.nonzero(fresh)
            opened[who, best[who, col]] = True
            who, to = np.repeat(who, self.links.shape[1]), self.links[best[who, col]].ravel()
            new = np.isinf(known[who, to])
            who, to = np.unique(np.stack([who[new], to[new]]), axis=1)
            known[who, to] = np.sqrt(np.square(points[who] - self.centroids[to]).sum(axis=1))
        apart = known[row, best]
        order = np.argsort(apart, axis=1, kind="stable")
        return np.take_along_axis(best, order, axis=1), np.take_along_axis(apart, order, axis=1)

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists that hold each vector, nearest first, and which of them are in use."""
        found, apart = self.nearest(_lengthen(vectors, self.radius), min(MOST_COPIES, len(self.centroids)))
        return found, apart <= apart[:, :1] * BOUNDARY_RATIO

    def searched(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """The lists to search for each query.

        Lists within the ratio, and farther ones until ``k`` sampled vectors are sure to be seen.
        """
        points = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1)
        out: list[np.ndarray] = [np.empty(0, int)] * len(points)
        open_rows, width = np.arange(len(points)), min(64, len(self.centroids))
        while len(open_rows):
            found, apart = self.nearest(points[open_rows], width)
            before = np.cumsum(self.sampled[found], axis=1) - self.sampled[found]
            use = (apart <= apart[:, :1] * self.ratio) | (before <= k)
            done = ~use[:, -1] | (width == len(self.centroids))
            for i in np.flatnonzero(done):
                out[open_rows[i]] = found[i][use[i]]
            open_rows, width = open_rows[~done], min(width * 2, len(self.centroids))
        return out


def _halve(points: np.ndarray, parts: int) -> list[np.ndarray]:
    """``points`` in ``parts`` groups of nearly equal size."""
    if parts <= 1 or len(points) < 2:
        return [points]
    center = points.mean(axis=0)
    far = points[np.argmax(np.square(points - center).sum(axis=1))] - center
    for _ in range(4):  # power iterations towards the direction of most spread
        far = (points - center).T @ ((points - center) @ far)
        far /= np.linalg.norm(far) or 1.0
    order = np.argsort((points - center) @ far, kind="stable")
    cut = len(points) * (parts // 2) // parts
    return _halve(points[order[:cut]], parts // 2) + _halve(points[order[cut:]], parts - parts // 2)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _lengthen(vectors: np.ndarray, radius: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(radius**2 - np.square(vectors).sum(axis=1), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 1))


def top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector row and inner product of each query's ``k`` best other vectors.

    Candidates come from a matrix product.  Their products are then added up in the order
    of the components, so that equal vectors get equal scores; ties go to smaller ids.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k:
        least = -np.partition(-rough, k - 1, axis=1)[:, k - 1 : k]
        slack = 1e-9 * np.maximum(np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(vectors, axis=1).max(), 1e-300)
        q, v = np.nonzero((rough >= least - slack) & np.isfinite(rough))
    else:
        q, v = np.nonzero(np.isfinite(rough))
    score = np.zeros(len(q))
    for c in range(queries.shape[1]):
        score += queries[q, c] * vectors[v, c]
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], v[place < k], score[place < k]


def usable(vectors: DataFrame, key: str, vector: str, is_query: Column) -> DataFrame:
    """``id``, ``v`` (doubles) and ``is_query`` of the vectors that can be searched.

    Left out are null and zero vectors, those with a null, NaN or infinite component, and
    those of another length than most.
    """
    v = F.col(vector).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    kept = vectors.where(F.col(key).isNotNull() & F.coalesce(fine, F.lit(False))).select(F.col(key).cast("bigint").alias("id"), v.alias("v"), is_query.alias("is_query"))
    sizes = kept.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("v") == (sizes["n"] if sizes else 0))


def _best(found: DataFrame, k: int) -> DataFrame:
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k)


def _exact(vectors: DataFrame, queries: list, k: int) -> DataFrame:
    """The ``k`` best vectors for a bounded list of queries, from a pass over all vectors."""
    ids, points = np.array([r["id"] for r in queries]), np.array([r["v"] for r in queries], np.float64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, matrix = batch["id"].to_numpy(), _matrix(batch["v"])
            for at in range(0, len(own), BLOCK_ROWS):
                part = own[at : at + BLOCK_ROWS]
                q, v, score = top_k(ids, points, part, matrix[at : at + BLOCK_ROWS], k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(part[v]), pa.array(score)], ["query_id", "vec_id", "score"])

    return _best(vectors.mapInArrow(search, "query_id bigint, vec_id bigint, score double"), k)


def build_index(vectors: DataFrame, queries: DataFrame, k: int) -> ListIndex | None:
    """Learn the lists from bounded samples of ``id`` and ``v``; None if there is no vector."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    count, radius = vectors.agg(F.count(F.lit(1)), F.max(length)).first()
    asked = queries.count()
    if not count or not asked:
        return None
    lists = max(1, min(int(LISTS_PER_ROOT * count**0.5), MOST_LISTS))

    def some(df: DataFrame, rows: int, of: int, salt: str) -> list:
        share = (F.xxhash64("id", F.lit(salt)) / F.lit(float(1 << 63)) + 1) / 2
        picked = df.where(share <= min(1.0, rows / of)).collect()
        return sorted(picked, key=lambda r: r["id"])

    sample = np.array([r["v"] for r in some(vectors, max(lists * SAMPLE_PER_LIST, 4 * k), count, "lists")] or [vectors.first()["v"]], np.float64)
    index = ListIndex.build(_lengthen(sample, radius), lists, radius)
    held, used = index.lists_of(sample)
    index.sampled = np.bincount(held[:, 0], minlength=len(index.centroids))

    trial = some(queries, TRIAL_QUERIES, asked, "trial") or [queries.first()]
    points = {r["id"]: np.array(r["v"], np.float64) for r in trial}
    truth = _exact(vectors, trial, k).join(vectors, F.col("vec_id") == F.col("id")).select("query_id", "v").collect()
    if truth:
        found, inside = index.lists_of(np.array([r["v"] for r in truth], np.float64))
        asking = np.concatenate([np.array([points[r["query_id"]] for r in truth]), np.zeros((len(truth), 1))], axis=1)
        away = np.sqrt(np.square(asking[:, None] - index.centroids[found]).sum(axis=2))
        needed = np.where(inside, away, np.inf).min(axis=1) / np.maximum(index.nearest(asking, 1)[1][:, 0], 1e-300)
        index.ratio = max(1.0, float(np.quantile(needed, RECALL)))

    rows = np.bincount(held[used], minlength=len(index.centroids)) * (count / len(sample))
    probed = np.bincount(np.concatenate(index.searched(np.array(list(points.values())), k)), minlength=len(index.centroids))
    index.blocks = np.ceil(np.maximum(rows, 1) / BLOCK_ROWS).astype(int)
    index.query_blocks = np.ceil(np.maximum(probed * (asked / len(trial)), 1) / BLOCK_ROWS).astype(int)
    return index


def _cells(index, asking: bool, k: int) -> Column:
    """The blocks (array of list, block of vectors, block of queries) of each vector or query."""

    @F.arrow_udf("array<struct<list: int, block: int, query_block: int>>")
    def deal(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own: ListIndex = index.value
        for ids, vectors in batches:
            matrix, keys = _matrix(vectors), ids.to_numpy()
            out = []
            for at in range(0, len(keys), 512):
                part = matrix[at : at + 512]
                chosen = own.searched(part, k) if asking else [row[use] for row, use in zip(*own.lists_of(part), strict=True)]
                for key, lists in zip(keys[at : at + 512].tolist(), chosen, strict=True):
                    mixed = (key * 0x9E3779B97F4A7C15 & (1 << 64) - 1) >> 20
                    cells = []
                    for number in lists.tolist():
                        rows, askers = int(own.blocks[number]), int(own.query_blocks[number])
                        if asking:
                            cells += [{"list": number, "block": b, "query_block": mixed % askers} for b in range(rows)]
                        else:
                            cells += [{"list": number, "block": mixed % rows, "query_block": b} for b in range(askers)]
                    out.append(cells)
            yield pa.array(out, pa.list_(pa.struct([("list", pa.int32()), ("block", pa.int32()), ("query_block", pa.int32())])))

    return deal(F.col("id"), F.col("v"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best others.

    ``is_query`` picks the queries among the rows.  The score is the inner product in double
    precision; ties go to smaller ids.  With fewer than ``k`` other vectors, all are returned.
    """
    spark = vectors.sparkSession
    every = usable(vectors, key, vector, is_query)
    queries = every.where("is_query")
    index = build_index(every, queries, k)
    if index is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    shared = spark.sparkContext.broadcast(index)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, own = asked["id"].to_numpy(), held["id"].to_numpy()
        points, matrix = _matrix(asked["v"]), _matrix(held["v"])
        parts = []
        for at in range(0, len(ids) if len(own) else 0, 512):
            q, v, score = top_k(ids[at : at + 512], points[at : at + 512], own, matrix, k)
            parts.append(pa.table({"query_id": ids[at : at + 512][q], "vec_id": own[v], "score": score}))
        return pa.concat_tables(parts) if parts else pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    cell = ["list", "block", "query_block"]
    asked = queries.select("id", "v", F.inline(_cells(shared, True, k))).groupBy(*cell)
    held = every.select("id", "v", F.inline(_cells(shared, False, k))).groupBy(*cell)
    found = asked.cogroup(held).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
