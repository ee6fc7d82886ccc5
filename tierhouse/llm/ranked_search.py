"""The best documents for each of a set of query texts, by exact lexical relevance.

A document's score is a sum over the query's terms: the term's weight, high for rare
terms, times its impact, which grows with its occurrences and falls with the document's
length.  Weights and impacts are integers, so that scores and their ties are exact.

This is an inner product of sparse vectors.  Each task puts its documents into ball trees
of bounded size.  A node's centroid and radius bound the scores of all documents below it;
the bounds are rounded up by more than their arithmetic can be off.  Nodes are visited
best-first, and a query leaves a tree when no node left can reach its best documents so
far.  Documents in the leaves that are reached are scored in integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries answered in one pass over the documents.
QUERIES_PER_PASS = 1_000
#: Documents in a leaf, and table entries (documents times terms) in one tree.
LEAF = 32
TREE_ENTRIES = 1 << 23
#: Terms of texts looked up at a time.
_CHUNK = 1 << 20

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and digits and all other characters beyond ASCII.

    Only A-Z are lower-cased.
    """
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class Counts:
    """Occurrences of known terms in some documents, as sparse rows."""

    def __init__(self, ids: list, lengths: np.ndarray, rows: np.ndarray, columns: np.ndarray, times: np.ndarray):
        self.ids, self.lengths, self.rows, self.columns, self.times = ids, lengths, rows, columns, times


def _counted(batches: Iterator[pa.RecordBatch], known: dict[bytes, int], most: int) -> Iterator[Counts]:
    """The documents of a task in groups of at most ``most``."""
    ids, lengths, cells, held = [], [], [], 0

    def group() -> Counts:
        keys, times = np.unique(np.concatenate(cells), return_counts=True)
        return Counts(ids, np.array(lengths, np.int64), keys // len(known), keys % len(known), times)

    for batch in batches:
        for key, text in zip(batch["id"], batch["text"], strict=True):
            found = terms(text.as_py())
            numbers = np.fromiter(map(known.get, found, repeat(-1)), np.int64, len(found))
            cells.append(numbers[numbers >= 0] + len(ids) * len(known))
            ids.append(key.as_py())
            lengths.append(len(found))
            held += len(found)
            if len(ids) == most or held > _CHUNK:
                yield group()
                ids, lengths, cells, held = [], [], [], 0
    if ids:
        yield group()


def _statistics(docs: DataFrame, known: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(known), np.int64), 0, 0
        for part in _counted(batches, known, _CHUNK):
            holding += np.bincount(part.columns, minlength=len(known))
            documents += int((part.lengths > 0).sum())
            length += int(part.lengths.sum())
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict(
            {"term": [-2, -1, *used.tolist()], "n": [documents, length, *holding[used].tolist()]},
            pa.schema([("term", pa.int64()), ("n", pa.int64())]),
        )

    totals = {r["term"]: r["n"] for r in docs.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(len(known))], np.int64)


def _impacts(part: Counts, documents: int, length: int) -> np.ndarray:
    """What each occurrence count adds for a weight of 1."""
    m = 75 + 25 * part.lengths * documents // max(length, 1)
    return 1_000_000_000 * part.times // (1000 * part.times + 12 * m[part.rows])


class BallTree:
    """Documents in a binary tree of balls; node ``i`` has the children ``2 * i`` and ``2 * i + 1``."""

    def __init__(self, part: Counts, impacts: np.ndarray, scale: np.ndarray):
        rows, width = len(part.ids), len(scale)
        self.depth = max(0, math.ceil(math.log2(max(rows, 1) / LEAF)))
        values = impacts * scale[part.columns]
        self.order = self._halve(part, values, rows, width)
        place = np.empty(rows, np.int64)
        place[self.order] = np.arange(rows)
        self.table = np.zeros((rows, width), np.int32)
        self.table[place[part.rows], part.columns] = impacts

        leaves = 1 << self.depth
        self.edges = rows * np.arange(leaves + 1) // leaves
        leaf = np.searchsorted(self.edges, np.arange(rows), side="right") - 1
        held = np.bincount(leaf, minlength=leaves)
        total = np.bincount(leaf[place[part.rows]] * width + part.columns, values, leaves * width).reshape(leaves, width)
        self.centers, self.radii = np.zeros((2 * leaves, width)), np.zeros(2 * leaves)
        squares = np.bincount(place[part.rows], values**2, rows)
        for level in range(self.depth, -1, -1):
            first = 1 << level
            centers = total / np.maximum(held, 1)[:, None]
            node = leaf >> (self.depth - level)
            inner = np.bincount(place[part.rows], values * centers[node[place[part.rows]], part.columns], rows)
            own = np.square(centers).sum(axis=1)[node]
            apart = np.sqrt(np.maximum(squares - 2 * inner + own, 0) + 1e-9 * (squares + own))
            self.centers[first : 2 * first] = centers
            np.maximum.at(self.radii, first + node, apart)
            if level:
                total, held = total.reshape(first // 2, 2, width).sum(axis=1), held.reshape(-1, 2).sum(axis=1)

    def _halve(self, part: Counts, values: np.ndarray, rows: int, width: int) -> np.ndarray:
        """An order of the documents in which equal parts hold documents that are alike."""
        directions = np.random.default_rng(7).standard_normal((width, 8))
        seen = np.stack([np.bincount(part.rows, values * d[part.columns], rows) for d in directions.T], axis=1)
        groups = [np.arange(rows)]
        for _ in range(self.depth):
            halves = []
            for group in groups:
                spread = seen[group].max(axis=0, initial=-np.inf) - seen[group].min(axis=0, initial=np.inf)
                group = group[np.argsort(seen[group, int(np.argmax(spread))], kind="stable")]
                halves += [group[: len(group) // 2], group[len(group) // 2 :]]
            groups = halves
        return np.concatenate(groups)


class Query:
    """One query's terms and its best documents so far."""

    def __init__(self, columns: np.ndarray, weights: np.ndarray, k: int):
        self.columns, self.weights, self.k = columns, weights, k
        self.best: list[tuple[int, float, object]] = []  # a heap: score, negative id, id

    def search(self, tree: BallTree, bounds: list[float], ids: list) -> None:
        heap, leaves = [(-bounds[1], 1)], 1 << tree.depth
        while heap:
            bound, node = heapq.heappop(heap)
            if -bound < (self.best[0][0] if len(self.best) == self.k else 1):
                break
            if node < leaves:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(heap, (max(bound, -bounds[child]), child))
                continue
            start, end = tree.edges[node - leaves], tree.edges[node - leaves + 1]
            scores = tree.table[start:end, self.columns] @ self.weights
            for at in np.flatnonzero(scores >= (self.best[0][0] if len(self.best) == self.k else 1)).tolist():
                key = ids[tree.order[start + at]]
                entry = (int(scores[at]), -math.inf if key is None else -key, key)
                if len(self.best) < self.k:
                    heapq.heappush(self.best, entry)
                elif entry[:2] > self.best[0][:2]:
                    heapq.heapreplace(self.best, entry)


def _answer(docs: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    """``item``, ``id`` and ``score``: each task's best documents for a bounded list of queries."""
    known = {term: number for number, term in enumerate(sorted({t for found in queries for t in found}))}
    documents, length, holding = _statistics(docs, known)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = np.sqrt(np.maximum(weights, 1))  # shared out evenly, the bounds are closest
        asked, matrix = [], np.zeros((len(queries), len(known)))
        for row, found in enumerate(queries):
            columns, times = np.unique([known[t] for t in found], return_counts=True) if found else (np.empty(0, int), np.empty(0, int))
            asked.append(Query(columns, weights[columns] * times, k))
            matrix[row, columns] = weights[columns] * times / scale[columns]
        lengths = np.linalg.norm(matrix, axis=1)
        for part in _counted(batches, known, max(LEAF, TREE_ENTRIES // len(known))):
            tree = BallTree(part, _impacts(part, documents, length), scale)
            bounds = (matrix @ tree.centers.T + lengths[:, None] * tree.radii) * (1 + 1e-9) + 1
            for query, own in zip(asked, bounds.tolist(), strict=True):
                if len(query.columns):
                    query.search(tree, own, part.ids)
        rows = [(number, key, score) for number, query in enumerate(asked) for score, _, key in query.best]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "id", "score"])

    return docs.mapInArrow(search, "item bigint, id bigint, score bigint")


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """``query_key``, ``rank`` (from 1), ``key`` and ``score`` of each query's ``k`` best documents.

    Only scores above 0 count; ties go to smaller keys, null keys come last.  Null texts
    have no term, and a query without terms has no row.  Queries with equal keys are answered
    apart.  Queries are read in blocks of ``QUERIES_PER_PASS``, with two passes over the
    documents for each block.
    """
    spark = docs.sparkSession
    held = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows, parts = queries.select(query_key, query_text).toLocalIterator(), []
    while block := list(islice(rows, QUERIES_PER_PASS)):
        asked = [(r[0], terms(r[1])) for r in block]
        if any(found for _, found in asked):
            names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(asked)], f"item bigint, query {queries.schema[query_key].dataType.simpleString()}")
            rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
            best = _answer(held, [found for _, found in asked], k).withColumn("rank", rank).where(F.col("rank") <= k)
            parts.append(best.join(names, "item").select(F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score"))
    if parts:
        return reduce(DataFrame.unionAll, parts)
    return queries.select(query_key, F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias(key), F.lit(0).cast("bigint").alias("score")).limit(0)
