"""Document fingerprints from Lempel-Ziv phrases.

Each text's UTF-8 bytes are parsed into phrases: the shortest string not yet in the
dictionary, which then joins it.  The dictionary is a tree of numbered nodes, so a phrase
takes the same memory however long it is.  A fingerprint holds the smallest hashes of the
phrase set.  The likeness of two fingerprints estimates the overlap of the phrase
sets, which is high for texts that would compress well together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import length_hint

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Hashes kept for each text.
SIGNATURE_SIZE = 128
#: Bytes whose phrases are hashed at a time.
_CHUNK = 1 << 20
#: Documents in one sorted run of ``map_with_next``, and the most runs made; runs grow beyond that.
ROWS_PER_RUN = 1_000
MOST_RUNS = 20_000
_LOWEST = -(1 << 63)

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def _power(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, modulo 2**64."""
    if len(_powers[base]) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:size]


def _phrases(data: bytes, tree: dict[int, int], node: int = 0) -> tuple[list[int], int]:
    """Where in ``data`` the phrases end that it adds to ``tree``, and the node reached last.

    ``tree`` maps a node plus the byte after it to the next node.  Nodes are multiples of 256
    and 0 is the root.  ``node`` is that of the unfinished phrase before ``data``.
    """
    ends, size, following = [], len(data), tree.get
    rest = iter(data)
    for byte in rest:
        step = node + byte
        node = following(step, 0)
        if not node:
            tree[step] = len(tree) + 1 << 8
            ends.append(size - length_hint(rest))
    return ends, node


def _smallest(data: bytes, phrase_ends: list[int]) -> np.ndarray:
    """The smallest hashes of the phrases of ``data``, given where they end."""
    ends = np.array(phrase_ends, np.int64)
    starts = np.append(0, ends[:-1])[: len(ends)]
    best = np.empty(0, np.uint32)
    cuts = [*np.flatnonzero(np.diff(starts // _CHUNK, prepend=-1)), len(ends)]
    for low, high in pairwise(cuts):
        first, last = int(starts[low]), int(ends[high - 1])
        hashes = _hashes(data[first:last], starts[low:high] - first, ends[low:high] - first)
        best = _distinct(np.concatenate([best, hashes]))
    return best


def _hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each part of ``data``; equal parts have equal ones, wherever they stand."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    sums = np.append(np.uint64(0), np.cumsum(codes * _power(_MULTIPLIER, len(data)), dtype=np.uint64))
    x = (sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts]
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return (x >> np.uint64(32)).astype(np.uint32)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])][:SIGNATURE_SIZE] if len(hashes) else hashes


def signature(text: str | None) -> np.ndarray:
    """The smallest 32-bit hashes of the text's phrase set, ascending; empty if no text."""
    data = (text or "").encode("utf-8", "replace")
    return _smallest(data, _phrases(data, {})[0])


def resumable_signature(text: str, cut: int) -> tuple[np.ndarray, Callable[[str], np.ndarray]]:
    """The signature of ``text``, and a function for texts that agree up to ``cut``.

    Given what follows there instead, it returns the signature of the changed text.  The
    common part is parsed once.
    """
    head, tree = text[:cut].encode("utf-8", "replace"), {}
    first, node = _phrases(head, tree)

    def resume(ending: str) -> np.ndarray:
        rest = ending.encode("utf-8", "replace")
        more, _ = _phrases(rest, tree, node)
        for _ in more:
            tree.popitem()  # the newest first, which leaves the common part
        return _smallest(head + rest, first + [len(head) + end for end in more])

    return resume(text[cut:]), resume


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap (0 to 1) of two phrase sets; two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    distinct = len(both) - int(twice.sum())
    size = min(max(len(a), len(b)), distinct) if SIGNATURE_SIZE in (len(a), len(b)) else distinct
    new = np.concatenate([[True], ~twice])
    rank = np.cumsum(new)[1:][twice]
    return float((rank <= size).sum() / size)


def to_hex(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def from_hex(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), ">u4").astype(np.uint32)


def fingerprint(text: Column) -> Column:
    """Fingerprint (hex string) of each text; null and empty texts have an empty one."""

    @F.arrow_udf("string")
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([to_hex(signature(value.as_py())) for value in batch], pa.string())

    return parse(text)


def compare(a: Column, b: Column) -> Column:
    """Likeness (0 to 1) of two fingerprint columns."""

    @F.arrow_udf("double")
    def measure(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            pairs = zip(left, right, strict=True)
            yield pa.array([likeness(from_hex(x.as_py() or ""), from_hex(y.as_py() or "")) for x, y in pairs], pa.float64())

    return measure(a, b)


def map_with_next(df: DataFrame, key: str, load: Callable, combine: Callable, schema: str) -> DataFrame:
    """Visit rows by descending ``key``, each with the one after it; the last meets the first.

    ``load(row)`` is called once for each row (a dict) and ``combine(own, following)`` with
    what it returned for two neighbours; the tuples it gives are the result, of ``schema``.
    Rows are shuffled once, into runs of neighbouring keys that stream through a task.
    The first row of each run also goes to the run before it, so nothing is ordered as a
    whole.  Rows with equal keys are visited in the order of their other columns.
    """
    keys = df.select(F.coalesce(F.col(key), F.lit(_LOWEST)).cast("bigint").alias("k"))
    runs = min(keys.count() // ROWS_PER_RUN + 1, MOST_RUNS)
    cuts = keys.agg(F.percentile_approx("k", [i / runs for i in range(1, runs)] or [0.5], 100 * runs)).first()[0] or []
    cuts = np.unique(np.array(cuts if runs > 1 else [], np.int64))
    run_of = _run_of(cuts, {})
    first_keys = keys.groupBy(F.element_at(run_of(F.col("k")), 1).alias("run")).agg(F.max("k").alias("k")).collect()
    firsts = sorted(((r["run"], r["k"]) for r in first_keys), reverse=True)
    before = {k: firsts[i - 1][0] for i, (_, k) in enumerate(firsts)}

    names = df.columns
    order = [F.desc("_key"), *[F.col(f"`{c}`") for c, kind in df.dtypes if not kind.startswith("map")]]
    dealt = (
        df.withColumn("_key", F.coalesce(F.col(key), F.lit(_LOWEST)).cast("bigint"))
        .withColumn("_runs", _run_of(cuts, before)(F.col("_key")))
        .select(*[F.col(f"`{c}`") for c in names], "_key", F.posexplode("_runs").alias("_guest", "_run"))
        .repartition("_run")
        .sortWithinPartitions("_run", "_guest", *order)
    )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_run, last, done = None, None, False
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["_run"] != last_run:
                    last_run, last, done = row["_run"], None, False
                if done:
                    continue  # further copies of the next run's first key
                state = load(row)
                if last is not None:
                    out.append(combine(last, state))
                last, done = state, row["_guest"] == 1
            if out:
                columns = [pa.array(values, kind) for values, kind in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names_out)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    kinds, names_out = arrow.types, arrow.names
    return dealt.mapInArrow(visit, schema)


def _run_of(cuts: np.ndarray, before: dict[int, int]) -> Callable[[Column], Column]:
    """The runs of a key: its own and, for the first key of a run, the run before it."""

    @F.arrow_udf("array<int>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            keys = batch.to_numpy(zero_copy_only=False)
            own = np.searchsorted(cuts, keys)
            yield pa.array([[r, before[k]] if k in before else [r] for r, k in zip(own.tolist(), keys.tolist(), strict=True)], pa.list_(pa.int32()))

    return find
