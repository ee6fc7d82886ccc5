"""Packing documents into training sequences of fixed length.

Documents are placed longest first, each into the fullest bin that still has room and
does not conflict with it.  Open bins are kept in the order of the room they have left
and carry two bitmaps: the sources and the duplicate clusters of their documents.  A
bin takes at most one document of a source and one of a cluster.  The search starts at
the first bin with enough room and moves on until a compatible one is found.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents packed together in one task; their number bounds its memory and time.
ROWS_PER_GROUP = 8_000

_SCHEMA = "piece int, start bigint, length bigint, bin_id bigint, bin_offset bigint"


def best_fit(sizes: list[int], conflicts: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each item; sizes at most ``capacity``, largest first.

    ``conflicts`` are bitmaps: two items that share a bit never share a bin.
    """
    rooms: list[tuple[int, int]] = []  # (room left, bin), ascending
    held: list[int] = []  # bitmap of each bin
    places = []
    for size, bits in zip(sizes, conflicts, strict=True):
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and held[rooms[at][1]] & bits:
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(held)
            held.append(0)
        held[number] |= bits
        places.append((number, capacity - room))
        left = (room - size, number)
        rooms.insert(bisect_left(rooms, left), left)
    return places


def pack(docs: DataFrame, length: Column, capacity: int, key: str = "doc_id", source: str = "source", cluster: Column | None = None) -> DataFrame:
    """Place every document: ``key``, ``piece``, ``start``, ``length``, ``bin_id``, ``bin_offset``.

    A document longer than ``capacity`` is cut into pieces that fill bins of their own;
    only the last piece shares a bin.  Null or zero lengths give one piece of length 0.
    Documents without source or cluster conflict with none in that respect.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    groups = docs.count() // ROWS_PER_GROUP + 1
    narrow = docs.select(
        F.col(key).alias("_key"),
        F.coalesce(length, F.lit(0)).cast("bigint").alias("_length"),
        F.xxhash64(source).alias("_source") if source in docs.columns else F.lit(None).cast("bigint").alias("_source"),
        (F.lit(None) if cluster is None else cluster).cast("bigint").alias("_cluster"),
        (F.col(source).isNull() if source in docs.columns else F.lit(True)).alias("_no_source"),
    ).withColumn("_group", F.pmod(F.xxhash64("_key", "_length", "_cluster"), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (-(r["_length"] % capacity), r["_key"] is None, r["_key"], -r["_length"]))
        bit_of: dict[tuple, int] = {}
        conflicts = []
        for row in rows:
            marks = [("source", row["_source"])] * (not row["_no_source"]) + [("cluster", row["_cluster"])] * (row["_cluster"] is not None)
            conflicts.append(sum(1 << bit_of.setdefault(mark, len(bit_of)) for mark in marks))
        shared = [r["_length"] % capacity for r in rows]
        places = best_fit(shared, conflicts, capacity)
        full = max((number for number, _ in places), default=-1) + 1
        base, out = (rows[0]["_group"] if rows else 0) << 31, []
        for row, rest, (number, offset) in zip(rows, shared, places, strict=True):
            whole = row["_length"] // capacity
            for piece in range(whole):
                out.append((row["_key"], piece, piece * capacity, capacity, base + full, 0))
                full += 1
            if rest or not whole:
                out.append((row["_key"], whole, whole * capacity, rest, base + number, offset))
        types = [table.schema.field("_key").type, pa.int32(), *[pa.int64()] * 4]
        names = ["_key", "piece", "start", "length", "bin_id", "bin_offset"]
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        return pa.table([pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], names)

    kind = dict(narrow.dtypes)["_key"]
    return narrow.groupBy("_group").applyInArrow(place, f"_key {kind}, {_SCHEMA}").withColumnRenamed("_key", key)
