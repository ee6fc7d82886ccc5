"""Removal of passages that an earlier document already holds, by suffix arrays.

A byte is removed when a string of ``WIDTH`` bytes around it also starts in a document
with a smaller key.  Strings are compared in suffix arrays, one for each shard.  Each
string belongs to the shard of its anchor, the substring of ``ANCHOR`` bytes with the
smallest hash, so equal strings meet wherever they stand.  Only text around anchors that
two documents share can repeat, and only that text is sent to the shards:

0. Texts that are equal to an earlier one are found by hash.  They need no comparison:
   they go whole, or stay whole if they are shorter than a string.
1. Documents are dealt to buckets.  Each bucket sends the hashes of its anchors.
2. The anchors that occur in two documents or more are sent back.
3. Each bucket sends the distinct text segments around shared anchors.
4. Each shard sorts the suffixes of its distinct segments and compares neighbours.  It
   reports which strings of a bucket's segment occur in a smaller document elsewhere.
5. Each bucket cuts the marked bytes from its documents.

A passage held by very many documents counts once for each bucket and anchor.  A short
phrase with different text around it gives one segment for each document instead.  Such
crowded anchors are split: each string is a segment of its own, dealt by its own hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.llm.suffix_array import same_prefix, suffix_array

#: Length in bytes of the strings that must not repeat.
WIDTH = 50
ANCHOR = 16
#: Bytes of the longest segment: all strings that can hold the same anchor.
LONGEST = 2 * WIDTH - ANCHOR
#: Bytes of text in one bucket, and of segments in one suffix array (unless one is longer).
BUCKET_BYTES = 12_000_000
ARRAY_BYTES = 4_000_000
_SLICE = 1 << 20
_NO_KEY = (1 << 63) - 1


def _segments(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with the same anchor: first, last, anchor hash and document.

    ``text`` holds the documents one after the other, ``offsets`` their bounds.
    """
    whole = np.concatenate([text, np.zeros(WIDTH + 8, np.uint8)])
    words = np.ndarray(len(text) + WIDTH, "<u8", whole, strides=(1,))
    span, found = WIDTH - ANCHOR + 1, []
    for at in range(0, len(text) - WIDTH + 1, _SLICE):
        starts = min(_SLICE, len(text) - WIDTH + 1 - at)
        part = words[at : at + starts + WIDTH]
        mixed = part[: starts + span - 1] * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= part[8 : starts + span + 7] * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        least = (mixed & ~np.uint64((1 << 21) - 1)) | np.arange(len(mixed), dtype=np.uint64)
        reach = 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[: starts], least[span - reach : span - reach + starts])
        anchor = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        begin, stop = (np.clip(x, at, at + starts) for x in (offsets[:-1], offsets[1:]))
        usable = np.clip(offsets[1:] - WIDTH + 1, begin, stop)
        doc = np.repeat(np.arange(len(begin)), stop - begin)
        inside = np.repeat(np.arange(2 * len(begin)) % 2 == 0, np.stack([usable - begin, stop - usable], axis=1).ravel())
        mark = np.where(inside, anchor, -1)
        first = np.flatnonzero(np.diff(mark, prepend=-2))
        last = np.append(first[1:], starts) - 1
        kept = mark[first] >= 0
        first, last = first[kept], last[kept]
        found.append((first + at, last + at, mixed[anchor[first]], doc[first]))
    if not found:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.int64))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _documents(table: pa.Table, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, their bounds, the keys and which texts are copies.

    Null keys are the largest.
    """
    texts = table["_text"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    keys = table["_key"].combine_chunks().fill_null(_NO_KEY).to_numpy(zero_copy_only=False)
    copies = np.isin(table["_mark"].to_numpy(), replies["copy"].drop_null().to_numpy())
    return text, offsets - offsets[0], keys, copies


def _binary(*arrays: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(a).tobytes() for a in arrays]


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A sorting order and, in it, the first place of each distinct value."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    return order, np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(values) else order


def _own_segments(text: np.ndarray, offsets: np.ndarray, copies: np.ndarray) -> tuple:
    """The segments of all texts that are no copies."""
    first, last, anchor, doc = _segments(text, offsets)
    own = ~copies[doc]
    return first[own], last[own], anchor[own], doc[own]


def _contents(text: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each segment's bytes."""
    view = memoryview(text.tobytes())
    bounds = zip(first.tolist(), (last + WIDTH).tolist(), strict=True)
    return np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in bounds), np.uint64, len(first))


def _shared_segments(text: np.ndarray, offsets: np.ndarray, copies: np.ndarray, replies: pa.Table) -> tuple:
    """The segments at shared anchors, with a hash of each segment's bytes.

    Those at crowded anchors are split into single strings, which have their hash as anchor.
    """
    shared, crowded = np.sort(_numbers(replies, "anchors")), _numbers(replies, "crowded")
    first, last, anchor, doc = _own_segments(text, offsets, copies)
    if len(shared):
        place = np.minimum(np.searchsorted(shared, anchor), len(shared) - 1)
        near = np.flatnonzero(shared[place] == anchor)
    else:
        near = np.empty(0, np.int64)
    first, last, anchor, doc = first[near], last[near], anchor[near], doc[near]
    split = np.isin(anchor, crowded)
    if split.any():
        count = np.where(split, last - first + 1, 1)
        part = np.repeat(np.arange(len(first)), count)
        first = first[part] + np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)
        split = split[part]
        last, anchor, doc = np.where(split, first, last[part]), anchor[part], doc[part]
    content = _contents(text, first, last)
    return first, last, np.where(split, content, anchor), doc, content


def _numbers(table: pa.Table, column: str, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _anchors(shards: int):
    """Step 1: each bucket's anchor hashes.

    ``counts`` has twice the number of distinct segments, plus one if several documents hold them.
    """

    def send(docs: pa.Table, copied: pa.Table) -> pa.Table:
        rows, anchor = [], np.empty(0, np.uint64)
        if len(docs):
            bucket = docs["_bucket"][0].as_py()
            text, offsets, _, copies = _documents(docs, copied)
            first, last, anchor, doc = _own_segments(text, offsets, copies)
        if len(anchor):
            order, firsts = _groups(anchor)
            values, docs = anchor[order][firsts], doc[order]
            several = np.minimum.reduceat(docs, firsts) != np.maximum.reduceat(docs, firsts)
            size = np.diff(firsts, append=len(order))
            again = order[np.repeat(size > 1, size)]
            distinct = again[np.unique(_contents(text, first[again], last[again]), return_index=True)[1]]
            counts = np.ones(len(values), np.uint32)
            counts[size > 1] = np.unique(anchor[distinct], return_counts=True)[1]
            counts = 2 * counts + several.astype(np.uint32)
            shard = values % np.uint64(shards)
            turn = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[turn], np.arange(shards + 1, dtype=np.uint64))
            rows = [(s, bucket, *_binary(values[turn[a:b]], counts[turn[a:b]])) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        return _table(rows, ("_shard", pa.int32()), ("_bucket", pa.int32()), ("anchors", pa.binary()), ("counts", pa.binary()))

    return send


def _common(most: int):
    """Step 2: for each bucket, its anchors that occur in two documents or more.

    Those with more than ``most`` segments are also given as crowded.
    """

    def choose(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in table["anchors"].to_pylist()]
        order, firsts = _groups(np.concatenate(parts))
        counts = _numbers(table, "counts", np.uint32)[order].astype(np.int64)
        size = np.diff(firsts, append=len(order))
        several = (size > 1) | (np.maximum.reduceat(counts & 1, firsts) > 0)
        many = several & (np.add.reduceat(counts >> 1, firsts) > most)
        chosen, crowded = np.zeros((2, len(order)), bool)
        chosen[order], crowded[order] = np.repeat(several, size), np.repeat(many, size)
        rows, end = [], 0
        for bucket, part in zip(table["_bucket"].to_pylist(), parts, strict=True):
            own, end = slice(end, end + len(part)), end + len(part)
            if chosen[own].any():
                rows.append((bucket, None, *_binary(part[chosen[own]], part[crowded[own]]), b"", b""))
        return _table(rows, *_REPLY)

    return choose


#: What is sent back to a bucket: the mark (key and text) of a copy, shared and crowded anchors, or marked segments.
_REPLY = (("_bucket", pa.int32()), ("copy", pa.int64()), ("anchors", pa.binary()), ("crowded", pa.binary()), ("content", pa.binary()), ("marks", pa.binary()))
_REPLY_SCHEMA = "_bucket int, copy bigint, anchors binary, crowded binary, content binary, marks binary"


def _send_segments(shards: int):
    """Step 3: a bucket's distinct segments with the smallest key that holds each.

    Strings of crowded anchors go without their text, as only equal ones have their anchor.
    """

    def send(docs: pa.Table, replies: pa.Table) -> pa.Table:
        rows = []
        if len(docs) and len(replies):
            bucket = docs["_bucket"][0].as_py()
            text, offsets, keys, copies = _documents(docs, replies)
            first, last, anchor, doc, content = _shared_segments(text, offsets, copies, replies)
            order, firsts = _groups(content)
            if len(order):
                smallest = np.minimum.reduceat(keys[doc[order]], firsts)
                one = order[firsts]
                shard = (anchor[one] % np.uint64(shards)).astype(np.int64)
                turn = np.argsort(shard, kind="stable")
                cuts = np.searchsorted(shard[turn], np.arange(shards + 1))
                view = memoryview(text.tobytes())
                for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    if b > a:
                        own = one[turn[a:b]]
                        ends = np.where(anchor[own] == content[own], first[own], last[own] + WIDTH)
                        bounds = zip(first[own].tolist(), ends.tolist(), strict=True)
                        rows.append((s, bucket, *_binary(content[own], anchor[own], smallest[turn[a:b]], (ends - first[own]).astype(np.uint8)), b"".join(view[x:y] for x, y in bounds)))
        names = ("content", "anchors", "keys", "lengths", "text")
        return _table(rows, ("_shard", pa.int32()), ("_bucket", pa.int32()), *[(n, pa.binary()) for n in names])

    return send


def _compare(table: pa.Table) -> pa.Table:
    """Step 4: the strings of each bucket's segments that a smaller document elsewhere holds.

    ``marks`` has one bit for each string start of a segment.
    """
    parts = [len(x) // 8 for x in table["content"].to_pylist()]
    bucket = np.repeat(table["_bucket"].to_numpy(), parts)
    content, keys, lengths = _numbers(table, "content"), _numbers(table, "keys", np.int64), _numbers(table, "lengths", np.uint8).astype(np.int64)
    text = _numbers(table, "text", np.uint8)
    order, firsts = _groups(content)
    one, smallest = order[firsts], np.minimum.reduceat(keys[order], firsts)
    which = np.empty(len(order), np.int64)
    which[order] = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(order)))

    # A string has one anchor, so a segment can only share strings with others of its anchor.
    anchor = _numbers(table, "anchors")[one]
    turn, firsts = _groups(anchor)
    alike = np.diff(firsts, append=len(turn))
    sort = np.sort(turn[np.repeat(alike > 1, alike)])
    marks = np.where(smallest[which] < keys, ~np.uint64(0), np.uint64(0))
    if len(sort):
        picked = one[sort]
        sizes = lengths[picked]
        bounds = np.append(0, np.cumsum(sizes))
        begins = np.cumsum(lengths) - lengths
        distinct = text[np.repeat(begins[picked] - bounds[:-1], sizes) + np.arange(bounds[-1])]
        ranked = suffix_array(distinct, WIDTH)
        owner = np.repeat(np.arange(len(picked), dtype=np.int32), sizes)
        ranked = ranked[ranked + WIDTH <= bounds[1:][owner[ranked]]]
        held = smallest[sort][owner[ranked]]
        heads = np.flatnonzero(np.append(True, ~same_prefix(distinct, ranked[1:], ranked[:-1], WIDTH)))
        least = np.repeat(np.minimum.reduceat(held, heads), np.diff(heads, append=len(ranked)))
        earlier = ranked[least < held]  # strings that a smaller document holds in another segment
        bits = np.zeros(len(picked), np.uint64)
        np.bitwise_or.at(bits, owner[earlier], np.uint64(1) << (earlier - bounds[owner[earlier]]).astype(np.uint64))
        found = np.zeros(len(one), np.uint64)
        found[sort] = bits
        marks |= found[which]

    rows = []
    ends = np.cumsum(parts)
    for number, end, count in zip(table["_bucket"].to_pylist(), ends.tolist(), parts, strict=True):
        own = np.arange(end - count, end)
        if len(own := own[marks[own] != 0]):
            rows.append((number, None, b"", b"", *_binary(content[own], marks[own])))
    return _table(rows, *_REPLY)


def _cut(docs: pa.Table, replies: pa.Table) -> pa.Table:
    """Step 5: each document's removed spans and remaining bytes."""
    text, offsets, keys, copies = _documents(docs, replies)
    first, last, _, doc, content = _shared_segments(text, offsets, copies, replies)
    starts = np.zeros(len(text) + 1, bool)
    if len(content):
        order, firsts = _groups(content)
        held = np.empty(len(order), np.int64)
        held[order] = np.repeat(np.minimum.reduceat(keys[doc[order]], firsts), np.diff(firsts, append=len(order)))
        every = np.where(held < keys[doc], ~np.uint64(0), np.uint64(0))
        reported, marks = _numbers(replies, "content"), _numbers(replies, "marks")
        if len(reported):
            turn = np.argsort(reported)
            place = turn[np.minimum(np.searchsorted(reported[turn], content), len(turn) - 1)]
            every |= np.where((reported[place] == content), marks[place], np.uint64(0))
        count = last - first + 1
        seg = np.repeat(np.arange(len(first)), count)
        shift = np.arange(len(seg)) - np.repeat(np.cumsum(count) - count, count)
        starts[first[seg] + shift] = (every[seg] >> shift.astype(np.uint64)) & np.uint64(1) != 0
    total = np.cumsum(starts[:-1], dtype=np.int64)
    covered = total > np.concatenate([np.zeros(min(WIDTH, len(total)), np.int64), total[:-WIDTH]])
    covered |= np.repeat(copies & (np.diff(offsets) >= WIDTH), np.diff(offsets))
    rows = []
    view = text.tobytes()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        gone = covered[a:b]
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).astype(np.int32)
        kept = text[a:b][~gone].tobytes() if len(edges) else view[a:b]
        rows.append((b - a, edges[::2].tolist(), edges[1::2].tolist(), kept))
    kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
    cut = _table(rows, *zip(("n_bytes", "starts", "ends", "kept"), kinds, strict=True))
    return cut.add_column(0, "_rest", docs["_rest"])


def _table(rows: list[tuple], *fields: tuple[str, pa.DataType]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.table([pa.array(values, kind) for values, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def remove_repeats(
    docs: DataFrame, text: str = "text", key: str = "doc_id", bucket_bytes: int = BUCKET_BYTES, array_bytes: int = ARRAY_BYTES
) -> DataFrame:
    """Cut repeated strings from all texts, judged on the texts as they came in.

    In place of ``text`` the rows get ``n_bytes``, the removed spans as ``starts`` and
    ``ends`` (bytes, end exclusive) and the remaining bytes ``kept``; columns with these
    names are replaced.  Null texts count as empty.  A null key counts as the largest;
    rows with equal keys leave each other alone.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_bytes", "starts", "ends", "kept")]
    whole = docs.select(F.struct(*rest).alias("_rest"), F.col(key).cast("bigint").alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    whole = whole.withColumn("_mark", F.xxhash64(F.coalesce("_key", F.lit(_NO_KEY)), "_text"))
    size = whole.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    buckets, shards = int(size // bucket_bytes) + 1, int(size // array_bytes) + 1
    place = F.xxhash64(F.lit("bucket"), "_key", F.octet_length("_text"))
    dealt = whole.withColumn("_bucket", F.pmod(place, F.lit(buckets)).cast("int"))

    digest = F.struct(F.xxhash64("_text"), F.xxhash64(F.lit("again"), "_text")).alias("digest")
    texts = dealt.select(F.col("_bucket").alias("home"), F.coalesce("_key", F.lit(_NO_KEY)).alias("held"), F.col("_mark").alias("copy"), digest)
    firsts = texts.groupBy("digest").agg(F.min("held").alias("first"), F.max("held").alias("last")).where("first < last")
    copies = texts.join(firsts.select("digest", "first"), "digest").where("held > first").select(F.col("home").alias("_bucket"), "copy")

    anchors = dealt.groupBy("_bucket").cogroup(copies.groupBy("_bucket")).applyInArrow(
        _anchors(buckets), "_shard int, _bucket int, anchors binary, counts binary"
    )
    shared = anchors.groupBy("_shard").applyInArrow(_common(array_bytes // (4 * LONGEST)), _REPLY_SCHEMA)
    nothing = [F.lit(b"").alias(x) for x in ("anchors", "crowded", "content", "marks")]
    shared = shared.union(copies.select("_bucket", "copy", *nothing))
    sent = dealt.groupBy("_bucket").cogroup(shared.groupBy("_bucket")).applyInArrow(
        _send_segments(shards), "_shard int, _bucket int, content binary, anchors binary, keys binary, lengths binary, text binary"
    )
    replies = shared.union(sent.groupBy("_shard").applyInArrow(_compare, _REPLY_SCHEMA))
    schema = StructType([dealt.schema["_rest"], *StructType.fromDDL("n_bytes bigint, starts array<int>, ends array<int>, kept binary")])
    cut = dealt.groupBy("_bucket").cogroup(replies.groupBy("_bucket")).applyInArrow(_cut, schema)
    return cut.select("_rest.*", "n_bytes", "starts", "ends", "kept")
