"""Byte-level BPE: exact encoding and decoding as tree reductions.

A text is cut by the split pattern into pieces that are encoded on their own, so
the encoding of a text is the concatenation of its pieces' encodings.  A piece is
encoded by halves: each half is encoded recursively and the two token lists are
joined by re-encoding a window around the seam.  The window doubles until its
first and last token come out unchanged.  From there on nothing outside can
change: a token list is the greedy encoding of its bytes exactly when every pair
of neighbours is, and all pairs left and right of the window were so before.
Joining is associative, so long inputs can be encoded in parts in any grouping.

Decoding looks up the bytes of all ids of a batch at once; laid end to end they are
the texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Split pattern of the rank files: contractions, words, numbers, symbols and spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Longest byte string that is merged directly instead of by halves.
LEAF_BYTES = 64

#: Encoded pieces a worker remembers; beyond it the memory starts afresh.
REMEMBERED_PIECES = 400_000


class Codec:
    """Encoder and decoder for one table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self._pieces = regex.compile(pattern)
        self._known = _KnownPieces(self)
        self._by_rank = pa.array(map(self.token_bytes.get, range(max(self.token_bytes, default=-1) + 1)), pa.large_binary())

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as int32; special-token strings are ordinary text."""
        ids = b"".join(map(self._known.__getitem__, self._pieces.findall(text)))
        return np.frombuffer(ids, np.int32)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern; a piece that is a token stays whole."""
        whole = self.ranks.get(piece)
        return self.encode_bytes(piece) if whole is None else [whole]

    def encode_bytes(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self._merge(data)
        # A power of two keeps periodic runs aligned, so their seams settle at once.
        half = 1 << ((len(data) - 1).bit_length() - 1)
        return self.join(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded byte strings put together."""
        if not left or not right:
            return left + right
        reach = 1
        while True:
            start, stop = max(len(left) - reach, 0), min(reach, len(right))
            window = left[start:] + right[:stop]
            merged = self._merge(b"".join(map(self.token_bytes.__getitem__, window)))
            if (start == 0 or merged[0] == window[0]) and (stop == len(right) or merged[-1] == window[-1]):
                return left[:start] + merged + right[stop:]
            reach *= 2

    def _merge(self, data: bytes) -> list[int]:
        """Greedy merges, lowest rank first and leftmost among equals."""
        size, rank_of = len(data), self.ranks.get
        stop = list(range(1, size + 1))  # end of the part that starts here; 0 once merged away
        before = list(range(-1, size))  # start of the part before
        queue = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(data[i : i + 2])) is not None]
        heapify(queue)
        while queue:
            _, i, end = heappop(queue)
            middle = stop[i]
            if not middle or middle >= size or stop[middle] != end:
                continue
            stop[i], stop[middle] = end, 0
            if end < size:
                before[end] = i
                if (rank := rank_of(data[i : stop[end]])) is not None:
                    heappush(queue, (rank, i, stop[end]))
            if (first := before[i]) >= 0 and (rank := rank_of(data[first:end])) is not None:
                heappush(queue, (rank, first, end))
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[data[i : stop[i]]])
            i = stop[i]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a list of token ids."""
        return self.decode_lists(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """The bytes of each list of token ids; a null list has none."""
        tokens = self._by_rank.take(lists.flatten())
        if tokens.null_count:
            raise KeyError("a token id that the ranks don't hold")
        lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.frombuffer(tokens.buffers()[1], np.int64)[: len(tokens) + 1] if len(tokens) else np.zeros(1, np.int64)
        texts = ends[np.cumsum([0, *lengths])]
        return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(texts), tokens.buffers()[2] or pa.py_buffer(b"")])


class _KnownPieces(dict):
    """Piece to packed ids, filled on first use and bounded in size."""

    def __init__(self, codec: Codec):
        super().__init__()
        self._codec = codec

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = np.array(self._codec.encode_piece(piece.encode("utf-8", "replace")), np.int32).tobytes()
        if len(piece) <= LEAF_BYTES:
            self[piece] = ids
        return ids


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one line ``base64(token) rank`` for each token."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def codec(rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> Codec:
    """The codec for a rank file's content, kept for the life of the process."""
    pairs = (line.split() for line in rank_lines.splitlines() if line)
    return Codec({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)


def encode_text(text: Column, rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(rank_lines, pattern)
        for batch in batches:
            ids = [own.encode(value.as_py() or "") for value in batch]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return encode(text)


def decode_ids(ids: Column, rank_lines: bytes) -> Column:
    """The bytes (binary) that a column of token ids stands for; null has none."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(rank_lines)
        for batch in batches:
            yield own.decode_lists(batch).cast(pa.binary())

    return decode(ids)
