"""Suffix order of byte strings by induced sorting.

A suffix is small (S) if it sorts before the one that starts a byte later, else large (L).
The leftmost small suffix after a large one starts a short substring; these substrings
are sorted by inducing once from their unsorted starts and are then named by rank.  The
suffixes that start with them are put in order by ranking names, then pairs of names,
pairs of pairs, and so on.  From their order all others follow in two linear passes:
large suffixes from left to right, small ones from right to left.

Every pass handles all suffixes with the same first byte at once.
"""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` (uint8), ordered by at least ``depth`` bytes."""
    size = len(data)
    codes = np.zeros(size + 1, np.int16)  # a smallest byte marks the end
    codes[:-1] = data
    codes[:-1] += 1
    step = np.diff(codes)
    turns = np.flatnonzero(step)
    small = np.ones(size + 1, bool)
    small[:-1] = np.repeat(step[turns] > 0, np.diff(turns, prepend=-1))
    starts = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    if len(starts) > 1:
        starts = _order_starts(data, codes, small, starts, depth)
    return _induce(codes, small, starts)[1:]


def _order_starts(data: np.ndarray, codes: np.ndarray, small: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost small suffixes in order."""
    is_start = np.zeros(len(codes), bool)
    is_start[starts] = True
    rough = _induce(codes, small, starts)
    rough = rough[is_start[rough]]
    number = np.zeros(len(codes), np.int32)
    number[starts] = np.arange(len(starts), dtype=np.int32)
    place = number[rough]
    length = np.diff(starts, append=len(codes))[place] + 1  # up to the next start
    new = np.ones(len(rough), bool)
    new[1:] = (length[1:] != length[:-1]) | ~same_prefix(data, rough[1:], rough[:-1], np.minimum(length[1:], len(data) - np.maximum(rough[1:], rough[:-1])))
    names = np.empty(len(starts), np.int64)
    names[place] = np.cumsum(new)
    count, reach = int(new.sum()), 1
    while count < len(starts) and 2 * reach < depth + 2:  # a name spans two bytes or more
        pairs = names * (count + 1)
        pairs[:-reach] += names[reach:]
        order = np.argsort(pairs)
        new = np.diff(pairs[order], prepend=-1) != 0
        names[order] = np.cumsum(new)
        count, reach = int(new.sum()), reach * 2
    return starts[np.argsort(names)]


def _induce(codes: np.ndarray, small: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in the order induced by ``starts``."""
    order = np.empty(len(codes), np.int32)
    counts = np.bincount(codes, minlength=257)
    ends = np.cumsum(counts)
    heads = ends - counts
    first_small = heads + np.bincount(codes[:-1][~small[:-1]], minlength=257)
    by_code = starts[np.argsort(codes[starts], kind="stable")]
    cuts = np.concatenate([[0], np.cumsum(np.bincount(codes[starts], minlength=257))])

    fill = heads.copy()
    for code in np.flatnonzero(counts):
        at = heads[code]
        while at < fill[code]:  # runs of one byte lead back into the same part
            before = order[at : fill[code]] - 1
            at = fill[code]
            before = before[before >= 0]
            before = before[codes[before] == code]
            order[at : at + len(before)] = before
            fill[code] += len(before)
        before = np.concatenate([order[heads[code] : fill[code]], by_code[cuts[code] : cuts[code + 1]]]) - 1
        before = before[before >= 0]
        kind = codes[before]
        larger = kind > code
        before, kind = before[larger], kind[larger]
        turn = np.argsort(kind, kind="stable")
        added = np.bincount(kind, minlength=257)
        slots = np.arange(len(kind)) + np.repeat(fill - np.cumsum(added) + added, added)
        order[slots] = before[turn]
        fill += added

    fill = ends.copy()
    order[0] = len(codes) - 1
    fill[0] = 0
    for code in np.flatnonzero(counts)[::-1]:
        at = ends[code]
        while at > fill[code]:
            before = order[fill[code] : at][::-1] - 1
            at = fill[code]
            before = before[before >= 0]
            before = before[codes[before] == code]
            order[at - len(before) : at] = before[::-1]
            fill[code] -= len(before)
        before = order[heads[code] : ends[code]][::-1] - 1
        before = before[before >= 0]
        kind = codes[before]
        lower = kind < code
        before, kind = before[lower], kind[lower]
        turn = np.argsort(kind, kind="stable")
        added = np.bincount(kind, minlength=257)
        slots = np.repeat(fill + np.cumsum(added) - added, added) - np.arange(len(kind)) - 1
        order[slots] = before[turn]
        fill -= added
    return order


def same_prefix(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Whether the bytes from ``a`` and from ``b`` agree for ``length`` bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = np.broadcast_to(np.asarray(length), a.shape)
    same = np.ones(len(a), bool)
    left, offset = np.arange(len(a)), 0
    while len(left):
        rest = length[left] - offset
        left, rest = left[rest > 0], rest[rest > 0]
        differ = words[a[left] + offset] ^ words[b[left] + offset]
        short = rest < 8
        differ[short] &= (np.uint64(1) << (rest[short] * 8).astype(np.uint64)) - np.uint64(1)
        same[left[differ != 0]] = False
        left, offset = left[differ == 0], offset + 8
    return same
