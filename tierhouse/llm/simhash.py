"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint takes each bit from the majority of the hashes of a text's word
shingles.  Two texts are linked when their fingerprints differ in few bits, and
linked texts form groups.

To find the links without comparing all pairs, a fingerprint is cut into so few
segments that two linked ones differ in at most one bit of some segment.  Every
segment is indexed as it is and with each single bit left out.  Two fingerprints
whose segments agree, or differ in just the bit left out, meet in an equality join;
their full distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.graph import connected_components, settle

HASH_SEED = 42
#: Fingerprints whose index entries one task writes.
FINGERPRINTS_PER_TASK = 20_000
#: Shingles hashed at a time.
_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The fingerprint (unsigned) of one text; 0 if it has no word.

    A-Z are lower-cased and words are split at ASCII white space.  Repeated shingles
    count each time; a text of fewer words is one shingle.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(islice(tokens, i, None) for i in range(width)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones, total = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, _CHUNK), ">u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def simhash(text: Column, words: int = 3) -> Column:
    """Fingerprint (bigint holding the 64 bits) of each text; null counts as empty."""

    @F.arrow_udf("bigint")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = [fingerprint(value.as_py(), words) for value in batch]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return compute(text)


def as_hex(fingerprint_column: Column) -> Column:
    """The 16 lower-case hex digits of a fingerprint."""
    return F.lower(F.lpad(F.hex(fingerprint_column), 16, "0"))


def _segment_keys(fp: Column, max_bits: int) -> Column:
    """Index entries of a fingerprint: array of (key, bit).

    ``bit`` is the value of the bit left out of the key, or null in the entry for the
    whole segment.
    """
    count = max_bits // 2 + 1  # then one segment differs in at most one bit
    bounds = [64 * i // count for i in range(count + 1)]
    entries = []
    for number, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        whole = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1))
        entries.append(F.struct(F.xxhash64(F.lit(number), F.lit(-1), whole).alias("key"), F.lit(None).cast("int").alias("bit")))
        for place in range(high - low):
            mask = 1 << place if place < 63 else -(1 << 63)
            rest = whole.bitwiseAND(F.lit(~mask))
            bit = F.when(whole.bitwiseAND(F.lit(mask)) == 0, 0).otherwise(1)
            entries.append(F.struct(F.xxhash64(F.lit(number), F.lit(place), rest).alias("key"), bit.alias("bit")))
    return F.array(*entries)


def linked_fingerprints(fingerprints: DataFrame, fp: str, max_bits: int = 3) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    once = settle(fingerprints.select(F.col(fp).alias("fp")).distinct())
    tasks = once.count() // FINGERPRINTS_PER_TASK + 1  # by size, as every row becomes dozens of entries
    entries = once.repartition(tasks, "fp").select("fp", F.inline(_segment_keys(F.col("fp"), max_bits)))
    left = entries.where("bit IS NULL OR bit = 0").select("key", F.col("fp").alias("a"), F.col("bit").alias("bit_a"))
    right = entries.where("bit IS NULL OR bit = 1").select("key", F.col("fp").alias("b"), F.col("bit").alias("bit_b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    one_way = F.col("bit_a").isNotNull() & F.col("bit_b").isNotNull() | (F.col("a") < F.col("b"))
    return left.join(right.hint("merge"), "key").where(near & one_way & (F.col("a") != F.col("b"))).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, max_bits: int = 3) -> DataFrame:
    """The group of each document: ``key``, ``fingerprint`` (bigint) and ``component_id``.

    A group holds all documents that can be reached over links; ``component_id`` is its
    smallest key.  Documents without words have fingerprint 0 and link like any other.
    Equal fingerprints meet once, so a text that is copied very often costs no more.

    Links run between fingerprints, not keys: a document without a key links others like
    any other, and different texts that share a key stay apart.  A group in which no
    document has a key has a null ``component_id``.
    """
    prints = settle(docs.select(F.col(key).alias("_id"), simhash(F.col(text), words).alias("fingerprint")))
    firsts = prints.groupBy("fingerprint").agg(F.min("_id").alias("_first"))
    links = linked_fingerprints(firsts, "fingerprint", max_bits)
    groups = connected_components(links, "a", "b")
    # Merge joins: a broadcast one would gather a table as long as the corpus on the driver.
    placed = firsts.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("_first").alias("component_id"))
    found = placed.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(found.hint("merge"), "fingerprint").select(F.col("_id").alias(key), "fingerprint", "component_id")
