"""Near-duplicate documents by the share of word shingles that they have in common.

A document's set holds its distinct word shingles.  Its signature has one coordinate for
each of ``COORDINATES`` hash functions: the least hash in the set.  Documents are posted
under every coordinate-value pair; two that share most of their shingles meet in many
of these lists.

Only pairs that agree in ``MATCHES`` coordinates are kept.  Such a pair also meets without the
``MATCHES - 1`` longest lists of each document, so these are skipped.  Where two documents
meet, four bits of every coordinate tell how many can agree at most.  The full sets decide
about every pair that is left.

Documents that follow the same typical document through their lists form a cell, in which
nearly all near-duplicates of a text meet.  A task compares a cell's documents with each other
and returns only as many links as it takes to connect them; large cells are compared in
blocks.  Pairs that agree across cells are found by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.graph import connected_components, settle
from tierhouse.session import fresh_dir

#: Coordinates of a signature, and how many of them a pair must share to be compared.  A pair
#: that shares 80 % of its shingles misses this with a probability of 2 in 10 million.
COORDINATES = 32
MATCHES = 12
#: Documents, and shingles, of a cell that are compared in one block.
BLOCK_SETS = 2_048
BLOCK_SHINGLES = 1 << 21
_CHUNK = 1 << 16
_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_PRINT = "struct<n_shingles: bigint, set_id: binary, tokens: array<bigint>, low: bigint, high: bigint>"


def shingle_hashes(text: str | None, words: int = 2) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words are split at ASCII white space.  A text of fewer words is
    one shingle; one without words has none.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    width = min(words, len(tokens))
    if not width:
        return np.empty(0, np.uint64)
    shingles = map(b" ".join, zip(*(islice(tokens, i, None) for i in range(width)), strict=False))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """One token for each coordinate: the least hash, with the coordinate's number in the lowest bits."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), _CHUNK):
        mixed = hashes[at : at + _CHUNK] ^ (hashes[at : at + _CHUNK] >> np.uint64(32))
        least = np.minimum(least, (mixed * _MULTIPLIERS[:, None]).min(axis=1))
    tokens = least - least % np.uint64(COORDINATES) + np.arange(COORDINATES, dtype=np.uint64)
    return tokens.view(np.int64)


def sketch(tokens: np.ndarray) -> tuple[int, int]:
    """Four bits of each of the first and of the last 16 coordinates."""
    bits = (tokens.view(np.uint64) >> np.uint64(5) & np.uint64(15)).reshape(2, 16) << np.arange(0, 64, 4, dtype=np.uint64)
    low, high = np.bitwise_or.reduce(bits, axis=1).view(np.int64).tolist()
    return low, high


def _may_match(a: str, b: str) -> Column:
    """Whether two sketches, in columns of these suffixes, leave ``MATCHES`` coordinates that may agree."""

    def equal(half: str) -> Column:
        bits = F.col(f"{half}_{a}").bitwiseXOR(F.col(f"{half}_{b}"))
        for step in (1, 2):  # gather each coordinate's bits in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return 16 - F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    return equal("low") + equal("high") >= MATCHES


def _prints(text: Column, words: int) -> Column:
    """Size, digest, signature and sketch of each text's set; null counts as empty."""

    @F.arrow_udf(_PRINT)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, digests, tokens, sketches = [], [], [], []
            for value in batch:
                hashes = shingle_hashes(value.as_py(), words)
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
                tokens.append(signature(hashes) if len(hashes) else None)
                sketches.append(sketch(tokens[-1]) if len(hashes) else (None, None))
            halves = [pa.array([pair[i] for pair in sketches], pa.int64()) for i in (0, 1)]
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(tokens, pa.list_(pa.int64())), *halves],
                ["n_shingles", "set_id", "tokens", "low", "high"],
            )

    return compute(text)


def _alike(a: Column, b: Column, words: int, percent: int) -> Column:
    """Whether the sets of two texts share ``percent`` of their union."""

    @F.arrow_udf("boolean")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hashes = lru_cache(maxsize=2)(lambda text: shingle_hashes(text, words))  # many pairs in a row share one text
        for left, right in batches:
            out = []
            for x, y in zip(left, right, strict=True):
                one, other = shingle_hashes(x.as_py(), words), hashes(y.as_py())
                both = len(np.intersect1d(one, other, assume_unique=True))
                out.append(100 * both >= percent * (len(one) + len(other) - both))
            yield pa.array(out, pa.bool_())

    return compare(a, b)


def _links_inside(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets of a cell which links connect."""

    def connect(group: pa.Table) -> pa.Table:
        tokens = group["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        hashes = [shingle_hashes(value.as_py(), words) for value in group["text"]]
        sizes, root, links = np.array([len(h) for h in hashes]), np.arange(len(hashes)), []
        for i in range(1, len(hashes)):
            times = (tokens[:i] == tokens[i]).sum(axis=1)
            sized = 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
            others = np.flatnonzero((times >= MATCHES) & sized)
            for j in others[np.argsort(-times[others], kind="stable")].tolist():
                if root[i] != root[j]:
                    both = len(np.intersect1d(hashes[i], hashes[j], assume_unique=True))
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        root[root == root[i]] = root[j]
                        links.append((i, j))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": group["set_id"].take(pa.array(a)), "b": group["set_id"].take(pa.array(b))})

    held = members.groupBy("cell").agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("own")
    dealt = members.join(held, "cell").select("*", own, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    blocks = dealt.join(texts, "text_id").select("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "tokens", "text")
    return blocks.groupBy("cell", "i", "j").applyInArrow(connect, "a binary, b binary")


def _postings(sets: DataFrame) -> DataFrame:
    """Each set under the ``token`` of every list in which it must be looked for, with its ``weight``.

    ``weight`` is high for sets with many long lists, which are typical of a group.
    """
    about = ["set_id", "n_shingles", "low", "high"]
    tokens = sets.select(*about, F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    found = tokens.join(shared, "token").groupBy(*about).agg(
        F.array_sort(F.collect_list(F.struct("held", "token"))).alias("lists"), F.sum(F.log("held")).alias("weight")
    )
    searched = F.slice("lists", 1, F.size("lists") - (MATCHES - 1))
    return found.where(F.size("lists") >= MATCHES).select(*about, "weight", F.explode(searched.token).alias("token"))


def _named(df: DataFrame, side: str) -> DataFrame:
    """``df`` with ``side`` at the end of all names but ``token``."""
    return df.select("token", *[F.col(c).alias(f"{c}_{side}") for c in df.columns if c != "token"])


def _cells(posted: DataFrame) -> DataFrame:
    """``node`` and ``component``: sets that follow the same typical sets through their lists."""
    about = ("weight", "set_id", "low", "high")
    typical = posted.groupBy("token").agg(F.max(F.struct(*about)).alias("top")).select("token", "top.*")
    met = _named(posted, "a").join(_named(typical, "b"), "token").where((F.col("set_id_a") != F.col("set_id_b")) & _may_match("a", "b"))
    followed = met.groupBy("set_id_a", "set_id_b").agg(F.count(F.lit(1)).alias("times"))
    nearest = followed.groupBy("set_id_a").agg(F.max(F.struct("times", "set_id_b")).alias("top"))
    return connected_components(nearest.select(F.col("set_id_a").alias("a"), F.col("top.set_id_b").alias("b")), "a", "b")


def _crossing(posted: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets in different cells that may be alike.

    In every list the largest cell is compared with the others, never with itself.
    """
    placed = settle(
        posted.drop("weight").join(cells, F.col("set_id") == F.col("node"), "left").withColumn("cell", F.coalesce("component", "set_id")).drop("node", "component")
    )
    held = placed.groupBy("token", "cell").agg(F.count(F.lit(1)).alias("n"))
    mixed = held.groupBy("token").agg(F.max(F.struct("n", "cell")).alias("top"), F.count(F.lit(1)).alias("cells")).where("cells > 1")
    others = placed.join(mixed.select("token", F.col("top.cell").alias("main")), "token").where("cell != main")
    sized = 100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")
    once = F.expr("cell_a = main_b OR cell_a < cell_b")
    met = _named(others, "b").join(_named(placed, "a"), "token").where(F.expr("cell_a != cell_b") & once & sized & _may_match("a", "b"))
    return met.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to a table: Spark knows its size and plans joins with it accordingly."""
    folder = fresh_dir(df.sparkSession, "shingles")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 2, percent: int = 80) -> DataFrame:
    """The group of each document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets share ``percent`` of their union or more; a group
    holds all that can be reached over links, and ``component_id`` is its smallest key.  Just
    the document with that key is ``kept``.

    Documents without words, or without a text, are linked with nothing.  Equal sets meet
    once, however many documents have them.  A document without a key links others, but is
    never ``kept``, and its group has no id if no member has a key.  Rows that share a key
    are told apart by their texts.
    """
    text_id = F.unhex(F.md5(F.col(text)))
    rows = docs.select(F.col(key).alias("_key"), text_id.alias("text_id"), _prints(F.col(text), words).alias("print"))
    prints = settle(rows.select("_key", "text_id", "print.*"))
    sets = settle(prints.where("n_shingles > 0").drop("_key").dropDuplicates(["set_id"]))
    posted = settle(_postings(sets))
    cells = _cells(posted)
    members = _stored(sets.join(cells, F.col("set_id") == F.col("node")).drop("node").withColumnRenamed("component", "cell"))
    a, b = (sets.select(F.col("set_id").alias(x), F.col("text_id").alias(f"text_id_{x}")) for x in "ab")
    pairs = _stored(_crossing(posted, cells, percent).join(a, "a").join(b, "b"))

    needed = members.select("text_id").union(pairs.select(F.explode(F.array("text_id_a", "text_id_b")))).distinct()
    whole = docs.select(text_id.alias("text_id"), F.col(text).alias("text")).join(needed, "text_id", "left_semi")
    texts = _stored(whole.groupBy("text_id").agg(F.first("text").alias("text")))
    a, b = (texts.select(F.col("text_id").alias(f"text_id_{x}"), F.col("text").alias(f"text_{x}")) for x in "ab")
    across = pairs.join(a, "text_id_a").join(b, "text_id_b").where(_alike(F.col("text_a"), F.col("text_b"), words, percent))
    groups = connected_components(_links_inside(members, texts, words, percent).union(across.select("a", "b")), "a", "b")

    member = prints.join(groups, F.col("set_id") == F.col("node"), "left").withColumn("_group", F.coalesce("component", "set_id"))
    smallest = member.where("_group IS NOT NULL").groupBy("_group").agg(F.min("_key").alias("_smallest"))
    found = member.join(smallest, "_group", "left")
    component = F.when(F.col("_group").isNull(), F.col("_key")).otherwise(F.col("_smallest"))
    return found.select(F.col("_key").alias(key), "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False))
    )
