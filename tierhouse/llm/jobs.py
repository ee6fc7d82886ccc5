"""The corpus jobs: ``(spark, folder) -> DataFrame`` over a folder of Parquet tables.

Each job applies one operator of this package to the whole ``documents`` or
``embeddings`` table in ``folder``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm import (
    byte_bpe,
    hard_negatives,
    hash_tree,
    language_id,
    licences,
    minhash,
    packing,
    phrase_fingerprint,
    posting_lists,
    ranked_search,
    repeated_passages,
    secret_ledger,
    simhash,
)
from tierhouse.session import fresh_dir

#: Rank file, in the folder that TOKENIZER_DIR names, of the multilingual vocabulary.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Shards that ``shard_assignment`` deals to: two regions of two racks with four shards.
SHARD_TREE = hash_tree.ShardTree.uniform(2, 2, 4)
#: Characters in one training sequence.
SEQUENCE_CHARS = 8_192


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every text; return token counts and digests of ids and bytes.

    Null texts count as empty.  ``ids_sha256`` covers the decimal ids joined by commas.
    """
    ranks = byte_bpe.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = _table(spark, folder, "documents")
    encoded = docs.select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model learned from the other documents.

    A fifth of the documents, by CRC-32 of the id, is held out: their labels are never
    used.  Texts without a letter get ``und``.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted")
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 16 shards by id, with a slot in each and the place after growth.

    ``grown_shard`` is the shard with one more shard in the tree: the same one or the new.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).cast("bigint").alias("text_crc32"),
        F.lit("key").alias("law"),
        hash_tree.shard_of(F.col("doc_id"), SHARD_TREE).alias("shard"),
        hash_tree.shard_of(F.col("doc_id"), SHARD_TREE.grown()).alias("grown_shard"),
    )
    return hash_tree.number_slots(docs, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every twentieth embedding."""
    return posting_lists.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every text and compare it with an edited form and with its neighbour.

    The edited form has the last third of its characters replaced by the opening of the
    next document in descending id order.  ``near_edited`` should stay well above
    ``near_next``.
    """

    def load(row: dict) -> tuple:
        text = row["text"] or ""
        return row["doc_id"], text, *phrase_fingerprint.resumable_signature(text, len(text) - len(text) // 3)

    def combine(own: tuple, following: tuple) -> tuple:
        (doc_id, text, known, resume), (_, next_text, next_known, _) = own, following
        third = len(text) // 3
        edited = text[: len(text) - third] + next_text[:third]
        changed = resume(next_text[:third])
        return (
            doc_id,
            len(text),
            hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
            phrase_fingerprint.to_hex(known),
            phrase_fingerprint.to_hex(changed),
            phrase_fingerprint.likeness(known, changed),
            phrase_fingerprint.likeness(known, next_known),
        )

    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return phrase_fingerprint.map_with_next(docs, "doc_id", load, combine, schema)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints over three-word shingles link up."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), words=3, max_bits=3)
    return groups.select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Cut from every text the 50-byte strings that an earlier document holds."""
    cut = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str, ledger_dir: str | None = None) -> DataFrame:
    """Find credentials in every text: counts by kind, all spans and their digest.

    ``ledger_dir`` keeps what was scanned, so that later runs scan only new texts and rules.
    Spans are written ``kind:start:end`` in code points, by start, then kind, joined by commas.
    """
    docs = _table(spark, folder, "documents")
    ledger = secret_ledger.scan(docs, ledger_dir or fresh_dir(spark, "secrets"))
    found = secret_ledger.findings(docs.select("doc_id", "text"), ledger).select("doc_id", "spans")

    def kind(span: Column) -> Column:
        return F.substring_index(span.rule, "/", 1)

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda x: kind(x) == name)).cast("bigint").alias(f"n_{name}")

    listed = F.array_join(F.transform("spans", lambda x: F.concat_ws(":", kind(x), x.start, x.end)), ",")
    counted = found.select("doc_id", *map(count, ("assign", "access", "hex")), listed.alias("spans"))
    return counted.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences, with at most one text of a source or of near-duplicates in each."""
    row = F.struct("doc_id", F.length("text").alias("n_chars"), "source")
    docs = _table(spark, folder, "documents").select(row.alias("row"), "text")
    groups = simhash.near_duplicates(docs, key="row", words=3, max_bits=3)
    return packing.pack(groups.select("row.*", "component_id"), F.col("n_chars"), SEQUENCE_CHARS, cluster=F.xxhash64("component_id"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the licence notices of every document; documents without one have an empty list."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", licences.licence_notices(F.col("text")).alias("notices")).withColumn("licences", F.array_sort(F.array_distinct("notices.licence")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most relevant of all documents for each ``benchmark`` item, by shared terms."""
    return ranked_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def hard_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, for each of its five best positives.

    A seventh of the rows, by id, first moves to the next of the ten labels, so that near
    neighbours of different labels exist.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, label)


def shared_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share at least 80 % of their distinct two-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), words=2, percent=80)
