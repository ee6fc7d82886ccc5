"""Prepare the ``documents`` table for language-model training.

``run`` applies the stages in order; each works on all that the one before it kept:

1. ``language``: documents in no known language, or without a letter, go.
2. ``near_duplicates``: one document of each group of near-duplicates stays.
3. ``repeated_passages``: passages of 50 bytes that an earlier document holds are cut.
4. ``secrets``: credentials are replaced by a mark.
5. ``packing``: what is left is placed into training sequences of fixed length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm import language_id, packing, repeated_passages, secret_ledger, simhash
from tierhouse.llm.jobs import SEQUENCE_CHARS
from tierhouse.session import fresh_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the language model, learned from the labelled ones, rejects.

    Without any labelled text there is no known language, and nothing stays.
    """
    sample = language_id.labelled_sample(docs, "text", "lang", "doc_id")
    if not sample:
        return docs.limit(0)
    found = language_id.identify(docs, language_id.train(sample))
    return found.where("lang_accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group, the one with the smallest id; null ids come last.

    Rows are told apart by id and text.  Of rows that agree in both, any one stays.
    """
    digests = [F.xxhash64(F.lit(part), "text") for part in ("first", "second")]
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), *[d.alias(f"digest_{i}") for i, d in enumerate(digests)])
    named = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(named.select("_row", "text"), key="_row", words=3, max_bits=3)
    chosen = groups.select(F.col("component_id").alias("_row")).distinct()
    return named.join(chosen.hint("merge"), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; characters cut in half go whole."""
    cut = repeated_passages.remove_repeats(docs)
    text = F.coalesce(F.try_validate_utf8(F.col("kept").cast("string")), F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit("")))
    return _with_text(cut, text, docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str, ledger_dir: str | None = None) -> DataFrame:
    """Replace every credential found by ``[secret]``; texts that the ledger knows aren't scanned again."""
    found = secret_ledger.findings(docs, secret_ledger.scan(docs, ledger_dir or fresh_dir(spark, "secrets")))
    return _with_text(found, secret_ledger.redact(F.col("text"), F.col("spans")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents into sequences; see ``packing.pack`` for the columns."""
    return packing.pack(docs, F.length("text"), SEQUENCE_CHARS, cluster=F.xxhash64("text"))


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """The given columns with a new text and, where there is one, its character count."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("bigint"))
    return changed.select(*columns)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared working folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
