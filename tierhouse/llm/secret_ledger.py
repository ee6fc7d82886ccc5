"""Secret scans over versioned texts, with a ledger of what was scanned before.

Every text is a blob named by its SHA-256, however many paths or versions hold it.  The
ledger has a row for each scan of a blob: the rule versions applied and the spans found.
A scan takes only blobs for which some current rule version is missing, and applies just
those rules.  Findings are then joined back to every path that holds the blob.

All work is done by Spark's own functions.  Spans count code points from 0, end exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.sources.storage import read_stored

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Rule versions in the order of report: pattern, group to measure and its least length.
#: A change of a pattern needs a new version, which makes known blobs due for a scan.
RULES: dict[str, tuple[str, int, int]] = {
    "assign/1": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access/1": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex/1": (r"[0-9a-f]{16,}", 0, 16),
}

_SPANS = "array<struct<start: int, rule_no: int, end: int, rule: string>>"
_LEDGER = f"blob binary, rules array<string>, spans {_SPANS}"


def blob_id(text: Column) -> Column:
    """The SHA-256 (binary) of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _may_match(rule: str, text: Column) -> Column:
    """A cheap test that every text with a match passes."""
    if rule == "assign/1":
        return reduce(lambda a, b: a | b, [F.lower(text).contains(word) for word in _KEYWORDS])
    return text.contains("AKIA") if rule == "access/1" else text.rlike(RULES[rule][0])


def _parts(rule: str, text: Column) -> Column:
    """Lengths of each stretch between matches (``gap``), the match after it and its measured group."""
    pattern, group, _ = RULES[rule]
    lengths = lambda texts: F.transform(texts, F.length)
    hits, cores = (lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(n))) for n in (0, group))
    return F.arrays_zip(lengths(F.split(text, pattern, -1)).alias("gap"), hits.alias("hit"), cores.alias("core"))


def _spans(ready: DataFrame, texts: list[str]) -> DataFrame:
    """``blob``, ``rules`` and ``spans``: matches become rows, whose positions are sums of the lengths before them."""
    numbered = [
        F.struct(F.lit(n).alias("rule_no"), F.lit(rule).alias("rule"), F.lit(RULES[rule][2]).alias("least"), _parts(rule, F.col(text)).alias("parts"))
        for n, (rule, text) in enumerate(zip(RULES, texts, strict=True))
    ]
    parts = ready.select("blob", "rules", F.inline(F.array(*numbered))).select("blob", "rules", "rule_no", "rule", "least", F.posexplode_outer("parts").alias("at", "part"))
    before = Window.partitionBy("blob", "rule_no").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("part.gap") + F.col("part.hit")).over(before), F.lit(0)) + F.col("part.gap")
    placed = parts.withColumn("start", start.cast("int"))
    span = F.struct("start", "rule_no", (F.col("start") + F.col("part.hit")).alias("end"), "rule")
    found = F.collect_list(F.when(F.col("part.core") >= F.col("least"), span))
    return placed.groupBy("blob").agg(F.first("rules").alias("rules"), F.array_sort(found).alias("spans"))


def scan_new(docs: DataFrame, ledger: DataFrame | None = None, text: str = "text") -> DataFrame:
    """Ledger rows for the blobs of ``docs`` that lack a current rule version.

    Columns: ``blob``, ``rules`` (the rule versions applied) and ``spans`` (array of
    ``start``, ``rule_no``, ``end``, ``rule``, sorted).  Append them to the stored ledger.
    """
    every = F.array(*map(F.lit, RULES))
    whole = docs.select(F.coalesce(text, F.lit("")).alias("_text"))
    due = whole.groupBy(blob_id(F.col("_text")).alias("blob")).agg(F.first("_text").alias("_text"))
    if ledger is None:
        due = due.withColumn("rules", every)
    else:
        known = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("_known"))
        missing = F.coalesce(F.array_except(every, "_known"), every)
        due = due.join(known, "blob", "left").withColumn("rules", missing).where(F.size("rules") > 0)
    texts = {
        f"_text_{n}": F.when(F.array_contains("rules", rule) & _may_match(rule, F.col("_text")), F.col("_text"))
        for n, rule in enumerate(RULES)
    }
    ready = due.select("blob", "rules", *[value.alias(name) for name, value in texts.items()])
    return _spans(ready, list(texts))


def scan(docs: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """The ledger stored in ``folder``, after scanning what it does not cover yet.

    A scan that stops on the way leaves the ledger as it was.  Rows written twice, by scans at
    the same time, count once.
    """
    spark = docs.sparkSession
    known = read_stored(spark, folder, _LEDGER)
    scan_new(docs, known, text).write.mode("append").parquet(folder)
    return read_stored(spark, folder, _LEDGER)


def findings(docs: DataFrame, ledger: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: what the current rules found in each row's blob, sorted.

    Rows without findings, and rows whose blob the ledger lacks, have an empty array.
    An existing column ``spans`` is replaced.
    """
    every = ledger.select("blob", F.explode("spans").alias("span")).where(F.col("span.rule").isin(*RULES)).distinct()
    hits = every.groupBy("blob").agg(F.array_sort(F.collect_list("span")).alias("_spans"))
    named = docs.drop("spans").withColumn("_blob", blob_id(F.col(text)))
    joined = named.join(hits, F.col("_blob") == F.col("blob"), "left")
    return joined.withColumn("spans", F.coalesce("_spans", F.array().cast(_SPANS))).drop("_blob", "blob", "_spans")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``."""
    starts, ends = F.array_sort(F.transform(spans, lambda x: x.start)), F.array_sort(F.transform(spans, lambda x: x.end))

    # A run starts where as many spans have ended as have started before, and ends likewise.
    def runs(edges: Column) -> Column:
        pairs = F.zip_with(edges.starts, F.concat(F.array(F.lit(0)), edges.ends), lambda s, e: F.struct(s.alias("start"), e.alias("end")))
        return F.filter(pairs, lambda x: x.start.isNull() | (x.start >= x.end))

    def joined(wide: Column) -> Column:  # four bytes a character, so that any part is found at once
        kept = F.transform(runs(F.struct(starts.alias("starts"), ends.alias("ends"))), lambda x: F.decode(
            F.substring(wide, 4 * x.end + 1, F.coalesce(4 * (x.start - x.end), F.octet_length(wide))), "UTF-32"))
        return F.array_join(kept, mark)

    return F.when(F.size(spans) > 0, F.transform(F.array(F.encode(text, "UTF-32")), joined)[0]).otherwise(text)
