"""Loading CSV extract files as delivered: UTF-8, comma-separated, one header row.

Columns bind by position to a declared schema.  Padding is kept and an empty
field is NULL.  A row that does not fit the schema (a value that does not
convert, too many or too few fields) is an error row: it is dropped, and the
load fails when there are more error rows than its budget allows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierhouse.schemas import ENTITY_TABLES, RAW_SCHEMAS

_CORRUPT = "_corrupt_record"

#: Error rows a load tolerates unless told otherwise.
DEFAULT_MAX_ERRORS = 10


class ErrorBudgetExceeded(ValueError):
    """More rows could not be loaded than the load's error budget allows."""


def _reader(spark: SparkSession, schema: StructType, quote: str | None):
    return (
        spark.read.schema(StructType(list(schema.fields) + [StructField(_CORRUPT, StringType(), True)]))
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", quote if quote else "\u0000")
        .option("enforceSchema", True)
    )


def load_tolerant(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_errors: int = DEFAULT_MAX_ERRORS,
    quote: str | None = None,
) -> DataFrame:
    """Load ``path`` into ``schema``, dropping error rows within ``max_errors``.

    The parsed rows are persisted before counting: a count alone would let
    Spark skip parsing the columns and miss malformed rows.
    """
    parsed = _reader(spark, schema, quote).csv(path).persist(StorageLevel.MEMORY_AND_DISK)
    errors = parsed.where(F.col(_CORRUPT).isNotNull()).count()
    if errors > max_errors:
        parsed.unpersist()
        raise ErrorBudgetExceeded(f"{path}: {errors} rows cannot be loaded (budget {max_errors})")
    return parsed.where(F.col(_CORRUPT).isNull()).drop(_CORRUPT)


def load_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load ``path`` straight into typed columns with the default error budget."""
    return load_tolerant(spark, path, schema)


def load_staged(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Load every field as text, so bad values can become NULL later without losing rows."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return load_tolerant(spark, path, schema)


def read_delivered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Raw extract table ``name`` from the CSV files in ``<folder>/<entity>/``, without file ids.

    Each file has a header row, and rows must end in CRLF: naming it keeps line breaks inside
    fields as they are.  Fields with a comma, quote or line break stand in double
    quotes, with inner quotes doubled; an empty field is NULL.  A row with a wrong number of
    fields fails the load.  Since fields may hold line breaks, one task reads each file:
    large deliveries should come as several files.
    """
    entity = next(e for e, table in ENTITY_TABLES.items() if table == name)
    path = f"{folder.rstrip('/')}/{entity}"
    no_file = F.lit(None).cast("bigint").alias("file_id")
    if name == "cust_az12_lines":
        return _data_lines(spark, path).select(no_file, F.lit(2).cast("bigint").alias("line_no"), "line")
    schema = StructType([f for f in RAW_SCHEMAS[name].fields if f.name != "file_id"])
    rows = spark.read.schema(schema).csv(path, header=True, multiLine=True, lineSep="\r\n", escape='"', mode="FAILFAST")
    return rows.select(*schema.names, no_file)


def _data_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of text files but each file's header, unparsed.

    The CSV reader skips headers, but also lines of spaces and control characters; these are
    read as text.
    """
    lines = spark.read.schema("line string").csv(path, header=True, sep="\u0001", quote="")
    blank = spark.read.text(path).where(F.col("value").rlike(r"^[\x00-\x20]*\z")).select(F.col("value").alias("line"))
    return lines.select("line").unionByName(blank)
