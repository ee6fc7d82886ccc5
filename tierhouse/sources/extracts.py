"""Readers for the raw extract tables a warehouse load receives.

Each raw table is a Parquet table of text fields plus ``file_id``; the manifest
``extract_files`` describes the delivered files.  Readers use the declared schema
rather than inferring one, so a drifting extract fails loudly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tierhouse.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` under ``folder`` (``<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw extract table ``name`` from ``folder`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the extract-file manifest ``extract_files`` from ``folder``."""
    return spark.read.parquet(table_path(folder, "extract_files"))
