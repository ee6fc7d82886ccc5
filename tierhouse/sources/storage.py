"""Layered table storage with all-or-nothing publishing.

Each layer (bronze, silver, gold) keeps its tables as Parquet under
``<root>/<layer>/runs/<run id>/<table>``.  A load writes every table of the
layer into a new run folder; only when all writes (and their checks) have
succeeded does it append the run to the layer's commit log
``<root>/<layer>/_commits``, a small Parquet table.  Readers resolve the newest
committed run, so a failed load leaves the previous tables in place.

The catalog views ``<layer>.<table>`` are repointed after a commit; the commit
log, not the views, is what makes the switch atomic.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tierhouse.session import path_exists

_COMMIT_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("run_id", StringType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``; no rows if nothing was written there yet.

    Naming the schema also lets a folder be read that a stopped run left without data.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class LayerStore:
    """The stored layers of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits_path(self, layer: str) -> str:
        return f"{self.root}/{layer}/_commits"

    def run_path(self, layer: str, run_id: str, table: str | None = None) -> str:
        base = f"{self.root}/{layer}/runs/{run_id}"
        return base if table is None else f"{base}/{table}"

    def _commit_log(self, layer: str) -> DataFrame | None:
        path = self._commits_path(layer)
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(_COMMIT_SCHEMA).parquet(path)

    def current_run(self, layer: str) -> str | None:
        """The newest committed run of ``layer``, or None before the first load."""
        log = self._commit_log(layer)
        if log is None:
            return None
        row = log.agg(F.max_by("run_id", F.struct("seq", "committed_at", "run_id")).alias("run")).first()
        return row["run"] if row else None

    def read(self, layer: str, table: str) -> DataFrame:
        """The current content of ``layer.table``."""
        run = self.current_run(layer)
        if run is None:
            raise LookupError(f"layer {layer!r} has no committed load")
        return self.spark.read.parquet(self.run_path(layer, run, table))

    def publish(self, layer: str, tables: dict[str, DataFrame], partition_by: dict[str, str] | None = None) -> str:
        """Write all ``tables`` as one new run of ``layer`` and commit it.

        Any failing write raises before the commit, leaving the current run
        unchanged.  Returns the new run id.
        """
        run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        for name, df in tables.items():
            writer = df.write.mode("errorifexists")
            if partition_by and name in partition_by:
                writer = writer.partitionBy(partition_by[name])
            writer.parquet(self.run_path(layer, run_id, name))
        self._commit(layer, run_id)
        self.register_views(layer, list(tables))
        return run_id

    def _commit(self, layer: str, run_id: str) -> None:
        log = self._commit_log(layer)
        seq = 1
        if log is not None:
            last = log.agg(F.max("seq")).first()[0]
            seq = (last or 0) + 1
        row = self.spark.createDataFrame(
            [(seq, run_id, datetime.now(timezone.utc).replace(tzinfo=None))], _COMMIT_SCHEMA
        )
        row.coalesce(1).write.mode("append").parquet(self._commits_path(layer))

    def register_views(self, layer: str, tables: list[str]) -> None:
        """Point the catalog views ``layer.<table>`` at the current run."""
        run = self.current_run(layer)
        if run is None:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for name in tables:
            path = self.run_path(layer, run, name).replace("`", "``")
            self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{path}`")
