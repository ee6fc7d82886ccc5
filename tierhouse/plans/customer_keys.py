"""Durable customer keys: a stored registry that only ever hands out new keys.

The customer dimension is numbered anew on each build, so its keys shift when a lower
customer id arrives.  The registry gives every customer id one key for good.  Keys run
without gaps in order of arrival: by file, then by id within a file.

A run writes its new keys as one batch and then records the batch with its files.  Only
recorded batches count, so a run that stops in between gives no key, and the next run
writes the same batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators import dense_keys
from tierhouse.plans import bronze
from tierhouse.sources.storage import read_stored

_KEYS = "cst_id int, durable_key bigint, first_file_id bigint, batch int"
_LOG = "batch int, file_id bigint"


def registered_keys(spark: SparkSession, target: str) -> DataFrame:
    """``cst_id``, ``durable_key``, ``first_file_id`` and ``batch`` of all customers that have a key."""
    recorded = read_stored(spark, f"{target}/_batches", _LOG).select("batch").distinct()
    return read_stored(spark, f"{target}/keys", _KEYS).join(recorded, "batch", "left_semi")


def register_customers(spark: SparkSession, raw_cust: DataFrame, manifest: DataFrame, target: str) -> DataFrame:
    """Give keys to customers of files not seen before; returns the whole registry.

    Files are taken in order of delivery, those missing from the manifest last, then by id.
    Rows without a customer id get no key.
    """
    done = read_stored(spark, f"{target}/_batches", _LOG)
    pending = raw_cust.join(done.select("file_id").distinct(), "file_id", "left_anti")
    files = pending.select("file_id").distinct()
    if not files.isEmpty():
        known = registered_keys(spark, target)
        last = known.agg(F.coalesce(F.max("durable_key"), F.lit(0))).first()[0]
        batch = done.agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0] + 1
        delivered = manifest.select("file_id", "delivered_at")
        arrival = F.struct(F.col("delivered_at").isNull().alias("unlisted"), "delivered_at", "file_id")
        typed = bronze.cust_info(pending, keep=("file_id",)).where("cst_id IS NOT NULL").join(delivered, "file_id", "left")
        first = typed.groupBy("cst_id").agg(F.min(arrival).alias("first")).join(known, "cst_id", "left_anti")
        keyed = dense_keys(first, [F.col("first"), F.col("cst_id")], "position")
        added = keyed.select("cst_id", (F.col("position") + last).alias("durable_key"), F.col("first.file_id").alias("first_file_id"))
        added.write.mode("overwrite").parquet(f"{target}/keys/batch={batch}")
        files.select(F.lit(batch).alias("batch"), "file_id").coalesce(1).write.mode("append").parquet(f"{target}/_batches")
    return registered_keys(spark, target).select("cst_id", "durable_key", "first_file_id")
