"""Incremental loads driven by a log of processed extract files.

A run loads only files whose id is not yet in the target's log.  Rows are
written first, partitioned by ``file_id`` with dynamic partition overwrite, and
the files are recorded in the log afterwards.  Readers only see partitions of
logged files, so a run interrupted between the two steps leaves no visible
rows, and the rerun overwrites the half-written partitions instead of adding
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tierhouse.operators import enforce_contract, latest_per_key
from tierhouse.plans import bronze, gold, silver
from tierhouse.plans.reports import zero
from tierhouse.schemas import SILVER_CONTRACTS
from tierhouse.sources.storage import read_stored

_LOG_SCHEMA = StructType(
    [StructField("file_id", LongType(), False), StructField("loaded_at", TimestampType(), True)]
)


class FileLog:
    """The set of extract files a target has fully loaded."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def files(self) -> DataFrame:
        return read_stored(self.spark, self.path, _LOG_SCHEMA).select("file_id").distinct()

    def record(self, file_ids: DataFrame) -> None:
        file_ids.select(F.col("file_id").cast("bigint"), F.current_timestamp().alias("loaded_at")).coalesce(
            1
        ).write.mode("append").parquet(self.path)


def _write_new_partitions(rows: DataFrame, data_path: str) -> None:
    """Write ``rows`` by file.  They are first dealt in parts of bounded size, since each task sorts what it writes."""
    rows.hint("rebalance", F.col("file_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(
        data_path
    )


def _committed(spark: SparkSession, data_path: str, schema: StructType, log: FileLog) -> DataFrame:
    return read_stored(spark, data_path, schema).join(log.files(), "file_id", "left_semi")


def load_new_sales_files(
    spark: SparkSession, current: DataFrame, legacy: DataFrame, target: str
) -> DataFrame:
    """Append rows of sales files not loaded before to ``target``; returns the target.

    Current-layout files follow the Bronze sales rules; legacy files the legacy
    rules with the order number as text.  Each row keeps its ``file_id`` and
    ``layout``.
    """
    log = FileLog(spark, f"{target}/_loaded_files")
    data_path = f"{target}/data"
    done = log.files()
    v2 = current.join(done, "file_id", "left_anti").select(
        *bronze._sales_details_columns(), F.lit("v2").alias("layout"), "file_id"
    )
    v1 = legacy.join(done, "file_id", "left_anti").select(
        *bronze._sales_legacy_columns(), F.lit("v1").alias("layout"), "file_id"
    ).withColumn("sls_ord_num", F.col("sls_ord_num").cast("string"))
    rows = v2.unionByName(v1)
    _write_new_partitions(rows, data_path)
    given = current.select("file_id").union(legacy.select("file_id")).distinct()
    log.record(given.join(done, "file_id", "left_anti"))
    out = _committed(spark, data_path, rows.schema, log)
    cols = [f.name for f in bronze.BRONZE_SALES_COLUMNS] + ["layout", "file_id"]
    return out.select(*cols)


def dimension_fingerprint(*dims: DataFrame) -> str:
    """A summary of the dimensions' content (row counts and summed row hashes)."""
    parts = []
    for d in dims:
        row = d.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*d.columns).cast("decimal(38,0)")).alias("h")).first()
        parts.append(f"{row['n']}x{row['h']}")
    return "_".join(parts).replace("-", "m")


def append_fact_for_new_files(
    spark: SparkSession,
    raw_sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    target: str,
    as_of,
    suffix_width: int,
) -> DataFrame:
    """Append fact rows for sales files not processed before; returns the stored fact.

    The dimensions' fingerprint is stored with the fact; when it changes, the
    fact is rebuilt from scratch in a new generation folder, since its keys
    would no longer agree with the dimensions.
    """
    generation = f"{target}/dims-{dimension_fingerprint(products, customers)}"
    log = FileLog(spark, f"{generation}/_processed_files")
    data_path = f"{generation}/data"
    done = log.files()
    new_rows = raw_sales.join(done, "file_id", "left_anti")
    typed = new_rows.select(*bronze._sales_details_columns(), "file_id")
    stamped = typed.withColumn("dwh_create_date", silver.as_of_timestamp(as_of))
    sales = enforce_contract(stamped, SILVER_CONTRACTS["crm_sales_details"], keep=("file_id",))
    fact = gold.fact_sales(sales, products, customers, suffix_width, extra=("file_id",))
    _write_new_partitions(fact, data_path)
    log.record(new_rows.select("file_id").distinct())
    return _committed(spark, data_path, fact.schema, log).select(*gold.FACT_COLUMNS, "file_id")


#: Buckets the merged customer table is partitioned into; a merge rewrites
#: only buckets that received rows.
CUSTOMER_BUCKETS = 64

_STATE_COLUMNS = (
    "cst_id",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
    "cst_create_date",
)


def merge_customer_files(
    spark: SparkSession, raw_cust: DataFrame, target: str, as_of, buckets: int = CUSTOMER_BUCKETS
) -> DataFrame:
    """Upsert customer files not merged before into ``target``; returns the Silver view.

    The stored table keeps each customer's winning source version (so a later
    version can be ranked against it) in hash buckets of ``cst_id``.  Pending
    files are merged in one step: the ranking is a total order, so applying
    them together equals applying them one by one in delivery order, and
    applying a file twice changes nothing.
    """
    log = FileLog(spark, f"{target}/_merged_files")
    state_path = f"{target}/state"
    done = log.files()
    pending = raw_cust.join(done, "file_id", "left_anti")
    incoming = bronze.cust_info(pending).withColumn("bucket", F.pmod(F.xxhash64("cst_id"), F.lit(buckets)))
    state = read_stored(spark, state_path, incoming.schema)
    touched = incoming.select("bucket").distinct()
    candidates = state.join(touched, "bucket", "left_semi").unionByName(incoming)
    merged = latest_per_key(candidates, ["cst_id"], silver.customer_version_order()).checkpoint(eager=True)
    silver.cust_info(merged, as_of).write.format("noop").mode("overwrite").save()  # a breach of the contract stops here
    merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket"
    ).parquet(state_path)
    log.record(pending.select("file_id").distinct())
    stored = read_stored(spark, state_path, incoming.schema).select(*_STATE_COLUMNS)
    return silver.cust_info(stored, as_of)


def monthly_revenue_restatements(raw_sales: DataFrame, manifest: DataFrame) -> DataFrame:
    """How each order month's lines and revenue grew as each sales file arrived."""
    files = raw_sales.select("file_id").distinct().join(
        manifest.select("file_id", "delivered_at"), "file_id", "left"
    )
    rank = F.row_number().over(
        Window.orderBy(F.col("delivered_at").isNull(), F.col("delivered_at"), F.col("file_id"))
    )
    ranked = files.select("file_id", rank.cast("int").alias("file_rank"))
    typed = raw_sales.select(*bronze._sales_details_columns(), "file_id").where(F.col("sls_order_dt").isNotNull())
    added = typed.groupBy(F.date_format("sls_order_dt", "yyyy-MM").alias("order_month"), "file_id").agg(
        F.count(F.lit(1)).alias("lines_added"),
        F.coalesce(F.sum("sls_amount"), zero()).cast("decimal(20,2)").alias("amount_added"),
    )
    so_far = Window.partitionBy("order_month").orderBy("file_rank").rowsBetween(Window.unboundedPreceding, 0)
    return (
        added.join(ranked, "file_id")
        .select(
            "order_month",
            "file_id",
            "file_rank",
            "lines_added",
            "amount_added",
            F.sum("lines_added").over(so_far).alias("cumulative_lines"),
            F.sum("amount_added").over(so_far).cast("decimal(20,2)").alias("cumulative_amount"),
        )
    )
