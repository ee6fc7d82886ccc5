"""Streaming sales ingestion and revenue from arriving extract files.

Extract files land in a folder as Parquet files of the raw sales columns, one
per delivered file (optionally under ``file_id=<n>`` folders).  The stream
reads them with the declared schema in arrival order, as many files to a
micro-batch as its size allows, and converts rows with the Bronze rules.  Every
job runs until all files present have been processed (``availableNow``) and keeps
its progress in a checkpoint folder, so a restart resumes without losing or
repeating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.operators import latest_per_key
from tierhouse.plans import bronze
from tierhouse.plans.reports import zero
from tierhouse.schemas import RAW_SCHEMAS
from tierhouse.sources.storage import read_stored


#: Size of the files in one micro-batch.  Every batch has fixed costs, so their number
#: follows the amount of data and not the number of files.
BATCH_BYTES = 256 << 20


def sales_file_stream(spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw sales rows as a stream; a micro-batch takes whole files up to ``batch_bytes``, at least one."""
    return (
        spark.readStream.schema(RAW_SCHEMAS["sales_details_raw"])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing_dir)
    )


def typed_sales_stream(spark: SparkSession, landing_dir: str, *keep: Column) -> DataFrame:
    """The sales stream converted by the Bronze rules, with ``file_id`` and the columns to keep."""
    return sales_file_stream(spark, landing_dir).select(*bronze._sales_details_columns(), "file_id", *keep)


def _run(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def ingest_sales_stream(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append typed sales rows to a Parquet table; returns the table.

    The file sink records committed batches in its own log next to the data,
    so rows of a batch interrupted mid-write are never read and a replayed
    batch is not appended twice.
    """
    rows = typed_sales_stream(spark, landing_dir)
    _run(rows.writeStream.format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint_dir))
    return read_stored(spark, target_dir, rows.schema).select(*[f.name for f in bronze.BRONZE_SALES_COLUMNS], "file_id")


def _epoch_writer(target_dir: str):
    """A ``foreachBatch`` function storing each batch's output under its epoch.

    A replayed epoch overwrites its own folder, which makes the sink idempotent.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target_dir}/epoch={epoch}")

    return write


def daily_revenue_stream(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str) -> DataFrame:
    """Order-day lines, quantity and revenue maintained by a stateful streaming aggregation.

    Late lines update their day whenever they arrive (no watermark: days are
    few, so their state stays small).  Each batch emits the days it changed;
    the result is the newest emitted row per day.
    """
    rows = typed_sales_stream(spark, landing_dir)
    days = rows.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"),
        F.sum("sls_amount").cast("decimal(20,2)").alias("revenue"),
    )
    _run(
        days.writeStream.outputMode("update")
        .foreachBatch(_epoch_writer(target_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    emitted = read_stored(spark, target_dir, "order_date date, lines bigint, quantity bigint, revenue decimal(20,2), epoch int")
    newest = latest_per_key(emitted, ["order_date"], [F.col("epoch").desc()])
    return newest.select("order_date", "lines", "quantity", "revenue")


def weekly_revenue_watermarked(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str, lateness_days: int = 30
) -> DataFrame:
    """Weekly revenue with an event-time watermark, counting lines dropped as too late.

    Before each file the watermark is the latest order date of all files that
    arrived earlier minus ``lateness_days``; lines of the file dated before it are
    dropped.  Spark's own aggregation watermark moves between micro-batches only, so
    the watermark is kept here explicitly: within a batch files go by arrival, and
    each batch stores its high-water mark next to its weekly counts, keyed by epoch.
    A replayed batch reads only earlier epochs, which keeps restarts exact.
    """
    arrival = [F.col("_metadata.file_modification_time").alias("arrived"), F.col("_metadata.file_path").alias("file")]
    rows = typed_sales_stream(spark, landing_dir, *arrival).where(F.col("sls_order_dt").isNotNull())
    marks_dir = f"{target_dir}/_high_water"
    counts_dir = f"{target_dir}/weeks"

    def process(batch: DataFrame, epoch: int) -> None:
        earlier = read_stored(spark, marks_dir, "high_water date, epoch int").where(F.col("epoch") < epoch)
        # Whether a line is late depends on its file and day alone.
        days = batch.groupBy("arrived", "file", "sls_order_dt").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("sls_amount", zero())).alias("revenue")
        ).persist()
        latest = days.groupBy("arrived", "file").agg(F.max("sls_order_dt").alias("latest"))
        before = Window.orderBy("arrived", "file").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.greatest(F.max("latest").over(before), F.lit(earlier.agg(F.max("high_water")).first()[0]).cast("date"))
        marks = latest.select("file", F.date_sub(seen, lateness_days).alias("watermark"))
        late = F.coalesce(F.col("sls_order_dt") < F.col("watermark"), F.lit(False))
        weeks = days.join(marks, "file").groupBy(F.date_trunc("week", "sls_order_dt").cast("date").alias("week_start")).agg(
            F.sum(F.when(late, 0).otherwise(F.col("lines"))).alias("kept_lines"),
            F.sum(F.when(~late, F.col("revenue"))).cast("decimal(20,2)").alias("kept_revenue"),
            F.sum(F.when(late, F.col("lines")).otherwise(0)).alias("dropped_lines"),
        )
        weeks.write.mode("overwrite").parquet(f"{counts_dir}/epoch={epoch}")
        days.agg(F.max("sls_order_dt").alias("high_water")).write.mode("overwrite").parquet(
            f"{marks_dir}/epoch={epoch}"
        )
        days.unpersist()

    _run(rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir))
    weeks = read_stored(spark, counts_dir, "week_start date, kept_lines bigint, kept_revenue decimal(20,2), dropped_lines bigint")
    return weeks.groupBy("week_start").agg(
        F.sum("kept_lines").cast("bigint").alias("kept_lines"),
        F.coalesce(F.sum("kept_revenue"), zero()).cast("decimal(20,2)").alias("kept_revenue"),
        F.sum("dropped_lines").cast("bigint").alias("dropped_lines"),
    )


def file_delivery_order(raw_sales: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(file_id, arrival)``: each sales file's position in delivery order,
    files missing from the manifest last, then by id."""
    files = raw_sales.select("file_id").distinct().join(manifest.select("file_id", "delivered_at"), "file_id", "left")
    order = Window.orderBy(F.col("delivered_at").isNull(), F.col("delivered_at"), F.col("file_id"))
    return files.select("file_id", F.row_number().over(order).alias("arrival"))
