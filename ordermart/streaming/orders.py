"""Continuous order counts over the order export read as a stream.

The order export is read with Structured Streaming's file source: every new
file dropped into the export folder is a new micro-batch.  Running counts are
kept in the stream's checkpointed state store, so a stopped job resumes from
its checkpoint without losing or double-counting rows, and rows that arrive
late (after later purchase dates) simply update their group -- no watermark
drops them, which is safe because the state holds one row per status or per
calendar day only.

Sink: each micro-batch appends the groups it changed (``update`` mode) to a
Parquet log together with its batch id.  The current result is the latest
version of every group.  A batch retried after a failure appends the same
rows again under the same id, which the read-back collapses, so the result is
exactly-once without ever deleting or overwriting files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ordermart.functions.numbers import rounded_pct
from ordermart.operators.star import typed_orders
from ordermart.sources.raw import RAW_SCHEMAS


def raw_orders_schema() -> str:
    """Declared schema of the order export as DDL, for the stream reader."""
    return ", ".join(f"`{c}` {t}" for c, t in RAW_SCHEMAS["raw_orders"])


ORDER_FILES = "raw_orders*.parquet"


def read_order_stream(
    spark: SparkSession, folder: str, files: str = ORDER_FILES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Order export files in ``folder`` whose names match ``files``, as an unbounded stream.

    Every matching Parquet file, and every part file in a matching folder, is
    read once, in the order the files arrive.  Exports are added, never
    replaced: new content under a name already read is not noticed.
    """
    reader = spark.readStream.schema(raw_orders_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{files}")


def status_counts(orders: DataFrame) -> DataFrame:
    """Running count of orders per exact status text."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


def daily_counts(orders: DataFrame) -> DataFrame:
    """Running count of orders and delivered orders per purchase date."""
    typed = typed_orders(orders).where(F.col("order_purchase_timestamp").isNotNull())
    return typed.groupBy(F.to_date("order_purchase_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == F.lit("delivered")).alias("delivered_orders"),
    )


def _append_batch(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    return write


def start_counting(
    counts: DataFrame,
    checkpoint: str,
    sink: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stateful count stream writing changed groups to the ``sink`` log.

    ``available_now`` processes everything present and stops; otherwise the
    query keeps running with ``processing_time`` micro-batches.  The log is
    created empty first, so its current result can be read before any file
    has arrived.
    """
    log_schema = StructType([*counts.schema.fields, StructField("_batch", LongType())])
    empty = counts.sparkSession.createDataFrame([], log_schema)
    empty.write.mode("append").parquet(sink)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_batch(sink))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current result of a count stream: the latest version of every group in the log."""
    log = spark.read.parquet(sink)
    return log.groupBy(*keys).agg(*[F.max_by(v, "_batch").alias(v) for v in values])


def stream_location(base: str, name: str, source: str) -> tuple[str, str]:
    """Checkpoint and sink folders of the stream ``name`` over the export folder ``source``."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    root = f"{base.rstrip('/')}/ordermart-streams/{name}/{digest}"
    return f"{root}/checkpoint", f"{root}/sink"


def run_order_funnel(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    sink: str,
    files: str = ORDER_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the status-count stream up to date and return the order funnel.

    The result has the columns of the batch order funnel: status, count and
    share of all orders, largest first.
    """
    orders = read_order_stream(spark, folder, files, max_files_per_trigger)
    query = start_counting(status_counts(orders), checkpoint, sink)
    query.awaitTermination()
    counts = latest_counts(spark, sink, ["order_status"], ["orders"])
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(
        "order_status",
        F.col("orders").cast("bigint").alias("orders"),
        rounded_pct(F.col("orders"), total).alias("pct"),
    ).orderBy(F.col("orders").desc(), "order_status")


def run_daily_orders(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    sink: str,
    files: str = ORDER_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the daily-count stream up to date and return orders per purchase date."""
    orders = read_order_stream(spark, folder, files, max_files_per_trigger)
    query = start_counting(daily_counts(orders), checkpoint, sink)
    query.awaitTermination()
    counts = latest_counts(spark, sink, ["order_date"], ["orders", "delivered_orders"])
    return counts.select(
        "order_date",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
    ).orderBy("order_date")
