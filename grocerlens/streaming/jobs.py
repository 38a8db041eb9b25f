"""Continuous jobs over landing folders of Parquet files.

Each ``start_*`` function wires a streaming query and returns it started;
``landing`` is a folder of Parquet files or a pattern for its path, as
:func:`table_landing` gives for a table; pass ``available_now=False`` to keep it
running on a processing-time trigger instead of stopping once the folder is caught up.  Progress (source
offsets, aggregation state) lives in the checkpoint folder, so stopping and
starting again with the same paths resumes where the query left off.

* :func:`start_feed_ingest` -- inbound CSV lines to typed orders, each
  distinct record once across all files ever seen (state: the records seen),
  rejected lines to a quarantine table.  Both sinks are Spark's file sink,
  which commits each batch exactly once.
* :func:`start_corrections` -- the winning change per order, kept as
  aggregation state; redelivered events and late older events cannot change
  the winner.  :func:`current_orders` merges the change log onto the base.
* :func:`start_daily_sales` -- running orders and sales per order date,
  counting only rows loaded before midnight UTC eight days after the order.
* :func:`start_customer_last_order` -- each customer's latest order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from grocerlens.functions import utc_midnight_micros
from grocerlens.operators.corrections import CHANGE_OPS, VALUE_COLUMNS, apply_changes, keyed_orders
from grocerlens.sources.feed import parse_feed_lines
from grocerlens.sources.tables import BASE_COLUMNS, CHANGE_EVENTS, FEED_LINES, LOADED_ORDERS, ORDER_FIELDS, read_table, table_path
from grocerlens.streaming.sinks import batch_log_writer, newest_per_key, read_batch_log

CHANGE_LOG = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
    ]
    + ORDER_FIELDS.fields[1:]
)
DAILY_SALES = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("sales", T.DecimalType(38, 2)),
    ]
)
LAST_ORDER = T.StructType(
    [T.StructField("customer_name", T.StringType()), T.StructField("last_order_date", T.DateType())]
)


#: Bytes of files that a batch of the feed takes, about; a larger file is a batch of its own.
FEED_BATCH_BYTES = 256 << 20


def table_landing(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path pattern under which a table's files can be streamed, be it one file or a folder of them.

    Spark streams single files only through a pattern, so the path's last letter is
    written as one.  A table that isn't there is an error.
    """
    read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_source(
    spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None, bytes_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(landing)


def trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_feed_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest feed files from ``landing``: typed orders to ``output/orders``, rejects to ``output/quarantine``.

    Every batch looks through all state partitions, each of which reports to the
    driver.  So batches are cut by size, unless ``files_per_batch`` is given: many
    small files take no more of them than a few large ones.
    """
    parsed = parse_feed_lines(stream_source(spark, landing, FEED_LINES, files_per_batch, FEED_BATCH_BYTES))
    accepted = parsed.where(F.col("reason").isNull()).select(*BASE_COLUMNS).dropDuplicates(BASE_COLUMNS)
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    orders = trigger(
        accepted.writeStream.format("parquet")
        .option("path", f"{output}/orders")
        .option("checkpointLocation", f"{checkpoint}/orders"),
        available_now,
    ).start()
    quarantine = trigger(
        rejected.writeStream.format("parquet")
        .option("path", f"{output}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine"),
        available_now,
    ).start()
    return orders, quarantine


def read_ingested_orders(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ORDER_FIELDS).parquet(f"{output}/orders")


def start_corrections(
    spark: SparkSession,
    landing: str,
    log: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the winning change per order id as state; write changed winners to the batch log ``log``."""
    changes = stream_source(spark, landing, CHANGE_EVENTS, files_per_batch).where(F.col("op").isin(*CHANGE_OPS))
    winner = F.max(F.struct("changed_at", "change_id", "op", *VALUE_COLUMNS)).alias("c")
    latest = changes.groupBy("order_id").agg(winner).select("order_id", "c.*")
    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(batch_log_writer(log))
        .option("checkpointLocation", checkpoint)
    )
    return trigger(writer, available_now).start()


def current_orders(loaded: DataFrame, log: str) -> DataFrame:
    """The loaded orders with every change applied so far by :func:`start_corrections`."""
    spark = loaded.sparkSession
    entries = read_batch_log(spark, log, CHANGE_LOG)
    winner = F.max(F.struct("changed_at", "change_id", "op", *VALUE_COLUMNS)).alias("c")
    latest = entries.groupBy("order_id").agg(winner).select("order_id", "c.*")
    return apply_changes(keyed_orders(loaded), latest)


def start_daily_sales(
    spark: SparkSession,
    landing: str,
    log: str,
    checkpoint: str,
    late_days: int = 7,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running orders and sales per order date, ignoring rows loaded more than ``late_days`` late.

    A row counts when it has an order date and was loaded before 00:00 UTC
    of ``order_date + late_days + 1``.  The rule depends only on the row
    itself, so the result does not depend on arrival order or batching.
    """
    orders = stream_source(spark, landing, LOADED_ORDERS, files_per_batch)
    on_time = F.col("order_date").isNotNull() & (
        F.unix_micros("ingested_at") < utc_midnight_micros(F.col("order_date"), late_days + 1)
    )
    daily = (
        orders.where(on_time)
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("sales").cast("decimal(38,2)").alias("sales"))
    )
    writer = daily.writeStream.outputMode("update").foreachBatch(batch_log_writer(log))
    return trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def read_daily_sales(spark: SparkSession, log: str) -> DataFrame:
    return newest_per_key(read_batch_log(spark, log, DAILY_SALES), ["order_date"])


def start_customer_last_order(
    spark: SparkSession,
    landing: str,
    log: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each customer's latest order date as state; a late row with an older date changes nothing."""
    orders = stream_source(spark, landing, LOADED_ORDERS, files_per_batch)
    last = orders.groupBy("customer_name").agg(F.max("order_date").alias("last_order_date"))
    writer = last.writeStream.outputMode("update").foreachBatch(batch_log_writer(log))
    return trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def read_customer_last_order(spark: SparkSession, log: str) -> DataFrame:
    entries = read_batch_log(spark, log, LAST_ORDER)
    return entries.groupBy("customer_name").agg(F.max("last_order_date").alias("last_order_date"))


# Reference SQL (DuckDB): the final result of the daily sales stream, used by the tests.

DAILY_SALES_SQL = """
SELECT order_date, COUNT(*) AS orders, CAST(SUM(sales) AS DECIMAL(38,2)) AS sales
FROM grocery_orders
WHERE order_date IS NOT NULL
  AND ingested_at < CAST(order_date + INTERVAL 8 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY order_date
"""
