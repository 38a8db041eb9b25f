"""Match orders with the lines of their baskets while both arrive.

An order may come long before its lines or after them, and either may be sent again.
So each batch only notes what it has seen of every order and line, in a form that can
be added up in any order: the smallest and largest amount, and whether one was missing.
Matching is then a matter of reading these notes, at any time, and no state has to wait
for a partner that may never come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from grocerlens.sources.tables import LOADED_ORDERS
from grocerlens.streaming.jobs import stream_source, trigger
from grocerlens.streaming.sinks import batch_log_writer, read_batch_log

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("amount", T.DecimalType(10, 2)),
    ]
)
_NOTES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("is_line", T.BooleanType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("low", T.DecimalType(10, 2)),
        T.StructField("high", T.DecimalType(10, 2)),
        T.StructField("missing", T.BooleanType()),
    ]
)


def _noted(seen: DataFrame) -> DataFrame:
    """One note for each order and each line."""
    return seen.groupBy("order_id", "is_line", "line_no").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.max("missing").alias("missing")
    )


def start_order_lines(
    spark: SparkSession,
    orders_landing: str,
    lines_landing: str,
    log: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Note orders and lines as they arrive in the batch log ``log``; rows without an order id are left out."""
    orders = stream_source(spark, orders_landing, LOADED_ORDERS, files_per_batch)
    lines = stream_source(spark, lines_landing, ORDER_LINES, files_per_batch)
    both = orders.select("order_id", F.lit(False).alias("is_line"), F.lit(None).cast("long").alias("line_no"), F.col("sales").alias("amount")).unionByName(
        lines.select("order_id", F.lit(True).alias("is_line"), "line_no", "amount")
    )
    amount = F.col("amount")
    seen = both.where("order_id IS NOT NULL").select(
        "order_id", "is_line", "line_no", amount.alias("low"), amount.alias("high"), amount.isNull().alias("missing")
    )
    write = batch_log_writer(log)
    writer = seen.writeStream.foreachBatch(lambda batch, number: write(_noted(batch), number)).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def read_order_lines(spark: SparkSession, log: str) -> DataFrame:
    """How each order and its lines stand so far.

    ``lines`` and ``lines_amount`` count and add up its different lines, ``sales`` is
    the order's value if all its rows agree on one, ``difference`` what the lines have
    more.  Amounts are NULL where one is missing.  ``status`` is ``no order``,
    ``no lines``, ``unchecked`` (without a difference), ``equal`` or ``different``.
    """
    notes = _noted(read_batch_log(spark, log, _NOTES))
    line = F.col("is_line")
    whole = F.count_if(line & F.col("missing")) == 0
    agreed = F.max(F.when(~line & ~F.col("missing") & (F.col("low") == F.col("high")), F.col("low")))
    orders = notes.groupBy("order_id").agg(
        F.count_if(line).alias("lines"),
        F.when(whole, F.sum(F.when(line, F.col("low")))).cast("decimal(38,2)").alias("lines_amount"),
        agreed.alias("sales"),
        (F.count_if(~line) > 0).alias("_ordered"),
    )
    difference = (F.col("lines_amount") - F.col("sales")).cast("decimal(38,2)")
    status = (
        F.when(~F.col("_ordered"), "no order")
        .when(F.col("lines") == 0, "no lines")
        .when(F.col("difference").isNull(), "unchecked")
        .when(F.col("difference") == 0, "equal")
        .otherwise("different")
    )
    return orders.withColumn("difference", difference).select("order_id", "lines", "lines_amount", "sales", "difference", status.alias("status"))


# Reference SQL (DuckDB): the final result over both whole tables, used by the tests.

ORDER_LINES_SQL = """
WITH o AS (SELECT order_id, CASE WHEN COUNT(*) = COUNT(sales) AND MIN(sales) = MAX(sales) THEN MIN(sales) END AS sales
           FROM grocery_orders WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT order_id, COUNT(*) AS lines, CASE WHEN COUNT(*) = COUNT(amount) THEN SUM(amount) END AS lines_amount
      FROM (SELECT DISTINCT order_id, line_no, amount FROM order_items) GROUP BY order_id),
m AS (SELECT COALESCE(o.order_id, l.order_id) AS order_id, COALESCE(lines, 0) AS lines, CAST(lines_amount AS DECIMAL(38,2)) AS lines_amount,
             sales, CAST(lines_amount - sales AS DECIMAL(38,2)) AS difference, o.order_id AS o, l.order_id AS l
      FROM o FULL JOIN l ON o.order_id = l.order_id)
SELECT order_id, lines, lines_amount, sales, difference,
       CASE WHEN o IS NULL THEN 'no order' WHEN l IS NULL THEN 'no lines' WHEN difference IS NULL THEN 'unchecked'
            WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM m
"""
