"""How each day's order corrections move the monthly figures of every city.

A change takes an order's former values out of their month and city and adds the new
ones to theirs.  Of several changes of an order on one day only the last matters, since
what the others add they also take out again.  Stored totals are brought up to date by
adding these movements, without another pass over the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grocerlens.functions import utc_date
from grocerlens.operators.corrections import CHANGE_OPS, KEYED_ORDERS_SQL, keyed_orders

_VALUES = ("order_date", "city", "sales", "profit")
_CELL = ("order_year", "order_month", "city")
_MEASURES = ("orders", "sales", "profit")


def _summed(signed: DataFrame, *keys: str) -> DataFrame:
    """Signed sums of ``values`` for each month, city and further key; NULL amounts add nothing."""
    cell = [F.year("values.order_date").alias("order_year"), F.month("values.order_date").alias("order_month"), F.col("values.city").alias("city")]
    amounts = [F.sum(F.col("sign") * F.coalesce(F.col(f"values.{m}"), F.lit(0))).cast("decimal(38,2)").alias(m) for m in _MEASURES[1:]]
    return signed.groupBy(*keys, *cell).agg(F.sum("sign").cast("long").alias("orders"), *amounts)


def city_month_totals(orders: DataFrame) -> DataFrame:
    """Orders, sales and profit of each month and city, as stored; ``orders`` has a row for each order."""
    return _summed(orders.select(F.lit(1).alias("sign"), F.struct(*_VALUES).alias("values")))


def report_deltas(loaded: DataFrame, changes: DataFrame) -> DataFrame:
    """What the changes of each UTC day add to the orders, sales and profit of each month and city.

    Changes follow the loaded row by ``changed_at``, then ``change_id``.  Movements that
    come to nothing are left out; NULL dates and cities form groups of their own.
    """
    first = keyed_orders(loaded).select("order_id", F.lit(None).cast("date").alias("change_date"), F.struct(*_VALUES).alias("values"))
    valid = changes.where(F.col("op").isin(*CHANGE_OPS))
    last = F.max(F.struct("changed_at", "change_id", "op", F.struct(*_VALUES).alias("values"))).alias("last")
    daily = valid.groupBy("order_id", utc_date(F.col("changed_at")).alias("change_date")).agg(last)
    later = daily.select("order_id", "change_date", F.when(F.col("last.op") == "upsert", F.col("last.values")).alias("values"))
    # The loaded row has no change date and comes first; an order has at most one row a day.
    before = F.lag("values").over(Window.partitionBy("order_id").orderBy(F.asc_nulls_first("change_date")))
    steps = first.unionByName(later).withColumn("before", before).where("change_date IS NOT NULL")
    moves = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("values")), F.struct(F.lit(1).alias("sign"), F.col("values")))
    deltas = _summed(steps.select("change_date", F.inline(moves)).where("values IS NOT NULL"), "change_date")
    moved = deltas.where("orders <> 0 OR sales <> 0 OR profit <> 0")
    return moved.select("change_date", *_CELL, *(F.col(m).alias(f"{m}_delta") for m in _MEASURES))


def update_totals(deltas: DataFrame, folder: str) -> DataFrame:
    """Store ``deltas`` by month and write ``folder/current``: the totals in ``folder/loaded`` with all stored deltas added.

    A month that is stored again replaces itself, so ``deltas`` must hold whole months
    of changes, and a rerun with the same changes changes nothing.  ``current`` is made from the other two alone; a run that fails
    while writing it is repaired by the next one.
    """
    spark: SparkSession = deltas.sparkSession
    by_month = deltas.withColumn("change_month", F.date_format("change_date", "yyyy-MM")).repartition("change_month")
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("change_month").parquet(f"{folder}/deltas")
    moves = spark.read.schema(deltas.schema).parquet(f"{folder}/deltas").select(*_CELL, *(F.col(f"{m}_delta").alias(m) for m in _MEASURES))
    both = spark.read.parquet(f"{folder}/loaded").unionByName(moves)
    sums = [F.sum(m).cast("long" if m == "orders" else "decimal(38,2)").alias(m) for m in _MEASURES]
    both.groupBy(*_CELL).agg(*sums).where("orders <> 0").write.mode("overwrite").parquet(f"{folder}/current")
    return spark.read.parquet(f"{folder}/current")


# Reference SQL (DuckDB): every single change with the version before it, used by the tests.

REPORT_DELTAS_SQL = f"""
WITH b AS ({KEYED_ORDERS_SQL}),
v AS (SELECT order_id, 0 AS phase, NULL::TIMESTAMPTZ AS t, NULL::BIGINT AS change_id, 'upsert' AS op, order_date, city, sales, profit FROM b
      UNION ALL
      SELECT order_id, 1, changed_at, change_id, op, order_date, city, sales, profit
      FROM (SELECT DISTINCT * FROM order_corrections WHERE op IN ('upsert', 'delete'))),
s AS (SELECT *, LAG(op) OVER w AS old_op, LAG(order_date) OVER w AS old_date, LAG(city) OVER w AS old_city,
             LAG(sales) OVER w AS old_sales, LAG(profit) OVER w AS old_profit
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY phase, t, change_id)),
m AS (SELECT CAST(t AS DATE) AS change_date, order_date, city, 1 AS sign, sales, profit FROM s WHERE phase = 1 AND op = 'upsert'
      UNION ALL
      SELECT CAST(t AS DATE), old_date, old_city, -1, -old_sales, -old_profit FROM s WHERE phase = 1 AND old_op = 'upsert')
SELECT change_date, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month, city,
       CAST(SUM(sign) AS BIGINT) AS orders_delta, CAST(COALESCE(SUM(sales), 0) AS DECIMAL(38,2)) AS sales_delta,
       CAST(COALESCE(SUM(profit), 0) AS DECIMAL(38,2)) AS profit_delta
FROM m GROUP BY ALL HAVING orders_delta <> 0 OR sales_delta <> 0 OR profit_delta <> 0
"""
