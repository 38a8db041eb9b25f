"""Monthly reports as they were known at the end of each month since.

Orders arrive late and are corrected, so a month's figures depend on when they
were drawn up.  Every version of an order is in force from the month in which it
became known to the month of its next version.  Its values are added to the
report at the first and taken out at the second; running sums over these few
movements give every report at every time, without meeting orders and months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.functions import utc_date
from grocerlens.operators.corrections import CHANGE_OPS, KEYED_ORDERS_SQL, keyed_orders
from grocerlens.session import checkpointed

_VALUES = ("order_date", "sales", "profit")


def _month(at: str) -> Column:
    return F.trunc(utc_date(F.col(at)), "month")


def _versions(loaded: DataFrame, changes: DataFrame) -> DataFrame:
    """What was known of each order from which month on: ``month``, ``values`` (NULL: no order) and ``until``.

    Of several changes in a month the last one counts.  A loaded row counts until
    the first change, and never if that came in the month of its loading or before.
    """
    first = keyed_orders(loaded).select("order_id", _month("ingested_at").alias("month"), F.lit(True).alias("load"), F.struct(*_VALUES).alias("values"))
    valid = changes.where(F.col("op").isin(*CHANGE_OPS))
    last = F.max(F.struct("changed_at", "change_id", "op", F.struct(*_VALUES).alias("values"))).alias("last")
    changed = valid.groupBy("order_id", _month("changed_at").alias("month")).agg(last)
    later = changed.select("order_id", "month", F.lit(False).alias("load"), F.when(F.col("last.op") == "upsert", F.col("last.values")).alias("values"))
    # At most one row for each order and month from here on, so no order is too large for a window.
    order = Window.partitionBy("order_id")
    overtaken = F.col("load") & F.coalesce(F.min(F.when(~F.col("load"), F.col("month"))).over(order) <= F.col("month"), F.lit(False))
    marked = first.unionByName(later).withColumn("overtaken", overtaken)
    following = F.lead(F.struct("overtaken", "month")).over(order.orderBy("overtaken", "month"))
    return marked.select(
        "month",
        F.when(~F.col("overtaken"), F.col("values")).alias("values"),
        F.when(~following["overtaken"], following["month"]).alias("until"),
    )


def orders_as_known(loaded: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders, sales and profit of each order month, as known at the end of each ``known_month``.

    Known months are those in which an order was loaded or changed.  Orders without a
    date form a month of their own; NULL amounts add nothing.
    """
    versions = _versions(loaded, changes)
    there = F.col("values").isNotNull()
    comes = F.struct(F.col("month").alias("known_month"), F.when(there, 1).otherwise(0).alias("sign"))
    goes = F.struct(F.col("until").alias("known_month"), F.when(there, -1).otherwise(0).alias("sign"))
    moves = versions.select("values", F.inline(F.array(comes, goes))).where("known_month IS NOT NULL")
    cell = [F.year("values.order_date").alias("order_year"), F.month("values.order_date").alias("order_month")]
    amounts = [F.sum(F.col("sign") * F.coalesce(F.col(f"values.{m}"), F.lit(0))).cast("decimal(38,2)").alias(m) for m in ("sales", "profit")]
    # A row for each pair of months at most.
    summed = checkpointed(moves.groupBy(*cell, "known_month").agg(F.sum("sign").alias("orders"), *amounts))
    known = summed.select("known_month").distinct()
    steps = Window.partitionBy("order_year", "order_month").orderBy("known_month")
    until = F.coalesce(F.add_months(F.lead("known_month").over(steps), -1), known.select(F.max("known_month")).scalar())
    running = summed.select(
        F.sequence("known_month", until, F.expr("INTERVAL 1 MONTH")).alias("months"),
        "order_year",
        "order_month",
        *(F.sum(m).over(steps).cast(summed.schema[m].dataType).alias(m) for m in ("orders", "sales", "profit")),
    )
    reports = running.where("orders > 0").select(F.explode("months").alias("known_month"), "order_year", "order_month", "orders", "sales", "profit")
    return reports.join(known, "known_month", "left_semi")


# Reference SQL (DuckDB): every order looked up at the end of every month, used by the tests.

ORDERS_AS_KNOWN_SQL = f"""
WITH b AS ({KEYED_ORDERS_SQL}),
c AS (SELECT DISTINCT * FROM order_corrections WHERE op IN ('upsert', 'delete')),
known AS (SELECT DISTINCT CAST(date_trunc('month', t) AS DATE) AS known_month
          FROM (SELECT ingested_at AS t FROM b UNION ALL SELECT changed_at FROM c)),
v AS (SELECT order_id, 0 AS phase, ingested_at AS t, NULL::BIGINT AS change_id, 'upsert' AS op, order_date, sales, profit FROM b
      UNION ALL SELECT order_id, 1, changed_at, change_id, op, order_date, sales, profit FROM c),
r AS (SELECT known_month, v.*, ROW_NUMBER() OVER (PARTITION BY known_month, order_id ORDER BY phase DESC, t DESC, change_id DESC) AS rn
      FROM known JOIN v ON CAST(v.t AS TIMESTAMP) < known_month + INTERVAL 1 MONTH)
SELECT known_month, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       COUNT(*) AS orders, CAST(COALESCE(SUM(sales), 0) AS DECIMAL(38,2)) AS sales, CAST(COALESCE(SUM(profit), 0) AS DECIMAL(38,2)) AS profit
FROM r WHERE rn = 1 AND op = 'upsert' GROUP BY ALL
"""
