"""How likely each customer is to order again soon, for choosing whom to contact.

The estimate is learned from the past of the same table: customers as they
stood on earlier days, and whether they ordered within the days that followed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.functions.text import folded
from grocerlens.session import checkpointed

_MEASURES = ["recency", "orders", "recent_orders"]


def customer_standing(df: DataFrame, days: list[dt.date], horizon_days: int) -> DataFrame:
    """Each customer as they stood on each of ``days`` on which they had ordered before.

    ``recency``, ``orders`` and ``recent_orders`` rest on orders up to that day,
    ``returned`` on those of the ``horizon_days`` after it.
    """
    day, placed = F.col("day"), F.col("order_date")
    dated = df.where("customer_name IS NOT NULL AND order_date IS NOT NULL")
    seen = dated.select("customer_name", "order_date", F.explode(F.array(*map(F.lit, days))).alias("day"))
    spellings = (
        seen.where(placed <= F.date_add(day, horizon_days))
        .groupBy("customer_name", "day")
        .agg(
            F.max(F.when(placed <= day, placed)).alias("last"),
            F.count_if(placed <= day).alias("orders"),
            F.count_if((placed <= day) & (placed > F.date_sub(day, horizon_days))).alias("recent_orders"),
            F.max(placed > day).alias("returned"),
        )
    )
    return (
        spellings.withColumn("customer_key", folded("customer_name"))
        .where("customer_key <> ''")
        .groupBy("customer_key", "day")
        .agg(
            F.datediff(day, F.max("last")).alias("recency"),
            F.sum("orders").alias("orders"),
            F.sum("recent_orders").alias("recent_orders"),
            F.max("returned").alias("returned"),
        )
        .where("orders > 0")
    )


def _step(measure: str) -> Column:
    """A measure on a logarithmic scale, in steps of a half."""
    return (F.round(2 * F.log2(F.col(measure) + 1)) / 2).alias(measure)


def customer_return_scores(df: DataFrame, horizon_days: int = 90, as_of: dt.date | None = None, past_days: int = 4) -> DataFrame:
    """``customer_key``, ``return_probability`` and ``returned`` of every customer with an order up to ``as_of``.

    ``as_of`` is by default ``horizon_days`` before the latest order, so that the
    outcome (``returned``) is known.  The probability is a logistic regression on
    recency and numbers of orders, learned on ``past_days`` earlier days, each
    ``horizon_days`` before the next, so it rests on nothing later than ``as_of``.
    Spellings of a name that differ in case, accents or spacing are one customer.
    """
    if as_of is None:
        latest = df.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
        as_of = latest - dt.timedelta(days=horizon_days)
    days = [as_of - dt.timedelta(days=horizon_days * k) for k in range(past_days + 1)]
    standing = checkpointed(customer_standing(df, days, horizon_days).select("customer_key", "day", "returned", *map(_step, _MEASURES)))
    # Customers who stood alike are one weighted row: few rows whatever the number of customers, and in
    # one fixed order, so that the same past gives the same model to the last digit.
    past = standing.where(F.col("day") < as_of).groupBy("returned", *_MEASURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # Half a customer of either outcome, so that there is always something of both to learn from.
    prior = df.sparkSession.createDataFrame([(r, 0.0, 0.0, 0.0, 0.5) for r in (False, True)], past.schema)
    rows = past.unionByName(prior).withColumn("label", F.col("returned").cast("double"))
    vectors = VectorAssembler(inputCols=_MEASURES, outputCol="features")
    sample = vectors.transform(rows.coalesce(1).sortWithinPartitions("returned", *_MEASURES, "weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(sample)
    scored = model.transform(vectors.transform(standing.where(F.col("day") == as_of)))
    return scored.select("customer_key", vector_to_array("probability")[1].alias("return_probability"), "returned")
