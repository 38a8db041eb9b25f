"""Approximate answers with bounded error, for dashboards that need them fast.

* distinct customers: HyperLogLog++ (``approx_count_distinct``).  Sketches
  merge in any order, so the estimate does not depend on how rows are split.
* sales quartiles: Spark's Greenwald-Khanna based ``percentile_approx``,
  whose rank error is at most ``N / accuracy``; every answer is a value
  present in the data.
* heavy-hitter customers: exact grouped counts.  The group-by combines rows
  in each task before the shuffle (a hot customer costs one partial row per
  task), which makes an exact count as cheap as a count-min sketch would be
  and removes the sketch's over-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_customers(df: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """Estimated number of distinct non-NULL customer names; ``relative_sd`` is the standard error."""
    return df.agg(F.approx_count_distinct("customer_name", rsd=relative_sd).cast("double").alias("approx_customers"))


def approx_sales_quartiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """First quartile, median and third quartile of non-NULL sales, within ``1/accuracy`` of the rank."""
    q = F.percentile_approx("sales", [0.25, 0.5, 0.75], accuracy)
    return df.agg(q.alias("q")).select(
        F.col("q")[0].cast("decimal(10,2)").alias("q1_sales"),
        F.col("q")[1].cast("decimal(10,2)").alias("median_sales"),
        F.col("q")[2].cast("decimal(10,2)").alias("q3_sales"),
    )


def approx_top_customers(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all order rows, with their row counts."""
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = df.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return (
        counts.where(F.col("orders") >= F.lit(share) * total)
        .select("customer_name", F.col("orders").cast("double").alias("orders"))
        .orderBy(F.col("orders").desc(), "customer_name")
    )
