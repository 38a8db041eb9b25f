"""Orders whose value or margin is far from what is usual for their sub-category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.functions import profit_margin
from grocerlens.functions.text import folded

_MEASURES = ("sales", "margin")


def usual_ranges(rows: DataFrame, reach: int = 3) -> DataFrame:
    """For each ``sub_category_key``, the lowest and highest usual ``sales`` and ``margin``, as structs of ``low`` and ``high``.

    They lie ``reach`` times the distance of the quartiles beyond them.  Equal values are
    counted together before they are put in order, and quartiles are exact values.
    """
    values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(18,4)").alias("value")) for m in _MEASURES]
    counts = rows.select("sub_category_key", F.inline(F.array(*values))).where("value IS NOT NULL").groupBy("sub_category_key", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("sub_category_key", "measure")
    ranked = counts.withColumn("up_to", F.sum("n").over(group.orderBy("value"))).withColumn("total", F.sum("n").over(group))
    quartiles = ranked.groupBy("sub_category_key", "measure").agg(
        F.min(F.when(4 * F.col("up_to") >= F.col("total"), F.col("value"))).alias("q1"),
        F.min(F.when(4 * F.col("up_to") >= 3 * F.col("total"), F.col("value"))).alias("q3"),
    )
    beyond = F.lit(reach) * (F.col("q3") - F.col("q1"))
    usual = F.struct((F.col("q1") - beyond).alias("low"), (F.col("q3") + beyond).alias("high"))
    return quartiles.groupBy("sub_category_key").agg(*(F.max(F.when(F.col("measure") == m, usual)).alias(f"usual_{m}") for m in _MEASURES))


def order_outliers(df: DataFrame) -> DataFrame:
    """Every order row with unusual sales or an unusual margin, and which of them it is.

    Spellings of a sub-category are merged, and rows without one are a group of their own.
    Repeated rows and rows without an id count like any other.
    """
    keys = df.select("sub_category").distinct().withColumn("sub_category_key", folded("sub_category"))
    rows = df.select("order_id", "sub_category", "sales", profit_margin().alias("margin")).join(keys.where("sub_category IS NOT NULL"), "sub_category", "left")
    ranges = usual_ranges(rows).withColumnRenamed("sub_category_key", "of")
    outside = [
        F.coalesce((F.col(m) < F.col(f"usual_{m}.low")) | (F.col(m) > F.col(f"usual_{m}.high")), F.lit(False)).alias(f"{m}_outlier")
        for m in _MEASURES
    ]
    judged = rows.join(ranges, F.col("sub_category_key").eqNullSafe(F.col("of")))
    return judged.select("order_id", "sub_category_key", *_MEASURES, *outside).where("sales_outlier OR margin_outlier")
