"""Monthly sales forecast per category for stock-up planning.

Seasonal naive with trend: the forecast for a month is the category's sales
in the same month one year earlier, scaled by the category's growth over the
last twelve months against the twelve before them.  Sales are strongly
seasonal (the last quarter is the busiest) and grow year on year, which this
model captures with two aggregates per category and no per-row Python.
The series are one row per category and month, so every step after the
first aggregation touches a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.functions import dec
from grocerlens.functions.text import folded


def _months_between(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def monthly_category_sales(df: DataFrame) -> DataFrame:
    """Sales per category and calendar month (``month`` is the first day of the month)."""
    return (
        df.where(F.col("order_date").isNotNull())
        .groupBy("category", F.trunc("order_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,2)").alias("sales"))
    )


def monthly_sales_forecast(df: DataFrame, horizon: int = 3, through: str | None = None) -> DataFrame:
    """Forecast the ``horizon`` months after the last observed month, per category.

    ``through`` (``YYYY-MM-DD``) cuts the history at that date, which is how
    the forecast is back-tested against months it did not see.  Spellings that
    differ in case, accents or spacing are one category, named by its most
    frequent spelling; orders without a category are one of their own.

    The basis of a forecast is the latest year's sales in the same calendar
    month.  A category without sales in that month takes its mean over the
    months since it began, a year at most.  Growth compares a category's last
    twelve months with the twelve before, or is 1 where there is no full second
    year.  Output: ``category``, ``forecast_month``, ``forecast_sales``,
    ``same_month_last_year`` (the basis) and ``growth_ratio``, applied once for
    each year ahead.
    """
    history = df if through is None else df.where(F.col("order_date") <= F.lit(through).cast("date"))
    spelled = monthly_category_sales(history)
    monthly = _folded_categories(spelled)
    last = spelled.select(F.max("month")).scalar()
    age = _months_between(last, F.col("month"))
    # One row per category with its last year by calendar month: at most twelve entries.
    by_month = F.map_from_entries(F.collect_list(F.when(age < 12, F.struct(F.month("month"), "sales"))))
    trend = monthly.groupBy("category").agg(
        F.sum(F.when(age < 12, F.col("sales"))).alias("_recent"),
        F.sum(F.when(age.between(12, 23), F.col("sales"))).alias("_before"),
        F.least(F.max(age) + 1, F.lit(12)).alias("_months"),
        F.max(age).alias("_oldest"),
        by_month.alias("_by_month"),
    )
    growth = F.when(F.col("_oldest") >= 23, F.try_divide(F.col("_recent"), F.col("_before")))
    ahead = trend.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_ahead"))
    month = F.add_months(last, F.col("_ahead"))
    same_month = F.try_element_at("_by_month", F.month(month))
    mean = F.coalesce("_recent", dec(0)) / F.col("_months")
    basis = F.coalesce(F.when(same_month != 0, same_month), mean).cast("decimal(38,2)")
    ratio = F.coalesce(growth, dec(1)).cast("decimal(38,6)")
    years = F.ceil(F.col("_ahead") / 12)
    return ahead.select(
        "category",
        month.alias("forecast_month"),
        F.round(basis * F.pow(ratio.cast("double"), years), 2).cast("decimal(38,2)").alias("forecast_sales"),
        basis.alias("same_month_last_year"),
        ratio.alias("growth_ratio"),
    )


def _folded_categories(monthly: DataFrame) -> DataFrame:
    """Monthly sales with the spellings of a category added up under the one that sells most."""
    spellings = monthly.groupBy("category").agg(F.sum("sales").alias("_sold")).withColumn("_key", folded("category"))
    names = spellings.groupBy("_key").agg(F.max_by("category", F.struct("_sold", "category")).alias("_name"))
    named = spellings.join(names, spellings["_key"].eqNullSafe(names["_key"])).select(F.col("category").alias("_spelling"), "_name")
    joined = monthly.join(named, monthly["category"].eqNullSafe(named["_spelling"]))
    return joined.groupBy(F.col("_name").alias("category"), "month").agg(F.sum("sales").cast("decimal(38,2)").alias("sales"))
