"""How many different customers ordered in any range of days, cities and categories, from a stored summary.

The summary holds a HyperLogLog sketch of the customers of each city and category, for
every day and for every calendar month.  Sketches merge, and a customer who is in one
already changes nothing.  So new orders are added by appending their own sketches,
without a look at earlier orders or at the summary, and adding the same orders again,
after a failure for instance, is harmless.  Orders can't be taken out again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.functions.text import fold_text, folded_spellings

#: Two to this power registers: a standard error of 1.6 %, and 4 kB at most for a sketch.
LOG_REGISTERS = 12

_KEYS = {"customer_name": "customer_key", "city": "city_key", "category": "category_key"}


def customer_sketches(df: DataFrame) -> DataFrame:
    """``span`` (day or month), its first day ``starts``, ``city_key``, ``category_key`` and the sketch ``customers``.

    Rows without a date or one of the keys are left out.
    """
    bought = df.where("order_date IS NOT NULL").select("order_date", *_KEYS).distinct()
    for column, key in _KEYS.items():
        bought = bought.join(folded_spellings(df, column, key), column)
    day = F.struct(F.lit("day").alias("span"), F.col("order_date").alias("starts"))
    spans = F.inline(F.array(day, F.struct(F.lit("month").alias("span"), _month("order_date").alias("starts"))))
    return (
        bought.select(*_KEYS.values(), spans)
        .groupBy("span", "starts", "city_key", "category_key")
        .agg(F.hll_sketch_agg("customer_key", LOG_REGISTERS).alias("customers"))
    )


def add_to_summary(new_orders: DataFrame, folder: str, start_anew: bool = False) -> None:
    """Add ``new_orders`` of any days to the summary in ``folder``, or replace it by one of these orders alone."""
    customer_sketches(new_orders).write.mode("overwrite" if start_anew else "append").partitionBy("span").parquet(folder)


def _month(day: str | Column) -> Column:
    return F.trunc(day, "month")


def _span_of(day: Column) -> Column:
    """The stored span that covers ``day``: its month if the period holds all of it, else the day."""
    whole = (_month(day) >= F.col("first_day")) & (F.last_day(day) <= F.col("last_day"))
    return F.struct(F.when(whole, "month").otherwise("day").alias("span"), F.when(whole, _month(day)).otherwise(day).alias("starts"))


def customers_in_periods(
    summary: DataFrame, periods: DataFrame, cities: Iterable[str] | None = None, categories: Iterable[str] | None = None
) -> DataFrame:
    """Estimated different customers of each period from ``first_day`` to ``last_day``, by city and category.

    Further rows have ``city_key`` NULL for all cities together, ``category_key`` NULL
    for all categories, or both.  ``cities`` and ``categories``, in any spelling, narrow what
    is counted.  A period reads the sketches of its whole months and of the days left at either end.
    """
    for key, wanted in (("city_key", cities), ("category_key", categories)):
        if wanted is not None:
            summary = summary.where(F.col(key).isin([fold_text(name) for name in wanted]))
    spans = F.array_distinct(F.transform(F.sequence("first_day", "last_day"), _span_of))
    needed = periods.where("first_day <= last_day").distinct().select("first_day", "last_day", F.inline(spans))
    period, cell = ["first_day", "last_day"], ["city_key", "category_key"]
    merged = F.hll_union_agg("customers").alias("customers")
    cells = summary.join(needed, ["span", "starts"]).groupBy(*period, *cell).agg(merged)
    levels = [[*period, *cell], [*period, "city_key"], [*period, "category_key"], period]
    totals = cells.groupingSets([[F.col(c) for c in level] for level in levels], *period, *cell).agg(merged)
    return totals.select(*period, *cell, F.hll_sketch_estimate("customers").cast("double").alias("customers"))


def yearly_customers_by_month(summary: DataFrame, days: int = 365) -> DataFrame:
    """Different customers of the ``days`` up to the end of each month that has an order: ``month_end``, keys and ``customers``."""
    ends = summary.where("span = 'month'").select(F.last_day("starts").alias("last_day")).distinct()
    periods = ends.select(F.date_sub("last_day", days - 1).alias("first_day"), "last_day")
    return customers_in_periods(summary, periods).select(F.col("last_day").alias("month_end"), "city_key", "category_key", "customers")
