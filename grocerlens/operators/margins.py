"""Margin distribution and discount-tier reports.

A discount tier is ``floor(discount * 10) / 10`` as an exact one-place
decimal: 0.0 holds discounts from 0 up to (not including) 0.1, and so on;
negative discounts floor down and a NULL discount is its own tier.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.functions import dec, discount_tier, exact_ratio, profit_margin, rounded, rounded_mean

from grocerlens.functions.text import folded
from grocerlens.functions.duckdb_sql import ORDERS_WITH_MARGIN, TIER_SQL, exact_ratio_sql, mean_sql, round_sql

Number = int | Decimal


def margin_histogram(df: DataFrame, places: int = 1) -> DataFrame:
    """Orders and mean order value per margin bucket (margin rounded to ``places``)."""
    margin = profit_margin()
    return (
        df.select(margin.alias("m"), "sales")
        .where(F.col("m").isNotNull())
        .groupBy(rounded(F.col("m"), places).alias("margin_bucket"))
        .agg(F.count(F.lit(1)).alias("order_count"), rounded_mean("sales", 0).alias("avg_order_value"))
        .orderBy("margin_bucket")
    )


def _by_tier(df: DataFrame, name: str = "discount_bucket") -> DataFrame:
    return df.select(discount_tier().alias(name), profit_margin().alias("m"), "sales")


def discount_margin_range(df: DataFrame) -> DataFrame:
    """Per discount tier: orders and the mean, smallest and largest margin (one place)."""
    return (
        _by_tier(df)
        .groupBy("discount_bucket")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded_mean("m", 1).alias("avg_margin_pct"),
            rounded(F.min("m"), 1).alias("min_margin"),
            rounded(F.max("m"), 1).alias("max_margin"),
        )
        .orderBy(F.col("discount_bucket").asc_nulls_first())
    )


def discount_margin(df: DataFrame) -> DataFrame:
    """Per discount tier: mean margin (one place) and orders."""
    return (
        _by_tier(df)
        .groupBy("discount_bucket")
        .agg(rounded_mean("m", 1).alias("avg_margin"), F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("discount_bucket").asc_nulls_first())
    )


def discount_ticket(df: DataFrame) -> DataFrame:
    """Per discount tier: mean margin (eight places), mean ticket size (six places) and orders."""
    return (
        _by_tier(df, "discount_range")
        .groupBy("discount_range")
        .agg(
            rounded_mean("m", 8).alias("avg_margin"),
            rounded_mean("sales", 6).alias("avg_ticket"),
            F.count(F.lit(1)).alias("orders"),
        )
        .orderBy(F.col("discount_range").asc_nulls_first())
    )


def discount_tier_elasticity(df: DataFrame) -> DataFrame:
    """Per category and discount tier: how volume, ticket and margin move with deeper discounts.

    ``orders`` and ``order_share_pct`` (the tier's share of the category's
    orders, one place) show whether a tier draws volume; ``avg_ticket`` (two
    places) and ``avg_margin`` (one place) what each order is worth;
    ``total_profit`` (whole) and ``profit_per_order`` (two places, over all the
    tier's orders) whether the extra volume pays for the margin given up.
    Rows by category, then tier, NULLs first.  The fact table is aggregated
    once to (category, tier) cells; category totals are a window over those
    few cells.
    """
    cells = (
        df.select("category", discount_tier().alias("discount_tier"), profit_margin().alias("m"), "sales", "profit")
        .groupBy("category", "discount_tier")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("sales").alias("_sales"),
            F.count("sales").alias("_sales_n"),
            F.sum("m").alias("_m"),
            F.count("m").alias("_m_n"),
            F.sum("profit").alias("_profit"),
        )
    )
    category_orders = F.sum("orders").over(Window.partitionBy("category"))
    return cells.select(
        "category",
        "discount_tier",
        "orders",
        exact_ratio(F.col("orders") * 100, category_orders, 1).alias("order_share_pct"),
        exact_ratio(F.col("_sales"), F.col("_sales_n"), 2).alias("avg_ticket"),
        exact_ratio(F.col("_m"), F.col("_m_n"), 1).alias("avg_margin"),
        rounded(F.col("_profit"), 0).alias("total_profit"),
        exact_ratio(F.col("_profit"), F.col("orders"), 2).alias("profit_per_order"),
    ).orderBy(F.col("category").asc_nulls_first(), F.col("discount_tier").asc_nulls_first())


def low_margin_health(df: DataFrame, threshold: Number = 12) -> DataFrame:
    """Over orders whose margin is below ``threshold``: their mean and worst margin and their count."""
    low = df.select(profit_margin().alias("m")).where(F.col("m") < dec(threshold))
    return low.agg(
        rounded_mean("m", 1).alias("avg_margin_all"),
        rounded(F.min("m"), 1).alias("worst_single_order"),
        F.count(F.lit(1)).alias("orders_below_12pct"),
    )


def overall_margin(df: DataFrame) -> DataFrame:
    """The mean margin over all orders (one place)."""
    return df.agg(rounded_mean(profit_margin(), 1).alias("overall_avg_margin"))


def discount_pilot(df: DataFrame) -> DataFrame:
    """Per category, the 35% discount tier (35 to below 40) beside the 30% tier (30 to below 35).

    For each tier: orders, mean margin and the share of orders at a loss.
    ``change_error`` is the standard error of the difference in mean margin, to
    tell a real change from chance.  Spellings of a category that differ in case,
    accents or spacing are one; orders without a category are one group.
    """
    spellings = df.select("category").distinct().withColumn("category_key", folded("category"))
    named = spellings.withColumnRenamed("category", "_spelling")
    tier = F.expr("CASE WHEN discount >= 0.30 AND discount < 0.35 THEN 30 WHEN discount >= 0.35 AND discount < 0.40 THEN 35 END")
    margin = F.when(F.col("sales") != 0, F.col("profit").cast("double") / F.col("sales").cast("double") * 100)
    rows = df.select("category", tier.alias("_tier"), margin.alias("_margin"), "profit").where("_tier IS NOT NULL")
    keyed = rows.join(named, rows["category"].eqNullSafe(named["_spelling"]))
    measures, errors = [], []
    for number in (30, 35):
        here = F.col("_tier") == number
        loss = F.when(here & F.col("profit").isNotNull(), (F.col("profit") < 0).cast("int"))
        of_tier = F.when(here, F.col("_margin"))
        measures += [
            F.count_if(here).alias(f"orders_{number}"),
            F.avg(of_tier).alias(f"margin_{number}"),
            F.avg(loss).alias(f"loss_share_{number}"),
        ]
        errors.append(F.when(F.count(of_tier) > 1, F.var_samp(of_tier) / F.count(of_tier)))
    found = keyed.groupBy("category_key").agg(*measures, F.sqrt(errors[0] + errors[1]).alias("change_error"))
    order = [f"{measure}_{number}" for measure in ("orders", "margin", "loss_share") for number in (30, 35)]
    return found.select("category_key", *order, "change_error")


def discount_erosion(df: DataFrame, drop_pct: Number = 20) -> DataFrame:
    """Discount tiers whose exact mean margin is more than ``drop_pct`` percent below the overall mean.

    The overall mean comes from a window over the few tier totals, so the
    orders are read once, and the comparison ``tier_sum / tier_n < overall_sum / overall_n * (1 - drop_pct/100)``
    is evaluated by cross-multiplying exact decimals.
    """
    tiers = (
        _by_tier(df)
        .groupBy("discount_bucket")
        .agg(
            F.sum("m").alias("_s"),
            F.count("m").alias("_n"),
            rounded_mean("m", 1).alias("avg_margin"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    everything = Window.partitionBy(F.lit(0))
    tiers = tiers.withColumns({"_all_s": F.sum("_s").over(everything), "_all_n": F.sum("_n").over(everything)})
    total_s, total_n = F.col("_all_s"), F.col("_all_n")
    keep_fraction = dec(100) - dec(drop_pct)
    eroded = (F.col("_n") > 0) & (
        F.col("_s") * total_n * dec(100) < keep_fraction * total_s * F.col("_n")
    )
    return (
        tiers.where(eroded)
        .select(
            "discount_bucket",
            "avg_margin",
            exact_ratio(total_s, total_n, 1).alias("overall_avg_margin"),
            "orders",
        )
        .orderBy(F.col("discount_bucket").asc_nulls_first())
    )


# Reference SQL (DuckDB) stating what each report returns, used by the tests.

_O = f"WITH o AS (SELECT *, {TIER_SQL} AS tier FROM ({ORDERS_WITH_MARGIN}))"

MARGIN_HISTOGRAM_SQL = f"""{_O}
SELECT {round_sql("margin", 1)} AS margin_bucket, COUNT(*) AS order_count, {mean_sql("sales", 2, 0)} AS avg_order_value
FROM o WHERE margin IS NOT NULL GROUP BY 1
"""

DISCOUNT_MARGIN_RANGE_SQL = f"""{_O}
SELECT tier AS discount_bucket, COUNT(*) AS orders, {mean_sql("margin", 4, 1)} AS avg_margin_pct,
       {round_sql("MIN(margin)", 1)} AS min_margin, {round_sql("MAX(margin)", 1)} AS max_margin
FROM o GROUP BY tier
"""

DISCOUNT_MARGIN_SQL = f"""{_O}
SELECT tier AS discount_bucket, {mean_sql("margin", 4, 1)} AS avg_margin, COUNT(*) AS orders FROM o GROUP BY tier
"""

DISCOUNT_TICKET_SQL = f"""{_O}
SELECT tier AS discount_range, {mean_sql("margin", 4, 8)} AS avg_margin, {mean_sql("sales", 2, 6)} AS avg_ticket,
       COUNT(*) AS orders
FROM o GROUP BY tier
"""

LOW_MARGIN_HEALTH_SQL = f"""{_O}
SELECT {mean_sql("margin", 4, 1)} AS avg_margin_all, {round_sql("MIN(margin)", 1)} AS worst_single_order,
       COUNT(*) AS orders_below_12pct
FROM o WHERE margin < 12
"""

OVERALL_MARGIN_SQL = f"""{_O}
SELECT {mean_sql("margin", 4, 1)} AS overall_avg_margin FROM o
"""

DISCOUNT_EROSION_SQL = f"""{_O},
t AS (SELECT tier, SUM(margin) AS s, COUNT(margin) AS n, {mean_sql("margin", 4, 1)} AS avg_margin, COUNT(*) AS orders
      FROM o GROUP BY tier),
a AS (SELECT SUM(margin) AS s, COUNT(margin) AS n, {mean_sql("margin", 4, 1)} AS overall FROM o)
SELECT t.tier AS discount_bucket, t.avg_margin, a.overall AS overall_avg_margin, t.orders
FROM t, a
WHERE t.n > 0 AND CAST(t.s * 10000 AS HUGEINT) * a.n * 100 < 80 * CAST(a.s * 10000 AS HUGEINT) * t.n
"""

DISCOUNT_TIER_ELASTICITY_SQL = f"""{_O},
c AS (SELECT category, tier, COUNT(*) AS orders, SUM(profit) AS p FROM o GROUP BY category, tier)
SELECT c.category, c.tier AS discount_tier, c.orders,
       {exact_ratio_sql("c.orders * 100", "SUM(c.orders) OVER (PARTITION BY c.category)", 0, 0, 1)} AS order_share_pct,
       x.avg_ticket, x.avg_margin, {round_sql("c.p", 0)} AS total_profit,
       {exact_ratio_sql("c.p", "c.orders", 2, 0, 2)} AS profit_per_order
FROM c JOIN (SELECT category, tier, {mean_sql("sales", 2, 2)} AS avg_ticket, {mean_sql("margin", 4, 1)} AS avg_margin
             FROM o GROUP BY category, tier) x
  ON c.category IS NOT DISTINCT FROM x.category AND c.tier IS NOT DISTINCT FROM x.tier
"""
