"""Profiling and data-quality checks of the loaded order table.

Every check reads the table as stored: repeated rows and rows without an id
count like any other, and nothing is dropped.  Text keys compare byte for
byte, so case, accent and spacing variants are separate groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.functions import (
    by_key,
    largest,
    profit_margin,
    rounded_mean,
    rounded_sum,
    span_days,
    top_k,
    utc_date,
)
from grocerlens.functions.duckdb_sql import ORDERS_WITH_MARGIN, mean_sql, round_sql
from grocerlens.functions.text import folded
from grocerlens.sources.tables import BASE_COLUMNS, TEXT_LIMITS


def row_count(df: DataFrame) -> DataFrame:
    """``total_rows``: the number of order rows."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def preview_rows(df: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows by ``order_id`` (NULL ids last), then ``ingested_at``: the eleven base columns."""
    ordered = df.orderBy(F.col("order_id").asc_nulls_last(), F.col("ingested_at").asc_nulls_last())
    return ordered.limit(k).select(*BASE_COLUMNS)


def date_range(df: DataFrame) -> DataFrame:
    """``earliest`` and ``latest`` order date."""
    return df.agg(F.min("order_date").alias("earliest"), F.max("order_date").alias("latest"))


def null_key_check(df: DataFrame) -> DataFrame:
    """``null_order_id``: rows without an order id (0 on empty input); ``total``: all rows."""
    return df.agg(
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count(F.lit(1)).alias("total"),
    )


def dataset_overview(df: DataFrame) -> DataFrame:
    """Row count, distinct customers, cities and categories, date range, mean and total sales, total profit."""
    return df.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_name").alias("unique_customers"),
        F.countDistinct("city").alias("unique_cities"),
        F.countDistinct("category").alias("unique_categories"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        rounded_mean("sales", 2).alias("avg_sales"),
        rounded_sum("sales", 2).alias("total_sales"),
        rounded_sum("profit", 2).alias("total_profit"),
    )


def duplicate_keys(df: DataFrame, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Key values (NULL included) found on more than one row, with ``row_count``."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1)


def quality_counts(df: DataFrame) -> DataFrame:
    """Rows with no customer, no category, and non-positive sales (NULL sales not counted)."""

    def flagged(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return df.agg(
        flagged(F.col("customer_name").isNull()).alias("null_customers"),
        flagged(F.col("category").isNull()).alias("null_category"),
        flagged(F.col("sales") <= 0).alias("invalid_sales"),
    )


def category_distribution(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most orders, with the mean sales per order."""
    grouped = df.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_count"),
        rounded_mean("sales", 2).alias("avg_sales_per_order"),
    )
    return top_k(grouped, [largest("order_count"), *by_key("category")], k)


def region_distribution(df: DataFrame) -> DataFrame:
    """Orders and total sales of every region."""
    return df.groupBy("region").agg(
        F.count(F.lit(1)).alias("order_count"),
        rounded_sum("sales", 2).alias("total_region_sales"),
    )


def recency_leaders(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the longest span from their first to their latest order."""
    grouped = df.groupBy("customer_name").agg(
        span_days(F.min("order_date"), F.max("order_date")).alias("days_since_last")
    )
    return top_k(grouped, [largest("days_since_last"), *by_key("customer_name")], k)


def feature_summary(df: DataFrame) -> DataFrame:
    """Mean, smallest and largest margin, and the number of distinct order years."""
    margin = profit_margin()
    return df.agg(
        rounded_mean(margin, 2).alias("avg_margin_pct"),
        F.min(margin).alias("min_margin"),
        F.max(margin).alias("max_margin"),
        F.countDistinct(F.year("order_date")).alias("unique_years"),
    )


def validate_orders(df: DataFrame) -> DataFrame:
    """The table's declared contract as data: one row per check with its violation count.

    Checks: ``order_id`` present, ``order_id`` unique (rows whose id occurs on
    two or more rows), and each text column within its declared length in
    characters.  Nothing is dropped; the counts say how far the data is off.
    """
    lengths = df.agg(
        F.count_if(F.col("order_id").isNull()).alias("not_null:order_id"),
        *[F.count_if(F.char_length(c) > limit).alias(f"max_length:{c}") for c, limit in TEXT_LIMITS],
    )
    per_id = df.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_id.agg(F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("v"))
    checks = [("order_id", "not_null", 10, "not_null:order_id")] + [
        (c, "max_length", limit, f"max_length:{c}") for c, limit in TEXT_LIMITS
    ]
    stacked = lengths.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.lit(f"varchar({limit})").alias("declared_type"),
                        F.col(f"`{field}`").cast("long").alias("violations"),
                    )
                    for col, rule, limit, field in checks
                ]
            )
        ).alias("c")
    ).select("c.*")
    unique = repeated.select(
        F.lit("order_id").alias("column_name"),
        F.lit("unique").alias("rule"),
        F.lit("varchar(10)").alias("declared_type"),
        F.col("v").cast("long").alias("violations"),
    )
    return stacked.unionByName(unique)


def city_region_conformance(df: DataFrame, directory: DataFrame) -> DataFrame:
    """(city, region) pairs of the orders that the city directory does not list.

    ``orders`` counts the rows of each pair; ``known_city`` says whether the
    city itself is in the directory (so the region is wrong) or not (so the
    city name is unknown, often a spelling variant).  The orders are reduced to
    their distinct pairs before any join, so the joins touch a few hundred
    rows whatever the size of the fact table.
    """
    pairs = (
        df.where(F.col("city").isNotNull())
        .groupBy("city", "region")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    listed = directory.select("city", "region")
    unlisted = pairs.join(listed, ["city", "region"], "left_anti")
    known = directory.select("city").distinct().withColumn("known_city", F.lit(True))
    return (
        unlisted.join(known, "city", "left")
        .select("city", "region", "orders", F.coalesce("known_city", F.lit(False)).alias("known_city"))
    )


def city_repair_map(df: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per stored city spelling that names a directory city: ``stored_city`` and the
    directory's ``city``, ``state`` and ``region``.

    Spellings match when they fold to the same key (case, accents and spacing
    ignored).  Only distinct spellings are folded, so the fold runs once per
    spelling rather than once per order.  A key shared by two directory cities
    is ambiguous and repairs nothing.
    """
    spellings = df.where(F.col("city").isNotNull()).select(F.col("city").alias("stored_city")).distinct()
    keyed = spellings.withColumn("_key", folded("stored_city"))
    entries = directory.select("city", "state", "region").withColumn("_key", folded("city"))
    unique = entries.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_cities"), F.first(F.struct("city", "state", "region")).alias("_entry")
    )
    unique = unique.where(F.col("_cities") == 1).select(F.col("_key").alias("_entry_key"), "_entry.*")
    return keyed.join(unique, F.col("_key") == F.col("_entry_key")).select("stored_city", "city", "state", "region")


def city_region_repair(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Every order row with its city, state and region taken from the city directory.

    A stored city that folds to a directory city (case, accents and spacing
    ignored) is rewritten as the directory spells it, with the directory's
    state and region; other rows keep their values.  ``city_known`` says the
    city matched, ``city_repaired`` that its spelling changed and
    ``region_repaired`` that its region changed, so region reports can group
    on clean values and the fixes stay auditable.

    The orders join a map of distinct spellings, not the fact table with
    itself.  Adaptive execution broadcasts the map while it is small, and
    otherwise splits a city holding a large share of the orders.
    """
    repairs = city_repair_map(df, directory).select(
        F.col("stored_city").alias("_stored"),
        F.col("city").alias("_city"),
        F.col("state").alias("_state"),
        F.col("region").alias("_region"),
    )
    joined = df.join(repairs, F.col("city") == F.col("_stored"), "left")
    known = F.col("_stored").isNotNull()
    fixed = {
        "city": F.when(known, F.col("_city")).otherwise(F.col("city")),
        "state": F.when(known, F.col("_state")).otherwise(F.col("state")),
        "region": F.when(known, F.col("_region")).otherwise(F.col("region")),
    }
    return joined.select(
        *[fixed[c].alias(c) if c in fixed else F.col(c) for c in df.columns],
        known.alias("city_known"),
        (known & (F.col("city") != F.col("_city"))).alias("city_repaired"),
        (known & ~F.col("region").eqNullSafe(F.col("_region"))).alias("region_repaired"),
    )


def late_arrival_profile(df: DataFrame, late_days: int = 7) -> DataFrame:
    """Per order month: rows, rows loaded more than ``late_days`` after the order, and the longest delay."""
    delay = F.datediff(utc_date(F.col("ingested_at")), F.col("order_date"))
    return (
        df.where(F.col("order_date").isNotNull())
        .select(
            F.year("order_date").cast("int").alias("order_year"),
            F.month("order_date").cast("int").alias("order_month"),
            delay.alias("delay_days"),
        )
        .groupBy("order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_days") > late_days).alias("late_rows"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
    )


# Reference SQL (DuckDB) stating what each check returns, used by the tests.

ROW_COUNT_SQL = "SELECT COUNT(*) AS total_rows FROM grocery_orders"

PREVIEW_ROWS_SQL = """
SELECT order_id, customer_name, category, sub_category, city, order_date, region, sales, discount, profit, state
FROM grocery_orders ORDER BY order_id ASC NULLS LAST, ingested_at ASC NULLS LAST LIMIT 10
"""

DATE_RANGE_SQL = "SELECT MIN(order_date) AS earliest, MAX(order_date) AS latest FROM grocery_orders"

NULL_KEY_CHECK_SQL = """
SELECT COUNT(*) FILTER (WHERE order_id IS NULL) AS null_order_id, COUNT(*) AS total FROM grocery_orders
"""

DATASET_OVERVIEW_SQL = f"""
SELECT COUNT(*) AS total_orders,
       COUNT(DISTINCT customer_name) AS unique_customers,
       COUNT(DISTINCT city) AS unique_cities,
       COUNT(DISTINCT category) AS unique_categories,
       MIN(order_date) AS first_order,
       MAX(order_date) AS last_order,
       {mean_sql("sales", 2, 2)} AS avg_sales,
       {round_sql("SUM(sales)", 2)} AS total_sales,
       {round_sql("SUM(profit)", 2)} AS total_profit
FROM grocery_orders
"""

DUPLICATE_KEYS_SQL = """
SELECT order_id, COUNT(*) AS row_count FROM grocery_orders GROUP BY order_id HAVING COUNT(*) > 1
"""

QUALITY_COUNTS_SQL = """
SELECT CAST(SUM(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_customers,
       CAST(SUM(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_category,
       CAST(SUM(CASE WHEN sales <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_sales
FROM grocery_orders
"""

CATEGORY_DISTRIBUTION_SQL = f"""
SELECT category, COUNT(*) AS order_count, {mean_sql("sales", 2, 2)} AS avg_sales_per_order
FROM grocery_orders GROUP BY category
ORDER BY order_count DESC NULLS LAST, category ASC NULLS FIRST LIMIT 10
"""

REGION_DISTRIBUTION_SQL = f"""
SELECT region, COUNT(*) AS order_count, {round_sql("SUM(sales)", 2)} AS total_region_sales
FROM grocery_orders GROUP BY region
"""

RECENCY_LEADERS_SQL = """
SELECT customer_name, CAST(date_diff('day', MIN(order_date), MAX(order_date)) AS INTEGER) AS days_since_last
FROM grocery_orders GROUP BY customer_name
ORDER BY days_since_last DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 10
"""

FEATURE_SUMMARY_SQL = f"""
WITH o AS ({ORDERS_WITH_MARGIN})
SELECT {mean_sql("margin", 4, 2)} AS avg_margin_pct, MIN(margin) AS min_margin, MAX(margin) AS max_margin,
       COUNT(DISTINCT year(order_date)) AS unique_years
FROM o
"""

VALIDATE_ORDERS_SQL = """
WITH ids AS (SELECT order_id, COUNT(*) AS n FROM grocery_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT 'order_id' AS column_name, 'not_null' AS rule, 'varchar(10)' AS declared_type,
       (SELECT COUNT(*) FROM grocery_orders WHERE order_id IS NULL) AS violations
UNION ALL SELECT 'order_id', 'unique', 'varchar(10)', (SELECT COALESCE(SUM(n), 0) FROM ids WHERE n >= 2)
UNION ALL SELECT 'order_id', 'max_length', 'varchar(10)', COUNT(*) FILTER (WHERE length(order_id) > 10) FROM grocery_orders
UNION ALL SELECT 'customer_name', 'max_length', 'varchar(50)', COUNT(*) FILTER (WHERE length(customer_name) > 50) FROM grocery_orders
UNION ALL SELECT 'category', 'max_length', 'varchar(50)', COUNT(*) FILTER (WHERE length(category) > 50) FROM grocery_orders
UNION ALL SELECT 'sub_category', 'max_length', 'varchar(100)', COUNT(*) FILTER (WHERE length(sub_category) > 100) FROM grocery_orders
UNION ALL SELECT 'city', 'max_length', 'varchar(50)', COUNT(*) FILTER (WHERE length(city) > 50) FROM grocery_orders
UNION ALL SELECT 'region', 'max_length', 'varchar(20)', COUNT(*) FILTER (WHERE length(region) > 20) FROM grocery_orders
UNION ALL SELECT 'state', 'max_length', 'varchar(20)', COUNT(*) FILTER (WHERE length(state) > 20) FROM grocery_orders
"""

CITY_REGION_CONFORMANCE_SQL = """
SELECT o.city, o.region, COUNT(*) AS orders,
       EXISTS (SELECT 1 FROM city_regions d WHERE d.city = o.city) AS known_city
FROM grocery_orders o
WHERE o.city IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM city_regions d WHERE d.city = o.city AND d.region = o.region)
GROUP BY o.city, o.region
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
         date_diff('day', order_date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS delay_days
  FROM grocery_orders WHERE order_date IS NOT NULL)
SELECT order_year, order_month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay_days > 7) AS late_rows,
       CAST(MAX(delay_days) AS INTEGER) AS max_delay_days
FROM d GROUP BY order_year, order_month
"""
