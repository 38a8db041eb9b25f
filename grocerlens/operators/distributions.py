"""Sales distribution: exact quartiles and the largest single orders.

Exact order statistics without a global sort
--------------------------------------------
The quartiles of :func:`sales_summary` are the values at fixed ranks of all
rows sorted by sales (NULLs first), i.e. the last value of tiles 1 and 3 of
``ntile(4)``.  A window over the whole table would run in one task, so the
ranks are found in two levels instead:

1. count rows per distinct sales value (combined before the shuffle, so a
   value shared by a third of all rows is one partial row per task);
2. map each value to a coarse bucket of consecutive unscaled values; the
   bucket width is chosen from the column's precision so that there are at
   most about 16 thousand buckets, and running counts over that small bucket
   table locate the bucket holding each target rank;
3. only the (at most two) buckets holding a target are expanded, and a
   running count over their distinct values, partitioned by bucket, finds the
   value at the rank.  A bucket spans a bounded range of values, so no task
   ever holds more than that range.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grocerlens.functions import by_key, dec, profit_margin, rounded, rounded_mean
from grocerlens.functions.duckdb_sql import MARGIN_SQL, mean_sql, round_sql

MAX_BUCKETS = 16384


def _bucket_of(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if not isinstance(dtype, T.DecimalType):
        raise TypeError(f"{col} must be a decimal column, not {dtype.simpleString()}")
    width = max(1, -(-(2 * 10**dtype.precision) // MAX_BUCKETS))
    unscaled = (F.col(col) * dec(10**dtype.scale)).cast(f"decimal({dtype.precision},0)")
    return F.floor(unscaled / dec(width)).cast("long")


def tile_end_rank(n: Column, tile: int, tiles: int = 4) -> Column:
    """Rank of the last row of ``tile`` when ``n`` rows are split by ``ntile(tiles)``."""
    whole = (n - F.pmod(n, F.lit(tiles))) / tiles
    return (F.lit(tile) * whole + F.least(F.lit(tile), F.pmod(n, F.lit(tiles)))).cast("long")


def values_at_tile_ends(df: DataFrame, col: str, tiles: dict[str, int], count: int = 4) -> DataFrame:
    """One row with the value of ``col`` at the last rank of each named tile of ``ntile(count)``.

    All rows take part and NULLs sort first, so a tile that ends on a NULL
    gives NULL.  One pass counts rows per distinct value (NULL included);
    everything after that works on the bucket table and on the distinct
    values of at most ``len(tiles)`` buckets.
    """
    values = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.coalesce(_bucket_of(df, col), F.lit(-(2**63)))
    values = values.withColumn("_bucket", bucket)
    buckets = values.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    every = Window.partitionBy()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_bn").over(every)
    buckets = buckets.select(
        "_bucket",
        "_bn",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_bstart"),
        *[tile_end_rank(total, t, count).alias(f"_e_{name}") for name, t in tiles.items()],
    )

    def holds(rank: Column, start: Column, n: Column) -> Column:
        return (start < rank) & (rank <= start + n)

    hit = reduce(or_, [holds(F.col(f"_e_{name}"), F.col("_bstart"), F.col("_bn")) for name in tiles])
    wanted = buckets.where(hit).select("_bucket", "_bstart", *[f"_e_{name}" for name in tiles])
    inside = values.join(F.broadcast(wanted), "_bucket")
    within = Window.partitionBy("_bucket").orderBy(F.col(col).asc_nulls_first())
    inside = inside.withColumn("_cum", F.sum("_n").over(within))
    start = F.col("_bstart") + F.col("_cum") - F.col("_n")
    return inside.agg(
        *[F.max(F.when(holds(F.col(f"_e_{name}"), start, F.col("_n")), F.col(col))).alias(name) for name in tiles]
    )


def sales_summary(df: DataFrame) -> DataFrame:
    """Min, first quartile, mean, third quartile, max and population deviation of order sales.

    The quartiles are exact order statistics of all rows sorted by sales with
    NULLs first (rank ``j * (N div 4) + min(j, N mod 4)`` for tile ``j``),
    without interpolation; a rank that falls on a NULL gives NULL.  They come
    from one scalar subquery over the value counts; the other measures are a
    single aggregate over the rows.
    """
    sales = df.select("sales")
    quartiles = values_at_tile_ends(sales, "sales", {"q1": 1, "q3": 3})
    q = quartiles.select(F.struct("q1", "q3").alias("q")).scalar()
    return sales.agg(
        rounded(F.min("sales"), 2).alias("min_sales"),
        rounded(q.getField("q1"), 2).alias("q1_sales"),
        rounded_mean("sales", 2).alias("avg_sales"),
        rounded(q.getField("q3"), 2).alias("q3_sales"),
        rounded(F.max("sales"), 2).alias("max_sales"),
        F.round(F.stddev_pop(F.col("sales").cast("double")), 2).alias("std_sales"),
    )


def whale_orders(df: DataFrame, min_sales: int | Decimal = 2000, k: int = 20) -> DataFrame:
    """The ``k`` largest single orders with sales above ``min_sales``."""
    big = df.where(F.col("sales") > dec(min_sales))
    order = [F.col("sales").desc_nulls_last(), *by_key("order_id"), F.col("ingested_at").asc_nulls_last()]
    return (
        big.orderBy(*order)
        .limit(k)
        .select(
            "order_id",
            "customer_name",
            "city",
            "sales",
            profit_margin().alias("profit_margin"),
            "category",
        )
    )


# Reference SQL (DuckDB) stating what each report returns, used by the tests.

SALES_SUMMARY_SQL = f"""
WITH r AS (SELECT sales, ROW_NUMBER() OVER (ORDER BY sales ASC NULLS FIRST) AS rk FROM grocery_orders),
n AS (SELECT COUNT(*) AS n FROM grocery_orders),
e AS (SELECT 1 * (n // 4) + LEAST(1, n % 4) AS e1, 3 * (n // 4) + LEAST(3, n % 4) AS e3 FROM n)
SELECT {round_sql("MIN(sales)", 2)} AS min_sales,
       {round_sql("(SELECT sales FROM r, e WHERE rk = e1)", 2)} AS q1_sales,
       {mean_sql("sales", 2, 2)} AS avg_sales,
       {round_sql("(SELECT sales FROM r, e WHERE rk = e3)", 2)} AS q3_sales,
       {round_sql("MAX(sales)", 2)} AS max_sales,
       ROUND(STDDEV_POP(CAST(sales AS DOUBLE)), 2) AS std_sales
FROM grocery_orders
"""

WHALE_ORDERS_SQL = f"""
SELECT order_id, customer_name, city, sales, {MARGIN_SQL} AS profit_margin, category
FROM grocery_orders WHERE sales > 2000
ORDER BY sales DESC, order_id ASC NULLS FIRST, ingested_at ASC LIMIT 20
"""
