"""What customers buy together, and what larger baskets and festive months bring.

These reports read ``order_items``, the lines of the orders' baskets.  A line
that was sent twice counts once, and product and category names that differ
only in case, accents or spacing are one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.functions import profit_margin, rounded_mean
from grocerlens.functions.duckdb_sql import MARGIN_SQL, mean_sql
from grocerlens.functions.text import folded
from grocerlens.operators.corrections import KEYED_ORDERS_SQL, keyed_orders
from grocerlens.session import checkpointed


def baskets(items: DataFrame, column: str) -> DataFrame:
    """``order_id`` and ``keys``, the sorted set of folded ``column`` values of each order that has any.

    Lines are combined per task before the shuffle, so an order with very many
    lines sends one set of names from each task.
    """
    names = items.select(F.col(column).alias("_spelling")).distinct().withColumn("_key", folded("_spelling"))
    named = items.select("order_id", column).join(names, F.col(column) == F.col("_spelling"))
    sets = named.groupBy("order_id").agg(F.collect_set(F.nullif("_key", F.lit(""))).alias("_set"))
    return sets.select("order_id", F.array_sort("_set").alias("keys")).where(F.size("keys") > 0)


def category_bundles(items: DataFrame) -> DataFrame:
    """How strongly each pair of categories is bought together.

    ``share`` is the share of all baskets that hold both, ``a_to_b`` and ``b_to_a``
    the share of one category's baskets that hold the other too.  ``lift``
    compares that with chance: 1 means no more often than by chance.
    """
    # Baskets with the same categories are one row from here on.
    kinds = checkpointed(baskets(items, "category").groupBy("keys").agg(F.count(F.lit(1)).alias("n")))
    total = kinds.select(F.sum("n")).scalar()
    singles = kinds.select(F.explode("keys").alias("key"), "n").groupBy("key").agg(F.sum("n").alias("n"))
    of_a, of_b = singles.toDF("category_a", "_a"), singles.toDF("category_b", "_b")
    first = kinds.select("keys", "n", F.explode("keys").alias("category_a"))
    both = first.select("category_a", F.explode("keys").alias("category_b"), "n").where("category_a < category_b")
    pairs = both.groupBy("category_a", "category_b").agg(F.sum("n").alias("orders"))
    return (
        pairs.join(of_a, "category_a")
        .join(of_b, "category_b")
        .select(
            "category_a",
            "category_b",
            "orders",
            (F.col("orders") / total).alias("share"),
            (F.col("orders") / F.col("_a")).alias("a_to_b"),
            (F.col("orders") / F.col("_b")).alias("b_to_a"),
            (F.col("orders") / F.col("_a") / (F.col("_b") / total)).alias("lift"),
        )
    )


def product_bundles(items: DataFrame, min_share: str | Decimal = "0.001") -> DataFrame:
    """Every set of two or more products that at least ``min_share`` of all baskets hold, of any size.

    Pairs are counted first.  Larger sets are found by frequent-pattern growth, over
    the baskets and products that can still be part of one: all pairs within such a
    set are frequent too, so each of its products has two frequent partners in the
    basket.  ``lift`` is the set's share over the product of its products' own shares.
    """
    held = checkpointed(baskets(items, "product").select("keys"))
    total = held.count()
    least = Decimal(min_share) * total
    often = F.col("orders") >= F.lit(least)
    orders = F.count(F.lit(1)).alias("orders")
    # Frequent products and pairs are few, whatever the number of baskets: their lists fit every task.
    common = checkpointed(held.select(F.explode("keys").alias("_product")).groupBy("_product").agg(orders).where(often))
    first, second = (F.broadcast(common.select(F.col("_product").alias(c))) for c in ("_a", "_b"))
    following = F.slice("keys", F.col("_at") + 2, F.size("keys"))
    ahead = held.where(F.size("keys") > 1).select("keys", F.posexplode("keys").alias("_at", "_a")).join(first, "_a")
    pairs = checkpointed(ahead.select("_a", F.explode(following).alias("_b")).join(second, "_b").groupBy("_a", "_b").agg(orders).where(often))
    rich = checkpointed(_with_partners(held, pairs))
    # A little below the limit, since the miner compares in doubles; the exact comparison follows.
    support = min(1.0, float(least) / max(rich.count(), 1) * (1 - 1e-9))
    mined = FPGrowth(itemsCol="keys", minSupport=support).fit(rich).freqItemsets
    larger = mined.where(F.size("items") > 2).select(F.array_sort("items").alias("products"), F.col("freq").alias("orders")).where(often)
    sets = checkpointed(pairs.select(F.array("_a", "_b").alias("products"), "orders").unionByName(larger))
    shares = common.select("_product", (F.col("orders") / total).alias("_share"))
    chance = (
        sets.select("products", F.explode("products").alias("_product"))
        .join(shares, "_product")
        .groupBy("products")
        .agg(F.product("_share").alias("_chance"))
    )
    share = F.col("orders") / total
    return sets.join(chance, "products").select("products", "orders", share.alias("share"), (share / F.col("_chance")).alias("lift"))


def _with_partners(held: DataFrame, pairs: DataFrame) -> DataFrame:
    """The baskets cut to those products that form one of the ``pairs`` with two or more others; smaller ones are left out."""
    both = pairs.select(F.explode(F.array(F.struct("_a", "_b"), F.struct(F.col("_b").alias("_a"), F.col("_a").alias("_b")))).alias("p"))
    partners = F.broadcast(both.groupBy(F.col("p._a").alias("_a")).agg(F.collect_list("p._b").alias("_partners")))
    numbered = held.where(F.size("keys") > 2).withColumn("_basket", F.monotonically_increasing_id())
    kept = numbered.select("_basket", "keys", F.explode("keys").alias("_a")).join(partners, "_a")
    kept = kept.where(F.size(F.array_intersect("keys", "_partners")) > 1)
    return kept.groupBy("_basket").agg(F.collect_list("_a").alias("keys")).where(F.size("keys") > 2).select("keys")


def basket_profile(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, mean order value, profit and margin by the number of lines in the basket.

    Each order counts once; order ids that stand for different orders are left
    out.  Orders without lines have 0 items, and lines without an order are ignored.
    """
    lines = items.groupBy("order_id").agg(F.countDistinct("line_no").alias("_lines"))
    return (
        keyed_orders(orders)
        .join(lines, "order_id", "left")
        .groupBy(F.coalesce("_lines", F.lit(0)).cast("long").alias("items"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded_mean("sales", 2).alias("avg_order_value"),
            rounded_mean("profit", 2).alias("avg_profit"),
            rounded_mean(profit_margin(), 1).alias("avg_margin_pct"),
        )
    )


def festive_stock_plan(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product, how many times its usual monthly units the last quarter of the year sells.

    Monthly units are averaged over the months in which anything was ordered:
    October to December for the festive figure, all others for the usual one.
    A figure is NULL when the orders have no such month.
    """
    dated = keyed_orders(orders).where("order_date IS NOT NULL")
    dated = dated.select("order_id", F.trunc("order_date", "month").alias("_month"), (F.month("order_date") >= 10).alias("_festive"))

    def months(festive: bool) -> Column:
        return F.nullif(F.countDistinct(F.when(F.col("_festive") == festive, F.col("_month"))), F.lit(0))

    counted = dated.agg(F.struct(months(True).alias("festive"), months(False).alias("usual"))).scalar()
    lines = items.select("order_id", "line_no", "product", "quantity").where("product IS NOT NULL").distinct()

    def units(festive: bool) -> Column:
        return F.sum(F.when(F.col("_festive") == festive, F.col("quantity")).otherwise(0))

    spellings = lines.join(dated, "order_id").groupBy("product").agg(units(True).alias("_in"), units(False).alias("_out"))
    return (
        spellings.withColumn("product_key", folded("product"))
        .where("product_key <> ''")
        .groupBy("product_key")
        .agg(F.coalesce(F.sum("_in"), F.lit(0)).alias("_in"), F.coalesce(F.sum("_out"), F.lit(0)).alias("_out"))
        .select(
            "product_key",
            (F.col("_in") / counted["festive"]).alias("festive_monthly_units"),
            (F.col("_out") / counted["usual"]).alias("usual_monthly_units"),
        )
        .withColumn("stock_factor", F.try_divide("festive_monthly_units", "usual_monthly_units"))
    )


# Reference SQL (DuckDB) stating what the profile returns, used by the tests.

BASKET_PROFILE_SQL = f"""
WITH o AS (SELECT *, {MARGIN_SQL} AS margin FROM ({KEYED_ORDERS_SQL})),
l AS (SELECT order_id, COUNT(DISTINCT line_no) AS n FROM order_items GROUP BY order_id)
SELECT COALESCE(n, 0) AS items, COUNT(*) AS orders, {mean_sql("sales", 2, 2)} AS avg_order_value,
       {mean_sql("profit", 2, 2)} AS avg_profit, {mean_sql("margin", 4, 1)} AS avg_margin_pct
FROM o LEFT JOIN l ON o.order_id = l.order_id
GROUP BY 1
"""
