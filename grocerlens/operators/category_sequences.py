"""What customers buy on their next order day after each category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.functions.text import folded_spellings
from grocerlens.session import checkpointed


def category_steps(df: DataFrame) -> DataFrame:
    """``customer_key`` and the categories of two order days in a row, ``earlier`` and ``later``.

    Repeated orders of a day are dropped before anything is shuffled by customer, so
    one with very many orders has a row for each day and category at most.
    """
    bought = df.where("order_date IS NOT NULL").select("customer_name", "category", "order_date").distinct()
    keyed = bought.join(folded_spellings(df, "category", "category_key"), "category").join(folded_spellings(df, "customer_name", "customer_key"), "customer_name")
    days = keyed.groupBy("customer_key", "order_date").agg(F.collect_set("category_key").alias("earlier"))
    later = F.lead("earlier").over(Window.partitionBy("customer_key").orderBy("order_date"))
    return days.select("customer_key", "earlier", later.alias("later")).where("later IS NOT NULL")


def category_sequences(df: DataFrame) -> DataFrame:
    """How often each category is followed by each other one, and by itself, on the customer's next order day.

    ``steps`` and ``customers`` count the pairs of days and who made them.
    ``next_share`` is the share of all steps from the first category, and ``lift`` compares
    it with the next one's share of all steps: 1 means that the first tells nothing.
    """
    steps = checkpointed(category_steps(df))
    total = steps.select(F.count(F.lit(1))).scalar()
    first = steps.select(F.explode("earlier").alias("first_category")).groupBy("first_category").agg(F.count(F.lit(1)).alias("from_first"))
    following = steps.select(F.explode("later").alias("next_category")).groupBy("next_category").agg(F.count(F.lit(1)).alias("to_next"))
    pairs = steps.select("customer_key", F.explode("earlier").alias("first_category"), "later").select(
        "customer_key", "first_category", F.explode("later").alias("next_category")
    )
    by_customer = pairs.groupBy("first_category", "next_category", "customer_key").agg(F.count(F.lit(1)).alias("n"))
    counted = by_customer.groupBy("first_category", "next_category").agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("customers"))
    share = F.col("steps") / F.col("from_first")
    return (
        counted.join(first, "first_category")
        .join(following, "next_category")
        .select("first_category", "next_category", "steps", "customers", share.alias("next_share"), (share / (F.col("to_next") / total)).alias("lift"))
    )
