"""How long customers take to order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grocerlens.functions.text import folded
from grocerlens.session import checkpointed


def customer_order_days(df: DataFrame) -> DataFrame:
    """``customer_key`` and ``days``, the sorted different order dates of each customer.

    Spellings of a name are merged.  Dates are combined per task before they are
    shuffled, and a customer has no more of them than the calendar.
    """
    dated = df.where("customer_name IS NOT NULL AND order_date IS NOT NULL")
    spellings = dated.groupBy("customer_name").agg(F.collect_set("order_date").alias("dates"))
    keyed = spellings.withColumn("customer_key", folded("customer_name")).where("customer_key <> ''")
    merged = keyed.groupBy("customer_key").agg(F.flatten(F.collect_list("dates")).alias("dates"))
    return merged.select("customer_key", F.array_sort(F.array_distinct("dates")).alias("days"))


def time_to_next_order(df: DataFrame, most_numbered: int = 10) -> DataFrame:
    """The share of customers who have ordered again after any number of days, by how many order days they had.

    Each order day starts a wait until the customer's next one; the last wait is
    still open on the latest order date of all.  Open waits count for as long as they
    have lasted (the product-limit estimate of Kaplan and Meier), so customers who
    ordered lately don't look as if they had left.  Waits after more than
    ``most_numbered`` order days are taken together, as number ``most_numbered + 1``.

    One row for each ``order_number`` and length ``days`` at which a wait ended, with
    the waits that lasted as long (``waiting``), those that ``ended`` then, and the
    ``returned_share`` so far.
    """
    days = F.col("days")
    number = F.least(F.col("at") + 1, F.lit(most_numbered + 1)).alias("order_number")
    following = F.get(days, F.col("at") + 1)
    waits = customer_order_days(df).select("days", F.posexplode("days").alias("at", "day")).select(
        number, F.datediff(following, "day").alias("length"), F.when(following.isNull(), F.col("day")).alias("open_since")
    )
    # A few thousand rows at most: numbers times lengths, and numbers times last days.
    counted = checkpointed(waits.groupBy("order_number", "length", "open_since").agg(F.count(F.lit(1)).alias("n")))
    latest = counted.select(F.max("open_since")).scalar()
    lasted = F.coalesce("length", F.datediff(latest, "open_since")).alias("days")
    lengths = counted.groupBy("order_number", lasted).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("length").isNotNull(), F.col("n"))).alias("ended"))
    by_number = Window.partitionBy("order_number")
    waiting = lengths.withColumn("waiting", F.sum("n").over(by_number.orderBy(F.desc("days")))).where("ended > 0")
    still_away = F.product(1 - F.col("ended") / F.col("waiting")).over(by_number.orderBy("days"))
    return waiting.select(F.col("order_number").cast("int").alias("order_number"), "days", "waiting", "ended", (1 - still_away).alias("returned_share"))
