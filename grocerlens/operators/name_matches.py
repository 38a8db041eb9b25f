"""Customer names that differ by one typing slip.

Names are never compared with all others.  Each name lists what it looks like with
one character left out, or with two neighbours in a fixed order, together with the
place.  Two names are one slip apart exactly if they share such an entry, so the join
makes no pair in vain, and an entry is shared only by names that are all matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grocerlens.functions.text import folded


def _left_out(name: Column, at: Column) -> Column:
    return F.concat(F.substr(name, F.lit(1), at - 1), F.substr(name, at + 1))


def _entries(name: Column) -> Column:
    """What a name has in common with those one slip away: kind of slip, place, text, and which side it is on.

    ``replaced``: the text without a character.  ``swapped``: the text with two
    different neighbours in order.  ``added``: the text itself meets longer names
    without one character; of equal neighbours only the first is left out.
    """
    size = F.length(name)

    def entry(kind: str, at: Column, text: Column, longer: bool) -> Column:
        return F.struct(F.lit(kind).alias("kind"), at.cast("int").alias("at"), text.alias("text"), F.lit(longer).alias("longer"))

    def character(at: Column) -> Column:
        return F.substr(name, at, F.lit(1))

    def swapped(at: Column) -> Column:
        a, b = character(at), character(at + 1)
        ordered = F.concat(F.substr(name, F.lit(1), at - 1), F.least(a, b), F.greatest(a, b), F.substr(name, at + 2))
        return F.when(a != b, entry("swapped", at, ordered, False))

    def added(at: Column) -> Column:
        repeated = (at > 1) & (character(at) == character(at - 1))
        return F.when(~repeated, entry("added", F.lit(0), _left_out(name, at), True))

    places = F.sequence(F.lit(1), size)
    neighbours = F.when(size > 1, F.sequence(F.lit(1), size - 1)).otherwise(F.array().cast("array<int>"))
    found = [
        F.transform(places, lambda at: entry("replaced", at, _left_out(name, at), False)),
        F.transform(neighbours, swapped),
        F.transform(places, added),
        F.array(entry("added", F.lit(0), name, False)),
    ]
    return F.array_compact(F.concat(*found))


def customer_name_matches(df: DataFrame) -> DataFrame:
    """Pairs of customers whose names one typing slip turns into each other, with their order rows.

    A slip is a character added, left out or replaced, or two neighbours swapped.
    Names are compared without regard to case, accents and spacing.
    """
    spellings = df.where("customer_name IS NOT NULL").groupBy("customer_name").agg(F.count(F.lit(1)).alias("n"))
    names = spellings.withColumn("name", folded("customer_name")).where("name <> ''").groupBy("name").agg(F.sum("n").alias("orders"))
    # A name has many entries, far more data than its row: they are listed by many tasks and never sent whole to each.
    spread = names.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    entries = spread.select("name", "orders", F.inline(_entries(F.col("name"))))
    a, b = entries.alias("a"), entries.alias("b")
    shared = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("kind", "at", "text")]
    # Names that share a place are both shorter or longer than neither: each pair once, the earlier name first.
    same_length = (F.col("a.kind") != "added") & (F.col("a.name") < F.col("b.name"))
    one_more = (F.col("a.kind") == "added") & ~F.col("a.longer") & F.col("b.longer")
    pairs = a.join(b.hint("merge"), [*shared, same_length | one_more])
    ahead = F.col("a.name") < F.col("b.name")
    first, second = F.struct("a.name", "a.orders"), F.struct("b.name", "b.orders")
    ordered = pairs.select(F.when(ahead, first).otherwise(second).alias("first"), F.when(ahead, second).otherwise(first).alias("second"))
    return ordered.select(
        F.col("first.name").alias("customer_a"),
        F.col("second.name").alias("customer_b"),
        F.col("first.orders").alias("orders_a"),
        F.col("second.orders").alias("orders_b"),
    )
