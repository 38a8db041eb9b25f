"""Report customers who stop ordering, as soon as it is certain.

A timer of each customer runs out when they have gone too long without an order.
Time is the order date, held back by as long as orders may be late, so a lapse that
has been reported is never undone.  State is kept with the stream's checkpoint: a few
dates for each customer who has not lapsed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from grocerlens.functions import utc_date
from grocerlens.functions.text import folded
from grocerlens.sources.tables import LOADED_ORDERS
from grocerlens.streaming.jobs import stream_source, trigger

LAPSES = "customer_key string, last_order_date date, lapsed_on date"


def _lapses_after(days: int):
    """The state function; it is defined in here so that workers get it by value and need not find this module."""
    day_ms = 86_400_000

    def follow(key: tuple[str], orders: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        final = state.getCurrentWatermarkMs() // day_ms  # no order up to this day can arrive any more
        known = set(state.get[0]) if state.exists else set()
        if not state.hasTimedOut:
            for batch in orders:
                known.update(batch["day_number"].tolist())
        ordered = sorted(known)
        followed = {a for a, b in zip(ordered, ordered[1:]) if b - a <= days}
        lapsed = [d for d in ordered if d not in followed and d + days <= final]
        kept = [d for d in ordered if d > final or (d not in followed and d + days > final)]
        if kept:
            state.update((kept,))
            open_days = [d for d in kept if d not in followed]
            # Runs out once the watermark has reached the last day on which an order would have counted.
            state.setTimeoutTimestamp((min(open_days) + days) * day_ms - 1)
        elif state.exists:
            state.remove()
        if lapsed:
            dates = pd.to_datetime(pd.Series(lapsed), unit="D")
            yield pd.DataFrame({"customer_key": key[0], "last_order_date": dates.dt.date, "lapsed_on": (dates + pd.Timedelta(days=days + 1)).dt.date})

    return follow


def start_lapsed_customers(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    days: int = 365,
    late_days: int = 7,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write a row to ``output`` for each customer's order date after which no order came for ``days`` days.

    Orders are to arrive by the time they were loaded.  Those loaded before their
    date or more than ``late_days`` after it don't count.  A lapse is reported once, as
    soon as no order can come late enough to undo it.  Spellings of a name are merged.
    """
    orders = stream_source(spark, landing, LOADED_ORDERS, files_per_batch)
    age = F.datediff(utc_date(F.col("ingested_at")), "order_date")
    day = F.unix_date("order_date")
    counted = orders.where(age.between(0, late_days)).select(
        folded("customer_name").alias("customer_key"), day.alias("day_number"), F.timestamp_seconds(day.cast("long") * 86400).alias("day")
    )
    # A customer's orders of a day count once, so one with very many orders has a row for each day at most.
    # The watermark takes rows of its own day for late, hence the day on top.
    days_seen = counted.where("customer_key <> ''").withWatermark("day", f"{late_days + 1} days").dropDuplicates(["customer_key", "day"])
    lapses = days_seen.groupBy("customer_key").applyInPandasWithState(
        _lapses_after(days), LAPSES, "days array<int>", "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = lapses.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def read_lapsed_customers(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(LAPSES).parquet(output)
