"""What a deeper discount costs in margin among otherwise comparable orders."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.functions import dec

_COMPARABLE = ("category", "region", "order_year")


def discount_effect(df: DataFrame, draws: int = 300) -> DataFrame:
    """Change of the mean margin from each discount tier to the one a tenth above it, with its 95 % range.

    Orders are compared within their category, region and year only, so a discount that
    is given mostly where margins are low anyway isn't blamed for it.  ``margin_change`` is the
    mean over the tier's ``orders`` that have a partner in the tier below.

    ``low`` and ``high`` come from a bootstrap: how the change varies if the orders are drawn
    again at random, each a Poisson number of times.  Orders whose margins agree to
    a hundredth of a point are drawn together, which makes the work depend on how many
    different margins there are and not on the number of orders.  Equal orders give equal ranges.
    """
    margin = F.col("profit").cast("double") / F.col("sales").cast("double") * 100
    usable = df.where("category IS NOT NULL AND region IS NOT NULL AND order_date IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL AND sales <> 0")
    rows = usable.select("category", "region", F.year("order_date").alias("order_year"), F.floor(F.col("discount") * 10).cast("int").alias("tenths"), margin.alias("margin"))
    alike = rows.groupBy(*_COMPARABLE, "tenths", F.round("margin", 2).alias("near")).agg(F.count(F.lit(1)).alias("orders"), F.sum("margin").alias("margins"))

    # Defined here, so that workers need nothing but numpy and pandas.
    def changes(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        random = np.random.default_rng(zlib.crc32(repr(tuple(map(str, key))).encode()))
        drawn = {}
        for tenths, margins in held.sort_values(["tenths", "near"]).groupby("tenths"):
            orders = margins["orders"].to_numpy()
            mean = margins["margins"].to_numpy() / orders
            times = [orders, *(random.poisson(orders) for _ in range(draws))]  # the first are the orders as they are
            drawn[tenths] = np.array([t.sum() for t in times]), np.array([t @ mean for t in times])
        found = [pd.DataFrame({"tenths": [], "draw": [], "orders": [], "change": []})]
        for tenths, (orders, margins) in drawn.items():
            if tenths - 1 in drawn:
                orders_below, margins_below = drawn[tenths - 1]
                at = np.flatnonzero((orders > 0) & (orders_below > 0))
                change = margins[at] - orders[at] * margins_below[at] / orders_below[at]
                found.append(pd.DataFrame({"tenths": tenths, "draw": at, "orders": orders[at], "change": change}))
        return pd.concat(found)

    compared = alike.groupBy(*_COMPARABLE).applyInPandas(changes, "tenths int, draw int, orders long, change double")
    by_draw = compared.groupBy("tenths", "draw").agg(F.sum("orders").alias("orders"), (F.sum("change") / F.sum("orders")).alias("change"))
    as_is, again = F.col("draw") == 0, F.when(F.col("draw") > 0, F.col("change"))
    return by_draw.groupBy((F.col("tenths") * dec("0.1")).cast("decimal(38,1)").alias("tier")).agg(
        F.max(F.when(as_is, F.col("orders"))).alias("orders"),
        F.max(F.when(as_is, F.col("change"))).alias("margin_change"),
        F.percentile(again, 0.025).alias("low"),
        F.percentile(again, 0.975).alias("high"),
    )
