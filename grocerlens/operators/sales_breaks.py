"""Days on which a city's level of orders changed lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grocerlens.functions.text import folded_spellings


def break_finder():
    """A function from numbers per day to the places where their level changes.

    It is made here, and not at the top of the module, so that workers need only numpy and pandas.
    """

    def breaks(x: np.ndarray) -> list[int]:
        """The cheapest set of breaks: squared distances to the mean of each span, and a price for each break.

        The price is three times half the mean squared change from day to day, times the logarithm
        of the number of days.  Of equally cheap sets the one with the fewest, then the earliest breaks counts.
        """
        n = len(x)
        if n < 2:
            return []
        price = 3 * np.mean(np.diff(x).astype(float) ** 2) / 2 * np.log(n)
        level = (x - round(x.mean())).astype(float)  # small numbers keep their squares exact
        sums, squares = np.append(0, level.cumsum()), np.append(0, (level**2).cumsum())
        slack = 1e-10 * (squares[-1] + price)  # costs that differ by less are equal but for rounding
        cost = np.zeros(n + 1)
        cost[0] = -price
        before = np.zeros(n + 1, int)  # where the last span of the first n days begins

        def until(start: int) -> list[int]:
            found = []
            while start:
                found.append(int(start))
                start = before[start]
            return found[::-1]

        starts = np.array([0])
        for end in range(1, n + 1):
            span = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
            total = cost[starts] + span
            cost[end] = total.min() + price
            cheapest = starts[total <= total.min() + slack]
            before[end] = cheapest[0] if len(cheapest) == 1 else min(cheapest, key=lambda s: (len(until(s)), until(s)))
            # A start that costs more than a break at this day would can't win later either.
            starts = np.append(starts[total <= cost[end] + slack], end)
        return until(before[n])

    return breaks


def sales_breaks(df: DataFrame) -> DataFrame:
    """Each city's lasting changes: ``break_date``, the first day of the new level, and mean orders a day before and after it.

    Days without orders between a city's first and last count as 0.  Spellings of a city are
    merged; rows without city or date are left out.  Orders are counted by day before
    a city's days come together, so a task holds no more than the calendar.
    """
    by_spelling = df.where("order_date IS NOT NULL").groupBy("city", "order_date").agg(F.count(F.lit(1)).alias("orders"))
    days = by_spelling.join(folded_spellings(df, "city", "city_key"), "city").groupBy("city_key", "order_date").agg(F.sum("orders").alias("orders"))
    breaks = break_finder()

    def changes(held: pd.DataFrame) -> pd.DataFrame:
        day = held["order_date"].to_numpy("datetime64[D]")
        x = np.zeros((day.max() - day.min()).astype(int) + 1, np.int64)
        x[(day - day.min()).astype(int)] = held["orders"]
        at = breaks(x)
        means = [part.mean() for part in np.split(x, at)]
        dates = pd.Series([(day.min() + place).item() for place in at], dtype=object)
        return pd.DataFrame({"city_key": held["city_key"].iloc[0], "break_date": dates, "orders_before": means[:-1], "orders_after": means[1:]})

    return days.groupBy("city_key").applyInPandas(changes, "city_key string, break_date date, orders_before double, orders_after double")
