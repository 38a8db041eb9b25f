"""Customers of any period, the effect of discounts, lasting changes and unusual orders, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from grocerlens.functions import profit_margin
from grocerlens.functions.text import fold_text
from grocerlens.operators.discount_effect import discount_effect
from grocerlens.operators.outliers import order_outliers
from grocerlens.operators.period_customers import add_to_summary, customers_in_periods, yearly_customers_by_month
from grocerlens.operators.sales_breaks import break_finder, sales_breaks
from grocerlens.sources.tables import LOADED_ORDERS, read_orders

from .helpers import orders

BOTH = pytest.mark.parametrize("folder", ["sf01", "odd"])


@BOTH
def test_customers_of_the_year_up_to_each_month(spark, request, folder, tmp_path):
    df = read_orders(spark, request.getfixturevalue(folder))
    summary = str(tmp_path / "summary")
    add_to_summary(df.where("order_date < '2018-05-10'"), summary, start_anew=True)
    add_to_summary(df.where("order_date >= '2018-05-10'"), summary)
    add_to_summary(df.where("order_date > '2019-11-20'"), summary)  # added twice, as after a failure
    found = yearly_customers_by_month(spark.read.parquet(summary)).collect()
    rows = {
        (day, *keys)
        for *names, day in df.select("customer_name", "city", "category", "order_date").collect()
        if day and all(keys := [fold_text(n) for n in names])
    }
    expected = defaultdict(set)
    for end in {(day.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1) for day, *_ in rows}:
        for day, customer, city, category in rows:
            if 0 <= (end - day).days < 365:
                for cell in ((city, category), (city, None), (None, category), (None, None)):
                    expected[end, *cell].add(customer)
    assert len(found) == len(expected)
    assert {(r.month_end, r.city_key, r.category_key): r.customers for r in found} == {k: pytest.approx(len(v), rel=0.1) for k, v in expected.items()}


def test_customers_of_chosen_days_and_cities(spark, tmp_path):
    # Made-up orders: the period holds the whole of February and parts of the months around it.
    rows = [("Ann", "Rome", "2019-01-30"), ("Bob", "róme", "2019-01-31"), ("ANN", "Rome", "2019-02-10"), ("Cy", "Bonn", "2019-02-11"), ("Di", "Rome", "2019-03-02"), ("Ed", "Rome", "2019-03-03"), (None, "Rome", "2019-02-01")]
    add_to_summary(orders(spark, [{"customer_name": n, "city": c, "category": "Tea", "order_date": d} for n, c, d in rows]), str(tmp_path / "s"), start_anew=True)
    periods = spark.sql("SELECT DATE'2019-01-31' first_day, DATE'2019-03-02' last_day UNION ALL SELECT DATE'2019-03-02', DATE'2019-01-01'")
    found = customers_in_periods(spark.read.parquet(str(tmp_path / "s")), periods, cities=["ROME "]).collect()
    assert {(r.city_key, r.category_key): r.customers for r in found} == {("rome", "tea"): 3, ("rome", None): 3, (None, "tea"): 3, (None, None): 3}


def plain_effect(cells: dict, drawn) -> dict[int, tuple]:
    """Orders and change by tier, from the margins of each comparable set and tier; ``drawn`` picks from them."""
    picked = {key: drawn(margins) for key, margins in cells.items()}
    total, change = Counter(), Counter()
    for (*same, tenths), margins in picked.items():
        below = picked.get((*same, tenths - 1), ())
        if len(margins) and len(below):
            total[tenths] += len(margins)
            change[tenths] += len(margins) * (np.mean(margins) - np.mean(below))
    return {t: (n, change[t] / n) for t, n in total.items()}


@BOTH
def test_discount_effect(spark, request, folder):
    df = read_orders(spark, request.getfixturevalue(folder))
    cells = defaultdict(list)
    for r in df.collect():
        if None not in (r.category, r.region, r.order_date, r.discount, r.profit) and r.sales:
            cells[r.category, r.region, r.order_date.year, math.floor(r.discount * 10)].append(float(r.profit / r.sales * 100))
    cells = {key: np.array(margins) for key, margins in cells.items()}
    expected = plain_effect(cells, lambda margins: margins)
    found = {int(r.tier * 10): r for r in discount_effect(df).collect()}
    assert {t: (r.orders, r.margin_change) for t, r in found.items()} == {t: (n, pytest.approx(c)) for t, (n, c) in expected.items()}
    # Drawing from all rows together, by the number of times that each comes up.
    rng = np.random.default_rng(5)
    again, ends = defaultdict(list), np.cumsum([len(m) for m in cells.values()])
    for _ in range(400):
        times = iter(np.split(np.bincount(rng.integers(0, ends[-1], ends[-1]), minlength=ends[-1]), ends[:-1]))
        for tenths, (_, change) in plain_effect(cells, lambda margins: np.repeat(margins, next(times))).items():
            again[tenths].append(change)
    for tenths, r in found.items():
        low, high = np.quantile(again[tenths], [0.025, 0.975])
        assert (r.low, r.high) == (pytest.approx(low, abs=(high - low) / 5), pytest.approx(high, abs=(high - low) / 5))


def cheapest_breaks(x: list[int]) -> list[int]:
    """All sets of breaks tried in turn."""
    price = 3 * np.mean(np.diff(x) ** 2) / 2 * np.log(len(x))

    def cost(at):
        return sum(((part - part.mean()) ** 2).sum() for part in np.split(np.array(x), at)) + price * len(at)

    sets = [list(at) for k in range(len(x)) for at in combinations(range(1, len(x)), k)]
    lowest = min(map(cost, sets))
    return min((at for at in sets if cost(at) <= lowest + 1e-9), key=lambda at: (len(at), at))


def test_breaks_cost_least():
    rng, breaks = random.Random(11), break_finder()
    series = [[rng.randrange(3) + jump * (i >= at) for i in range(rng.randrange(2, 11))] for jump in (0, 4, 9) for at in range(1, 9) for _ in range(4)]
    for x in [*series, [5, 5, 5], [0, 9], [1] * 5 + [9] * 5, [0, 0, 0, 9, 9, 9, 0, 0, 0]]:
        assert breaks(np.array(x)) == cheapest_breaks(x), x
    assert breaks(np.array([7])) == []


def test_a_city_that_grows(spark):
    # Made-up orders: 1 a day, then 5 a day from the 21st, in two spellings; another city has one day only.
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [{"city": ("Pune", " PUNE")[n % 2], "order_date": d} for i, d in enumerate(days) for n in range(5 if i >= 20 else 1)]
    df = orders(spark, [*rows, {"city": "Agra", "order_date": days[0]}, {"city": None, "order_date": days[0]}, {"city": "Agra"}])
    assert [tuple(r) for r in sales_breaks(df).collect()] == [("pune", dt.date(2019, 1, 21), 1.0, 5.0)]


@BOTH
def test_spans_between_breaks_add_up_to_all_orders(spark, request, folder):
    df = read_orders(spark, request.getfixturevalue(folder))
    held = defaultdict(Counter)
    for city, day in df.select("city", "order_date").collect():
        if day and fold_text(city):
            held[fold_text(city)][day] += 1
    found = defaultdict(list)
    for r in sales_breaks(df).orderBy("city_key", "break_date").collect():
        found[r.city_key].append(r)
    assert found
    for city, breaks in found.items():
        starts = [min(held[city]), *(r.break_date for r in breaks), max(held[city]) + dt.timedelta(days=1)]
        means = [sum(n for d, n in held[city].items() if a <= d < b) / (b - a).days for a, b in zip(starts, starts[1:])]
        assert [(r.orders_before, r.orders_after) for r in breaks] == [(pytest.approx(a), pytest.approx(b)) for a, b in zip(means, means[1:])]


@BOTH
def test_order_outliers(spark, request, folder):
    df = read_orders(spark, request.getfixturevalue(folder))
    rows = [(r.order_id, fold_text(r.sub_category), r.sales, r.margin) for r in df.withColumn("margin", profit_margin()).collect()]
    usual = {}
    for key in {r[1] for r in rows}:
        for at in (2, 3):
            values = sorted(r[at] for r in rows if r[1] == key and r[at] is not None)
            if values:
                q1, q3 = values[-(-len(values) // 4) - 1], values[-(-3 * len(values) // 4) - 1]
                usual[key, at] = (q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
    judged = [(*r, *(r[at] is not None and not usual[r[1], at][0] <= r[at] <= usual[r[1], at][1] for at in (2, 3))) for r in rows]
    expected = Counter(r for r in judged if r[4] or r[5])
    assert expected and Counter(map(tuple, order_outliers(df).collect())) == expected


def test_nothing_comes_of_no_orders(spark, tmp_path):
    none = spark.createDataFrame([], LOADED_ORDERS)
    add_to_summary(none, str(tmp_path / "s"), start_anew=True)
    assert discount_effect(none).count() == sales_breaks(none).count() == order_outliers(none).count() == 0
    blank = orders(spark, [{"order_id": "x"}, {"order_id": None, "sub_category": " "}])
    assert discount_effect(blank).count() == sales_breaks(blank).count() == order_outliers(blank).count() == 0
