"""Basket reports against plain Python versions, and return scores against what happened."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from grocerlens.functions.text import fold_text
from grocerlens.operators import baskets
from grocerlens.operators.returning import customer_return_scores
from grocerlens.sources.tables import read_order_items, read_orders

from .helpers import orders

ITEMS = "order_id string, line_no long, product string, category string, quantity int"


def sets_of(rows, column: str) -> list[frozenset]:
    held = defaultdict(set)
    for row in rows:
        if key := fold_text(row[column]):
            held[row["order_id"]].add(key)
    return [frozenset(keys) for keys in held.values()]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_category_bundles(spark, request, folder):
    items = read_order_items(spark, request.getfixturevalue(folder))
    held = sets_of(items.select("order_id", "category").collect(), "category")
    one = Counter(key for keys in held for key in keys)
    two = Counter(pair for keys in held for pair in combinations(sorted(keys), 2))
    found = baskets.category_bundles(items).collect()
    assert {(r.category_a, r.category_b): r.orders for r in found} == two and len(found) == len(two)
    for r in found:
        a, b = one[r.category_a], one[r.category_b]
        expected = (r.orders / len(held), r.orders / a, r.orders / b, r.orders * len(held) / (a * b))
        assert (r.share, r.a_to_b, r.b_to_a, r.lift) == pytest.approx(expected)


@pytest.mark.parametrize("min_share", ["0.1", "0.3"])
def test_product_bundles_of_any_size(spark, min_share):
    # Made-up baskets: products divide the order's number; names vary in case, accents and spacing.
    names = {2: ["Café", "CAFE "], 3: ["tea"], 4: ["Rice", " rice"], 5: ["oil"], 6: ["salt"], 7: ["dal"]}
    rows = [(str(o), n, names[n][o % len(names[n])], None, 1) for o in range(1, 211) for n in names if o % n == 0]
    rows += [*rows[:50], ("1", 1, None, None, 1), ("11", 1, "  ", None, 1), ("13", 1, "oil", None, 1)]
    items = spark.createDataFrame(rows, ITEMS)
    held = sets_of(items.collect(), "product")
    one = Counter(key for keys in held for key in keys)
    counts = Counter(tuple(c) for keys in held for n in range(2, len(keys) + 1) for c in combinations(sorted(keys), n))
    expected = {products: n for products, n in counts.items() if n >= float(min_share) * len(held)}
    found = baskets.product_bundles(items, min_share).collect()
    assert {tuple(r.products): r.orders for r in found} == expected and len(found) == len(expected)
    for r in found:
        lift = r.orders / len(held)
        for product in r.products:
            lift /= one[product] / len(held)
        assert (r.share, r.lift) == pytest.approx((r.orders / len(held), lift))


def test_only_baskets_that_can_hold_a_larger_bundle_are_mined(spark, monkeypatch):
    # Made-up baskets: three products go together 20 times, and 500 baskets hold a common product and rare ones.
    held = [["oil", "rice", "tea", f"rare {n}"] for n in range(20)] + [["oil", f"odd {n}", f"other {n}"] for n in range(500)]
    items = spark.createDataFrame([(str(o), n, p, None, 1) for o, keys in enumerate(held) for n, p in enumerate(keys)], ITEMS)
    mined, fit = [], baskets.FPGrowth.fit
    monkeypatch.setattr(baskets.FPGrowth, "fit", lambda self, df: mined.extend(sorted(r["keys"]) for r in df.collect()) or fit(self, df))
    found = {tuple(r.products): r.orders for r in baskets.product_bundles(items, "0.02").collect()}
    assert found == {("oil", "rice"): 20, ("oil", "tea"): 20, ("rice", "tea"): 20, ("oil", "rice", "tea"): 20}
    assert mined == [["oil", "rice", "tea"]] * 20
    assert baskets.product_bundles(items.limit(0)).count() == 0


def test_festive_stock_plan(spark):
    dates = {"1": "2019-10-05", "2": "2019-12-05", "3": "2019-03-05", "4": "2019-04-05", "5": "2019-05-05", "6": None}
    placed = orders(spark, [{"order_id": k, "order_date": v} for k, v in dates.items()] + [{"order_id": "1", "order_date": "2019-10-05"}])
    lines = [("1", 1, "Oil", None, 4), ("1", 1, "Oil", None, 4), ("2", 1, "OIL", None, 2), ("3", 1, "oil ", None, 3)]
    lines += [("3", 2, "tea", None, None), ("1", 2, "tea", None, 5), ("6", 1, "oil", None, 9), ("7", 1, "oil", None, 9), ("1", 3, " ", None, 9)]
    found = baskets.festive_stock_plan(placed, spark.createDataFrame(lines, ITEMS)).collect()
    assert sorted(map(tuple, found)) == [("oil", 3.0, 1.0, 3.0), ("tea", 2.5, 0.0, None)]
    only = placed.where("order_id = '1'")
    assert [tuple(r) for r in baskets.festive_stock_plan(only, spark.createDataFrame(lines[:1], ITEMS)).collect()] == [("oil", 4.0, None, None)]


def test_return_scores_rest_on_the_past_and_tell_customers_apart(spark, sf01):
    df = read_orders(spark, sf01)
    as_of = dt.date(2019, 6, 30)
    found = {r.customer_key: r for r in customer_return_scores(df, as_of=as_of).collect()}
    known = df.where(F.col("order_date") <= as_of).select("customer_name").distinct().collect()
    assert set(found) == {key for r in known if (key := fold_text(r.customer_name))}
    by_outcome = [[r.return_probability for r in found.values() if r.returned is outcome] for outcome in (True, False)]
    assert sum(by_outcome[0]) / len(by_outcome[0]) > sum(by_outcome[1]) / len(by_outcome[1]) + 0.05
    without = customer_return_scores(df.where(F.col("order_date") <= as_of), as_of=as_of).collect()
    assert {r.customer_key: r.return_probability for r in without} == {k: r.return_probability for k, r in found.items()}


def test_return_scores_of_hardly_any_orders(spark):
    few = orders(spark, [{"customer_name": "Ana", "order_date": d} for d in ("2019-01-01", "2019-12-31")] + [{"customer_name": "Bo"}])
    (only,) = customer_return_scores(few).collect()
    assert only.customer_key == "ana" and 0 <= only.return_probability <= 1 and only.returned
    assert customer_return_scores(few.where("order_date IS NULL")).count() == 0
