"""Approximations within their bounds, name folding laws, forecast accuracy and value clusters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grocerlens.functions.text import fold_text
from grocerlens.operators import forecast, sketches
from grocerlens.sources.tables import read_orders

from .helpers import orders


@pytest.fixture(scope="module")
def table(spark, sf01):
    return read_orders(spark, sf01)


def test_approx_distinct_within_two_percent(table):
    exact = table.where(F.col("customer_name").isNotNull()).select("customer_name").distinct().count()
    approx = sketches.approx_distinct_customers(table).first().approx_customers
    assert abs(approx - exact) <= 0.02 * exact


def test_approx_distinct_ignores_row_order(table):
    a = sketches.approx_distinct_customers(table).first().approx_customers
    b = sketches.approx_distinct_customers(table.repartition(7, "order_id")).first().approx_customers
    assert a == b


def test_approx_quartiles_within_rank_bound(table):
    values = sorted(r.sales for r in table.where(F.col("sales").isNotNull()).select("sales").collect())
    n = len(values)
    row = sketches.approx_sales_quartiles(table).first()
    for q, got in ((0.25, row.q1_sales), (0.5, row.median_sales), (0.75, row.q3_sales)):
        assert got in set(values)
        first = values.index(got) + 1
        last = n - values[::-1].index(got)
        assert first - 0.01 * n <= q * n <= last + 0.01 * n


def test_heavy_hitters(table):
    n = table.count()
    counts = {r.customer_name: r["count"] for r in table.groupBy("customer_name").count().collect()}
    got = {r.customer_name: r.orders for r in sketches.approx_top_customers(table).collect()}
    for name, c in counts.items():
        if name is not None and c >= 0.01 * n:
            assert abs(got[name] - c) <= 0.01 * c
    assert all(counts[name] >= 0.005 * n for name in got)


def test_fold_text_law():
    # Made-up name spellings for the test.
    variants = ["Zoë Iyer", "zoe iyer", "  ZOE   Iyer ", "Zoe Iyer", "Ｚｏｅ Iyer"]
    assert {fold_text(v) for v in variants} == {"zoe iyer"}
    assert fold_text(None) is None


def _add_months(day, months):
    index = day.year * 12 + day.month - 1 + months
    return day.replace(year=index // 12, month=index % 12 + 1, day=1)


def test_forecast_beats_flat_naive_on_held_out_months(table):
    horizon = 3
    monthly = {(r.category, r.month): r.sales for r in forecast.monthly_category_sales(table).collect()}
    last = max(month for _, month in monthly)
    first_held_out = _add_months(last, -(horizon - 1))
    history_end = first_held_out - dt.timedelta(days=1)
    predicted = forecast.monthly_sales_forecast(table, horizon=horizon, through=history_end.isoformat()).collect()
    previous_month = _add_months(first_held_out, -1)
    pairs_model, pairs_naive = [], []
    for r in predicted:
        actual = monthly.get((r.category, r.forecast_month))
        if actual is None or actual <= 0:
            continue
        pairs_model.append((r.forecast_sales, actual))
        pairs_naive.append((monthly.get((r.category, previous_month), Decimal(0)), actual))
    assert pairs_model

    def mape(pairs):
        return sum(abs(p - a) / a for p, a in pairs) / len(pairs)

    assert mape(pairs_model) < mape(pairs_naive)
