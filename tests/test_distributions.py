"""Exact quartiles against a brute-force ``ntile`` over the whole table."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from grocerlens.operators.distributions import sales_summary
from grocerlens.sources.tables import read_orders

from .helpers import orders

cents = st.one_of(st.none(), st.integers(min_value=-500, max_value=500).map(lambda c: Decimal(c).scaleb(-2)))


def brute_force(df):
    """Largest sales value in tiles 1 and 3 of ntile(4) over all rows, NULLs first."""
    tiles = df.select("sales", F.ntile(4).over(Window.orderBy(F.col("sales").asc_nulls_first())).alias("t"))
    row = tiles.agg(
        F.max(F.when(F.col("t") == 1, F.col("sales"))).alias("q1"),
        F.max(F.when(F.col("t") == 3, F.col("sales"))).alias("q3"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return row


def ends_on_null(df, tile):
    """Whether the last row of a tile is a NULL (the tile then reports NULL by rank)."""
    n = df.count()
    nulls = df.where(F.col("sales").isNull()).count()
    end = tile * (n // 4) + min(tile, n % 4)
    return end <= nulls


@settings(max_examples=10, deadline=None)
@given(st.lists(cents, min_size=4, max_size=60))
def test_quartiles_equal_ntile(spark, values):
    df = orders(spark, [{"sales": v} for v in values])
    got = sales_summary(df).first()
    want = brute_force(df)
    if not ends_on_null(df, 1):
        assert got.q1_sales == want.q1
    else:
        assert got.q1_sales is None
    if not ends_on_null(df, 3):
        assert got.q3_sales == want.q3
    else:
        assert got.q3_sales is None


@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_tiny_tables(spark, n):
    df = orders(spark, [{"sales": Decimal(i + 1)} for i in range(n)])
    row = sales_summary(df).first()
    if n == 0:
        assert row.min_sales is None and row.q1_sales is None and row.q3_sales is None
    else:
        assert row.q1_sales == Decimal(1)
        assert row.q3_sales == Decimal(n)


def test_skewed_value_holding_a_third_of_rows(spark):
    # One value carries a third of the rows; its count is combined per task before the shuffle.
    values = [Decimal("7.77")] * 400 + [Decimal(i) for i in range(800)]
    df = orders(spark, [{"sales": v} for v in values])
    got = sales_summary(df).first()
    want = brute_force(df)
    assert (got.q1_sales, got.q3_sales) == (want.q1, want.q3)


def test_real_table_equals_ntile(spark, odd):
    df = read_orders(spark, odd)
    got = sales_summary(df).first()
    want = brute_force(df)
    assert (got.q1_sales, got.q3_sales) == (want.q1, want.q3)
