"""Exact decimal helpers against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grocerlens.functions import discount_tier, exact_ratio, profit_margin


def half_away(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


money = st.integers(min_value=-(10**10) + 1, max_value=10**10 - 1).map(lambda c: Decimal(c).scaleb(-2))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(money, st.integers(min_value=-(10**6), max_value=10**6)), min_size=1, max_size=40),
    st.sampled_from([0, 1, 2, 6, 8]),
)
def test_exact_ratio_matches_decimal_division(spark, pairs, places):
    df = spark.createDataFrame(
        [(n, Decimal(d)) for n, d in pairs], "n decimal(12,2), d decimal(12,0)"
    )
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"), places)).collect()]
    from decimal import localcontext

    with localcontext() as ctx:
        ctx.prec = 80
        want = [None if d == 0 else half_away(n / Decimal(d), places) for n, d in pairs]
    assert got == want


def test_exact_ratio_rounds_ties_away_from_zero(spark):
    # Means of 1.00 and 1.01 (and their negatives) sit exactly on a tie at two places.
    df = spark.createDataFrame(
        [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("0.05"), 1), (Decimal("1"), 3)],
        "n decimal(10,2), d long",
    )
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.05"), Decimal("0.33")]


def test_profit_margin_and_tiers(spark):
    rows = [
        (Decimal("1000.00"), Decimal("250.00"), Decimal("0.1000")),
        (Decimal("300.00"), Decimal("100.00"), Decimal("0.2000")),
        (Decimal("2000.01"), Decimal("500.00"), Decimal("0.2500")),
        (Decimal("0.00"), Decimal("5.00"), Decimal("-0.0500")),
        (None, Decimal("5.00"), None),
        (Decimal("500.00"), Decimal("-61.25"), Decimal("0.4000")),
    ]
    df = spark.createDataFrame(rows, "sales decimal(10,2), profit decimal(10,2), discount decimal(5,4)")
    got = df.select(profit_margin().alias("m"), discount_tier().alias("t")).collect()
    assert [r.m for r in got] == [
        Decimal("25.0000"),
        Decimal("33.3333"),
        Decimal("24.9999"),
        None,
        None,
        Decimal("-12.2500"),
    ]
    assert [r.t for r in got] == [
        Decimal("0.1"),
        Decimal("0.2"),
        Decimal("0.2"),
        Decimal("-0.1"),
        None,
        Decimal("0.4"),
    ]
