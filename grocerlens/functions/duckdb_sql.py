"""SQL fragments for DuckDB that state the reports' exact decimal rules.

The reports carry reference SQL, run by the tests on DuckDB over the same
tables, as an independent statement of what each report returns.  DuckDB
divides decimals in doubles, so these fragments spell out the exact rules
in 128-bit integers: scale both operands to whole numbers ``a`` and ``b``;
the quotient rounded half away from zero to ``places`` is then
``sign(a) * sign(b) * ((2|a| * 10^places + |b|) // 2|b|)``.
"""

from __future__ import annotations


def _whole(expr: str, scale: int) -> str:
    return f"CAST(({expr}) * {10**scale} AS HUGEINT)"


def exact_ratio_sql(num: str, den: str, num_scale: int, den_scale: int, places: int) -> str:
    """``num / den`` rounded half away from zero to ``places`` as ``DECIMAL(38, places)``; NULL when ``den`` is 0."""
    a, b = _whole(num, num_scale), _whole(den, den_scale)
    q = (
        f"((2 * abs({a}) * {10 ** (den_scale + places)} + abs({b}) * {10**num_scale})"
        f" // (2 * abs({b}) * {10**num_scale}))"
    )
    value = f"CAST(sign({a}) * sign({b}) * {q} AS DECIMAL(38,0))"
    if places:
        value = f"CAST(sign({a}) * sign({b}) * {q} AS DECIMAL(30,0)) * 0.{'0' * (places - 1)}1"
    return f"CAST(CASE WHEN ({den}) = 0 THEN NULL ELSE {value} END AS DECIMAL(38,{places}))"


def mean_sql(col: str, scale: int, places: int) -> str:
    """``rN`` of the mean of the non-NULL values of a decimal column of the given scale."""
    return exact_ratio_sql(f"SUM({col})", f"COUNT({col})", scale, 0, places)


def round_sql(expr: str, places: int) -> str:
    """An exact decimal rounded half away from zero, typed ``DECIMAL(38, places)``."""
    return f"CAST(ROUND({expr}, {places}) AS DECIMAL(38,{places}))"


#: The per-order margin: profit / sales * 100 at 4 places, NULL on NULL inputs or zero sales.
MARGIN_SQL = f"CAST({exact_ratio_sql('profit * 100', 'sales', 2, 2, 4)} AS DECIMAL(16,4))"

#: The discount tier floor(discount * 10) / 10 as a one-place decimal.
TIER_SQL = "CAST(CAST(floor(discount * 10) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1))"

#: The orders with their margin, as a CTE body.
ORDERS_WITH_MARGIN = f"SELECT *, {MARGIN_SQL} AS margin FROM grocery_orders"
