"""Every report against its reference SQL, run on DuckDB over the same tables.

Both sides read the same Parquet files; results are compared as multisets of
rows with identical column names.  The ``odd`` tables add NULLs in every
column, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from grocerlens.operators import (
    baskets,
    quality,
)
from grocerlens.sources.tables import read_city_directory, read_order_items, read_orders

from .conftest import as_rows, duck_over


def _check(spark_df, folder: str, sql: str) -> None:
    con = duck_over(folder)
    expected = con.sql(sql)
    assert spark_df.columns == [c for c in expected.columns]
    assert as_rows(spark_df.collect()) == as_rows(expected.fetchall())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_city_region_conformance(spark, request, folder):
    path = request.getfixturevalue(folder)
    result = quality.city_region_conformance(read_orders(spark, path), read_city_directory(spark, path))
    _check(result, path, quality.CITY_REGION_CONFORMANCE_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_basket_profile(spark, request, folder):
    path = request.getfixturevalue(folder)
    _check(baskets.basket_profile(read_orders(spark, path), read_order_items(spark, path)), path, baskets.BASKET_PROFILE_SQL)
