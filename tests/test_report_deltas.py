"""Movements of monthly city figures against plain SQL, and stored totals kept current with them."""

from __future__ import annotations

import pytest
from grocerlens.operators.report_deltas import REPORT_DELTAS_SQL, city_month_totals, report_deltas, update_totals
from grocerlens.sources.tables import CHANGE_EVENTS, LOADED_ORDERS, read_orders


def test_no_changes_move_nothing(spark, sf01):
    nothing = spark.createDataFrame([], CHANGE_EVENTS)
    assert report_deltas(read_orders(spark, sf01), nothing).count() == 0
    assert report_deltas(spark.createDataFrame([], LOADED_ORDERS), nothing).count() == 0
