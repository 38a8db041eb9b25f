"""Builders for small order tables used by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from grocerlens.sources.tables import LOADED_ORDERS

BASE_TIME = dt.datetime(2020, 1, 1, 12, 0, 0)


def orders(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """An order table from partial rows; missing columns are NULL, ``ingested_at`` defaults to a fixed time."""
    full = []
    for row in rows:
        values = []
        for field in LOADED_ORDERS.fields:
            value = row.get(field.name)
            if field.name == "ingested_at" and value is None:
                value = BASE_TIME
            if field.name in ("sales", "profit", "discount") and isinstance(value, (int, str)):
                value = Decimal(str(value))
            if field.name == "order_date" and isinstance(value, str):
                value = dt.date.fromisoformat(value)
            values.append(value)
        full.append(tuple(values))
    return spark.createDataFrame(full, LOADED_ORDERS)
