"""Order CSV files read from storage agree with the feed parser line by line."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from grocerlens.sources import csv_files
T0 = dt.datetime(2019, 5, 1, 9, 0)


def test_unknown_error_mode(spark):
    with pytest.raises(ValueError):
        csv_files.read_order_csv(spark, "/nowhere", on_error="skip")
