"""Reports on small hand-made order tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from grocerlens.operators import forecast, margins
from grocerlens.streaming.sinks import read_batch_log
from grocerlens.sources.tables import CHANGE_EVENTS

from .helpers import orders


def test_discount_pilot_compares_the_two_tiers(spark):
    tiers = [("0.30", 10), ("0.3499", 20), ("0.35", -10), ("0.3999", 30), ("0.40", 50), ("0.29", 50)]
    rows = [{"category": c, "discount": d, "sales": 100, "profit": p} for c in ("Oil", "OIL ") for d, p in tiers]
    rows.append({"discount": "0.35", "sales": 0, "profit": 1})
    oil, none = sorted(margins.discount_pilot(orders(spark, rows)).collect(), key=lambda r: r.category_key is None)
    assert (oil.category_key, oil.orders_30, oil.orders_35, oil.margin_30, oil.margin_35) == ("oil", 4, 4, 15.0, 10.0)
    assert (oil.loss_share_30, oil.loss_share_35) == (0.0, 0.5)
    assert oil.change_error == pytest.approx(((100 / 3 + 1600 / 3) / 4) ** 0.5)  # sample variances over four margins each
    assert (none.orders_30, none.orders_35, none.margin_35, none.loss_share_35, none.change_error) == (0, 1, None, 0.0, None)


def months(category: str | None, first: dt.date, n: int, sales: int) -> list[dict]:
    dates = [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 3) for i in range(n)]
    return [{"category": category, "order_date": d.isoformat(), "sales": sales} for d in dates]


def test_forecast_of_new_unnamed_and_respelled_categories(spark):
    rows = months("Oil", dt.date(2018, 1, 1), 12, 100) + months("OIL", dt.date(2019, 1, 1), 12, 200)
    rows += months("Tea", dt.date(2019, 10, 1), 3, 60) + months(None, dt.date(2018, 1, 1), 24, 30)
    found = forecast.monthly_sales_forecast(orders(spark, rows), horizon=15).collect()
    by_key = {(r.category, r.forecast_month): r.forecast_sales for r in found}
    assert len(found) == len(by_key) == 3 * 15
    assert by_key["OIL", dt.date(2020, 1, 1)] == 400 and by_key["OIL", dt.date(2021, 3, 1)] == 800
    assert {v for (c, _), v in by_key.items() if c == "Tea"} == {Decimal("60.00")}
    assert {v for (c, _), v in by_key.items() if c is None} == {Decimal("30.00")}


def test_a_broken_log_is_an_error_and_a_missing_one_is_empty(spark, tmp_path):
    assert read_batch_log(spark, f"{tmp_path}/none", CHANGE_EVENTS).count() == 0
    (tmp_path / "log" / "batch_id=0").mkdir(parents=True)
    (tmp_path / "log" / "batch_id=0" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        read_batch_log(spark, f"{tmp_path}/log", CHANGE_EVENTS).count()
