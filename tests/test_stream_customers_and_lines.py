"""Streams of lapses and of orders with their lines: any batches and restarts give what the whole tables give."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from grocerlens.functions.text import fold_text
from grocerlens.plans import jobs
from grocerlens.sources.tables import read_order_items, read_orders
from grocerlens.streaming import lapses, order_lines
from grocerlens.streaming.sinks import run_until_caught_up

from .conftest import as_rows, duck_over
from .helpers import orders


def plain_lapses(rows, days: int) -> set[tuple]:
    held = defaultdict(set)
    for name, day, loaded in rows:
        if name and fold_text(name) and day and 0 <= (loaded.date() - day).days <= 7:
            held[fold_text(name)].add(day)
    latest = max(d for dates in held.values() for d in dates)
    found = set()
    for key, dates in held.items():
        ordered = sorted(dates)
        for day, following in zip(ordered, [*ordered[1:], dt.date.max]):
            lapsed_on = day + dt.timedelta(days=days + 1)
            if following >= lapsed_on and lapsed_on <= latest - dt.timedelta(days=7):
                found.add((key, day, lapsed_on))
    return found


def test_lapses_are_reported_once_over_restarts(spark):
    rng = random.Random(5)
    start = dt.datetime(2018, 1, 1, 8)
    rows = []
    for _ in range(900):
        loaded = start + dt.timedelta(hours=rng.randrange(24 * 400))
        day = loaded.date() - dt.timedelta(days=rng.choice([0, 0, 1, 3, 7, 8, 40, -1]))
        rows.append((rng.choice(["Ann", "ann ", "Bób", "Bob", "Cy", None, " ", *(f"c{i}" for i in range(60))]), day, loaded))
    rows.sort(key=lambda r: r[2])
    work = tempfile.mkdtemp(prefix="stream-lapses-")
    reported = []
    for part in range(6):
        some = [dict(zip(("customer_name", "order_date", "ingested_at"), r)) for r in rows[part * 150 : part * 150 + 150]]
        orders(spark, some).repartition(2).write.mode("append").parquet(f"{work}/in")
        run_until_caught_up(lapses.start_lapsed_customers(spark, f"{work}/in", f"{work}/out", f"{work}/state", days=30))
        reported.append(lapses.read_lapsed_customers(spark, f"{work}/out").count())
    found = [tuple(r) for r in lapses.read_lapsed_customers(spark, f"{work}/out").collect()]
    assert len(found) == len(set(found)) and set(found) == plain_lapses(rows, 30)
    assert 0 < reported[2] < reported[-1]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_lapsed_customers(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = [tuple(r) for r in jobs.run_stream_lapsed_customers(spark, path).collect()]
    rows = read_orders(spark, path).select("customer_name", "order_date", "ingested_at").collect()
    assert len(found) == len(set(found)) and set(found) == plain_lapses(rows, 365)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_order_lines_arriving_in_any_order(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = as_rows(duck_over(path).execute(order_lines.ORDER_LINES_SQL).fetchall())
    assert as_rows(jobs.run_stream_order_lines(spark, path).collect()) == expected
    work = tempfile.mkdtemp(prefix="stream-lines-")
    items, loaded = read_order_items(spark, path), read_orders(spark, path)
    for part in (0, 1):  # lines of the second half come before their orders, and some rows twice
        items.where(F.pmod(F.hash("order_id", "line_no"), F.lit(3)) != part).write.mode("append").parquet(f"{work}/lines")
        loaded.where((F.hash("order_id") % 2 == 0) | F.lit(part == 1)).write.mode("append").parquet(f"{work}/orders")
        query = order_lines.start_order_lines(spark, f"{work}/orders", f"{work}/lines", f"{work}/log", f"{work}/state", files_per_batch=1)
        run_until_caught_up(query)
    assert as_rows(order_lines.read_order_lines(spark, f"{work}/log").collect()) == expected


def test_tables_in_folders_stream_like_single_files(spark, sf01):
    work = tempfile.mkdtemp(prefix="stream-folders-")
    for name in ("grocery_orders", "order_corrections", "order_feed"):
        spark.read.parquet(f"{sf01}/{name}.parquet").repartition(3).write.parquet(f"{work}/{name}.parquet")
    for job in (jobs.run_stream_daily_sales, jobs.run_stream_customer_last_order, jobs.run_stream_order_corrections, jobs.run_stream_feed_ingest):
        single = as_rows(job(spark, sf01).collect())
        assert single and as_rows(job(spark, work).collect()) == single
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.run_stream_daily_sales(spark, f"{work}/nowhere")
