"""Streaming jobs: restarts resume, redelivered and late events change nothing, results equal batch."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from grocerlens.sources.tables import FEED_LINES, LOADED_ORDERS
from grocerlens.streaming import jobs as streams
from grocerlens.streaming.sinks import batch_log_writer, compact_batch_log, read_batch_log, run_until_caught_up
from .helpers import orders

HEADER = "Order ID,Customer Name,Category,Sub Category,City,Order Date,Region,Sales,Discount,Profit,State"
T0 = dt.datetime(2019, 5, 1, 9, 0)


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_feed_ingest_resumes_and_counts_each_record_once(spark):
    work = tempfile.mkdtemp(prefix="stream-feed-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    # Made-up inbound lines for the test.
    first = [
        ("in/a.csv", 1, HEADER, T0),
        ("in/a.csv", 2, "OD1,Ann,Bakery,Bread,Ville,1-2-2017,North,10,0.1,2,S", T0),
        ("in/a.csv", 3, "OD2,Bob,Bakery,Cake,Ville,2-2-2017,North,20,0.1,4,S", T0),
        ("in/a.csv", 4, "OD3,Bob,Bakery,Cake,Ville,30-2-2017,North,20,0.1,4,S", T0),
    ]
    land(spark.createDataFrame(first, FEED_LINES), landing)
    for q in streams.start_feed_ingest(spark, landing, out, ckpt):
        run_until_caught_up(q)
    assert streams.read_ingested_orders(spark, out).count() == 2

    later = T0 + dt.timedelta(days=3)
    resend = [(f.replace("a.csv", "a_resend.csv"), n, text, later) for f, n, text, _ in first]
    fresh = [("in/b.csv", 1, HEADER, later), ("in/b.csv", 2, "OD4,Cy,Bakery,Bread,Town,3-2-2017,East,5,0,1,S", later)]
    land(spark.createDataFrame(resend + fresh, FEED_LINES), landing)
    for q in streams.start_feed_ingest(spark, landing, out, ckpt):
        run_until_caught_up(q)
    ingested = streams.read_ingested_orders(spark, out)
    assert sorted(r.order_id for r in ingested.collect()) == ["OD1", "OD2", "OD4"]
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.file_name for r in quarantine.collect()) == ["in/a.csv", "in/a_resend.csv"]

    # A restart with nothing new changes nothing.
    for q in streams.start_feed_ingest(spark, landing, out, ckpt):
        run_until_caught_up(q)
    assert streams.read_ingested_orders(spark, out).count() == 3


def test_small_feed_files_share_a_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-feed-")
    for n in range(3):
        # Made-up inbound lines for the test.
        lines = [(f"in/{n}.csv", 1, HEADER, T0), (f"in/{n}.csv", 2, f"OD{n},Ann,Bakery,Bread,Ville,1-2-2017,North,10,0.1,2,S", T0)]
        land(spark.createDataFrame(lines, FEED_LINES), f"{work}/landing")
    for q in streams.start_feed_ingest(spark, f"{work}/landing", f"{work}/out", f"{work}/ckpt"):
        run_until_caught_up(q)
        assert [p["batchId"] for p in q.recentProgress if p["numInputRows"]] == [0]
    assert streams.read_ingested_orders(spark, f"{work}/out").count() == 3


def _change(change_id, order_id, op, at, sales=None):
    values = (
        ["Ann", "Bakery", "Bread", "Ville", dt.date(2017, 2, 1), "North", Decimal(sales), Decimal("0.1"),
         Decimal("1.00"), "S"]
        if op == "upsert"
        else [None] * 10
    )
    return (change_id, order_id, op, at, *values)


def test_late_older_row_does_not_move_last_order(spark):
    work = tempfile.mkdtemp(prefix="stream-last-")
    landing = f"{work}/landing"
    land(orders(spark, [{"customer_name": "Ann", "order_date": "2019-03-01"}]), landing)
    run_until_caught_up(streams.start_customer_last_order(spark, landing, f"{work}/log", f"{work}/ck"))
    land(orders(spark, [{"customer_name": "Ann", "order_date": "2018-01-01"}, {"order_date": "2018-01-01"}]), landing)
    run_until_caught_up(streams.start_customer_last_order(spark, landing, f"{work}/log", f"{work}/ck"))
    got = {r.customer_name: r.last_order_date for r in streams.read_customer_last_order(spark, f"{work}/log").collect()}
    assert got == {"Ann": dt.date(2019, 3, 1), None: dt.date(2018, 1, 1)}


def test_compacting_a_log_changes_nothing_and_spares_old_batches(spark):
    log, schema = f"{tempfile.mkdtemp(prefix='stream-log-')}/log", streams.LAST_ORDER
    write, day = batch_log_writer(log), dt.date(2019, 1, 1)
    compact_batch_log(spark, log, schema, ["customer_name"])  # nothing there yet
    expected = {}
    for batch in range(6):
        changed = {name: day + dt.timedelta(days=batch) for name in ("Ann", None, f"New {batch}")}
        write(spark.createDataFrame(list(changed.items()), schema), batch)
        expected |= changed
        if batch in (0, 2, 4):
            compact_batch_log(spark, log, schema, ["customer_name"])
            compact_batch_log(spark, log, schema, ["customer_name"])
        assert {r.customer_name: r.last_order_date for r in streams.read_customer_last_order(spark, log).collect()} == expected
    rows = read_batch_log(spark, log, schema)
    assert sorted(r.batch_id for r in rows.select("batch_id").distinct().collect()) == [3, 4, 5]
