"""Customer sessions: rows worked out by hand, and brute force over a whole
table that streams in pieces with stops."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from helpers import order_event, raw_orders_df, rows, ts
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordermart.sources.readers import read_tables
from ordermart.streaming import customer_sessions as sessions
from ordermart.streaming.order_stream import start_order_stream


def stream(spark, folder, **options):
    start_order_stream(spark, f"{folder}/landing", f"{folder}/checkpoint", sessions.session_collector(f"{folder}/out"),
                       every_delivery=True, **options).awaitTermination()


def event(number, at, kind="order_placed", loaded=None, customer="C1", test="false"):
    """A made-up delivery that lists no items."""
    text = order_event(f"E{number}", [], event_type=kind, customer=customer, test=test)
    return (text.replace("02/07/2024 10:00:00", ts(at).strftime("%d/%m/%Y %H:%M:%S")), ts(loaded or at), "web")


def test_sessions_by_hand(spark, scratch_dir):
    deliveries = [
        event(1, "2024-07-01 23:50:00", "add_to_cart"), event(1, "2024-07-01 23:50:00", " ADD_TO_CART "),
        event(2, "2024-07-02 00:19:59"),                          # over midnight, a second short of a pause
        event(3, "2024-07-02 00:49:59", "checkout"),              # exactly a pause later
        event(4, "2024-07-02 01:00:00", "checkout", "2024-07-03 01:00:00"),   # 24 hours: in time
        event(5, "2024-07-02 01:10:00", loaded="2024-07-03 01:10:01"),        # too late
        event(6, "2024-07-02 01:10:00", test="TRUE"), event(7, "2024-07-02 01:10:00", customer=None),
        event(8, "2024-07-02 01:10:00", None, customer="c1"), ("{broken", ts("2024-07-02"), None)]
    raw_orders_df(spark, deliveries).coalesce(1).write.parquet(f"{scratch_dir}/landing")
    stream(spark, scratch_dir)
    found = sessions.customer_sessions(spark, f"{scratch_dir}/out").select(
        "customer_id", "session_start", "session_end", "activities", "placed_order")
    want = [("C1", ts("2024-07-01 23:50:00"), ts("2024-07-02 00:19:59"), 2, True),
            ("C1", ts("2024-07-02 00:49:59"), ts("2024-07-02 01:00:00"), 2, False),
            ("c1", ts("2024-07-02 01:10:00"), ts("2024-07-02 01:10:00"), 1, False)]
    assert rows(found) == rows(want)
    assert rows(sessions.late_deliveries(spark, f"{scratch_dir}/out")) == rows([deliveries[5]])


def test_pieces_and_a_stop_give_the_sessions_of_one_pass(spark, small_tables, scratch_dir, monkeypatch):
    raw = read_tables(spark, small_tables).raw_orders
    timed = sessions.timed_deliveries(raw).collect()
    activities, want = defaultdict(set), []
    for r in timed:
        if r["_loaded_at"] - r.occurred_at <= dt.timedelta(hours=24):
            activities[r.customer_id].add((r.occurred_at, r.event_id or "", r.event_type or ""))
    for customer, done in activities.items():
        done = sorted(done)
        cuts = [0, *[i for i in range(1, len(done)) if done[i][0] - done[i - 1][0] >= dt.timedelta(minutes=30)], len(done)]
        want += [(customer, done[a][0], done[b - 1][0], b - a, any(x[2] == "order_placed" for x in done[a:b]))
                 for a, b in zip(cuts, cuts[1:])]

    def land(part):
        raw.where(F.pmod(F.xxhash64("data"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(
            os.path.join(scratch_dir, "landing"))

    land(2)
    land(0)
    stream(spark, scratch_dir, max_files_per_trigger=1)
    land(1)
    real = sessions.write_partitioned

    def stop(df, location, by, **options):
        if location.endswith("visits"):
            raise RuntimeError("stopped")
        real(df, location, by, **options)

    with monkeypatch.context() as patch:
        patch.setattr(sessions, "write_partitioned", stop)
        with pytest.raises(StreamingQueryException):
            stream(spark, scratch_dir)
    stream(spark, scratch_dir)
    got = sessions.customer_sessions(spark, f"{scratch_dir}/out").select(
        "customer_id", "session_start", "session_end", "activities", "placed_order")
    assert rows(got) == rows(want)
    late = sessions.timed_deliveries(raw).where("too_late").select(*raw.columns)
    assert rows(sessions.late_deliveries(spark, f"{scratch_dir}/out").select(*raw.columns)) == rows(late)
