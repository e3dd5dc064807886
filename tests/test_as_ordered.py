"""Catalogue records as of the order, and revenue as of each close."""

import bisect
import datetime as dt
from collections import defaultdict

import pytest
from helpers import item, loose_rows, order_event, product_record, raw_orders_df, raw_products_df, ts
from pyspark.sql import functions as F

from ordermart.operators.asof import join_latest_before
from ordermart.operators.filters import loaded_before
from ordermart.plans import as_ordered, jobs, restatements, staging
from ordermart.sources.readers import read_tables


@pytest.mark.parametrize("bucket_seconds", [7, 100, 10_000])
def test_latest_earlier_record_equals_a_search(spark, bucket_seconds):
    start = dt.datetime(2024, 7, 1)

    def at(seconds):
        return None if seconds is None else start + dt.timedelta(seconds=seconds)

    lines = [(n, f"k{n * n % 7}" if n % 11 else None, n * 37 % 300 if n % 13 else None) for n in range(400)] * 2
    records = sorted({(f"k{n % 5}", n * 53 % 280) for n in range(40)}) + [("k0", 299), ("k9", 1)]
    left = spark.createDataFrame([(n, k, at(s)) for n, k, s in lines], "n int, k string, t timestamp")
    right = spark.createDataFrame([(k, at(s), f"{k}@{s}") for k, s in records] + [(None, at(5), "x"), ("k1", None, "y")],
                                  "key string, since timestamp, name string")
    joined = join_latest_before(left, "k", "t", right, "key", "since", "found", bucket_seconds)
    times = defaultdict(list)
    for k, s in sorted(records, key=lambda r: r[1]):
        times[k].append(s)

    def latest(k, s):
        i = bisect.bisect_right(times[k], s) if k is not None and s is not None else 0
        return f"{k}@{times[k][i - 1]}" if i else None

    got = sorted((r.n, r.found.name if r.found else None) for r in joined.collect())
    assert got == sorted((n, latest(k, s)) for n, k, s in lines)


def test_lines_keep_the_record_of_their_time(spark):
    """All orders happen on 2 July 2024 at 10:00."""
    orders = raw_orders_df(spark, [
        (order_event("E1", [item("P1"), item("P2"), item("P3"), item(None), item("P1")]), ts("2024-07-03"), "web")])
    products = [(product_record(" P1 ", 100.0), ts("2024-07-01")), (product_record("P1", 120.0), ts("2024-07-02 10:00:00")),
                (product_record("P1", 110.0), ts("2024-07-02 10:00:00")), (product_record("P2", 70.0), ts("2024-07-02 10:00:01"))]
    staged = staging.staged_orders(orders)
    lines = as_ordered.order_lines_as_ordered(staged, raw_products_df(spark, products))
    prices = sorted(((r.product_id or "", r.list_price, r.record_loaded_at) for r in lines.collect()), key=repr)
    at = ts("2024-07-02 10:00:00")
    assert prices == [("", None, None), ("P1", 120.0, at), ("P1", 120.0, at), ("P2", None, None), ("P3", None, None)]
    later = products + [(product_record("P1", 999.0), ts("2024-07-09")), (product_record("P3", 5.0), ts("2024-07-09"))]
    again = as_ordered.order_lines_as_ordered(staged, raw_products_df(spark, later))
    assert loose_rows(again) == loose_rows(lines)


def test_each_close_equals_a_staging_of_what_it_knew(spark, small_tables):
    raw = read_tables(spark, small_tables).raw_orders
    closes, want, seen = jobs.CLOSES[3::3], [], {}
    for close in closes:
        known = raw if close == closes[-1] else loaded_before(raw, close)
        lines = staging.staged_orders(known).where("event_type = 'order_placed' and payment_status = 'success'")
        months = {(r[0], r[1]): (r[2], r[3] or 0.0) for r in lines.groupBy(F.year("order_date"), F.month("order_date"))
                  .agg(F.count_distinct("order_id"), F.sum("net_amount")).collect()}
        for month in {*months, *seen}:
            orders, net = months.get(month, (0, 0.0))
            want.append((close.date(), *month, orders, net, round(net - seen.get(month, 0.0), 4)))
            seen[month] = net
    assert loose_rows(restatements.revenue_restatements(raw, closes)) == loose_rows(want)


def test_a_correction_restates_earlier_months(spark):
    closes = [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (8, 9, 10, 11)]
    raw = raw_orders_df(spark, [
        (order_event("E1", [item("P1", "2")]), ts("2024-07-03"), "web"),
        (order_event("E1", [item("P1", "1")]), ts("2024-08-03"), "web"),
        (order_event("E1", [item("P1", "1")], test="true"), ts("2024-09-03"), "web"),
        (order_event("E2", [item("P1", "4")]), ts("2024-12-24"), "web")])
    rows = sorted(tuple(r) for r in restatements.revenue_restatements(raw, closes).collect())
    assert [r[3:] for r in rows] == [(1, 20.0, 20.0), (1, 10.0, -10.0), (0, 0.0, -10.0), (1, 40.0, 40.0)]
    assert {r[1:3] for r in rows} == {(2024, 7)}
