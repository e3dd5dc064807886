"""Payloads of unexpected shape, made up for the tests."""

import datetime as dt
import json

from helpers import item, order_event, raw_orders_df, ts

from ordermart.functions.payload import payload_is_valid
from ordermart.operators.incremental import high_water_mark
from ordermart.plans import staging
from ordermart.plans.quality import EMAIL_PATTERN

LOADED = ts("2024-07-03T00:00:00")


def changed(event_id, change, items=None):
    doc = json.loads(order_event(event_id, items or [item("P-1")]))
    change(doc)
    return (json.dumps(doc), LOADED, "web")


def test_odd_fields_leave_the_rest_of_an_event(spark):
    raw = raw_orders_df(spark, [
        changed("E1", lambda d: d.update(customer="someone")),
        changed("E2", lambda d: d["customer"].update(address="")),
        changed("E3", lambda d: d["order"].update(payment=["card"])),
    ])
    lines = {r.event_id: r for r in staging.staged_orders(raw).collect()}
    assert set(lines) == {"E1", "E2", "E3"}
    assert lines["E1"].customer_id is None and lines["E1"].order_id == "ORD-E1"
    assert lines["E2"].customer_id == "C-1" and lines["E2"].city is None
    assert lines["E3"].payment_method is None and lines["E3"].city == "Pune"
    fields = {r.event_id: r for r in staging.order_event_fields(raw).collect()}
    assert fields["E1"].email is None and fields["E1"].channel == "WEB"


def test_elements_that_are_no_objects_keep_the_other_items(spark):
    items = [item("P-1"), "loose text", None, item("P-2")]
    out = staging.order_items_exploded(raw_orders_df(spark, [changed("E1", lambda d: None, items)])).collect()
    assert sorted((r.item_position, r.product_id) for r in out) == [(0, "P-1"), (1, None), (2, None), (3, "P-2")]


def test_text_after_an_object_is_not_valid(spark):
    texts = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} xx', '{"a": 1}{"b": 2}', '{"a": 1', "[1]", "5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "data string")
    assert [r[0] for r in df.select(payload_is_valid("data")).collect()] == [True, True] + [False] * 7


def test_email_pattern_matches_to_the_very_end(spark):
    df = spark.createDataFrame([("a@b.com",), ("a@b.com\n",)], "e string")
    assert [r[0] for r in df.select(df.e.rlike(EMAIL_PATTERN)).collect()] == [True, False]


def test_high_water_mark_of_times_is_in_utc(spark):
    df = spark.sql("select timestamp'2024-11-03 05:30:00' as t")
    assert high_water_mark(df, "t") == dt.datetime(2024, 11, 3, 5, 30, tzinfo=dt.timezone.utc)
