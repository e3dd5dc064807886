import datetime as dt

from helpers import order_event, raw_orders_df, ts
from pyspark.sql import functions as F


def customer_rows(spark):
    # Deliveries over three days for two customers (made up for the test).
    return raw_orders_df(spark, [
        (order_event("E1", [], customer=" C-1 "), ts("2024-07-01 10:00:00"), "web"),
        (order_event("E2", [], customer="C-1"), ts("2024-07-01 12:00:00"), "web"),
        (order_event("E3", [], customer="C-2"), ts("2024-07-02 09:00:00"), "web"),
        (order_event("E4", [], customer="C-1", test="true"), ts("2024-07-03 08:00:00"), "web"),
        (order_event("E5", [], customer=None), ts("2024-07-03 08:00:00"), "web"),
    ])


def test_product_price_changes_report_real_changes_only(spark, small_tables):
    from ordermart.plans.jobs import build_product_price_changes
    out = build_product_price_changes(spark, small_tables).collect()
    assert out
    for r in out:
        assert (r.old_list_price, r.old_is_available) != (r.new_list_price, r.new_is_available)
        if r.old_list_price not in (None, 0.0) and r.new_list_price is not None:
            want = (r.new_list_price - r.old_list_price) / r.old_list_price * 100
            assert abs(r.price_change_pct - want) < 1e-9
