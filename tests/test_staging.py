from helpers import (item, order_event, product_record, raw_orders_df,
                     raw_products_df, rows, ts)

from ordermart.plans import staging


def test_latest_delivery_wins_and_ties_go_to_greater_payload(spark):
    # Made-up deliveries: a correction, an equal-time pair and a replay loaded earlier.
    old = order_event("E1", [item("P1", qty="1")])
    new = order_event("E1", [item("P1", qty="3")])
    tie_a = order_event("E2", [item("P1", qty="1")], status="AAA")
    tie_b = order_event("E2", [item("P1", qty="1")], status="ZZZ")
    replay = order_event("E1", [item("P1", qty="5")])
    raw = raw_orders_df(spark, [
        (old, ts("2024-07-02 10:00:00"), "web"), (new, ts("2024-07-03 10:00:00"), "web"),
        (replay, ts("2024-07-01 09:00:00"), "web"),
        (tie_a, ts("2024-07-02 10:00:00"), "web"), (tie_b, ts("2024-07-02 10:00:00"), None)])
    out = {r.event_id: r for r in staging.staged_orders(raw).collect()}
    assert out["E1"].quantity == 3
    assert out["E2"].payment_status == "zzz"


def test_a_delivery_with_text_after_its_payload_hides_nothing(spark):
    # Made-up damage: a second object or stray text behind the payload.
    good, record = order_event("E1", [item("P1")]), product_record("P1", 100.0)
    raw = raw_orders_df(spark, [(good, ts("2024-07-02"), "web"), (good + " x", ts("2024-07-03"), "web"),
                                (good + good, ts("2024-07-04"), "web"), (good[:-9], ts("2024-07-05"), "web")])
    assert [r.event_id for r in staging.staged_orders(raw).collect()] == ["E1"]
    assert staging.latest_event_deliveries(raw).where("event_id is null").count() == 1
    products = raw_products_df(spark, [(record, ts("2024-07-02")), (record + "]", ts("2024-07-03"))])
    out = {r.product_id: r.list_price for r in staging.staged_products(products).collect()}
    assert out == {"P1": 100.0, None: None}


def test_test_flag_rules_and_lone_item_object(spark):
    raw = raw_orders_df(spark, [
        (order_event("T1", [item("P1")], test="TRUE"), ts("2024-07-02 10:00:00"), "web"),
        (order_event("T2", [item("P1")], test="1"), ts("2024-07-02 10:00:00"), "web"),
        (order_event("T3", [item("P1")], drop_test=True), ts("2024-07-02 10:00:00"), "web"),
        (order_event("T4", item("P9")), ts("2024-07-02 10:00:00"), "web"),
        (order_event("T5", []), ts("2024-07-02 10:00:00"), "web"),
        (order_event("T6", [item("P1"), item("P1")]), ts("2024-07-02 10:00:00"), "web"),
    ])
    got = sorted((r.event_id, r.product_id) for r in staging.staged_orders(raw).collect())
    assert got == [("T2", "P1"), ("T4", "P9"), ("T6", "P1"), ("T6", "P1")]


def test_newer_test_delivery_hides_older_real_one(spark):
    raw = raw_orders_df(spark, [
        (order_event("E1", [item("P1")]), ts("2024-07-02 10:00:00"), "web"),
        (order_event("E1", [item("P1")], test="true"), ts("2024-07-03 10:00:00"), "web")])
    assert staging.staged_orders(raw).count() == 0


def test_broken_payloads_share_the_null_event_group(spark):
    # Truncated JSON text, made up for the test.
    good = order_event("E1", [item("P1")])
    raw = raw_orders_df(spark, [
        (good[:60], ts("2024-07-02 10:00:00"), "web"),
        (good, ts("2024-07-01 10:00:00"), "web")])
    latest = staging.latest_order_deliveries(raw).collect()
    assert [r.event_id for r in latest] == ["E1"]
    bad = staging.unparsable_order_deliveries(raw).collect()
    assert len(bad) == 1 and bad[0].data == good[:60]
    fields = staging.order_event_fields(raw).collect()
    assert sorted(r.event_id or "" for r in fields) == ["", "E1"]


def test_item_audit_positions(spark):
    raw = raw_orders_df(spark, [
        (order_event("E1", [item("P1"), item(" P2 ", disc=12.5)]), ts("2024-07-02 10:00:00"), "w"),
        (order_event("E1", [item("P1")]), ts("2024-07-02 10:00:00"), "w")])
    got = sorted((r.item_position, r.product_id, r.discount_pct)
                 for r in staging.order_items_exploded(raw).collect())
    assert got == [(0, "P1", "0"), (0, "P1", "0"), (1, " P2 ", "12.5")]


def test_products_latest_record_and_cleaning(spark):
    raw = raw_products_df(spark, [
        (product_record(" P1 ", price=100.0), ts("2024-07-01 00:00:00")),
        (product_record("P1", price=120.0, available="y", qty="12"), ts("2024-07-05 00:00:00")),
        (product_record("P2", price=0.0, available="Yes ", qty="n/a"), ts("2024-07-05 00:00:00")),
    ])
    out = {r.product_id: r for r in staging.staged_products(raw).collect()}
    p1, p2 = out["P1"], out["P2"]
    assert p1.list_price == 120.0 and p1.is_available is False and p1.margin_pct == 58.33
    assert p1.category == "Electronics" and p1.brand == "Acme Corp" and p1.tags == "a,b"
    assert p1.is_low_stock is False and p1.warehouse_code == "WH-A"
    assert p2.margin_pct is None and p2.qty_on_hand is None and p2.is_low_stock is False
    forms = {r.product_id: r for r in staging.product_availability_forms(raw).collect()}
    assert forms["P1"].differs and forms["P2"].differs


def test_staged_orders_do_not_depend_on_input_partitioning(spark, small_tables):
    from ordermart.sources.readers import read_tables
    raw = read_tables(spark, small_tables).raw_orders
    a = rows(staging.staged_orders(raw))
    b = rows(staging.staged_orders(raw.repartition(7)))
    assert a == b
