"""Active customers, stock at past closes and table changes, against brute force."""

import datetime as dt
from collections import Counter, defaultdict

from helpers import loose_rows, product_record, raw_products_df, rows, ts

from ordermart.operators.changes import table_changes
from ordermart.operators.filters import loaded_before
from ordermart.plans import active_customers, jobs, staging, stock
from ordermart.sources.readers import read_tables

LINES = "event_id string, event_type string, customer_id string, order_date date"


def test_active_customers_of_a_whole_table(spark, medium_tables):
    days = defaultdict(set)
    for r in staging.staged_orders(read_tables(spark, medium_tables).raw_orders).collect():
        if r.event_type == "order_placed" and r.customer_id is not None and r.order_date is not None:
            days[r.order_date].add(r.customer_id)
    got = {r.order_date: r[1:] for r in jobs.build_active_customers(spark, medium_tables).collect()}
    assert got.keys() == days.keys()
    for day, counts in got.items():
        for span, count in zip((1, 7, 30), counts):
            exact = len(set().union(*(days.get(day - dt.timedelta(i), ()) for i in range(span))))
            assert abs(count - exact) <= (1 if exact < 20 else 0.05 * exact), (day, span)


def test_summaries_follow_corrected_lines(spark, scratch_dir):
    first, second, third = dt.date(2024, 7, 1), dt.date(2024, 7, 2), dt.date(2024, 7, 9)
    before = spark.createDataFrame([("E1", "order_placed", "A", first), ("E2", "order_placed", "B", second),
                                    (None, "order_placed", "C", second), ("E3", "checkout", "D", third)], LINES)
    after = spark.createDataFrame([("E1", "order_placed", "A", third), ("E2", "order_placed", "B", second),
                                   (None, "order_placed", "b", second), (None, "order_placed", "b", second)], LINES)
    days = active_customers.changed_days(before, after, spark.createDataFrame([("E1",), (None,)], "event_id string"))
    assert {r[0] for r in days.collect()} == {first, second, third}
    active_customers.store_daily_customers(before, scratch_dir, 0)
    active_customers.store_daily_customers(after, scratch_dir, 1, days)
    got = active_customers.active_customers(active_customers.read_daily_customers(spark, scratch_dir))
    assert rows(got) == rows([(second, 2, 2, 2), (third, 1, 1, 3)])


def test_stock_at_closes_equals_staging_at_each(spark, small_tables):
    raw = read_tables(spark, small_tables).raw_products
    want = []
    for close in jobs.CLOSES:
        groups = defaultdict(list)
        for r in staging.staged_products(loaded_before(raw, close)).where("product_id is not null").collect():
            groups[r.warehouse_code, r.category].append(r)
        want += [(close.date(), *key, len(held), sum(r.qty_on_hand or 0 for r in held),
                  float(sum((r.qty_on_hand or 0) * (r.cost_price or 0) for r in held)),
                  sum(bool(r.is_low_stock) for r in held)) for key, held in groups.items()]
    got = sorted(map(tuple, jobs.build_inventory_value(spark, small_tables).collect()), key=repr)
    want.sort(key=repr)
    assert [r[:5] + r[6:] for r in got] == [r[:5] + r[6:] for r in want]
    assert all(abs(a[5] - b[5]) < 1e-3 for a, b in zip(got, want))


def test_a_product_keeps_its_stock_until_the_next_delivery(spark):
    raw = raw_products_df(spark, [
        (product_record("P", qty="3", cost=2.0), ts("2024-07-05")), (product_record("P", qty=None), ts("2024-09-01")),
        (product_record(None, qty="9"), ts("2024-07-05")), ("{broken", ts("2024-07-05"))])
    closes = [ts(f"2024-{month:02}-01") for month in (7, 8, 9, 10)]
    got = [(r.closed_on.month, r.products, r.units_on_hand, r.stock_value)
           for r in stock.inventory_value(raw, closes).orderBy("closed_on").collect()]
    assert got == [(8, 1, 3, 6.0), (9, 1, 3, 6.0), (10, 1, 0, 0.0)]


def test_changes_turn_the_old_table_into_the_new(spark):
    old = [("a", 1), ("a", 1), ("b", None), ("c", 2)]
    new = [("a", 1), ("b", None), ("b", None), ("b", None), (None, None)]
    before, after = (spark.createDataFrame(x, "k string, v int") for x in (old, new))
    assert rows(table_changes(before, after)) == rows(
        [("delete", "a", 1), ("delete", "c", 2), ("insert", "b", None), ("insert", "b", None), ("insert", None, None)])


def test_fact_changes_lead_from_one_state_to_the_next(spark, small_tables):
    changes = jobs.build_order_facts_changes(spark, small_tables)
    now = Counter(map(repr, loose_rows(jobs.build_order_facts(spark, small_tables).select(*changes.columns[1:]))))
    inserted, deleted = (Counter(map(repr, loose_rows(changes.where(f"change = '{c}'").drop("change"))))
                         for c in ("insert", "delete"))
    assert inserted and deleted and not inserted & deleted
    assert not inserted - now
