"""Retention, carts and baskets: rows worked out by hand, and brute force over
a whole table."""

import datetime as dt
from collections import Counter, defaultdict

from helpers import loose_rows, ts

from ordermart.plans import customers, jobs, reports, staging
from ordermart.sources.readers import read_tables

LINES = ("event_type string, payment_status string, customer_id string, order_id string, product_id string, "
         "occurred_at timestamp, order_date date, net_amount double, country_code string, currency_code string")


def line(customer, order, product, *, date=None, at=None, kind="order_placed", status="success", net=10.0,
         country="IN", currency="INR"):
    return (kind, status, customer, order, product, at and ts(at), date and dt.date.fromisoformat(date), net,
            country, currency)


def test_retention_by_hand(spark):
    out = customers.customer_retention(spark.createDataFrame([
        line("C1", "O1", "P", date="2024-07-01"), line("C1", "O1", "P", date="2024-07-31"),
        line("C1", "O2", "P", date="2025-01-02", net=None), line("C2", "O3", "P", date="2024-07-09"),
        line("C2", "O4", "P", date="2024-06-09", status="failed"), line("C3", "O5", "P", date="2024-06-30"),
        line(None, "O6", "P", date="2024-05-09"), line("C1", "O7", "P"),
        line("C1", "O8", "P", date="2024-01-01", kind="checkout")], LINES)).collect()
    july, june = dt.date(2024, 7, 1), dt.date(2024, 6, 1)
    assert sorted(map(tuple, out)) == [(june, 0, 1, 1, 100.0, 10.0), (july, 0, 2, 2, 100.0, 30.0),
                                       (july, 6, 2, 1, 50.0, None)]


def test_carts_by_hand(spark):
    cart = {"kind": "add_to_cart", "status": None}
    lines = spark.createDataFrame([
        line("C1", None, "P1", at="2024-07-01 10:00:00", **cart), line("C1", "O", "P1", at="2024-07-01 10:00:00", status="failed"),
        line("C1", None, "P2", at="2024-07-02", **cart), line("C1", "O", "P2", at="2024-07-01"),
        line("C1", None, "P2", at="2024-07-03", kind="checkout"), line("C1", None, "P2", at="2024-07-03", kind="checkout"),
        line("C2", None, "P1", at="2024-07-03", **cart), line(None, None, "P1", at="2024-07-03", **cart),
        line("C2", None, "P1", **cart), line("C3", None, "P1", at="2024-07-03", kind="refund_requested")], LINES)
    products = spark.createDataFrame([("P1", "One", 5.0, True)], "product_id string, product_name string, list_price float, is_available boolean")
    out = sorted(map(tuple, customers.abandoned_carts(lines, products).collect()))
    assert out == [("C1", "P2", 3, dt.datetime(2024, 7, 3), True, None, None, None),
                   ("C2", "P1", 1, dt.datetime(2024, 7, 3), False, "One", 5.0, True)]


def test_sales_tax_by_hand(spark):
    countries = spark.createDataFrame([("IN", 18.0)], "country_code string, tax_rate_pct float")
    out = reports.monthly_sales_tax(spark.createDataFrame([
        line("C1", "O1", "P", date="2024-07-01"), line("C1", "O1", "P", date="2024-07-02"),
        line("C1", "O2", "P", date="2024-07-02", currency=None), line("C1", None, "P", country="ZZ", net=None)], LINES), countries)
    assert loose_rows(out) == loose_rows([
        (2024, 7, "IN", "INR", 1, 20.0, 18.0, 3.6), (2024, 7, "IN", None, 1, 10.0, 18.0, 1.8),
        (None, None, "ZZ", "INR", 0, None, None, None)])


def bought_together(baskets):
    """The same report by looping over all pairs."""
    sold, pairs = Counter(p for b in baskets for p in b), defaultdict(Counter)
    for basket in baskets:
        for p in basket:
            pairs[p].update(basket - {p})
    return [(p, c, rank, n, sold[p], n / sold[p] * 100, n * len(baskets) / (sold[p] * sold[c]))
            for p, found in pairs.items()
            for rank, (c, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:5], 1)]


def test_bulk_orders_repeats_and_ties_in_baskets(spark):
    baskets = [{"B", "A"}, {"A", "C"}, {"A"}, {f"P{i:03}" for i in range(120)}, {"A", "P001"}]
    rows = [line("C", f"O{i}", p) for i, b in enumerate(baskets) for p in [*b, *sorted(b)[:2]]]
    rows += [line("C", None, "A"), line("C", None, "B"), line("C", "O9", None), line("C", "O8", "A", status="failed"),
             line("C", "O8", "B", status="failed")]
    out = customers.products_bought_together(spark.createDataFrame(rows, LINES))
    assert loose_rows(out) == loose_rows(bought_together(baskets))


def test_reports_over_a_whole_table(spark, medium_tables):
    staged = staging.staged_orders(read_tables(spark, medium_tables).raw_orders).collect()
    baskets, carts, last = defaultdict(set), defaultdict(list), {}
    for r in staged:
        key = (r.customer_id, r.product_id)
        if r.event_type == "order_placed" and r.payment_status == "success" and r.order_id and r.product_id:
            baskets[r.order_id].add(r.product_id)
        if None in (*key, r.occurred_at):
            continue
        if r.event_type == "order_placed":
            last[key] = max(last.get(key, r.occurred_at), r.occurred_at)
        elif r.event_type in ("add_to_cart", "checkout"):
            carts[key].append((r.occurred_at, r.event_type))
    got = jobs.build_products_bought_together(spark, medium_tables)
    assert loose_rows(got) == loose_rows(bought_together(list(baskets.values())))
    left = {k: [c for c in v if k not in last or c[0] > last[k]] for k, v in carts.items()}
    want = sorted((*k, len(v), max(v)[0], any(c[1] == "checkout" for c in v)) for k, v in left.items() if v)
    assert sorted(tuple(r)[:5] for r in jobs.build_abandoned_carts(spark, medium_tables).collect()) == want
