"""Expected sales: rows worked out by hand, and laws over a whole table."""

import datetime as dt
from collections import Counter

import pytest

from ordermart.plans import jobs, stock

LINES = "product_id string, order_date date, quantity int, payment_status string"
DAY = dt.date(2025, 7, 1)


def sale(product, days_before, quantity=1, status="success"):
    return product, days_before and DAY - dt.timedelta(days_before), quantity, status


def forecast(spark, sales, stocked=(("A", 3), ("B", None))):
    products = spark.createDataFrame(list(stocked), "product_id string, qty_on_hand int")
    found = stock.demand_forecast(spark.createDataFrame(sales, LINES), products, DAY)
    return {r.product_id: tuple(r)[1:] for r in found.collect()}


def test_forecast_by_hand(spark):
    out = forecast(spark, [
        sale("A", 1, 4), sale("A", 28, 6), sale("A", 29, 5), sale("A", 56, None), sale("A", 40, 9, "failed"),
        sale("B", 29, 2), sale("C", 3, 7), sale("D", 1, -5), sale("D", 30, 1), sale(None, 1), sale("E", None),
        sale("F", -1), sale("G", 28 * 12 + 1, 50)])
    assert out.keys() == {"A", "B", "C", "D", "G"}
    a = (10 + 0.9 * 5) / 1.9
    assert out["A"] == (10, 5.0, pytest.approx(a), 3, pytest.approx(a - 3))
    assert out["B"] == (0, 2.0, pytest.approx(1.8 / 1.9), None, None)
    assert out["C"] == (7, 0.0, pytest.approx(7.0), None, None)
    assert out["D"][:3] == (-5, 1.0, 0.0)
    assert out["G"][0] == 0 and out["G"][1] > 0 and out["G"][2] == 0


def test_enough_stock_lacks_nothing(spark):
    assert forecast(spark, [sale("A", 1, 2)])["A"] == (2, 0.0, 2.0, 3, 0.0)


def test_forecast_beats_repeating_the_last_period(spark, medium_tables):
    fact = jobs.build_order_facts(spark, medium_tables).where("payment_status = 'success'")
    start = DAY - dt.timedelta(28)
    before = Counter()
    for r in fact.where("product_id is not null").select("product_id", "order_date", "quantity").collect():
        if r.order_date and start - dt.timedelta(28) <= r.order_date < start:
            before[r.product_id] += r.quantity or 0
    out = jobs.build_demand_forecast(spark, medium_tables).collect()
    assert len(out) > 100 and len({r.product_id for r in out}) == len(out)
    assert (sum((r.test_forecast - r.test_actual) ** 2 for r in out)
            < sum((before[r.product_id] - r.test_actual) ** 2 for r in out))
