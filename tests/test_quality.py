import datetime as dt
from decimal import Decimal

from ordermart.operators import quality as Q
from ordermart.plans import quality


LINE_SCHEMA = ("event_id string, order_id string, product_id string, customer_id string, "
               "quantity int, event_type string, payment_status string, currency_code string, "
               "net_amount double, discount_pct float, order_date date, unit_price decimal(12,2), "
               "email string")


def lines(spark):
    # One clean line and lines with planted violations (made up for the test).
    return spark.createDataFrame([
        ("E1", "O1", "P1", "C1", 1, "order_placed", "success", "USD", 10.0, 5.0,
         dt.date(2024, 1, 1), Decimal("10.00"), "a@b.com"),
        ("E1", "O1", "P9", None, None, "refunded", " success", "AUD", -1.0, 61.0,
         dt.date(2030, 1, 1), Decimal("-1.00"), "A@B.COM"),
        (None, "O2", None, "C2", 2, None, None, None, 2e6, None, None, None, "x@y"),
    ], LINE_SCHEMA)


def products(spark):
    return spark.createDataFrame([("P1", 10.0, 12.0, 120.0), (None, 5.0, 1.0, 80.0),
                                  ("P1", None, 1.0, None)],
                                 "product_id string, list_price float, cost_price float, "
                                 "margin_pct double")


def test_planted_violations_are_found(spark):
    ln, pr = lines(spark), products(spark)
    assert {(r.table_name, r.value, r.occurrences) for r in quality.unique_keys(pr, ln).collect()} \
        == {("staged_products", "P1", 2), ("staged_orders", "E1", 2)}
    assert sorted((r.table_name, r.column_name) for r in quality.not_null(pr, ln).collect()) == [
        ("staged_orders", "customer_id"), ("staged_orders", "event_id"),
        ("staged_orders", "quantity"), ("staged_products", "product_id")]
    assert {(r.column_name, r.value) for r in quality.accepted_values(ln).collect()} == {
        ("event_type", "refunded"), ("payment_status", " success"), ("currency_code", "AUD")}
    assert [r.currency_code for r in quality.currency(ln).collect()] == ["AUD"]
    assert [r.product_id for r in quality.orphan_products(ln, pr).collect()] == ["P9"]
    assert [r.product_id for r in quality.list_below_cost(pr).collect()] == ["P1"]
    assert sorted(r.value for r in quality.ranges(pr, ln).collect()) == [-1.0, 120.0, 2e6]
    assert [r.email for r in quality.email_format(ln).collect()] == ["A@B.COM", "x@y"]
    assert quality.discount_cap(ln).count() == 1
    assert quality.future_orders(ln, dt.date(2025, 8, 1)).count() == 1
    assert quality.negative_prices(ln).count() == 1


def test_table_level_checks(spark):
    ln = lines(spark)
    assert quality.fact_row_count(ln).first().passed is False
    dim = spark.createDataFrame([(None,), (5.0,)], "avg_order_value double")
    assert quality.avg_order_value_mean(dim).first().passed is True
    empty = spark.createDataFrame([(None,)], "avg_order_value double")
    assert quality.avg_order_value_mean(empty).first().passed is True


def test_freshness_status(spark):
    raw = spark.createDataFrame([(dt.datetime(2025, 7, 31, 6, 0),)], "_loaded_at timestamp")
    r = Q.check_freshness(raw, "_loaded_at", 12, 24, "2025-08-01 00:00:00").first()
    assert r.age_hours == 18.0 and r.status == "warn"
