import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.plans import jobs, reports

FACT_SCHEMA = ("order_id string, order_date date, channel string, category string, "
               "payment_method string, payment_status string, gross_amount decimal(23,2), "
               "net_amount double, discount_pct float, product_id string, quantity int")


def fact(spark, rows_):
    return spark.createDataFrame(rows_, FACT_SCHEMA)


D1 = dt.date(2024, 7, 1)
D2 = dt.date(2024, 7, 2)


def line(order, date, channel, category, method, status, net, disc=0.0, pid="P1", qty=1):
    return (order, date, channel, category, method, status, Decimal(str(net)), float(net),
            disc, pid, qty)


def test_monthly_leaders_break_ties_by_label_and_null_date_has_none(spark):
    f = fact(spark, [
        line("O1", D1, "web", "Toys", "upi", "success", 50),
        line("O2", D1, "app", "Books", "upi", "success", 50),
        line("O3", D2, "app", None, "upi", "success", 10),
        line("O4", None, "web", "Toys", "upi", "success", 5),
        line("O5", D1, "web", "Toys", "upi", "failed", 500),
    ])
    out = {(r.order_year, r.order_month): r for r in reports.monthly_revenue(f).collect()}
    july = out[(2024, 7)]
    assert july.total_orders == 3 and july.top_category == "Books" and july.top_channel == "app"
    assert july.total_net_revenue == 110.0
    assert out[(None, None)].top_category is None and out[(None, None)].total_orders == 1


def test_channel_performance_ties_all_and_first(spark):
    f = fact(spark, [
        line("O1", D1, "web", "Toys", "upi", "success", 10),
        line("O2", D1, "web", "Toys", "cod", "failed", 20),
        line("O2", D1, "web", "Toys", None, "failed", 20),
        line("O3", D1, "web", "Toys", None, "pending", 20),
        line("O3", D1, "web", "Toys", "cod", "pending", 20),
    ])
    every = reports.channel_performance(f, "all").collect()
    assert sorted((r.most_used_payment_method or "~") for r in every) == ["cod", "~"]
    first = reports.channel_performance(f, "first").collect()
    assert len(first) == 1
    r = first[0]
    assert (r.total_orders, r.successful_orders, r.cancelled_orders) == (3, 1, 1)
    assert r.most_used_payment_method == "cod"
    assert abs(r.success_rate_pct - 100 / 3) < 1e-9 and r.avg_order_value == 10.0
    assert r.total_gross_revenue == Decimal("10.00")


def test_groups_without_date_or_channel_have_one_row_and_no_method(spark):
    f = fact(spark, [
        line("O1", None, "web", "Toys", "upi", "success", 10), line("O2", None, "web", "Toys", "cod", "success", 20),
        line("O3", D1, None, "Toys", "upi", "failed", 20), line("O4", D1, "web", "Toys", "upi", "failed", 20)])
    out = {(r.order_date, r.channel): r for r in reports.channel_performance(f, "all").collect()}
    assert len(out) == 3 and reports.channel_performance(f, "all").count() == 3
    assert out[None, "web"].most_used_payment_method is None and out[None, "web"].total_orders == 2
    assert out[D1, None].most_used_payment_method is None and out[D1, "web"].most_used_payment_method == "upi"
    first = {(r.order_date, r.channel): r.most_used_payment_method for r in reports.channel_performance(f, "first").collect()}
    assert first == {(None, "web"): "cod", (D1, None): "upi", (D1, "web"): "upi"}


def test_pivot_zero_versus_null(spark):
    lines = spark.createDataFrame(
        [("C1", "web", 5.0), ("C1", "mobileapp", 7.0), ("C2", "web", None)],
        "customer_id string, channel string, net_amount double")
    out = {r.customer_id: r for r in reports.channel_revenue_pivot(lines).collect()}
    assert (out["C1"].web, out["C1"].mobile_app, out["C1"].partner_api) == (5.0, 0.0, 0.0)
    assert out["C2"].web is None and out["C2"].mobile_app == 0.0


def test_product_rank_has_gaps_and_null_revenue_last(spark):
    f = fact(spark, [
        line("O1", D1, "web", "Toys", "upi", "success", 10, pid="A"),
        line("O2", D1, "web", "Toys", "upi", "success", 10, pid="B"),
        line("O3", D1, "web", "Toys", "upi", "success", 5, pid="C"),
    ])
    products = spark.createDataFrame([("A", 3, 5, "W")], "product_id string, qty_on_hand int, "
                                     "reorder_level int, warehouse_code string")
    f = f.withColumns({c: F.lit(None).cast(t) for c, t in [
        ("product_name", "string"), ("sub_category", "string"), ("brand", "string"),
        ("margin_pct", "double"), ("is_low_stock", "boolean")]})
    out = {r.product_id: r for r in reports.product_performance(f, products).collect()}
    assert (out["A"].revenue_rank, out["B"].revenue_rank, out["C"].revenue_rank) == (1, 1, 3)
    assert out["A"].qty_on_hand == 3 and out["C"].warehouse_code is None


def test_report_totals_reconcile(spark, medium_tables):
    out = {r.report: r for r in jobs.build_revenue_reconciliation(spark, medium_tables).collect()}
    assert set(out) == {"fact", "monthly", "channel", "product", "customer"}
    assert all(r.matches_fact for r in out.values())


def test_approximate_counts_stay_close(spark, medium_tables):
    exact = {(r.order_year, r.order_month): r.total_orders
             for r in jobs.build_monthly_revenue(spark, medium_tables).collect()}
    approx = {(r.order_year, r.order_month): r.approx_orders
              for r in jobs.build_approx_monthly_orders(spark, medium_tables).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 0)


def test_quality_report_has_every_rule(spark, small_tables):
    out = jobs.build_quality_report(spark, small_tables).collect()
    assert len(out) == 20
    assert all(r.status == ("pass" if r.failures == 0 else "fail") for r in out)


def test_distributed_rank_equals_window_rank_on_a_dominant_group(spark):
    from pyspark.sql import Window

    from ordermart.operators.ranking import rank_within_group
    # One group holds most rows; values repeat so ties cross range boundaries.
    data = [("big", float(i % 37)) for i in range(400)] + [("small", 1.0), ("small", None),
                                                          (None, 3.0), (None, 3.0)]
    df = spark.createDataFrame(data, "g string, v double")
    got = rank_within_group(df, ["g"], "v", "r", partitions=6)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.withColumn("r", F.rank().over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()),
                                                                  key=repr)


def test_distributed_rank_of_many_rows_in_many_partitions(spark):
    from pyspark.sql import Window

    from ordermart.operators.ranking import rank_within_group
    df = spark.range(400_000).select((F.col("id") % 2).cast("string").alias("g"),
                                     (F.xxhash64("id") % 90_000).cast("double").alias("v"), "id")
    want = df.withColumn("w", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    for partitions in (8, 50):
        got = rank_within_group(df, ["g"], "v", "r", partitions=partitions)
        assert got.join(want.select("id", "w"), "id").where("r = w").count() == 400_000


def test_gross_revenue_type(spark):
    out = reports.channel_performance(fact(spark, []), "first")
    assert dict(out.dtypes)["total_gross_revenue"] == "decimal(33,2)"


def test_daily_approximate_counts_within_bounds(spark, medium_tables):
    exact = {(r.order_date, r.channel): (r.total_orders, r.successful_orders)
             for r in jobs.build_channel_performance_first_method(spark, medium_tables).collect()}
    approx = jobs.build_approx_daily_channel_orders(spark, medium_tables).collect()
    assert len(approx) == len(exact)

    def close(a, n):
        return a == 0 if n == 0 else (abs(a - n) <= 1 if n < 20 else abs(a - n) <= 0.05 * n)
    for r in approx:
        n_all, n_ok = exact[(r.order_date, r.channel)]
        assert close(r.approx_orders, n_all) and close(r.approx_successful_orders, n_ok)
