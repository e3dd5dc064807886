"""Reports on what customers come back for, and what they leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.pricing import SUM_DECIMAL
from ordermart.operators.filters import filter_placed_orders, filter_successful_payments
from ordermart.operators.joins import join_products


def customer_retention(staged_lines: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later
    months, and what they spend.

    Lines are reduced to one row per customer and month before anything looks
    at a customer as a whole, so frequent buyers stay small.
    """
    lines = filter_successful_payments(filter_placed_orders(staged_lines)).where(
        "customer_id is not null and order_date is not null")
    months = (lines.groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
              .agg(F.sum(F.col("net_amount").try_cast(SUM_DECIMAL)).alias("net")))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.expr("(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)")
    active = (months.withColumn("cohort_month", cohort)
              .groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count("*").alias("active_customers"), F.sum("net").cast("double").alias("net_revenue")))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_pct"), "net_revenue")


def abandoned_carts(staged_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products that a customer put in the cart or took to checkout and did not
    order at that time or later, with their current catalogue entry.

    Only the latest order of a product by a customer matters, so carts are
    compared with one time instead of all orders.
    """
    key = ["customer_id", "product_id"]
    placed = F.col("event_type") == "order_placed"
    lines = staged_lines.where("customer_id is not null and product_id is not null and "
                               "occurred_at is not null and "
                               "event_type in ('add_to_cart', 'checkout', 'order_placed')")
    moments = lines.groupBy(*key, "occurred_at").agg(
        F.count_if(~placed).alias("lines"),
        F.bool_or(F.col("event_type") == "checkout").alias("checkout"),
        F.bool_or(placed).alias("placed")).checkpoint()
    ordered = (moments.where("placed").groupBy(*key).agg(F.max("occurred_at").alias("last_order_at")))
    open_ = (moments.where("lines > 0").join(ordered, key, "left")
             .where("last_order_at is null or occurred_at > last_order_at"))
    carts = open_.groupBy(*key).agg(F.sum("lines").alias("abandoned_lines"),
                                    F.max("occurred_at").alias("last_cart_at"),
                                    F.bool_or("checkout").alias("reached_checkout"))
    return join_products(carts, products, ["product_name", "list_price", "is_available"])


def products_bought_together(staged_lines: DataFrame, companions: int = 5) -> DataFrame:
    """The products most often bought in the same order as each product.

    A basket is the set of products of one successfully paid order.  Pairs are
    built by joining baskets with themselves, one direction only, and counted
    before the shuffle; a bulk order adds rows to the join but is never held
    in memory, and adaptive execution splits it where it is large.
    """
    lines = filter_successful_payments(filter_placed_orders(staged_lines))
    baskets = (lines.where("order_id is not null and product_id is not null")
               .select("order_id", "product_id").distinct().checkpoint())
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("product_orders"))
    other = baskets.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = (baskets.join(other, "order_id").where("product_id < companion_id")
             .groupBy("product_id", "companion_id").agg(F.count("*").alias("orders_together")))
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"),
                                          F.col("product_id").alias("companion_id"), "orders_together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    best = (both.withColumn("companion_rank", F.row_number().over(order))
            .where(F.col("companion_rank") <= companions))
    companion = sold.select(F.col("product_id").alias("companion_id"),
                            F.col("product_orders").alias("companion_orders"))
    all_baskets = baskets.select("order_id").distinct().count()
    together = F.col("orders_together")
    return best.join(sold, "product_id").join(companion, "companion_id").select(
        "product_id", "companion_id", "companion_rank", "orders_together", "product_orders",
        (together / F.col("product_orders") * 100).alias("share_pct"),
        (together * F.lit(float(all_baskets)) / (F.col("product_orders") * F.col("companion_orders")))
        .alias("lift"))
