"""Core marts: enriched lines, customer summary and dimension, order-line fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import cleaning as C
from ordermart.functions import pricing as P
from ordermart.functions.keys import surrogate_key
from ordermart.operators.filters import filter_placed_orders
from ordermart.operators.joins import join_channels, join_countries, join_products
from ordermart.sources import schemas


def _is_success():
    return F.col("payment_status") == F.lit("success")




def enriched_orders(staged_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Placed-order lines with the current catalogue attributes of their
    product (not those at order time) and a discount flag."""
    placed = filter_placed_orders(staged_lines)
    joined = join_products(placed, products, schemas.PRODUCT_ATTRIBUTES)
    return joined.select(
        *schemas.STAGED_ORDER_COLUMNS, *schemas.PRODUCT_ATTRIBUTES,
        C.false_if_null(F.col("discount_pct") > 0).alias("is_discounted"))


def customer_summary(enriched: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Lifetime successful orders and revenue, recency and segment per customer.

    Attributes are separate maxima over the customer's lines, not the latest
    values.  Revenue counts successful lines only.
    """
    agg = enriched.groupBy("customer_id").agg(
        *[F.max(c).alias(c) for c in ("customer_name", "email", "phone", "customer_tier",
                                      "city", "country_code")],
        F.count_distinct(F.when(_is_success(), F.col("order_id"))).alias("total_orders"),
        P.sum_where(_is_success(), "gross_amount").alias("total_gross_revenue"),
        P.money_sum_where(_is_success(), "net_amount").alias("total_net_revenue"),
        F.max("order_date").alias("last_order_date"),
    )
    return agg.select(
        "*",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).alias(
            "days_since_last_order"),
        C.customer_segment("total_orders").alias("customer_segment"),
    )


CUSTOMER_DIMENSION_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "customer_tier", "city", "country_code",
    "country_name", "region", "currency_default", "total_orders", "total_gross_revenue",
    "total_net_revenue", "avg_order_value", "customer_segment", "days_since_last_order",
]


def customer_dimension(summary: DataFrame, countries: DataFrame) -> DataFrame:
    """Customer value with geography; average order value is NULL without a
    successful order."""
    joined = join_countries(summary, countries)
    return joined.select(
        *CUSTOMER_DIMENSION_COLUMNS[:13],
        P.safe_ratio("total_net_revenue", "total_orders").alias("avg_order_value"),
        "customer_segment", "days_since_last_order",
    )


def order_facts(enriched: DataFrame, channels: DataFrame, show_margin: bool = False) -> DataFrame:
    """Keyed order lines of every payment status with channel label and group.

    ``order_line_key`` repeats when an order lists a product twice; both
    lines stay.  ``show_margin`` adds ``effective_margin_pct``.
    """
    joined = join_channels(enriched, channels)
    cols = [c for c in schemas.ORDER_FACT_COLUMNS if c != "order_line_key"]
    out = joined.select(*cols, surrogate_key("order_id", "product_id").alias("order_line_key"))
    if show_margin:
        out = out.withColumn(schemas.EFFECTIVE_MARGIN,
                             P.effective_margin("margin_pct", "discount_pct"))
    return out
