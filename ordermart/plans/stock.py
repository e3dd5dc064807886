"""The value of the stock as it was known at past closes, and the demand it has to meet."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.pricing import SUM_DECIMAL
from ordermart.operators.dedup import latest_per_key
from ordermart.operators.filters import filter_successful_payments
from ordermart.operators.joins import join_products
from ordermart.plans import staging

#: Past periods that a forecast learns from, and how much each counts of the
#: one after it.
PERIODS, FADING = 12, 0.9


def inventory_value(raw_products: DataFrame, closes: Sequence[dt.datetime]) -> DataFrame:
    """Products, units and value of the stock per close, warehouse and category.

    One pass over the catalogue deliveries: a product's records are reduced to
    the last one before each close, which then counts until the close that
    knows the next.  Later deliveries never change an earlier close.
    """
    number = F.lit(None).cast("int")
    for i, close in reversed(list(enumerate(closes))):
        number = F.when(F.col("_loaded_at") < F.lit(close), i).otherwise(number)
    keyed = (staging.with_product_key(raw_products.select("data", "_loaded_at"))
             .withColumn("close", number).where("product_id is not null and close is not null"))
    latest = latest_per_key(keyed.withColumn("__k", F.struct("product_id", "close")), "__k",
                            staging.DELIVERY_ORDER).select("__k.*", "_loaded_at", "data")
    following = F.lead("close", 1, len(closes)).over(Window.partitionBy("product_id").orderBy("close"))
    records = staging.clean_product_records(latest.withColumn("until", following), carry=["close", "until"])
    days = F.array(*[F.lit(close).cast("date") for close in closes])
    known = records.withColumn("closed_on", F.explode(F.slice(days, F.col("close") + 1, F.col("until") - F.col("close"))))
    value = F.col("qty_on_hand").cast("double") * F.col("cost_price").cast("double")
    return known.groupBy("closed_on", "warehouse_code", "category").agg(
        F.count("*").alias("products"),
        F.coalesce(F.sum("qty_on_hand"), F.lit(0)).cast("long").alias("units_on_hand"),
        F.coalesce(F.sum(value.try_cast(SUM_DECIMAL)).cast("double"), F.lit(0.0)).alias("stock_value"),
        F.count_if("is_low_stock").alias("low_stock_products"))


def expected_units(day: dt.date, days: int) -> Column:
    """Units of a group expected in the ``days`` from ``day``, from the sales
    (``order_date``, ``units``) before it: the mean of the periods of as many
    days since the first sale, in which older ones count less.  0 for a group
    that had no sale by then, and where returns outweigh sales."""
    period = F.floor((F.datediff(F.lit(day), "order_date") - 1) / days)
    past = F.col("order_date") < F.lit(day)
    # Summed as decimals, so that the total does not depend on the row order.
    units = F.sum(F.when(past & (period < PERIODS), F.col("units") * F.pow(F.lit(FADING), period)).cast(SUM_DECIMAL))
    seen = F.max(F.when(past, F.least(period + 1, F.lit(PERIODS))))
    weights = (1 - F.pow(F.lit(FADING), seen)) / (1 - FADING)
    return F.greatest(F.coalesce(units.cast("double") / weights, F.lit(0.0)), F.lit(0.0))


def demand_forecast(fact: DataFrame, products: DataFrame, day: dt.date, days: int = 28) -> DataFrame:
    """Units of each product expected to sell in the ``days`` from ``day``, and
    how many of them the stock lacks.

    ``test_forecast`` is what the same method expected for the ``days`` before,
    to be held against ``test_actual``.  Everything comes from one aggregation
    per product, combined before the shuffle.
    """
    start = day - dt.timedelta(days)
    sales = (filter_successful_payments(fact).where(F.col("product_id").isNotNull() & (F.col("order_date") < F.lit(day)))
             .select("product_id", "order_date", F.coalesce("quantity", F.lit(0)).alias("units")))
    expected = sales.groupBy("product_id").agg(
        F.sum(F.when(F.col("order_date") >= F.lit(start), F.col("units")).otherwise(0)).cast("long").alias("test_actual"),
        expected_units(start, days).alias("test_forecast"), expected_units(day, days).alias("forecast_units"))
    lacking = F.greatest(F.col("forecast_units") - F.col("qty_on_hand"), F.lit(0.0))
    return (join_products(expected, products, ["qty_on_hand"])
            .withColumn("shortage_units", F.when(F.col("qty_on_hand").isNotNull(), lacking)))
