"""How reported revenue changed between month-end closes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.pricing import SUM_DECIMAL
from ordermart.operators.dedup import latest_per_key
from ordermart.operators.filters import filter_placed_orders, filter_successful_payments
from ordermart.plans import staging

MONTH = ["order_year", "order_month"]


def deliveries_by_close(raw_orders: DataFrame, closes: Sequence[dt.datetime]) -> DataFrame:
    """Deliveries that were the latest of their event at one close or more:
    ``event_id, _loaded_at, data`` and ``__closes``, a bit for each of these
    closes.

    An event's deliveries are first reduced to the last one before each close;
    it stays the latest until the close that knows the next.  What is loaded
    after the last close counts for it.
    """
    number = F.lit(len(closes) - 1)
    for i, close in reversed(list(enumerate(closes[:-1]))):
        number = F.when(F.col("_loaded_at") < F.lit(close), i).otherwise(number)
    keyed = staging.with_event_key(raw_orders.select("data", "_loaded_at"))
    latest = latest_per_key(keyed.withColumn("__k", F.struct("event_id", number.alias("close"))),
                            "__k", staging.DELIVERY_ORDER)
    known = latest.select("__k.event_id", "_loaded_at", "data", "__k.close")
    following = F.lead("close", 1, len(closes)).over(Window.partitionBy("event_id").orderBy("close"))
    bits = F.expr("shiftleft(1L, __until) - shiftleft(1L, close)")
    return (known.withColumn("__until", following).withColumn("__closes", bits)
            .select("event_id", "_loaded_at", "data", "__closes"))


def revenue_restatements(raw_orders: DataFrame, closes: Sequence[dt.datetime]) -> DataFrame:
    """Revenue of every month as each close knew it, from one pass over the
    deliveries: one row per close and order month that had a successful placed
    line by then, with the change since the close before.

    At most 62 closes can be told apart in one pass.
    """
    if not 0 < len(closes) <= 62:
        raise ValueError("give 1 to 62 closes")
    kept = staging.keep_real_events(deliveries_by_close(raw_orders, closes))
    staged = staging.stage_order_lines(kept, carry=["__closes"])
    lines = filter_successful_payments(filter_placed_orders(staged)).select(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
        "order_id", "__closes", F.col("net_amount").try_cast(SUM_DECIMAL).alias("net"))

    def knows(column: str, i: int) -> F.Column:
        return F.col(column).bitwiseAND(F.lit(1 << i)) != 0

    every = range(len(closes))
    # An order's lines may come from several deliveries, so the closes that
    # know it are united before orders are counted.
    orders = lines.groupBy(*MONTH, "order_id").agg(
        F.bit_or("__closes").alias("__closes"),
        *[F.sum(F.when(knows("__closes", i), F.col("net"))).alias(f"net{i}") for i in every])
    named = F.col("order_id").isNotNull()
    months = orders.groupBy(*MONTH).agg(
        F.bit_or("__closes").alias("__closes"),
        F.array(*[F.struct(F.lit(close).cast("date").alias("closed_on"), F.lit(i).alias("i"),
                           F.count_if(named & knows("__closes", i)).alias("total_orders"),
                           F.coalesce(F.sum(f"net{i}").cast("double"), F.lit(0.0)).alias("total_net_revenue"))
                  for i, close in enumerate(closes)]).alias("states"))
    states = months.select(*MONTH, "__closes", F.explode("states").alias("state")).select(
        "state.*", *MONTH, "__closes")
    # From the first close that knew the month on.
    known = states.where(F.expr("(__closes & (shiftleft(1L, i + 1) - 1)) != 0"))
    before = F.lag("total_net_revenue", 1, 0.0).over(Window.partitionBy(*MONTH).orderBy("i"))
    return known.select("closed_on", *MONTH, "total_orders", "total_net_revenue",
                        F.round(F.col("total_net_revenue") - before, 4).alias("restated_by"))
