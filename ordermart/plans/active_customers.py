"""Approximate numbers of active customers over any span of days, from one small
stored summary (a HyperLogLog sketch of customer ids) for each day.

Sketches can take customers in but not out.  When lines of past days change, the
summaries of those days are built anew and stored as a further run; the latest
run that has a day counts.  Earlier files are never touched, so a stopped run
leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.filters import filter_placed_orders

#: 2^14 registers: a standard error of 0.8 %, in at most 16 KB a day.
PRECISION = 14
SUMMARIES = "order_date date, customers binary, run int"


def daily_customers(staged_lines: DataFrame) -> DataFrame:
    """order_date and ``customers``, the sketch of who ordered on that day."""
    lines = filter_placed_orders(staged_lines).where("customer_id is not null and order_date is not null")
    return lines.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers"))


def changed_days(before: DataFrame, after: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The order dates whose lines new ``deliveries`` (event_id) may have
    changed, from the staged lines before and after them."""
    events = deliveries.select(F.col("event_id").alias("changed")).distinct()
    lines = before.select("event_id", "order_date").unionByName(after.select("event_id", "order_date"))
    return (lines.join(events, F.col("event_id").eqNullSafe(F.col("changed")), "left_semi")
            .where("order_date is not null").select("order_date").distinct())


def store_daily_customers(staged_lines: DataFrame, location: str, run: int,
                          days: DataFrame | None = None) -> None:
    """Store the summaries of all days, or of ``days`` (order_date) only, as
    run number ``run``.  Days that have lost all their customers are stored
    without a sketch."""
    daily = daily_customers(staged_lines)
    if days is not None:
        daily = days.join(daily, "order_date", "left")
    daily.coalesce(1).write.mode("overwrite").parquet(f"{location}/run={run}")


def read_daily_customers(spark: SparkSession, location: str) -> DataFrame:
    """The current summary of each day that has customers."""
    stored = spark.read.schema(SUMMARIES).parquet(location)
    return (stored.groupBy("order_date").agg(F.max_by("customers", "run").alias("customers"))
            .where("customers is not null"))


def active_customers(daily: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Per day with customers, how many different ones the last ``spans`` days
    had (``customers_<n>d``), that day included."""
    back = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    reach = (daily.select("order_date", "customers", back.alias("back"))
             .select(F.date_add("order_date", F.col("back")).alias("order_date"), "customers", "back"))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("customers"))))
              .alias(f"customers_{n}d") for n in spans]
    # Days without lines of their own are reached by earlier ones only.
    return reach.groupBy("order_date").agg(F.min("back").alias("nearest"), *counts).where("nearest = 0").drop("nearest")
