"""Customer sessions from order events read as a stream.

Every micro-batch appends its activities to a folder of its own, then rebuilds
the *visits* of the days it touched: the stretches of activity of each customer
within one day.  Both steps give the same files when a batch is run again, so a
restart after a stop neither loses nor repeats anything.  Visits that go on over
midnight are joined when sessions are read.

A day holds at most 86,400 moments and 48 visits of one customer, so a guest
account with a large share of all events never fills a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import cleaning as C
from ordermart.plans import staging
from ordermart.sources.writers import write_partitioned

ACTIVITY = ["customer_id", "event_id", "event_type", "occurred_at"]
ACTIVITIES = "customer_id string, event_id string, event_type string, occurred_at timestamp, day date"
VISITS = ("customer_id string, session_start timestamp, session_end timestamp, activities long, "
          "placed_order boolean, day date")
#: A pause of this length ends a session; deliveries loaded later than this
#: after they happened are too late for one.
PAUSE, TOO_LATE = "30 minutes", "24 hours"


def _after(time: Column, span: str) -> Column:
    return time + F.expr(f"interval {span}")


def timed_deliveries(raw_orders: DataFrame) -> DataFrame:
    """Deliveries of real events with a customer and a time: the columns of
    ``raw_orders``, those of an activity, and whether they are ``too_late``."""
    real = staging.keep_real_events(staging.with_event_key(raw_orders))
    cleaned = real.select(
        *raw_orders.columns, C.trim_id("payload.customer.id").alias("customer_id"), "event_id",
        C.lower_trim("payload.event_type").alias("event_type"),
        C.parse_event_time("payload.occurred_at").alias("occurred_at"))
    return (cleaned.where("customer_id is not null and occurred_at is not null")
            .withColumn("too_late", F.col("_loaded_at") > _after(F.col("occurred_at"), TOO_LATE)))


def join_visits(pieces: DataFrame, within: list[str]) -> DataFrame:
    """Join pieces (session_start, session_end, activities, placed_order) that
    follow each other without a pause.  Pieces with different values of
    ``within`` are kept apart."""
    order = Window.partitionBy(*within).orderBy("session_start")
    paused = F.col("session_start") >= _after(F.lag("session_end").over(order), PAUSE)
    return (pieces.withColumn("__paused", F.when(paused, 1).otherwise(0))
            .withColumn("__session", F.sum("__paused").over(order))
            .groupBy(*within, "__session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("activities").alias("activities"), F.bool_or("placed_order").alias("placed_order"))
            .drop("__session"))


def daily_visits(activities: DataFrame) -> DataFrame:
    """The visits of every customer and day.  Repeated activities count once."""
    moments = activities.select(*ACTIVITY, "day").distinct().groupBy("customer_id", "day", "occurred_at").agg(
        F.count("*").alias("activities"),
        F.coalesce(F.bool_or(F.col("event_type") == "order_placed"), F.lit(False)).alias("placed_order"))
    return join_visits(moments.withColumn("session_start", F.col("occurred_at"))
                       .withColumnRenamed("occurred_at", "session_end"), ["customer_id", "day"])


def session_collector(target: str) -> Callable[[DataFrame, int], None]:
    """Batch function: store a batch's late deliveries and activities under
    ``target``, and rebuild the visits of the days it touched."""
    def collect(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = timed_deliveries(batch)
        timed.where("too_late").select(*batch.columns).write.mode("overwrite").parquet(
            f"{target}/late_deliveries/batch={batch_id}")
        fresh = (timed.where("not too_late").select(*ACTIVITY).distinct()
                 .withColumn("day", F.to_date("occurred_at")))
        # In order of time, so that a reader of some days skips most of a file.
        own = f"{target}/activities/batch={batch_id}"
        fresh.sortWithinPartitions("occurred_at").write.mode("overwrite").parquet(own)
        days = [r["day"] for r in spark.read.schema(ACTIVITIES).parquet(own).select("day").distinct().collect()]
        touched = spark.read.schema(ACTIVITIES).parquet(f"{target}/activities").where(F.col("day").isin(days))
        write_partitioned(daily_visits(touched), f"{target}/visits", ["day"], dynamic=True)
    return collect


def late_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """Deliveries that came too late for a session, unchanged."""
    return spark.read.parquet(f"{target}/late_deliveries").drop("batch")


def customer_sessions(spark: SparkSession, target: str) -> DataFrame:
    """All sessions collected under ``target`` so far: customer_id,
    session_start, session_end, activities and placed_order."""
    visits = spark.read.schema(VISITS).parquet(f"{target}/visits")
    return join_visits(visits.drop("day"), ["customer_id"])
