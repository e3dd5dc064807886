"""Joins to the latest earlier record.

Both sides are merged in time order instead of being compared pair by pair.
A key's time line is cut into buckets, so that one with very many rows is
worked on by many tasks: a first, small pass finds what each bucket inherits
from earlier ones, and within a bucket the latest record is carried forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def join_latest_before(left: DataFrame, left_key: str, left_time: str, right: DataFrame,
                       right_key: str, right_time: str, into: str,
                       bucket_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Every row of ``left`` once, with ``into``: the struct of all columns of
    the latest ``right`` row of the same key at or before its time, or NULL.

    ``right`` must hold one row at most for a key and time.  Rows of ``left``
    with a NULL key or time get NULL; such rows of ``right`` match nothing.
    ``bucket_seconds`` is the length of time one task handles for one key.
    """
    known = F.col(left_key).isNotNull() & F.col(left_time).isNotNull()
    record = F.struct(*[F.col(c) for c in right.columns])
    record_type = right.select(record.alias("r")).schema["r"].dataType

    def keyed(df: DataFrame, key: str, time: str) -> DataFrame:
        bucket = F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_seconds * 1_000_000)).cast("long")
        return df.withColumns({"__key": F.col(key), "__time": F.col(time), "__bucket": bucket})

    records = keyed(right.select(record.alias("__record")), f"__record.{right_key}",
                    f"__record.{right_time}").where("__key is not null and __time is not null")
    lines = keyed(left.where(known).select(F.struct(*[F.col(c) for c in left.columns]).alias("__line")),
                  f"__line.{left_key}", f"__line.{left_time}")

    # What a bucket inherits: the last record of the latest earlier bucket.
    # Keys have one row per bucket here, however many rows they have in all.
    last = records.groupBy("__key", "__bucket").agg(F.max_by("__record", "__time").alias("__record"))
    needed = lines.select("__key", "__bucket").distinct().withColumn(
        "__record", F.lit(None).cast(record_type))
    earlier = (Window.partitionBy("__key").orderBy("__bucket")
               .rangeBetween(Window.unboundedPreceding, -1))
    inherited = (last.withColumn("__needed", F.lit(False))
                 .unionByName(needed.withColumn("__needed", F.lit(True)))
                 .withColumn("__record", F.last("__record", ignorenulls=True).over(earlier))
                 .where(F.col("__needed") & F.col("__record").isNotNull())
                 .select("__key", "__bucket", F.lit(None).cast("timestamp").alias("__time"), "__record"))

    # NULL times sort first, and records before lines of the same time.
    merged = (records.select("__key", "__bucket", "__time", "__record").unionByName(inherited)
              .unionByName(lines, allowMissingColumns=True))
    so_far = (Window.partitionBy("__key", "__bucket")
              .orderBy("__time", F.col("__line").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (merged.withColumn(into, F.last("__record", ignorenulls=True).over(so_far))
               .where(F.col("__line").isNotNull()).select("__line.*", into))
    return matched.unionByName(left.where(~known).withColumn(into, F.lit(None).cast(record_type)))
