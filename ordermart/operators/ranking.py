"""Ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.sources.storage import checkpoint_root


def rank_within_group(df: DataFrame, group: Sequence[str], measure: str, out: str,
                      partitions: int | None = None) -> DataFrame:
    """Rank by ``measure`` descending within ``group`` (NULL measures last);
    equal values share a rank and leave a gap.

    A window partitioned by the group would rank a large group in a single
    task.  Instead rows are range-partitioned on (group, measure), so a large
    group spreads over many tasks while equal keys stay together; each task
    ranks its rows locally, and the count of rows of the same group in
    earlier partitions (a table of at most partitions x groups rows) is added
    as an offset.  The partitioned rows are checkpointed: range bounds are
    sampled, so partitioning twice could count and rank different partitions.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*[F.col(g).asc_nulls_first() for g in group], F.col(measure).desc_nulls_last()]
    ranged = df.repartitionByRange(n, *order).withColumn(
        "__part", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("__part", *group).orderBy(F.col(measure).desc_nulls_last())
    local = ranged.withColumn("__local", F.rank().over(local_w))
    counts = ranged.groupBy("__part", *group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("__part", *group,
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    cond = local["__part"] == offsets["__part"]
    for g in group:
        cond = cond & local[g].eqNullSafe(offsets[g])
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *[local[c] for c in df.columns],
        (F.col("__local") + F.col("__offset")).cast("int").alias(out))
