"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.store import stored


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """id and component (the smallest id reachable) of every id in ``links``
    (a, b).

    Every pass points each id at the smallest id in its neighbourhood and
    links its other neighbours there, until all links are stars.  Paths halve
    with every pass, so a few passes suffice; each is stored, which keeps the
    lineage short.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), name)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")), name)
        # Larger neighbours go to the smallest of the neighbourhood ...
        large = (edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).where("a != b").distinct())
        large = stored(large, name)
        # ... then smaller ones, and the id itself.
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lower.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        small = stored(small, name)
        # Done when every id has one link, to an id that has none itself.
        roots = small.select(F.col("b").alias("a")).distinct()
        done = (small.join(roots, "a", "left_semi").isEmpty()
                and small.groupBy("a").count().where("count > 1").isEmpty())
        edges = small
        if done:
            return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .unionByName(roots.select(F.col("a").alias("id"), F.col("a").alias("component"))))
