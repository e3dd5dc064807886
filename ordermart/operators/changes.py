"""Differences between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows to delete from ``before`` and to insert so that it becomes
    ``after``: ``change`` ('delete' or 'insert') and the columns of both.

    Rows are equal if all columns are, NULL equal to NULL.  Equal rows cancel
    out one for one, before the shuffle where they meet there.
    """
    columns = before.columns
    signed = before.withColumn("__n", F.lit(-1)).unionByName(after.withColumn("__n", F.lit(1)))
    left = signed.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n != 0")
    change = F.when(F.col("__n") > 0, "insert").otherwise("delete")
    return (left.withColumn("change", change)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("__n"))))
            .select("change", *columns))
