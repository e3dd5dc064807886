"""Data-quality checks.

A check returns the rows that violate it and passes when it returns none.
NULL passes every row-level check except ``check_not_null``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison), with counts."""
    return (df.where(~F.col(column).isin(*values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes."""
    return df.where(~predicate)


def check_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows outside the inclusive bounds; NULL passes."""
    return df.where(~F.col(column).between(low, high))


def check_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Non-NULL values that do not match ``pattern``."""
    return df.where(~F.col(column).rlike(pattern))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field``."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_row_count(df: DataFrame, low: int) -> DataFrame:
    """One row: ``row_count`` and whether it is at least ``low``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") >= low).alias("passed"))


def check_mean(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """One row: the mean of non-NULL values and whether it lies within the
    inclusive bounds (true when there is no value)."""
    return df.agg(F.avg(column).alias("mean_value")).select(
        "mean_value",
        F.coalesce(F.col("mean_value").between(low, high), F.lit(True)).alias("passed"))


def check_freshness(raw: DataFrame, column: str, warn_hours: float, error_hours: float,
                    as_of: dt.datetime | str) -> DataFrame:
    """One row: newest load time, its age in hours at ``as_of`` and a status of
    'pass', 'warn' (older than ``warn_hours``) or 'error' (older than ``error_hours``)."""
    newest = raw.agg(F.max(column).alias("max_loaded_at"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp"))
           - F.unix_micros(F.col("max_loaded_at"))) / F.lit(3_600_000_000.0)
    return newest.select("max_loaded_at", age.alias("age_hours")).select(
        "max_loaded_at", "age_hours",
        F.when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass").alias("status"))
