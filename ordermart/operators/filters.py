"""Row filters shared by the staging and reporting jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_test_events(df: DataFrame, flag: str | Column = "payload.metadata.is_test_event") -> DataFrame:
    """Keep events whose test flag is present and not 'true' in any case.

    A missing flag drops the event; '1', 'yes' and '' do not count as test
    flags.  Applied after deduplication, so a newer test delivery hides an
    older real one.
    """
    col = F.col(flag) if isinstance(flag, str) else flag
    return df.where(F.lower(col) != F.lit("true"))


def filter_lookback(df: DataFrame, days: int, as_of: dt.datetime | dt.date | str,
                    column: str = "_loaded_at") -> DataFrame:
    """Keep rows loaded at or after midnight ``days`` days before ``as_of``."""
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    return df.where(F.col(column) >= start.cast("timestamp"))


def loaded_before(df: DataFrame, cutoff: dt.datetime | str, column: str = "_loaded_at") -> DataFrame:
    """Rows loaded strictly before ``cutoff``; used to rebuild an earlier state."""
    return df.where(F.col(column) < F.lit(cutoff).cast("timestamp"))


def filter_placed_orders(df: DataFrame) -> DataFrame:
    return df.where(F.col("event_type") == F.lit("order_placed"))


def filter_successful_payments(df: DataFrame) -> DataFrame:
    return df.where(F.col("payment_status") == F.lit("success"))
