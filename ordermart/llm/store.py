"""Intermediate tables in the shared folder, which cut lineage and survive the
loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.sources.storage import new_run_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to a new folder and read again."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
