"""Table maintenance: rewriting small files into fewer, larger ones."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ordermart.sources.storage import new_run_dir
from ordermart.sources.writers import (delete_own_path, list_partition_files, null_safe_in,
                                       read_table, write_partitioned)


def compact_table(spark: SparkSession, location: str, by: Sequence[str], schema: T.StructType,
                  partitions: Sequence | None = None) -> None:
    """Rewrite the partitions of a partitioned table into few files each,
    keeping every row.

    The rewritten partitions are first written completely to a scratch
    folder; only then are they swapped into the table by a dynamic partition
    overwrite, which replaces exactly the partitions written.  ``partitions``
    restricts the work to some values of the first partition column; by
    default only partitions holding more than one file are rewritten.
    """
    if partitions is None:
        partitions = fragmented_partitions(spark, location, by[0])
        if not partitions:
            return
    df = read_table(spark, location, schema).where(null_safe_in(by[0], list(partitions)))
    scratch = new_run_dir(spark, "compact")
    write_partitioned(df, scratch, by)
    staged = read_table(spark, scratch, schema)
    write_partitioned(staged, location, by, dynamic=True, rebalance=False)
    delete_own_path(spark, scratch)


# Folder value Hive-style partitioning uses for a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def fragmented_partitions(spark: SparkSession, location: str, column: str) -> list:
    """Values of ``column`` whose partition folder holds more than one data file."""
    out = []
    for folder, files in list_partition_files(spark, location).items():
        if files < 2:
            continue
        for part in folder.split("/"):
            name, _, value = part.partition("=")
            if name == column:
                out.append(None if value == NULL_PARTITION else unquote(value))
    return out
