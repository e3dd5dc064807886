"""Incremental loads on plain Parquet tables.

A merge replaces whole key groups: every stored row whose key is in the
batch's key set is removed and the batch rows are inserted.  Only the
partitions that hold a replaced key or receive a new row are rewritten: the
new content of those partitions is written completely to a scratch folder
first and then swapped in by Spark's dynamic partition overwrite.  A touched
partition left with no rows is emptied by a static partition overwrite with
no input.  Merges are single-writer and not atomic across partitions; a merge
stopped while swapping is finished from the scratch folder, which holds all
that the table may have lost.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources.storage import new_run_dir
from ordermart.sources.writers import (delete_own_path, null_safe_in, read_table,
                                       write_partitioned)

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def path_exists(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def table_exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and any(
        not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(path))


def read_stored(spark: SparkSession, location: str, partition_by: Sequence[str] = (),
                partition_types: dict[str, T.DataType] | None = None) -> DataFrame:
    """A stored table with the union of its files' columns; partition columns
    get their declared types."""
    df = read_table(spark, location)
    for c, t in (partition_types or {}).items():
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast(t))
    return df


def high_water_mark(df: DataFrame, column: str) -> Any:
    """Greatest non-NULL value of ``column``, or None for an empty table.
    Times are in UTC, whatever the zone of the driver."""
    if df.schema[column].dataType != T.TimestampType():
        return df.agg(F.max(column)).first()[0]
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def new_since(df: DataFrame, column: str, mark: Any) -> DataFrame:
    """Rows strictly after ``mark``; every row when there is no mark.  Late
    rows at or before the mark are skipped, as a strict mark does."""
    if mark is None:
        return df
    return df.where(F.col(column) > F.lit(mark))


def _key_match(left: DataFrame, keys: DataFrame, key: str, null_safe: bool):
    k = keys[f"__key_{key}"]
    return left[key].eqNullSafe(k) if null_safe else left[key] == k


def sync_schema(current: DataFrame, target_columns: Sequence[str],
                target_types: dict[str, T.DataType]) -> DataFrame:
    """Project stored rows onto the batch schema: missing columns become typed
    NULLs, removed columns are dropped and changed types are cast."""
    cols = []
    for c in target_columns:
        if c in current.columns:
            cols.append(F.col(c).cast(target_types[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(target_types[c]).alias(c))
    return current.select(*cols)


def _empty_partitions(spark: SparkSession, location: str, partition_col: str,
                      values: Sequence) -> None:
    """Remove the rows of the given partitions with static overwrites of no
    rows, through a temporary view of the table's folder (no catalog entry)."""
    if not values:
        return
    name = f"__merge_target_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TEMPORARY VIEW {name} USING parquet OPTIONS (path '{location}')")
    try:
        data_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                              for f in spark.table(name).schema.fields if f.name != partition_col)
        for v in values:
            spec = "NULL" if v is None else f"'{v.isoformat() if isinstance(v, dt.date) else v}'"
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = {spec}) "
                      f"SELECT {data_cols} FROM range(1) WHERE false")
    finally:
        spark.catalog.dropTempView(name)


def _stage_merge(spark: SparkSession, location: str, work: str, batch: DataFrame, keys: DataFrame,
                 key: str, partition_col: str, null_safe: bool,
                 partition_type: T.DataType) -> None:
    """Write the new content of all partitions that the merge touches under
    ``work``: the values of those that get no row of the batch to ``touched``,
    then the rows of all to ``partitions``, or to ``whole`` if every file has
    to change."""
    types = {f.name: f.dataType for f in batch.schema.fields}
    stored = read_stored(spark, location, [partition_col], {partition_col: partition_type})
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    whole = any(types.get(c) != t for c, t in stored_types.items())

    key_set = keys.select(F.col(key).alias(f"__key_{key}")).distinct()
    gaining = [r[0] for r in batch.select(partition_col).distinct().collect()]
    # Partitions of the batch change anyway, so replaced keys are looked for in
    # the others only.
    others = stored.where(~F.coalesce(null_safe_in(partition_col, gaining), F.lit(False)))
    hit = others if others.isEmpty() else others.join(
        key_set, _key_match(others, key_set, key, null_safe), "left_semi")
    hit.select(partition_col).distinct().write.mode("overwrite").parquet(f"{work}/touched")
    touched = gaining + _touched(spark, work)
    if not touched and set(types) - set(stored_types):
        # Nothing to merge, yet the table gains a column: one partition,
        # written again, carries it.
        stored.select(partition_col).limit(1).write.mode("overwrite").parquet(f"{work}/touched")
        touched = _touched(spark, work)
    scope = stored if whole else stored.where(null_safe_in(partition_col, touched))
    kept = scope.join(key_set, _key_match(scope, key_set, key, null_safe), "left_anti")
    write_partitioned(sync_schema(kept, batch.columns, types).unionByName(batch),
                      f"{work}/{'whole' if whole else 'partitions'}", [partition_col])


def _touched(spark: SparkSession, work: str) -> list:
    return [r[0] for r in spark.read.parquet(f"{work}/touched").collect()]


def _swap_in(spark: SparkSession, location: str, work: str, schema: T.StructType,
             partition_col: str) -> None:
    """Put staged content into the table.  This reads nothing from the table,
    so it can be repeated after a stop at any point."""
    # The rows of a partition lie together already, so they are not shuffled.
    if path_exists(spark, f"{work}/whole/_SUCCESS"):
        write_partitioned(read_table(spark, f"{work}/whole", schema, schema.names), location,
                          [partition_col], rebalance=False)
        return
    staged = read_table(spark, f"{work}/partitions", schema, schema.names)
    write_partitioned(staged, location, [partition_col], dynamic=True, rebalance=False)
    touched = _touched(spark, work)
    if touched:
        left = staged.where(null_safe_in(partition_col, touched)).select(partition_col).distinct()
        filled = {r[0] for r in left.collect()}
        _empty_partitions(spark, location, partition_col, [v for v in touched if v not in filled])


def replace_key_groups(spark: SparkSession, location: str, batch: DataFrame, keys: DataFrame,
                       key: str, partition_col: str, null_safe: bool = False,
                       partition_type: T.DataType = T.DateType(), work: str | None = None) -> None:
    """Merge ``batch`` into the partitioned table at ``location``.

    Stored rows whose ``key`` appears in ``keys`` are removed and ``batch`` is
    inserted; nothing else changes.  Columns the batch adds are NULL on rows
    it does not replace; columns it lacks or retypes trigger a full rewrite.
    With ``null_safe`` a NULL key is one key like any other.

    New content is written completely under ``work`` before the table is
    changed.  A merge that was stopped while changing the table is finished by
    calling this again with the same ``work``; without one, the folder is the
    merge's own and is removed at the end.
    """
    folder = work or new_run_dir(spark, "merge")
    if not any(path_exists(spark, f"{folder}/{part}/_SUCCESS") for part in ("whole", "partitions")):
        if not table_exists(spark, location):
            write_partitioned(batch, location, [partition_col])
            return
        _stage_merge(spark, location, folder, batch, keys, key, partition_col, null_safe,
                     partition_type)
    _swap_in(spark, location, folder, batch.schema, partition_col)
    if work is None:
        delete_own_path(spark, folder)
