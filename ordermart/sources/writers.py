"""Writers: full replacement, partitioned writes, views and compaction.

Tables are plain Parquet folders.  Replacing a table or some of its
partitions is done by Spark's own overwrite modes, so a partition is swapped
in only after the job that wrote it has committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, location: str) -> None:
    """Replace a dimension or report in full."""
    df.write.mode("overwrite").parquet(location)


def read_table(spark: SparkSession, location: str, schema: T.StructType | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored table.  With ``schema`` the stored types are kept as
    declared; ``columns`` restores the column order (partition columns are
    otherwise listed last)."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(location)
    return df.select(*columns) if columns else df


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a dataset to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_partitioned(df: DataFrame, location: str, by: Sequence[str],
                      mode: str = "overwrite", dynamic: bool = False,
                      max_records_per_file: int | None = None, rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``by``.

    Rows are rebalanced on the partition columns first, so each partition is
    written by few tasks (few files) while adaptive execution still splits a
    partition that holds a large share of the rows.  ``dynamic`` replaces
    only the partitions present in ``df``.  Without ``rebalance`` every task
    writes the rows it has, for input that lies together already.
    """
    # The mode is always stated, so a session default cannot turn a full
    # replacement into a partial one or the other way round.
    writer = ((df.hint("rebalance", *by) if rebalance else df).write.mode(mode).partitionBy(*by)
              .option("partitionOverwriteMode", "dynamic" if dynamic else "static"))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(location)


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this run created (never a caller's table)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def list_partition_files(spark: SparkSession, location: str) -> dict[str, int]:
    """Data files per partition folder of a table (for compaction decisions
    and reports).  Counts by globbing each partition folder, so the work
    grows with the number of partitions, not of files."""
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    root = Path(location)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out: dict[str, int] = {}

    def visit(path, rel: str) -> None:
        files = fs.globStatus(Path(path, "*.parquet"))
        n = len(files) if files is not None else 0
        if n:
            out[rel] = n
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if st.isDirectory() and "=" in name and not name.startswith(("_", ".")):
                visit(st.getPath(), f"{rel}/{name}".strip("/"))

    visit(root, "")
    return out


def null_safe_in(column: str, values: Sequence) -> F.Column:
    """``column`` IN ``values`` where a NULL in ``values`` matches NULL."""
    non_null = [v for v in values if v is not None]
    cond = F.col(column).isin(*non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond
