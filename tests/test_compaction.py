import os

from pyspark.sql import functions as F

from ordermart.operators import maintenance
from ordermart.sources.writers import list_partition_files


def test_compaction_brings_rows_together_once(spark, scratch_dir, monkeypatch):
    table = os.path.join(scratch_dir, "table")
    rows = spark.range(400).withColumn("day", F.when(F.col("id") % 5 > 0, F.col("id") % 5))
    rows.repartition(4).write.partitionBy("day").parquet(table)
    assert set(list_partition_files(spark, table).values()) == {4}
    real, rebalanced = maintenance.write_partitioned, []

    def write(df, *args, **options):
        rebalanced.append(options.get("rebalance", True))
        real(df, *args, **options)

    monkeypatch.setattr(maintenance, "write_partitioned", write)
    maintenance.compact_table(spark, table, ["day"], rows.schema)
    assert rebalanced == [True, False]
    assert set(list_partition_files(spark, table).values()) == {1}
    stored = spark.read.schema(rows.schema).parquet(table)
    assert sorted(map(tuple, stored.select("id", "day").collect())) == sorted(map(tuple, rows.collect()))
