import os

import pytest
from helpers import rows
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordermart.operators import incremental as operators_incremental
from ordermart.plans import incremental, staging
from ordermart.sources import schemas
from ordermart.sources.readers import read_tables
from ordermart.sources.writers import list_partition_files
from ordermart.streaming.order_stream import staged_lines_merger, start_order_stream


def test_stream_in_pieces_with_restart_matches_batch(spark, small_tables, scratch_dir):
    raw = read_tables(spark, small_tables).raw_orders
    landing = os.path.join(scratch_dir, "landing")
    # Deliveries arrive out of load order, in four files.
    pieces = raw.withColumn("__p", (raw["_loaded_at"].cast("long") % 4)).cache()
    target = os.path.join(scratch_dir, "staged")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    for p in (3, 0):
        pieces.where(pieces["__p"] == p).drop("__p").coalesce(1).write.mode("append").parquet(
            landing)
    start_order_stream(spark, landing, checkpoint, staged_lines_merger(target),
                       max_files_per_trigger=1).awaitTermination()
    # Stop, more files land, restart from the checkpoint.
    for p in (2, 1):
        pieces.where(pieces["__p"] == p).drop("__p").coalesce(1).write.mode("append").parquet(
            landing)
    start_order_stream(spark, landing, checkpoint, staged_lines_merger(target),
                       max_files_per_trigger=1).awaitTermination()
    cols = schemas.STAGED_ORDER_COLUMNS
    got = incremental.read_stored_lines(spark, target, cols)
    assert rows(got) == rows(staging.staged_orders(raw).select(*cols))


def test_a_stop_while_partitions_are_replaced_loses_nothing(spark, small_tables, scratch_dir, monkeypatch):
    raw = read_tables(spark, small_tables).raw_orders.withColumn("__p", F.col("_loaded_at").cast("long") % 2)
    landing, target, checkpoint = (os.path.join(scratch_dir, d) for d in ("landing", "staged", "checkpoint"))

    def stream():
        start_order_stream(spark, landing, checkpoint, staged_lines_merger(target)).awaitTermination()

    raw.where("__p = 0").drop("__p").coalesce(1).write.parquet(landing)
    stream()
    raw.where("__p = 1").drop("__p").coalesce(1).write.mode("append").parquet(landing)
    real = operators_incremental.write_partitioned

    def damage(df, location, by, **options):
        # Half of the table's partitions are replaced, the others lost.
        if location != target:
            return real(df, location, by, **options)
        real(df.where(F.dayofmonth("order_date") % 2 == 0), location, by)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(operators_incremental, "write_partitioned", damage)
        with pytest.raises(StreamingQueryException):
            stream()
    stream()
    cols = schemas.STAGED_ORDER_COLUMNS
    touched = staging.latest_event_deliveries(raw.where("__p = 1").drop("__p")).select("event_id")
    got = incremental.read_stored_lines(spark, target, cols).join(touched, "event_id", "left_semi")
    want = staging.staged_orders(raw.drop("__p")).join(touched, "event_id", "left_semi")
    assert rows(got.select(*cols)) == rows(want.select(*cols))


def test_a_streamed_date_has_few_files(spark, small_tables, scratch_dir):
    target = os.path.join(scratch_dir, "staged")
    start_order_stream(spark, os.path.join(small_tables, "raw_orders.parquet"), os.path.join(scratch_dir, "checkpoint"),
                       staged_lines_merger(target)).awaitTermination()
    assert set(list_partition_files(spark, target).values()) == {1}


def test_stream_state_is_kept_off_the_heap(spark, small_tables, scratch_dir):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    query = start_order_stream(spark, os.path.join(small_tables, "raw_orders.parquet"), os.path.join(scratch_dir, "checkpoint"),
                               staged_lines_merger(os.path.join(scratch_dir, "staged")))
    query.awaitTermination()
    metrics = query.recentProgress[0]["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.get(key) == before
