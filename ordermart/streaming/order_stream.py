"""Streaming maintenance of the staged lines and the order-line fact.

The stream keeps, in Spark's checkpointed state store, the latest delivery of
every event id (greatest load time, ties to the greater payload text), so the
order in which deliveries arrive does not matter.  In update mode each
micro-batch hands ``foreachBatch`` the events whose state it touched, with
their latest delivery; the batch function rebuilds those events' lines and
replaces them in the stored table.  The new content is staged in a folder of
the batch first, so a restart after a stop in the middle of the replacement
finishes it from there, and neither loses nor repeats lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.incremental import replace_key_groups
from ordermart.plans import marts, staging
from ordermart.session import STATE_STORE_CONF
from ordermart.sources import schemas
from ordermart.sources.storage import checkpoint_root
from ordermart.sources.writers import delete_own_path, read_table, write_table

PARTITION = "order_date"


def latest_deliveries_stream(raw_stream: DataFrame) -> DataFrame:
    """Stateful: per event id, the latest delivery seen so far."""
    keyed = staging.with_event_key(raw_stream.select("data", "_loaded_at"))
    return (keyed.groupBy("event_id")
            .agg(F.max(F.struct("_loaded_at", "data")).alias("__latest"))
            .select("event_id", "__latest._loaded_at", "__latest.data"))


def _lines_of(latest: DataFrame, mask_pii: bool) -> DataFrame:
    return staging.stage_order_lines(staging.keep_real_events(latest), mask_pii)


def _merge_batch(batch: DataFrame, batch_id: int, target: str,
                 lines_of: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the lines of all events in a micro-batch.  The staged content
    lies next to the table, under the batch's number, until it is merged."""
    spark = batch.sparkSession
    work = f"{target.rstrip('/')}_batches/stream={batch_id}"
    # Stored, so that the stateful part runs once.
    write_table(batch, f"{work}/latest")
    latest = read_table(spark, f"{work}/latest", batch.schema)
    # A stateful stream's session has adaptive execution off, and then rows are
    # not brought together by date: every task would write a file for each.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    try:
        replace_key_groups(spark, target, lines_of(latest), latest.select("event_id"), "event_id",
                           PARTITION, null_safe=True, work=work)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    delete_own_path(spark, work)


def staged_lines_merger(target: str, mask_pii: bool = True) -> Callable[[DataFrame, int], None]:
    """Batch function: replace the staged lines of every event in the batch."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(batch, batch_id, target, lambda latest: _lines_of(latest, mask_pii))
    return merge


def fact_lines_merger(target: str, products: DataFrame, channels: DataFrame,
                      mask_pii: bool = True) -> Callable[[DataFrame, int], None]:
    """Batch function: replace the fact lines of every event in the batch,
    enriched with the current catalogue and the channel lookup."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(batch, batch_id, target, lambda latest: marts.order_facts(
            marts.enriched_orders(_lines_of(latest, mask_pii), products), channels))
    return merge


def _as_stream_path(spark: SparkSession, source: str) -> str:
    """The file source lists a folder; a single file is named by a one-item
    glob so that its folder is listed and only the file is read."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        parent, name = source.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return source


def start_order_stream(spark: SparkSession, source: str, checkpoint: str,
                       merger: Callable[[DataFrame, int], None],
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True, every_delivery: bool = False) -> StreamingQuery:
    """Start the stream over Parquet deliveries landing in ``source``.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running on new files.  Progress and state live under
    ``checkpoint``, so a restart resumes where the last committed batch ended.
    With ``every_delivery`` batches hold the deliveries as they landed instead
    of the latest of each event, and no state is kept.
    """
    checkpoint_root(spark)
    reader = spark.readStream.schema(schemas.RAW_ORDERS)
    source = _as_stream_path(spark, source)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    if every_delivery:
        writer = stream.writeStream
    else:
        writer = latest_deliveries_stream(stream).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(merger)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    # The query takes these settings over when it starts; one that resumes
    # keeps the kind of state store that its checkpoint names.
    before = {key: spark.conf.get(key, None) for key in STATE_STORE_CONF}
    for key, value in STATE_STORE_CONF.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
