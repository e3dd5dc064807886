"""Incremental runs of the staged lines and the fact, and the history runs
against stored tables.

Each run reads what is stored, computes the change with DataFrame
operations and merges it back; running a run twice changes nothing, so a
stopped run is resumed by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.pricing import money_sum
from ordermart.operators.history import append_versions
from ordermart.operators.incremental import (high_water_mark, new_since, path_exists,
                                             read_stored, replace_key_groups, table_exists)
from ordermart.operators.joins import anti_join
from ordermart.plans import snapshots, staging
from ordermart.sources.writers import delete_own_path, read_table, write_table

PARTITION = "order_date"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _batches(spark: SparkSession, log: str) -> list[int]:
    root, fs = _fs(spark, log)
    if not fs.exists(root):
        return []
    return sorted(int(st.getPath().getName().removeprefix("batch="))
                  for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith("batch="))


def logged_merge(spark: SparkSession, location: str,
                 compute: Callable[[], tuple[DataFrame, DataFrame | str]],
                 apply: Callable[[DataFrame, DataFrame, str], None]) -> None:
    """Run a merge through a batch log next to the table.

    The batch (its rows and the keys it replaces) is first stored completely
    as ``<location>_batches/batch=<n>``; only then is it applied, with a folder
    there for the new content of the table, and marked merged afterwards.  A
    run that finds the newest batch stored but not marked first finishes that
    one, so a stop at any point neither loses nor double-applies a batch, even
    though applying it moves the table's marks.  The data of a batch are
    removed by the run that stored and merged them.

    Keys given as a column's name are those of the stored rows, which are then
    not computed a second time for them.
    """
    log = f"{location.rstrip('/')}_batches"

    def finish(folder: str) -> None:
        apply(read_table(spark, f"{folder}/rows"), read_table(spark, f"{folder}/keys"),
              f"{folder}/merge")
        marker, fs = _fs(spark, f"{folder}/_MERGED")
        fs.create(marker, True).close()

    done = _batches(spark, log)
    newest = f"{log}/batch={done[-1]}" if done else None
    if newest and path_exists(spark, f"{newest}/keys/_SUCCESS") and not path_exists(
            spark, f"{newest}/_MERGED"):
        finish(newest)
    folder = f"{log}/batch={done[-1] + 1 if done else 1}"
    rows, keys = compute()
    write_table(rows, f"{folder}/rows")
    if isinstance(keys, str):
        # Stored apart, so that the planner knows their size; the merge itself
        # takes repeated keys as one.
        keys = read_table(spark, f"{folder}/rows").select(keys)
    write_table(keys, f"{folder}/keys")
    finish(folder)
    for part in ("rows", "keys", "merge"):
        delete_own_path(spark, f"{folder}/{part}")


def merge_staged_orders(spark: SparkSession, location: str, raw_orders: DataFrame,
                        mask_pii: bool = True) -> None:
    """One incremental run of the staged lines stored at ``location``.

    Deliveries loaded strictly after the table's greatest ``_loaded_at`` (all
    of them for an empty table) are deduplicated, filtered and cleaned; every
    stored line of an event chosen by the deduplication is replaced, so a
    redelivery that is a test or has no items removes the old lines.
    """
    def compute() -> tuple[DataFrame, DataFrame]:
        mark = None
        if table_exists(spark, location):
            mark = high_water_mark(read_stored(spark, location), "_loaded_at")
        latest = staging.latest_event_deliveries(new_since(raw_orders, "_loaded_at", mark))
        return (staging.stage_order_lines(staging.keep_real_events(latest), mask_pii),
                latest.select("event_id"))

    def apply(lines: DataFrame, keys: DataFrame, work: str) -> None:
        replace_key_groups(spark, location, lines, keys, "event_id", PARTITION, null_safe=True,
                           work=work)

    logged_merge(spark, location, compute, apply)


def merge_order_facts(spark: SparkSession, location: str, fact: DataFrame,
                      use_mark: bool = True) -> None:
    """One incremental run of the stored fact.

    With ``use_mark``, only lines dated strictly after the stored greatest
    order date are merged (all lines for an empty table; NULL dates never
    pass), so late and corrected lines are skipped.  Without it every line is
    merged, which applies corrections.  Key groups are replaced whole.
    """
    def compute() -> tuple[DataFrame, str]:
        batch = fact
        if use_mark and table_exists(spark, location):
            mark = high_water_mark(read_stored(spark, location, [PARTITION],
                                               {PARTITION: T.DateType()}), PARTITION)
            batch = new_since(fact, PARTITION, mark)
        return batch, "order_line_key"

    def apply(lines: DataFrame, keys: DataFrame, work: str) -> None:
        replace_key_groups(spark, location, lines, keys, "order_line_key", PARTITION, work=work)

    logged_merge(spark, location, compute, apply)


def backfill_order_facts(spark: SparkSession, location: str, fact: DataFrame) -> DataFrame:
    """Add the lines of ``fact`` whose key the stored fact lacks, such as those
    that a run's date mark skipped; no stored line changes.  Returns one row
    per order date that gained lines.  A second run adds nothing, and a
    stopped one is finished first by the next."""
    report: list[DataFrame] = []

    def compute() -> tuple[DataFrame, str]:
        stored = read_stored_lines(spark, location, fact.columns)
        missing = anti_join(fact, stored, "order_line_key", "order_line_key").checkpoint()
        moved = missing.groupBy(PARTITION).agg(
            F.count("*").alias("lines_moved"), F.count_distinct("order_id").alias("orders_moved"),
            money_sum("net_amount").alias("net_amount_moved"))
        before = stored.groupBy(F.col(PARTITION).alias("__date")).agg(F.count("*").alias("n"))
        joined = moved.join(before, moved[PARTITION].eqNullSafe(before["__date"]), "left")
        report.append(joined.withColumn("lines_before", F.coalesce("n", F.lit(0))).select(
            PARTITION, "lines_before", "lines_moved",
            (F.col("lines_before") + F.col("lines_moved")).alias("lines_after"),
            "orders_moved", "net_amount_moved").checkpoint())
        return missing, "order_line_key"

    def apply(lines: DataFrame, keys: DataFrame, work: str) -> None:
        replace_key_groups(spark, location, lines, keys, "order_line_key", PARTITION, work=work)

    logged_merge(spark, location, compute, apply)
    return report[0]


def read_stored_lines(spark: SparkSession, location: str, columns: list[str]) -> DataFrame:
    stored = read_stored(spark, location, [PARTITION], {PARTITION: T.DateType()})
    return stored.select(*[c for c in columns if c in stored.columns])


def _history_runs(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    """Committed runs ``run=<n>`` of a stored history, oldest first."""
    root, fs = _fs(spark, location)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("run=") and path_exists(
                spark, f"{st.getPath().toString()}/_SUCCESS"):
            out.append((int(name.removeprefix("run=")), st.getPath().toString()))
    return sorted(out)


def read_history(spark: SparkSession, location: str) -> DataFrame | None:
    """The current history: its newest committed run, or None before the first."""
    runs = _history_runs(spark, location)
    return read_table(spark, runs[-1][1]) if runs else None


def _store_history_run(spark: SparkSession, location: str, history: DataFrame) -> None:
    """Store a new history as the next run; earlier runs stay untouched, so a
    stop while writing leaves the current history readable."""
    runs = _history_runs(spark, location)
    write_table(history, f"{location}/run={(runs[-1][0] if runs else 0) + 1}")


def customer_history_run(spark: SparkSession, location: str, raw_orders: DataFrame) -> None:
    """One timestamp snapshot run of the customer history stored at ``location``."""
    history = read_history(spark, location)
    _store_history_run(spark, location, snapshots.customer_tier_run(history, raw_orders))


def product_history_run(spark: SparkSession, location: str, raw_products: DataFrame,
                        run_time: dt.datetime) -> None:
    """One change snapshot run of the product history stored at ``location``."""
    history = read_history(spark, location)
    _store_history_run(spark, location,
                       snapshots.product_price_run(history, raw_products, run_time))


def _finished_chunks(spark: SparkSession, location: str) -> list[tuple[dt.date, str]]:
    """Complete history folders ``through=<day>`` (their job committed)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(location)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("through="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append((dt.date.fromisoformat(name.removeprefix("through=")),
                            st.getPath().toString()))
    return sorted(out)


def replay_history(spark: SparkSession, location: str, kind: str, raw: DataFrame,
                   first_day: dt.date, last_day: dt.date, chunk_days: int = 31) -> DataFrame:
    """Rebuild a history from the backlog as one snapshot run per day, stored
    after every chunk of days and resumed after a stop.

    ``kind`` is 'customer' (timestamp runs over order deliveries) or
    'product' (change runs over catalogue deliveries).  Each chunk's versions
    come from the exact per-day rule and are appended to the history of the
    chunk before; the result is written to ``<location>/through=<last day>``.
    A stopped replay restarts after the last folder whose write committed; a
    half-written folder is simply written again.
    """
    key, columns = (("customer_id", snapshots.CUSTOMER_COLUMNS) if kind == "customer"
                    else ("product_id", snapshots.PRODUCT_COLUMNS))
    done = _finished_chunks(spark, location)
    history, start = None, first_day
    if done:
        through, path = done[-1]
        history, start = read_table(spark, path), through + dt.timedelta(days=1)
    while start <= last_day:
        end = min(start + dt.timedelta(days=chunk_days - 1), last_day)
        first = history is None
        if kind == "customer":
            versions = snapshots.customer_versions(raw, start, end, fold_before=first)
        else:
            versions = snapshots.product_versions(raw, start, end, fold_before=first,
                                                  history=history)
        new = versions if first else append_versions(history, versions, key, columns)
        out = f"{location}/through={end.isoformat()}"
        write_table(new, out)
        history, start = read_table(spark, out), end + dt.timedelta(days=1)
    if history is None:
        raise ValueError("nothing to replay: first_day is after last_day")
    return history.select(key, *columns, "scd_id", "updated_at", "valid_from", "valid_to")
