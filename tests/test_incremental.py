import datetime as dt
import os

from helpers import rows
from pyspark.sql import functions as F

from ordermart.operators.incremental import replace_key_groups
from ordermart.plans import incremental, staging
from ordermart.sources import schemas
from ordermart.sources.readers import read_tables
from ordermart.operators.filters import loaded_before
from ordermart.sources.writers import list_partition_files, read_table, write_partitioned

SCHEMA = "k string, order_date date, v int"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def stored(spark, loc):
    got = read_table(spark, loc).select("k", "order_date", "v").collect()
    return sorted((tuple(r) for r in got), key=repr)


def test_merge_replaces_key_groups_and_empties_moved_partitions(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "t")
    base = spark.createDataFrame([("a", D1, 1), ("a", D1, 2), ("b", D2, 1), ("c", D3, 1),
                                  ("n", None, 1)], SCHEMA)
    write_partitioned(base, loc, ["order_date"])
    batch = spark.createDataFrame([("a", D3, 9), ("b", D3, 9)], SCHEMA)
    replace_key_groups(spark, loc, batch, batch.select("k"), "k", "order_date")
    want = sorted([("a", D3, 9), ("b", D3, 9), ("c", D3, 1), ("n", None, 1)], key=repr)
    assert stored(spark, loc) == want
    files = list_partition_files(spark, loc)
    assert not any(p.startswith("order_date=2024-01-01") for p in files)
    # Replaying the same merge changes nothing.
    replace_key_groups(spark, loc, batch, batch.select("k"), "k", "order_date")
    assert stored(spark, loc) == want


def test_merge_empties_null_partition_and_handles_null_keys(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "t")
    base = spark.createDataFrame([(None, None, 1), ("b", D2, 1)], SCHEMA)
    write_partitioned(base, loc, ["order_date"])
    batch = spark.createDataFrame([(None, D1, 7)], SCHEMA)
    replace_key_groups(spark, loc, batch, batch.select("k"), "k", "order_date", null_safe=True)
    assert stored(spark, loc) == sorted([(None, D1, 7), ("b", D2, 1)], key=repr)


def test_schema_sync_adds_without_backfill_then_drops(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "t")
    write_partitioned(spark.createDataFrame([("a", D1, 1), ("b", D2, 1)], SCHEMA), loc,
                      ["order_date"])
    wide = spark.createDataFrame([("b", D2, 2, 0.5)], SCHEMA + ", m double")
    replace_key_groups(spark, loc, wide, wide.select("k"), "k", "order_date")
    got = sorted(tuple(r) for r in read_table(spark, loc).select("k", "v", "m").collect())
    assert got == [("a", 1, None), ("b", 2, 0.5)]
    narrow = spark.createDataFrame([("c", D3, 3)], SCHEMA)
    replace_key_groups(spark, loc, narrow, narrow.select("k"), "k", "order_date")
    after = read_table(spark, loc)
    assert "m" not in after.columns
    assert sorted(tuple(r) for r in after.select("k", "v").collect()) == [
        ("a", 1), ("b", 2), ("c", 3)]


def test_incremental_staging_equals_full_rebuild_and_is_idempotent(spark, small_tables,
                                                                   scratch_dir):
    raw = read_tables(spark, small_tables).raw_orders
    loc = os.path.join(scratch_dir, "staged")
    first = staging.staged_orders(loaded_before(raw, dt.datetime(2025, 1, 1)))
    write_partitioned(first, loc, ["order_date"])
    incremental.merge_staged_orders(spark, loc, raw)
    cols = schemas.STAGED_ORDER_COLUMNS
    full = rows(staging.staged_orders(raw).select(*cols))
    assert rows(incremental.read_stored_lines(spark, loc, cols)) == full
    incremental.merge_staged_orders(spark, loc, raw)
    assert rows(incremental.read_stored_lines(spark, loc, cols)) == full


def test_corrections_merge_keeps_only_unmatched_first_run_lines(spark, small_tables):
    from ordermart.plans import jobs
    from ordermart.plans.model import OrderModel
    tables = read_tables(spark, small_tables)
    full = OrderModel(tables).order_facts
    first = OrderModel(jobs._first_run(tables)).order_facts
    merged = jobs.build_order_facts_corrections_upsert(spark, small_tables)
    extra = first.join(full.select("order_line_key"), "order_line_key", "left_anti")
    want = rows(full.select(*schemas.ORDER_FACT_COLUMNS)) + rows(
        extra.select(*schemas.ORDER_FACT_COLUMNS))
    assert rows(merged) == want


def test_compaction_keeps_rows_and_reduces_files(spark, small_tables, scratch_dir):
    from ordermart.operators.maintenance import compact_table
    from ordermart.plans.model import OrderModel
    from ordermart.sources.writers import list_partition_files
    fact = OrderModel(read_tables(spark, small_tables)).order_facts
    loc = os.path.join(scratch_dir, "fact")
    fact.repartition(6).write.partitionBy("order_date").parquet(loc)
    before = list_partition_files(spark, loc)
    compact_table(spark, loc, ["order_date"], fact.schema)
    after = list_partition_files(spark, loc)
    assert set(before) == set(after)
    assert all(after[p] < before[p] or before[p] == 1 for p in before)
    back = read_table(spark, loc, fact.schema, fact.columns)
    assert rows(back) == rows(fact)


def test_merge_stopped_after_storing_its_batch_resumes_with_that_batch(spark, small_tables,
                                                                       scratch_dir):
    import pytest
    from ordermart.plans.incremental import _batches, logged_merge
    raw = read_tables(spark, small_tables).raw_orders
    loc = os.path.join(scratch_dir, "staged")
    write_partitioned(staging.staged_orders(loaded_before(raw, dt.datetime(2025, 1, 1))), loc,
                      ["order_date"])
    original = incremental.merge_staged_orders

    def stop(lines, keys, work):
        raise RuntimeError("stopped")

    # A run that stores its batch and stops before applying it.
    import ordermart.plans.incremental as inc

    def fake_logged(spark_, location, compute, apply):
        logged_merge(spark_, location, compute, stop)

    inc.logged_merge, saved = fake_logged, inc.logged_merge
    try:
        with pytest.raises(RuntimeError):
            original(spark, loc, raw)
    finally:
        inc.logged_merge = saved
    assert _batches(spark, loc + "_batches") == [1]
    # The next run finishes the stored batch and then takes what is new since.
    incremental.merge_staged_orders(spark, loc, raw)
    assert _batches(spark, loc + "_batches") == [1, 2]
    cols = schemas.STAGED_ORDER_COLUMNS
    assert rows(incremental.read_stored_lines(spark, loc, cols)) == rows(
        staging.staged_orders(raw).select(*cols))
    incremental.merge_staged_orders(spark, loc, raw)
    assert _batches(spark, loc + "_batches") == [1, 2, 3]
    assert rows(incremental.read_stored_lines(spark, loc, cols)) == rows(
        staging.staged_orders(raw).select(*cols))


def test_full_rewrite_stays_full_under_a_dynamic_session_default(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "t")
    write_partitioned(spark.createDataFrame([("a", D1, 1), ("n", None, 1)], SCHEMA), loc,
                      ["order_date"])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # Moving the only NULL-dated key empties the NULL partition (full rewrite path).
        batch = spark.createDataFrame([("n", D2, 2)], SCHEMA)
        replace_key_groups(spark, loc, batch, batch.select("k"), "k", "order_date")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert stored(spark, loc) == sorted([("a", D1, 1), ("n", D2, 2)], key=repr)


def test_merge_stopped_while_changing_the_table_loses_nothing(spark, scratch_dir, monkeypatch):
    import pytest
    from ordermart.operators import incremental as merges
    loc, work = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "work")
    write_partitioned(spark.createDataFrame([("a", D1, 1), ("b", D1, 2), ("n", None, 1)], SCHEMA),
                      loc, ["order_date"])
    batch = spark.createDataFrame([("a", D1, 9), ("n", D2, 2)], SCHEMA)

    def stop(spark_, location, *args):
        # The worst case of a stopped write: the old files are gone.
        write_partitioned(spark.createDataFrame([], SCHEMA), location, ["order_date"])
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(merges, "_swap_in", stop)
        with pytest.raises(RuntimeError):
            replace_key_groups(spark, loc, batch, batch.select("k"), "k", "order_date", work=work)
    replace_key_groups(spark, loc, batch, batch.select("k"), "k", "order_date", work=work)
    assert stored(spark, loc) == sorted([("a", D1, 9), ("b", D1, 2), ("n", D2, 2)], key=repr)


def test_emptying_the_null_date_touches_no_other_date(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "t")
    write_partitioned(spark.createDataFrame([("a", D1, 1), ("n", None, 1)], SCHEMA), loc, ["order_date"])
    before = os.listdir(os.path.join(loc, "order_date=2024-01-01"))
    batch = spark.createDataFrame([("n", D2, 2)], SCHEMA)
    replace_key_groups(spark, loc, batch, batch.select("k"), "k", "order_date")
    assert stored(spark, loc) == sorted([("a", D1, 1), ("n", D2, 2)], key=repr)
    assert os.listdir(os.path.join(loc, "order_date=2024-01-01")) == before


def test_new_column_appears_without_new_rows(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "t")
    write_partitioned(spark.createDataFrame([("a", D1, 1), ("b", D2, 1)], SCHEMA), loc, ["order_date"])
    wide = spark.createDataFrame([], SCHEMA + ", m double")
    replace_key_groups(spark, loc, wide, wide.select("k"), "k", "order_date")
    got = read_table(spark, loc).select("k", "v", "m").collect()
    assert sorted(map(tuple, got)) == [("a", 1, None), ("b", 1, None)]


def test_backfill_closes_the_gaps_of_the_date_mark(spark, small_tables):
    from ordermart.plans import jobs
    m = jobs._model(spark, small_tables)
    location = jobs._store_two_runs(spark, m, use_mark=True)
    gaps = jobs.build_order_facts_incremental_gaps(spark, small_tables).count()
    moved = incremental.backfill_order_facts(spark, location, m.order_facts).collect()
    assert gaps and sum(r.lines_moved for r in moved) == gaps
    after = {r[0]: r[1] for r in incremental.read_stored_lines(spark, location, ["order_date"])
             .groupBy("order_date").count().collect()}
    assert all(after[r.order_date] == r.lines_after for r in moved)
    assert incremental.backfill_order_facts(spark, location, m.order_facts).count() == 0


def test_a_merge_computes_its_lines_once(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        seen.add(1)
        return key

    lines = spark.createDataFrame([(f"k{i}", dt.date(2025, 1, 1 + i % 3)) for i in range(30)],
                                  "order_line_key string, order_date date")
    incremental.merge_order_facts(spark, f"{scratch_dir}/fact", lines.withColumn(
        "order_line_key", counted.asNondeterministic()("order_line_key")))
    assert seen.value == 30


def test_merge_swaps_partitions_in_without_a_shuffle(spark, scratch_dir, monkeypatch):
    from ordermart.operators import incremental as merges
    loc = os.path.join(scratch_dir, "t")
    write_partitioned(spark.createDataFrame([("a", D1, 1), ("b", D2, 2), ("n", None, 1)], SCHEMA), loc,
                      ["order_date"])
    spread = []

    def write(df, location, by, **options):
        spread.append((location == loc, options.get("rebalance", True)))
        write_partitioned(df, location, by, **options)

    monkeypatch.setattr(merges, "write_partitioned", write)
    batch = spark.createDataFrame([("a", D1, 9), ("b", D1, 3), ("c", None, 4), (None, D1, 5)], SCHEMA)
    replace_key_groups(spark, loc, batch, batch, "k", "order_date")
    assert spread == [(False, True), (True, False)]
    # "b" left its date, which is empty now.
    assert stored(spark, loc) == sorted([("a", D1, 9), ("b", D1, 3), ("c", None, 4), ("n", None, 1),
                                         (None, D1, 5)], key=repr)


def test_replaced_keys_are_looked_for_outside_the_dates_of_the_batch_only(spark, scratch_dir, monkeypatch):
    from ordermart.operators import incremental as merges
    loc = os.path.join(scratch_dir, "t")
    write_partitioned(spark.createDataFrame([("a", D1, 1), ("b", D2, 2), ("n", None, 1)], SCHEMA), loc,
                      ["order_date"])
    searched = []
    match = merges._key_match

    def seen(left, *args):
        searched.append(sorted([r[0] for r in left.select("order_date").distinct().collect()], key=repr))
        return match(left, *args)

    monkeypatch.setattr(merges, "_key_match", seen)
    batch = spark.createDataFrame([("n", D1, 9)], SCHEMA)
    replace_key_groups(spark, loc, batch, batch, "k", "order_date")
    assert searched[0] == sorted([D2, None], key=repr)
    assert stored(spark, loc) == sorted([("a", D1, 1), ("b", D2, 2), ("n", D1, 9)], key=repr)


def test_stopped_fact_merge_is_finished_from_its_stored_rows(spark, scratch_dir, monkeypatch):
    import pytest
    loc = os.path.join(scratch_dir, "fact")
    schema = "order_line_key string, order_date date, v int"
    write_partitioned(spark.createDataFrame([("a", D1, 1), ("b", D2, 1)], schema), loc, ["order_date"])

    def stop(*args, **options):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "replace_key_groups", stop)
        with pytest.raises(RuntimeError):
            incremental.merge_order_facts(spark, loc, spark.createDataFrame([("a", D2, 2)], schema), use_mark=False)
    incremental.merge_order_facts(spark, loc, spark.createDataFrame([("c", D2, 3)], schema), use_mark=False)
    got = incremental.read_stored_lines(spark, loc, ["order_line_key", "order_date", "v"]).collect()
    assert sorted(map(tuple, got)) == [("a", D2, 2), ("b", D2, 1), ("c", D2, 3)]


def test_gaps_stage_the_deliveries_once_per_run(spark, small_tables, monkeypatch):
    from ordermart.plans import jobs
    staged = []
    latest = staging.latest_event_deliveries

    def counted(raw_orders):
        staged.append(raw_orders)
        return latest(raw_orders)

    monkeypatch.setattr(staging, "latest_event_deliveries", counted)
    assert jobs.build_order_facts_incremental_gaps(spark, small_tables).count() > 0
    assert len(staged) == 2
