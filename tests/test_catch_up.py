"""Scheduled builds that continue, stop and start again."""

import pytest
from helpers import (item, loose_rows, order_event, product_record, raw_orders_df,
                     raw_products_df, rows, ts)

from ordermart.plans import builds, incremental, jobs, staging
from ordermart.sources import schemas
from ordermart.sources.readers import RawTables, read_tables

RUNS = jobs.CATCH_UP_RUNS[1::2]


def contents(spark, warehouse):
    lines = {name: incremental.read_stored_lines(spark, f"{warehouse}/{name}", columns)
             for name, columns in (("staged_orders", schemas.STAGED_ORDER_COLUMNS), ("order_facts", schemas.ORDER_FACT_COLUMNS))}
    histories = {name: incremental.read_history(spark, f"{warehouse}/{name}")
                 for name in ("customer_tier_history", "product_price_history")}
    return {name: loose_rows(df.select(sorted(df.columns))) for name, df in {**lines, **histories}.items()}


def shop(spark, small_tables):
    """Two builds' worth of deliveries, made up for the test: events on four
    days, some of them late, corrected or turned into tests later."""
    first, second = "2024-12-{:02}", "2025-02-{:02}"
    orders = [(order_event(f"E{n}", [item(f"P{n % 4}"), item("P9", "2")], placed=f"2024-12-0{n % 2 + 1}", customer=f"C{n % 3}"),
               ts(first.format(n + 1)), "web") for n in range(8)]
    orders += [(order_event(f"E{n}", [item(f"P{n % 4}", "3")], placed=f"2024-12-0{n % 4 + 1}", customer=f"C{n % 5}",
                            test="true" if n == 2 else "false"), ts(second.format(n + 1)), "web") for n in range(2, 14, 2)]
    products = [(product_record(f"P{n % 4}", 10.0 * n), ts((first if n < 6 else second).format(n + 1))) for n in range(12)]
    lookups = read_tables(spark, small_tables)
    return RawTables(raw_orders=raw_orders_df(spark, orders), raw_products=raw_products_df(spark, products),
                     channels=lookups.channels, countries=lookups.countries)


def test_stopped_and_separate_builds_leave_the_tables_of_one_go(spark, small_tables, scratch_dir, monkeypatch):
    tables = shop(spark, small_tables)
    # Reports are rebuilt whole and have tests of their own.
    monkeypatch.setattr(builds, "_build_reports", lambda *args: None)
    counts = jobs.catch_up(spark, tables, f"{scratch_dir}/once", RUNS).collect()
    want = contents(spark, f"{scratch_dir}/once")
    assert {(r.table_name, r.row_count) for r in counts if r.run_at == max(c.run_at for c in counts)} == {
        (name, len(found)) for name, found in want.items()}
    assert len(counts) == len(RUNS) * len(want)
    staged = staging.staged_orders(tables.raw_orders).select(*schemas.STAGED_ORDER_COLUMNS)
    assert rows(staged) == rows(incremental.read_stored_lines(
        spark, f"{scratch_dir}/once/staged_orders", schemas.STAGED_ORDER_COLUMNS))

    # The second build stops in the middle of the fact, then before a history.
    stopped = f"{scratch_dir}/stopped"
    for module, name in ((incremental, "backfill_order_facts"), (incremental, "product_history_run")):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            real, calls = getattr(module, name), []

            def stop(*args, real=real, calls=calls):
                calls.append(1)
                if len(calls) == (2 if name == "backfill_order_facts" else 1):  # the first run is complete by then
                    raise KeyboardInterrupt
                return real(*args)

            patch.setattr(module, name, stop)
            jobs.catch_up(spark, tables, stopped, RUNS)
    again = jobs.catch_up(spark, tables, stopped, RUNS)
    assert rows(again) == rows(counts) and contents(spark, stopped) == want
    assert rows(jobs.catch_up(spark, tables, stopped, RUNS)) == rows(counts)
    assert contents(spark, stopped) == want
