"""Whole-model builds: a full refresh and the scheduled incremental build.

Both write every table under one warehouse folder.  Each step reads the
tables stored by the steps before it, so staging runs once and every report
reads the stored fact.  Every step is a replacement or an idempotent merge,
so a build stopped part-way is completed by running it again.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.incremental import path_exists
from ordermart.operators.maintenance import compact_table
from ordermart.plans import incremental, quality
from ordermart.plans.model import OrderModel
from ordermart.sources import schemas
from ordermart.sources.readers import RawTables
from ordermart.sources.storage import new_run_dir
from ordermart.sources.writers import delete_own_path, read_table, write_partitioned, write_table

REPORT_TABLES = ["staged_orders", "staged_products", "order_facts", "customer_dimension",
                 "monthly_revenue", "channel_performance", "product_performance",
                 "category_revenue_pivot", "channel_revenue_pivot", "customer_tier_history",
                 "product_price_history", "quality_report"]


def _count(spark: SparkSession, location: str) -> int:
    return read_table(spark, location).count()


def _observed(df: DataFrame, write: Callable[[DataFrame], None], **more: Column) -> dict[str, int]:
    """Write ``df`` and return its number of ``rows`` and ``more`` aggregates,
    taken from the rows as they are written instead of reading them again."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in more.items()]))
    return seen.get


def _store(df: DataFrame, location: str) -> int:
    """Replace a table and return its number of rows."""
    return _observed(df, lambda rows: write_table(rows, location))["rows"]


def _store_by_date(df: DataFrame, location: str, bad_email: str | None = None) -> dict[str, int]:
    """Replace a table partitioned by order date and return its number of
    ``rows``.  A flag column named as ``bad_email`` is counted and not stored."""
    # Rows are counted in the tasks that write them, behind the shuffle: Spark
    # counts those once, also when it has to repeat one.
    spread = df.hint("rebalance", "order_date")
    more = {"bad_emails": F.count_if(bad_email)} if bad_email else {}
    return _observed(spread, lambda rows: write_partitioned(
        rows.drop(bad_email) if bad_email else rows, location, ["order_date"], rebalance=False), **more)


def _result(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(name, int(counts[name])) for name in REPORT_TABLES if name in counts]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _build_reports(spark: SparkSession, model: OrderModel, warehouse: str,
                   counts: dict[str, int], email_counts: DataFrame | None = None) -> None:
    """Rebuild the dimension, reports and quality tables from the stored fact
    and staged tables.  Without ``email_counts`` the deliveries are staged once
    more, in clear, to check the emails."""
    fact = incremental.read_stored_lines(spark, f"{warehouse}/order_facts",
                                         schemas.ORDER_FACT_COLUMNS)
    dim_loc = f"{warehouse}/customer_dimension"
    counts["customer_dimension"] = _store(model.customer_dimension, dim_loc)
    dimension = read_table(spark, dim_loc)
    outputs = {
        "monthly_revenue": model.monthly_revenue(fact),
        "channel_performance": model.channel_performance("all", fact),
        "product_performance": model.product_performance(fact),
        "category_revenue_pivot": model.category_revenue_pivot,
        "channel_revenue_pivot": model.channel_revenue_pivot,
        "quality_report": model.quality_report(fact, dimension, email_counts),
        "source_freshness": quality.source_freshness(model.tables.raw_orders,
                                                     model.as_of_text),
    }
    for name, df in outputs.items():
        counts[name] = _store(df, f"{warehouse}/{name}")


def _snapshots(spark: SparkSession, tables: RawTables, warehouse: str, as_of: dt.datetime,
               counts: dict[str, int]) -> None:
    """Run both snapshots against the stored histories (a first run when
    there is none yet)."""
    cust_loc = f"{warehouse}/customer_tier_history"
    incremental.customer_history_run(spark, cust_loc, tables.raw_orders)
    counts["customer_tier_history"] = incremental.read_history(spark, cust_loc).count()
    prod_loc = f"{warehouse}/product_price_history"
    incremental.product_history_run(spark, prod_loc, tables.raw_products, as_of)
    counts["product_price_history"] = incremental.read_history(spark, prod_loc).count()


def full_refresh_build(spark: SparkSession, tables: RawTables, warehouse: str,
                       as_of: dt.datetime, mask_pii: bool = True) -> DataFrame:
    """Rebuild every table from scratch, take first snapshots and run the
    checks; returns one row per stored table with its row count."""
    model = OrderModel(tables, as_of=as_of, mask_pii=mask_pii)
    counts: dict[str, int] = {}

    staged_loc = f"{warehouse}/staged_orders"
    lines = model.staged_orders_with_email.withColumn("bad_email", quality.is_bad_email("clear_email"))
    seen = _store_by_date(lines.drop("clear_email"), staged_loc, bad_email="bad_email")
    counts["staged_orders"] = seen["rows"]
    email_counts = spark.range(1).select(F.lit(seen["bad_emails"]).alias(quality.EMAIL_RULE))
    model.staged_orders = incremental.read_stored_lines(spark, staged_loc,
                                                        schemas.STAGED_ORDER_COLUMNS)
    products_loc = f"{warehouse}/staged_products"
    counts["staged_products"] = _store(model.staged_products, products_loc)
    model.staged_products = read_table(spark, products_loc)

    fact_loc = f"{warehouse}/order_facts"
    fact = model.order_facts
    counts["order_facts"] = _store_by_date(fact, fact_loc)["rows"]
    compact_table(spark, fact_loc, ["order_date"], fact.schema)

    _build_reports(spark, model, warehouse, counts, email_counts)

    _snapshots(spark, tables, warehouse, as_of, counts)
    return _result(spark, counts)


def incremental_build(spark: SparkSession, tables: RawTables, warehouse: str,
                      as_of: dt.datetime, mask_pii: bool = True) -> DataFrame:
    """The scheduled build: merge new deliveries into the staged lines, merge
    new lines into the fact by its date mark, rebuild the reports, run both
    snapshots and the checks.  Returns one row per stored table."""
    model = OrderModel(tables, as_of=as_of, mask_pii=mask_pii)
    counts: dict[str, int] = {}

    staged_loc = f"{warehouse}/staged_orders"
    incremental.merge_staged_orders(spark, staged_loc, tables.raw_orders, mask_pii)
    counts["staged_orders"] = _count(spark, staged_loc)
    model.staged_orders = incremental.read_stored_lines(spark, staged_loc,
                                                        schemas.STAGED_ORDER_COLUMNS)
    products_loc = f"{warehouse}/staged_products"
    counts["staged_products"] = _store(model.staged_products, products_loc)
    model.staged_products = read_table(spark, products_loc)

    fact_loc = f"{warehouse}/order_facts"
    incremental.merge_order_facts(spark, fact_loc, model.order_facts, use_mark=True)
    counts["order_facts"] = _count(spark, fact_loc)

    _build_reports(spark, model, warehouse, counts)

    _snapshots(spark, tables, warehouse, as_of, counts)
    return _result(spark, counts)


# Tables that scheduled builds continue from one another.
CONTINUED_TABLES = ["staged_orders", "order_facts", "customer_tier_history", "product_price_history"]


def _run_folder(warehouse: str, run_at: dt.datetime) -> str:
    return f"{warehouse}/build_log/run={run_at.astimezone(dt.timezone.utc):%Y-%m-%dT%H-%M-%S}"


def _run_step(spark: SparkSession, log: str, name: str, action: Callable[[], int]) -> None:
    """Run a step unless the log has it as finished, and record the rows that
    its table then holds."""
    record = f"{log}/step={name}"
    if not path_exists(spark, f"{record}/_SUCCESS"):
        write_table(spark.createDataFrame([(name, action())], "table_name string, row_count bigint"), record)


def scheduled_build(spark: SparkSession, tables: RawTables, warehouse: str, run_at: dt.datetime,
                    mask_pii: bool = True, show_margin: bool = False) -> None:
    """One scheduled build over what has been delivered so far (``tables``),
    continuing the tables that earlier builds left in ``warehouse``.

    New deliveries are merged into the staged lines; the fact takes new dates by
    its mark and then every line it still lacks, so late lines are not lost;
    both histories get their next run; then the dimension, the reports and the
    quality checks are rebuilt.  ``show_margin`` adds the fact's margin column,
    and a build without it drops the column again.

    Every finished step is recorded under ``build_log``.  A build that was
    stopped is completed by calling this again with the same ``run_at``: it
    goes on after the last finished step, and a merge stopped half-way is
    finished from its own log first.  Calling it for a complete build changes
    nothing.
    """
    log = _run_folder(warehouse, run_at)
    model = OrderModel(tables, as_of=run_at, mask_pii=mask_pii, show_margin=show_margin)
    staged_loc, fact_loc = f"{warehouse}/staged_orders", f"{warehouse}/order_facts"
    products_loc = f"{warehouse}/staged_products"
    customers_loc, prices_loc = f"{warehouse}/customer_tier_history", f"{warehouse}/product_price_history"

    def stage_orders() -> int:
        incremental.merge_staged_orders(spark, staged_loc, tables.raw_orders, mask_pii)
        return _count(spark, staged_loc)

    def stage_products() -> int:
        return _store(model.staged_products, products_loc)

    def extend_fact() -> int:
        # Both merges read the fact, so it is computed and stored once.
        scratch = new_run_dir(spark, "seen_order_facts")
        write_table(model.order_facts, scratch)
        fact = read_table(spark, scratch)
        incremental.merge_order_facts(spark, fact_loc, fact, use_mark=True)
        incremental.backfill_order_facts(spark, fact_loc, fact)
        delete_own_path(spark, scratch)
        return _count(spark, fact_loc)

    def record_customers() -> int:
        incremental.customer_history_run(spark, customers_loc, tables.raw_orders)
        return incremental.read_history(spark, customers_loc).count()

    def record_prices() -> int:
        incremental.product_history_run(spark, prices_loc, tables.raw_products, run_at)
        return incremental.read_history(spark, prices_loc).count()

    def rebuild_reports() -> int:
        counts: dict[str, int] = {}
        _build_reports(spark, model, warehouse, counts)
        return sum(counts.values())

    _run_step(spark, log, "staged_orders", stage_orders)
    _run_step(spark, log, "staged_products", stage_products)
    model.staged_orders = incremental.read_stored_lines(spark, staged_loc, schemas.STAGED_ORDER_COLUMNS)
    model.staged_products = read_table(spark, products_loc)
    _run_step(spark, log, "order_facts", extend_fact)
    _run_step(spark, log, "customer_tier_history", record_customers)
    _run_step(spark, log, "product_price_history", record_prices)
    _run_step(spark, log, "reports", rebuild_reports)


def build_row_counts(spark: SparkSession, warehouse: str, runs: list[dt.datetime]) -> DataFrame:
    """Rows that each continued table held after each of the given builds."""
    found = [read_table(spark, f"{_run_folder(warehouse, run)}/step={name}").select(
        F.lit(run).alias("run_at"), "table_name", "row_count")
        for run in runs for name in CONTINUED_TABLES]
    out = found[0]
    for one in found[1:]:
        out = out.unionByName(one)
    return out
