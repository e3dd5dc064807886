"""Entry points: each runs one dataset, report or check over a folder of raw
tables and returns its result as a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``raw_orders``, ``raw_products``, ``channel_mapping`` and ``country_config``
as Parquet.  Jobs whose output is a stored table write it under a fresh
folder of the session's shared checkpoint folder and return the table read
back, so the result is what a downstream reader would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.keys import row_key
from ordermart.functions.pricing import safe_ratio
from ordermart.operators.changes import table_changes
from ordermart.operators.filters import loaded_before
from ordermart.operators.history import attribute_changes, integrity_problems
from ordermart.operators.joins import anti_join
from ordermart.operators.maintenance import compact_table
from ordermart.plans import (active_customers, as_ordered, builds, customers, incremental, quality,
                             reports, restatements, snapshots, staging, stock)
from ordermart.plans.model import OrderModel
from ordermart.session import ensure_utc
from ordermart.sources import schemas
from ordermart.sources.readers import RawTables, read_tables
from ordermart.sources.storage import checkpoint_root, new_run_dir
from ordermart.sources.writers import (publish_view, read_table, write_partitioned,
                                       write_table)
from ordermart.streaming.customer_sessions import customer_sessions, session_collector
from ordermart.streaming.order_stream import (fact_lines_merger, staged_lines_merger,
                                              start_order_stream)


def _model(spark: SparkSession, tables_dir: str, **kw) -> OrderModel:
    ensure_utc(spark)
    return OrderModel(read_tables(spark, tables_dir), **kw)


def _staged_once(spark: SparkSession, tables_dir: str, **kw) -> OrderModel:
    """A model whose staged lines and products are computed once and
    checkpointed to the shared folder, for jobs that read them many times."""
    m = _model(spark, tables_dir, **kw)
    checkpoint_root(spark)
    m.staged_orders = m.staged_orders.checkpoint(eager=True)
    m.staged_products = m.staged_products.checkpoint(eager=True)
    return m


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a replaced table and return it read back."""
    location = new_run_dir(spark, name)
    write_table(df, location)
    return read_table(spark, location, df.schema, df.columns)


def store_fact(spark: SparkSession, fact: DataFrame, name: str = "order_facts",
               compact: bool = True) -> tuple[str, DataFrame]:
    """Write the fact partitioned by order date, compact it, and return its
    location and the stored rows."""
    location = new_run_dir(spark, name)
    write_partitioned(fact, location, ["order_date"])
    if compact:
        compact_table(spark, location, ["order_date"], fact.schema)
    return location, read_table(spark, location, fact.schema, fact.columns)


# ------------------------------------------------------------------ staging

def build_staged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, deduplicated order lines with personal data masked, stored."""
    return _stored(spark, _model(spark, tables_dir).staged_orders, "staged_orders")


def build_staged_orders_unmasked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order lines with names and emails in clear."""
    return _model(spark, tables_dir).staged_orders_unmasked


def build_staged_orders_lookback(spark: SparkSession, tables_dir: str,
                                 days: int = 30) -> DataFrame:
    """Staged lines of events whose kept delivery loaded in the last ``days`` days."""
    return _model(spark, tables_dir, lookback_days=days).staged_orders


def build_staged_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest clean catalogue record per product, published as a view."""
    return publish_view(_model(spark, tables_dir).staged_products, "staged_products")


def build_staged_products_limited(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` staged products by id."""
    tables = _model(spark, tables_dir).tables
    return staging.staged_products(tables.raw_products, limit=n)


def build_latest_order_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.latest_order_deliveries(_model(spark, tables_dir).tables.raw_orders)


def build_order_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.order_event_fields(_model(spark, tables_dir).tables.raw_orders)


def build_product_record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.product_record_fields(_model(spark, tables_dir).tables.raw_products)


def build_order_items_exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.order_items_exploded(_model(spark, tables_dir).tables.raw_orders)


def build_unparsable_order_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine deliveries whose payload is not valid JSON into their own table."""
    bad = staging.unparsable_order_deliveries(_model(spark, tables_dir).tables.raw_orders)
    return _stored(spark, bad, "quarantined_order_deliveries")


def build_order_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _model(spark, tables_dir).staged_orders
    return lines.select("event_id", "order_id", "product_id",
                        row_key("order_id", "product_id").alias("row_key"))


def build_product_availability_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.product_availability_forms(_model(spark, tables_dir).tables.raw_products)


# -------------------------------------------------------------------- marts

def build_enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).enriched_orders


def build_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).customer_summary


def build_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, _model(spark, tables_dir).customer_dimension, "customer_dimension")


def build_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line fact, stored partitioned by order date and compacted."""
    return store_fact(spark, _model(spark, tables_dir).order_facts)[1]


def build_order_facts_with_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir, show_margin=True).order_facts


def build_compact_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact in many small files, compact it, and read it back."""
    fact = _model(spark, tables_dir).order_facts
    location = new_run_dir(spark, "order_facts_small_files")
    # Each date gets 16 small files, written by as many tasks as the rows need.
    piece = F.pmod(F.xxhash64("order_line_key", "event_id"), F.lit(16))
    fact.repartition("order_date", piece).write.mode("overwrite").partitionBy("order_date").parquet(location)
    compact_table(spark, location, ["order_date"], fact.schema)
    return read_table(spark, location, fact.schema, fact.columns)


# ------------------------------------------------------------------ reports

def build_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return _stored(spark, m.monthly_revenue(), "monthly_revenue")


def build_monthly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_category_revenue(_model(spark, tables_dir).order_facts)


def build_monthly_channel_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_channel_orders(_model(spark, tables_dir).order_facts)


def build_channel_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return _stored(spark, m.channel_performance("all"), "channel_performance")


def build_channel_performance_first_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).channel_performance("first")


def build_payment_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_method_counts(_model(spark, tables_dir).order_facts)


def build_product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _staged_once(spark, tables_dir)
    return _stored(spark, m.product_performance(m.order_facts), "product_performance")


def build_category_revenue_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, _model(spark, tables_dir).category_revenue_pivot,
                   "category_revenue_pivot")


def build_channel_revenue_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, _model(spark, tables_dir).channel_revenue_pivot,
                   "channel_revenue_pivot")


def build_approx_monthly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_monthly_orders(_model(spark, tables_dir).order_facts)


def build_approx_daily_channel_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_channel_orders(_model(spark, tables_dir).order_facts)


def build_revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total successful net revenue of each report, compared with the fact."""
    m = _staged_once(spark, tables_dir)
    fact = m.order_facts.checkpoint(eager=True)
    return reports.revenue_reconciliation(
        fact, m.monthly_revenue(fact), m.channel_performance("first", fact),
        m.product_performance(fact), m.customer_dimension)


# Month-end closes that restated revenue is reported for.
CLOSES = [dt.datetime(2024 + month // 12, month % 12 + 1, 1, tzinfo=dt.timezone.utc)
          for month in range(7, 20)]
# First day of the demand forecast.
FORECAST_FROM = dt.date(2025, 7, 1)


def build_order_lines_as_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placed-order lines with the catalogue record in force at order time."""
    m = _model(spark, tables_dir)
    return as_ordered.order_lines_as_ordered(m.staged_orders, m.tables.raw_products)


def build_revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue as known at each month-end close, and its changes."""
    return restatements.revenue_restatements(_model(spark, tables_dir).tables.raw_orders, CLOSES)


def build_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    m = _model(spark, tables_dir)
    checkpoint_root(spark)
    return customers.products_bought_together(m.staged_orders)


def build_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning customers and their spending by month of first purchase."""
    return customers.customer_retention(_model(spark, tables_dir).staged_orders)


def build_abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products left in carts and at checkouts and not ordered afterwards."""
    m = _model(spark, tables_dir)
    checkpoint_root(spark)
    return customers.abandoned_carts(m.staged_orders, m.staged_products)


def build_monthly_sales_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue and sales tax per month, country and currency."""
    m = _model(spark, tables_dir)
    return reports.monthly_sales_tax(m.staged_orders, m.tables.countries)


def build_inventory_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and value of the stock per warehouse and category at each close."""
    return stock.inventory_value(_model(spark, tables_dir).tables.raw_products, CLOSES)


def build_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected sales of the four weeks after the feed's last event, and what the stock lacks."""
    m = _model(spark, tables_dir)
    return stock.demand_forecast(m.order_facts, m.staged_products, FORECAST_FROM)


# ------------------------------------------------------------------ quality

def build_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quality rule over the staged and mart tables, stored."""
    m = _staged_once(spark, tables_dir)
    return _stored(spark, m.quality_report(), "quality_report")


def build_source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return quality.source_freshness(m.tables.raw_orders, m.as_of_text)


def build_dq_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.parse_failures(_model(spark, tables_dir).staged_orders_with_source)


def build_dq_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return quality.unique_keys(m.staged_products, m.staged_orders)


def build_dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return quality.not_null(m.staged_products, m.staged_orders)


def build_dq_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.accepted_values(_model(spark, tables_dir).staged_orders)


def build_dq_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.currency(_model(spark, tables_dir).staged_orders)


def build_dq_orphan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return quality.orphan_products(m.staged_orders, m.staged_products)


def build_dq_list_below_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.list_below_cost(_model(spark, tables_dir).staged_products)


def build_dq_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return quality.ranges(m.staged_products, m.staged_orders)


def build_dq_email_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.email_format(_model(spark, tables_dir).staged_orders_unmasked)


def build_dq_fact_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fact_row_count(_model(spark, tables_dir).order_facts)


def build_dq_avg_order_value_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.avg_order_value_mean(_model(spark, tables_dir).customer_dimension)


def build_dq_discount_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.discount_cap(_model(spark, tables_dir).staged_orders)


def build_dq_future_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return quality.future_orders(m.staged_orders, m.as_of_date)


def build_dq_negative_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_prices(_model(spark, tables_dir).staged_orders)


# -------------------------------------------------------- incremental runs

# Loads before this instant form the first run of the two-run scenarios.
FIRST_RUN_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# Daily replays of the histories cover these load days.
REPLAY_FIRST_DAY = dt.date(2024, 7, 1)
REPLAY_LAST_DAY = dt.date(2025, 7, 31)


def _first_run(tables: RawTables) -> RawTables:
    return RawTables(raw_orders=loaded_before(tables.raw_orders, FIRST_RUN_CUTOFF),
                     raw_products=tables.raw_products, channels=tables.channels,
                     countries=tables.countries)


def build_staged_orders_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the first run's deliveries, then merge everything loaded after
    the stored high-water mark; returns the stored lines."""
    m = _model(spark, tables_dir)
    location = new_run_dir(spark, "staged_orders")
    first = OrderModel(_first_run(m.tables))
    write_partitioned(first.staged_orders, location, ["order_date"])
    incremental.merge_staged_orders(spark, location, m.tables.raw_orders)
    return incremental.read_stored_lines(spark, location, schemas.STAGED_ORDER_COLUMNS)


def _two_run_model(spark: SparkSession, tables_dir: str) -> OrderModel:
    """A model for both runs: they see the same catalogue, so its products are
    staged once and stored."""
    m = _model(spark, tables_dir)
    m.staged_products = _stored(spark, m.staged_products, "staged_products")
    return m


def _store_two_runs(spark: SparkSession, m: OrderModel, use_mark: bool,
                    margin_second: bool = False, full: DataFrame | None = None) -> str:
    """Location of a fact stored by a first run and merged with a second, which
    reads ``full`` if the whole fact is stored already."""
    location = new_run_dir(spark, "order_facts")
    first = OrderModel(_first_run(m.tables))
    first.staged_products = m.staged_products
    write_partitioned(first.order_facts, location, ["order_date"])
    if full is None:
        second = OrderModel(m.tables, show_margin=margin_second)
        second.staged_products = m.staged_products
        full = second.order_facts
    incremental.merge_order_facts(spark, location, full, use_mark=use_mark)
    return location


def _fact_after_two_runs(spark: SparkSession, tables_dir: str, use_mark: bool) -> DataFrame:
    location = _store_two_runs(spark, _two_run_model(spark, tables_dir), use_mark)
    return incremental.read_stored_lines(spark, location, schemas.ORDER_FACT_COLUMNS)


def build_order_facts_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact after a first run and a second run by the order-date high-water mark."""
    return _fact_after_two_runs(spark, tables_dir, use_mark=True)


def build_order_facts_corrections_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact after a first run and a second run merging every rebuilt line."""
    return _fact_after_two_runs(spark, tables_dir, use_mark=False)


def build_order_facts_schema_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact after a first run without and a second, marked run with the margin
    column.  A third run without it then drops the column from the table."""
    m = _two_run_model(spark, tables_dir)
    location = _store_two_runs(spark, m, use_mark=True, margin_second=True)
    with_margin = _stored(spark, incremental.read_stored_lines(
        spark, location, schemas.ORDER_FACT_COLUMNS + [schemas.EFFECTIVE_MARGIN]), "order_facts_with_margin")
    incremental.merge_order_facts(spark, location, m.order_facts)
    return with_margin


def build_late_order_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the lines that the strict date mark skipped back into the stored
    fact; returns what moved, per order date."""
    m = _two_run_model(spark, tables_dir)
    # The second run and the backfill both read the whole fact.
    fact = _stored(spark, m.order_facts, "seen_order_facts")
    location = _store_two_runs(spark, m, use_mark=True, full=fact)
    return incremental.backfill_order_facts(spark, location, fact)


def build_order_facts_incremental_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the full fact that the strict date mark left out of the
    incremental fact, for backfilling."""
    m = _two_run_model(spark, tables_dir)
    # The second run and the comparison both read the whole fact.
    fact = _stored(spark, m.order_facts, "seen_order_facts")
    location = _store_two_runs(spark, m, use_mark=True, full=fact)
    merged = incremental.read_stored_lines(spark, location, schemas.ORDER_FACT_COLUMNS)
    return anti_join(fact, merged, "order_line_key", "order_line_key")


# When the fact was last published to the systems that hold a copy.
PUBLISHED_AT = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def build_order_facts_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines to delete from and insert into a copy of the fact since it was
    last published, stored."""
    m = _model(spark, tables_dir)
    published = OrderModel(RawTables(
        raw_orders=loaded_before(m.tables.raw_orders, PUBLISHED_AT),
        raw_products=loaded_before(m.tables.raw_products, PUBLISHED_AT),
        channels=m.tables.channels, countries=m.tables.countries))
    return _stored(spark, table_changes(published.order_facts, m.order_facts), "order_facts_changes")


def build_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate active customers of the last 1, 7 and 30 days.  The daily
    summaries are stored by a first run; a second one renews those of the days
    that later deliveries changed."""
    m = _model(spark, tables_dir)
    location = new_run_dir(spark, "daily_customers")
    before = OrderModel(_first_run(m.tables)).staged_orders
    active_customers.store_daily_customers(before, location, run=0)
    later = staging.with_event_key(m.tables.raw_orders.where(F.col("_loaded_at") >= F.lit(FIRST_RUN_CUTOFF)))
    days = active_customers.changed_days(before, m.staged_orders, later)
    active_customers.store_daily_customers(m.staged_orders, location, run=1, days=days)
    return active_customers.active_customers(active_customers.read_daily_customers(spark, location))


# ---------------------------------------------------------------- history

def build_customer_tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history after a first run (deliveries before the cutoff) and a
    second run over all deliveries."""
    m = _model(spark, tables_dir)
    location = new_run_dir(spark, "customer_tier_history")
    incremental.customer_history_run(spark, location, _first_run(m.tables).raw_orders)
    incremental.customer_history_run(spark, location, m.tables.raw_orders)
    return incremental.read_history(spark, location).select(*snapshots.CUSTOMER_HISTORY_COLUMNS)


def build_product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product history after a run at the cutoff and a run at the reporting date."""
    m = _model(spark, tables_dir)
    location = new_run_dir(spark, "product_price_history")
    before = loaded_before(m.tables.raw_products, FIRST_RUN_CUTOFF)
    incremental.product_history_run(spark, location, before, FIRST_RUN_CUTOFF)
    incremental.product_history_run(spark, location, m.tables.raw_products, m.as_of)
    return incremental.read_history(spark, location).select(*snapshots.PRODUCT_HISTORY_COLUMNS)


# Days per stored step of a history replay.
REPLAY_CHUNK_DAYS = 92


def build_customer_tier_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history rebuilt from the backlog as one timestamp run per load
    day, stored after every chunk of days."""
    m = _model(spark, tables_dir)
    return incremental.replay_history(
        spark, new_run_dir(spark, "customer_tier_history"), "customer", m.tables.raw_orders,
        REPLAY_FIRST_DAY, REPLAY_LAST_DAY, REPLAY_CHUNK_DAYS)


def build_product_price_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product history rebuilt from the backlog as one change run per day,
    stored after every chunk of days."""
    m = _model(spark, tables_dir)
    return incremental.replay_history(
        spark, new_run_dir(spark, "product_price_history"), "product", m.tables.raw_products,
        REPLAY_FIRST_DAY, REPLAY_LAST_DAY, REPLAY_CHUNK_DAYS)


def _load_days(deliveries: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last day on which anything was loaded; today for an empty log."""
    first, last = deliveries.agg(F.min(F.to_date("_loaded_at")), F.max(F.to_date("_loaded_at"))).head()
    return first or dt.date.today(), last or dt.date.today()


def build_customer_tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real tier or city changes per customer, read from the day-by-day
    history: each version that differs from the customer's previous one, with
    old and new values."""
    m = _model(spark, tables_dir)
    hist = snapshots.customer_tier_replay(m.tables.raw_orders, *_load_days(m.tables.raw_orders))
    return attribute_changes(hist, "customer_id", ["customer_tier", "city"])


def build_product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List-price and availability changes per product, with the percentage
    change of the price, read from the day-by-day product history."""
    m = _model(spark, tables_dir)
    hist = snapshots.product_price_replay(m.tables.raw_products, *_load_days(m.tables.raw_products))
    changes = attribute_changes(hist, "product_id", ["list_price", "is_available"])
    old_price = F.col("old_list_price").cast("double")
    delta = F.col("new_list_price").cast("double") - old_price
    return changes.withColumn("price_change_pct", safe_ratio(delta, old_price, 100))


def build_history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the replayed histories with several open or overlapping versions."""
    cust = build_customer_tier_history_replay(spark, tables_dir)
    prod = build_product_price_history_replay(spark, tables_dir)
    return integrity_problems(cust, "customer", "customer_id").unionByName(
        integrity_problems(prod, "product", "product_id"))


# ----------------------------------------------------------------- builds

def build_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return builds.full_refresh_build(spark, m.tables, new_run_dir(spark, "warehouse"), m.as_of)


def build_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first build over the deliveries before the cutoff, then the scheduled
    incremental build over all deliveries; returns the second build's counts."""
    m = _model(spark, tables_dir)
    warehouse = new_run_dir(spark, "warehouse")
    builds.incremental_build(spark, _first_run(m.tables), warehouse, FIRST_RUN_CUTOFF)
    return builds.incremental_build(spark, m.tables, warehouse, m.as_of)


# Run times of the builds that catch up with a backlog.
CATCH_UP_RUNS = [dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
                 dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)]


def catch_up(spark: SparkSession, tables: RawTables, warehouse: str,
             runs: list[dt.datetime] = CATCH_UP_RUNS) -> DataFrame:
    """Run the scheduled build once for every run time, each over the rows
    loaded before it (the last over all); returns the tables' sizes after
    each.  Builds that ``warehouse`` has complete already are skipped."""
    for run in runs:
        seen = tables if run == runs[-1] else RawTables(
            raw_orders=loaded_before(tables.raw_orders, run), raw_products=loaded_before(tables.raw_products, run),
            channels=tables.channels, countries=tables.countries)
        builds.scheduled_build(spark, seen, warehouse, run)
    return builds.build_row_counts(spark, warehouse, runs)


def build_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four scheduled builds on the same tables, each continuing the last."""
    return catch_up(spark, _model(spark, tables_dir).tables, new_run_dir(spark, "warehouse"))


# -------------------------------------------------------------- streaming

def build_streaming_staged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order deliveries into the staged table and return it."""
    _model(spark, tables_dir)
    run = new_run_dir(spark, "streaming_staged_orders")
    target = f"{run}/table"
    query = start_order_stream(spark, f"{tables_dir.rstrip('/')}/raw_orders.parquet",
                               f"{run}/checkpoint", staged_lines_merger(target))
    query.awaitTermination()
    return incremental.read_stored_lines(spark, target, schemas.STAGED_ORDER_COLUMNS)


def build_streaming_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order deliveries into the fact and return it."""
    m = _model(spark, tables_dir)
    run = new_run_dir(spark, "streaming_order_facts")
    target = f"{run}/table"
    products = m.staged_products.checkpoint(eager=True)
    query = start_order_stream(spark, f"{tables_dir.rstrip('/')}/raw_orders.parquet",
                               f"{run}/checkpoint",
                               fact_lines_merger(target, products, m.tables.channels))
    query.awaitTermination()
    return incremental.read_stored_lines(spark, target, schemas.ORDER_FACT_COLUMNS)


def build_customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order deliveries into customer sessions, store and return
    them.  Late deliveries are stored beside them."""
    _model(spark, tables_dir)
    run = new_run_dir(spark, "customer_sessions")
    query = start_order_stream(spark, f"{tables_dir.rstrip('/')}/raw_orders.parquet", f"{run}/checkpoint",
                               session_collector(run), every_delivery=True)
    query.awaitTermination()
    return _stored(spark, customer_sessions(spark, run), "customer_session_table")
