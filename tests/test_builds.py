from helpers import rows
from pyspark.sql import functions as F

from ordermart.functions import cleaning as C
from ordermart.functions.payload import json_path
from ordermart.plans import jobs
from ordermart.plans.model import OrderModel
from ordermart.sources import schemas
from ordermart.sources.readers import read_tables


def _distinct_ids(df, path):
    return (df.select(C.trim_id(json_path("data", path)).alias("k")).where(F.col("k").isNotNull())
            .distinct().count())


def test_full_refresh_reports_every_table_with_its_rows(spark, small_tables):
    out = {r.table_name: r.row_count for r in jobs.build_full_refresh(spark, small_tables).collect()}
    tables = read_tables(spark, small_tables)
    m = OrderModel(tables)
    assert list(out) == ["staged_orders", "staged_products", "order_facts", "customer_dimension",
                         "monthly_revenue", "channel_performance", "product_performance",
                         "category_revenue_pivot", "channel_revenue_pivot",
                         "customer_tier_history", "product_price_history", "quality_report"]
    assert out["staged_orders"] == m.staged_orders.count()
    assert out["staged_products"] == m.staged_products.count()
    assert out["order_facts"] == m.order_facts.count()
    assert out["customer_dimension"] == m.customer_dimension.count()
    assert out["monthly_revenue"] == m.monthly_revenue().count()
    assert out["channel_performance"] == m.channel_performance().count()
    assert out["product_performance"] == m.product_performance().count()
    assert out["quality_report"] == 20
    assert out["customer_tier_history"] == _distinct_ids(tables.raw_orders, "$.customer.id")
    assert out["product_price_history"] == _distinct_ids(tables.raw_products, "$.product_id")


def test_incremental_build_keeps_staging_equal_to_a_rebuild(spark, small_tables):
    out = {r.table_name: r.row_count for r in jobs.build_incremental(spark, small_tables).collect()}
    m = OrderModel(read_tables(spark, small_tables))
    assert out["staged_orders"] == m.staged_orders.count()
    assert out["quality_report"] == 20
    # The fact is merged by its date mark, as in the two-run incremental job.
    assert out["order_facts"] == jobs.build_order_facts_incremental(spark, small_tables).count()


def test_streamed_fact_equals_batch_fact(spark, small_tables, scratch_dir):
    import os

    from ordermart.plans import incremental
    from ordermart.streaming.order_stream import fact_lines_merger, start_order_stream
    tables = read_tables(spark, small_tables)
    m = OrderModel(tables)
    landing = os.path.join(scratch_dir, "landing")
    for p in range(3):
        (tables.raw_orders.where(F.pmod(F.hash("data"), F.lit(3)) == p).write.mode("append")
         .parquet(landing))
    target = os.path.join(scratch_dir, "fact")
    products = m.staged_products.checkpoint(eager=True)
    start_order_stream(spark, landing, os.path.join(scratch_dir, "checkpoint"),
                       fact_lines_merger(target, products, tables.channels),
                       max_files_per_trigger=2).awaitTermination()
    got = incremental.read_stored_lines(spark, target, schemas.ORDER_FACT_COLUMNS)
    assert rows(got) == rows(m.order_facts.select(*schemas.ORDER_FACT_COLUMNS))


def test_full_refresh_reads_payloads_once_for_lines_and_email_check(spark, small_tables, scratch_dir):
    from ordermart.plans import builds
    from ordermart.sources.readers import RawTables
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        seen.add(1)
        return text

    tables = read_tables(spark, small_tables)
    raw = tables.raw_orders.withColumn("data", counted.asNondeterministic()("data"))
    m = OrderModel(tables)
    out = builds.full_refresh_build(spark, RawTables(raw, tables.raw_products, tables.channels, tables.countries),
                                    scratch_dir, m.as_of)
    assert out.count() == 12
    # Once for the staged lines and their emails, once for the customer history.
    assert seen.value == 2 * tables.raw_orders.count()
    stored = spark.read.parquet(f"{scratch_dir}/quality_report").collect()
    assert sorted(stored) == sorted(m.quality_report().collect())
    assert set(spark.read.parquet(f"{scratch_dir}/staged_orders").columns) == set(schemas.STAGED_ORDER_COLUMNS)


def test_stored_rows_are_counted_as_they_are_written(spark, scratch_dir):
    from ordermart.plans import builds
    rows_ = spark.createDataFrame([("a", None), ("a", None), (None, None)], "k string, v int")
    assert builds._store(rows_, f"{scratch_dir}/some") == 3
    assert builds._store(rows_.where("k = 'b'").groupBy("k").count(), f"{scratch_dir}/none") == 0
