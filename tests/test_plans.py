from ordermart.plans import jobs
from ordermart.plans.model import OrderModel
from ordermart.sources.readers import read_tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark, small_tables):
    m = OrderModel(read_tables(spark, small_tables))
    for df in (m.staged_orders, m.order_facts, m.monthly_revenue(), m.channel_performance(),
               m.product_performance(), m.customer_dimension, m.quality_report()):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_payload_parsed_once_per_stage(spark, small_tables):
    m = OrderModel(read_tables(spark, small_tables))
    text = plan_text(m.staged_orders)
    # One parse each of the payload, of its list of items, and of an item.
    assert text.count("from_json(StructField(event_id,") == 1
    assert text.count("from_json") == 3


def test_scans_prune_columns(spark, small_tables):
    df = jobs.build_latest_order_deliveries(spark, small_tables)
    text = plan_text(df)
    assert "_source" not in text.split("ReadSchema")[1].split("\n")[0]
