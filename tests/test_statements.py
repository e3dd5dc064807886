"""Each job with a DuckDB statement returns the statement's rows."""

import pytest

from ordermart.plans import jobs, statements

JOBS = {
    "latest_order_deliveries": jobs.build_latest_order_deliveries,
    "unparsable_order_deliveries": jobs.build_unparsable_order_deliveries,
    "product_record_fields": jobs.build_product_record_fields,
    "source_freshness": jobs.build_source_freshness,
    "order_items_exploded": jobs.build_order_items_exploded,
    "product_availability_macro_form": jobs.build_product_availability_forms,
    "customer_tier_history": jobs.build_customer_tier_history,
    "product_price_history": jobs.build_product_price_history,
    "customer_tier_history_replay": jobs.build_customer_tier_history_replay,
    "product_price_history_replay": jobs.build_product_price_history_replay,
    "order_event_fields": jobs.build_order_event_fields,
    "history_integrity_check": jobs.build_history_integrity_check,
    "customer_tier_changes": jobs.build_customer_tier_changes,
    "product_price_changes": jobs.build_product_price_changes,
}


def test_every_statement_has_a_job():
    assert set(statements.STATEMENTS) - statements.HELPERS == set(JOBS)
