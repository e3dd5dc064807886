"""Order lines with the catalogue as it was when the order happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.asof import join_latest_before
from ordermart.operators.filters import filter_placed_orders
from ordermart.plans import staging

LINE_COLUMNS = ["event_id", "order_id", "customer_id", "product_id", "occurred_at", "order_date",
                "currency_code", "payment_status", "quantity", "unit_price", "discount_pct",
                "net_amount"]
RECORD_COLUMNS = ["product_name", "category", "sub_category", "brand", "is_available",
                  "cost_price", "list_price", "margin_pct"]


def order_lines_as_ordered(staged_lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Placed-order lines, each with the catalogue record that had been
    delivered last when the order happened, so that later deliveries never
    change a line.  Without an earlier record, an event time or a product id
    the catalogue columns are NULL."""
    records = staging.clean_product_deliveries(raw_products).select(
        "product_id", "_loaded_at", *RECORD_COLUMNS)
    lines = filter_placed_orders(staged_lines).select(*LINE_COLUMNS)
    joined = join_latest_before(lines, "product_id", "occurred_at", records, "product_id",
                                "_loaded_at", "__record")
    return joined.select(*LINE_COLUMNS, *[F.col(f"__record.{c}").alias(c) for c in RECORD_COLUMNS],
                         F.col("__record._loaded_at").alias("record_loaded_at"))
