"""Declared schemas of the raw payloads, the lookups and the output tables.

Payload leaves are all strings: the feeds put numbers, booleans and text in
the same fields, so values are read as their JSON text and cast afterwards.
Unknown keys are ignored and missing keys become NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*fields: str | tuple[str, T.DataType]) -> T.StructType:
    out = []
    for f in fields:
        name, dtype = (f, S) if isinstance(f, str) else f
        out.append(T.StructField(name, dtype, True))
    return T.StructType(out)


# Field that from_json fills with the raw text when a payload is not valid JSON.
CORRUPT_FIELD = "_corrupt_payload"

# One order event.  ``items`` stays JSON text and is parsed in a second step,
# so that a lone object where a list is expected still counts as one item.
ORDER_PAYLOAD = _struct(
    "event_id", "event_type", "occurred_at",
    ("customer", _struct("id", "name", "email", "phone", "tier",
                         ("address", _struct("city", "state", "country")))),
    ("order", _struct("order_id", "channel", "placed_at", "currency", "total_amount", "items",
                      ("payment", _struct("method", "status", "gateway")))),
    ("metadata", _struct("app_version", "is_test_event")),
    CORRUPT_FIELD,
)

ORDER_ITEMS = T.ArrayType(_struct("product_id", "qty", "unit_price", "discount_pct"))

# One catalogue record; ``tags`` stays JSON text.
PRODUCT_PAYLOAD = _struct(
    "product_id", "name", "category", "sub_category", "brand", "is_available", "tags",
    ("specs", _struct("weight_kg", "warranty_yr")),
    ("pricing", _struct("cost_price", "list_price", "currency")),
    ("stock", _struct("qty_on_hand", "reorder_lvl", "warehouse")),
    CORRUPT_FIELD,
)

RAW_ORDERS = T.StructType([
    T.StructField("data", S, True),
    T.StructField("_loaded_at", T.TimestampType(), True),
    T.StructField("_source", S, True),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("data", S, True),
    T.StructField("_loaded_at", T.TimestampType(), True),
])

CHANNEL_MAPPING = T.StructType([
    T.StructField("channel_code", S, True),
    T.StructField("channel_label", S, True),
    T.StructField("channel_group", S, True),
    T.StructField("is_digital", T.BooleanType(), True),
])

COUNTRY_CONFIG = T.StructType([
    T.StructField("country_code", S, True),
    T.StructField("country_name", S, True),
    T.StructField("region", S, True),
    T.StructField("currency_default", S, True),
    T.StructField("tax_rate_pct", T.FloatType(), True),
])

# Output column orders.
STAGED_ORDER_COLUMNS = [
    "_loaded_at", "event_id", "event_type", "occurred_at", "customer_id", "customer_name",
    "email", "phone", "customer_tier", "city", "country_code", "order_id", "channel",
    "order_date", "currency_code", "order_total", "product_id", "quantity", "unit_price",
    "discount_pct", "payment_method", "payment_status", "gross_amount", "net_amount",
]

STAGED_PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "sub_category", "brand", "is_available", "tags",
    "weight_kg", "warranty_years", "cost_price", "list_price", "qty_on_hand", "reorder_level",
    "warehouse_code", "margin_pct", "is_low_stock",
]

PRODUCT_ATTRIBUTES = ["product_name", "category", "sub_category", "brand", "margin_pct",
                      "is_low_stock"]

ENRICHED_ORDER_COLUMNS = STAGED_ORDER_COLUMNS + PRODUCT_ATTRIBUTES + ["is_discounted"]

ORDER_FACT_COLUMNS = [
    "event_id", "order_id", "customer_id", "product_id", "order_date", "channel",
    "channel_label", "channel_group", "currency_code", "payment_method", "payment_status",
    "quantity", "unit_price", "discount_pct", "gross_amount", "net_amount", "customer_name",
    "customer_tier", "city", "product_name", "category", "sub_category", "brand", "margin_pct",
    "is_low_stock", "order_line_key",
]

EFFECTIVE_MARGIN = "effective_margin_pct"

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]
