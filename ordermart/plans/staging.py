"""Staging: raw JSON deliveries to clean order lines and catalogue records.

Order deliveries are first reduced to the latest delivery of each event, then
parsed once, filtered, expanded to one row per item and cleaned.  Catalogue
deliveries are reduced to the latest record per product and cleaned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import cleaning as C
from ordermart.functions import pricing as P
from ordermart.functions.payload import (json_path, parse_items, payload_is_valid,
                                         whole_json_path, with_parsed_payload)
from ordermart.operators.dedup import latest_per_key
from ordermart.operators.filters import drop_test_events, filter_lookback
from ordermart.sources import schemas

DELIVERY_ORDER = ["_loaded_at", "data"]


# --------------------------------------------------------------------------- orders

def with_event_key(raw_orders: DataFrame) -> DataFrame:
    """Add ``event_id``: the trimmed event id of the payload, NULL when the
    payload has none or is not valid JSON."""
    return raw_orders.withColumn("event_id", C.trim_id(whole_json_path("data", "event_id")))


def latest_event_deliveries(raw_orders: DataFrame) -> DataFrame:
    """The latest delivery of each event id (``event_id, _loaded_at, data``),
    before the test filter.  Ties on load time go to the greater payload
    text; NULL ids form one group."""
    keyed = with_event_key(raw_orders.select("data", "_loaded_at"))
    return latest_per_key(keyed, "event_id", DELIVERY_ORDER)


def keep_real_events(latest: DataFrame, lookback_days: int | None = None,
                     as_of: dt.datetime | dt.date | str | None = None) -> DataFrame:
    """From latest deliveries (``event_id, _loaded_at, data``), keep real
    events and add the parsed ``payload``.

    The test flag is read from the text before the full parse, so the filter
    never forces a second parse of the payload; a broken payload has no flag
    and is dropped, as is an event without one.
    """
    kept = drop_test_events(latest, json_path("data", "$.metadata.is_test_event"))
    if lookback_days is not None:
        if as_of is None:
            raise ValueError("lookback_days needs as_of")
        kept = filter_lookback(kept, lookback_days, as_of)
    return with_parsed_payload(kept, "data", schemas.ORDER_PAYLOAD)


def kept_event_deliveries(raw_orders: DataFrame, lookback_days: int | None = None,
                          as_of: dt.datetime | dt.date | str | None = None) -> DataFrame:
    """Latest deliveries that survive the test filter, with the parsed
    ``payload`` column.  With ``lookback_days``, only events whose kept
    delivery was loaded at or after midnight that many days before ``as_of``."""
    return keep_real_events(latest_event_deliveries(raw_orders), lookback_days, as_of)


def latest_order_deliveries(raw_orders: DataFrame) -> DataFrame:
    """The kept delivery of each order event: ``event_id, _loaded_at, data``."""
    return kept_event_deliveries(raw_orders).select("event_id", "_loaded_at", "data")


# Raw text behind each parsed staged column, kept for the parse-failure check.
SOURCE_TEXT = {
    "occurred_at": "occurred_at",
    "order_date": "order.placed_at",
    "order_total": "order.total_amount",
    "unit_price": "item.unit_price",
    "quantity": "item.qty",
    "discount_pct": "item.discount_pct",
}


def stage_order_lines(kept: DataFrame, mask_pii: bool = True, with_source_text: bool = False,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Expand kept deliveries (with ``payload``) to cleaned order lines.

    An event with missing, empty or unparsable items has no lines; a lone
    item object is one line.  ``with_source_text`` adds ``src_<column>``
    holding the raw text each parsed column came from; ``carry`` columns of
    ``kept`` come along on every line.
    """
    p = "payload"
    lines = kept.select("_loaded_at", "event_id", *carry,
                        *[F.col(f"{p}.{f}").alias(f)
                          for f in ("event_type", "occurred_at", "customer", "order")],
                        F.explode(parse_items(F.col(f"{p}.order.items"))).alias("item"))
    cust = F.col("customer")
    if mask_pii:
        name = C.masked_name(cust["id"])
        email = C.masked_email(cust["email"])
    else:
        name = C.clear_name(cust["name"])
        email = C.clear_email(cust["email"])
    cleaned = lines.select(
        "_loaded_at",
        "event_id",
        C.lower_trim("event_type").alias("event_type"),
        C.parse_event_time("occurred_at").alias("occurred_at"),
        C.trim_id(cust["id"]).alias("customer_id"),
        name.alias("customer_name"),
        email.alias("email"),
        C.phone_digits(cust["phone"]).alias("phone"),
        C.default_tier(cust["tier"]).alias("customer_tier"),
        C.title_case(cust["address"]["city"]).alias("city"),
        C.upper_trim(cust["address"]["country"]).alias("country_code"),
        C.trim_id("order.order_id").alias("order_id"),
        C.compact_code("order.channel").alias("channel"),
        C.parse_mixed_date("order.placed_at").alias("order_date"),
        C.upper_trim("order.currency").alias("currency_code"),
        C.clean_amount("order.total_amount").alias("order_total"),
        C.trim_id("item.product_id").alias("product_id"),
        C.clean_quantity("item.qty").alias("quantity"),
        C.clean_amount("item.unit_price").alias("unit_price"),
        C.capped_discount("item.discount_pct").alias("discount_pct"),
        C.compact_code("order.payment.method").alias("payment_method"),
        F.lower(F.col("order.payment.status")).alias("payment_status"),
        *([F.col(src).alias(f"src_{name}") for name, src in SOURCE_TEXT.items()]
          if with_source_text else []),
        *carry,
    )
    gross = P.gross_amount("quantity", "unit_price")
    return cleaned.select(
        *schemas.STAGED_ORDER_COLUMNS[:-2],
        gross.alias("gross_amount"),
        P.net_amount(gross, "discount_pct").alias("net_amount"),
        *([f"src_{name}" for name in SOURCE_TEXT] if with_source_text else []), *carry,
    )


def staged_orders(raw_orders: DataFrame, mask_pii: bool = True, lookback_days: int | None = None,
                  as_of: dt.datetime | dt.date | str | None = None) -> DataFrame:
    """Clean, deduplicated order lines of every event type.

    Per event the latest delivery is kept (ties to the greater payload text),
    test events are dropped, items become lines, fields are cleaned and line
    amounts priced.  ``mask_pii`` replaces the name and hashes the email.
    """
    return stage_order_lines(kept_event_deliveries(raw_orders, lookback_days, as_of), mask_pii)


def order_event_fields(raw_orders: DataFrame) -> DataFrame:
    """The scalar fields of every delivery as untrimmed JSON text, one row per
    delivery, before any cleaning; ``_source`` is dropped."""
    parsed = with_parsed_payload(raw_orders.drop("_source"), "data", schemas.ORDER_PAYLOAD)
    return parsed.select(
        "_loaded_at",
        F.col("payload.event_id").alias("event_id"),
        F.col("payload.event_type").alias("event_type"),
        F.col("payload.occurred_at").alias("occurred_at"),
        F.col("payload.customer.id").alias("customer_id"),
        F.col("payload.customer.name").alias("customer_name"),
        F.col("payload.customer.email").alias("email"),
        F.col("payload.customer.phone").alias("phone"),
        F.col("payload.customer.tier").alias("customer_tier"),
        F.col("payload.customer.address.city").alias("city"),
        F.col("payload.customer.address.country").alias("country_code"),
        F.col("payload.order.order_id").alias("order_id"),
        F.col("payload.order.channel").alias("channel"),
        F.col("payload.order.placed_at").alias("order_date"),
        F.col("payload.order.currency").alias("currency_code"),
        F.col("payload.order.total_amount").alias("order_total"),
        F.col("payload.order.payment.method").alias("payment_method"),
        F.col("payload.order.payment.status").alias("payment_status"),
        F.col("payload.metadata.is_test_event").alias("is_test_event"),
    )


def order_items_exploded(raw_orders: DataFrame) -> DataFrame:
    """One row per item of every delivery, repeats included and without
    deduplication, to audit what each delivery carried."""
    parsed = with_parsed_payload(raw_orders.select("_loaded_at", "data"), "data",
                                 schemas.ORDER_PAYLOAD)
    items = parsed.select(
        "_loaded_at",
        C.trim_id("payload.event_id").alias("event_id"),
        F.posexplode(parse_items(F.col("payload.order.items"))).alias("item_position", "item"))
    return items.select(
        "_loaded_at", "event_id", F.col("item_position").cast("int").alias("item_position"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.qty").alias("qty"),
        F.col("item.unit_price").alias("unit_price"),
        F.col("item.discount_pct").alias("discount_pct"),
    )


def unparsable_order_deliveries(raw_orders: DataFrame) -> DataFrame:
    """Deliveries whose payload is not one complete, valid JSON object."""
    return raw_orders.where(~payload_is_valid("data")).select("_loaded_at", "_source", "data")


# ------------------------------------------------------------------------- products

def with_product_key(raw_products: DataFrame) -> DataFrame:
    return raw_products.withColumn("product_id", C.trim_id(whole_json_path("data", "product_id")))


def latest_product_records(raw_products: DataFrame) -> DataFrame:
    """The latest record of each trimmed product id (NULL ids form one group)."""
    keyed = with_product_key(raw_products.select("data", "_loaded_at"))
    return latest_per_key(keyed, "product_id", DELIVERY_ORDER)


def _raw_product_fields(parsed: DataFrame) -> list:
    p = "payload"
    return [
        F.col(f"{p}.name").alias("raw_name"),
        F.col(f"{p}.category").alias("raw_category"),
        F.col(f"{p}.sub_category").alias("raw_sub_category"),
        F.col(f"{p}.brand").alias("raw_brand"),
        F.col(f"{p}.is_available").alias("raw_is_available"),
        F.col(f"{p}.tags").alias("raw_tags"),
        F.col(f"{p}.specs.weight_kg").alias("raw_weight_kg"),
        F.col(f"{p}.specs.warranty_yr").alias("raw_warranty_yr"),
        F.col(f"{p}.pricing.cost_price").alias("raw_cost_price"),
        F.col(f"{p}.pricing.list_price").alias("raw_list_price"),
        F.col(f"{p}.stock.qty_on_hand").alias("raw_qty_on_hand"),
        F.col(f"{p}.stock.reorder_lvl").alias("raw_reorder_lvl"),
        F.col(f"{p}.stock.warehouse").alias("raw_warehouse"),
    ]


def product_record_fields(raw_products: DataFrame) -> DataFrame:
    """Every catalogue delivery's fields as untrimmed JSON text (the id trimmed)."""
    parsed = with_parsed_payload(raw_products, "data", schemas.PRODUCT_PAYLOAD)
    return parsed.select(C.trim_id("payload.product_id").alias("product_id"),
                         *_raw_product_fields(parsed), "_loaded_at")


def clean_product_fields(fields: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast and normalise the text fields of a catalogue record; ``carry``
    columns come along."""
    cleaned = fields.select(
        "product_id",
        F.trim("raw_name").alias("product_name"),
        C.title_case("raw_category").alias("category"),
        C.lower_trim("raw_sub_category").alias("sub_category"),
        C.title_case("raw_brand").alias("brand"),
        C.truthy("raw_is_available").alias("is_available"),
        C.flatten_tags("raw_tags").alias("tags"),
        C.try_float("raw_weight_kg").alias("weight_kg"),
        C.try_int("raw_warranty_yr").alias("warranty_years"),
        C.try_float("raw_cost_price").alias("cost_price"),
        C.try_float("raw_list_price").alias("list_price"),
        C.try_int("raw_qty_on_hand").alias("qty_on_hand"),
        C.try_int("raw_reorder_lvl").alias("reorder_level"),
        C.upper_trim("raw_warehouse").alias("warehouse_code"),
        *carry,
    )
    return cleaned.select(
        "*",
        P.margin_pct("list_price", "cost_price").alias("margin_pct"),
        C.false_if_null(F.col("qty_on_hand") <= F.col("reorder_level")).alias("is_low_stock"),
    )


def kept_product_fields(raw_products: DataFrame) -> DataFrame:
    """Raw text fields of the latest record per product."""
    latest = with_parsed_payload(latest_product_records(raw_products), "data",
                                 schemas.PRODUCT_PAYLOAD)
    return latest.select("product_id", *_raw_product_fields(latest), "_loaded_at")


def clean_product_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Clean catalogue records given as product_id and ``data``; ``carry``
    columns come along."""
    parsed = with_parsed_payload(records, "data", schemas.PRODUCT_PAYLOAD)
    return clean_product_fields(parsed.select("product_id", *_raw_product_fields(parsed), *carry), carry)


def clean_product_deliveries(raw_products: DataFrame) -> DataFrame:
    """The clean record of every catalogue delivery with an id, and its
    ``_loaded_at``; of deliveries of one product at one time, the greater
    payload text."""
    keyed = with_product_key(raw_products.select("data", "_loaded_at")).where("product_id is not null")
    single = keyed.groupBy("product_id", "_loaded_at").agg(F.max("data").alias("data"))
    return clean_product_records(single, carry=["_loaded_at"])


def staged_products(raw_products: DataFrame, limit: int | None = None) -> DataFrame:
    """Latest clean record per product, with margin and low-stock flag.

    ``limit`` keeps that many rows with the smallest ids (NULL first), a
    repeatable form of a plain row limit.
    """
    out = clean_product_fields(kept_product_fields(raw_products)) \
        .select(*schemas.STAGED_PRODUCT_COLUMNS)
    if limit is not None:
        out = out.orderBy(F.col("product_id").asc_nulls_first()).limit(limit)
    return out


def product_availability_forms(raw_products: DataFrame) -> DataFrame:
    """Both availability rules side by side for each staged product: the
    models' untrimmed rule and the reusable rule that trims and accepts 'y'."""
    kept = kept_product_fields(raw_products)
    model = C.truthy("raw_is_available", C.MODEL_TRUTHY, trim=False)
    macro = C.truthy("raw_is_available", C.MACRO_TRUTHY, trim=True)
    return kept.select(
        "product_id",
        F.col("raw_is_available"),
        model.alias("model_flag"),
        macro.alias("macro_flag"),
        (model != macro).alias("differs"),
    )
