"""Shared helpers for the tests: raw rows, DuckDB comparison, row normalisation."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

from ordermart.sources import schemas

RAW_TABLES = ["raw_orders", "raw_products", "channel_mapping", "country_config"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


class Approx:
    """A float that equals another within a relative 1e-9 (absolute 1e-6)."""

    def __init__(self, v: float):
        self.v = v

    def __eq__(self, other):
        o = other.v if isinstance(other, Approx) else other
        return isinstance(o, float) and math.isclose(self.v, o, rel_tol=1e-9, abs_tol=1e-6)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"~{self.v!r}"


def rows(df_or_rows):
    data = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return Counter(tuple(norm(v) for v in r) for r in data)


def _loose(v):
    if isinstance(v, (float, decimal.Decimal)) and not (isinstance(v, float) and math.isnan(v)):
        return Approx(float(v))
    return norm(v)


def loose_rows(df_or_rows):
    """Rows as a sorted list whose floats compare within a tolerance."""
    data = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    out = [tuple(_loose(v) for v in r) for r in data]
    return sorted(out, key=lambda r: repr(tuple(round(x.v, 2) if isinstance(x, Approx) else x
                                                for x in r)))


def same_rows(a, b) -> bool:
    """Multiset equality with float tolerance."""
    la, lb = loose_rows(a), loose_rows(b)
    if len(la) != len(lb):
        return False
    remaining = list(lb)
    for r in la:
        for i, s in enumerate(remaining):
            if r == s:
                del remaining[i]
                break
        else:
            return False
    return True


def duckdb_result(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.sql(sql).fetchall()


def duckdb_rows(tables_dir: str, sql: str):
    return rows(duckdb_result(tables_dir, sql))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def order_event(event_id, items, *, test="false", event_type="order_placed", placed="2024-07-02",
                status="SUCCESS", channel="WEB", customer=" C-1 ", order_id=None, email=" A@B.COM ",
                currency="usd", method="Credit Card", drop_test=False):
    """An order event payload as the shop's feed sends it (values made up for tests)."""
    doc = {
        "event_id": event_id, "event_type": event_type, "occurred_at": "02/07/2024 10:00:00",
        "customer": {"id": customer, "name": "JANE DOE", "email": email,
                     "phone": "(+91) 98765-43210", "tier": "gold",
                     "address": {"city": "pune", "state": "MH", "country": " in "}},
        "order": {"order_id": order_id or f"ORD-{event_id}", "channel": channel,
                  "placed_at": placed, "currency": currency, "total_amount": "$1,000.00",
                  "items": items,
                  "payment": {"method": method, "status": status, "gateway": "G"}},
        "metadata": {"app_version": "1.0", "is_test_event": test},
    }
    if drop_test:
        del doc["metadata"]["is_test_event"]
    return json.dumps(doc)


def item(pid, qty="1", price="$10.00", disc=0):
    return {"product_id": pid, "qty": qty, "unit_price": price, "discount_pct": disc}


def raw_orders_df(spark, rows_):
    return spark.createDataFrame(rows_, schemas.RAW_ORDERS)


def raw_products_df(spark, rows_):
    return spark.createDataFrame(rows_, schemas.RAW_PRODUCTS)


def product_record(pid, price=100.0, cost=50.0, available="YES", category="ELECTRONICS",
                   qty="5", reorder="10", tags=("a", "b")):
    """A catalogue record payload (values made up for tests)."""
    return json.dumps({
        "product_id": pid, "name": f"  Item {pid} ", "category": category,
        "sub_category": " Phones", "brand": "acme corp", "is_available": available,
        "tags": list(tags), "specs": {"weight_kg": "1.5", "warranty_yr": "2"},
        "pricing": {"cost_price": cost, "list_price": price, "currency": "USD"},
        "stock": {"qty_on_hand": qty, "reorder_lvl": reorder, "warehouse": " wh-a"}})
