"""SQL statements (DuckDB dialect) that state what some jobs return, kept
beside the jobs as an independent check of them.  Each statement reads the
raw tables by name; statements over derived relations are wrapped with the
statements of those relations."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)

# Each statement's file and the derived relations it reads, in build order.
STATEMENTS = {
    "latest_order_deliveries": ("latest_order_deliveries.sql", []),
    "unparsable_order_deliveries": ("unparsable_order_deliveries.sql", []),
    "product_record_fields": ("product_record_fields.sql", []),
    "source_freshness": ("source_freshness.sql", []),
    "order_items_exploded": ("order_items_exploded.sql", []),
    "product_availability_macro_form": ("product_availability_macro_form.sql", []),
    "customer_deliveries": ("customer_deliveries.sql", []),
    "product_deliveries": ("product_deliveries.sql", []),
    "customer_tier_history": ("customer_tier_history.sql", ["customer_deliveries"]),
    "product_price_history": ("product_price_history.sql", ["product_deliveries"]),
    "customer_tier_history_replay": ("customer_tier_history_replay.sql",
                                     ["customer_deliveries"]),
    "product_price_history_replay": ("product_price_history_replay.sql",
                                     ["product_deliveries"]),
    "order_event_fields": ("order_event_fields.sql", []),
    "history_integrity_check": ("history_integrity_check.sql", [
        "customer_deliveries", "product_deliveries", "customer_tier_history_replay",
        "product_price_history_replay"]),
    "customer_tier_changes": ("customer_tier_changes.sql",
                              ["customer_deliveries", "customer_tier_history_replay"]),
    "product_price_changes": ("product_price_changes.sql",
                              ["product_deliveries", "product_price_history_replay"]),
}

# Statements of shared relations that no job returns on its own.
HELPERS = {"customer_deliveries", "product_deliveries"}


def _text(name: str) -> str:
    with open(os.path.join(_HERE, STATEMENTS[name][0])) as f:
        return "\n".join(line for line in f.read().splitlines()
                         if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The full statement of ``name``, over the raw tables only."""
    deps = STATEMENTS[name][1]
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    body = _text(name).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
