"""The data-quality rules of the model and the one-pass quality report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators import quality as Q

# Accepted values of the staged order columns.
ACCEPTED_EVENT_TYPES = ["order_placed", "order_cancelled", "add_to_cart", "checkout", "page_view"]
ACCEPTED_PAYMENT_STATUSES = ["success", "failed", "pending"]
ACCEPTED_CURRENCIES = ["INR", "USD", "GBP", "AED", "EUR"]
# A lower-case address: local part, '@', domain, a dot and a top-level domain of 2+ letters.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}\z"
MARGIN_RANGE = (0, 100)
NET_AMOUNT_RANGE = (0, 1_000_000)
FACT_MIN_ROWS = 1000
AVG_ORDER_VALUE_RANGE = (0, 100_000)
DISCOUNT_CAP = 60
FRESHNESS_WARN_HOURS = 12
FRESHNESS_ERROR_HOURS = 24

LINE_IDS = ["event_id", "order_id", "product_id"]


def unique_keys(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Repeated product ids in staged products and repeated event ids in
    staged lines (the latter fails whenever an event has several lines)."""
    def one(df: DataFrame, table: str, column: str) -> DataFrame:
        return Q.check_unique(df, column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).alias("value"), "occurrences")
    return one(products, "staged_products", "product_id").unionByName(
        one(lines, "staged_orders", "event_id"))


def not_null(products: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per violating row and rule: products without an id, lines
    without an event id, quantity or customer id."""
    null_str = F.lit(None).cast(T.StringType())
    out = Q.check_not_null(products, "product_id").select(
        F.lit("staged_products").alias("table_name"), F.lit("product_id").alias("column_name"),
        null_str.alias("event_id"), null_str.alias("order_id"), "product_id")
    for column in ("event_id", "quantity", "customer_id"):
        out = out.unionByName(Q.check_not_null(lines, column).select(
            F.lit("staged_orders").alias("table_name"), F.lit(column).alias("column_name"),
            *LINE_IDS))
    return out


def accepted_values(lines: DataFrame) -> DataFrame:
    """Unexpected event types, payment statuses and currencies, with counts."""
    out = None
    for column, values in (("event_type", ACCEPTED_EVENT_TYPES),
                           ("payment_status", ACCEPTED_PAYMENT_STATUSES),
                           ("currency_code", ACCEPTED_CURRENCIES)):
        part = Q.check_accepted_values(lines, column, values).select(
            F.lit(column).alias("column_name"), F.col(column).alias("value"), "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


def currency(lines: DataFrame) -> DataFrame:
    """Lines whose currency is not one of the accepted codes."""
    return lines.where(~F.col("currency_code").isin(*ACCEPTED_CURRENCIES)).select(
        *LINE_IDS, "currency_code")


def orphan_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines naming a product the staged catalogue lacks."""
    return Q.check_relationship(lines, "product_id", products, "product_id").select(*LINE_IDS)


def list_below_cost(products: DataFrame) -> DataFrame:
    return Q.check_expression(products, F.col("list_price") >= F.col("cost_price")).select(
        "product_id", "list_price", "cost_price")


def ranges(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Product margins outside 0 to 100 and line net amounts outside 0 to 1,000,000."""
    null_str = F.lit(None).cast(T.StringType())
    margin = Q.check_between(products, "margin_pct", *MARGIN_RANGE).select(
        F.lit("margin_pct").alias("rule"), "product_id", null_str.alias("event_id"),
        null_str.alias("order_id"), F.col("margin_pct").cast("double").alias("value"))
    net = Q.check_between(lines, "net_amount", *NET_AMOUNT_RANGE).select(
        F.lit("net_amount").alias("rule"), "product_id", "event_id", "order_id",
        F.col("net_amount").alias("value"))
    return margin.unionByName(net)


# Name of the email rule in the quality report.
EMAIL_RULE = "dq_email_format"


def is_bad_email(column: str) -> Column:
    return ~F.col(column).rlike(EMAIL_PATTERN)


def email_format(unmasked_lines: DataFrame) -> DataFrame:
    """Clear-text emails that are not lower-case addresses."""
    return Q.check_regex(unmasked_lines, "email", EMAIL_PATTERN).select(
        "event_id", "customer_id", "email")


def email_counts(unmasked_lines: DataFrame) -> DataFrame:
    """One row: the lines whose clear-text email is not a lower-case address."""
    return unmasked_lines.agg(F.count_if(is_bad_email("email")).alias(EMAIL_RULE))


def fact_row_count(fact: DataFrame) -> DataFrame:
    return Q.check_row_count(fact, FACT_MIN_ROWS)


def avg_order_value_mean(dimension: DataFrame) -> DataFrame:
    return Q.check_mean(dimension, "avg_order_value", *AVG_ORDER_VALUE_RANGE)


def discount_cap(lines: DataFrame) -> DataFrame:
    """Lines with a discount above the cap; staging already rejects them."""
    return lines.where(F.col("discount_pct") > DISCOUNT_CAP).select(*LINE_IDS, "discount_pct")


def future_orders(lines: DataFrame, as_of: dt.date | str) -> DataFrame:
    return lines.where(F.col("order_date") > F.lit(as_of).cast("date")).select(
        *LINE_IDS, "order_date")


def negative_prices(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("unit_price") < 0).select(*LINE_IDS, "unit_price")


def source_freshness(raw_orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    return Q.check_freshness(raw_orders, "_loaded_at", FRESHNESS_WARN_HOURS,
                             FRESHNESS_ERROR_HOURS, as_of)


def _present(text: str) -> Column:
    return F.coalesce(F.length(F.trim(F.col(text))) > 0, F.lit(False))


def parse_failure_conditions() -> dict[str, Column]:
    """Per parsed column: NULL although its raw text was present, leaving out
    values that a rule nulls on purpose (quantity 0, discount above the cap)."""
    conds = {c: F.col(c).isNull() & _present(f"src_{c}")
             for c in ("occurred_at", "order_date", "order_total", "unit_price")}
    conds["quantity"] = (F.col("quantity").isNull() & _present("src_quantity")
                         & ~F.coalesce(F.col("src_quantity").try_cast("int") == 0, F.lit(False)))
    conds["discount_pct"] = (
        F.col("discount_pct").isNull() & _present("src_discount_pct")
        & ~F.coalesce(F.col("src_discount_pct").try_cast("float") > DISCOUNT_CAP, F.lit(False)))
    return conds


def parse_failures(lines_with_source: DataFrame) -> DataFrame:
    """Count of staged values that became NULL because their text did not parse."""
    conds = parse_failure_conditions()
    counts = lines_with_source.agg(*[F.count_if(c).alias(n) for n, c in conds.items()])
    return counts.unpivot([], list(conds), "column_name", "failures")


# Names of the rules in the quality report, in report order.
REPORT_RULES = [
    "dq_list_below_cost", "dq_unique_keys:product_id", "dq_not_null:product_id",
    "dq_ranges:margin_pct", "dq_unique_keys:event_id", "dq_not_null:event_id",
    "dq_accepted_values:event_type", "dq_accepted_values:payment_status",
    "dq_accepted_values:currency_code", "dq_currency", "dq_not_null:quantity",
    "dq_not_null:customer_id", "dq_orphan_products", "dq_ranges:net_amount", EMAIL_RULE,
    "dq_fact_row_count", "dq_avg_order_value_mean", "dq_discount_cap", "dq_future_orders",
    "dq_negative_prices",
]


def quality_report(products: DataFrame, lines: DataFrame, email_counts: DataFrame,
                   fact: DataFrame, dimension: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per rule with its failure count and 'pass' or 'fail'.

    Row-level rules on a table are counted together in one aggregate, so
    each table is read once; key rules add one grouped pass each.  Emails need
    the lines in clear, so their count is given (see ``email_counts``).
    """
    product_counts = products.agg(
        F.count_if(F.col("list_price") < F.col("cost_price")).alias("dq_list_below_cost"),
        F.count_if(F.col("product_id").isNull()).alias("dq_not_null:product_id"),
        F.count_if(~F.col("margin_pct").between(*MARGIN_RANGE)).alias("dq_ranges:margin_pct"),
    )
    bad_event = ~F.col("event_type").isin(*ACCEPTED_EVENT_TYPES)
    bad_status = ~F.col("payment_status").isin(*ACCEPTED_PAYMENT_STATUSES)
    bad_currency = ~F.col("currency_code").isin(*ACCEPTED_CURRENCIES)
    line_counts = lines.agg(
        F.count_if(F.col("event_id").isNull()).alias("dq_not_null:event_id"),
        F.count_distinct(F.when(bad_event, F.col("event_type")))
        .alias("dq_accepted_values:event_type"),
        F.count_distinct(F.when(bad_status, F.col("payment_status")))
        .alias("dq_accepted_values:payment_status"),
        F.count_distinct(F.when(bad_currency, F.col("currency_code")))
        .alias("dq_accepted_values:currency_code"),
        F.count_if(bad_currency).alias("dq_currency"),
        F.count_if(F.col("quantity").isNull()).alias("dq_not_null:quantity"),
        F.count_if(F.col("customer_id").isNull()).alias("dq_not_null:customer_id"),
        F.count_if(~F.col("net_amount").between(*NET_AMOUNT_RANGE)).alias("dq_ranges:net_amount"),
        F.count_if(F.col("discount_pct") > DISCOUNT_CAP).alias("dq_discount_cap"),
        F.count_if(F.col("order_date") > F.lit(as_of).cast("date")).alias("dq_future_orders"),
        F.count_if(F.col("unit_price") < 0).alias("dq_negative_prices"),
    )
    dup_products = Q.check_unique(products, "product_id").agg(
        F.count(F.lit(1)).alias("dq_unique_keys:product_id"))
    dup_events = Q.check_unique(lines, "event_id").agg(
        F.count(F.lit(1)).alias("dq_unique_keys:event_id"))
    orphans = orphan_products(lines, products).agg(
        F.count(F.lit(1)).alias("dq_orphan_products"))
    fact_rows = fact_row_count(fact).select(
        (~F.col("passed")).cast("bigint").alias("dq_fact_row_count"))
    aov = avg_order_value_mean(dimension).select(
        (~F.col("passed")).cast("bigint").alias("dq_avg_order_value_mean"))

    parts = [product_counts, line_counts, email_counts, dup_products, dup_events, orphans,
             fact_rows, aov]
    rows = None
    for part in parts:
        long = part.unpivot([], part.columns, "rule", "failures").select(
            "rule", F.col("failures").cast("bigint").alias("failures"))
        rows = long if rows is None else rows.unionByName(long)
    order = F.array_position(F.array(*[F.lit(r) for r in REPORT_RULES]), F.col("rule"))
    return rows.select(
        "rule", "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
        order.alias("__order")).orderBy("__order").drop("__order")
