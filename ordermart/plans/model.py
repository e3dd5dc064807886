"""The whole model over one set of raw tables, built lazily.

Each property is a DataFrame built from the ones before it, in dependency
order: staging, enrichment, marts, reports.  Nothing runs until an action.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from ordermart.functions.cleaning import clear_email
from ordermart.plans import marts, quality, reports, staging
from ordermart.sources.readers import RawTables

# Reporting date used when none is given: the day after the last event of
# the shipped feed window.
DEFAULT_AS_OF = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


class OrderModel:
    """Staged tables, marts and reports of one set of raw tables."""

    def __init__(self, tables: RawTables, as_of: dt.datetime = DEFAULT_AS_OF,
                 mask_pii: bool = True, show_margin: bool = False,
                 lookback_days: int | None = None):
        self.tables = tables
        self.as_of = as_of
        self.mask_pii = mask_pii
        self.show_margin = show_margin
        self.lookback_days = lookback_days

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    @property
    def as_of_text(self) -> str:
        return self.as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")

    @cached_property
    def staged_orders(self) -> DataFrame:
        return staging.staged_orders(self.tables.raw_orders, self.mask_pii, self.lookback_days,
                                     self.as_of_text if self.lookback_days is not None else None)

    @cached_property
    def staged_orders_unmasked(self) -> DataFrame:
        return staging.staged_orders(self.tables.raw_orders, mask_pii=False)

    @cached_property
    def staged_orders_with_source(self) -> DataFrame:
        kept = staging.kept_event_deliveries(self.tables.raw_orders)
        return staging.stage_order_lines(kept, self.mask_pii, with_source_text=True)

    @cached_property
    def staged_orders_with_email(self) -> DataFrame:
        """Staged lines with the email in clear as a last column, ``clear_email``."""
        kept = staging.kept_event_deliveries(self.tables.raw_orders)
        email = clear_email("payload.customer.email")
        return staging.stage_order_lines(kept.withColumn("clear_email", email), self.mask_pii,
                                         carry=["clear_email"])

    @cached_property
    def staged_products(self) -> DataFrame:
        return staging.staged_products(self.tables.raw_products)

    @cached_property
    def enriched_orders(self) -> DataFrame:
        return marts.enriched_orders(self.staged_orders, self.staged_products)

    @cached_property
    def customer_summary(self) -> DataFrame:
        return marts.customer_summary(self.enriched_orders, self.as_of_date)

    @cached_property
    def customer_dimension(self) -> DataFrame:
        return marts.customer_dimension(self.customer_summary, self.tables.countries)

    @cached_property
    def order_facts(self) -> DataFrame:
        return marts.order_facts(self.enriched_orders, self.tables.channels, self.show_margin)

    def monthly_revenue(self, fact: DataFrame | None = None) -> DataFrame:
        return reports.monthly_revenue(self.order_facts if fact is None else fact)

    def channel_performance(self, ties: str = "all", fact: DataFrame | None = None) -> DataFrame:
        return reports.channel_performance(self.order_facts if fact is None else fact, ties)

    def product_performance(self, fact: DataFrame | None = None) -> DataFrame:
        return reports.product_performance(self.order_facts if fact is None else fact,
                                           self.staged_products)

    @cached_property
    def category_revenue_pivot(self) -> DataFrame:
        return reports.category_revenue_pivot(self.staged_orders, self.staged_products)

    @cached_property
    def channel_revenue_pivot(self) -> DataFrame:
        return reports.channel_revenue_pivot(self.staged_orders)

    def quality_report(self, fact: DataFrame | None = None,
                       dimension: DataFrame | None = None,
                       email_counts: DataFrame | None = None) -> DataFrame:
        if email_counts is None:
            email_counts = quality.email_counts(self.staged_orders_unmasked)
        return quality.quality_report(
            self.staged_products, self.staged_orders, email_counts,
            self.order_facts if fact is None else fact,
            self.customer_dimension if dimension is None else dimension, self.as_of_date)
