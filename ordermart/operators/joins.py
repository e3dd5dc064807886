"""Enrichment joins.

Join strategies are left to the planner and adaptive execution, which
broadcasts a side only where its measured size is small and splits skewed
partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_products(lines: DataFrame, products: DataFrame, attributes: list[str]) -> DataFrame:
    """Left join adding catalogue attributes; unknown products keep their lines
    with NULL attributes, and a NULL product id never matches."""
    right = products.select(F.col("product_id").alias("__pid"), *attributes)
    return (lines.join(right, lines["product_id"] == right["__pid"], "left").drop("__pid"))


def join_channels(lines: DataFrame, channels: DataFrame) -> DataFrame:
    """Left join of the cleaned channel to the channel lookup, adding label and group."""
    right = (channels.select(
        F.col("channel_code").alias("__code"), "channel_label", "channel_group"))
    return lines.join(right, lines["channel"] == right["__code"], "left").drop("__code")


def join_countries(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Left join adding country name, region and default currency."""
    right = (countries.select(
        F.col("country_code").alias("__cc"), "country_name", "region", "currency_default"))
    return customers.join(right, customers["country_code"] == right["__cc"], "left").drop("__cc")


def join_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join adding the category; lines of unknown products are dropped."""
    right = products.select(F.col("product_id").alias("__pid"), "category")
    return lines.join(right, lines["product_id"] == right["__pid"], "inner").drop("__pid")


def join_inventory(metrics: DataFrame, products: DataFrame) -> DataFrame:
    """Left join adding stock on hand, reorder level and warehouse."""
    right = products.select(F.col("product_id").alias("__pid"), "qty_on_hand",
                            "reorder_level", "warehouse_code")
    return metrics.join(right, metrics["product_id"] == right["__pid"], "left").drop("__pid")


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              null_safe: bool = False) -> DataFrame:
    """Rows of ``left`` whose key has no match in ``right``."""
    r = right.select(F.col(right_key).alias("__k"))
    cond = left[left_key].eqNullSafe(r["__k"]) if null_safe else left[left_key] == r["__k"]
    return left.join(r, cond, "left_anti")
