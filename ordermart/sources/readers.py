"""Readers for the raw delivery logs and the lookups.

Every reader declares its schema and never infers one.  Parquet columns are
cast to the declared types so that a writer's choice of timestamp flavour or
integer width does not leak into the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources import schemas


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _read(spark: SparkSession, location: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return _conform(spark.read.parquet(location), schema)
    if fmt == "csv":
        # The JSON cell holds quotes doubled by the CSV writer; the default
        # escape character would corrupt it.
        return (spark.read.schema(schema).option("header", True).option("escape", '"')
                .option("multiLine", True).csv(location))
    if fmt == "table":
        return _conform(spark.table(location), schema)
    return _conform(spark.read.format(fmt).schema(schema).load(location), schema)


def scan_raw_orders(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Order deliveries: ``data`` (JSON text), ``_loaded_at``, ``_source``."""
    return _read(spark, location, schemas.RAW_ORDERS, fmt)


def scan_raw_products(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Catalogue deliveries: ``data`` (JSON text) and ``_loaded_at``."""
    return _read(spark, location, schemas.RAW_PRODUCTS, fmt)


def load_lookup(spark: SparkSession, location: str, schema: T.StructType,
                fmt: str = "parquet") -> DataFrame:
    """A small curated lookup with declared column types."""
    return _read(spark, location, schema, fmt)


@dataclass(frozen=True)
class RawTables:
    """The four inputs of the model, as lazy DataFrames."""

    raw_orders: DataFrame
    raw_products: DataFrame
    channels: DataFrame
    countries: DataFrame


def read_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> RawTables:
    """Open ``raw_orders``, ``raw_products``, ``channel_mapping`` and
    ``country_config`` from a folder holding one dataset per table."""
    ext = {"parquet": ".parquet", "csv": ".csv"}.get(fmt, "")
    base = tables_dir.rstrip("/")
    return RawTables(
        raw_orders=scan_raw_orders(spark, f"{base}/raw_orders{ext}", fmt),
        raw_products=scan_raw_products(spark, f"{base}/raw_products{ext}", fmt),
        channels=load_lookup(spark, f"{base}/channel_mapping{ext}", schemas.CHANNEL_MAPPING, fmt),
        countries=load_lookup(spark, f"{base}/country_config{ext}", schemas.COUNTRY_CONFIG, fmt),
    )
