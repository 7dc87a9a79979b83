"""Streaming jobs run over the landed tables.

Each job reads its table's Parquet files as a file stream (new files in a
landing folder are picked up as they arrive), drains what has landed, and
returns the table the stream maintains.  Progress and state live in a
checkpoint below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from feedyard import session
from feedyard.operators import contract as ct
from feedyard.operators import purchases as pu
from feedyard.operators import ratings as rt
from feedyard.plans.purchases import WEEKLY_EMEA_SCHEMA, weekly_emea_sales
from feedyard.sources import sinks
from feedyard.sources.catalog import read_table
from feedyard.streaming import jobs

#: Landed files that one batch takes, so that a backlog is worked off in parts.
FILES_PER_BATCH = 1_000


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = read_table(spark, data_dir, table).schema
    return jobs.landing_stream(spark, posixpath.join(data_dir, f"{table}.parquet*"), schema, FILES_PER_BATCH)


def streaming_product_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid product records appended as the feed streams in; the rest quarantined."""
    out = session.run_dir(spark, "streaming_product_ingest")
    path = jobs.ingest_products(spark, _stream(spark, data_dir, "product_messages"), out)
    return jobs.valid_products(spark, path)


def streaming_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid product records, each appended when it first streams in."""
    out = session.run_dir(spark, "streaming_distinct_products")
    path = jobs.distinct_products(spark, _stream(spark, data_dir, "product_messages"), out)
    return jobs.read_appended(spark, path, ct.PRODUCTS.ddl())


def streaming_store_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of valid records per shop and record date."""
    out = session.run_dir(spark, "streaming_store_daily_counts")
    table = jobs.store_daily_counts(spark, _stream(spark, data_dir, "product_messages"), out)
    return table.read(spark, ["store_name", "date", "records"])


def streaming_ratings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed typed rating lines appended as their files land."""
    out = session.run_dir(spark, "streaming_ratings_clean")
    path = jobs.clean_ratings_stream(spark, _stream(spark, data_dir, "rating_lines"), out)
    return jobs.read_appended(spark, path, rt.TYPED_SCHEMA)


def streaming_purchase_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases table kept at the newest version of each purchase_id."""
    out = session.run_dir(spark, "streaming_purchase_upsert")
    table = jobs.purchase_upsert_stream(spark, _stream(spark, data_dir, "purchases"), out)
    return table.read(spark, pu.COLUMNS)


def streaming_weekly_emea_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly EMEA sales report maintained from the purchase stream."""
    out = session.run_dir(spark, "streaming_weekly_emea_sales")
    markets = read_table(spark, data_dir, "markets")
    path = jobs.weekly_emea_stream(spark, _stream(spark, data_dir, "purchases"), markets, out, weekly_emea_sales)
    return sinks.read_parquet(spark, path, WEEKLY_EMEA_SCHEMA).drop("week")
