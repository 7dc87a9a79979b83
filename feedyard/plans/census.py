"""Census jobs: inhabitants per country and province.

Provinces are grouped together with their country, because the same province
name occurs in several countries.  Sums are 64-bit and fail on overflow.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard import session
from feedyard.operators.aggregate import group_sum
from feedyard.sources import sinks
from feedyard.sources.catalog import Catalog, lake_catalog, read_table

log = logging.getLogger(__name__)

OUTPUT = "business/chinese_demographics"


def aggregate_inhabitants_by_province(frame: DataFrame) -> DataFrame:
    """Sum inhabitants per (country, province), both exactly as stored."""
    return group_sum(frame.select("country", "province", "inhabitants"), ["country", "province"], "inhabitants")


def keep_country(frame: DataFrame, country: str) -> DataFrame:
    """Rows whose country equals ``country`` ignoring case; NULL countries drop out."""
    return frame.where(F.lower(F.col("country")) == F.lit(country.lower()))


def store_totals(frame: DataFrame, catalog: Catalog, name: str = OUTPUT) -> None:
    """Publish the totals as a new Parquet dataset; fails if it already exists."""
    sinks.publish_parquet(frame, catalog[name].path)


def regional_totals_job(spark: SparkSession, catalog: Catalog, country: str = "china") -> DataFrame:
    """Load census rows by name, keep one country, sum by province, publish, read back."""
    frame = catalog.load(spark, "landing/demographics")
    totals = aggregate_inhabitants_by_province(keep_country(frame, country))
    store_totals(totals, catalog)
    log.info("published %s", catalog[OUTPUT].path)
    return spark.read.parquet(catalog[OUTPUT].path)


def regional_totals(spark: SparkSession, data_dir: str, country: str = "china") -> DataFrame:
    """One country's census totals per (country, province), published once and read back.

    The totals go to the catalog entry business/chinese_demographics.
    """
    catalog = lake_catalog(data_dir, session.run_dir(spark, "regional_totals"))
    return regional_totals_job(spark, catalog, country)


def province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inhabitants summed per (country, province) over all census rows."""
    return aggregate_inhabitants_by_province(read_table(spark, data_dir, "demographics"))


PROVINCE_TOTALS_SQL = """
SELECT country, province, CAST(SUM(inhabitants) AS BIGINT) AS inhabitants
FROM demographics
GROUP BY country, province
"""

REGIONAL_TOTALS_SQL = """
SELECT country, province, CAST(SUM(inhabitants) AS BIGINT) AS inhabitants
FROM demographics
WHERE lower(country) = 'china'
GROUP BY country, province
"""
