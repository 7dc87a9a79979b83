"""Stored tables that are compared without reading what they have in common.

A table is written with one folder per range of hashed keys.  Beside it stands, per
range, a sum over the hashes of its rows, which does not depend on their order.  Two
tables written with the same number of ranges hold the same rows in a range where the
sums agree, so only the other ranges are read.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.compare import bag_difference
from feedyard.sources import sinks

RANGE = "key_range"


def _row_hash(columns: list[str], seed: int) -> Column:
    # Spark's hash skips nulls, so which columns are null is hashed too.
    nulls = [F.col(c).isNull() for c in columns]
    return F.xxhash64(F.lit(seed), *nulls, *columns).cast("decimal(38,0)")


def publish(rows: DataFrame, path: str, keys: list[str], ranges: int) -> None:
    """Write ``rows`` as a new table below ``path`` in ``ranges`` ranges of hashed ``keys``, with their sums.

    Choose ``ranges`` so that one holds some hundred MB.
    """
    ranged = rows.withColumn(RANGE, F.pmod(F.xxhash64(*keys), F.lit(ranges)).cast("int"))
    table = posixpath.join(path, "rows")
    ranged.hint("rebalance", RANGE).write.mode("errorifexists").partitionBy(RANGE).parquet(table)
    stored = rows.sparkSession.read.schema(ranged.schema).parquet(table)
    sums = stored.groupBy(RANGE).agg(
        F.count("*").alias("rows"),
        F.sum(_row_hash(rows.columns, 1)).alias("first_sum"),
        F.sum(_row_hash(rows.columns, 2)).alias("second_sum"),
    )
    sinks.publish_parquet(sums, posixpath.join(path, "sums"))


def differing_ranges(spark: SparkSession, left: str, right: str) -> list[int]:
    """Ranges in which the tables below ``left`` and ``right`` do not hold the same rows."""
    a, b = (spark.read.parquet(posixpath.join(path, "sums")) for path in (left, right))
    # A range whose row stands in both is there twice; the others differ or are empty on one side.
    alone = a.unionByName(b).groupBy(*a.columns).count().where("count = 1")
    return sorted(row[0] for row in alone.select(RANGE).distinct().collect())


def difference(spark: SparkSession, left: str, right: str, left_label: str, right_label: str) -> DataFrame:
    """Rows that one of two stored tables holds more often, as :func:`bag_difference` gives them."""
    ranges = differing_ranges(spark, left, right)
    sides = (
        spark.read.parquet(posixpath.join(path, "rows")).where(F.col(RANGE).isin(ranges)).drop(RANGE)
        for path in (left, right)
    )
    return bag_difference(*sides, left_label, right_label)
