"""Counts, means and spreads that can be stored in parts and merged later.

A part holds, per group, how many values there are (``n``), their ``mean``, the sum
of squared deviations from it (``m2``) and the greatest value.  Parts over
different rows merge into those of all the rows, so a report over years reads one
small row per group and day instead of the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def moments(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The part for ``rows``: keys, n, mean, m2 and highest.  Nulls don't count; a group of only nulls has n = 0."""
    x = F.col(value).cast("double")
    return rows.groupBy(*keys).agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        (F.var_pop(x) * F.count(x)).alias("m2"),
        F.max(value).alias("highest"),
    )


def merged(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group of ``keys`` over all ``parts``, with the same columns.

    Deviations are taken from the mean of the whole group, not from zero, so that
    values far from zero with little spread keep their precision.
    """
    group = Window.partitionBy(*keys)
    grand = F.try_divide(F.sum(F.col("n") * F.col("mean")).over(group), F.sum("n").over(group))
    away = F.col("n") * F.pow(F.col("mean") - F.col("_grand"), 2)
    return (
        parts.withColumn("_grand", grand)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.first("_grand").alias("mean"),
            F.sum(F.col("m2") + away).alias("m2"),
            F.max("highest").alias("highest"),
        )
    )


def stats(parts: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Mean, sample standard deviation (NaN for one value) and maximum per group, from stored parts."""
    n = F.col("n")
    spread = F.when(n > 1, F.sqrt(F.try_divide(F.col("m2"), n - 1))).when(n == 1, F.lit(float("nan")))
    return merged(parts, keys).select(
        *keys,
        F.col("mean").alias(f"average_{prefix}"),
        spread.alias(f"stddev_{prefix}"),
        F.col("highest").alias(f"highest_{prefix}"),
    )
