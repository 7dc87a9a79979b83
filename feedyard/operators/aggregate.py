"""Grouped aggregates with exact, documented edge cases.

All are declarative Spark aggregates, so each grouping runs as a partial
aggregation before the shuffle and a final one after it: a key holding a third
of all rows is combined on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Sum of a 64-bit integer column that fails on overflow instead of wrapping.

    NULLs are ignored; the sum is NULL when every value is NULL.  Partial sums
    are decimals, so only the whole sum can overflow, in whatever order rows come.
    """
    total = F.sum(_col(c).cast("decimal(19,0)"))
    whole = total.try_cast("bigint")
    overflow = F.raise_error(F.lit("64-bit integer overflow in sum"))
    return F.when(total.isNotNull() & whole.isNull(), overflow).otherwise(whole)


def mean(c: Column | str) -> Column:
    """Mean as double; NULL when there are no values."""
    return F.avg(_col(c)).cast("double")


def sample_stddev(c: Column | str, one_value_nan: bool = True) -> Column:
    """Sample standard deviation: NULL for no values, NaN (or NULL) for exactly one."""
    x = _col(c)
    sd = F.stddev_samp(x)
    if not one_value_nan:
        return sd
    return F.when(F.count(x) == 1, F.lit(float("nan"))).otherwise(sd)


def group_stats(df: DataFrame, keys: list[str], value: str, prefix: str) -> DataFrame:
    """Mean, sample standard deviation (NaN for one value) and maximum per group, in one pass."""
    return df.groupBy(*keys).agg(
        mean(value).alias(f"average_{prefix}"),
        sample_stddev(value).alias(f"stddev_{prefix}"),
        F.max(value).alias(f"highest_{prefix}"),
    )


def group_sum(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Overflow-checked sum of ``value`` per group of ``keys``, keeping the column name."""
    return df.groupBy(*keys).agg(exact_sum(value).alias(value))
