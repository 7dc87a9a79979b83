"""Keep the current version of each key.

``latest`` uses ``max_by`` over a struct of all columns: it is an ordinary
aggregate, so rows are combined per key on the map side before the shuffle.
A hot key (say one purchase re-sent millions of times) is reduced to one row
per map task instead of being sorted whole in a single task, as a
``row_number()`` window would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest(df: DataFrame, key: list[str] | str, order: list[str] | str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (compared left to right).

    Columns and their order are kept.  Rows tied on ``order`` must be
    interchangeable, or ``order`` must include a tie-breaker.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*orders) if len(orders) > 1 else F.col(orders[0])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def earliest(df: DataFrame, key: list[str] | str, order: list[str] | str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` (compared left to right)."""
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*orders) if len(orders) > 1 else F.col(orders[0])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)
