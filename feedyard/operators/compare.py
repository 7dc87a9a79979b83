"""Compare two tables as bags of rows.

Rows of one side count +1, those of the other -1, and one aggregation over both
adds them up per distinct row: a single shuffle, before which a row repeated a
billion times is already one count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    pass


def bag_difference(
    left: DataFrame,
    right: DataFrame,
    left_label: str = "left_only",
    right_label: str = "right_only",
) -> DataFrame:
    """Rows whose count differs between the two tables.

    Returns ``side`` (the label of the side holding more copies), the row's
    columns, and ``copies`` (the difference in counts).  No rows means the two
    tables hold the same bag of rows.
    """
    if [f.dataType for f in left.schema] != [f.dataType for f in right.schema] or left.columns != right.columns:
        raise SchemaMismatch(f"schemas differ: {left.schema.simpleString()} vs {right.schema.simpleString()}")
    cols = left.columns
    signed = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    out = signed.groupBy(*cols).agg(F.sum("_side").alias("_more")).where(F.col("_more") != 0)
    side = F.when(F.col("_more") > 0, left_label).otherwise(right_label)
    return out.select(side.alias("side"), *cols, F.abs("_more").alias("copies"))


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """True when both tables have the same schema and the same bag of rows."""
    try:
        return bag_difference(left, right).isEmpty()
    except SchemaMismatch:
        return False
