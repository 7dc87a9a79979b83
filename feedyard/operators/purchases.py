"""Purchase events: current versions, period reports and market matching.

A purchase can be re-sent unchanged or corrected later under the same
``purchase_id``; the row with the greatest ``recorded_at`` is the valid
version.  Reports run over current versions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.operators.aggregate import exact_sum
from feedyard.operators.versions import earliest, latest

COLUMNS = [
    "purchase_id", "recorded_at", "purchased_at", "country", "store_name", "brand", "model",
    "quantity", "price", "currency", "salary",
]


def current_versions(purchases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per purchase_id the row with the greatest recorded_at (rows tied on it are identical).

    With ``columns``, only those columns (plus the key and recorded_at) are
    kept before the pick, so the scan reads and the shuffle moves only what a
    report uses; this gives the same rows because tied rows are identical.
    """
    if columns is not None:
        keep = ["purchase_id", "recorded_at"] + [c for c in columns if c not in ("purchase_id", "recorded_at")]
        purchases = purchases.select(*keep)
    return latest(purchases, "purchase_id", "recorded_at")


# The columns the sales reports read.
REPORT_COLUMNS = ["purchased_at", "country", "quantity", "price", "currency"]


def sales_measures() -> list[Column]:
    """purchases (rows), packs (sum of quantity) and revenue (sum of quantity * price)."""
    return [
        F.count(F.lit(1)).alias("purchases"),
        exact_sum("quantity").alias("packs"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
    ]


def market_lookup(markets: DataFrame) -> DataFrame:
    """Lookup from a normalised name or code (trimmed, lower-cased) to the market's country and region.

    A key that names one market and is the code of another resolves to the
    market it names.
    """
    by_name = markets.select(F.lower(F.trim("country")).alias("key"), "country", "region", F.lit(0).alias("_p"))
    by_code = markets.select(F.lower(F.trim("countrycode")).alias("key"), "country", "region", F.lit(1).alias("_p"))
    return earliest(by_name.unionByName(by_code), "key", "_p").drop("_p")


def match_markets(purchases: DataFrame, markets: DataFrame) -> DataFrame:
    """Purchases joined to their market by trimmed, case-folded country name or code.

    Adds ``market_country`` and ``region``; unmatched rows drop out.
    """
    lookup = market_lookup(markets)
    keyed = purchases.withColumn("_key", F.lower(F.trim("country")))
    joined = keyed.join(lookup.withColumnRenamed("country", "market_country"), keyed["_key"] == lookup["key"])
    return joined.drop("_key", "key")
