"""The lake's daily ingest: typed products and ratings that grow with the files that land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard import session
from feedyard.operators import incremental
from feedyard.operators import ratings as rt
from feedyard.plans.feed import TYPED_LINES, typed_product_lines
from feedyard.sources.catalog import read_table

#: Per feed, its landed table, how lines become rows, and the schema of these.
FEEDS = {
    "products": ("product_messages", typed_product_lines, TYPED_LINES),
    "ratings": ("rating_lines", rt.well_formed, rt.TYPED_SCHEMA),
}


def ingest(spark: SparkSession, data_dir: str, target: str, since: dt.datetime | None = None) -> int:
    """Add to the tables below ``target`` every file landed from ``since`` on that no earlier call took.

    Products and ratings count together, once the call is complete.  A call that
    stopped anywhere is simply made again.  Returns the number of the call, from 1.
    """
    feeds = {
        name: incremental.Feed(read_table(spark, data_dir, table), transform)
        for name, (table, transform, _) in FEEDS.items()
    }
    return incremental.take(spark, feeds, target, since=since).run


def rows(spark: SparkSession, target: str, feed: str) -> DataFrame:
    """The table of ``feed`` below ``target``, with the call that took each row as ``run``."""
    return incremental.read_taken(spark, target, feed, FEEDS[feed][2])


def taken_files(spark: SparkSession, target: str) -> DataFrame:
    """Each file taken so far: feed, file_name, the call that took it (run) and the records it gave."""
    out = None
    for feed in FEEDS:
        records = rows(spark, target, feed).groupBy("file_name").agg(F.count("*").alias("records"))
        found = incremental.taken_files(spark, target, feed).join(records, "file_name", "left").select(
            F.lit(feed).alias("feed"), "file_name", "run", F.coalesce("records", F.lit(0)).alias("records")
        )
        out = found if out is None else out.unionByName(found)
    return out


def daily_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files of 2024, then older ones that turn up later, then nothing new; list the files taken."""
    target = session.run_dir(spark, "daily_lake_ingest")
    ingest(spark, data_dir, target, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    ingest(spark, data_dir, target)
    ingest(spark, data_dir, target)
    return taken_files(spark, target)
