"""Jobs over landed ratings CSV files (table ``rating_lines``).

Each file binds its data lines by its own header.  Well-formedness is decided
per line from all four fields, so which lines survive never depends on the
columns a later step reads.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedyard import session
from feedyard.operators import incremental
from feedyard.operators import products as prod
from feedyard.operators import ratings as rt
from feedyard.sources.catalog import read_table

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def csv_header_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of files with a usable header, fields bound by name, all values text."""
    return rt.text_values(rt.bound_lines(_lines(spark, data_dir)))


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of files whose header is exactly the declared one, scores as tinyint.

    Files with any other header are rejected whole and reported.
    """
    lines = _lines(spark, data_dir)
    rejected = rt.file_headers(lines).where(F.col("status") != "ok").select("file_name", "header")
    out = session.run_dir(spark, "csv_typed_scan")
    rejected.write.parquet(posixpath.join(out, "rejected_files"))
    log.info("rejected files written to %s", posixpath.join(out, "rejected_files"))
    return rt.typed_values(rt.bound_lines(lines, statuses=("ok",)))


def csv_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the lines that parse completely under the declared types."""
    return rt.well_formed(_lines(spark, data_dir))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop malformed lines, fill comfort, label it, rename and de-duplicate; publish as Parquet."""
    seen = Observation()
    checked = rt.checked_lines(_lines(spark, data_dir)).observe(seen, F.count_if(~F.col("ok")).alias("dropped"))
    path = posixpath.join(session.run_dir(spark, "clean_ratings"), "ratings")
    ratings = rt.clean(rt.typed_values(checked.where("ok")).drop("file_name", "line_no"))
    ratings.write.parquet(path)
    log.info("clean_ratings dropped %s malformed lines", seen.get["dropped"])
    return spark.read.schema(ratings.schema).parquet(path)


def ratings_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: well-formed lines, and mean absorption rate and comfort over non-null scores."""
    good = rt.well_formed(_lines(spark, data_dir))
    return good.groupBy("brand").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("absorption_rate").alias("average_absorption"),
        F.avg("comfort").alias("average_comfort"),
    )


def ratings_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header against the declared names and order."""
    lines = _lines(spark, data_dir)
    files = lines.select("file_name").distinct()
    headers = rt.file_headers(lines).select("file_name", "header", "status")
    out = files.join(headers, "file_name", "left")
    return out.select(
        "file_name",
        "header",
        F.coalesce(F.col("status"), F.lit("invalid")).alias("status"),
        F.coalesce(F.col("header") == F.lit(rt.DECLARED_HEADER), F.lit(False)).alias("exact"),
    )


def ratings_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose brand or model, declared non-nullable, is missing."""
    v = rt.text_values(rt.bound_lines(_lines(spark, data_dir)))
    missing = F.filter(
        F.array(F.when(F.col("brand").isNull(), F.lit("brand")), F.when(F.col("model").isNull(), F.lit("model"))),
        lambda x: x.isNotNull(),
    )
    return v.select("file_name", "line_no", missing.alias("missing")).where(F.size("missing") > 0)


def incremental_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ratings table in incremental runs: first half of the landings, the rest, then a no-op run."""
    lines = _lines(spark, data_dir)
    target = session.run_dir(spark, "incremental_ratings_ingest")
    feeds = {"ratings": incremental.Feed(lines, rt.well_formed)}
    for cutoff in (incremental.landing_midpoint(lines), None, None):
        incremental.take(spark, feeds, target, cutoff)
    return incremental.read_taken(spark, target, "ratings", rt.TYPED_SCHEMA).drop(incremental.RUN)


def ratings_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (brand, model), well-formed ratings against valid offers in the product feed.

    Both sides are counted first (aggregates with map-side combining), then
    joined in full on the exact brand and model text, so products without
    ratings and rated models nobody offers both show, with 0 on the missing side.
    """
    rated = rt.well_formed(_lines(spark, data_dir)).groupBy("brand", "model").agg(F.count(F.lit(1)).alias("ratings"))
    offered = (
        prod.valid_typed(read_table(spark, data_dir, "product_messages"))
        .where(F.col("brand").isNotNull() & F.col("model").isNotNull())
        .groupBy("brand", "model")
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    both = rated.join(offered, ["brand", "model"], "full_outer")
    return both.select(
        "brand", "model",
        F.coalesce(F.col("ratings"), F.lit(0)).alias("ratings"),
        F.coalesce(F.col("offers"), F.lit(0)).alias("offers"),
    )
