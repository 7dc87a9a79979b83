"""Structured Streaming jobs over landing folders.

Each job reads a landing folder (or glob) with the file stream source, so new
files are picked up in arrival order, and processes micro-batches with
``foreachBatch``.  Progress is kept in a checkpoint; outputs are written so a
replayed batch gives the same result:

* appends go to the partition ``batch_id=<epoch>`` with dynamic overwrite, so
  a batch replayed after a failure replaces its own earlier attempt;
* keyed tables are merged with ``UpsertTable`` (newest version wins), which
  is idempotent by construction.

``run_available`` drains everything that has landed (``availableNow``) and
stops; the same queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard import session
from feedyard.functions import periods
from feedyard.operators import contract as ct
from feedyard.operators import products as prod
from feedyard.operators import purchases as pu
from feedyard.operators import ratings as rt
from feedyard.operators.upsert import UpsertTable
from feedyard.sources import sinks

log = logging.getLogger(__name__)

BATCH = "batch_id"


def landing_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of a landing folder or glob."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> None:
    """Run the stream with ``trigger`` (default: process everything that has landed, then stop).

    Pass for example ``{"processingTime": "5 minutes"}`` to keep the job
    running; the call then blocks until the query is stopped.
    """
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    q.awaitTermination()


def append_batch(df: DataFrame, path: str, epoch: int) -> None:
    """Write one micro-batch to its own partition, replacing an earlier attempt of it."""
    sinks.replace_partition(df, path, BATCH, epoch)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows a streaming job appended, without the batch column (empty before the first batch)."""
    return sinks.read_parquet(spark, path, schema).drop(BATCH)


# --- product feed ---------------------------------------------------------------------------------

PRODUCT_ROWS = "file_name string, line_no int, " + ct.PRODUCTS.ddl()


def ingest_products(spark: SparkSession, feed: DataFrame, out_dir: str, trigger: dict | None = None) -> str:
    """Append each batch's records with their outcome: typed if valid, else with raw text.

    One write per batch, in folders by outcome; :func:`valid_products` and
    :func:`quarantined` read them.  Returns the path.
    """
    path = posixpath.join(out_dir, "records")

    def handle(batch: DataFrame, epoch: int) -> None:
        classified = prod.classify(batch).where(F.col("outcome").isNotNull())
        folder = sinks.partition_folder(path, BATCH, epoch)
        classified.write.mode("overwrite").partitionBy("outcome").parquet(folder)

    run_available(feed, handle, posixpath.join(out_dir, "_checkpoint"), trigger=trigger)
    return path


def valid_products(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of the valid records below ``path``."""
    rows = sinks.read_parquet(spark, path, f"{PRODUCT_ROWS}, outcome string").where("outcome = 'valid'")
    return rows.select("file_name", "line_no", *ct.PRODUCTS.properties)


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Invalid records and unparsable lines below ``path``, with the reason and the raw text."""
    schema = "file_name string, line_no int, line string, outcome string"
    rows = sinks.read_parquet(spark, path, schema).where("outcome <> 'valid'")
    return rows.select("file_name", "line_no", F.col("outcome").alias("reason"), "line")


def distinct_products(spark: SparkSession, feed: DataFrame, out_dir: str, trigger: dict | None = None) -> str:
    """Append each valid record the first time it arrives; returns the path, for :func:`read_appended`.

    The records seen so far are kept in the state store, spread over its partitions, so
    a new file is compared with them and the written table is not read.
    """
    valid = prod.valid_typed(feed)
    path = posixpath.join(out_dir, "distinct_products")

    def handle(batch: DataFrame, epoch: int) -> None:
        append_batch(batch, path, epoch)

    run_available(valid.dropDuplicates(), handle, posixpath.join(out_dir, "_checkpoint"), trigger=trigger)
    return path


def store_daily_counts(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
) -> UpsertTable:
    """Running count of valid records per (store_name, date), kept in the state store.

    The aggregation emits only the keys a batch changed (update mode); each
    batch merges them into a result table keyed by (store_name, date).
    Counts only grow, so the newest value of a key is its largest.
    """
    typed = prod.valid_typed(feed).where(F.col("store_name").isNotNull() & F.col("date").isNotNull())
    counts = typed.groupBy("store_name", "date").agg(F.count(F.lit(1)).alias("records"))
    path = posixpath.join(out_dir, "store_daily_counts")
    table = UpsertTable(path, ["store_name", "date"], "records", counts.schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        table.merge(batch, epoch)

    run_available(counts, handle, posixpath.join(out_dir, "_checkpoint"), output_mode="update", trigger=trigger)
    return table


# --- ratings --------------------------------------------------------------------------------------


def clean_ratings_stream(spark: SparkSession, lines: DataFrame, out_dir: str, trigger: dict | None = None) -> str:
    """Append the well-formed typed rating lines of each batch, bound to their own file's header.

    Headers seen so far are kept in a table keyed by file_name, of which a batch
    reads those of its own files.  Data lines whose header has not arrived yet
    wait in a pending set, versioned by batch so a replayed batch reads the same
    pending lines as its first attempt.
    """
    ratings_path = posixpath.join(out_dir, "ratings")
    kept = ["file_name", "line_no", "line", "landed_at"]
    headers = UpsertTable(posixpath.join(out_dir, "_headers"), "file_name", "line_no", lines.select(*kept).schema)
    pending_root = posixpath.join(out_dir, "_pending")

    def handle(batch: DataFrame, epoch: int) -> None:
        headers.merge(batch.where(F.col("line_no") == 1), epoch)
        data = batch.where(F.col("line_no") > 1).select(*kept)
        previous = sinks.read_parquet_if_exists(spark, posixpath.join(pending_root, f"epoch={epoch - 1}"))
        if previous is not None:
            data = data.unionByName(previous)
        known = session.checkpointed(headers.rows_for(spark, data))
        lines_now = session.checkpointed(known.unionByName(data))
        append_batch(rt.well_formed(lines_now), ratings_path, epoch)
        waiting = data.join(known.select("file_name"), "file_name", "left_anti")
        waiting.write.mode("overwrite").parquet(posixpath.join(pending_root, f"epoch={epoch}"))

    run_available(lines, handle, posixpath.join(out_dir, "_checkpoint"), trigger=trigger)
    return ratings_path


# --- purchases ------------------------------------------------------------------------------------


def purchase_upsert_stream(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
) -> UpsertTable:
    """Merge each batch into the purchases table by purchase_id, newest recorded_at winning."""
    schema = feed.select(*pu.COLUMNS).schema
    table = UpsertTable(posixpath.join(out_dir, "purchases"), "purchase_id", "recorded_at", schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        table.merge(batch, epoch)

    run_available(feed, handle, posixpath.join(out_dir, "_checkpoint"), trigger=trigger)
    return table


def _week_of(df: DataFrame) -> DataFrame:
    return df.where(F.col("purchased_at").isNotNull()).withColumn(
        "week", periods.utc_day(periods.week_start_monday_0700("purchased_at")).cast("string")
    )


def weekly_emea_stream(
    spark: SparkSession,
    feed: DataFrame,
    markets: DataFrame,
    out_dir: str,
    report_fn,
    trigger: dict | None = None,
) -> str:
    """Keep the weekly EMEA report current as purchases stream in, corrections and late rows included.

    Per batch: note the weeks the batch's purchases sat in before the batch
    (kept as an intent file, so a replay sees the same weeks), merge the batch
    into the current-version table, rebuild the week-partitioned copy of the
    current versions for the affected weeks only, and republish the report
    for those weeks.
    """
    schema = feed.select(*pu.COLUMNS).schema
    current = UpsertTable(posixpath.join(out_dir, "current"), "purchase_id", "recorded_at", schema)
    by_week = posixpath.join(out_dir, "current_by_week")
    report_path = posixpath.join(out_dir, "report")
    intents = posixpath.join(out_dir, "_intents")

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = session.checkpointed(batch.select(*pu.COLUMNS))
        ids = batch.select("purchase_id").distinct()
        intent = posixpath.join(intents, f"epoch={epoch}")
        noted = sinks.read_parquet_if_exists(spark, intent)
        if noted is None:
            old_weeks = _week_of(current.rows_for(spark, ids)).select("week").distinct()
            old_weeks.write.mode("overwrite").parquet(intent)
            noted = spark.read.schema("week string").parquet(intent)
        current.merge(batch, epoch)
        now = _week_of(current.rows_for(spark, ids))
        weeks = sorted({r[0] for r in noted.collect()} | {r[0] for r in now.select("week").distinct().collect()})
        if not weeks:
            return
        rows = now.where(F.col("week").isin(*weeks)).select(*pu.COLUMNS, "week")
        stored = sinks.read_parquet_if_exists(spark, by_week)
        if stored is not None:
            kept = stored.where(F.col("week").isin(*weeks)).join(ids, "purchase_id", "left_anti")
            rows = kept.unionByName(rows)
        rows = session.checkpointed(rows)
        sinks.rewrite_partitions(rows, by_week, "week", weeks)
        report = report_fn(rows.drop("week"), markets).withColumn(
            "week", periods.utc_day("week_start").cast("string")
        )
        sinks.rewrite_partitions(session.checkpointed(report), report_path, "week", weeks)

    run_available(feed, handle, posixpath.join(out_dir, "_checkpoint"), trigger=trigger)
    return report_path
