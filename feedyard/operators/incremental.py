"""Tables that grow with landed files, each file taken exactly once.

A landed table has one row per line and a ``file_name`` per file.  A call takes
the files that no earlier call took, for one feed or several:

1. it reads which calls are complete, and which files they took;
2. per feed, it writes the rows of the new files, and their names, in folders of
   this attempt alone;
3. it appends one row to ``commits``, which makes all of that count at once.

A call that stops before 3 leaves folders that no reader looks at, and the files
are new to the next call, together with what has landed since.  If two calls
overlap, they commit under one number, of which the first commit counts; what
only the other took is new again.  Everything is kept below one path, so calls
can come from different sessions.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard import session
from feedyard.sources import sinks

log = logging.getLogger(__name__)

RUN, ATTEMPT = "run", "attempt"
COMMITS = "commits"
# The names of so many files fit into every task, which spares a shuffle of all their lines.
FEW_FILES = 500_000


class Feed(NamedTuple):
    """A landed table and what turns its lines into rows."""

    lines: DataFrame
    transform: Callable[[DataFrame], DataFrame]


class Taken(NamedTuple):
    run: int
    files: int


def commits(spark: SparkSession, path: str) -> DataFrame:
    """The attempt that counts of each complete call: run, attempt."""
    rows = sinks.read_parquet(spark, posixpath.join(path, COMMITS), f"{RUN} int, {ATTEMPT} string, at timestamp")
    return rows.groupBy(RUN).agg(F.min_by(ATTEMPT, F.struct("at", ATTEMPT)).alias(ATTEMPT))


def _store(rows: DataFrame, path: str, name: str, run: int, attempt: str) -> None:
    folder = sinks.partition_folder(sinks.partition_folder(posixpath.join(path, name), RUN, run), ATTEMPT, attempt)
    sinks.publish_parquet(rows, folder)


def _commit(spark: SparkSession, path: str, run: int, attempt: str) -> None:
    # One partition gives one file, which is there as a whole or not at all.
    row = spark.range(0, 1, 1, 1).select(
        F.lit(run).alias(RUN), F.lit(attempt).alias(ATTEMPT), F.current_timestamp().alias("at")
    )
    row.write.mode("append").parquet(posixpath.join(path, COMMITS))


def read_taken(spark: SparkSession, path: str, name: str, schema: str | StructType) -> DataFrame:
    """Rows that complete calls wrote under ``name``, with the call's number as ``run``; ``schema`` is without it."""
    empty = spark.createDataFrame([], schema)
    found = sinks.read_parquet_if_exists(spark, posixpath.join(path, name))
    if found is None:
        return empty.withColumn(RUN, F.lit(0))
    # There is one commit per call, so this side stays small and Spark reads only committed folders.
    counted = found.join(F.broadcast(commits(spark, path)), [RUN, ATTEMPT])
    return counted.select(*empty.columns, F.col(RUN).cast("int").alias(RUN))


def taken_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """The files taken for ``feed``: file_name, landed_at and run."""
    return read_taken(spark, path, f"{feed}_files", "file_name string, landed_at timestamp")


def take(
    spark: SparkSession,
    feeds: Mapping[str, Feed],
    path: str,
    cutoff: dt.datetime | None = None,
    since: dt.datetime | None = None,
) -> Taken:
    """Add to the tables below ``path`` the files landed from ``since`` up to ``cutoff`` (all when None) not yet taken.

    What was taken decides what is new, however old it is.  New files are found
    from file names and landing times only; then just the lines landed since the
    first new file are read, which lets Parquet statistics and landing-day
    partitions skip older ones.  Returns the number of the call, from 1, and how
    many files it took.
    """
    run = 1 + (commits(spark, path).agg(F.max(RUN)).first()[0] or 0)
    attempt, total = uuid.uuid4().hex, 0
    for name, feed in feeds.items():
        files = feed.lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
        if cutoff is not None:
            files = files.where(F.col("landed_at") <= F.lit(cutoff))
        if since is not None:
            files = files.where(F.col("landed_at") >= F.lit(since))
        files = files.join(taken_files(spark, path, name).select("file_name"), "file_name", "left_anti")
        files = session.checkpointed(files)
        n, first = files.agg(F.count("*"), F.min("landed_at")).first()
        if n:
            near = feed.lines.where(F.col("landed_at") >= F.lit(first))
            names = files.select("file_name")
            batch = near.join(F.broadcast(names) if n <= FEW_FILES else names, "file_name", "left_semi")
            _store(feed.transform(batch), path, name, run, attempt)
            _store(files, path, f"{name}_files", run, attempt)
            total += n
    _commit(spark, path, run, attempt)
    log.info("call %s took %s files", run, total)
    return Taken(run, total)


def landing_midpoint(lines: DataFrame) -> dt.datetime | None:
    """The instant halfway between the first and last landing, to split a backfill in two runs."""
    lo, hi = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    if lo is None:
        return None
    return lo + (hi - lo) / 2
