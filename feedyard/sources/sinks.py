"""Writers for published datasets.

* ``publish_parquet`` stores a new dataset and fails, writing nothing, if the
  path already exists (a rerun never silently doubles or replaces data).
* ``overwrite_partitions`` replaces the partitions present in the data
  (dynamic partition overwrite) and keeps all others.
* ``rewrite_partitions`` makes a given list of partitions hold exactly the
  rows of the data for them: present ones are overwritten dynamically, and a
  listed partition left with no rows is overwritten with an empty file, so a
  retried run of one period is safe and an emptied period is cleared.
* ``replace_partition`` overwrites one partition folder with Spark's
  ``mode("overwrite")``, empty or not.
* ``write_csv`` / ``read_csv`` share one option set, so NULL (nothing between
  commas) and the empty string (two quotes) stay distinct through a round trip,
  and any other text stays itself.

Nothing here deletes files itself: every replacement is a Spark overwrite.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

ROWS_PER_CSV_FILE = 1_000_000


def publish_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet dataset; raises if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet dataset at ``path``; an empty one with ``schema`` when no rows have been written there yet."""
    found = read_parquet_if_exists(spark, path)
    return spark.createDataFrame([], schema) if found is None else found


def partition_folder(path: str, partition_col: str, value) -> str:
    """The folder of partition ``partition_col=value`` below ``path``."""
    return posixpath.join(path, f"{partition_col}={value}")


def replace_partition(rows: DataFrame, path: str, partition_col: str, value, fmt: str = "parquet") -> None:
    """Overwrite the folder of partition ``partition_col=value`` with ``rows``.

    ``rows`` must not hold the partition column.  With no rows the partition
    is left empty, which clears it for readers of the table.
    """
    rows.write.mode("overwrite").format(fmt).save(partition_folder(path, partition_col, value))


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Replace the partitions of ``partition_col`` that ``df`` holds; keep all others."""
    # Rebalance on the partition column: each partition value is written by one
    # task (few files), and adaptive execution still splits a skewed value.
    (
        df.hint("rebalance", partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )


def rewrite_partitions(df: DataFrame, path: str, partition_col: str, values: list, fmt: str = "parquet") -> None:
    """Make partitions ``values`` hold exactly ``df``'s rows for them; other partitions stay as they were.

    ``df`` is read twice (for the partitions it holds, then for the write), so
    pass a checkpointed or cheap DataFrame.
    """
    # Values compare as their folder text, so a date and its ISO text name the same partition.
    texts = sorted({str(v) for v in values})
    rows = df.where(F.col(partition_col).cast("string").isin(*texts))
    present = {str(r[0]) for r in rows.select(partition_col).distinct().collect()}
    if present:
        overwrite_partitions(rows, path, partition_col, fmt)
    empty = rows.drop(partition_col).where(F.lit(False))
    for text in texts:
        if text not in present:
            replace_partition(empty, path, partition_col, text, fmt)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Land ``df`` as CSV files with a header line; NULL is written distinctly from ''.

    Text may hold line breaks, so a file is read by one task; its rows are
    limited for that, not those of the dataset.
    """
    df.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_CSV_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV landed by ``write_csv`` under a declared schema; the header must match it."""
    return (
        spark.read.options(**CSV_OPTIONS)
        # What the reader puts for nothing between commas, before it makes that null, must be no text of the data.
        .option("nullValue", uuid.uuid4().hex)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
