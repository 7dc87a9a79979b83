"""A keyed Parquet table that takes upserts, newest version winning.

The first merge becomes the base, sorted by key.  Each later one appends the newest
row per key of its batch, so it costs what the batch costs.  Reading picks the newest
version of each key over the base and the merges since.  Now and then these are
compacted into a new base, after which only later merges are read beside it.

The smallest and greatest key of each file of the base are noted, so that
``rows_for`` opens only files that can hold the keys it looks for.

Bases and merges are written to a fixed number of places in turn, each overwriting
the oldest.  So the table needs a bounded multiple of its size however long it is
kept, and a reader that has begun can finish while up to ``BASES_KEPT - 1`` new bases
are made.

Merging the same rows twice changes nothing, and the result does not depend on
how rows are split into batches or in which order batches arrive.  A merge that
stopped half-way is repeated under its number and replaces what it left.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from feedyard.operators.versions import latest
from feedyard.sources import sinks

MERGE, PLACE = "merge", "place"
#: Merges that readers take in beside the base before the next merge compacts them.
COMPACT_AFTER = 50
#: Bases and merges that exist at a time.
BASES_KEPT = 4
MERGES_KEPT = BASES_KEPT * COMPACT_AFTER
#: Rows of the base in one file, and so in one range of keys.
ROWS_PER_FILE = 1_000_000
#: Above this many keys nearly every file can hold one, so ranges are not compared.
MANY_KEYS = 100_000


class UpsertTable:
    """Rows by ``key``; of several versions the one with the greatest ``order`` counts.

    ``schema`` is that of the rows.  ``merges``, ``bases`` and their records live below ``path``.
    """

    def __init__(self, path: str, key: str | list[str], order: str, schema: StructType):
        self.path = path
        self.keys = [key] if isinstance(key, str) else list(key)
        self.order = order
        self.schema = schema
        self.merges = posixpath.join(path, "merges")
        self.done = posixpath.join(path, "merged")
        self.bases = posixpath.join(path, "bases")
        self.ranges = posixpath.join(path, "ranges")
        self.compacted = posixpath.join(path, "compacted")

    def _last_merge(self, spark: SparkSession) -> int:
        last = sinks.read_parquet(spark, self.done, f"{MERGE} int").agg(F.max(MERGE)).first()[0]
        return -1 if last is None else last

    def _last_base(self, spark: SparkSession) -> tuple[int, int]:
        """Number of the last base, and the last merge that it holds; -1 if there is none."""
        rows = sinks.read_parquet(spark, self.compacted, f"base int, {MERGE} int")
        last = rows.agg(F.max(F.struct("base", MERGE))).first()[0]
        return (-1, -1) if last is None else tuple(last)

    def holds(self, spark: SparkSession, number: int) -> bool:
        """True once merge ``number`` counts."""
        return number <= max(self._last_merge(spark), self._last_base(spark)[1])

    def merge(self, updates: DataFrame, number: int | None = None) -> None:
        """Upsert ``updates``; ``number`` names the merge where it may be repeated, as a stream's batch is."""
        spark = updates.sparkSession
        last, (base, upto) = self._last_merge(spark), self._last_base(spark)
        number = last + 1 if number is None else number
        newest = latest(updates.select(*self.schema.names), self.keys, self.order)
        if base < 0:
            self._write_base(newest, 0, number)
        else:
            if number - upto > COMPACT_AFTER:
                self.compact(spark)
            rows = newest.withColumn(MERGE, F.lit(number))
            sinks.replace_partition(rows, self.merges, PLACE, number % MERGES_KEPT)
        if number > last:
            row = spark.range(0, 1, 1, 1).select(F.lit(number).alias(MERGE))
            sinks.replace_partition(row, self.done, PLACE, number % MERGES_KEPT)

    def compact(self, spark: SparkSession) -> None:
        """Write the current rows as a new base in the place of the oldest."""
        base, _ = self._last_base(spark)
        self._write_base(self.read(spark), base + 1, self._last_merge(spark))

    def _write_base(self, rows: DataFrame, base: int, upto: int) -> None:
        spark, place = rows.sparkSession, base % BASES_KEPT
        folder = sinks.partition_folder(self.bases, PLACE, place)
        rows.sort(*self.keys).write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)
        key = F.col(self.keys[0])
        files = spark.read.schema(self.schema).parquet(folder).groupBy(F.col("_metadata.file_name").alias("file"))
        ranges = files.agg(F.min(key).alias("least"), F.max(key).alias("greatest"))
        sinks.replace_partition(ranges, self.ranges, PLACE, place)
        row = spark.range(0, 1, 1, 1).select(F.lit(base).alias("base"), F.lit(upto).alias(MERGE))
        sinks.replace_partition(row, self.compacted, PLACE, place)

    def _base_files(self, spark: SparkSession, place: int, keys: DataFrame) -> list[str]:
        """Files of the base whose range holds any of ``keys``."""
        wanted = keys.select(F.col(self.keys[0]).alias("_key")).where("_key is not null").distinct()
        folder = sinks.partition_folder(self.bases, PLACE, place)
        if wanted.limit(MANY_KEYS + 1).count() > MANY_KEYS:
            return [folder]
        ranges = spark.read.parquet(sinks.partition_folder(self.ranges, PLACE, place))
        holding = ranges.join(wanted, F.col("_key").between(F.col("least"), F.col("greatest")), "left_semi")
        return [posixpath.join(folder, row["file"]) for row in holding.select("file").collect()]

    def _versions(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """Rows of the base and of the merges since; with ``keys``, only of files that can hold one of them."""
        base, upto = self._last_base(spark)
        rows = spark.createDataFrame([], self.schema)
        if base >= 0:
            place = base % BASES_KEPT
            whole = [sinks.partition_folder(self.bases, PLACE, place)]
            if files := whole if keys is None else self._base_files(spark, place, keys):
                rows = spark.read.schema(self.schema).parquet(*files)
        last = self._last_merge(spark)
        if last > upto:
            # Other places may be overwritten while these rows are read.
            places = sorted({number % MERGES_KEPT for number in range(max(upto + 1, last + 1 - MERGES_KEPT), last + 1)})
            merged = spark.read.schema(StructType([*self.schema.fields, StructField(MERGE, IntegerType())])).parquet(self.merges)
            rows = rows.unionByName(merged.where(F.col(PLACE).isin(places) & (F.col(MERGE) > upto)).select(*self.schema.names))
        return rows

    def read(self, spark: SparkSession, columns: list[str] | None = None) -> DataFrame:
        """The current row of every key; empty before the first merge."""
        rows = latest(self._versions(spark), self.keys, self.order)
        return rows.select(*columns) if columns else rows

    def rows_for(self, spark: SparkSession, keys: DataFrame) -> DataFrame:
        """Current rows of the given keys; ``keys`` is read more than once, so pass a stored or cheap one."""
        wanted = self._versions(spark, keys).join(keys.select(*self.keys).distinct(), self.keys, "left_semi")
        return latest(wanted.select(*self.schema.names), self.keys, self.order)
