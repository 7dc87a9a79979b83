"""Sharding by proportional stratified interleaving: every shard holds the corpus in small.

The rows of each source are shuffled by seeded draws and ranked.  A row's rank
over the size of its source says how far along its source it stands.  Sorted by
that fraction, any stretch of rows holds the sources in the proportions of the
whole, so the sorted rows are cut into shards of equal length.

Both sorts are distributed sorts, in which a source of any size spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.text import documents, kept

SHARDS = 8
SEED = 20_240_603
#: Bits of ``monotonically_increasing_id`` that number the rows of one partition.
ROW_BITS = 33


def numbered(rows: DataFrame, *order: str | Column) -> DataFrame:
    """``rows``, sorted by ``order`` over all partitions, with their place from 0 as ``_place``.

    Only one count per partition is summed up in a single task.
    """
    placed = kept(rows.sort(*order).withColumn("_row_id", F.monotonically_increasing_id()), "sorted_rows")
    partition = F.shiftright("_row_id", ROW_BITS).alias("_partition")
    earlier = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(partition).agg(F.count("*").alias("rows"))
    starts = starts.select("_partition", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_row_id").bitwiseAND((1 << ROW_BITS) - 1)
    joined = placed.withColumn("_partition", partition).join(starts, "_partition")
    return joined.withColumn("_place", place).drop("_partition", "_start", "_row_id")


def interleaved(docs: DataFrame, identity: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Rows of ``docs`` as struct ``_row`` with their ``_shard`` from 0 and gapless ``_slot`` in it, from 0.

    Shard sizes differ by one row at most, and so do, about, the rows that a
    source has in each.  Draws depend on ``identity``, the columns that tell rows
    apart, and ``seed``; a null source is a source.  Rows equal in all of these
    are spread like others, and no row is lost or repeated.
    """
    drawn = docs.select(
        F.struct("*").alias("_row"),
        F.col("source").alias("_source"),
        F.xxhash64(*identity, F.lit(seed)).alias("_draw"),
        # Tells equal rows apart, so that a sort can spread them.
        F.monotonically_increasing_id().alias("_copy"),
    )
    ranked = kept(numbered(drawn, "_source", "_draw", "_copy"), "ranked_rows")
    sources = ranked.groupBy(F.col("_source").alias("_name")).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_size")
    )
    fraction = (F.col("_place") - F.col("_first") + 0.5) / F.col("_size")
    along = ranked.join(sources, F.col("_source").eqNullSafe(F.col("_name"))).select(
        "_row", fraction.alias("_fraction"), "_draw", "_copy"
    )
    everything = docs.count()
    # Shard k starts at the first place that is at least k / shards of all rows.
    shard = F.expr(f"cast((_place * {shards}) div {max(everything, 1)} as int)")
    start = F.expr(f"(_shard * {everything} + {shards - 1}) div {shards}")
    cut = numbered(along, "_fraction", "_draw", "_copy").withColumn("_shard", shard)
    return cut.select("_row", "_shard", (F.col("_place") - start).alias("_slot"))


def write_shards(docs: DataFrame, path: str, identity: list[str], shards: int = SHARDS, seed: int = SEED) -> None:
    """Write ``docs`` as a new Parquet dataset with a folder ``shard=<k>`` for each shard, rows in slot order.

    A shard is written by as many tasks as it needs, in files that follow one another.
    """
    rows = interleaved(docs, identity, shards, seed).select("_row.*", F.col("_shard").alias("shard"), "_slot")
    rows.sort("shard", "_slot").drop("_slot").write.mode("errorifexists").partitionBy("shard").parquet(path)


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards of equal row counts that each match the mixture of sources.

    A null text has no bytes; empty tables give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return interleaved(sized, ["doc_id", "text_crc32"]).select(
        "_row.doc_id",
        "_row.size",
        "_row.text_crc32",
        F.lit("rows").alias("law"),
        F.col("_shard").alias("shard"),
        F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
