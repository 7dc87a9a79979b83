"""Mixing sources to target weights by repeating documents.

Words are summed per source.  Each source gets a share of the mix by its
weight, up to a limit on how often its text may repeat.  A source's rate is its
share over its words: a document is taken floor(rate) times, and once more with
a probability equal to the rest, drawn from a hash of its id, so that reruns
take the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.text import documents, kept, word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 20_240_601


def source_targets(
    sized: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
) -> DataFrame:
    """Per source of ``sized`` (source, size): source_size and the words it should get, target.

    Sources take the ``weights`` in turn, in code-point order with null last.
    All targets add up to ``share`` of all words.  None exceeds ``most`` times
    its source; what is over goes to the others by weight, until none exceeds.
    Sources without words get 0.  The windows hold one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    # A level of words per unit of weight fills sources one after the other: the
    # one with the fewest words per weight is full first.  The level that spends
    # the whole mix is the highest of those found with the first k sources full.
    full = most * F.col("source_size")
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    mix = share * F.sum("source_size").over(everything)
    left = mix - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(after))
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least(full, level * F.col("weight"))).select(
        "source", "source_size", "target"
    )


def with_copies(sized: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Rows of ``sized`` (doc_id, source, ...) with their source's target and how many copies to take.

    Rows with an equal doc_id and source share their fate; so do all without an id.
    """
    targets = targets.select(F.struct("source", "source_size", "target").alias("_mix"))
    rate = F.when(F.col("_mix.source_size") > 0, F.col("_mix.target") / F.col("_mix.source_size")).otherwise(0.0)
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) * F.lit(2.0**-53)
    copies = F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")
    return sized.join(targets, F.col("source").eqNullSafe(F.col("_mix.source"))).withColumn("_copies", copies)


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source: how many words of each the mix takes."""
    sizes = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = kept(sizes, "corpus_sizes")
    mixed = with_copies(sized, kept(source_targets(sized), "mixing_targets"))
    return mixed.select(
        "doc_id", "size", "_mix.source_size", "_mix.target", (F.col("size") * F.col("_copies")).alias("taken")
    )


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: each document as often as the mix takes it, columns unchanged."""
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    targets = kept(source_targets(sizes), "mixing_targets")
    rows = with_copies(docs.select("doc_id", "source", F.struct("*").alias("_row")), targets)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))
    return rows.where("_copies > 0").select("_row", copies.alias("_copy")).select("_row.*")
