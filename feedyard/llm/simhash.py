"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are compared exactly, all with all, in tiles of numpy exclusive-or
and bit counts.  A tile holds fingerprints with equal population counts in each
quarter.  Two fingerprints differ in at least as many bits as their counts do,
so tile pairs whose counts differ beyond the radius are never formed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from feedyard.llm.components import components
from feedyard.llm.text import documents, kept

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Most bits in which the fingerprints of near-duplicates differ.
RADIUS = 2
#: Parts of a fingerprint whose population counts tell tiles apart.
PARTS = 4
#: Fingerprints in a tile, about.
TILE = 2048
#: Rows of a tile compared at once, which keeps the work in the processor's cache.
STRIP = 128

#: For each byte, its bits as the eight bytes of an integer, to count bits of many hashes by adding.
_SPREAD = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")).view("<u8").ravel()


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text``: a bit is set if it is in over half of the hashes of its word shingles.

    A-Z count as a-z.  Repeated shingles count as often as they occur.  A text
    with fewer words is one shingle; one without any has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(shingle), HASH_SEED) for shingle in shingles], "<u8")
    spread = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    counts = np.add.reduceat(spread, range(0, len(hashes), 255), axis=0).view(np.uint8)
    bits = 2 * counts.reshape(-1, 64).sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


@F.arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array((fingerprint(text.as_py()) for text in texts), pa.int64())


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links between two tiles that connect all that links within ``radius`` connect.

    A search from each row in turn yields the links by which it first reaches
    others, so that there are fewer links than fingerprints, however alike they are.
    """
    near = np.empty((len(left), len(right)), bool)
    for at in range(0, len(left), STRIP):
        differing = (left[at : at + STRIP, None] ^ right).view(np.uint64)
        near[at : at + STRIP] = np.bitwise_count(differing) <= radius
    new_left, new_right = near.any(axis=1), near.any(axis=0)
    while new_left.any():
        rows, columns = [int(new_left.argmax())], []
        new_left[rows[0]] = False
        while rows or columns:
            if rows:
                i = rows.pop()
                found = np.flatnonzero(near[i] & new_right)
                new_right[found] = False
                columns += found.tolist()
                yield from ((int(left[i]), int(right[j])) for j in found)
            else:
                j = columns.pop()
                found = np.flatnonzero(near[:, j] & new_left)
                new_left[found] = False
                rows += found.tolist()
                yield from ((int(left[i]), int(right[j])) for i in found)


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect distinct ``prints`` (fingerprint) at most ``radius`` bits apart."""
    width = 64 // PARTS
    counts = [
        F.bit_count(F.shiftrightunsigned("fingerprint", width * part).bitwiseAND((1 << width) - 1))
        for part in range(PARTS)
    ]
    cell = sum((count * (width + 1) ** part for part, count in enumerate(counts)), start=F.lit(0))
    placed = prints.withColumn("cell", cell)
    slices = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("slices"))
    sliced = placed.join(slices, "cell").withColumn("slice", F.pmod(F.xxhash64("fingerprint"), "slices").cast("int"))
    by_tile = sliced.groupBy("cell", "slice").agg(
        F.first("slices").alias("slices"), F.collect_list("fingerprint").alias("prints")
    )
    tiles = kept(by_tile, "fingerprint_tiles")
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, s)) <= radius]
    offsets = sorted({sum(step * (width + 1) ** part for part, step in enumerate(s)) for s in steps})
    reach = F.explode(F.array(*[F.col("cell") + o for o in offsets if o >= 0]))
    near = tiles.select(
        reach.alias("near_cell"), "cell", F.col("slice").alias("own"), F.col("prints").alias("left")
    )
    cells = tiles.groupBy(F.col("cell").alias("near_cell")).agg(
        F.first("slices").alias("near_slices")
    )
    targets = near.join(cells, "near_cell").withColumn(
        "near_slice", F.explode(F.sequence(F.lit(0), F.col("near_slices") - 1))
    )
    other = tiles.select(
        F.col("cell").alias("near_cell"), F.col("slice").alias("near_slice"), F.col("prints").alias("right")
    )
    pairs = targets.join(other, ["near_cell", "near_slice"]).where("cell <> near_cell or own <= near_slice")

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def links(left: pa.Array, right: pa.Array) -> pa.Array:
        found = (
            [{"a": a, "b": b} for a, b in tile_links(x.values.to_numpy(), y.values.to_numpy(), radius) if a != b] for x, y in zip(left, right)
        )
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return pairs.select(F.explode(links("left", "right")).alias("link")).select("link.*")


def near_duplicates(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Texts link if their fingerprints differ in at most ``radius`` bits; null and
    wordless texts have fingerprint 0 and link like others.  ``component_id`` is
    the smallest doc_id reached over links, null if no document there has an id.
    """
    prints = kept(docs.select("doc_id", fingerprints("text").alias("fingerprint")), "fingerprints")
    by_print = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = components(near_links(by_print.select("fingerprint"), radius)).toDF("fingerprint", "component")
    grouped = by_print.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint: str) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, data_dir))
    return found.withColumn("fingerprint", hex_digits("fingerprint"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the document with the smallest id of each group of near-duplicates.

    Rows that repeat a doc_id are one document, of which one row stays.  Rows
    without an id can't be told apart and stay.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id is null"))
