"""Ranked lexical search: the documents that match each of a set of items best.

Terms are runs of letters and digits.  Documents are reduced to the items' terms
once.  Then each task groups its documents by which of an item's terms they hold,
a mask of bits.  A mask has a highest possible score, so groups are scored from
the most promising down, until no further group can reach the item's best documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from feedyard.llm.text import documents, kept
from feedyard.sources.catalog import read_table

BEST = 10
#: Pairs of item and term that are searched for in one go; more are searched for in blocks.
BLOCK = 500_000
#: Documents scored first for an item; each further step scores twice as many.
FIRST_SCORED = 64

#: ASCII characters that are part of no term become spaces.
_SPACES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters, with A-Z as a-z; null has none."""
    return (text or "").encode().lower().translate(_SPACES).split()


@F.arrow_udf(ArrayType(BinaryType()))
def distinct_terms(texts: pa.Array) -> pa.Array:
    return pa.array((sorted(set(terms(text.as_py()))) for text in texts), pa.list_(pa.binary()))


def reduced(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs`` with any term: doc_id, n (its terms), and terms and times of those in ``numbers``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])

    @F.arrow_udf("struct<n:bigint,terms:array<int>,times:array<int>>")
    def reduce(texts: pa.Array) -> pa.Array:
        numbers, out = shared.value, []
        for text in texts:
            found = terms(text.as_py())
            times = Counter(map(numbers.get, found))
            times.pop(None, None)
            out.append({"n": len(found), "terms": list(times), "times": list(times.values())})
        return pa.array(out, kind)

    return docs.select("doc_id", reduce("text").alias("_found")).select("doc_id", "_found.*").where("n > 0")


class Postings:
    """Some documents with the terms they hold, each with its impact on a score before weighting."""

    def __init__(self, batch: pa.RecordBatch, documents: int, length: int):
        """``documents`` and ``length`` are the number of documents and of terms in the whole corpus."""
        self.ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        self.starts = batch.column("terms").offsets.to_numpy().astype(np.int64)
        self.terms = batch.column("terms").values.to_numpy()
        times = batch.column("times").values.to_numpy().astype(np.int64)
        norms = np.array([10 + 90 * n * documents // length for n in batch.column("n").to_pylist()], np.int64)
        self.doc = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        self.impact = 1_000_000_000 * times // (1000 * times + 8 * norms[self.doc])
        by_term = np.argsort(self.terms, kind="stable")
        self.held, first = np.unique(self.terms[by_term], return_index=True)
        self.bounds = np.append(first, len(by_term))
        self.docs_by_term = self.doc[by_term]
        self.highest = np.maximum.reduceat(self.impact[by_term], first) if len(first) else first

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of ``docs``, with the weight of each term of the corpus in ``weights``."""
        sizes = np.diff(self.starts)[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[docs] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.terms[at]] * self.impact[at], ends - sizes)

    def promising(self, wanted: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents with any ``wanted`` term, and the highest score their mask allows, best first."""
        at = np.searchsorted(self.held, wanted)
        at = at[self.held[np.minimum(at, len(self.held) - 1)] == wanted] if len(self.held) else at[:0]
        masks = np.zeros((len(at) // 64 + 1, len(self.ids)), np.uint64)
        for bit, term in enumerate(at):
            masks[bit // 64, self.docs_by_term[self.bounds[term] : self.bounds[term + 1]]] |= np.uint64(1 << bit % 64)
        docs = np.flatnonzero(masks.any(axis=0))
        order = docs[np.lexsort(masks[:, docs])]
        new = np.ones(len(order), bool)
        new[1:] = (masks[:, order[1:]] != masks[:, order[:-1]]).any(axis=0)
        distinct = masks[:, order[new]]
        highest = np.zeros(distinct.shape[1], np.int64)
        for bit, term in enumerate(at):
            has = (distinct[bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
            highest += has.astype(np.int64) * (weights[self.held[term]] * self.highest[term])
        bounds = highest[np.cumsum(new) - 1]
        best_first = np.argsort(-bounds, kind="stable")
        return order[best_first], bounds[best_first]


def best_of(postings: Postings, wanted: np.ndarray, weights: np.ndarray, best: list, most: int) -> list:
    """The ``most`` best of ``best`` (score negated, doc_id) and the documents in ``postings``."""
    docs, bounds = postings.promising(wanted, weights)
    start, step = 0, FIRST_SCORED
    while start < len(docs):
        least = -best[-1][0] if len(best) == most else 1
        # Equal scores go by id, so documents that may reach the last one's score count too.
        step = min(step, int(np.searchsorted(-bounds[start:], -least, "right")))
        if not step:
            break
        some = docs[start : start + step]
        scores = postings.scores(some, weights)
        good = scores >= least
        best = sorted(best + list(zip((-scores[good]).tolist(), postings.ids[some[good]].tolist())))[:most]
        start, step = start + step, 2 * step
    return best


def _search_block(docs: DataFrame, block: list, most: int) -> DataFrame:
    """Best documents for the items of ``block``, rows of (number, found terms)."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted({bytes(t) for _, found in block for t in found}))}
    rows = kept(reduced(docs, numbers), "documents_by_term")
    n_docs, length = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(numbers), 0, np.int64)
    for term, holding in rows.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    items = [(number, np.array(sorted(numbers[bytes(t)] for t in found), np.int32)) for number, found in block]
    shared = spark.sparkContext.broadcast((items, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, all_weights = shared.value
        best: dict[int, list] = {number: [] for number, _ in items}
        weights = np.zeros_like(all_weights)
        for batch in batches:
            postings = Postings(batch, n_docs, length)
            for number, wanted in items:
                weights[wanted] = all_weights[wanted]
                best[number] = best_of(postings, wanted, weights, best[number], most)
                weights[wanted] = 0
        found = [(number, doc, -score) for number, top in best.items() for score, doc in top]
        columns = [list(column) for column in zip(*found)] or [[], [], []]
        ids = pa.array([None if i == NO_ID else i for i in columns[1]], pa.int64())
        yield pa.record_batch([pa.array(columns[0], pa.int64()), ids, pa.array(columns[2], pa.int64())], ["item", "doc_id", "score"])

    return rows.mapInArrow(rank, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` documents of ``docs`` (doc_id, text) that score highest for each item (item_id, text).

    Returns item_id, rank from 1, doc_id and score; equal scores go by doc_id, a
    null one last.  Documents without a common term, or with score 0, are not
    found.  Rows with one item_id are one item with the terms of all; a null
    item_id is one too.  Items are searched for in blocks of a limited number of
    terms, so that a block fits a broadcast whatever the number of items.
    """
    by_item = items.select("item_id", F.explode(distinct_terms("text")).alias("term")).distinct()
    sets = by_item.groupBy("item_id").agg(F.collect_list("term").alias("found"))
    sets = kept(sets.withColumn("item", F.monotonically_increasing_id()), "search_items")
    blocks = 1 + (sets.agg(F.sum(F.size("found"))).first()[0] or 0) // BLOCK
    found = None
    for number in range(blocks):
        block = sets.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).select("item", "found").collect()
        part = _search_block(docs, [tuple(row) for row in block], most)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(sets.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def corpus_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents for the text of each benchmark item, to find where it may have leaked into the corpus."""
    return search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
