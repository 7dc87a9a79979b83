"""Nearest vectors by a permutation index.

A vector is represented by its nearest pivots in order.  Vectors that are close
see the pivots in a similar order, so each is posted in the file of its nearest
pivot, and a query reads the files of its own nearest ones.  The footrule
distance, the sum of how far each pivot stands apart in the two orders, ranks
what it meets there, and true distances rank the candidates that remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.text import kept
from feedyard.sources.catalog import read_table

NEIGHBOURS = 10
#: Every how many ids a vector of the corpus is a query.
QUERY_STEP = 100


@dataclass(frozen=True)
class Index:
    """How vectors are represented and searched.

    pivots: vectors that others are measured by, a sample fixed by their values.
    order: nearest pivots that represent a vector.  probed: files that a query
    reads.  footrule: largest footrule distance of a candidate, as a share of the
    largest possible.  block: vectors or queries of a file handled at once.
    """

    pivots: int = 128
    order: int = 128
    probed: int = 112
    footrule: float = 0.35
    block: int = 2_048


def usable(vector: str = "vector") -> Column:
    """Whether a vector is not null, empty or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def places(orders: np.ndarray, pivots: int) -> np.ndarray:
    """Place of each pivot in each order; those not in it share the one after its last."""
    out = np.full((len(orders), pivots), orders.shape[1], np.int16)
    np.put_along_axis(out, orders, np.arange(orders.shape[1], dtype=np.int16)[None], axis=1)
    return out


def nearest(
    queries: tuple[np.ndarray, ...], vectors: tuple[np.ndarray, ...], k: int, pivots: int, footrule: float
) -> Iterator[tuple[int, int, float]]:
    """(query, vector, distance) of the ``k`` best candidates of each query; both have ids, values and orders."""
    ids, values, orders = vectors
    values, theirs = values.astype(np.float64), places(orders, pivots)
    # Two orders without a common pivot are farthest apart.
    limit = footrule * orders.shape[1] * (orders.shape[1] + 1)
    for query, value, own in zip(queries[0], queries[1].astype(np.float64), places(queries[2], pivots)):
        near = np.flatnonzero((np.abs(theirs - own).sum(axis=1) <= limit) & (ids != query))
        score = np.sqrt(((values[near] - value) ** 2).sum(axis=1))
        for i in np.lexsort((ids[near], score))[:k]:
            yield int(query), int(ids[near[i]]), float(score[i])


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, index: Index = Index()
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest ``vectors`` found for each of ``queries``, nearest first.

    Both have vec_id and vector, an array of numbers.  A query's own id is no
    candidate; of equal distances the smaller id comes first.  Vectors that are
    null, zero or not finite take no part, nor do those without an id or with
    another number of components than most (of numbers equally common, the smallest).  Of equal vectors only
    the ``k`` + 1 with the smallest ids can be found, so only they are posted.
    A query that finds fewer than ``k`` reads all files instead.
    """
    good = vectors.where(usable() & F.col("vec_id").isNotNull()).select("vec_id", F.col("vector").cast("array<double>"))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    posted = good.distinct().withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1)
    posted = kept(posted, "vectors")
    sizes = posted.groupBy(F.size("vector").alias("size")).count()
    size = (sizes.orderBy(F.desc("count"), "size").first() or [1])[0]
    usual = posted.where((F.col("_copy") == 1) & (F.size("vector") == size))
    sample = usual.orderBy(F.xxhash64("vector"), "vec_id").limit(index.pivots).collect()
    pivots = np.array([row.vector for row in sample], np.float64).reshape(-1, size)
    order = min(index.order, len(pivots))

    @F.arrow_udf("array<int>")
    def ordered(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy().reshape(-1, size)
        apart = (pivots**2).sum(axis=1) - 2 * values @ pivots.T
        nearest_first = np.argsort(apart, axis=1, kind="stable")[:, :order].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * order, pa.int32()), nearest_first.ravel())

    def represented(rows: DataFrame) -> DataFrame:
        return rows.where(F.size("vector") == size).withColumn("pivots", ordered("vector"))

    files = kept(_blocks(represented(posted).withColumn("file", F.get("pivots", 0)), index.block), "vector_files")
    asked = queries.where(usable() & F.col("vec_id").isNotNull())
    asked = kept(represented(asked.select("vec_id", F.col("vector").cast("array<double>")).distinct()), "queries")

    def search(questions: DataFrame, read: Column, footrule: float) -> DataFrame:
        groups = _blocks(questions.withColumn("file", F.explode(read)), index.block)
        # A question stands in each file it reads, so all of them are far more than Spark expects: never broadcast.
        groups = groups.withColumnsRenamed({"_block": "_asked", "rows": "questions"}).hint("merge")
        pairs = files.join(groups, "file")
        found = pairs.select(F.explode(_search("questions", "rows", k, len(pivots), footrule)).alias("_f")).select("_f.*")
        best = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    first = kept(search(asked, F.slice("pivots", 1, index.probed), index.footrule), "neighbours")
    full = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = asked.join(full, "vec_id", "left_anti")
    found = first
    if not short.isEmpty():
        every = F.sequence(F.lit(0), F.lit(max(len(pivots) - 1, 0)))
        found = first.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(
            search(short, every, 1.0)
        )
    return found.select("query_id", "rank", "vec_id", "score")


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows (vec_id, vector, pivots, file) gathered by file, in blocks of about ``size``."""
    blocks = rows.groupBy("file").agg(F.ceil(F.count("*") / size).alias("_blocks"))
    placed = rows.join(F.broadcast(blocks), "file").withColumn("_block", F.pmod(F.xxhash64("vec_id"), "_blocks"))
    return placed.groupBy("file", "_block").agg(F.collect_list(F.struct("vec_id", "vector", "pivots")).alias("rows"))


def _search(questions: str, rows: str, k: int, pivots: int, footrule: float) -> Column:
    def columns(group: pa.ListScalar) -> tuple[np.ndarray, ...]:
        ids, values, orders = group.values.flatten()
        return (
            ids.to_numpy(),
            values.flatten().to_numpy().reshape(len(ids), -1),
            orders.flatten().to_numpy().reshape(len(ids), -1),
        )

    @F.arrow_udf("array<struct<query_id:bigint,vec_id:bigint,score:double>>")
    def search(asked: pa.Array, posted: pa.Array) -> pa.Array:
        kind = pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        found = (
            [{"query_id": q, "vec_id": v, "score": s} for q, v, s in nearest(columns(a), columns(p), k, pivots, footrule)]
            for a, p in zip(asked, posted)
        )
        return pa.array(found, pa.list_(kind))

    return search(questions, rows)


def corpus_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
