"""Shards of made-up rows: whole, equal in size, and each a small copy of the mixture."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedyard.llm import sharding

SCHEMA = "doc_id long, text string, source string, _draw int, shard int"


def rows():
    hot = [(i, f"text {i}", "hot", 1, 1) for i in range(400)]
    copies = [(None, "same", None, 1, 1)] * 150
    return hot + copies + [(i % 50, "", f"s{i % 3}", 1, 1) for i in range(231)] + [(9, None, "s1", 1, 1)]


@pytest.mark.parametrize("shards", [1, 7, 8])
def test_every_shard_matches_the_mixture(spark, shards):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    out = sharding.interleaved(docs, ["doc_id", "text"], shards).select("_row.*", "_shard", "_slot").collect()
    assert Counter(tuple(r)[:5] for r in out) == Counter(rows())
    sizes = Counter(r["_shard"] for r in out)
    assert set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {k: sorted(r["_slot"] for r in out if r["_shard"] == k) for k in sizes} == {k: list(range(n)) for k, n in sizes.items()}
    for source, n in Counter(r[2] for r in rows()).items():
        held = [sum(r.source == source for r in out if r["_shard"] == k) for k in range(shards)]
        assert all(abs(h - n / shards) <= 2 for h in held)


def test_other_partitions_give_the_same_shards(spark):
    docs = spark.createDataFrame([(i, str(i), f"s{i % 3}", 0, 0) for i in range(300)], SCHEMA)
    one, two = (
        {r.id: (r.shard, r.slot) for r in sharding.interleaved(d, ["doc_id"]).select(F.col("_row.doc_id").alias("id"), F.col("_shard").alias("shard"), F.col("_slot").alias("slot")).collect()}
        for d in (docs.repartition(7), docs.coalesce(1))
    )
    assert one == two


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.createDataFrame(rows()[:3], SCHEMA)
    out = sharding.interleaved(docs, ["doc_id"]).collect()
    assert len({r["_shard"] for r in out}) == 3 and {r["_slot"] for r in out} == {0}
    assert sharding.interleaved(docs.limit(0), ["doc_id"]).count() == 0


def test_shard_files(spark, tmp_path):
    docs = spark.createDataFrame(rows(), SCHEMA).drop("shard")
    sharding.write_shards(docs, str(tmp_path / "out"), ["doc_id"], 4)
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert stored.count() == len(rows()) and stored.select("shard").distinct().count() == 4


def test_corpus_shards(spark, tmp_path):
    texts = ["é", None, "", "long " * 50_000]
    docs = spark.createDataFrame([(i, t, "s", 0, 0) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r for r in sharding.corpus_shards(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        assert (out[i].size, out[i].text_crc32, out[i].law, out[i].grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
