"""Neighbours agree with a search of all vectors, nearly always."""

import numpy as np

from feedyard.llm import neighbours


def plain(vectors, query_id, k):
    own = np.array(vectors[query_id])
    near = sorted((float(np.sqrt(((np.array(v) - own) ** 2).sum())), i) for i, v in vectors.items() if i != query_id)
    return near[:k]


def test_recall_of_clustered_vectors(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 24))
    vectors = {i: (centres[i % 20] + 0.4 * random.normal(size=24)).tolist() for i in range(1500)}
    vectors |= {i: vectors[7] for i in range(2000, 2300)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<double>")
    queries = df.where("vec_id % 50 = 0")
    found = neighbours.nearest_neighbours(df, queries).collect()
    right = 0
    for query in {r.query_id for r in found}:
        got = [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        want = plain(vectors, query, 10)
        assert got == sorted(got) and len(got) == 10
        right += len({i for _, i in got} & {i for _, i in want})
    assert len(found) == 10 * queries.count() and right >= 0.9 * len(found)


def test_odd_vectors_and_few_of_them(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [nan, 1.0]),
            (8, [inf, 1.0]), (None, [1.0, 1.0]), (1, [1.0, 0.0]), (9, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in neighbours.nearest_neighbours(df, df).collect())
    far = 5**0.5
    assert found == [(1, 1, 2, 0.0), (1, 2, 3, far), (2, 1, 1, 0.0), (2, 2, 3, far), (3, 1, 1, far), (3, 2, 2, far)]
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
    assert neighbours.nearest_neighbours(df.limit(0), df).count() == 0


def test_a_vector_of_another_length_changes_nothing(spark):
    rows = [(i, [float(i % 17), float(i % 23), 1.0]) for i in range(1, 60)]
    schema = "vec_id long, vector array<double>"
    usual = spark.createDataFrame(rows, schema)
    odd = usual.union(spark.createDataFrame([(100, [5.0]), (200, [1.0, 2.0])], schema))
    one, two = (sorted(neighbours.nearest_neighbours(v, v.where("vec_id % 10 = 0"), 3).collect()) for v in (usual, odd))
    assert one == two and len(one) == 15


def test_questions_do_not_pass_through_the_driver(spark):
    values = np.random.default_rng(3).normal(size=(600, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<double>")
    most = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(most)
    spark.conf.set(most, "4m")
    try:
        assert neighbours.nearest_neighbours(df, df).count() == 6000
    finally:
        spark.conf.set(most, before)
