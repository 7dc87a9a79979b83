"""Bag comparison and latest-version picks against Python on random rows (made up for the test)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedyard.operators.compare import bag_difference
from feedyard.operators.versions import latest

cell = st.one_of(st.none(), st.integers(0, 3))
rows = st.lists(st.tuples(cell, st.one_of(st.none(), st.sampled_from(["a", "b", ""]))), max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows, rows)
def test_bag_difference_matches_counters(spark, left, right):
    schema = "x int, y string"
    got = Counter()
    for r in bag_difference(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "l", "r").collect():
        got[(r["side"], r["x"], r["y"])] = r["copies"]
    lc, rc = Counter(left), Counter(right)
    want = Counter({("l", *k): n for k, n in (lc - rc).items()}) + Counter({("r", *k): n for k, n in (rc - lc).items()})
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1000)), min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1])))
def test_latest_keeps_the_greatest_order(spark, pairs):
    df = spark.createDataFrame([(k, t, f"v{k}-{t}") for k, t in pairs], "k int, t int, v string")
    got = {r["k"]: (r["t"], r["v"]) for r in latest(df, "k", "t").collect()}
    want = {}
    for k, t in pairs:
        if k not in want or t > want[k][0]:
            want[k] = (t, f"v{k}-{t}")
    assert got == want
