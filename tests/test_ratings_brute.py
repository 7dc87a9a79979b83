"""Ratings jobs against the plain-Python rules in tests/brute.py (csv module), on real and odd tables."""

from collections import defaultdict

import pytest

from feedyard.plans import ratings, streams
from tests import brute
from tests.oracle import assert_same_bag


@pytest.fixture(params=["sf0.01", "odd", "sf0.1"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _well_formed(data_dir):
    return [
        (f, no, brute.nz(v["brand"]), brute.nz(v["model"]), brute.score(v["absorption_rate"]), brute.score(v["comfort"]))
        for f, no, v, n in brute.bound_lines(data_dir)
        if brute.well_formed(v, n)
    ]


def test_csv_header_scan(spark, data_dir):
    want = [(f, no, *[None if v[c] in (None, "") else v[c] for c in brute.NAMES]) for f, no, v, _ in brute.bound_lines(data_dir)]
    assert_same_bag(ratings.csv_header_scan(spark, data_dir).collect(), want)


def test_csv_typed_scan(spark, data_dir):
    want = [
        (f, no, brute.nz(v["brand"]) if v["brand"] is not None else None, brute.nz(v["model"]) if v["model"] is not None else None,
         brute.score(v["absorption_rate"]), brute.score(v["comfort"]))
        for f, no, v, _ in brute.bound_lines(data_dir, ordered_only=True)
    ]
    assert_same_bag(ratings.csv_typed_scan(spark, data_dir).collect(), want)


def test_csv_drop_malformed(spark, data_dir):
    assert_same_bag(ratings.csv_drop_malformed(spark, data_dir).collect(), _well_formed(data_dir))


def test_same_lines_survive_any_projection(spark, data_dir):
    df = ratings.csv_drop_malformed(spark, data_dir)
    n = len(_well_formed(data_dir))
    assert df.count() == n and df.select("brand").count() == n and df.select("comfort").collect().__len__() == n


def test_clean_ratings(spark, data_dir):
    want = {
        (b, m, a, "sufficient" if (4 if c is None else c) > 3 else "insufficient")
        for _, _, b, m, a, c in _well_formed(data_dir)
    }
    assert_same_bag(ratings.clean_ratings(spark, data_dir).collect(), list(want))


def test_ratings_by_brand(spark, data_dir):
    g = defaultdict(list)
    for _, _, b, _, a, c in _well_formed(data_dir):
        g[b].append((a, c))
    want = []
    for b, xs in g.items():
        a = [x for x, _ in xs if x is not None]
        c = [y for _, y in xs if y is not None]
        want.append((b, len(xs), sum(a) / len(a) if a else None, sum(c) / len(c) if c else None))
    assert_same_bag(ratings.ratings_by_brand(spark, data_dir).collect(), want)


def test_ratings_header_check(spark, data_dir):
    want = []
    for f, lines in brute.rating_files(data_dir).items():
        names = brute.header_of(lines)
        header = brute.strip_cr(lines[1]) if 1 in lines else None
        status = "ok" if names == brute.NAMES else "reordered" if names and sorted(names) == sorted(brute.NAMES) else "invalid"
        want.append((f, header, status, header == "brand,model,absorption_rate,comfort"))
    assert_same_bag(ratings.ratings_header_check(spark, data_dir).collect(), want)


def test_ratings_not_null_check(spark, data_dir):
    want = []
    for f, no, v, _ in brute.bound_lines(data_dir):
        missing = tuple(c for c in ("brand", "model") if v[c] in (None, ""))
        if missing:
            want.append((f, no, missing))
    assert_same_bag(ratings.ratings_not_null_check(spark, data_dir).collect(), want)


def test_incremental_ingest_holds_each_line_once(spark, data_dir):
    assert_same_bag(ratings.incremental_ratings_ingest(spark, data_dir).collect(), _well_formed(data_dir))


def test_streaming_clean_holds_each_line_once(spark, data_dir):
    assert_same_bag(streams.streaming_ratings_clean(spark, data_dir).collect(), _well_formed(data_dir))


def test_ratings_coverage(spark, data_dir):
    from collections import Counter

    rated = Counter((b, m) for _, _, b, m, _, _ in _well_formed(data_dir))
    offered = Counter()
    for _, rec in brute.product_lines(data_dir):
        t = brute.typed(rec)
        if not brute.violations(rec) and t[0] is not None and t[1] is not None:
            offered[(t[0], t[1])] += 1
    want = [(b, m, rated[(b, m)], offered[(b, m)]) for (b, m) in set(rated) | set(offered)]
    assert_same_bag(ratings.ratings_coverage(spark, data_dir).collect(), want)
