"""Reports kept current: they equal full results, and read only what is new or differs."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from feedyard.operators import fingerprints, moments
from feedyard.operators.compare import bag_difference
from feedyard.plans import feed, kept, streams
from feedyard.sources.catalog import read_table
from feedyard.sources.rest import HttpShopApi
from feedyard.streaming import jobs
from tests import brute
from tests.oracle import assert_same_bag
from tests.test_streaming import _land

UTC = dt.timezone.utc


def test_parts_merge_into_the_statistics_of_all_rows(spark):
    """Values far from zero, groups of one value, of nulls only and without a name."""
    values = {"a": [1e9 + 1, 1e9 + 2, 1e9 + 4, None, 1e9 + 4], "b": [7.0], "c": [None, None], None: [1.0, 3.0]}
    rows = [(i % 3, key, v) for key, found in values.items() for i, v in enumerate(found)]
    parts = moments.moments(spark.createDataFrame(rows, "day int, key string, x double"), ["day", "key"], "x")
    got = {r.key: tuple(r)[1:] for r in moments.stats(parts, ["key"], "x").collect()}
    assert got["a"] == (1e9 + 2.75, pytest.approx(1.5, rel=1e-9), 1e9 + 4)
    assert got["b"][0] == 7 and math.isnan(got["b"][1]) and got["c"] == (None, None, None)
    assert got[None] == (2, pytest.approx(math.sqrt(2)), 3)


def test_stored_summaries_take_only_new_days(spark, tmp_path):
    schema = "recorded_at timestamp, country string, salary double"
    path = str(tmp_path / "summaries")

    def at(day, salary):
        return dt.datetime(2024, 1, day, 12, tzinfo=UTC), "NL", salary

    kept.keep_salary_summaries(spark.createDataFrame([at(1, 10.0), at(2, 20.0)], schema), path)
    # The first day is complete: its rows are not read again, which their absence shows.
    kept.keep_salary_summaries(spark.createDataFrame([at(2, 20.0), at(2, 30.0), at(3, 40.0)], schema), path)
    row = moments.stats(kept.salary_summaries(spark, path), ["country"], "salary").first()
    assert row.average_salary == 25 and row.highest_salary == 40


PURCHASE = "purchase_id long, recorded_at timestamp, purchased_at timestamp, quantity long, price double, currency string"


def purchase(key, recorded, day, quantity=1, price=2.0):
    bought = None if day is None else dt.datetime(2024, 1, day, tzinfo=UTC)
    return key, dt.datetime(2024, 2, recorded, tzinfo=UTC), bought, quantity, price, "EUR"


def test_corrections_move_between_days(spark, tmp_path):
    report = kept.DailyReport(str(tmp_path / "report"), spark.createDataFrame([], PURCHASE).schema)

    def add(number, *rows):
        report.add(spark.createDataFrame(list(rows), PURCHASE), number)
        return {r.day.day: tuple(r)[2:] for r in report.read(spark).collect()}

    assert add(0, purchase(1, 1, 1), purchase(2, 1, 1, None), purchase(3, 1, None)) == {1: (2, 1, 2.0)}
    assert add(1, purchase(1, 5, 2, 3)) == {1: (1, None, None), 2: (1, 3, 6.0)}
    # An older version, a repeated one and a repeated call change nothing.
    assert add(2, purchase(1, 3, 4), purchase(1, 5, 2, 3)) == {1: (1, None, None), 2: (1, 3, 6.0)}
    assert add(2, purchase(1, 3, 4)) == {1: (1, None, None), 2: (1, 3, 6.0)}
    assert add(3, purchase(2, 9, None), purchase(3, 9, 2)) == {2: (2, 4, 8.0)}


@pytest.mark.parametrize("first", [True, False])
def test_report_counts_once_when_a_call_stops_between_its_writes(spark, tmp_path, monkeypatch, first):
    report = kept.DailyReport(str(tmp_path / "report"), spark.createDataFrame([], PURCHASE).schema)
    if not first:
        report.add(spark.createDataFrame([purchase(1, 1, 1)], PURCHASE), 0)
    batch, number = spark.createDataFrame([purchase(1, 2, 2), purchase(2, 2, 2)], PURCHASE), int(not first)
    with monkeypatch.context() as stopped:
        stopped.setattr(report.versions, "merge", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            report.add(batch, number)
    report.add(batch, number)
    assert [tuple(r)[2:] for r in report.read(spark).collect()] == [(2, 2, 4.0)]


def test_only_ranges_that_differ_are_read(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else f"v{i % 5}", None) for i in range(2_000)]
    changed = [*rows[:500], (500, None, "v0"), *rows[501:], rows[3]]
    paths = [str(tmp_path / side) for side in ("old", "same", "new")]
    frames = [spark.createDataFrame(r, "id long, a string, b string") for r in (rows, rows[::-1], changed)]
    for frame, path in zip(frames, paths):
        fingerprints.publish(frame, path, ["id"], 64)
    old, same, new = paths
    assert fingerprints.differing_ranges(spark, old, same) == []
    assert fingerprints.difference(spark, old, same, "old", "new").count() == 0
    assert len(fingerprints.differing_ranges(spark, old, new)) == 2
    found = fingerprints.difference(spark, old, new, "old", "new")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(key_range") + plan.count("PartitionFilters: [key_range") == 2
    assert_same_bag(found.collect(), bag_difference(frames[0], frames[2], "old", "new").collect())


def test_values_that_move_to_another_column_are_a_difference(spark, tmp_path):
    left, right = str(tmp_path / "left"), str(tmp_path / "right")
    fingerprints.publish(spark.createDataFrame([(1, "x", None)], "id long, a string, b string"), left, ["id"], 4)
    fingerprints.publish(spark.createDataFrame([(1, None, "x")], "id long, a string, b string"), right, ["id"], 4)
    assert len(fingerprints.differing_ranges(spark, left, right)) == 1


def test_streamed_records_are_compared_with_earlier_files(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "product_messages")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for name in "abc":
        _land(lines.where("line_no % 3 > 0") if name == "a" else lines, landing, name)
        path = jobs.distinct_products(spark, jobs.landing_stream(spark, landing, lines.schema, 1), out)
    got = jobs.read_appended(spark, path, streams.ct.PRODUCTS.ddl())
    assert_same_bag(got.collect(), feed.product_records_dedup(spark, sf001).collect())


def test_shops_that_answered_are_not_asked_again(spark, tmp_path):
    asked, ready = tmp_path / "asked", tmp_path / "ready"
    asked.mkdir()

    def get(url, timeout):
        """Answers made up for the test: shop s3 fails the whole task until it is ready."""
        shop = url.rsplit("/", 1)[1]
        (asked / f"{shop}-{len(list(asked.glob(f'{shop}-*')))}").touch()
        if shop == "s3" and not ready.exists():
            raise SystemExit("lost")
        return 200, '{"items": ["é"]}'

    shops = spark.createDataFrame([(f"s{i}",) for i in range(6)], "shop_name string")
    api = HttpShopApi("http://a.b", api_key_env="TEST_SHOP_KEY", partitions=1, get=get, finished=str(tmp_path / "finished"))
    with pytest.raises(Exception):
        api.fetch_items(shops).collect()
    before = {p.name for p in asked.iterdir()}
    ready.touch()
    replies = api.fetch_items(shops).collect()
    assert Counter(r.body for r in replies) == {'{"items": ["é"]}': 6}
    assert {p.name[:2] for p in asked.iterdir() if p.name not in before} == {f"s{i}" for i in range(6)} - {n[:2] for n in before} | {"s3"}


@pytest.mark.parametrize("start", ["2023-09-04", "2024-01-01", "2024-06-03"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_forecast_is_near_what_was_bought(spark, data_root, sf, start):
    """Errors are compared with those of each brand's mean over the 28 days before."""
    begin = dt.date.fromisoformat(start)
    known, final = {}, {}
    for row in sorted(brute.rows(f"{data_root}/{sf}", "purchases"), key=lambda r: r["recorded_at"]):
        final[row["purchase_id"]] = row
        if row["recorded_at"].astimezone(UTC).date() < begin:
            known[row["purchase_id"]] = row

    def packs(versions):
        total = defaultdict(int)
        for row in versions.values():
            if row["purchased_at"] is not None:
                total[row["purchased_at"].astimezone(UTC).date(), row["brand"]] += row["quantity"] or 0
        return total

    bought, before = packs(final), packs(known)
    days = [begin + dt.timedelta(i) for i in range(28)]
    got = {(r.day, r.brand): r.packs for r in kept.demand_forecast(spark, f"{data_root}/{sf}", start).collect()}
    brands = {brand for _, brand in before}
    assert set(got) == {(day, brand) for day in days for brand in brands} and min(got.values()) >= 0
    plain = {b: sum(before.get((begin - dt.timedelta(i), b), 0) for i in range(1, 29)) / 28 for b in brands}
    error = sum((bought.get(key, 0) - value) ** 2 for key, value in got.items())
    assert error <= 1 + 1.05 * sum((bought.get((d, b), 0) - plain[b]) ** 2 for d in days for b in brands)
