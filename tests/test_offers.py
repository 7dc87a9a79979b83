"""Offers, sales and shop listings over time against SQL and plain Python over the same tables."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from feedyard.plans import lake, offers
from tests import brute
from tests.oracle import assert_same_bag, duck


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize(
    "job,sql",
    [(offers.brand_revenue_in_euros, offers.BRAND_REVENUE_IN_EUROS_SQL), (offers.campaign_sales, offers.CAMPAIGN_SALES_SQL)],
    ids=["brand_revenue_in_euros", "campaign_sales"],
)
def test_sales(spark, data_dir, job, sql):
    got, want = sorted(map(tuple, job(spark, data_dir).collect())), sorted(duck(sql, data_dir))
    assert len(got) == len(want) > 0
    for row, expected in zip(got, want):
        assert list(row) == [pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in expected]


def complete(data_dir):
    names = ["brand", "countrycode", "currency", "date", "model", "price", "quantity", "store_name"]
    for row, record in brute.product_lines(data_dir):
        if not brute.violations(record) and all(record.get(n) is not None for n in names):
            record = record | {"date": dt.date.fromisoformat(record["date"]), "quantity": int(record["quantity"])}
            yield row, record | {"price": float(record["price"])}


def test_cheapest_offers(spark, data_dir):
    shops = defaultdict(dict)
    for _, r in complete(data_dir):
        if r["price"] > 0:
            latest = shops[r["countrycode"], r["currency"], r["brand"], r["model"]]
            known = latest.get(r["store_name"], (dt.date.min, 0))
            piece = r["price"] / r["quantity"]
            if r["date"] > known[0] or (r["date"] == known[0] and piece < known[1]):
                latest[r["store_name"]] = (r["date"], piece)
    want = []
    for product, latest in shops.items():
        piece, name = min((piece, name) for name, (_, piece) in latest.items())
        want.append((*product, piece, name, latest[name][0], len(latest)))
    assert_same_bag(offers.cheapest_offers(spark, data_dir).collect(), want)


def test_offer_price_history(spark, data_dir):
    prices = defaultdict(dict)
    lines = spark.read.parquet(f"{data_dir}/product_messages.parquet").select("file_name", "line_no", "landed_at", "line_id")
    landings = {(r[0], r[1]): (r[2], r[3]) for r in lines.collect()}
    for row, r in complete(data_dir):
        key = (r["store_name"], r["countrycode"], r["currency"], r["brand"], r["model"], r["quantity"])
        landed = landings[row["file_name"], row["line_no"]]
        if r["date"] not in prices[key] or landed > prices[key][r["date"]][0]:
            prices[key][r["date"]] = (landed, r["price"])
    want = []
    for key, dates in prices.items():
        steps = []
        for date in sorted(dates):
            if not steps or steps[-1][1] != dates[date][1]:
                steps.append((date, dates[date][1]))
        ends = [date for date, _ in steps[1:]] + [None]
        want += [(*key, start, end, price) for (start, price), end in zip(steps, ends)]
    assert_same_bag(offers.offer_price_history(spark, data_dir).collect(), want)


def test_shop_listing_changes(spark, data_dir):
    listings = []
    for r in spark.read.parquet(f"{data_dir}/shop_listings.parquet").orderBy("requested_at", "listing_id").collect():
        try:
            names = json.loads(r.body or "")["shops"] if r.status_code == 200 else None
        except (ValueError, KeyError, TypeError):
            names = None
        if isinstance(names, list):
            listings.append((r, {n for n in names if isinstance(n, str)}))
    want = []
    for (before, old), (now, new) in zip(listings, listings[1:]):
        for name in old ^ new:
            change = "added" if name in new else "disappeared"
            want.append((now.listing_id, before.listing_id, now.requested_at, name, change))
    assert_same_bag(offers.shop_listing_changes(spark, data_dir).collect(), want)


def test_lake_takes_every_file_once(spark, data_dir):
    taken = lake.daily_lake_ingest(spark, data_dir).collect()
    assert len({(r.feed, r.file_name) for r in taken}) == len(taken)
    for feed, (table, transform, _) in lake.FEEDS.items():
        lines = spark.read.parquet(f"{data_dir}/{table}.parquet")
        assert {r.file_name for r in taken if r.feed == feed} == {r[0] for r in lines.select("file_name").distinct().collect()}
        assert sum(r.records for r in taken if r.feed == feed) == transform(lines).count()
    assert {r.run for r in taken} == {1, 2}
