"""Shop API jobs against plain-Python rules over the recorded replies, on real and odd tables."""

import json
import math
import uuid
from collections import Counter, defaultdict

import pytest

from feedyard.plans import feed, shops
from tests import brute
from tests.oracle import assert_same_bag


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _ok_items(r):
    if r["status_code"] != 200:
        return None
    doc = brute.parse(r["body"])
    return doc["items"] if isinstance(doc, dict) and isinstance(doc.get("items"), list) else None


def _replies(data_dir):
    return brute.rows(data_dir, "shop_responses")


def _latest_ok(data_dir):
    best = {}
    for r in _replies(data_dir):
        items = _ok_items(r)
        if items is None:
            continue
        k = (r["requested_at"], r["response_id"])
        if r["shop_name"] not in best or k > best[r["shop_name"]][0]:
            best[r["shop_name"]] = (k, r, items)
    return best


def _listed(data_dir):
    ok = []
    for r in brute.rows(data_dir, "shop_listings"):
        doc = brute.parse(r["body"]) if r["status_code"] == 200 else None
        if isinstance(doc, dict) and isinstance(doc.get("shops"), list):
            ok.append((r, doc["shops"]))
    if not ok:
        return set()
    newest = max(r["requested_at"] for r, _ in ok)
    return {s for r, names in ok if r["requested_at"] == newest for s in names if isinstance(s, str)}


def _canon(v):
    def by_value(x):
        if isinstance(x, float) and x.is_integer():
            return int(x)
        if isinstance(x, dict):
            return {k: by_value(y) for k, y in x.items()}
        if isinstance(x, list):
            return [by_value(y) for y in x]
        return x

    return None if v is None else json.dumps(by_value(v), sort_keys=True)


def test_shop_items_flat(spark, data_dir):
    want = []
    for r in _replies(data_dir):
        items = _ok_items(r)
        for i, it in enumerate(items or []):
            want.append((r["response_id"], r["shop_name"], i, _canon(it)))
    got = [(r[0], r[1], r[2], _canon(json.loads(r[3]))) for r in shops.shop_items_flat(spark, data_dir).collect()]
    assert_same_bag(got, want)


def test_first_item_per_shop(spark, data_dir):
    want = [(s, r["response_id"], _canon(items[0]) if items else None) for s, (_, r, items) in _latest_ok(data_dir).items()]
    got = [(r[0], r[1], _canon(json.loads(r[2])) if r[2] else None) for r in shops.first_item_per_shop(spark, data_dir).collect()]
    assert_same_bag(got, want)


def test_listed_shops(spark, data_dir):
    want = []
    for r in brute.rows(data_dir, "shop_listings"):
        doc = brute.parse(r["body"]) if r["status_code"] == 200 else None
        if not (isinstance(doc, dict) and isinstance(doc.get("shops"), list)):
            continue
        names = doc["shops"]
        for s in {x for x in names if isinstance(x, str)}:
            want.append((r["listing_id"], r["requested_at"], s, names.index(s), names.count(s)))
    assert_same_bag(shops.listed_shops(spark, data_dir).collect(), want)


def test_rest_fanout_scan(spark, data_dir):
    best = {}
    for r in _replies(data_dir):
        if r["status_code"] == 200 and isinstance(brute.parse(r["body"]), dict):
            k = (r["requested_at"], r["response_id"])
            if r["shop_name"] not in best or k > best[r["shop_name"]][0]:
                best[r["shop_name"]] = (k, r)
    want = [(s, best[s][1]["response_id"], best[s][1]["body"]) if s in best else (s, None, None) for s in _listed(data_dir)]
    assert_same_bag(shops.rest_fanout_scan(spark, data_dir).collect(), want)


def test_shops_without_items(spark, data_dir):
    attempts, ok, full = Counter(), Counter(), Counter()
    for r in _replies(data_dir):
        attempts[r["shop_name"]] += 1
        items = _ok_items(r)
        if items is not None:
            ok[r["shop_name"]] += 1
            full[r["shop_name"]] += bool(items)
    want = [(s, "never_answered" if not ok[s] else "empty", attempts[s]) for s in _listed(data_dir) if not full[s]]
    assert_same_bag(shops.shops_without_items(spark, data_dir).collect(), want)


def _tapped(data_dir):
    listed = _listed(data_dir)
    for s, (_, r, items) in _latest_ok(data_dir).items():
        if s in listed:
            for i, it in enumerate(items):
                if isinstance(it, dict):
                    yield s, i, {**it, "store_name": s}


def test_shop_products_tap(spark, data_dir):
    want = [(s, i, _canon(rec)) for s, i, rec in _tapped(data_dir)]
    got = [(r[0], r[1], _canon(json.loads(r[2]))) for r in shops.shop_products_tap(spark, data_dir).collect()]
    assert_same_bag(got, want)


def test_ingest_clean_report(spark, data_dir):
    valid = {brute.typed(rec) for _, _, rec in _tapped(data_dir) if not brute.violations(rec)}
    groups = defaultdict(list)
    for t in valid:
        groups[t[0]].append(t[2])
    want = []
    for brand, prices in groups.items():
        p = [x for x in prices if x is not None]
        mean = sum(p) / len(p) if p else None
        sd = float("nan") if len(p) == 1 else (math.sqrt(sum((x - mean) ** 2 for x in p) / (len(p) - 1)) if p else None)
        want.append((brand, len(prices), mean, sd, max(p) if p else None))
    assert_same_bag(shops.ingest_clean_report(spark, data_dir).collect(), want)


def _api_rows(data_dir):
    for r in _replies(data_dir):
        for it in _ok_items(r) or []:
            if isinstance(it, dict):
                yield brute.typed({**it, "store_name": r["shop_name"]})


def test_append_shop_feeds(spark, data_dir):
    want = [("feed", *brute.typed(rec)) for _, rec in brute.product_lines(data_dir)]
    want += [("api", *t) for t in _api_rows(data_dir)]
    assert_same_bag(feed.append_shop_feeds(spark, data_dir).collect(), want)


def test_products_vs_api_diff(spark, data_dir):
    f = Counter(brute.typed(rec) for _, rec in brute.product_lines(data_dir))
    a = Counter(_api_rows(data_dir))
    want = [("feed_only", *k, n) for k, n in (f - a).items()] + [("api_only", *k, n) for k, n in (a - f).items()]
    assert_same_bag(feed.products_vs_api_diff(spark, data_dir).collect(), want)


@pytest.mark.parametrize("retries,delay", [(0, 0.0), (2, 30.0), (5, 3600.0)])
def test_fanout_with_retries_replays_calls_in_order(spark, data_dir, retries, delay):
    import datetime as dt

    calls = defaultdict(list)
    for r in _replies(data_dir):
        calls[r["shop_name"]].append(r)
    want = []
    for s in _listed(data_dir):
        cs = sorted(calls.get(s, []), key=lambda r: (r["requested_at"], r["response_id"]))
        row = (s, 0, False, None, None, None)
        prev, n = None, 0
        while n < retries + 1:
            nxt = next((c for c in cs if prev is None or (
                (c["requested_at"], c["response_id"]) > (prev["requested_at"], prev["response_id"])
                and c["requested_at"] - prev["requested_at"] >= dt.timedelta(seconds=delay))), None)
            if nxt is None:
                break
            n, prev = n + 1, nxt
            if _ok_items(nxt) is not None:
                row = (s, n, True, nxt["response_id"], nxt["requested_at"], nxt["body"])
                break
            row = (s, n, False, None, None, None)
        want.append(row)
    got = shops.fanout_with_retries(spark, data_dir, retries=retries, delay_seconds=delay).collect()
    assert_same_bag(got, want)


def test_live_tap_uses_one_request_per_listed_shop(spark, data_dir, tmp_path):
    # A fake transport answers from the recorded replies; the session's API key is made up for the test.
    from feedyard.sources.rest import HttpShopApi

    requests = tmp_path / "requests"
    requests.mkdir()
    best = {s: r["body"] for s, (_, r, _) in _latest_ok(data_dir).items()}

    def fake_get(url, timeout):
        from urllib.parse import unquote

        shop = unquote(url.rsplit("/", 1)[1])
        (requests / uuid.uuid4().hex).write_text(shop)
        return (200, best[shop]) if shop in best else (404, '{"error": "not found"}')

    api = HttpShopApi("http://api.example", api_key_env="TEST_SHOP_KEY", retries=0, delay=0.0, partitions=4, get=fake_get)
    tapped = shops.tapped_items(spark.read.parquet(f"{data_dir}/shop_listings.parquet"), api=api)
    rows = shops.shop_products_tap_job(tapped, str(tmp_path / "out")).collect()
    want = [(s, i, _canon(rec)) for s, i, rec in _tapped(data_dir)]
    assert_same_bag([(r[0], r[1], _canon(json.loads(r[2]))) for r in rows], want)
    assert all("made-up-key" not in str(r) for r in rows)
    asked = [path.read_text() for path in requests.iterdir()]
    assert asked and len(asked) == len(set(asked))
