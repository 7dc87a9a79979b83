"""Unit tests on small rows built here, odd cases included."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from feedyard.functions import csv_fields as cf
from feedyard.functions import json_values as jv
from feedyard.functions import periods
from feedyard.operators import contract as ct
from feedyard.operators import messages as msg
from feedyard.operators.aggregate import exact_sum
from feedyard.operators.compare import bag_difference, same_rows
from feedyard.operators import upsert
from feedyard.operators.upsert import UpsertTable
from feedyard.operators.versions import latest
from feedyard.plans import feed
from feedyard.sources import message_io, sinks
from feedyard.sources.rest import HttpShopApi, item_url


def _violations(spark, record_json):
    line = json.dumps({"type": "RECORD", "stream": "products", "record": "X"}).replace('"X"', record_json)
    df = spark.createDataFrame([(line,)], "line string")
    return msg.records(df).select(ct.violations(ct.PRODUCTS, F.col(msg.REC))).first()[0]


@pytest.mark.parametrize(
    "record,expected",
    [
        ('{"brand": "A", "quantity": 35.0, "date": "2024-02-29", "countrycode": "BE"}', []),
        ("{}", []),
        ('{"brand": null}', ["brand:type"]),
        ('{"price": "6,30"}', ["price:type"]),
        ('{"quantity": "35"}', ["quantity:type"]),
        ('{"quantity": 3.5}', ["quantity:type"]),
        ('{"quantity": 0}', ["quantity:minimum"]),
        ('{"quantity": -2}', ["quantity:minimum"]),
        ('{"date": "2024-02-30"}', ["date:format"]),
        ('{"date": "2024-2-3"}', ["date:format"]),
        ('{"date": "01/07/2023"}', ["date:format"]),
        ('{"date": "2024-01-01T10:00:00"}', ["date:format"]),
        ('{"date": 20240101}', ["date:type"]),
        ('{"countrycode": "be"}', ["countrycode:pattern"]),
        ('{"countrycode": "BEL"}', ["countrycode:pattern"]),
        ('{"countrycode": " BE"}', ["countrycode:pattern"]),
        ('{"countrycode": "BE\\n"}', ["countrycode:pattern"]),
        ('{"store_name": 5, "model": true}', ["model:type", "store_name:type"]),
        ('{"extra": [1, 2], "store": "x"}', []),
        ('{"quantity": 12345678901234567890123}', []),
        ('{"quantity": 1e3, "price": -2}', []),
        ('{"quantity": 1.5e0}', ["quantity:type"]),
        ('{"quantity": 9.223372036854778e+18}', []),
        ('{"quantity": 1e30}', []),
    ],
)
def test_contract_rules(spark, record, expected):
    assert _violations(spark, record) == expected


def test_unparsable_and_non_record_lines(spark):
    # Made-up feed lines: truncated, single-quoted, blank, array, other stream, record not an object.
    lines = [
        '{"type": "RECORD", "stream": "products", "record": {"brand": "A"',
        "{'type': 'RECORD'}",
        "",
        "[1, 2]",
        '{"type": "RECORD", "stream": "shops", "record": {"store_name": "S"}}',
        '{"type": "RECORD", "stream": "products", "record": "text"}',
        '{"type": "RECORD", "stream": "products", "record": {"brand": "B"}}',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = msg.parse_lines(df).select("is_object", "msg_type", "stream", F.col(msg.REC).isNotNull()).collect()
    assert [r[0] for r in parsed] == [False, False, False, False, True, True, True]
    assert msg.records(df).count() == 1


def test_contract_conflicts(spark):
    a = json.dumps({"type": "SCHEMA", "stream": "s", "schema": {"properties": {"x": {"type": "string"}}}, "key_properties": []})
    b = '{"key_properties": [], "schema": {"properties": {"x": {"type": "string"}}}, "stream": "s", "type": "SCHEMA"}'
    c = json.dumps({"type": "SCHEMA", "stream": "s", "schema": {"properties": {"x": {"type": "number"}}}, "key_properties": []})
    same = spark.createDataFrame([("f1", a), ("f2", b)], "file_name string, line string")
    assert msg.contract_conflicts(same).count() == 0
    diff = spark.createDataFrame([("f1", a), ("f2", c)], "file_name string, line string")
    assert [tuple(r) for r in msg.contract_conflicts(diff).collect()] == [("s", 2, 2)]
    with pytest.raises(msg.ConflictingContracts):
        msg.require_single_contract(diff, "s")
    # The same conflict with the type spelled through a JSON escape.
    escaped = c.replace('"SCHEMA"', '"\\u0053CHEMA"')
    assert "SCHEMA" not in escaped
    diff2 = spark.createDataFrame([("f1", a), ("f2", escaped)], "file_name string, line string")
    assert [tuple(r) for r in msg.contract_conflicts(diff2).collect()] == [("s", 2, 2)]


def test_csv_fields_and_scores(spark):
    # Made-up ratings lines for the test: quoted commas, doubled quotes, bad scores.
    rows = [('"Niño, Ltd",3m,2,4',), ('a,"say ""hi""",,x',), ("a,b,300,-128",), ("a,b, 4,+5",), ("a,b,0003,3.5",)]
    df = spark.createDataFrame(rows, "line string").select(cf.fields(F.col("line"), 4).alias("f"))
    got = [r[0]["values"] for r in df.collect()]
    assert got[0] == ["Niño, Ltd", "3m", "2", "4"]
    assert got[1] == ["a", 'say "hi"', None, "x"]
    scores = spark.createDataFrame([("300",), ("-128",), (" 4",), ("+5",), ("0003",), ("3.5",), ("x",), ("127",)], "s string")
    ok = [r[0] for r in scores.select(cf.is_tinyint_text(F.col("s"))).collect()]
    assert ok == [False, True, False, True, True, False, False, True]


def test_header_names(spark):
    df = spark.createDataFrame([("﻿Brand, Model ,ABSORPTION_RATE,comfort",)], "h string")
    assert df.select(cf.header_names(F.col("h"))).first()[0] == ["brand", "model", "absorption_rate", "comfort"]


def test_periods_at_boundaries(spark):
    ts = [
        dt.datetime(2024, 1, 1, 6, 59, 59),  # Monday before 07:00 -> previous week
        dt.datetime(2024, 1, 1, 7, 0, 0),  # Monday 07:00 starts a week
        dt.datetime(2024, 2, 1, 4, 59, 59),  # before 05:00 on the 1st -> period of Jan 31
        dt.datetime(2024, 2, 29, 5, 0, 0),  # leap day is odd
        dt.datetime(2024, 5, 1, 4, 0, 0),  # 30-day April: the 29th period lasts two days
        dt.datetime(2024, 4, 30, 23, 0, 0),
    ]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    out = df.select(
        periods.week_start_monday_0700("ts"), periods.odd_day_period_start("ts"), periods.utc_day("ts")
    ).collect()
    assert out[0][0] == dt.datetime(2023, 12, 25, 7) and out[1][0] == dt.datetime(2024, 1, 1, 7)
    assert out[2][1] == dt.datetime(2024, 1, 31, 5)
    assert out[3][1] == dt.datetime(2024, 2, 29, 5)
    assert out[4][1] == dt.datetime(2024, 4, 29, 5) and out[5][1] == dt.datetime(2024, 4, 29, 5)
    assert out[5][2] == dt.date(2024, 4, 30)


def test_utc_day_ignores_session_time_zone(spark):
    # 2024-03-02 02:00 UTC is still 1 March in New York.
    micros = int((dt.datetime(2024, 3, 2, 2, 0) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    df = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day, local = df.select(periods.utc_day("ts"), F.to_date("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == dt.date(2024, 3, 2) and local == dt.date(2024, 3, 1)


def test_latest_keeps_newest_and_is_order_free(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    assert sorted(tuple(r) for r in latest(df, "k", "t").collect()) == [(1, 3, "c"), (2, 5, "x")]


UPSERT_SCHEMA = "purchase_id bigint, recorded_at int, v string"


def _upserts(spark, path):
    empty = spark.createDataFrame([], UPSERT_SCHEMA)
    return UpsertTable(str(path), "purchase_id", "recorded_at", empty.schema)


def test_upsert_laws(spark, tmp_path):
    a = spark.createDataFrame([(1, 1, "old"), (2, 1, "b1")], UPSERT_SCHEMA)
    b = spark.createDataFrame([(1, 2, "new"), (3, 1, "c1")], UPSERT_SCHEMA)
    want = [(1, 2, "new"), (2, 1, "b1"), (3, 1, "c1")]
    for name, batches in (("t1", (a, b, a)), ("t2", (b, a)), ("t3", (a.union(b),))):
        table = _upserts(spark, tmp_path / name)
        assert table.read(spark).count() == 0
        for batch in batches:
            table.merge(batch)
        assert sorted(map(tuple, table.read(spark).collect())) == want
        table.compact(spark)
        table.merge(a)
        assert sorted(map(tuple, table.read(spark).collect())) == want
        assert sorted(map(tuple, table.rows_for(spark, a.select("purchase_id")).collect())) == want[:2]


def test_a_merge_leaves_existing_files_alone_and_can_be_repeated(spark, tmp_path):
    table = _upserts(spark, tmp_path / "t")
    table.merge(spark.range(500).selectExpr("id AS purchase_id", "1 AS recorded_at", "'a' AS v"), 0)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("part-*.parquet")}
    late = spark.createDataFrame([(7, 2, "b"), (900, 1, "c")], UPSERT_SCHEMA)
    # The first attempt writes half of its rows and stops before it is recorded.
    late.limit(1).write.parquet(str(tmp_path / "t" / "merges" / "place=1"))
    table.merge(late, 1)
    assert all(p.stat().st_mtime_ns == at for p, at in before.items())
    rows = {r.purchase_id: r.v for r in table.read(spark).collect()}
    assert len(rows) == 501 and rows[7] == "b" and rows[900] == "c" and rows[8] == "a"


def test_an_upsert_table_stays_bounded_and_readers_keep_their_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "COMPACT_AFTER", 3)
    monkeypatch.setattr(upsert, "MERGES_KEPT", 12)
    table = _upserts(spark, tmp_path / "t")
    files = []
    for number in range(0, 28, 2):
        table.merge(spark.createDataFrame([(number % 5, number, "x")], UPSERT_SCHEMA), number)
        if number == 14:
            early = table.read(spark)
        if number == 18:
            assert {r.recorded_at for r in early.collect()} == {6, 8, 10, 12, 14}
        files.append(sum(1 for _ in tmp_path.rglob("part-*.parquet")))
    assert max(files[10:]) <= max(files[:10]) + 2
    assert {r.recorded_at for r in table.read(spark).collect()} == {18, 20, 22, 24, 26}


def test_a_batch_opens_only_files_that_can_hold_it(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "ROWS_PER_FILE", 500)
    table = _upserts(spark, tmp_path / "t")
    table.merge(spark.range(20_000).selectExpr("id AS purchase_id", "1 AS recorded_at", "'a' AS v"))
    table.merge(spark.createDataFrame([(7, 2, "b"), (30_000, 1, "c")], UPSERT_SCHEMA))
    keys = spark.range(19_000, 20_000).selectExpr("id AS purchase_id").union(spark.createDataFrame([(7,), (None,), (-1,)], "x long"))
    found = table.rows_for(spark, keys)
    assert found.count() == 1001 and found.where("v = 'b'").count() == 1
    opened = [f for f in found.inputFiles() if "/bases/" in f]
    assert 3 <= len(opened) <= 6 < 40 <= len(list((tmp_path / "t" / "bases").rglob("part-*.parquet")))
    monkeypatch.setattr(upsert, "MANY_KEYS", 10)
    assert sorted(table.rows_for(spark, keys).collect()) == sorted(found.collect())


def test_bag_difference(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    right = spark.createDataFrame([(1, None), (3, "y")], "a int, b string")
    got = sorted(tuple(r) for r in bag_difference(left, right).collect())
    assert got == [("left_only", 1, None, 1), ("left_only", 2, "x", 1), ("right_only", 3, "y", 1)]
    assert same_rows(left, left) and not same_rows(left, right)


def test_csv_round_trip_keeps_null_apart_from_empty(spark, tmp_path):
    rows = [("", None, " pad "), ("a,b", 'q"uote', "line\nbreak"), ("\0", "\\N", "\0\0"), (None, "null", "\t")]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    path = str(tmp_path / "csv")
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, "x string, y string, z string")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_message_files_start_with_schema(spark, tmp_path):
    recs = spark.createDataFrame([(json.dumps({"brand": f"b{i}"}),) for i in range(40)], "record string").repartition(4)
    path = str(tmp_path / "stream")
    message_io.write_stream(recs, ct.PRODUCTS, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) >= 2
    total = 0
    for f in files:
        with open(os.path.join(path, f)) as fh:
            lines = fh.read().splitlines()
        first = json.loads(lines[0])
        assert first["type"] == "SCHEMA" and first["stream"] == "products" and first["key_properties"] == []
        for line in lines[1:]:
            m = json.loads(line)
            assert m["type"] == "RECORD" and m["stream"] == "products"
            total += 1
    assert total == 40


def test_http_fanout_encodes_names_retries_and_hides_key(spark, monkeypatch):
    # A made-up API key and a fake transport: no network, no server.
    monkeypatch.setenv("TEST_SHOP_KEY", "made-up-key")
    calls = {}

    def fake_get(url, timeout):
        calls[url] = calls.get(url, 0) + 1
        if "Flaky" in url and calls[url] == 1:
            return 429, '{"error": "rate limit exceeded"}'
        return 200, '{"items": []}'

    api = HttpShopApi("http://api.example", api_key_env="TEST_SHOP_KEY", delay=0.0, retries=2, partitions=2, get=fake_get)
    shops = spark.createDataFrame([("A / B & Ü",), ("Flaky",)], "shop_name string")
    out = {r["shop_name"]: r for r in api.fetch_items(shops).collect()}
    assert out["Flaky"]["attempts"] == 2 and out["Flaky"]["status_code"] == 200
    assert all("made-up-key" not in str(r) for r in out.values())
    assert item_url("http://h", "k", "A / B").endswith("/items/A%20%2F%20B")


def test_whole_numbers_beyond_64_bits_type_to_null(spark):
    # A float equal to 2^63 must not saturate to the largest long.
    line = '{"type": "RECORD", "stream": "products", "record": {"quantity": 9.223372036854776e+18, "price": 1e30}}'
    df = spark.createDataFrame([(line,)], "line string")
    row = msg.records(df).select(*ct.typed_columns(ct.PRODUCTS, F.col(msg.REC))).first()
    assert row["quantity"] is None and row["price"] == 1e30


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(root, n)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, folder)] = fh.read()
    return out


def test_rewrite_partitions_clears_emptied_and_keeps_others(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "day string, v int")
    sinks.overwrite_partitions(first, path, "day")
    before_c = _files(os.path.join(path, "day=c"))
    # Day a has no rows any more; day b changes; day c is not rewritten.
    update = spark.createDataFrame([("b", 30)], "day string, v int").checkpoint(eager=True)
    sinks.rewrite_partitions(update, path, "day", ["a", "b"])
    sinks.rewrite_partitions(update, path, "day", ["a", "b"])  # a retry changes nothing
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("day", "v").collect())
    assert got == [("b", 30), ("c", 4)]
    assert _files(os.path.join(path, "day=c")) == before_c


def test_latest_listing_with_empty_array_lists_no_shops(spark):
    import datetime as dt

    from feedyard.operators import shop_api

    # Made-up listings: the newest successful one is empty; a newer failed one is ignored.
    rows = [
        (1, dt.datetime(2024, 1, 1), 200, '{"shops": ["A", "B", 5, "A"]}'),
        (2, dt.datetime(2024, 2, 1), 200, '{"shops": []}'),
        (3, dt.datetime(2024, 3, 1), 502, "<html>bad gateway</html>"),
    ]
    listings = spark.createDataFrame(rows, "listing_id bigint, requested_at timestamp, status_code int, body string")
    assert shop_api.latest_listing_shops(listings).count() == 0
    first = shop_api.latest_listing_shops(listings.where("listing_id = 1")).collect()
    assert sorted(r[0] for r in first) == ["A", "B"]
    got = {r["shop_name"]: (r["first_position"], r["copies"]) for r in shop_api.listed_shops(listings).collect()}
    assert got == {"A": (0, 2), "B": (1, 1)}


def test_only_whole_json_texts_parse(spark):
    texts = ['{"a": 1}', ' {"a": 1} ', '{"a": 1}{"a": 2}', '{"a": 1} junk', '{"a": 1}}', "[1, 2]", "", None, "1,2", '{"a": 1},2', '{"a": 1, "a": 2}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = df.select("i", F.to_json(jv.parse(F.col("t"))).alias("j")).orderBy("i").collect()
    assert [r.j for r in parsed] == ['{"a":1}', '{"a":1}', None, None, None, "[1,2]", None, None, None, None, None]


def test_stray_quotes_and_very_long_lines(spark):
    # Made-up ratings lines for the test.
    lines = ['12" wide,6" x,4,4', '"Pampers,3m,4,4', ",".join(['"x"'] * 100_000), "a,b,4", "a,b,4,4,5"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r.f for r in df.select("i", cf.fields(F.col("line"), 4).alias("f")).orderBy("i").collect()]
    assert got[0]["values"] == ['12" wide', '6" x', "4", "4"] and got[0]["complete"]
    assert not got[1]["complete"]
    assert got[2]["values"] == ["x"] * 4
    assert [g["complete"] for g in got[2:]] == [False, False, False]


def test_sums_overflow_only_as_a_whole(spark):
    top = 2**63 - 1
    for values in ([top, 5, -10], [5, -10, top], [-10, top, 5]):
        df = spark.createDataFrame([(v,) for v in values], "x bigint").coalesce(1)
        assert df.agg(exact_sum("x")).first()[0] == top - 5
    with pytest.raises(Exception, match="overflow"):
        spark.createDataFrame([(top,), (1,)], "x bigint").agg(exact_sum("x")).collect()
    assert spark.createDataFrame([(None,)], "x bigint").agg(exact_sum("x")).first()[0] is None


def test_table_comparison_shuffles_once(spark):
    a = spark.range(10).selectExpr("id", "id % 3 AS m")
    plan = bag_difference(a, a.limit(3))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1


def test_equal_numbers_give_equal_text(spark):
    texts = ["10", "10.0", "1e1", "1.00E+1", "0.5", "5e-1", '{"b": [1e1, "1e1"], "a": -0.0}', '{"a": 0, "b": [10, "1e1"]}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.j for r in df.select("i", jv.canonical_json(jv.parse(F.col("t"))).alias("j")).orderBy("i").collect()]
    assert len(set(got[:4])) == 1 and got[4] == got[5] and got[6] == got[7]


def test_values_made_from_text_are_those_of_the_variant(spark):
    numbers = ["35", "35.0", "3.5", "-0.0", "-0", "1e2", "1e400", "9223372036854775807", "9223372036854775808", "0.1234567890123456789",
               '"35"', '"6,30"', "null", "true", "[1]", '{"a": 1}']
    texts = ['"2024-02-29"', '"2023-02-29"', r'"ü\n\"x\""', '""', "5", "null", "{}", '["2024-01-01"]']
    records = [f'{{"price": {n}, "quantity": {n}, "brand": {n}}}' for n in numbers] + [f'{{"date": {t}, "brand": {t}}}' for t in texts]
    lines = [f'{{"type": "RECORD", "stream": "products", "record": {r}}}' for r in [*records, '{"price": 1e400, "model": "M", "store_name": "S"}', "{}", "5", "null", "[]"]]
    lines += [lines[0] + " {}", lines[0][:-1], '{"type": 5, "stream": "products", "record": {}}', "[]", "5", ""]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    cast = msg.records(df).select("file_name", "line_no", *ct.typed_columns(ct.PRODUCTS, F.col(msg.REC)), ct.violations(ct.PRODUCTS, F.col(msg.REC)))
    made = msg.typed_lines(df, ct.PRODUCTS, ("file_name", "line_no")).where("is_record").drop("is_object", "is_record")
    assert [str(r) for r in sorted(map(tuple, made.collect()), key=lambda r: r[1])] == [
        str(r) for r in sorted(map(tuple, cast.collect()), key=lambda r: r[1])
    ]


def test_usual_records_are_told_from_those_that_only_look_alike(spark):
    # Messages made up for the test, some of them damaged on purpose.
    record = ('{"countrycode": "AT", "brand": "Ü", "model": "1month", "price": 8.84, "currency": "EUR", '
              '"quantity": 36, "date": "2023-07-01", "store_name": "S / 1"}')
    line = f'{{"type": "RECORD", "stream": "products", "record": {record}, "time_extracted": "2023-07-01T00:06:41Z"}}'
    untimed = f'{{"type": "RECORD", "stream": "products", "record": {record}}}'
    usual = [line, untimed, line.replace("Ü", "\\u00dc"), line.replace("36", "0"), line.replace("07-01", "02-30"),
             line.replace("AT", "at"), line.replace("8.84", "-0.0"), line.replace("8.84", "1e2"), line.replace("Ü", ""), line.replace("Ü", "}")]
    changes = [
        ("8.84", '"8.84"'), ("36", '"36"'), ("36", "36.0"), ("36", "true"), ("8.84", "NaN"), ("8.84", "08.84"),
        ('"Ü"', "5"), ('"Ü"', "null"), ('"Ü"', "[1]"), ('"Ü"', "{}"), ('"Ü"', "true"), ('"Ü"', '"5"'), ("Ü", r"\"x\""),
        ('"quantity": 36', '"price": 9'), ('"quantity": 36', '"quantity": 36, "quantity": 37'),
        ('"quantity": 36', '"quantity": 36, "more": 1'), ('"brand": "Ü", ', ""), ('"2023-07-01T00:06:41Z"', "5"),
        ('"2023-07-01T00:06:41Z"', '5, "record": 6'), ('"type": "RECORD"', '"type": "STATE"'),
        (record, f"[{record}]"), ('"', "'"), ('"brand"', "brand"),
    ]
    others = [line.replace(a, b) for a, b in changes] + [line.replace('"Ü"', "5").replace("8.84", '"8.84"')]
    others += [s + junk for s in (line, untimed) for junk in ("}", " 5", " {}", ' "}')] + [f"[{line}]", line[:-1], untimed[:-1]]
    lines = usual + others
    df = spark.createDataFrame([("f", i, text) for i, text in enumerate(lines)], "file_name string, line_no int, line string")
    texts = F.from_json("line", f"struct<type: string, stream: string, record: {ct.struct_of(ct.PRODUCTS, 'string')}, time_extracted: string>")
    told = df.select("line_no", "line", texts.alias("t")).select("line_no", msg.is_usual_record(F.col("t"), ct.PRODUCTS).alias("usual"))
    assert sorted(r.line_no for r in told.collect() if r.usual) == list(range(len(usual)))
    cast = msg.records(df).select("line_no", *ct.typed_columns(ct.PRODUCTS, F.col(msg.REC)), ct.violations(ct.PRODUCTS, F.col(msg.REC)))
    made = msg.typed_lines(df, ct.PRODUCTS, ("line_no",)).where("is_record").drop("is_object", "is_record")
    assert [str(tuple(r)) for r in made.orderBy("line_no").collect()] == [str(tuple(r)) for r in cast.orderBy("line_no").collect()]


def test_repeated_records_are_dealt_to_tasks_before_they_are_counted(spark):
    rows = [("a", "f"), ("a", "f"), ("a", "g"), ("b", "f"), ("c", "f"), ("c", "g")]
    found = feed.repeated_records(spark.createDataFrame(rows, "record string, file_name string"), 7)
    assert sorted(map(tuple, found.collect())) == [("a", 3, 2), ("c", 2, 2)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange"):] and plan.count(", 7), REPARTITION_BY_NUM") == 2


def test_more_lines_are_compared_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed, "LINES_PER_TASK", 10)
    line = '{"type": "RECORD", "stream": "products", "record": {"model": "M"}}'
    lines = spark.range(95).select(F.lit("f").alias("file_name"), F.lit(line).alias("line"))
    lines.write.parquet(str(tmp_path / "product_messages.parquet"))
    found = feed.duplicate_feed_records(spark, str(tmp_path))
    assert [tuple(r)[1:] for r in found.collect()] == [(95, 1)]
    assert ", 10), REPARTITION_BY_NUM" in found._jdf.queryExecution().sparkPlan().toString()
