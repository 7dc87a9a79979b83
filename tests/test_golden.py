"""Golden results: the small worked examples of ratings, salaries, campaigns and the product stream.

Rows are built here; the bad CSV lines, the repeated line and the shop with
no items are made up for the test.
"""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from feedyard.operators import contract as ct
from feedyard.operators import messages as msg
from feedyard.operators import ratings as rt
from feedyard.operators import shop_api
from feedyard.operators.aggregate import group_stats
from feedyard.plans import purchases, shops
from feedyard.sources import message_io

LANDED = dt.datetime(2019, 2, 8, 6, 0)
GOOD = ["Diapers-R-Us,6months,2,3", "Nappy-k,2months,3,4", "Pampers,3months,4,4", "Huggies,newborn,3,5"]


def _lines(spark, lines, name="ratings.csv"):
    rows = [(i + 1, name, i + 1, LANDED, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, landed_at timestamp, line string")


def test_ratings_typed_read(spark):
    df = rt.typed_values(rt.bound_lines(_lines(spark, ["brand,model,absorption_rate,comfort"] + GOOD), ("ok",)))
    assert [t for _, t in df.drop("file_name", "line_no").dtypes] == ["string", "string", "tinyint", "tinyint"]
    assert [tuple(r)[2:] for r in df.orderBy("line_no").collect()] == [
        ("Diapers-R-Us", "6months", 2, 3), ("Nappy-k", "2months", 3, 4), ("Pampers", "3months", 4, 4), ("Huggies", "newborn", 3, 5)]


def test_ratings_drop_malformed_keeps_the_four_rows(spark):
    bad = ["Pampers,3months,4", "Pampers,3months,4,4,1", "Huggies,newborn,x,5", "Huggies,newborn,3,300"]
    lines = ["brand,model,absorption_rate,comfort"] + GOOD[:2] + bad + GOOD[2:] + [GOOD[0]]
    got = [tuple(r)[2:] for r in rt.well_formed(_lines(spark, lines)).orderBy("line_no").collect()]
    assert got == [("Diapers-R-Us", "6months", 2, 3), ("Nappy-k", "2months", 3, 4), ("Pampers", "3months", 4, 4),
                   ("Huggies", "newborn", 3, 5), ("Diapers-R-Us", "6months", 2, 3)]


def test_fill_only_comfort_then_label(spark):
    ratings = rt.well_formed(_lines(spark, ["brand,model,absorption_rate,comfort"] + GOOD + ["Pampers,2mo,,"]))
    filled = ratings.fillna({"comfort": 4}).orderBy("line_no").collect()
    assert (filled[-1]["absorption_rate"], filled[-1]["comfort"]) == (None, 4)
    labelled = rt.fill_and_label(rt.well_formed(_lines(spark, ["brand,model,absorption_rate,comfort"] + GOOD)))
    assert [r["comfort"] for r in labelled.orderBy("line_no").collect()] == ["insufficient", "sufficient", "sufficient", "sufficient"]


def test_project_rename_distinct(spark):
    ratings = rt.well_formed(_lines(spark, ["brand,model,absorption_rate,comfort"] + GOOD + [GOOD[1]]))
    got = {tuple(r) for r in ratings.select("brand", "model", F.col("absorption_rate").alias("absorbency")).distinct().collect()}
    assert got == {("Pampers", "3months", 4), ("Diapers-R-Us", "6months", 2), ("Huggies", "newborn", 3), ("Nappy-k", "2months", 3)}


def test_salary_statistics(spark):
    frame = spark.createDataFrame(
        [("Germany", 63000), ("France", 48000), ("Spain", 53000), ("Spain", 71000)], "country string, salary bigint")
    got = {r["country"]: r for r in group_stats(frame, ["country"], "salary", "salary").collect()}
    assert got["Germany"]["average_salary"] == 63000.0 and math.isnan(got["Germany"]["stddev_salary"])
    assert got["France"]["highest_salary"] == 48000 and math.isnan(got["France"]["stddev_salary"])
    assert got["Spain"]["average_salary"] == 62000.0 and got["Spain"]["highest_salary"] == 71000
    assert abs(got["Spain"]["stddev_salary"] - 12727.922061357855) < 1e-9


def test_campaigns_with_a_null_end_date(spark):
    rows = [
        ("USA", "DiapersFirst", 28, dt.date(2017, 1, 20), dt.date(2017, 1, 27)),
        ("Germany", "WindelKind", 31, dt.date(2017, 1, 25), None),
        ("India", "CloseToCloth", 32, dt.date(2017, 1, 25), dt.date(2017, 2, 2)),
    ]
    frame = purchases.campaign_frame_from_rows(spark, rows)
    assert frame.dtypes == [("country", "string"), ("utm_campaign", "string"), ("airtime_in_minutes", "bigint"),
                            ("start_date", "date"), ("end_date", "date")]
    assert [tuple(r) for r in frame.collect()] == rows
    all_null = purchases.campaign_frame_from_rows(spark, [(r[0], r[1], r[2], r[3], None) for r in rows])
    assert dict(all_null.dtypes)["end_date"] == "date"


STREAM = [
    {"countrycode": "IE", "brand": "Pampers", "model": "3months", "price": 6.3, "currency": "EUR", "quantity": 35, "date": "2019-02-07", "store_name": "Tesco"},
    {"countrycode": "BE", "brand": "Diapers-R-Us", "model": "6months", "price": 6.8, "currency": "EUR", "quantity": 40, "date": "2019-02-03", "store_name": "Aldi"},
    {"countrycode": "BE", "brand": "Nappy-k", "model": "2months", "price": 4.8, "currency": "EUR", "quantity": 30, "date": "2019-01-28", "store_name": "Kruidvat"},
    {"countrycode": "NL", "brand": "Nappy-k", "model": "2months", "price": 5.6, "currency": "EUR", "quantity": 40, "date": "2019-02-15", "store_name": "Kruidvat"},
    {"store": "Carrefour", "countrycode": "FR", "brand": "Nappy-k", "model": "2months", "price": 5.7, "currency": "EUR", "quantity": 30, "date": "2019-02-06", "store_name": "Carrefour"},
    {"countrycode": "IE", "brand": "Pampers", "model": "3months", "price": 6.3, "currency": "EUR", "quantity": 35, "date": "2019-02-07", "store_name": "Tesco"},
    {"countrycode": "DE", "brand": "Huggies", "model": "newborn", "price": 6.8, "currency": "EUR", "quantity": 40, "date": "2019-02-01", "store_name": "DM"},
    {"countrycode": "AT", "brand": "Huggies", "model": "newborn", "price": 7.2, "currency": "EUR", "quantity": 40, "date": "2019-02-01", "store_name": "DM"},
]


def test_product_stream_round_trip(spark, tmp_path):
    records = spark.createDataFrame([(json.dumps(r),) for r in STREAM], "record string")
    path = str(tmp_path / "products")
    message_io.write_stream(records, ct.PRODUCTS, path)
    lines = spark.read.text(path).withColumnRenamed("value", "line").withColumn("file_name", F.input_file_name())
    kinds = [json.loads(r["line"])["type"] for r in lines.collect()]
    assert kinds.count("RECORD") == 8 and kinds.count("SCHEMA") >= 1
    schema = next(json.loads(r["line"]) for r in lines.collect() if json.loads(r["line"])["type"] == "SCHEMA")
    assert schema["schema"] == ct.PRODUCT_SCHEMA and schema["key_properties"] == []
    back = msg.records(lines).select(F.to_json(F.col(msg.REC)).alias("r")).collect()
    assert sorted(json.dumps(json.loads(r["r"]), sort_keys=True) for r in back) == sorted(json.dumps(r, sort_keys=True) for r in STREAM)
    valid = msg.records(lines).where(ct.is_valid(ct.PRODUCTS, F.col(msg.REC))).count()
    assert valid == 8


def test_shop_list_and_items(spark):
    listing = [(1, dt.datetime(2019, 2, 8), 200, json.dumps({"shops": ["Aldi", "Kruidvat", "Carrefour", "Tesco", "DM"]}))]
    listings = spark.createDataFrame(listing, "listing_id bigint, requested_at timestamp, status_code int, body string")
    dm_items = [{k: v for k, v in r.items() if k != "store_name"} for r in STREAM[6:]]
    replies = [
        (1, "DM", dt.datetime(2019, 2, 8, 1), 200, json.dumps({"items": dm_items})),
        (2, "Aldi", dt.datetime(2019, 2, 8, 1), 200, json.dumps({"items": []})),
        (3, "Tesco", dt.datetime(2019, 2, 8, 1), 502, "<html>bad gateway</html>"),
    ]
    responses = spark.createDataFrame(replies, "response_id bigint, shop_name string, requested_at timestamp, status_code int, body string")
    assert {r["shop_name"] for r in shop_api.latest_listing_shops(listings).collect()} == {"Aldi", "Kruidvat", "Carrefour", "Tesco", "DM"}
    tapped = shops.tapped_items(listings, responses).select("store_name", "item_index", F.to_json("_record").alias("r"))
    got = sorted((r["store_name"], r["item_index"], json.dumps(json.loads(r["r"]), sort_keys=True)) for r in tapped.collect())
    assert got == [("DM", 0, json.dumps(STREAM[6], sort_keys=True)), ("DM", 1, json.dumps(STREAM[7], sort_keys=True))]
