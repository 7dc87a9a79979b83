"""Checks on physical plans: shuffles, pruning, parse counts and the absence of Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F

from feedyard.operators import contract as ct
from feedyard.operators import messages as msg
from feedyard.plans import census, feed, purchases, ratings, shops


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_province_totals_one_exchange_and_pruned_scan(spark, sf01):
    p = plan_of(census.province_totals(spark, sf01))
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1
    assert "ReadSchema: struct<country:string,province:string,inhabitants:bigint>" in p
    assert "district" not in p.split("ReadSchema")[1]


def test_country_filter_reaches_scan(spark, sf01):
    frame = spark.read.parquet(f"{sf01}/demographics.parquet")
    p = plan_of(census.keep_country(frame, "china"))
    assert "PushedFilters: [IsNotNull(country)]" in p


@pytest.mark.parametrize(
    "job",
    [feed.validate_products, feed.price_stats_by_brand, feed.product_records_dedup, ratings.csv_drop_malformed,
     shops.shop_response_status_summary, purchases.daily_purchase_report],
)
def test_no_python_udf(spark, sf01, job):
    p = plan_of(job(spark, sf01))
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_feed_line_parsed_once_in_validity_filter(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/product_messages.parquet")
    df = msg.records(lines).where(ct.is_valid(ct.PRODUCTS, F.col(msg.REC))).select("file_name")
    assert plan_of(df).count("parseJson(") == 1


def test_lines_are_parsed_and_checked_by_compiled_code(spark, sf01):
    for job in (feed.product_records_dedup, feed.distinct_valid_records, feed.quarantine):
        rows = job(spark, sf01) if job is feed.product_records_dedup else job(spark.read.parquet(f"{sf01}/product_messages.parquet"))
        assert "lambda" not in plan_of(rows)


def test_typed_values_are_not_cast_from_variants_one_by_one(spark, sf01):
    assert "$, StringType" not in plan_of(feed.product_records_dedup(spark, sf01))


def test_written_records_are_not_taken_apart_again(spark, sf001):
    assert "parseJson(" not in plan_of(feed.republish_clean_stream(spark, sf001))


def test_latest_version_is_an_aggregate_not_a_window(spark, sf01):
    p = plan_of(purchases.daily_purchase_report(spark, sf01))
    assert "Window" not in p
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 2


def test_market_lookup_is_broadcast(spark, sf01):
    from feedyard.operators import purchases as pu

    cur = pu.current_versions(spark.read.parquet(f"{sf01}/purchases.parquet"))
    p = plan_of(pu.match_markets(cur, spark.read.parquet(f"{sf01}/markets.parquet")))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_period_reports_read_only_the_columns_they_use(spark, sf01):
    for job in (purchases.daily_purchase_report, purchases.odd_day_purchase_report):
        p = plan_of(job(spark, sf01))
        schema = p.split("ReadSchema: ")[1].split("\n")[0]
        assert "store_name" not in schema and "salary" not in schema and "brand" not in schema, schema
