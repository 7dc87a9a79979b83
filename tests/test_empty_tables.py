"""Jobs that write and read back return an empty table with their columns when nothing has landed."""

import pytest

from feedyard.plans import feed, lake, offers, purchases, ratings, shops, streams

JOBS = [
    purchases.purchases_upsert,
    purchases.rewrite_purchase_day,
    purchases.weekly_emea_sales_report,
    feed.publish_products_by_date,
    feed.daily_product_ingest,
    feed.quarantine_invalid_products,
    ratings.incremental_ratings_ingest,
    ratings.clean_ratings,
    shops.ingest_clean_report,
    shops.fanout_with_retries,
    lake.daily_lake_ingest,
    offers.brand_revenue_in_euros,
    offers.campaign_sales,
    offers.shop_listing_changes,
    streams.streaming_product_ingest,
    streams.streaming_weekly_emea_sales,
    streams.streaming_purchase_upsert,
    streams.streaming_store_daily_counts,
    streams.streaming_ratings_clean,
]
TABLES = [
    "product_messages", "shop_responses", "shop_listings", "rating_lines", "purchases", "campaigns", "markets",
    "exchange_rates",
]


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_nothing_landed(spark, sf001, empty_dir, job):
    found = job(spark, empty_dir)
    assert found.collect() == [] and found.columns
