"""Results must not depend on how Spark splits the input or the shuffles."""

import pytest

from feedyard.plans import census, feed, purchases, ratings, shops
from tests.oracle import assert_same_bag

JOBS = [
    feed.price_stats_by_brand,
    feed.duplicate_feed_records,
    feed.message_line_audit,
    ratings.csv_drop_malformed,
    ratings.ratings_by_brand,
    purchases.weekly_emea_sales_report,
    purchases.odd_day_purchase_report,
    shops.first_item_per_shop,
    census.province_totals,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_under_other_partitioning(spark, sf01, job):
    baseline = job(spark, sf01).collect()
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = job(spark, sf01).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert_same_bag(other, baseline)
