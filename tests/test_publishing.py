"""Republishing one period replaces only that period; an emptied period is cleared."""

import os

from pyspark.sql import functions as F

from feedyard.operators import products as prod
from feedyard.operators import purchases as pu
from feedyard.plans import feed, purchases
from feedyard.sources.catalog import read_table
from tests.oracle import assert_same_bag


def _bytes(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            with open(os.path.join(root, n), "rb") as fh:
                out[os.path.relpath(os.path.join(root, n), folder)] = fh.read()
    return out


def test_republish_one_date(spark, sf001, tmp_path):
    recs = prod.valid_typed(read_table(spark, sf001, "product_messages")).where(F.col("date").isNotNull()).distinct()
    path = str(tmp_path / "products")
    feed.publish_by_date(recs, path)
    dates = sorted(r[0] for r in recs.select("date").distinct().collect())
    gone, changed, kept = dates[0], dates[1], dates[2]
    before = _bytes(os.path.join(path, f"date={kept}"))
    # Date `gone` loses all its records; date `changed` keeps only one brand.
    update = recs.where((F.col("date") == F.lit(changed)) & (F.col("brand").isNotNull()))
    one_brand = update.select("brand").first()[0]
    update = update.where(F.col("brand") == F.lit(one_brand))
    feed.publish_by_date(update, path, [gone, changed])
    got = spark.read.parquet(path)
    assert got.where(F.col("date") == F.lit(gone)).count() == 0
    assert_same_bag(got.where(F.col("date") == F.lit(changed)).select(*update.columns).collect(), update.collect())
    assert _bytes(os.path.join(path, f"date={kept}")) == before
    assert got.count() == recs.where(~F.col("date").isin(gone, changed)).count() + update.count()


def test_rerun_one_week_of_the_report(spark, sf001, tmp_path):
    current = pu.current_versions(read_table(spark, sf001, "purchases"), pu.REPORT_COLUMNS)
    markets = read_table(spark, sf001, "markets")
    report = purchases.weekly_emea_sales(current.where(F.col("purchased_at").isNotNull()), markets)
    path = str(tmp_path / "report")
    purchases.publish_weekly(report, path)
    first = spark.read.parquet(path).drop("week").collect()
    week = sorted({r["week"] for r in spark.read.parquet(path).select("week").collect()})[0]
    purchases.publish_weekly(report.where(F.lit(False)), path, [week])
    assert spark.read.parquet(path).where(F.col("week") == F.lit(week)).count() == 0
    purchases.publish_weekly(report, path, [week])
    assert_same_bag(spark.read.parquet(path).drop("week").collect(), first)


def test_rewriting_days_in_any_order_or_twice(spark, sf001, tmp_path):
    feed_rows = read_table(spark, sf001, "purchases")
    days = sorted(r[0] for r in purchases.day_rows(pu.current_versions(feed_rows)).select("purchase_day").distinct().collect())
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    purchases.rewrite_days(feed_rows, a)
    purchases.rewrite_days(feed_rows, b)
    purchases.rewrite_days(feed_rows, a, [days[0], days[-1]])
    purchases.rewrite_days(feed_rows, a, [days[-1]])
    purchases.rewrite_days(feed_rows, b, [days[-1]])
    purchases.rewrite_days(feed_rows, b, [str(days[0])])  # a day given as text names the same partition
    want = purchases.day_rows(pu.current_versions(feed_rows)).collect()
    for path in (a, b):
        assert_same_bag(spark.read.parquet(path).select("purchase_day", *pu.COLUMNS).collect(), want)
