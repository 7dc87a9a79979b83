"""Streaming and incremental runs over landing folders the tests build: batches, restarts, replays."""

import os
from collections import Counter

from pyspark.sql import functions as F

from feedyard.operators import ratings as rt
from feedyard.plans import purchases as pp
from feedyard.sources.catalog import read_table
from feedyard.streaming import jobs
from tests import brute
from tests.oracle import assert_same_bag, duck


def _land(df, folder, name):
    """Land one Parquet file into a landing folder (written elsewhere, then moved in whole)."""
    tmp = folder + "_staging_" + name
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_purchase_upsert_stream_restart_and_order(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "purchases")
    landing = str(tmp_path / "landing")
    newest_first = feed.orderBy(F.col("recorded_at").desc())
    rows = newest_first.collect()
    half = len(rows) // 2
    # Newer versions land first; older ones, and a repeat of a newer batch, land later.
    _land(spark.createDataFrame(rows[:half], feed.schema), landing, "a")
    out = str(tmp_path / "out")
    stream = jobs.landing_stream(spark, landing, feed.schema, max_files_per_trigger=1)
    jobs.purchase_upsert_stream(spark, stream, out)
    _land(spark.createDataFrame(rows[half:], feed.schema), landing, "b")
    _land(spark.createDataFrame(rows[:half], feed.schema), landing, "c")
    table = jobs.purchase_upsert_stream(spark, jobs.landing_stream(spark, landing, feed.schema, 1), out)
    jobs.purchase_upsert_stream(spark, jobs.landing_stream(spark, landing, feed.schema, 1), out)  # nothing new
    assert_same_bag(table.read(spark, pp.pu.COLUMNS).collect(), duck(pp.CURRENT_PURCHASES_SQL, sf001))


def test_weekly_emea_stream_moves_corrections(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "purchases")
    markets = read_table(spark, sf001, "markets")
    landing = str(tmp_path / "landing")
    cut = feed.agg(F.expr("percentile_approx(unix_micros(recorded_at), 0.5)")).first()[0]
    early = feed.where(F.unix_micros("recorded_at") <= cut)
    late = feed.where(F.unix_micros("recorded_at") > cut)
    _land(early, landing, "a")
    out = str(tmp_path / "out")
    jobs.weekly_emea_stream(spark, jobs.landing_stream(spark, landing, feed.schema, 1), markets, out, pp.weekly_emea_sales)
    _land(late, landing, "b")
    path = jobs.weekly_emea_stream(spark, jobs.landing_stream(spark, landing, feed.schema, 1), markets, out, pp.weekly_emea_sales)
    got = spark.read.parquet(path).drop("week").collect()
    assert_same_bag(got, duck(pp.WEEKLY_EMEA_SALES_SQL, sf001))


def test_product_ingest_stream_exactly_once(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "product_messages")
    landing = str(tmp_path / "landing")
    days = sorted(r[0] for r in lines.select(F.to_date("landed_at")).distinct().collect())
    mid = days[len(days) // 2]
    _land(lines.where(F.to_date("landed_at") < F.lit(mid)), landing, "a")
    out = str(tmp_path / "out")
    jobs.ingest_products(spark, jobs.landing_stream(spark, landing, lines.schema, 1), out)
    _land(lines.where(F.to_date("landed_at") >= F.lit(mid)), landing, "b")
    path = jobs.ingest_products(spark, jobs.landing_stream(spark, landing, lines.schema, 1), out)
    want = [(r["file_name"], r["line_no"], *brute.typed(rec)) for r, rec in brute.product_lines(sf001) if not brute.violations(rec)]
    assert_same_bag(jobs.valid_products(spark, path).collect(), want)
    reasons = jobs.quarantined(spark, path).groupBy("reason").count().collect()
    assert {r["reason"] for r in reasons} <= {"invalid", "unparsable"}


def test_ratings_stream_binds_lines_whose_header_lands_later(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "rating_lines")
    first = lines.agg(F.min("file_name")).first()[0]
    landing = str(tmp_path / "landing")
    _land(lines.where((F.col("file_name") != first) | (F.col("line_no") > 1)), landing, "a")
    _land(lines.where((F.col("file_name") == first) & (F.col("line_no") == 1)), landing, "b")
    path = jobs.clean_ratings_stream(spark, jobs.landing_stream(spark, landing, lines.schema, 1), str(tmp_path / "out"))
    got = jobs.read_appended(spark, path, rt.TYPED_SCHEMA).collect()
    assert_same_bag(got, rt.well_formed(lines).collect())
    assert any(r["file_name"] == first for r in got)


def test_ratings_stream_starts_without_any_header(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "rating_lines")
    landing = str(tmp_path / "landing")
    _land(lines.where(F.col("line_no") > 1), landing, "a")
    _land(lines.where(F.col("line_no") == 1), landing, "b")
    path = jobs.clean_ratings_stream(spark, jobs.landing_stream(spark, landing, lines.schema, 1), str(tmp_path / "out"))
    assert_same_bag(jobs.read_appended(spark, path, rt.TYPED_SCHEMA).collect(), rt.well_formed(lines).collect())


def test_daily_counts_go_on_after_a_restart(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "product_messages")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for part in (0, 1):
        _land(lines.where(F.col("line_no") % 2 == part), landing, f"part{part}")
        table = jobs.store_daily_counts(spark, jobs.landing_stream(spark, landing, lines.schema, 1), out)
    want = Counter()
    for _, record in brute.product_lines(sf001):
        if not brute.violations(record) and record.get("store_name") is not None and record.get("date") is not None:
            want[record["store_name"], record["date"]] += 1
    got = {(r.store_name, str(r.date)): r.records for r in table.read(spark).collect()}
    assert got == dict(want)
