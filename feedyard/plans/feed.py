"""Jobs over the landed JSON-lines message feed (table ``product_messages``).

Every job parses lines once (``messages.parse_lines``) and works on typed
columns; reports are declarative aggregates with map-side combining, so a shop
holding a tenth (or a third) of the records does not overload one task.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedyard import session
from feedyard.functions import json_values as jv
from feedyard.functions import periods
from feedyard.operators import contract as ct
from feedyard.operators import incremental
from feedyard.operators import messages as msg
from feedyard.operators import products as prod
from feedyard.operators import shop_api
from feedyard.operators.aggregate import mean, sample_stddev
from feedyard.operators.compare import bag_difference
from feedyard.sources import message_io, sinks
from feedyard.sources.catalog import read_table

log = logging.getLogger(__name__)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_messages")


# --- typed tables -------------------------------------------------------------------------


def product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per product RECORD line, with the record's undeclared keys."""
    lines = _feed(spark, data_dir)
    msg.require_single_contract(lines, "products")
    recs = msg.records(lines, "products")
    return recs.select("file_name", "line_no", *prod.typed(), msg.extra_keys(ct.PRODUCTS).alias("extra_keys"))


def product_records_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed rows of the valid product records."""
    return prod.valid_typed(_feed(spark, data_dir)).distinct()


def shops_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the second stream, ``shops``: one per RECORD line."""
    lines = _feed(spark, data_dir)
    msg.require_single_contract(lines, "shops")
    return msg.typed_records(lines, ct.SHOPS)


# --- validation -----------------------------------------------------------------------------


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product record with the sorted labels of the contract rules it breaks."""
    return prod.product_lines(_feed(spark, data_dir)).select("file_name", "line_no", "violations")


def quarantine(lines: DataFrame) -> DataFrame:
    """Unparsable lines and invalid product records, with the raw line and a reason."""
    bad = prod.classify(lines).where(F.col("outcome").isin("invalid", "unparsable"))
    return bad.select("file_name", "line_no", F.col("outcome").alias("reason"), "line")


def split_feed(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write valid product records, typed, and the quarantine, with raw text, in folders by outcome.

    One pass parses, writes and counts; the counts are logged.  Returns the
    written quarantine.
    """
    seen = Observation()
    outcomes = ("valid", "invalid", "unparsable")
    counts = [F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in outcomes]
    classified = prod.classify(lines).where(F.col("outcome").isNotNull()).observe(seen, *counts)
    path = posixpath.join(out_dir, "records")
    classified.write.partitionBy("outcome").parquet(path)
    log.info("feed split: %s", seen.get)
    written = sinks.read_parquet(spark, path, classified.schema).where("outcome <> 'valid'")
    return written.select("file_name", "line_no", F.col("outcome").alias("reason"), "line")


def quarantine_invalid_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records and the quarantine for the feed; return the quarantine.

    The quarantine holds unparsable lines and invalid records, with reasons.
    """
    return split_feed(spark, _feed(spark, data_dir), session.run_dir(spark, "quarantine_invalid_products"))


def product_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and rule, how many product record lines break that rule."""
    recs = prod.product_lines(_feed(spark, data_dir))
    store = jv.as_string(jv.field(F.col(msg.REC), "store_name"))
    broken = recs.select(store.alias("store_name"), F.explode("violations").alias("violation"))
    return broken.groupBy("store_name", "violation").agg(F.count(F.lit(1)).alias("records"))


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys outside the contract, with how many records and distinct shops hold each."""
    recs = msg.records(_feed(spark, data_dir), "products")
    store = jv.as_string(jv.field(F.col(msg.REC), "store_name"))
    keys = recs.select(store.alias("store_name"), F.explode(msg.extra_keys(ct.PRODUCTS)).alias("field"))
    return keys.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("store_name").alias("stores")
    )


# --- audits of files and lines ------------------------------------------------------------------


def message_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: its lines counted by message type, and whether it starts with SCHEMA."""
    parsed = msg.parse_lines(_feed(spark, data_dir))
    t = F.when(F.col("is_object"), F.col("msg_type"))
    is_schema = t == F.lit("SCHEMA")
    return parsed.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_schema).alias("schema_messages"),
        F.count_if(t == F.lit("RECORD")).alias("record_messages"),
        F.count_if(t == F.lit("STATE")).alias("state_messages"),
        F.count_if(~F.coalesce(t.isin("SCHEMA", "RECORD", "STATE"), F.lit(False))).alias("other_lines"),
        F.min_by(F.coalesce(is_schema, F.lit(False)), "line_no").alias("starts_with_schema"),
    )


def contract_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams announced with more than one different SCHEMA contract."""
    return msg.contract_conflicts(_feed(spark, data_dir))


# Record texts are long and mostly distinct, so this many are compared in one task.
LINES_PER_TASK = 100_000


def repeated_records(records: DataFrame, tasks: int) -> DataFrame:
    """Texts found at least twice in rows of (record, file_name), with how many copies and files there are.

    Rows are dealt to ``tasks`` before they are counted: a count ahead of that would hold
    nearly all texts of a task's input.  Copies are first counted per file, so those of a
    record that is everywhere do not meet in one task.
    """
    in_file = records.repartition(tasks, "record", "file_name").groupBy("record", "file_name")
    counted = in_file.agg(F.count(F.lit(1)).alias("copies")).repartition(tasks, "record").groupBy("record")
    found = counted.agg(F.sum("copies").alias("copies"), F.count("file_name").alias("files"))
    return found.where(F.col("copies") >= 2)


def duplicate_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record objects delivered at least twice, compared as parsed JSON."""
    lines = _feed(spark, data_dir)
    recs = msg.records(lines, "products")
    canon = recs.select(prod.record_json(F.col(msg.REC)).alias("record"), "file_name")
    return repeated_records(canon, 1 + lines.count() // LINES_PER_TASK)


def preview_product_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` feed lines by line_id (a top-n, planned as per-partition top-n then merge)."""
    return _feed(spark, data_dir).select("line_id", "file_name", "line_no", "line").orderBy("line_id").limit(n)


def daily_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day: files, product records, invalid records and unparsable lines."""
    parsed = msg.parse_lines(_feed(spark, data_dir))
    product = msg.is_record_of("products")
    invalid = product & ~ct.is_valid(ct.PRODUCTS, F.col(msg.REC))
    return parsed.groupBy(periods.utc_day("landed_at").alias("day")).agg(
        F.count_distinct("file_name").alias("files"),
        F.count_if(product).alias("records"),
        F.count_if(invalid).alias("invalid"),
        F.count_if(~F.col("is_object")).alias("unparsable"),
    )


def record_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product records counted by days between their record date and their file's landing day."""
    recs = msg.records(_feed(spark, data_dir), "products")
    d = jv.as_date(jv.field(F.col(msg.REC), "date"))
    lag = F.datediff(periods.utc_day("landed_at"), d)
    return (
        recs.select(lag.alias("lag_days"))
        .where(F.col("lag_days").isNotNull())
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def dated_day(path: Column) -> Column:
    """The first YYYY-MM-DD substring of a path that names a real date."""
    candidates = F.regexp_extract_all(path, F.lit(r"(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))"), 1)
    real = F.filter(candidates, lambda s: F.try_to_date(s, "yyyy-MM-dd").isNotNull())
    return F.try_to_date(F.get(real, 0), "yyyy-MM-dd")


def late_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files that landed after the day in their path, with how many days late."""
    files = _feed(spark, data_dir).groupBy("file_name").agg(
        F.min("landed_at").alias("_landed"), F.count(F.lit(1)).alias("lines")
    )
    out = files.select(
        "file_name",
        dated_day(F.col("file_name")).alias("dated_day"),
        periods.utc_day("_landed").alias("landed_day"),
        "lines",
    )
    out = out.where(F.col("dated_day").isNotNull() & (F.col("landed_day") > F.col("dated_day")))
    return out.select(
        "file_name", "dated_day", "landed_day",
        F.datediff("landed_day", "dated_day").alias("days_late"), "lines",
    )


# --- statistics ---------------------------------------------------------------------------------


def price_stats_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand over valid record lines: count, mean, sample stddev (NaN for one) and max price."""
    v = prod.valid_typed(_feed(spark, data_dir))
    return v.groupBy("brand").agg(
        F.count(F.lit(1)).alias("records"),
        mean("price").alias("average_price"),
        sample_stddev("price").alias("stddev_price"),
        F.max("price").alias("highest_price"),
    )


def approx_distinct_models_per_store(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct models per shop (HyperLogLog++, relative standard deviation ``rsd``)."""
    recs = msg.records(_feed(spark, data_dir), "products")
    r = F.col(msg.REC)
    pairs = recs.select(
        jv.as_string(jv.field(r, "store_name")).alias("store_name"),
        jv.as_string(jv.field(r, "model")).alias("model"),
    ).where(F.col("store_name").isNotNull() & F.col("model").isNotNull())
    return pairs.groupBy("store_name").agg(F.approx_count_distinct("model", rsd).alias("models"))


def approx_price_quantiles_by_brand(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of price per brand (rank error about 1/accuracy)."""
    recs = msg.records(_feed(spark, data_dir), "products")
    r = F.col(msg.REC)
    prices = recs.select(
        jv.as_string(jv.field(r, "brand")).alias("brand"),
        jv.as_double(jv.field(r, "price")).alias("price"),
    ).where(F.col("brand").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    out = prices.groupBy("brand").agg(F.count(F.lit(1)).alias("prices"), q.alias("_q"))
    return out.select("brand", "prices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# --- feed against the shop API ----------------------------------------------------------------


def _both_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feed = msg.records(_feed(spark, data_dir), "products").select(*prod.typed())
    api = shop_api.api_typed(read_table(spark, data_dir, "shop_responses"))
    return feed, api


def append_shop_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records and API items appended by field name, duplicates kept."""
    feed, api = _both_sides(spark, data_dir)
    return (
        feed.withColumn("source", F.lit("feed"))
        .unionByName(api.withColumn("source", F.lit("api")), allowMissingColumns=True)
        .select("source", *ct.PRODUCTS.properties)
    )


def products_vs_api_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product rows one side holds more often than the other."""
    feed, api = _both_sides(spark, data_dir)
    return bag_difference(feed, api, "feed_only", "api_only")


# --- publishing ---------------------------------------------------------------------------------


def products_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the products stream as CSV, contract properties as text columns, and read it back."""
    lines = _feed(spark, data_dir)
    out = posixpath.join(session.run_dir(spark, "products_to_csv"), "products")
    message_io.land_stream_as_csv(lines, ct.PRODUCTS, out)
    return sinks.read_csv(spark, out, ", ".join(f"`{p}` string" for p in ct.PRODUCTS.properties))


def distinct_valid_records(lines: DataFrame) -> DataFrame:
    """Distinct valid product records as JSON of their non-null contract keys.

    Typed rows are compared, so numbers compare by value (35 and 35.0 are one record).
    """
    return prod.valid_typed(lines).distinct().select(prod.contract_record_json().alias("record"))


def republish_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct valid records as a clean products message stream and read its records back."""
    out = session.run_dir(spark, "republish_clean_stream")
    message_io.write_stream(distinct_valid_records(_feed(spark, data_dir)), ct.PRODUCTS, out)
    written = message_io.read_record_texts(spark, out)
    return written.select(jv.plain_numbers(F.col("record")).alias("record"))


def publish_by_date(records: DataFrame, path: str, dates: list | None = None) -> None:
    """Publish typed records partitioned by ``date``; only the dates present (or ``dates``) change."""
    if dates is None:
        sinks.overwrite_partitions(records, path, "date")
    else:
        wanted = [str(d) for d in dates]
        rows = session.checkpointed(records.where(F.col("date").cast("string").isin(*wanted)))
        sinks.rewrite_partitions(rows, path, "date", dates)


def publish_products_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid typed records with a date, published as Parquet partitioned by date."""
    recs = prod.valid_typed(_feed(spark, data_dir)).where(F.col("date").isNotNull()).distinct()
    path = posixpath.join(session.run_dir(spark, "publish_products_by_date"), "products")
    publish_by_date(recs, path)
    cols = ["date"] + [p for p in ct.PRODUCTS.properties if p != "date"]
    return sinks.read_parquet(spark, path, ct.PRODUCTS.ddl()).select(*cols)


# --- daily runs -------------------------------------------------------------------------------


TYPED_LINES = f"file_name string, line_no int, {ct.PRODUCTS.ddl()}"


def typed_product_lines(lines: DataFrame) -> DataFrame:
    """One typed row per product RECORD line, with its file and line number."""
    return msg.typed_records(lines)


def daily_product_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the products table in daily-style incremental runs: two halves, then a no-op run."""
    lines = _feed(spark, data_dir)
    target = session.run_dir(spark, "daily_product_ingest")
    feeds = {"products": incremental.Feed(lines, typed_product_lines)}
    for cutoff in (incremental.landing_midpoint(lines), None, None):
        incremental.take(spark, feeds, target, cutoff)
    return incremental.read_taken(spark, target, "products", TYPED_LINES).drop(incremental.RUN)


# --- name quality ---------------------------------------------------------------------------------

# Names that differ only in letter case, trailing spaces or Unicode composition compare equal.
NAME_COLLATION = "UNICODE_CI_RTRIM"


def spelling_variants(names: DataFrame, collation: str = NAME_COLLATION) -> DataFrame:
    """Spellings of the same name under ``collation``, from rows of (field, name).

    Exact spellings are counted first (an aggregate, so a name used by a
    third of all records is combined on the map side); only the distinct
    spellings are grouped by their collation key.  Returns field, canonical
    (the most used spelling of its group; ties to the greater text), spelling
    and records, for groups with two or more spellings.
    """
    named = names.where(F.col("name").isNotNull())
    spellings = named.groupBy("field", "name").agg(F.count(F.lit(1)).alias("records"))
    key = F.collate(F.col("name"), collation)
    groups = (
        spellings.groupBy("field", key.alias("_key"))
        .agg(F.max_by("name", F.struct("records", "name")).alias("canonical"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .withColumnRenamed("field", "_field")
    )
    joined = spellings.join(groups, (spellings["field"] == groups["_field"]) & (key == groups["_key"]))
    return joined.select("field", F.col("canonical").cast("string"), F.col("name").alias("spelling"), "records")


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and shop names of the product records that are spelled more than one way."""
    recs = msg.records(_feed(spark, data_dir), "products")
    r = F.col(msg.REC)
    names = recs.select(
        F.explode(F.array(
            F.struct(F.lit("brand").alias("field"), jv.as_string(jv.field(r, "brand")).alias("name")),
            F.struct(F.lit("store_name").alias("field"), jv.as_string(jv.field(r, "store_name")).alias("name")),
        )).alias("_n")
    ).select("_n.field", "_n.name")
    return spelling_variants(names)


def currency_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product records priced in another currency than their market's.

    Records whose countrycode is exactly a market's code and whose currency
    differs from that market's currency; one row per (countrycode, currency)
    with the market's currency and how many record lines there are.
    """
    recs = msg.records(_feed(spark, data_dir), "products")
    r = F.col(msg.REC)
    priced = recs.select(
        jv.as_string(jv.field(r, "countrycode")).alias("countrycode"),
        jv.as_string(jv.field(r, "currency")).alias("currency"),
    ).where(F.col("countrycode").isNotNull() & F.col("currency").isNotNull())
    markets = read_table(spark, data_dir, "markets").select(
        "countrycode", F.col("currency").alias("market_currency")
    )
    joined = priced.join(markets, "countrycode").where(F.col("currency") != F.col("market_currency"))
    return joined.groupBy("countrycode", "currency", "market_currency").agg(F.count(F.lit(1)).alias("records"))


def missing_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC days between the first and last landing on which no feed file landed.

    For each such day, late_files counts files dated that day (in their path)
    that landed on a later day; status is 'late' when there is one, else
    'missing'.  The calendar is built from the one-row span of landing days,
    so its size is bounded by the number of days, not by the data.
    """
    files = _feed(spark, data_dir).groupBy("file_name").agg(F.min("landed_at").alias("_landed"))
    files = files.select(
        periods.utc_day("_landed").alias("landed_day"), dated_day(F.col("file_name")).alias("dated_day")
    )
    span = files.agg(F.min("landed_day").alias("lo"), F.max("landed_day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    landed = files.select(F.col("landed_day").alias("day")).distinct()
    gaps = calendar.join(landed, "day", "left_anti")
    late = (
        files.where(F.col("landed_day") > F.col("dated_day"))
        .groupBy(F.col("dated_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("late_files"))
    )
    out = gaps.join(late, "day", "left").select("day", F.coalesce(F.col("late_files"), F.lit(0)).alias("late_files"))
    status = F.when(F.col("late_files") > 0, F.lit("late")).otherwise(F.lit("missing"))
    return out.select("day", "late_files", status.alias("status"))
