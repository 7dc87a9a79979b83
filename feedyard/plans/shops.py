"""Jobs over the shop API: its listing of shops and each shop's items replies.

The API's items endpoint is replayed from the recorded replies in
``shop_responses`` (``RecordedShopApi``); the same jobs run live with
``HttpShopApi``.  Per-shop summaries are aggregates, so a shop asked very
often is combined on the map side.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard import session
from feedyard.functions import json_values as jv
from feedyard.operators import contract as ct
from feedyard.operators import shop_api
from feedyard.operators.aggregate import mean, sample_stddev
from feedyard.sources import message_io, sinks
from feedyard.sources.catalog import read_table
from feedyard.sources.rest import HttpShopApi, RecordedShopApi


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_responses")


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_listings")


def latest_shop_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, its most recent successful items reply and the number of items in it."""
    best = shop_api.latest_successful(_responses(spark, data_dir), F.size(shop_api.ITEMS).cast("int"))
    return best.select("shop_name", "response_id", "requested_at", F.col(shop_api.ITEMS).alias("items"))


def shop_items_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of every successful reply, the item kept as JSON text."""
    flat = shop_api.items_flat(_responses(spark, data_dir))
    item = jv.canonical_json(F.col("_item")).alias("item")
    return flat.select("response_id", "shop_name", F.col("item_index").cast("int"), item)


def first_item_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, the first item of its latest successful reply (NULL when that reply is empty)."""
    first = jv.canonical_json(F.get(shop_api.ITEMS, 0))
    best = shop_api.latest_successful(_responses(spark, data_dir), first)
    return best.select("shop_name", "response_id", F.col(shop_api.ITEMS).alias("item"))


def listed_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per successful listing and distinct shop name in it."""
    return shop_api.listed_shops(_listings(spark, data_dir))


def shop_response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: calls by outcome (ok, broken, errors, timeouts) and the last successful reply."""
    r = shop_api.with_items(_responses(spark, data_dir))
    status = F.col("status_code")
    return r.groupBy("shop_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("ok")).alias("ok"),
        F.count_if((status == 200) & ~F.col("ok")).alias("broken"),
        F.count_if(status.isNotNull() & (status != 200)).alias("errors"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.max(F.when(F.col("ok"), F.col("requested_at"))).alias("last_ok"),
    )


def shops_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed shops that never returned a usable item list, or only empty ones."""
    shops = shop_api.latest_listing_shops(_listings(spark, data_dir))
    r = shop_api.with_items(_responses(spark, data_dir))
    stats = r.groupBy("shop_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("ok")).alias("_ok"),
        F.count_if(F.col("ok") & (F.size(shop_api.ITEMS) > 0)).alias("_full"),
    )
    joined = shops.join(stats, "shop_name", "left")
    reason = F.when(F.coalesce(F.col("_ok"), F.lit(0)) == 0, F.lit("never_answered")).otherwise(F.lit("empty"))
    return joined.where(F.coalesce(F.col("_full"), F.lit(0)) == 0).select(
        "shop_name", reason.alias("reason"), F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts")
    )


def rest_fanout_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each shop of the latest listing, its items reply: response_id and body (NULL if none)."""
    shops = shop_api.latest_listing_shops(_listings(spark, data_dir))
    return RecordedShopApi(_responses(spark, data_dir)).fetch_items(shops).select("shop_name", "response_id", "body")


def fanout_with_retries(
    spark: SparkSession,
    data_dir: str,
    retries: int = 2,
    delay_seconds: float = 30.0,
) -> DataFrame:
    """Fetch every listed shop, retrying failed calls after a delay up to ``retries`` times."""
    shops = shop_api.latest_listing_shops(_listings(spark, data_dir))
    return RecordedShopApi(_responses(spark, data_dir)).fetch_with_retries(shops, retries, delay_seconds)


def tapped_items(
    listings: DataFrame,
    responses: DataFrame | None = None,
    api: HttpShopApi | None = None,
) -> DataFrame:
    """Items of each listed shop's reply, tagged with the shop.

    With ``api`` the items endpoint is called live, one request per listed
    shop; otherwise each shop's latest successful recorded reply in
    ``responses`` is used.  Columns: store_name, item_index, _record (variant
    object with store_name set).
    """
    shops = shop_api.latest_listing_shops(listings)
    if api is not None:
        best = shop_api.with_items(api.fetch_items(shops)).where(F.col("ok"))
    else:
        best = shop_api.latest_successful(responses.join(shops, "shop_name", "left_semi"))
    items = best.select("shop_name", F.posexplode(shop_api.ITEMS).alias("item_index", "_item"))
    items = items.where(jv.is_object(F.col("_item")))
    return items.select(
        F.col("shop_name").alias("store_name"),
        F.col("item_index").cast("int"),
        shop_api.tagged_item(F.col("_item"), F.col("shop_name")).alias("_record"),
    )


def shop_products_tap_job(tapped: DataFrame, out_dir: str) -> DataFrame:
    """Write tapped items as a products message stream (SCHEMA first in every file); return the rows written.

    The items are checkpointed first: live ones are asked for once, and the rows
    returned are those written.
    """
    rows = tapped.select("store_name", "item_index", jv.canonical_json(F.col("_record")).alias("record"))
    rows = session.checkpointed(rows)
    path = posixpath.join(out_dir, "products")
    message_io.write_stream(rows, ct.PRODUCTS, path)
    return rows


def shop_products_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the shop API into a products message stream; returns the RECORD rows written."""
    tapped = tapped_items(_listings(spark, data_dir), _responses(spark, data_dir))
    return shop_products_tap_job(tapped, session.run_dir(spark, "shop_products_tap"))


REPORT_TYPES = ct.PRODUCTS.ddl() + ", valid boolean"


def ingest_clean_report_job(
    spark: SparkSession,
    listings: DataFrame,
    responses: DataFrame | None,
    out_dir: str,
    api: HttpShopApi | None = None,
) -> DataFrame:
    """Ingest, clean and report in that order, as one callable job.

    1. ingest: fetch each listed shop's latest items, tag them with the shop,
       check them against the product contract and land them as CSV (typed
       values as text plus a ``valid`` flag; NULL distinct from empty text);
    2. clean: read the landed CSV back under the declared types and keep the
       distinct valid records;
    3. report: price statistics per brand, written as Parquet.
    """
    tapped = tapped_items(listings, responses, api)
    rec = F.col("_record")
    landed = tapped.select(*ct.typed_columns(ct.PRODUCTS, rec), ct.is_valid(ct.PRODUCTS, rec).alias("valid"))
    landing = posixpath.join(out_dir, "landing", "products")
    sinks.write_csv(landed, landing)

    clean = sinks.read_csv(spark, landing, REPORT_TYPES).where(F.col("valid")).drop("valid").distinct()
    report = clean.groupBy("brand").agg(
        F.count(F.lit(1)).alias("records"),
        mean("price").alias("average_price"),
        sample_stddev("price").alias("stddev_price"),
        F.max("price").alias("highest_price"),
    )
    path = posixpath.join(out_dir, "business", "price_report")
    sinks.publish_parquet(report, path)
    return spark.read.parquet(path)


def ingest_clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per brand over the distinct valid items of the listed shops, after landing them as CSV."""
    return ingest_clean_report_job(
        spark, _listings(spark, data_dir), _responses(spark, data_dir), session.run_dir(spark, "ingest_clean_report")
    )


# --- the same results in SQL, for DuckDB -------------------------------------------------------

_OK_REPLY = (
    "(status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.items') = 'ARRAY' ELSE false END)"
)

SHOP_RESPONSE_STATUS_SUMMARY_SQL = f"""
SELECT shop_name, count(*) AS calls,
       count(*) FILTER (WHERE coalesce({_OK_REPLY}, false)) AS ok,
       count(*) FILTER (WHERE status_code = 200 AND NOT coalesce({_OK_REPLY}, false)) AS broken,
       count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200) AS errors,
       count(*) FILTER (WHERE status_code IS NULL) AS timeouts,
       max(requested_at) FILTER (WHERE coalesce({_OK_REPLY}, false)) AS last_ok
FROM shop_responses GROUP BY shop_name
"""

LATEST_SHOP_RESPONSES_SQL = f"""
SELECT shop_name, response_id, requested_at,
       CAST(CASE WHEN json_valid(body) THEN json_array_length(body, '$.items') END AS INTEGER) AS items
FROM shop_responses WHERE coalesce({_OK_REPLY}, false)
QUALIFY row_number() OVER (PARTITION BY shop_name ORDER BY requested_at DESC, response_id DESC) = 1
"""
