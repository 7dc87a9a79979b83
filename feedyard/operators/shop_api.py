"""Replies of the shop API: the shops listing and each shop's items.

A reply is successful when its status is 200 and its body parses as a JSON
object whose ``items`` (or ``shops``) value is an array.  Cut-off bodies do
not parse and count as failures.  "Latest" picks use ``versions.latest``, an
aggregate, so a shop asked a million times is reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions import json_values as jv
from feedyard.operators import contract as ct
from feedyard.operators.versions import latest

ITEMS = "_items"


def with_items(responses: DataFrame) -> DataFrame:
    """Add ``_items`` (``array<variant>``, NULL unless the reply is successful) and ``ok``."""
    body = jv.parse(F.col("body"))
    items = F.when(F.col("status_code") == 200, jv.as_array(jv.field(body, "items")))
    return responses.withColumn(ITEMS, items).withColumn("ok", F.col(ITEMS).isNotNull())


def successful(responses: DataFrame) -> DataFrame:
    """Replies with status 200 whose body is a JSON object with an ``items`` array."""
    return with_items(responses).where(F.col("ok"))


def latest_successful(responses: DataFrame, carried: Column | None = None) -> DataFrame:
    """Per shop_name, the successful reply with the greatest requested_at (ties: larger response_id).

    ``_items`` holds what ``carried`` makes of the reply's items, by default all
    of them, so that only what the caller needs goes through the shuffle.
    """
    items = F.col(ITEMS) if carried is None else carried
    ok = successful(responses).select("shop_name", "response_id", "requested_at", items.alias(ITEMS))
    return latest(ok, "shop_name", ["requested_at", "response_id"])


def items_flat(responses: DataFrame) -> DataFrame:
    """One row per element of every successful reply: response_id, shop_name, item_index, _item."""
    ok = successful(responses)
    return ok.select("response_id", "shop_name", F.posexplode(ITEMS).alias("item_index", "_item"))


def tagged_item_map(item: Column, shop: Column) -> Column:
    """The item object with ``store_name`` set to the shop (added, or replacing the old value)."""
    m = jv.as_object_map(item)
    without = F.map_filter(m, lambda k, _: k != F.lit("store_name"))
    return F.map_concat(without, F.create_map(F.lit("store_name"), shop.cast("variant")))


def tagged_item(item: Column, shop: Column) -> Column:
    """The tagged item as a Variant object; NULL when the item is not an object."""
    return F.when(jv.is_object(item), F.to_variant_object(tagged_item_map(item, shop)))


def api_typed(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed product rows of every item object of every successful reply, tagged with the shop."""
    flat = items_flat(responses).where(jv.is_object(F.col("_item")))
    rec = F.col("_item")
    cols = [
        (F.col("shop_name") if p == "store_name" else ct.typed_value(ct.PRODUCTS, rec, p)).alias(p)
        for p in ct.PRODUCTS.properties
    ]
    return flat.select(*keep, *cols)


def successful_listings(listings: DataFrame) -> DataFrame:
    """Listings with status 200 whose body is a JSON object with a ``shops`` array (as ``_shops``)."""
    body = jv.parse(F.col("body"))
    shops = F.when(F.col("status_code") == 200, jv.as_array(jv.field(body, "shops")))
    return listings.select("listing_id", "requested_at", shops.alias("_shops")).where(F.col("_shops").isNotNull())


def _names(ok: DataFrame) -> DataFrame:
    names = ok.select("listing_id", "requested_at", F.posexplode("_shops").alias("pos", "_name"))
    return names.where(jv.is_string(F.col("_name"))).withColumn("shop_name", jv.as_string(F.col("_name")))


def listed_shops(listings: DataFrame) -> DataFrame:
    """One row per (successful listing, distinct string name): position of first occurrence and copies."""
    return _names(successful_listings(listings)).groupBy("listing_id", "requested_at", "shop_name").agg(
        F.min("pos").cast("int").alias("first_position"), F.count(F.lit(1)).cast("int").alias("copies")
    )


def latest_listing_shops(listings: DataFrame) -> DataFrame:
    """Distinct shop names of the latest successful listing (all listings tied on requested_at).

    The latest listing is chosen among all successful ones, so a latest
    listing with an empty array lists no shops.
    """
    ok = successful_listings(listings)
    newest = ok.agg(F.max("requested_at").alias("_t"))
    # One-row aggregate joined on equality: planned as a broadcast of a single row.
    latest = ok.join(F.broadcast(newest), ok["requested_at"] == newest["_t"]).drop("_t")
    return _names(latest).select("shop_name").distinct()
