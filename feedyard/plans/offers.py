"""Jobs that compare offers, sales and shops over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions import periods
from feedyard.operators import messages as msg
from feedyard.operators import products as prod
from feedyard.operators import purchases as pu
from feedyard.operators import ratings as rt
from feedyard.operators import shop_api
from feedyard.operators.aggregate import exact_sum
from feedyard.sources.catalog import read_table

PRODUCT = ["countrycode", "currency", "brand", "model"]


def complete_offers(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the valid product records that lack no property."""
    return prod.valid_typed(lines, keep).dropna()


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the lowest current price per piece, the shop that asks it, and how many shops offer it.

    A shop's current offers of a product are those of its latest date for it.
    """
    offers = complete_offers(read_table(spark, data_dir, "product_messages")).where("price > 0")
    piece = F.min(F.col("price") / F.col("quantity")).alias("unit_price")
    dated = offers.groupBy(*PRODUCT, "store_name", "date").agg(piece)
    current = dated.groupBy(*PRODUCT, "store_name").agg(
        F.max_by("unit_price", "date").alias("unit_price"), F.max("date").alias("offered_on")
    )
    best = F.min(F.struct("unit_price", "store_name", "offered_on")).alias("_best")
    return current.groupBy(*PRODUCT).agg(best, F.count("*").alias("shops")).select(*PRODUCT, "_best.*", "shops")


def offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when until when each price of each shop's offer held.

    A date's price is that of its record landed last, so late files correct the history.
    """
    offer = ["store_name", *PRODUCT, "quantity"]
    records = complete_offers(read_table(spark, data_dir, "product_messages"), ("landed_at", "line_id"))
    price = F.max_by("price", F.struct("landed_at", "line_id")).alias("price")
    daily = records.groupBy(*offer, "date").agg(price)
    by_date = Window.partitionBy(*offer).orderBy("date")
    before = F.lag("price").over(by_date)
    starts = daily.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("price")))
    return starts.select(
        *offer, F.col("date").alias("valid_from"), F.lead("date").over(by_date).alias("valid_to"), "price"
    )


def value_for_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, model and currency, the mean price per piece beside the mean ratings."""
    records = msg.records(read_table(spark, data_dir, "product_messages"), "products").select(*prod.typed())
    offers = records.where("brand is not null and model is not null and currency is not null and price > 0 and quantity >= 1")
    priced = offers.groupBy("brand", "model", "currency").agg(
        F.count("*").alias("offers"), F.avg(F.col("price") / F.col("quantity")).alias("unit_price")
    )
    rated = rt.well_formed(read_table(spark, data_dir, "rating_lines")).groupBy("brand", "model").agg(
        F.count("*").alias("ratings"),
        F.avg("absorption_rate").alias("absorption_rate"),
        F.avg(F.coalesce("comfort", F.lit(4))).alias("comfort"),
    )
    return priced.join(rated, ["brand", "model"])


def euros_on(days: DataFrame, rates: DataFrame) -> DataFrame:
    """(currency, day, euros): the latest rate quoted on or before each of ``days`` (currency, day)."""
    asked = days.select("currency", "day", F.lit(None).cast("double").alias("euros"), F.lit(True).alias("asked"))
    quoted = rates.where("euros is not null").select("currency", F.col("rate_date").alias("day"), "euros", F.lit(False).alias("asked"))
    dates = asked.union(quoted).groupBy("currency", "day").agg(F.max("euros").alias("euros"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("currency").orderBy("day")
    carried = dates.withColumn("euros", F.last("euros", ignorenulls=True).over(so_far))
    return carried.where("asked and euros is not null").select("currency", "day", "euros")


def brand_revenue_in_euros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and brand, the revenue of all currencies in euros at the rate of the purchase day.

    Amounts are summed per day and currency first, so only those sums meet the rates.
    """
    columns = ["purchased_at", "brand", "currency", "quantity", "price"]
    current = pu.current_versions(read_table(spark, data_dir, "purchases"), columns).where("purchased_at is not null")
    amount = F.col("quantity") * F.col("price")
    daily = current.groupBy(periods.utc_day("purchased_at").alias("day"), "brand", "currency").agg(
        F.count("*").alias("purchases"), F.sum(amount).alias("amount"), F.count(amount).alias("amounts")
    )
    foreign = daily.where("currency <> 'EUR'").select("currency", "day")
    rates = euros_on(foreign, read_table(spark, data_dir, "exchange_rates"))
    rate = F.when(F.col("currency") == "EUR", 1.0).otherwise(F.col("euros"))
    converted = daily.join(rates, ["currency", "day"], "left").withColumn("_rate", rate)
    return converted.groupBy(F.trunc("day", "month").alias("month"), "brand").agg(
        F.sum("purchases").alias("purchases"),
        F.sum(F.col("amount") * F.col("_rate")).alias("revenue_eur"),
        F.sum(F.when(F.col("_rate").isNull(), F.col("amounts")).otherwise(0)).alias("unconverted"),
    )


def _country_keys(countries: DataFrame, markets: DataFrame) -> DataFrame:
    """(country, key) for normalised ``countries``: each is its own key and has those of markets it names."""
    names = markets.select(
        F.explode(F.array(F.lower(F.trim("country")), F.lower(F.trim("countrycode")))).alias("country"),
        F.concat(F.lit("market "), "countrycode").alias("key"),
    )
    own = countries.select("country", F.concat(F.lit("country "), "country").alias("key"))
    return own.union(countries.join(names, "country").select("country", "key"))


def campaign_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, purchases in its country while it ran and on equally many days before.

    Purchases are counted per country and day first; campaigns meet only those counts.
    """
    columns = ["purchased_at", "country", "quantity"]
    current = pu.current_versions(read_table(spark, data_dir, "purchases"), columns).where("purchased_at is not null")
    daily = current.groupBy(F.lower(F.trim("country")).alias("country"), periods.utc_day("purchased_at").alias("day")).agg(
        F.count("*").alias("n"), exact_sum("quantity").alias("packs")
    )
    last_day = daily.agg(F.max("day")).first()[0]
    end = F.coalesce("end_date", F.lit(last_day).cast("date"))
    days = F.greatest(F.coalesce(F.datediff(end, "start_date") + 1, F.lit(0)), F.lit(0))
    campaigns = read_table(spark, data_dir, "campaigns").dropDuplicates(["utm_campaign"]).select(
        "utm_campaign", "country", "start_date", days.cast("int").alias("days"), F.lower(F.trim("country")).alias("_own")
    )
    markets = read_table(spark, data_dir, "markets")
    theirs = _country_keys(campaigns.select(F.col("_own").alias("country")).distinct(), markets)
    bought = _country_keys(daily.select("country").distinct().dropna(), markets).withColumnRenamed("country", "_bought")
    same = theirs.join(bought, "key").select(F.col("country").alias("_own"), "_bought").distinct()
    sales = daily.withColumnRenamed("country", "_bought").withColumnRenamed("packs", "_packs")
    met = campaigns.join(same, "_own", "left").join(sales, "_bought", "left")
    since = F.datediff("day", "start_date")
    running = (since >= 0) & (since < F.col("days"))
    before = (since < 0) & (since >= -F.col("days"))
    return met.groupBy("utm_campaign", "country", "days").agg(
        F.coalesce(F.sum(F.when(running, F.col("n"))), F.lit(0)).alias("purchases"),
        exact_sum(F.when(running, F.col("_packs"))).alias("packs"),
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).alias("purchases_before"),
    )


def consecutive(listings: DataFrame) -> DataFrame:
    """(listing_id, requested_at, previous_listing_id) of all but the first of ``listings`` by time.

    Listings are put in order within their day; a day's first follows the last
    of the latest day before that has any.  Only days are ordered as a whole.
    """
    order = F.struct("requested_at", "listing_id")
    dated = listings.select("listing_id", "requested_at", periods.utc_day("requested_at").alias("day"))
    within = dated.withColumn("_previous", F.lag("listing_id").over(Window.partitionBy("day").orderBy(order)))
    last = dated.groupBy("day").agg(F.max_by("listing_id", order).alias("_last"))
    carried = last.select("day", F.lag("_last").over(Window.orderBy("day")).alias("_carried"))
    found = within.join(carried, "day").withColumn("previous_listing_id", F.coalesce("_previous", "_carried"))
    return found.where("previous_listing_id is not null").select("listing_id", "requested_at", "previous_listing_id")


def shop_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which shops each successful listing adds or drops compared with the one before."""
    listings = read_table(spark, data_dir, "shop_listings")
    pairs = consecutive(shop_api.successful_listings(listings))
    names = shop_api.listed_shops(listings).select(F.col("listing_id").alias("_named"), "shop_name")
    columns = ["listing_id", "previous_listing_id", "requested_at", "shop_name"]
    now = pairs.join(names, F.col("listing_id") == F.col("_named")).select(*columns, F.lit(1).alias("_side"))
    then = pairs.join(names, F.col("previous_listing_id") == F.col("_named")).select(*columns, F.lit(-1).alias("_side"))
    changed = now.union(then).groupBy(*columns).agg(F.sum("_side").alias("_side")).where("_side <> 0")
    return changed.select(*columns, F.when(F.col("_side") > 0, "added").otherwise("disappeared").alias("change"))


# --- the same results in SQL, for DuckDB -------------------------------------------------------

_CURRENT_SQL = """
current AS (
  SELECT *, CAST(timezone('UTC', purchased_at) AS DATE) AS day FROM (
    SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY recorded_at DESC) = 1
  ) WHERE purchased_at IS NOT NULL
)"""

BRAND_REVENUE_IN_EUROS_SQL = "WITH" + _CURRENT_SQL + """,
valued AS (
  SELECT *, quantity * price AS amount,
         CASE WHEN currency = 'EUR' THEN 1.0 ELSE (
           SELECT arg_max(r.euros, r.rate_date) FROM exchange_rates r
           WHERE r.currency = c.currency AND r.rate_date <= c.day AND r.euros IS NOT NULL
         ) END AS rate
  FROM current c
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, brand, count(*) AS purchases,
       sum(amount * rate) AS revenue_eur, count(*) FILTER (WHERE rate IS NULL AND amount IS NOT NULL) AS unconverted
FROM valued GROUP BY 1, 2
"""

CAMPAIGN_SALES_SQL = "WITH" + _CURRENT_SQL + """,
ran AS (
  SELECT DISTINCT utm_campaign, country, start_date,
         greatest(0, coalesce(end_date, (SELECT max(day) FROM current)) - start_date + 1) AS days
  FROM campaigns
),
met AS (
  SELECT r.utm_campaign, c.quantity, c.day - r.start_date AS since
  FROM ran r JOIN current c
    ON lower(trim(c.country)) = lower(trim(r.country))
    OR EXISTS (SELECT 1 FROM markets m
               WHERE lower(trim(c.country)) IN (lower(m.country), lower(m.countrycode))
                 AND lower(trim(r.country)) IN (lower(m.country), lower(m.countrycode)))
)
SELECT r.utm_campaign, r.country, CAST(r.days AS INTEGER) AS days,
       count(since) FILTER (WHERE since >= 0 AND since < r.days) AS purchases,
       CAST(sum(quantity) FILTER (WHERE since >= 0 AND since < r.days) AS BIGINT) AS packs,
       count(since) FILTER (WHERE since < 0 AND since >= -r.days) AS purchases_before
FROM ran r LEFT JOIN met USING (utm_campaign) GROUP BY 1, 2, 3
"""
