"""Reports that bring several feeds together: sales against people, revisions, prices over time, products."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions import json_values as jv
from feedyard.functions import periods
from feedyard.operators import messages as msg
from feedyard.operators import purchases as pu
from feedyard.operators import ratings as rt
from feedyard.operators import shop_api
from feedyard.operators.aggregate import exact_sum
from feedyard.plans.offers import complete_offers
from feedyard.sources.catalog import read_table


def market_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market country: current purchases and their packs, inhabitants, and purchases per 1,000 of them.

    Countries with either purchases or census rows are there; the rate is null
    where no inhabitants are known.
    """
    markets = read_table(spark, data_dir, "markets")
    current = pu.current_versions(read_table(spark, data_dir, "purchases"), ["country", "quantity"])
    sold = pu.match_markets(current, markets).groupBy("market_country").agg(
        F.count("*").alias("purchases"), exact_sum("quantity").alias("packs")
    )
    census = pu.match_markets(read_table(spark, data_dir, "demographics").select("country", "inhabitants"), markets)
    people = census.groupBy("market_country").agg(exact_sum("inhabitants").alias("inhabitants"))
    both = sold.join(people, "market_country", "full_outer").withColumn("purchases", F.coalesce("purchases", F.lit(0)))
    rate = F.when(F.col("inhabitants") > 0, 1000 * F.col("purchases") / F.col("inhabitants"))
    return both.select(
        F.col("market_country").alias("country"), "purchases", "packs", "inhabitants", rate.alias("purchases_per_1000")
    )


MARKET_PENETRATION_SQL = """
WITH lookup AS (
    SELECT lower(trim(country)) AS key, country FROM markets
    UNION SELECT lower(trim(countrycode)), country FROM markets
), current AS (
    SELECT DISTINCT purchase_id, country, quantity FROM purchases
    QUALIFY rank() OVER (PARTITION BY purchase_id ORDER BY recorded_at DESC) = 1
), sold AS (
    SELECT l.country, count(*) AS purchases, CAST(sum(quantity) AS BIGINT) AS packs
    FROM current JOIN lookup l ON lower(trim(current.country)) = l.key GROUP BY l.country
), people AS (
    SELECT l.country, CAST(sum(inhabitants) AS BIGINT) AS inhabitants
    FROM demographics d JOIN lookup l ON lower(trim(d.country)) = l.key GROUP BY l.country
)
SELECT country, coalesce(purchases, 0), packs, inhabitants,
    CASE WHEN inhabitants > 0 THEN 1000 * coalesce(purchases, 0) / inhabitants END
FROM sold FULL JOIN people USING (country)
"""


def sales_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly EMEA sales report as known at the week's end, beside the same week with all later rows.

    A version of a purchase is in the published report of its own week if it was
    recorded before the week's end and the next version was not.  So each version
    is judged by the one after it, and no week needs a pass of its own.
    """
    columns = ["purchase_id", "recorded_at", *pu.REPORT_COLUMNS]
    versions = read_table(spark, data_dir, "purchases").select(*columns).distinct()
    later = F.lead("recorded_at").over(Window.partitionBy("purchase_id").orderBy("recorded_at"))
    dated = versions.withColumn("later", later).where(F.col("purchased_at").isNotNull())
    week = periods.week_start_monday_0700("purchased_at")
    end = F.timestamp_micros(F.unix_micros(week) + F.lit(periods.MICROS_PER_WEEK))
    judged = dated.select(
        week.alias("week_start"),
        "country", "currency",
        (F.col("quantity") * F.col("price")).alias("revenue"),
        ((F.col("recorded_at") < end) & F.coalesce(F.col("later") >= end, F.lit(True))).alias("published"),
        F.col("later").isNull().alias("final"),
    ).where("published or final")
    emea = pu.match_markets(judged, read_table(spark, data_dir, "markets")).where(F.col("region") == "EMEA")
    states = ("published", "final")
    return emea.groupBy("week_start", F.col("market_country").alias("country"), "currency").agg(
        *[F.count_if(state).alias(f"purchases_{state}") for state in states],
        *[F.sum(F.when(F.col(state), F.col("revenue"))).alias(f"revenue_{state}") for state in states],
    )


SALES_REPORT_REVISIONS_SQL = """
WITH weeks AS (
    SELECT DISTINCT date_trunc('week', purchased_at - INTERVAL 7 HOUR) + INTERVAL 7 HOUR AS week_start
    FROM purchases WHERE purchased_at IS NOT NULL
), known AS (
    SELECT DISTINCT week_start, p.* EXCLUDE (store_name, brand, model, salary)
    FROM weeks JOIN purchases p ON p.recorded_at < week_start + INTERVAL 7 DAY
    QUALIFY rank() OVER (PARTITION BY week_start, purchase_id ORDER BY recorded_at DESC) = 1
), final AS (
    SELECT DISTINCT date_trunc('week', purchased_at - INTERVAL 7 HOUR) + INTERVAL 7 HOUR AS week_start,
        * EXCLUDE (store_name, brand, model, salary)
    FROM purchases QUALIFY rank() OVER (PARTITION BY purchase_id ORDER BY recorded_at DESC) = 1
), both_ AS (
    SELECT *, true AS published FROM known
    WHERE purchased_at >= week_start AND purchased_at < week_start + INTERVAL 7 DAY
    UNION ALL SELECT *, false FROM final WHERE purchased_at IS NOT NULL
), lookup AS (
    SELECT lower(trim(country)) AS key, country, region FROM markets
    UNION SELECT lower(trim(countrycode)), country, region FROM markets
)
SELECT week_start, l.country, currency,
    count(*) FILTER (published), count(*) FILTER (NOT published),
    sum(quantity * price) FILTER (published), sum(quantity * price) FILTER (NOT published)
FROM both_ b JOIN lookup l ON lower(trim(b.country)) = l.key
WHERE region = 'EMEA' GROUP BY ALL
"""


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index of pack prices per country and currency, from products offered in successive months.

    A month's change is the geometric mean over the products that also have a
    price in the month before; the index multiplies the changes, from 100.
    """
    place, product = ["countrycode", "currency"], ["countrycode", "currency", "brand", "model"]
    offers = complete_offers(read_table(spark, data_dir, "product_messages")).where(F.col("price") > 0).distinct()
    monthly = offers.groupBy(*product, F.trunc("date", "month").alias("month")).agg(
        F.avg(F.ln(F.col("price") / F.col("quantity"))).alias("level")
    )
    # A product has one row per month at most.
    before = Window.partitionBy(*product).orderBy("month")
    risen = monthly.withColumns({"last_month": F.lag("month").over(before), "rise": F.col("level") - F.lag("level").over(before)})
    changes = risen.where(F.col("last_month") == F.add_months("month", -1)).groupBy(*place, "month").agg(
        F.count("*").alias("products"), F.avg("rise").alias("rise")
    )
    so_far = F.sum("rise").over(Window.partitionBy(*place).orderBy("month"))
    return changes.select(
        *place, "month", "products", F.exp("rise").alias("change"), (100 * F.exp(so_far)).alias("price_index")
    )


SOURCES = ("feed", "api", "purchases", "ratings")


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product of the feed, the shop API, purchases and ratings, with its sightings in each.

    Names that differ only in Unicode composition, outer spaces or letter case are
    one; the pair of names written most often stands for all.  Sightings are
    counted by written names first, so only different names are compared.
    """

    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    names = ("brand", "model")
    items = shop_api.items_flat(table("shop_responses"))
    seen = {
        "feed": msg.records(table("product_messages"), "products").select(*[jv.as_string(jv.field(msg.REC, n)).alias(n) for n in names]),
        "api": items.select(*[jv.as_string(jv.field("_item", n)).alias(n) for n in names]),
        "purchases": pu.current_versions(table("purchases"), list(names)).select(*names),
        "ratings": rt.well_formed(table("rating_lines")).select(*names),
    }
    written = None
    for source, rows in seen.items():
        named = rows.where((F.trim("brand") != "") & (F.trim("model") != "")).groupBy(*names).agg(F.count("*").alias("n"))
        named = named.withColumn("source", F.lit(source))
        written = named if written is None else written.unionByName(named)
    pairs = written.groupBy(*names).agg(
        *[F.sum(F.when(F.col("source") == source, F.col("n")).otherwise(0)).alias(source) for source in SOURCES],
        F.sum("n").alias("n"),
    )

    @F.arrow_udf("string")
    def same_name(texts: pa.Array) -> pa.Array:
        return pa.array((unicodedata.normalize("NFC", text).strip(" ").lower() for text in texts.to_pylist()), pa.string())

    best = F.min(F.struct((-F.col("n")).alias("_n"), "brand", "model")).alias("best")
    products = pairs.groupBy(same_name("brand").alias("_brand"), same_name("model").alias("_model")).agg(
        best, F.count("*").alias("spellings"), *[F.sum(source).alias(source) for source in SOURCES]
    )
    return products.select("best.brand", "best.model", "spellings", *SOURCES)
