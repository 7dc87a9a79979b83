"""Jobs over purchase events (table ``purchases``) and ad campaigns (table ``campaigns``)."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard import session
from feedyard.functions import periods
from feedyard.operators import purchases as pu
from feedyard.operators.aggregate import exact_sum, group_stats
from feedyard.operators.upsert import UpsertTable
from feedyard.sources import sinks
from feedyard.sources.catalog import read_table

CAMPAIGN_SCHEMA = (
    "country string, utm_campaign string, airtime_in_minutes bigint, start_date date, end_date date"
)


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


# --- statistics -------------------------------------------------------------------------------


def salary_stats_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer country: mean, sample standard deviation (NaN for one value) and max salary."""
    return group_stats(_purchases(spark, data_dir), ["country"], "salary", "salary")


def purchase_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per whole hours between purchased_at and recorded_at, with distinct purchases."""
    p = _purchases(spark, data_dir).where(F.col("purchased_at").isNotNull())
    lag = periods.whole_hours_between("recorded_at", "purchased_at")
    return p.groupBy(lag.alias("lag_hours")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("purchase_id").alias("purchases")
    )


def approx_distinct_purchases_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct purchase_id per UTC purchase day (HyperLogLog++)."""
    p = _purchases(spark, data_dir).where(F.col("purchased_at").isNotNull())
    return p.groupBy(periods.utc_day("purchased_at").alias("day")).agg(
        F.approx_count_distinct("purchase_id", rsd).alias("purchases")
    )


# --- versions -------------------------------------------------------------------------------------


def purchases_dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the purchases feed (corrections, which differ, all stay)."""
    return _purchases(spark, data_dir).distinct()


def purchases_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a persistent purchases table in two batches, then merge a batch again."""
    feed = _purchases(spark, data_dir)
    path = posixpath.join(session.run_dir(spark, "purchases_upsert"), "purchases")
    table = UpsertTable(path, "purchase_id", "recorded_at", feed.select(*pu.COLUMNS).schema)
    lo, hi = feed.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    if lo is not None:
        middle = lo + (hi - lo) / 2
        later = feed.where(F.col("recorded_at") > F.lit(middle))
        table.merge(later)
        table.merge(feed.where(F.col("recorded_at") <= F.lit(middle)))
        table.merge(later)
    return table.read(spark, pu.COLUMNS)


# --- period reports -------------------------------------------------------------------------------


def _current_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions with a purchase time, reduced to the columns the sales reports read."""
    cur = pu.current_versions(_purchases(spark, data_dir), pu.REPORT_COLUMNS)
    return cur.where(F.col("purchased_at").isNotNull())


def daily_report(purchases: DataFrame, start: dt.date | str) -> DataFrame:
    """Per UTC day from ``start`` and currency: purchases, packs and revenue over current versions."""
    cur = pu.current_versions(purchases, pu.REPORT_COLUMNS).where(
        F.unix_micros("purchased_at") >= F.lit(periods.date_start_micros(start))
    )
    return cur.groupBy(periods.utc_day("purchased_at").alias("day"), "currency").agg(*pu.sales_measures())


def daily_purchase_report(spark: SparkSession, data_dir: str, start: str = "2023-07-01") -> DataFrame:
    """Per UTC day from ``start`` and currency: purchases, packs and revenue over current purchase versions."""
    return daily_report(_purchases(spark, data_dir), start)


def odd_day_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period starting 05:00 UTC on odd days of the month and currency, over current versions."""
    cur = _current_with_time(spark, data_dir)
    return cur.groupBy(periods.odd_day_period_start("purchased_at").alias("period_start"), "currency").agg(
        *pu.sales_measures()
    )


def weekly_emea_sales(current: DataFrame, markets: DataFrame) -> DataFrame:
    """Weekly (Monday 07:00 UTC) sales per EMEA market country and currency."""
    emea = pu.match_markets(current, markets).where(F.col("region") == F.lit("EMEA"))
    return emea.groupBy(
        periods.week_start_monday_0700("purchased_at").alias("week_start"),
        F.col("market_country").alias("country"),
        "currency",
    ).agg(*pu.sales_measures())


WEEKLY_EMEA_SCHEMA = (
    "week_start timestamp, country string, currency string, purchases bigint, packs bigint, revenue double, week string"
)


def publish_weekly(report: DataFrame, path: str, weeks: list | None = None) -> None:
    """Publish the report with one folder per week; only the weeks in ``report`` (or ``weeks``) change."""
    with_week = report.withColumn("week", periods.utc_day("week_start").cast("string"))
    if weeks is None:
        sinks.overwrite_partitions(with_week, path, "week")
    else:
        sinks.rewrite_partitions(session.checkpointed(with_week), path, "week", weeks)


def weekly_emea_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly EMEA sales per market country and currency, published with one folder per week and read back."""
    report = weekly_emea_sales(_current_with_time(spark, data_dir), read_table(spark, data_dir, "markets"))
    path = posixpath.join(session.run_dir(spark, "weekly_emea_sales_report"), "report")
    publish_weekly(report, path)
    return sinks.read_parquet(spark, path, WEEKLY_EMEA_SCHEMA).drop("week")


# --- day-partitioned table -------------------------------------------------------------------------


def day_rows(current: DataFrame) -> DataFrame:
    """Current versions with a purchase time, keyed by their UTC purchase day."""
    return current.where(F.col("purchased_at").isNotNull()).select(
        periods.utc_day("purchased_at").alias("purchase_day"), *pu.COLUMNS
    )


def rewrite_days(purchases: DataFrame, path: str, days: list[dt.date] | None = None) -> None:
    """Rebuild the given days (all days when None) of the day-partitioned table from current versions.

    Only those days' partitions are replaced; a listed day with no current
    purchases left has its partition removed.
    """
    rows = day_rows(pu.current_versions(purchases))
    if days is None:
        sinks.overwrite_partitions(rows, path, "purchase_day")
    else:
        # Only the rewritten days are materialised (checkpoint), then written.
        wanted = [str(d) for d in days]
        rows = session.checkpointed(rows.where(F.col("purchase_day").cast("string").isin(*wanted)))
        sinks.rewrite_partitions(rows, path, "purchase_day", days)


def rewrite_purchase_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the day-partitioned table, then rewrite its first day again (a retry changes nothing)."""
    feed = _purchases(spark, data_dir)
    path = posixpath.join(session.run_dir(spark, "rewrite_purchase_day"), "purchases")
    rewrite_days(feed, path)
    first = feed.where(F.col("purchased_at").isNotNull()).agg(F.min(periods.utc_day("purchased_at"))).first()[0]
    if first is not None:
        rewrite_days(feed, path, [first])
    schema = day_rows(feed.select(*pu.COLUMNS)).schema
    return sinks.read_parquet(spark, path, schema).select(*schema.names)


# --- campaigns --------------------------------------------------------------------------------------


def campaign_frame_from_rows(spark: SparkSession, rows: list) -> DataFrame:
    """Campaigns table from local records; the declared schema keeps all-null columns typed."""
    return spark.createDataFrame(rows, CAMPAIGN_SCHEMA)


def campaign_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaigns records as a typed table, values unchanged."""
    c = read_table(spark, data_dir, "campaigns")
    return c.select(*[F.col(f.split()[0]).cast(f.split()[1]) for f in CAMPAIGN_SCHEMA.split(", ")])


def campaign_airtime_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country over distinct campaign rows: campaigns, total airtime and open campaigns."""
    c = read_table(spark, data_dir, "campaigns").distinct()
    return c.groupBy("country").agg(
        F.count(F.lit(1)).alias("campaigns"),
        exact_sum("airtime_in_minutes").alias("airtime_in_minutes"),
        F.count_if(F.col("end_date").isNull()).alias("open_campaigns"),
    )



def _changed(c: str) -> F.Column:
    """True when a column holds more than one value among a purchase's versions (NULL counts as a value)."""
    x = F.col(c)
    differ = F.coalesce(F.min(x) != F.max(x), F.lit(False))
    return differ | ((F.count(x) > 0) & (F.count(x) < F.count(F.lit(1))))


def purchase_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases sent in more than one version, with what changed between versions.

    Exact repeats are one version.  Per purchase_id with two or more distinct
    versions: versions, the first and last recorded_at, and whether quantity
    or price changed.  Both steps are aggregates, so a purchase re-sent very
    often is combined on the map side.
    """
    versions = _purchases(spark, data_dir).distinct()
    out = versions.groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        _changed("quantity").alias("quantity_changed"),
        _changed("price").alias("price_changed"),
    )
    return out.where(F.col("versions") >= 2)

# --- the same results in SQL, for DuckDB -------------------------------------------------------

_CURRENT_SQL = """
current AS (
  SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY recorded_at DESC) = 1
)"""

SALARY_STATS_SQL = """
SELECT country,
       CAST(avg(salary) AS DOUBLE) AS average_salary,
       CASE WHEN count(salary) = 1 THEN CAST('NaN' AS DOUBLE) ELSE stddev_samp(salary) END AS stddev_salary,
       max(salary) AS highest_salary
FROM purchases GROUP BY country
"""

PURCHASE_LATENESS_SQL = """
SELECT CAST(floor((epoch_us(recorded_at) - epoch_us(purchased_at)) / 3600000000.0) AS BIGINT) AS lag_hours,
       count(*) AS rows, count(DISTINCT purchase_id) AS purchases
FROM purchases WHERE purchased_at IS NOT NULL GROUP BY 1
"""

PURCHASES_DEDUP_SQL = "SELECT DISTINCT * FROM purchases"

CURRENT_PURCHASES_SQL = "WITH" + _CURRENT_SQL + " SELECT * FROM current"

DAILY_PURCHASE_REPORT_SQL = "WITH" + _CURRENT_SQL + """
SELECT CAST(timezone('UTC', purchased_at) AS DATE) AS day, currency,
       count(*) AS purchases, CAST(sum(quantity) AS BIGINT) AS packs, sum(quantity * price) AS revenue
FROM current WHERE purchased_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00'
GROUP BY 1, 2
"""

ODD_DAY_PURCHASE_REPORT_SQL = "WITH" + _CURRENT_SQL + """,
shifted AS (
  SELECT *, CAST(timezone('UTC', purchased_at) - INTERVAL 5 HOUR AS DATE) AS d
  FROM current WHERE purchased_at IS NOT NULL
)
SELECT CAST(d - CAST((day(d) - 1) % 2 AS INTEGER) AS TIMESTAMP) + INTERVAL 5 HOUR AS period_start, currency,
       count(*) AS purchases, CAST(sum(quantity) AS BIGINT) AS packs, sum(quantity * price) AS revenue
FROM shifted GROUP BY 1, 2
"""

WEEKLY_EMEA_SALES_SQL = "WITH" + _CURRENT_SQL + """
SELECT time_bucket(INTERVAL 7 DAY, timezone('UTC', c.purchased_at), TIMESTAMP '2023-01-02 07:00:00') AS week_start,
       m.country AS country, c.currency,
       count(*) AS purchases, CAST(sum(c.quantity) AS BIGINT) AS packs, sum(c.quantity * c.price) AS revenue
FROM current c
JOIN markets m
  ON lower(trim(c.country)) = lower(trim(m.country)) OR lower(trim(c.country)) = lower(trim(m.countrycode))
WHERE c.purchased_at IS NOT NULL AND m.region = 'EMEA'
GROUP BY 1, 2, 3
"""

APPROX_DISTINCT_PURCHASES_EXACT_SQL = """
SELECT CAST(timezone('UTC', purchased_at) AS DATE) AS day, count(DISTINCT purchase_id) AS purchases
FROM purchases WHERE purchased_at IS NOT NULL GROUP BY 1
"""

REWRITE_PURCHASE_DAY_SQL = "WITH" + _CURRENT_SQL + """
SELECT CAST(timezone('UTC', purchased_at) AS DATE) AS purchase_day, *
FROM current WHERE purchased_at IS NOT NULL
"""

CAMPAIGN_FRAME_SQL = "SELECT country, utm_campaign, airtime_in_minutes, start_date, end_date FROM campaigns"

CAMPAIGN_AIRTIME_SQL = """
SELECT country, count(*) AS campaigns, CAST(sum(airtime_in_minutes) AS BIGINT) AS airtime_in_minutes,
       count(*) FILTER (WHERE end_date IS NULL) AS open_campaigns
FROM (SELECT DISTINCT * FROM campaigns) GROUP BY country
"""

PURCHASE_CORRECTIONS_SQL = """
SELECT purchase_id, count(*) AS versions, min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       count(DISTINCT coalesce(CAST(quantity AS VARCHAR), '<null>')) > 1 AS quantity_changed,
       count(DISTINCT coalesce(CAST(price AS VARCHAR), '<null>')) > 1 AS price_changed
FROM (SELECT DISTINCT * FROM purchases)
GROUP BY purchase_id HAVING count(*) >= 2
"""
