"""Reports kept current: each call works on what is new and on what that changes."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard import session
from feedyard.functions import periods
from feedyard.operators import fingerprints, moments
from feedyard.operators import purchases as pu
from feedyard.operators.upsert import UpsertTable
from feedyard.operators.versions import latest
from feedyard.sources import sinks
from feedyard.sources.catalog import read_table

# --- salary statistics from daily summaries -----------------------------------------------------

SUMMARIES = "recorded_day date, country string, n bigint, mean double, m2 double, highest double, call int"


def salary_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries per UTC day of recording and country; a day that two calls saw counts as the later saw it."""
    return latest(sinks.read_parquet(spark, path, SUMMARIES), ["recorded_day", "country"], "call")


def keep_salary_summaries(purchases: DataFrame, path: str) -> None:
    """Store salary summaries per country for each UTC day of recording that is new or was the last one.

    Rows are recorded as they arrive, so earlier days are complete and are not read again.
    """
    stored = sinks.read_parquet(purchases.sparkSession, path, SUMMARIES)
    last, call = stored.agg(F.max("recorded_day"), F.coalesce(F.max("call"), F.lit(0))).first()
    if last is not None:
        begin = dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc)
        purchases = purchases.where(F.col("recorded_at") >= F.lit(begin))
    dated = purchases.withColumn("recorded_day", periods.utc_day("recorded_at"))
    parts = moments.moments(dated, ["recorded_day", "country"], "salary").withColumn("call", F.lit(call + 1))
    # A row per day and country fits in one file, which is there as a whole or not at all.
    parts.repartition(1).write.mode("append").parquet(path)


def salary_stats_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and maximum of salary per country, read from daily summaries that two calls stored."""
    purchases = read_table(spark, data_dir, "purchases")
    path = posixpath.join(session.run_dir(spark, "salary_stats_from_summaries"), "summaries")
    first, last = purchases.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    if first is not None:
        keep_salary_summaries(purchases.where(F.col("recorded_at") <= F.lit(first + (last - first) / 2)), path)
        keep_salary_summaries(purchases, path)
    highest = F.col("highest").cast(purchases.schema["salary"].dataType)
    return moments.stats(salary_summaries(spark, path).withColumn("highest", highest), ["country"], "salary")


# --- daily report amended by corrections --------------------------------------------------------

TOTALS = (
    "day date, currency string, purchases bigint, with_packs bigint, packs bigint, with_revenue bigint, "
    "revenue double, batch int"
)
MEASURES = ["purchases", "with_packs", "packs", "with_revenue", "revenue"]


class DailyReport:
    """Purchases, packs and revenue per UTC day and currency, kept below ``path``.

    A purchase that arrives again in a newer version is subtracted from the day it was
    counted on and added to the day it now belongs to.  Only these days' totals and the
    stored versions of the arriving purchases are looked up.
    """

    def __init__(self, path: str, schema: StructType):
        self.versions = UpsertTable(posixpath.join(path, "purchases"), "purchase_id", "recorded_at", schema)
        totals = StructType.fromDDL(TOTALS)
        self.totals = UpsertTable(posixpath.join(path, "totals"), ["day", "currency"], "batch", totals)

    def add(self, batch: DataFrame, number: int) -> None:
        """Take in ``batch``.  Numbers count up from 0; a call that stopped is repeated with its number."""
        spark = batch.sparkSession
        arrived = session.checkpointed(latest(batch.select(*self.versions.schema.names), "purchase_id", "recorded_at"))
        # Totals come first: until they hold the batch, the stored versions are those counted so far.
        if not self.totals.holds(spark, number):
            changes = session.checkpointed(self._changes(arrived))
            before = self.totals.rows_for(spark, changes).select(*changes.columns)
            after = changes.unionByName(before).groupBy("day", "currency").agg(*[F.sum(m).alias(m) for m in MEASURES])
            self.totals.merge(after.withColumn("batch", F.lit(number)), number)
        self.versions.merge(arrived, number)

    def _changes(self, arrived: DataFrame) -> DataFrame:
        """What ``arrived`` adds to the totals of each day and currency, and takes from them."""
        whole = F.struct(*arrived.columns)
        old = self.versions.rows_for(arrived.sparkSession, arrived).select("purchase_id", whole.alias("old"))
        pairs = arrived.select("purchase_id", whole.alias("new")).join(old, "purchase_id", "left")
        pairs = pairs.where(F.col("old").isNull() | (F.col("new.recorded_at") > F.col("old.recorded_at")))
        signed = pairs.select(F.explode(F.array(
            F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")),
            F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")),
        )).alias("_change")).select("_change.sign", "_change.row.*").where("purchased_at is not null")
        sign, revenue = F.col("sign"), F.col("quantity") * F.col("price")
        return signed.groupBy(periods.utc_day("purchased_at").alias("day"), "currency").agg(
            F.sum(sign).alias("purchases"),
            F.sum(F.when(F.col("quantity").isNotNull(), sign).otherwise(0)).alias("with_packs"),
            F.coalesce(F.sum(sign * F.col("quantity")), F.lit(0)).alias("packs"),
            F.sum(F.when(revenue.isNotNull(), sign).otherwise(0)).alias("with_revenue"),
            F.coalesce(F.sum(sign * revenue), F.lit(0.0)).alias("revenue"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """day, currency, purchases, packs and revenue; a sum over nulls alone is null."""
        return self.totals.read(spark).where("purchases > 0").select(
            "day", "currency", "purchases",
            F.when(F.col("with_packs") > 0, F.col("packs")).alias("packs"),
            F.when(F.col("with_revenue") > 0, F.col("revenue")).alias("revenue"),
        )


def daily_report_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily purchase report after the feed arrived in three batches, the middle one last."""
    feed = read_table(spark, data_dir, "purchases").select(*pu.COLUMNS)
    report = DailyReport(session.run_dir(spark, "daily_report_with_corrections"), feed.schema)
    first, last = feed.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    if first is not None:
        third = (last - first) / 3
        at = F.col("recorded_at")
        middle = (at > F.lit(first + third)) & (at <= F.lit(first + 2 * third))
        report.add(feed.where(at <= F.lit(first + third)), 0)
        report.add(feed.where(at > F.lit(first + 2 * third)), 1)
        report.add(feed.where(middle), 2)
    return report.read(spark)


# --- what the last day changed --------------------------------------------------------------------


def last_day_purchase_changes(spark: SparkSession, data_dir: str, ranges: int = 32) -> DataFrame:
    """Current purchases before and after the last UTC day of recording: the rows that only one of them holds."""
    feed = read_table(spark, data_dir, "purchases").select(*pu.COLUMNS)
    day = periods.utc_day("recorded_at")
    last = feed.agg(F.max(day)).first()[0]
    path = session.run_dir(spark, "last_day_purchase_changes")
    before, after = posixpath.join(path, "before"), posixpath.join(path, "after")
    fingerprints.publish(pu.current_versions(feed.where(day < F.lit(last))), before, ["purchase_id"], ranges)
    fingerprints.publish(pu.current_versions(feed), after, ["purchase_id"], ranges)
    return fingerprints.difference(spark, before, after, "before", "after")


# --- forecast -----------------------------------------------------------------------------------------

#: Days ahead that are forecast, and days before them whose purchases tell what to expect.
FORECAST_DAYS = 28
HISTORY_DAYS = 84


def demand_forecast(spark: SparkSession, data_dir: str, start: str = "2024-06-03") -> DataFrame:
    """Packs of each brand that will be bought on each of the 28 UTC days from ``start``.

    Only rows recorded before ``start`` are read.  A brand's forecast is its mean per day over the
    last 12 weeks, or since the first known purchase if that is later.  On past purchases this was
    better than 4 or 26 weeks; factors for weekdays did not help.
    """
    begin = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
    feed = read_table(spark, data_dir, "purchases").where(F.col("recorded_at") < F.lit(begin))
    known = pu.current_versions(feed, ["purchased_at", "brand", "quantity"]).where("purchased_at is not null")
    age = F.datediff(F.lit(begin.date()), periods.utc_day("purchased_at"))
    recent = F.when(age.between(1, HISTORY_DAYS), F.col("quantity"))
    brands = known.groupBy("brand").agg(F.coalesce(F.sum(recent), F.lit(0)).alias("packs"), F.max(age).alias("age"))
    span = brands.agg(F.greatest(F.lit(1), F.least(F.lit(HISTORY_DAYS), F.max("age"))).alias("span"))
    days = F.explode(F.sequence(F.lit(begin.date()), F.lit(begin.date() + dt.timedelta(FORECAST_DAYS - 1))))
    mean = F.greatest(F.lit(0.0), F.col("packs") / F.col("span"))
    # The span is one row.
    return brands.join(F.broadcast(span)).select(days.alias("day"), "brand", mean.alias("packs"))


# --- the same results in SQL, for DuckDB -------------------------------------------------------------

LAST_DAY_PURCHASE_CHANGES_SQL = """
WITH days AS (SELECT *, CAST(timezone('UTC', recorded_at) AS DATE) AS recorded_day FROM purchases),
after AS (
  SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY recorded_at DESC) = 1
),
before AS (
  SELECT * FROM days WHERE recorded_day < (SELECT max(recorded_day) FROM days)
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY recorded_at DESC) = 1
)
SELECT 'before' AS side, * EXCLUDE (recorded_day), 1 AS copies FROM (FROM before EXCEPT ALL FROM after)
UNION ALL
SELECT 'after', * EXCLUDE (recorded_day), 1 FROM (FROM after EXCEPT ALL FROM before)
"""
