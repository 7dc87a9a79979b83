"""UTC periods checked against plain-Python calendar logic on random instants (made up for the test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard.functions import periods

EPOCH = dt.datetime(1970, 1, 1)
instants = st.datetimes(min_value=dt.datetime(1999, 12, 25), max_value=dt.datetime(2030, 1, 5))


def _micros(t):
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def week_start(t):
    monday = (t - dt.timedelta(hours=7)).date()
    monday -= dt.timedelta(days=monday.weekday())
    return dt.datetime.combine(monday, dt.time(7))


def odd_day_start(t):
    d = (t - dt.timedelta(hours=5)).date()
    while d.day % 2 == 0:
        d -= dt.timedelta(days=1)
    return dt.datetime.combine(d, dt.time(5))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(instants, min_size=1, max_size=60))
def test_periods_match_calendar(spark, ts):
    df = spark.createDataFrame([(i, _micros(t)) for i, t in enumerate(ts)], "i int, m bigint")
    ts_col = F.timestamp_micros("m")
    out = df.select(
        "i",
        F.unix_micros(periods.week_start_monday_0700(ts_col)).alias("w"),
        F.unix_micros(periods.odd_day_period_start(ts_col)).alias("o"),
        periods.utc_day(ts_col).alias("d"),
    ).collect()
    got = {r["i"]: r for r in out}
    for i, t in enumerate(ts):
        assert got[i]["w"] == _micros(week_start(t)), t
        assert got[i]["o"] == _micros(odd_day_start(t)), t
        assert got[i]["d"] == t.date(), t
