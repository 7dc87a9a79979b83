"""Each query against SQL for the same results, run by DuckDB over the same Parquet tables."""

import pytest

from feedyard.plans import census, kept, purchases, shops, streams
from tests.oracle import assert_same_bag, duck

CASES = [
    (census.province_totals, census.PROVINCE_TOTALS_SQL),
    (census.regional_totals, census.REGIONAL_TOTALS_SQL),
    (purchases.salary_stats_by_country, purchases.SALARY_STATS_SQL),
    (purchases.purchase_lateness, purchases.PURCHASE_LATENESS_SQL),
    (purchases.purchases_dedup_exact, purchases.PURCHASES_DEDUP_SQL),
    (purchases.purchases_upsert, purchases.CURRENT_PURCHASES_SQL),
    (purchases.daily_purchase_report, purchases.DAILY_PURCHASE_REPORT_SQL),
    (purchases.odd_day_purchase_report, purchases.ODD_DAY_PURCHASE_REPORT_SQL),
    (purchases.weekly_emea_sales_report, purchases.WEEKLY_EMEA_SALES_SQL),
    (purchases.rewrite_purchase_day, purchases.REWRITE_PURCHASE_DAY_SQL),
    (purchases.campaign_frame, purchases.CAMPAIGN_FRAME_SQL),
    (purchases.purchase_corrections, purchases.PURCHASE_CORRECTIONS_SQL),
    (purchases.campaign_airtime_by_country, purchases.CAMPAIGN_AIRTIME_SQL),
    (shops.shop_response_status_summary, shops.SHOP_RESPONSE_STATUS_SUMMARY_SQL),
    (shops.latest_shop_responses, shops.LATEST_SHOP_RESPONSES_SQL),
    (kept.salary_stats_from_summaries, purchases.SALARY_STATS_SQL),
    (kept.daily_report_with_corrections, purchases.DAILY_PURCHASE_REPORT_SQL),
    (kept.last_day_purchase_changes, kept.LAST_DAY_PURCHASE_CHANGES_SQL),
    (streams.streaming_purchase_upsert, purchases.CURRENT_PURCHASES_SQL),
    (streams.streaming_weekly_emea_sales, purchases.WEEKLY_EMEA_SALES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, sf, query, sql):
    data_dir = f"{data_root}/{sf}"
    assert_same_bag(query(spark, data_dir).collect(), duck(sql, data_dir))


def test_approx_distinct_purchases_within_error(spark, sf01):
    exact = {r[0]: r[1] for r in duck(purchases.APPROX_DISTINCT_PURCHASES_EXACT_SQL, sf01)}
    approx = {r[0]: r[1] for r in purchases.approx_distinct_purchases_per_day(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(2, 0.05 * n), (day, n, approx[day])
