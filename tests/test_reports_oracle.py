"""Reports compared with their SQL statements run in DuckDB over the same Parquet files."""

import pytest

from recordsmith.operators import reports
from recordsmith.plans import history
from tests.oracle import assert_same

CASES = [
    (history.report_key_metrics, reports.KEY_METRICS_SQL),
    (history.report_geo, reports.GEO_SQL),
    (history.report_review_trend, reports.REVIEW_TREND_SQL),
    (history.report_categories, reports.CATEGORIES_SQL),
    (history.report_ratings_business, reports.RATINGS_BUSINESS_SQL),
    (history.report_ratings_review, reports.RATINGS_REVIEW_SQL),
    (history.report_engagement, reports.ENGAGEMENT_SQL),
    (history.report_filtered_reviews, reports.FILTERED_REVIEWS_SQL),
    (history.report_business_details, reports.BUSINESS_DETAILS_SQL),
    (history.business_vs_review_stars, reports.BUSINESS_VS_REVIEW_STARS_SQL),
    (history.user_activity_summary, reports.USER_ACTIVITY_SQL),
    (history.stars_by_weekday_hour, reports.STARS_BY_WEEKDAY_HOUR_SQL),
    (history.rolling_business_rating, reports.ROLLING_BUSINESS_RATING_SQL),
    (history.yearly_reviews_by_state, reports.YEARLY_REVIEWS_BY_STATE_SQL),
    (history.review_length_stats, reports.REVIEW_LENGTH_STATS_SQL),
    (history.votes_by_stars, reports.VOTES_BY_STARS_SQL),
    (history.amenity_shares_by_state, reports.AMENITY_SHARES_SQL),
    (history.weekend_hours_coverage, reports.WEEKEND_HOURS_SQL),
    (history.category_pairs, reports.CATEGORY_PAIRS_SQL),
    (history.power_users, reports.POWER_USERS_SQL),
    (history.top_businesses_by_reviews, reports.TOP_BUSINESSES_SQL),
    (history.top_categories_per_state, reports.TOP_CATEGORIES_PER_STATE_SQL),
    (history.orphan_reviews, reports.ORPHAN_REVIEWS_SQL),
    (history.review_duplicate_rows, reports.REVIEW_DUPLICATE_ROWS_SQL),
    (history.business_versions, reports.BUSINESS_VERSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, query, sql, scale):
    base = str(data_root / scale)
    assert_same(query(spark, base), base, sql)
