"""Reports over the loaded tables ``business_history`` and ``review_history``.

Each function takes a Spark session and the folder holding the tables and returns a DataFrame.
The work is in ``recordsmith.operators``; these functions name the inputs and parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators import current, reports, sketches, tiles, words
from recordsmith.operators.filters import Filters
from recordsmith.session import run_dir, work_dir
from recordsmith.sources import tables


def _b(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_input(spark, base, "business_history")


def _r(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_input(spark, base, "review_history")


def report_key_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Headline tile: business and review totals and mean star ratings."""
    return reports.key_metrics(_b(spark, base), _r(spark, base))


def report_geo(spark: SparkSession, base: str) -> DataFrame:
    """Businesses per (state, city) with a map centroid."""
    return reports.geo(_b(spark, base))


def report_review_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly review volume and mean rating."""
    return reports.review_trend(_r(spark, base))


def report_categories(spark: SparkSession, base: str) -> DataFrame:
    """Rows, share and mean listed rating per business category."""
    return reports.categories(_b(spark, base))


def report_ratings_business(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of business rows per listed star rating."""
    return reports.ratings(_b(spark, base), "business_rows")


def report_ratings_review(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of reviews per review star value."""
    return reports.ratings(_r(spark, base), "review_rows")


def report_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Mean useful, funny and cool votes per review."""
    return reports.engagement(_r(spark, base))


# The dashboard filter set that the filtered report applies.
DASHBOARD_FILTERS = Filters(state="QV", category="Restaurants", min_stars=4,
                            date_from="2020-01-01 00:00:00", date_to="2025-01-01 00:00:00")


def report_filtered_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Per-business review metrics under the dashboard filters (state, category, rating, dates)."""
    return reports.filtered_reviews(_b(spark, base), _r(spark, base), DASHBOARD_FILTERS)


def report_business_details(spark: SparkSession, base: str) -> DataFrame:
    """Per business: review count, distinct reviewers, mean rating, last review, listed stars."""
    return reports.business_details(_b(spark, base), _r(spark, base))


def business_vs_review_stars(spark: SparkSession, base: str) -> DataFrame:
    """Listed stars against the mean review rating per business."""
    return reports.business_vs_review_stars(_b(spark, base), _r(spark, base))


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewer: reviews, businesses, mean rating and active period."""
    return reports.user_activity(_r(spark, base))


def stars_by_weekday_hour(spark: SparkSession, base: str) -> DataFrame:
    """Review volume and mean rating by ISO weekday and hour of writing."""
    return reports.stars_by_weekday_hour(_r(spark, base))


def rolling_business_rating(spark: SparkSession, base: str) -> DataFrame:
    """Per business and month, the trailing three-month review count and mean rating."""
    return reports.rolling_business_rating(_r(spark, base))


def yearly_reviews_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Reviews per state and year with growth over the previous year."""
    return reports.yearly_reviews_by_state(_b(spark, base), _r(spark, base))


def review_length_stats(spark: SparkSession, base: str) -> DataFrame:
    """Text length in code points per star value."""
    return reports.review_length_stats(_r(spark, base))


def votes_by_stars(spark: SparkSession, base: str) -> DataFrame:
    """Vote totals and mean useful votes per star value."""
    return reports.votes_by_stars(_r(spark, base))


def amenity_shares_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Per state, the share of rows offering take-out and each kind of parking."""
    return reports.amenity_shares(_b(spark, base))


def weekend_hours_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per (state, city), rows listing any opening hours and rows listing weekend hours."""
    return reports.weekend_hours_coverage(_b(spark, base))


def category_pairs(spark: SparkSession, base: str) -> DataFrame:
    """How many business rows list each pair of categories together."""
    return reports.category_pairs(_b(spark, base))


def power_users(spark: SparkSession, base: str) -> DataFrame:
    """The 50 reviewers with the most distinct reviews, and their share of all reviews."""
    return reports.power_users(_r(spark, base))


def top_businesses_by_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The 100 businesses with the most distinct reviews."""
    return reports.top_businesses(_r(spark, base))


def top_categories_per_state(spark: SparkSession, base: str) -> DataFrame:
    """Per state, the five categories on the most business rows."""
    return reports.top_categories_per_state(_b(spark, base))


def orphan_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Business ids named by reviews but by no business row."""
    return reports.orphan_reviews(_b(spark, base), _r(spark, base))


def review_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Review rows loaded more than once, with their copy counts."""
    return reports.review_duplicate_rows(_r(spark, base))


def business_versions(spark: SparkSession, base: str) -> DataFrame:
    """Businesses with several distinct loaded versions and the spread of their figures."""
    return reports.business_versions(_b(spark, base))


def city_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Cities spelled several ways that differ only in case or white space."""
    return reports.city_name_variants(_b(spark, base))


def review_current(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicate the review table to its current rows and replace the table with them atomically."""
    deduped = current.review_current(_r(spark, base), reports.REVIEW_COLUMNS)
    path = f"{run_dir(spark, 'review_current')}/review"
    tables.replace_snapshot(deduped, path)
    return tables.read_snapshot(spark, path)


def approx_distinct_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct reviewers per business (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct(_r(spark, base), "business_id", "user_id", 0.01, "approx_reviewers")


def approx_review_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length per star value."""
    return sketches.approx_length_quantiles(_r(spark, base))


def review_sample_by_stars(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible 1% sample of review ids, all rows of each kept id, stratified by stars."""
    return sketches.sample_by_key(_r(spark, base), "review_id", 0.01, seed=17)


def weekly_open_hours(spark: SparkSession, base: str) -> DataFrame:
    """Per loaded business row, weekly opening minutes parsed from its hours texts."""
    return reports.weekly_open_hours(_b(spark, base))


def map_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Businesses per web map tile at every zoom, written so that a map view reads its own part."""
    path = f"{run_dir(spark, 'map')}/tiles"
    tiles.write_tiles(tiles.map_tiles(_b(spark, base)), path)
    return spark.read.parquet(path).select(
        F.col("zoom").cast("int").alias("zoom"), "x", "y", "business_rows", "distinct_businesses", "avg_latitude", "avg_longitude", "avg_stars")


def often_mentioned_words(spark: SparkSession, base: str) -> DataFrame:
    """For each business, the ten words that set its loaded reviews apart from those of other businesses."""
    work_dir(spark)
    return words.distinctive_words(_r(spark, base), top=10)
