"""Learned and clustered views of the loaded tables: star prediction, polarity, map regions,
category similarity."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators import current, models, reports, sketches, similarity
from recordsmith.plans.live import live_valid_table
from recordsmith.session import run_dir
from recordsmith.sources import tables


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_input(spark, base, "review_history")


def review_stars_from_text(spark: SparkSession, base: str) -> DataFrame:
    """Train a text-to-stars model on current loaded reviews, save it, and score live reviews with it.

    Scoring reloads the saved model, so it can be rerun on new live reviews without training.
    """
    train = current.review_current(_reviews(spark, base), reports.REVIEW_COLUMNS)
    model_path = f"{run_dir(spark, 'star_model')}/model"
    models.star_model(train).write().save(model_path)
    live = live_valid_table(spark, base, dedup=True)
    return models.predict_stars(PipelineModel.load(model_path), live, "message_id", "review_id")


# Share of review ids held out for testing the polarity model, decided by the id alone.
POLARITY_TEST_SHARE = 0.2


def review_sentiment_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Train a positive/negative text model on 80% of review ids and score the other 20%."""
    # Label first: an id whose latest version has three stars or no text still counts by an earlier one.
    label = models.polarity_label(F.col("stars"))
    usable = _reviews(spark, base).where(label.isNotNull() & F.col("text").isNotNull())
    labeled = current.review_current(usable, reports.REVIEW_COLUMNS).select("review_id", "text", label.alias("label"))
    is_test = sketches.keep_fraction(F.col("review_id"), POLARITY_TEST_SHARE, seed=101)
    model = models.polarity_model(labeled.where(~is_test))
    return models.score_polarity(model, labeled.where(is_test), "review_id", "label")


def business_geo_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Map regions: k-means clusters of business locations (one mean point per business)."""
    b = tables.read_input(spark, base, "business_history")
    points = (b.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .groupBy("business_id").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))
    return models.geo_clusters(points)


def category_similarity_by_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """Shared reviewers and Jaccard similarity for every pair of categories with a common reviewer."""
    return similarity.category_similarity(tables.read_input(spark, base, "business_history"), _reviews(spark, base))
