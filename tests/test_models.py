"""Learned models: held-out quality, determinism, and map regions that cover every business."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from recordsmith.plans import live, models


def test_star_prediction_quality(spark, sf_small):
    pred = models.review_stars_from_text(spark, sf_small)
    truth = live.live_valid_table(spark, sf_small, dedup=True).select("message_id", "stars")
    scored = pred.join(truth, "message_id").where(F.col("stars").between(1, 5)).cache()
    stats = scored.agg(
        F.avg((F.col("predicted_stars") == F.col("stars")).cast("double")).alias("acc"),
        F.avg(F.abs(F.col("predicted_stars") - F.col("stars"))).alias("mae")).first()
    majority = scored.groupBy("stars").count().orderBy(F.desc("count")).first()["count"] / scored.count()
    assert stats["acc"] >= 0.45 and stats["mae"] <= 0.9 and stats["acc"] > majority
    assert pred.where(~F.col("predicted_stars").between(1, 5)).count() == 0
    assert pred.count() == pred.select("message_id").distinct().count()


def test_polarity_quality_and_repeatability(spark, sf_small):
    first = models.review_sentiment_polarity(spark, sf_small).cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_positive", labelCol="label").evaluate(
        first.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.85
    assert first.count() == first.select("review_id").distinct().count()
    assert first.where(~F.col("p_positive").between(0.0, 1.0)).count() == 0
    second = models.review_sentiment_polarity(spark, sf_small)
    diff = first.join(second.withColumnRenamed("p_positive", "p2"), ["review_id", "label"], "full")
    assert diff.where(F.col("p2").isNull() | F.col("p_positive").isNull()
                      | (F.abs(F.col("p2") - F.col("p_positive")) > 1e-9)).count() == 0


def test_geo_clusters_cover_every_located_business(spark, sf_small):
    clusters = models.business_geo_clusters(spark, sf_small)
    b = spark.read.parquet(f"{sf_small}/business_history.parquet")
    located = b.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("business_id").distinct()
    assert clusters.agg(F.sum("businesses")).first()[0] == located.count()
    bad = clusters.where((F.col("center_latitude") < F.col("min_latitude")) | (F.col("center_latitude") > F.col("max_latitude")))
    assert bad.count() == 0
