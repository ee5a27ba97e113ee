"""Models learned from the loaded tables with Spark ML.

- ``star_model`` predicts a review's star rating (1 to 5) from its text: tokens and word pairs,
  hashed term frequencies weighted by inverse document frequency, multinomial logistic regression.
- ``polarity_model`` separates positive (4-5 stars) from negative (1-2 stars) reviews the same way
  with a binary logistic regression.
- ``geo_clusters`` groups business locations with k-means (k-means|| initialisation, iterative
  Lloyd steps), one point per business.

Feature hashing keeps the feature space fixed whatever the vocabulary, so no dictionary is
collected; training runs as distributed gradient steps over the partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16


def _text():
    """The text column for the tokenizer, never null even if the optimizer moves a filter after it."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def _text_features() -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        NGram(n=2, inputCol="tokens", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(tokens, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
    ]


def star_model(train: DataFrame, max_iter: int = 30, reg: float = 0.02) -> PipelineModel:
    """Fit a text to star-rating model on rows with ``text`` and integer ``stars`` 1 to 5."""
    data = train.where(F.col("text").isNotNull() & F.col("stars").between(1, 5)).select(
        _text(), F.col("stars").cast("double").alias("label"))
    lr = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=_text_features() + [lr]).fit(data)


def predict_stars(model: PipelineModel, rows: DataFrame, *carry: str) -> DataFrame:
    """Predicted star rating (int 1 to 5) for rows with non-null text."""
    kept = rows.where(F.col("text").isNotNull())
    scored = model.transform(kept.select(*carry, _text()))
    return scored.select(*carry, F.col("prediction").cast("int").alias("predicted_stars"))


def polarity_label(stars):
    """1 for 4 or 5 stars, 0 for 1 or 2 stars, null otherwise."""
    return F.when(stars.isin(4, 5), F.lit(1)).when(stars.isin(1, 2), F.lit(0))


def polarity_model(train: DataFrame, max_iter: int = 60, reg: float = 0.02) -> PipelineModel:
    data = train.where(F.col("text").isNotNull() & F.col("label").isNotNull()).select(
        _text(), F.col("label").cast("double").alias("label"))
    lr = LogisticRegression(family="binomial", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=_text_features() + [lr]).fit(data)


def score_polarity(model: PipelineModel, rows: DataFrame, *carry: str) -> DataFrame:
    scored = model.transform(rows.select(*carry, _text()))
    return scored.select(*carry, vector_to_array("probability")[1].alias("p_positive"))


def geo_clusters(points: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster one (latitude, longitude) point per business; one row per cluster with its centre."""
    assembled = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="k-means||").fit(assembled)
    assigned = model.transform(assembled)
    return assigned.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )
