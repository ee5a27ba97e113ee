"""Ratings per business and month that follow edits of live reviews."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.operators.current import pick_max
from recordsmith.streaming.live_tables import Kept, LiveTables

VERSION = ["date", "stars", "business_id"]
REVIEWS = T.StructType([T.StructField("review_id", T.StringType()), T.StructField("date", T.TimestampNTZType()),
                        T.StructField("stars", T.LongType()), T.StructField("business_id", T.StringType())])
RATINGS = T.StructType([T.StructField("business_id", T.StringType()), T.StructField("month", T.DateType()),
                        T.StructField("reviews", T.LongType()), T.StructField("sum_stars", T.LongType())])


def current_versions(rows: DataFrame) -> DataFrame:
    """One row per review: the latest date, then the most stars, then the greatest business."""
    return pick_max(rows, "review_id", [F.col(c) for c in VERSION], REVIEWS.fieldNames())


def _summed(rows: DataFrame) -> DataFrame:
    """Ratings from their changes; a business and month left without reviews disappears."""
    return rows.groupBy("business_id", "month").agg(F.sum("reviews").alias("reviews"), F.sum("sum_stars").alias("sum_stars")).where("reviews > 0")


def _counted(versions: DataFrame, sign: int) -> DataFrame:
    return versions.select("business_id", F.trunc("date", "month").alias("month"), F.lit(sign).cast("long").alias("reviews"), (F.col("stars") * sign).alias("sum_stars"))


def rating_tables(spark: SparkSession, root: str) -> LiveTables:
    """The tables ``review`` (current version of each) and ``rating`` (per business and month)."""
    return LiveTables(spark, root, {"review": Kept(REVIEWS, current_versions), "rating": Kept(RATINGS, _summed)})


def start_ratings(kept: LiveTables, history: DataFrame) -> None:
    """Begin with the loaded reviews."""
    versions = current_versions(history.select(*REVIEWS.fieldNames()))
    kept.start({"review": versions, "rating": _summed(_counted(versions, 1))})


def add_reviews(kept: LiveTables, batch: DataFrame, batch_id: int) -> None:
    """Count a batch of valid reviews: new versions in, and the versions they replace out.

    Only the batch's own reviews are looked up in the stored versions, of which four narrow columns are read.
    """
    arrived = current_versions(batch.select(*REVIEWS.fieldNames())).persist(StorageLevel.MEMORY_AND_DISK)

    def changes(key: str) -> dict[str, DataFrame]:
        known = kept.read("review", before=key, keep=lambda rows: rows.join(arrived.select("review_id"), "review_id", "left_semi"))
        old = F.struct(*[F.col(f"old.{c}") for c in VERSION])
        pairs = arrived.alias("new").join(known.alias("old"), "review_id", "left").where(
            F.col("old.date").isNull() | (F.struct(*[F.col(f"new.{c}") for c in VERSION]) > old))
        replaced = pairs.where(F.col("old.date").isNotNull()).select(*[F.col(f"old.{c}").alias(c) for c in VERSION])
        new = pairs.select("review_id", *[F.col(f"new.{c}").alias(c) for c in VERSION])
        return {"review": new, "rating": _counted(new, 1).unionByName(_counted(replaced, -1))}

    try:
        kept.apply(batch_id, changes)
    finally:
        arrived.unpersist()
