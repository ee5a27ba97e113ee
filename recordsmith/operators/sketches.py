"""Approximate aggregates and reproducible sampling.

The sketches are Spark's own mergeable aggregates (HyperLogLog++ for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx``), so they combine map-side like any other
aggregate and their memory per group is fixed by the requested accuracy, not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.operators.reports import month_of


def approx_distinct(df: DataFrame, key: str, item: str, rsd: float, alias: str) -> DataFrame:
    """Estimated distinct ``item`` values per ``key`` with relative standard deviation ``rsd`` or less.

    The sketch lists the values of small groups and is nearly exact for them; it only grows to its
    full size, 2 ** k registers, for groups of thousands.
    """
    k = min(21, max(4, math.ceil(math.log2((1.04 / rsd) ** 2))))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(item, k))
    return df.groupBy(key).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(alias))


def approx_monthly_users(reviews: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact review count and estimated distinct users per calendar month of ``date``."""
    return reviews.groupBy(month_of(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_length_quantiles(r: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of text length per stars value.

    ``accuracy`` bounds the rank error at 1/accuracy; each result is a length found in the group.
    """
    n = F.char_length("text")
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return (r.where(F.col("text").isNotNull()).groupBy("stars")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("stars", "n", *[F.col("q")[i].cast("bigint").alias(a) for i, a in enumerate(["p50", "p90", "p99"])]))


def keep_fraction(key: Column, fraction: float, seed: int = 0) -> Column:
    """True for a fixed pseudo-random ``fraction`` of keys, decided by the key alone.

    The decision is a hash of the key and the seed, so it is the same in every run, partitioning
    and stratum.
    """
    buckets = 1_000_000
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """All rows of the sampled keys, unchanged; each key is in the sample with probability ``fraction``."""
    return df.where(keep_fraction(F.col(key), fraction, seed))
