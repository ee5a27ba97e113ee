"""Distinct reviewers over any months, from small summaries that can be merged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch has 2 ** SIZE registers of a byte, once it has thousands of reviewers: a standard error of 0.8%.
SIZE = 14


def monthly_reviewers(reviews: DataFrame) -> DataFrame:
    """(business_id, month, reviewers): one sketch of the reviewers per business and calendar month of ``date``."""
    return reviews.groupBy("business_id", F.trunc("date", "month").alias("month")).agg(F.hll_sketch_agg("user_id", SIZE).alias("reviewers"))


def reach(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated distinct reviewers per range of months (first days of the first and last one) and business.

    A business may have several summaries of one month. The row without a business is for all of them
    together; it is there for every range.
    """
    spans = F.array(*[F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month")) for a, b in ranges])
    within = F.filter(spans, lambda s: F.col("month").between(s["first_month"], s["last_month"]))
    found = summaries.select(F.explode(within).alias("span"), "business_id", "reviewers").select("span.*", "business_id", "reviewers")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("reviewers")).cast("long").alias("reviewers")
    each = found.groupBy("first_month", "last_month", "business_id").agg(estimate)
    wanted = summaries.sparkSession.range(1).select(F.explode(spans).alias("span")).select("span.*")
    everyone = wanted.join(found.groupBy("first_month", "last_month").agg(estimate), ["first_month", "last_month"], "left")
    return each.unionByName(everyone.select(
        "first_month", "last_month", F.lit(None).cast("string").alias("business_id"), F.coalesce("reviewers", F.lit(0)).alias("reviewers")))
