"""Category similarity by shared reviewers.

For categories a and b, ``shared`` is the number of reviewers who reviewed businesses carrying
both, and ``jaccard`` is shared over the size of the union of the two reviewer sets.

Each reviewer's distinct categories, sorted, give one row per pair, and pairs are counted with
partial aggregation. A reviewer's categories are bounded by the category list, whatever the number
of reviews, and only pairs that occur are ever counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.operators.reports import clean_categories


def reviewer_categories(b: DataFrame, r: DataFrame) -> DataFrame:
    """Distinct (user_id, category) pairs: a reviewer reviewed a business carrying the category."""
    biz_cats = (b.select("business_id", F.explode(clean_categories(F.col("categories"))).alias("category"))
                .distinct())
    reviewers = r.select("business_id", "user_id").distinct()
    return reviewers.join(biz_cats, "business_id").select("user_id", "category").distinct()


def category_similarity(b: DataFrame, r: DataFrame) -> DataFrame:
    """Shared reviewers and Jaccard similarity of every two categories with a common reviewer."""
    uc = reviewer_categories(b, r)
    per_user = uc.groupBy("user_id").agg(F.sort_array(F.collect_list("category")).alias("cats"))
    first = per_user.select("cats", F.posexplode("cats").alias("at", "category_a"))
    pairs = first.select("category_a", F.explode(F.slice("cats", F.col("at") + 2, F.size("cats"))).alias("category_b"))
    shared = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("shared"))
    totals = uc.groupBy("category").agg(F.count(F.lit(1)).alias("users"))
    return (shared.join(totals.toDF("category_a", "ua"), "category_a").join(totals.toDF("category_b", "ub"), "category_b")
            .select("category_a", "category_b", "shared",
                    (F.col("shared") / (F.col("ua") + F.col("ub") - F.col("shared"))).alias("jaccard")))


CATEGORY_SIMILARITY_SQL = """
WITH cats AS (
  SELECT DISTINCT business_id, trim(c, ' \t\n\r') AS category
  FROM (SELECT business_id, unnest(categories) AS c FROM business_history) WHERE trim(c, ' \t\n\r') <> ''
), uc AS (
  SELECT DISTINCT r.user_id, c.category FROM review_history r JOIN cats c ON r.business_id = c.business_id
), sizes AS (SELECT category, count(*) AS n FROM uc GROUP BY category),
shared AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared
  FROM uc a JOIN uc b ON a.user_id = b.user_id AND a.category < b.category GROUP BY 1, 2
)
SELECT s.category_a, s.category_b, s.shared, s.shared / (sa.n + sb.n - s.shared) AS jaccard
FROM shared s JOIN sizes sa ON s.category_a = sa.category JOIN sizes sb ON s.category_b = sb.category
"""
