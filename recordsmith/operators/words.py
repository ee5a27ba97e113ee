"""Words that set the reviews of one business apart from those of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.operators.reports import with_total


def distinctive_words(reviews: DataFrame, top: int) -> DataFrame:
    """The ``top`` words of each business by mentions * ln(N / businesses), from (business_id, user_id, text).

    ``mentions`` counts the reviewers who use the word of the business, ``businesses`` those businesses where
    anyone uses it, and N all businesses with any word. Scores of 0 are left out; ties go to the smaller word.
    A word is a run of letters and combining marks in lower case. Reviewers are counted in two steps, so that
    neither a business nor a word with many reviews passes through one task.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower))
    uses = reviews.select("business_id", "user_id", F.explode(found).alias("word")).distinct()
    mentions = uses.groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("mentions")).checkpoint()
    spread = mentions.groupBy("word").agg(F.count(F.lit(1)).alias("businesses"))
    every = with_total(spread, mentions.agg(F.countDistinct("business_id").alias("every")))
    score = F.round(F.col("mentions") * F.log(F.col("every") / F.col("businesses")), 6)
    scored = mentions.join(every.where("businesses < every"), "word").withColumn("score", score).where("score > 0")
    best_first = Window.partitionBy("business_id").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("business_id", "rank", "word", "mentions", "businesses", "score")


OFTEN_MENTIONED_WORDS_SQL = r"""
WITH uses AS (
  SELECT DISTINCT business_id, user_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}]+'))) AS word FROM review_history
), mentions AS (SELECT business_id, word, count(*) AS mentions FROM uses GROUP BY ALL),
spread AS (SELECT word, count(*) AS businesses FROM mentions GROUP BY word),
scored AS (
  SELECT business_id, word, mentions, businesses,
         round(mentions * ln((SELECT count(DISTINCT business_id) FROM mentions) / businesses), 6) AS score
  FROM mentions JOIN spread USING (word)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0
)
SELECT business_id, rank::int AS rank, word, mentions, businesses, score FROM ranked WHERE rank <= 10
"""
