"""Every dashboard panel from one pass over the businesses and one over the reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.operators.reports import clean_categories

VOTES = ("useful", "funny", "cool")


def _entry(panel: str, item: Column | str, value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.struct(F.lit(panel).alias("panel"), item.cast("string").alias("item"), value.cast("double").alias("value"))


def _counted(rows: DataFrame, entries: Column) -> DataFrame:
    """Rows, rated rows and summed values per (panel, item); entries without an item are left out."""
    entry = rows.select(F.explode(entries).alias("e")).where("e.item is not null").select("e.*")
    return entry.groupBy("panel", "item").agg(F.count(F.lit(1)).alias("n"), F.count("value").alias("rated"), F.sum("value").alias("total"))


def panels(b: DataFrame, r: DataFrame) -> DataFrame:
    """(panel, item, n, value) over matching business rows and reviews.

    ``businesses`` and ``reviews`` (item ``all``), ``state``, ``city``, ``category`` and ``month`` count rows, with
    their mean stars; ``stars`` counts reviews, with their share of all; ``engagement`` counts votes of each
    kind, with their mean. Each row becomes an entry for every panel that it is in, and all panels are
    summed together, map-side first. Headline and engagement rows appear even without any match.
    """
    places = [_entry("businesses", F.lit("all"), "stars"), _entry("state", F.col("state"), "stars"), _entry("city", F.col("city"), "stars")]
    listed = F.transform(F.coalesce(clean_categories(F.col("categories")), F.array().cast("array<string>")), lambda c: _entry("category", c, "stars"))
    business = _counted(b, F.concat(F.array(*places), listed))
    told = [_entry("reviews", F.lit("all"), "stars"), _entry("month", F.date_format("date", "yyyy-MM"), "stars"), _entry("stars", F.col("stars"), "stars")]
    votes = [_entry("engagement", F.when(F.col(v).isNotNull(), F.lit(v)), v) for v in VOTES]
    review = _counted(r, F.array(*told, *votes))
    always = [("businesses", "all"), ("reviews", "all"), *(("engagement", v) for v in VOTES)]
    shown = b.sparkSession.range(1).select(F.explode(F.array(*[_entry(p, F.lit(i), F.lit(None)) for p, i in always])).alias("e")).select(
        "e.panel", "e.item", F.lit(0).alias("n"), F.lit(0).alias("rated"), F.lit(None).cast("double").alias("total"))
    summed = business.unionByName(review).unionByName(shown).groupBy("panel", "item").agg(
        *[F.sum(c).alias(c) for c in ("n", "rated", "total")])
    # The summed rows are few: cities, categories and months.
    reviews = F.max(F.when(F.col("panel") == "reviews", F.col("n"))).over(Window.partitionBy(F.lit(0)))
    mean = F.try_divide("total", "rated")
    return summed.select("panel", "item", "n", F.when(F.col("panel") == "stars", F.col("n") / reviews).otherwise(mean).alias("value"))
