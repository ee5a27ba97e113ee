"""Dashboard reports over the loaded business table ``b`` and review table ``r``.

Every report is a DataFrame-to-DataFrame function. Totals count rows as stored, since loads
append without deduplication. Reports that relate reviews to businesses aggregate reviews per
business first and join one row per business, so a business holding a large share of all
reviews never becomes one oversized join group; aggregations use Spark's partial (map-side)
aggregation, so hot groups are combined before the shuffle.

Some reports have an equivalent SQL statement, kept beside the function as a constant ending
in ``_SQL``; the tests run it in DuckDB over the same Parquet files and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.functions.coerce import ntz_as_utc, strip_ws_col as strip_ws
from recordsmith.operators.filters import Filters, matching_reviews, of_matching_businesses


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row, as scalar subqueries (no join)."""
    return df.select("*", *[total.select(c).scalar().alias(c) for c in total.columns])


def clean_categories(categories: Column) -> Column:
    """Category list with white space trimmed, empty items dropped and repeats removed."""
    return F.array_distinct(F.filter(F.transform(categories, strip_ws), lambda c: c != ""))


# ---------------------------------------------------------------- headline and breakdowns

KEY_METRICS_SQL = """
SELECT (SELECT count(*) FROM business_history) AS business_rows,
       (SELECT count(DISTINCT business_id) FROM business_history) AS distinct_businesses,
       (SELECT avg(stars) FROM business_history) AS avg_business_stars,
       (SELECT count(*) FROM review_history) AS review_rows,
       (SELECT count(DISTINCT review_id) FROM review_history) AS distinct_reviews,
       (SELECT avg(stars) FROM review_history) AS avg_review_stars
"""


def key_metrics(b: DataFrame, r: DataFrame) -> DataFrame:
    """One row: business rows, distinct businesses, mean business stars, and the same for reviews.

    Both tables are unioned into one aggregation instead of joining two one-row results.
    """
    nb, ns, nr, nrs = (F.lit(None).cast(t) for t in ("string", "double", "string", "double"))
    tagged = b.select(F.lit(True).alias("is_b"), F.col("business_id").alias("bid"),
                      F.col("stars").cast("double").alias("bstars"), nr.alias("rid"), nrs.alias("rstars")
                      ).unionByName(
        r.select(F.lit(False).alias("is_b"), nb.alias("bid"), ns.alias("bstars"),
                 F.col("review_id").alias("rid"), F.col("stars").cast("double").alias("rstars")))
    return tagged.agg(
        F.count(F.when(F.col("is_b"), 1)).alias("business_rows"),
        F.countDistinct("bid").alias("distinct_businesses"),
        F.avg("bstars").alias("avg_business_stars"),
        F.count(F.when(~F.col("is_b"), 1)).alias("review_rows"),
        F.countDistinct("rid").alias("distinct_reviews"),
        F.avg("rstars").alias("avg_review_stars"),
    )


GEO_SQL = """
SELECT state, city, count(*) AS business_rows, count(DISTINCT business_id) AS distinct_businesses,
       avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
FROM business_history GROUP BY state, city
"""


def geo(b: DataFrame) -> DataFrame:
    """Rows, distinct businesses and mean coordinates per (state, city) as stored."""
    return b.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("business_rows"),
        F.countDistinct("business_id").alias("distinct_businesses"),
        F.avg("latitude").alias("avg_latitude"),
        F.avg("longitude").alias("avg_longitude"),
    )


REVIEW_TREND_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS review_rows,
       count(DISTINCT review_id) AS distinct_reviews, avg(stars) AS avg_stars
FROM review_history GROUP BY 1
"""


def month_of(ts: Column) -> Column:
    """First day of the calendar month of a zone-less timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def review_trend(r: DataFrame) -> DataFrame:
    """Rows, distinct reviews and mean stars per calendar month of the written date."""
    return r.groupBy(month_of(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.countDistinct("review_id").alias("distinct_reviews"),
        F.avg("stars").alias("avg_stars"),
    )


GRAINS = ("day", "week", "quarter", "year")


def review_trend_by_grain(r: DataFrame) -> DataFrame:
    """Reviews and mean stars per day, week (from Monday), quarter and year of the written date.

    Reviews are reduced to days first, and the coarser periods are sums over days.
    """
    days = r.groupBy(F.col("date").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("stars"))
    starts = [F.struct(F.lit(g).alias("grain"), (F.col("day") if g == "day" else F.trunc("day", g)).alias("start")) for g in GRAINS]
    return days.withColumn("p", F.explode(F.array(*starts))).groupBy(
        F.col("p.grain").alias("grain"), F.col("p.start").alias("period_start")).agg(
        F.sum("n").alias("reviews"), F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_stars"))


CATEGORIES_SQL = """
WITH cats AS (
  SELECT DISTINCT rid, trim(c, ' \t\n\r') AS category, stars
  FROM (SELECT row_number() OVER () AS rid, stars, unnest(categories) AS c FROM business_history)
  WHERE trim(c, ' \t\n\r') <> ''
)
SELECT category, count(*) AS business_rows,
       count(*) / (SELECT count(*) FROM business_history) AS share, avg(stars) AS avg_stars
FROM cats GROUP BY category
"""


def categories(b: DataFrame) -> DataFrame:
    """Rows, share of all rows and mean stars per category; a row counts once per category."""
    per_cat = (b.select(F.explode(clean_categories(F.col("categories"))).alias("category"), "stars")
               .groupBy("category").agg(F.count(F.lit(1)).alias("business_rows"), F.avg("stars").alias("avg_stars")))
    total = b.agg(F.count(F.lit(1)).alias("__total"))
    return with_total(per_cat, total).select(
        "category", "business_rows", (F.col("business_rows") / F.col("__total")).alias("share"), "avg_stars")


RATINGS_BUSINESS_SQL = """
SELECT stars, count(*) AS business_rows, count(*) / (SELECT count(*) FROM business_history) AS share
FROM business_history GROUP BY stars
"""


def ratings(df: DataFrame, count_name: str) -> DataFrame:
    """Rows and share of all rows per stars value, null included as its own value."""
    per = df.groupBy("stars").agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return with_total(per, total).select("stars", count_name, (F.col(count_name) / F.col("__total")).alias("share"))


RATINGS_REVIEW_SQL = """
SELECT stars, count(*) AS review_rows, count(*) / (SELECT count(*) FROM review_history) AS share
FROM review_history GROUP BY stars
"""

ENGAGEMENT_SQL = """
SELECT avg(useful) AS avg_useful, avg(funny) AS avg_funny, avg(cool) AS avg_cool,
       count(*) FILTER (WHERE useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL) AS rows_with_votes
FROM review_history
"""


def engagement(r: DataFrame) -> DataFrame:
    """Mean useful, funny and cool votes (each ignoring its nulls) and rows with all three votes."""
    all_votes = F.col("useful").isNotNull() & F.col("funny").isNotNull() & F.col("cool").isNotNull()
    return r.agg(
        F.avg("useful").alias("avg_useful"),
        F.avg("funny").alias("avg_funny"),
        F.avg("cool").alias("avg_cool"),
        F.count(F.when(all_votes, 1)).alias("rows_with_votes"),
    )


# ---------------------------------------------------------------- filters and details

FILTERED_REVIEWS_SQL = """
WITH matching AS (
  SELECT DISTINCT business_id FROM business_history
  WHERE state = 'QV' AND list_contains(list_transform(categories, lambda c: trim(c, ' \t\n\r')), 'Restaurants')
)
SELECT r.business_id, count(*) AS review_rows, avg(r.stars) AS avg_stars
FROM review_history r SEMI JOIN matching m ON r.business_id = m.business_id
WHERE r.stars >= 4 AND r.date >= TIMESTAMP '2020-01-01 00:00:00' AND r.date < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY r.business_id
"""


def filtered_reviews(b: DataFrame, r: DataFrame, f: Filters) -> DataFrame:
    """Per-business review metrics for reviews passing every given filter (filters combine with AND).

    A business passes when any of its rows matches. Reviews are aggregated per business before the
    semi-join, so each business contributes one row to the join whatever its review count.
    """
    per_business = matching_reviews(r, f).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_rows"), F.avg("stars").alias("avg_stars"))
    return of_matching_businesses(per_business, b, f)


BUSINESS_DETAILS_SQL = """
WITH biz AS (SELECT business_id, max(stars) AS max_listed_stars FROM business_history GROUP BY business_id),
rev AS (
  SELECT business_id, count(*) AS review_rows, count(DISTINCT user_id) AS distinct_reviewers,
         avg(stars) AS avg_review_stars, max(date) AS last_review_date
  FROM review_history GROUP BY business_id
)
SELECT biz.business_id, coalesce(rev.review_rows, 0) AS review_rows,
       coalesce(rev.distinct_reviewers, 0) AS distinct_reviewers, rev.avg_review_stars,
       rev.last_review_date, biz.max_listed_stars
FROM biz LEFT JOIN rev ON biz.business_id = rev.business_id
"""


def business_details(b: DataFrame, r: DataFrame) -> DataFrame:
    """Per business id: review metrics (zero when it has none) and its largest listed stars."""
    biz = b.groupBy("business_id").agg(F.max("stars").alias("max_listed_stars"))
    rev = r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.countDistinct("user_id").alias("distinct_reviewers"),
        F.avg("stars").alias("avg_review_stars"),
        F.max("date").alias("last_review_date"),
    )
    return biz.join(rev, "business_id", "left").select(
        "business_id",
        F.coalesce("review_rows", F.lit(0)).alias("review_rows"),
        F.coalesce("distinct_reviewers", F.lit(0)).alias("distinct_reviewers"),
        "avg_review_stars",
        "last_review_date",
        "max_listed_stars",
    )


BUSINESS_VS_REVIEW_STARS_SQL = """
WITH biz AS (SELECT business_id, max(stars) AS listed_stars FROM business_history
             WHERE stars IS NOT NULL GROUP BY business_id),
rev AS (SELECT business_id, count(*) AS review_rows, avg(stars) AS avg_review_stars
        FROM review_history GROUP BY business_id)
SELECT biz.business_id, listed_stars, review_rows, avg_review_stars, avg_review_stars - listed_stars AS gap
FROM biz JOIN rev ON biz.business_id = rev.business_id
"""


def business_vs_review_stars(b: DataFrame, r: DataFrame) -> DataFrame:
    """Largest listed stars against the mean review stars, for businesses with both."""
    biz = b.where(F.col("stars").isNotNull()).groupBy("business_id").agg(F.max("stars").alias("listed_stars"))
    rev = r.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_rows"), F.avg("stars").alias("avg_review_stars"))
    return biz.join(rev, "business_id").select(
        "business_id", "listed_stars", "review_rows", "avg_review_stars",
        (F.col("avg_review_stars") - F.col("listed_stars")).alias("gap"))


# ---------------------------------------------------------------- reviewer and time views

USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS review_rows, count(DISTINCT review_id) AS distinct_reviews,
       count(DISTINCT business_id) AS distinct_businesses, avg(stars) AS avg_stars,
       min(date) AS first_date, max(date) AS last_date
FROM review_history GROUP BY user_id
"""


def user_activity(r: DataFrame) -> DataFrame:
    """Per reviewer: rows, distinct reviews and businesses, mean stars, first and last date."""
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.countDistinct("review_id").alias("distinct_reviews"),
        F.countDistinct("business_id").alias("distinct_businesses"),
        F.avg("stars").alias("avg_stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


STARS_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(date) AS INTEGER) AS weekday, CAST(hour(date) AS INTEGER) AS hour,
       count(*) AS review_rows, avg(stars) AS avg_stars
FROM review_history GROUP BY 1, 2
"""


def stars_by_weekday_hour(r: DataFrame) -> DataFrame:
    """Rows and mean stars per ISO weekday (1 = Monday) and hour of the written date."""
    return r.groupBy(
        (F.weekday("date") + 1).cast("int").alias("weekday"), F.hour("date").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("review_rows"), F.avg("stars").alias("avg_stars"))


ROLLING_BUSINESS_RATING_SQL = """
WITH m AS (
  SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month,
         count(*) AS n, sum(stars) AS s
  FROM review_history GROUP BY 1, 2
)
SELECT a.business_id, a.month, a.n AS month_rows, sum(b.n) AS window_rows,
       sum(b.s) / sum(b.n) AS window_avg_stars
FROM m a JOIN m b ON a.business_id = b.business_id
  AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.business_id, a.month, a.n
"""


def rolling_business_rating(r: DataFrame, months: int = 3) -> DataFrame:
    """Per business and month with reviews: that month's rows and the trailing ``months`` window.

    Reviews are first reduced to one row per (business, month), so the window runs over at most
    one row per month of a business's history, however many reviews it has.
    """
    monthly = r.groupBy("business_id", month_of(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("month_rows"), F.sum("stars").alias("month_stars"))
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("business_id").orderBy(idx).rangeBetween(-(months - 1), 0)
    return monthly.select(
        "business_id", "month", "month_rows",
        F.sum("month_rows").over(w).alias("window_rows"),
        (F.sum("month_stars").over(w) / F.sum("month_rows").over(w)).alias("window_avg_stars"),
    )


YEARLY_REVIEWS_BY_STATE_SQL = """
WITH bs AS (SELECT DISTINCT business_id, state FROM business_history WHERE state IS NOT NULL),
y AS (
  SELECT bs.state, CAST(year(r.date) AS INTEGER) AS year, count(*) AS review_rows
  FROM review_history r JOIN bs ON r.business_id = bs.business_id GROUP BY 1, 2
)
SELECT a.state, a.year, a.review_rows, coalesce(p.review_rows, 0) AS prev_rows,
       CASE WHEN p.review_rows IS NULL THEN NULL ELSE a.review_rows / p.review_rows - 1 END AS growth
FROM y a LEFT JOIN y p ON a.state = p.state AND p.year = a.year - 1
"""


def yearly_reviews_by_state(b: DataFrame, r: DataFrame) -> DataFrame:
    states = b.where(F.col("state").isNotNull()).select("business_id", "state").distinct()
    per_business = r.groupBy("business_id", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n"))
    yearly = per_business.join(states, "business_id").groupBy("state", "year").agg(F.sum("n").alias("review_rows"))
    prev = yearly.select("state", (F.col("year") + 1).alias("year"), F.col("review_rows").alias("prev"))
    return yearly.join(prev, ["state", "year"], "left").select(
        "state", "year", "review_rows",
        F.coalesce("prev", F.lit(0)).alias("prev_rows"),
        F.when(F.col("prev").isNotNull() & (F.col("prev") != 0), F.col("review_rows") / F.col("prev") - 1).alias("growth"),
    )


REVIEW_LENGTH_STATS_SQL = """
SELECT stars, count(*) AS review_rows, count(*) FILTER (WHERE text IS NULL) AS null_text_rows,
       avg(length(text)) AS avg_chars, max(length(text)) AS max_chars
FROM review_history GROUP BY stars
"""


def review_length_stats(r: DataFrame) -> DataFrame:
    """Per stars value: rows, rows without text, mean and largest text length in code points."""
    n = F.char_length("text")
    return r.groupBy("stars").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_text_rows"),
        F.avg(n).alias("avg_chars"),
        F.max(n).cast("bigint").alias("max_chars"),
    )


VOTES_BY_STARS_SQL = """
SELECT stars, count(*) AS review_rows, coalesce(sum(useful), 0) AS sum_useful,
       coalesce(sum(funny), 0) AS sum_funny, coalesce(sum(cool), 0) AS sum_cool, avg(useful) AS avg_useful
FROM review_history GROUP BY stars
"""


def votes_by_stars(r: DataFrame) -> DataFrame:
    """Per stars value: rows, vote sums (0 when all null) and mean useful votes."""
    return r.groupBy("stars").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.coalesce(F.sum("useful"), F.lit(0)).cast("bigint").alias("sum_useful"),
        F.coalesce(F.sum("funny"), F.lit(0)).cast("bigint").alias("sum_funny"),
        F.coalesce(F.sum("cool"), F.lit(0)).cast("bigint").alias("sum_cool"),
        F.avg("useful").alias("avg_useful"),
    )


# ---------------------------------------------------------------- business attributes

AMENITY_SHARES_SQL = """
SELECT state, count(*) AS business_rows,
  count(*) FILTER (WHERE attributes.RestaurantsTakeOut) / count(*) AS takeout_share,
  count(*) FILTER (WHERE attributes.BusinessParking.garage) / count(*) AS garage_share,
  count(*) FILTER (WHERE attributes.BusinessParking.street) / count(*) AS street_share,
  count(*) FILTER (WHERE attributes.BusinessParking.lot) / count(*) AS lot_share,
  count(*) FILTER (WHERE attributes.BusinessParking.valet) / count(*) AS valet_share
FROM business_history GROUP BY state
"""


def amenity_shares(b: DataFrame) -> DataFrame:
    """Per state: rows and the share of rows offering take-out and each kind of parking."""
    def share(c: Column, name: str) -> Column:
        return (F.count(F.when(c, 1)) / F.count(F.lit(1))).alias(name)

    p = F.col("attributes.BusinessParking")
    return b.groupBy("state").agg(
        F.count(F.lit(1)).alias("business_rows"),
        share(F.col("attributes.RestaurantsTakeOut"), "takeout_share"),
        share(p["garage"], "garage_share"),
        share(p["street"], "street_share"),
        share(p["lot"], "lot_share"),
        share(p["valet"], "valet_share"),
    )


WEEKEND_HOURS_SQL = """
SELECT state, city, count(*) AS business_rows,
  count(*) FILTER (WHERE hours IS NOT NULL AND coalesce(hours.Monday, hours.Tuesday, hours.Wednesday,
      hours.Thursday, hours.Friday, hours.Saturday, hours.Sunday) IS NOT NULL) AS with_hours,
  count(*) FILTER (WHERE trim(hours.Saturday, ' \t\n\r') <> '' OR trim(hours.Sunday, ' \t\n\r') <> '') AS weekend_rows
FROM business_history GROUP BY state, city
"""

WEEK_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekend_hours_coverage(b: DataFrame) -> DataFrame:
    h = F.col("hours")
    any_day = F.coalesce(*[h[d] for d in WEEK_DAYS]).isNotNull()

    def listed(day: str) -> Column:
        return F.coalesce(strip_ws(h[day]) != "", F.lit(False))

    return b.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("business_rows"),
        F.count(F.when(h.isNotNull() & any_day, 1)).alias("with_hours"),
        F.count(F.when(listed("Saturday") | listed("Sunday"), 1)).alias("weekend_rows"),
    )


def category_pairs(b: DataFrame) -> DataFrame:
    """Rows carrying each unordered pair of different categories.

    The pairs of one row are built from that row's own sorted, deduplicated list with array
    functions, then counted with a partially aggregated group-by.
    """
    cats = F.array_sort(clean_categories(F.col("categories")))

    def pairs_from(a: Column, i: Column) -> Column:
        rest = F.slice(cats, i + 2, F.greatest(F.size(cats) - i - 1, F.lit(0)))
        return F.transform(rest, lambda x: F.struct(a.alias("category_a"), x.alias("category_b")))

    pairs = F.flatten(F.transform(cats, pairs_from))
    return (b.where(F.size(cats) >= 2).select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b"))
            .agg(F.count(F.lit(1)).alias("business_rows")))


CATEGORY_PAIRS_SQL = """
WITH c AS (
  SELECT DISTINCT rid, trim(x, ' \t\n\r') AS category
  FROM (SELECT row_number() OVER () AS rid, unnest(categories) AS x FROM business_history)
  WHERE trim(x, ' \t\n\r') <> ''
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS business_rows
FROM c a JOIN c b ON a.rid = b.rid AND a.category < b.category
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- rankings

def top_k(per_key: DataFrame, k: int, score: str, tie: str) -> DataFrame:
    """The k best rows by ``score`` (highest first, ties by ``tie`` ascending) with a 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of k rows per
    partition, so no task ever sees more than a partition's rows plus the candidates.
    """
    best = per_key.orderBy(F.col(score).desc(), F.col(tie).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc(), F.col(tie).asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


POWER_USERS_SQL = """
WITH u AS (SELECT user_id, count(DISTINCT review_id) AS distinct_reviews FROM review_history GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY distinct_reviews DESC, user_id) AS INTEGER) AS rank, user_id,
       distinct_reviews, distinct_reviews / (SELECT count(DISTINCT review_id) FROM review_history) AS share
FROM u ORDER BY rank LIMIT 50
"""


def power_users(r: DataFrame, k: int = 50) -> DataFrame:
    per_user = r.select("user_id", "review_id").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("distinct_reviews"))
    best = top_k(per_user, k, "distinct_reviews", "user_id")
    total = r.agg(F.countDistinct("review_id").alias("__total"))
    return with_total(best, total).select(
        "rank", "user_id", "distinct_reviews", (F.col("distinct_reviews") / F.col("__total")).alias("share"))


TOP_BUSINESSES_SQL = """
WITH t AS (SELECT business_id, count(DISTINCT review_id) AS distinct_reviews, avg(stars) AS avg_stars
           FROM review_history GROUP BY business_id)
SELECT CAST(row_number() OVER (ORDER BY distinct_reviews DESC, business_id) AS INTEGER) AS rank,
       business_id, distinct_reviews, avg_stars
FROM t ORDER BY rank LIMIT 100
"""


def top_businesses(r: DataFrame, k: int = 100) -> DataFrame:
    per_business = r.groupBy("business_id").agg(
        F.countDistinct("review_id").alias("distinct_reviews"), F.avg("stars").alias("avg_stars"))
    return top_k(per_business, k, "distinct_reviews", "business_id").select(
        "rank", "business_id", "distinct_reviews", "avg_stars")


TOP_CATEGORIES_PER_STATE_SQL = """
WITH c AS (
  SELECT DISTINCT rid, state, trim(x, ' \t\n\r') AS category
  FROM (SELECT row_number() OVER () AS rid, state, unnest(categories) AS x
        FROM business_history WHERE state IS NOT NULL)
  WHERE trim(x, ' \t\n\r') <> ''
), g AS (SELECT state, category, count(*) AS business_rows FROM c GROUP BY 1, 2)
SELECT state, rank, category, business_rows FROM (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY business_rows DESC, category) AS INTEGER) AS rank,
         category, business_rows FROM g) WHERE rank <= 5
"""


def top_categories_per_state(b: DataFrame, k: int = 5) -> DataFrame:
    """Per state, the k categories on the most rows; the window runs over one row per (state, category)."""
    counts = (b.where(F.col("state").isNotNull())
              .select("state", F.explode(clean_categories(F.col("categories"))).alias("category"))
              .groupBy("state", "category").agg(F.count(F.lit(1)).alias("business_rows")))
    w = Window.partitionBy("state").orderBy(F.col("business_rows").desc(), F.col("category").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("state", "rank", "category", "business_rows"))


# ---------------------------------------------------------------- data quality

ORPHAN_REVIEWS_SQL = """
SELECT business_id, count(*) AS review_rows, min(date) AS first_date, max(date) AS last_date
FROM review_history r WHERE NOT EXISTS (SELECT 1 FROM business_history b WHERE b.business_id = r.business_id)
GROUP BY business_id
"""


def orphan_reviews(b: DataFrame, r: DataFrame) -> DataFrame:
    """Review business ids that no business row has; reviews are aggregated before the anti-join."""
    per_business = r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    known = b.select("business_id").distinct()
    return per_business.join(known, "business_id", "left_anti")


REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date", "text", "useful", "funny", "cool"]

REVIEW_DUPLICATE_ROWS_SQL = """
SELECT review_id, user_id, business_id, stars, date, text, useful, funny, cool, count(*) AS copies
FROM review_history GROUP BY ALL HAVING count(*) >= 2
"""


def review_duplicate_rows(r: DataFrame) -> DataFrame:
    """Groups of identical review rows (null equal to null) with two or more copies."""
    return (r.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


BUSINESS_VERSIONS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM business_history GROUP BY ALL)
SELECT business_id, count(*) AS versions, sum(n) AS rows, min(stars) AS min_stars, max(stars) AS max_stars,
       min(review_count) AS min_review_count, max(review_count) AS max_review_count
FROM v GROUP BY business_id HAVING count(*) >= 2
"""


def business_versions(b: DataFrame) -> DataFrame:
    """Businesses with two or more distinct full rows; whole-row copies collapse first."""
    versions = b.groupBy(*b.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("rows"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
        F.min("review_count").alias("min_review_count"),
        F.max("review_count").alias("max_review_count"),
    ).where(F.col("versions") >= 2))


def city_key(city: Column) -> Column:
    """City folded for matching: trimmed, inner white space runs reduced to one space, lower case."""
    return F.lower(F.regexp_replace(strip_ws(city), r"(?U)\s+", " "))


def city_name_variants(b: DataFrame) -> DataFrame:
    """(state, folded city) groups with two or more distinct stored spellings.

    Spellings are first reduced to distinct (state, key, spelling) rows, so the collected list
    per group holds only distinct spellings, never the group's rows.
    """
    keyed = b.select("state", "city", city_key(F.col("city")).alias("city_key")).where(
        F.col("city_key").isNotNull() & (F.col("city_key") != ""))
    spellings = keyed.groupBy("state", "city_key", "city").agg(F.count(F.lit(1)).alias("n"))
    return (spellings.groupBy("state", "city_key").agg(
        F.array_sort(F.collect_list("city")).alias("spellings"),
        F.sum("n").alias("business_rows"),
    ).where(F.size("spellings") >= 2))


# Opening-hours text of one day: "H:M-H:M", 1 or 2 digit fields.
HOURS_TEXT = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$"


def day_open_minutes(text: Column) -> Column:
    """Minutes open on one day from its hours text; a close at or before the opening runs past midnight.

    Null when the text is null or does not name valid times (hours 0 to 23, minutes 0 to 59).
    """
    parts = [F.regexp_extract(text, HOURS_TEXT, i).cast("int") for i in range(1, 5)]
    oh, om, ch, cm = parts
    valid = text.rlike(HOURS_TEXT) & (oh <= 23) & (ch <= 23) & (om <= 59) & (cm <= 59)
    opens, closes = oh * 60 + om, ch * 60 + cm
    return F.when(valid, F.when(closes > opens, closes - opens).otherwise(closes + 1440 - opens))


def weekly_open_hours(b: DataFrame) -> DataFrame:
    """Per business row: days with hours, total weekly open minutes, and day texts that do not parse."""
    h = F.col("hours")
    minutes = [day_open_minutes(h[d]) for d in WEEK_DAYS]
    listed = [h[d].isNotNull() for d in WEEK_DAYS]
    return b.select(
        "business_id",
        sum((c.cast("int") for c in listed), F.lit(0)).alias("days_listed"),
        sum((F.coalesce(m, F.lit(0)) for m in minutes), F.lit(0)).cast("bigint").alias("weekly_open_minutes"),
        sum(((l & m.isNull()).cast("int") for l, m in zip(listed, minutes)), F.lit(0)).alias("unparsed_days"),
    )


def details_with_live(b: DataFrame, r: DataFrame) -> DataFrame:
    """Per distinct business id of ``b``: its reviews in ``r``, those marked ``is_live``, reviewers, rating and last date."""
    per = r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("is_live").alias("live_reviews"), F.countDistinct("user_id").alias("distinct_reviewers"),
        F.avg("stars").alias("avg_review_stars"), F.max("date").alias("last_review_date"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("reviews", "live_reviews", "distinct_reviewers")]
    return b.select("business_id").distinct().join(per, "business_id", "left").select(
        "business_id", *counts, "avg_review_stars", "last_review_date")


def late_reviews(valid: DataFrame, hours: int = 24) -> DataFrame:
    """Per business with any: reviews published more than ``hours`` after their date, read as UTC, among all its live reviews."""
    delay = F.unix_micros("publish_time") - F.unix_micros(ntz_as_utc(F.col("date")))
    late = delay > F.lit(hours * 3_600_000_000)
    return valid.groupBy("business_id").agg(
        F.count_if(late).alias("late_reviews"), F.count(F.lit(1)).alias("live_reviews"), F.min(F.when(late, F.col("date"))).alias("oldest_date"),
        F.max(F.when(late, F.col("publish_time"))).alias("last_publish")).where("late_reviews > 0")
