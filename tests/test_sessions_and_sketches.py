"""Sessions against a brute-force loop; sketches and sampling against exact answers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from recordsmith.operators import sessions, sketches
from recordsmith.plans import history


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = []
    by_user = {}
    for u, t in rows:
        if u is not None and t is not None:
            by_user.setdefault(u, []).append(t)
    for u, times in by_user.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last < gap:
                n += 1
            else:
                out.append((u, start, last + gap, n))
                start, n = t, 1
            last = t
        out.append((u, start, last + gap, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    base = dt.datetime(2026, 12, 1, 0, 0, 0)

    def m(minutes):
        return base + dt.timedelta(minutes=minutes)

    # Made-up events: equal times, a gap of exactly 30 minutes, runs across hour and day
    # boundaries, a long chain, a null user and a null time.
    rows = [("a", m(0)), ("a", m(0)), ("a", m(29)), ("a", m(59)), ("a", m(89)), ("a", m(119)),
            ("a", m(200)), ("b", m(55)), ("b", m(70)), ("b", m(100)), ("b", m(1439)), ("b", m(1441)),
            (None, m(5)), ("c", None), ("c", m(3000))]
    rows += [("d", m(20 * i)) for i in range(200)]  # one unbroken session over several days
    df = spark.createDataFrame(rows, "user_id string, date timestamp_ntz")
    got = sorted(tuple(r) for r in sessions.sessionize(df, "user_id", "date", 30).collect())
    assert got == brute_sessions(rows)


def test_approx_distinct_within_bound(spark, both_scales):
    approx = history.approx_distinct_reviewers(spark, both_scales)
    r = spark.read.parquet(f"{both_scales}/review_history.parquet")
    exact = r.groupBy("business_id").agg(F.countDistinct("user_id").alias("n"))
    joined = approx.join(exact, "business_id", "full")
    assert joined.where(F.col("n").isNull() | F.col("approx_reviewers").isNull()).count() == 0
    bad = joined.where(F.abs(F.col("approx_reviewers") - F.col("n")) > F.greatest(F.lit(1.0), 0.05 * F.col("n")))
    assert bad.count() == 0


def test_quantiles_within_rank_error(spark, both_scales):
    q = {r["stars"]: r for r in history.approx_review_length_quantiles(spark, both_scales).collect()}
    r = spark.read.parquet(f"{both_scales}/review_history.parquet").where(F.col("text").isNotNull())
    lengths = {}
    for row in r.select("stars", F.char_length("text").alias("n")).collect():
        lengths.setdefault(row["stars"], []).append(row["n"])
    for stars, values in lengths.items():
        n = len(values)
        assert q[stars]["n"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[stars][name]
            assert v in values
            assert sum(x <= v for x in values) >= (p - 0.01) * n
            assert sum(x < v for x in values) <= (p + 0.01) * n


def test_sample_is_stable_and_whole(spark, both_scales):
    a = history.review_sample_by_stars(spark, both_scales)
    b = history.review_sample_by_stars(spark, both_scales).repartition(7)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    r = spark.read.parquet(f"{both_scales}/review_history.parquet")
    kept = a.select("review_id").distinct()
    # Every row of a kept id is in the sample.
    assert r.join(kept, "review_id").count() == a.count()
    per_stars = r.select("stars", "review_id").distinct().withColumn(
        "kept", sketches.keep_fraction(F.col("review_id"), 0.01, seed=17)).groupBy("stars").agg(
        F.count(F.lit(1)).alias("m"), F.sum(F.col("kept").cast("int")).alias("k")).collect()
    for row in per_stars:
        assert abs(row["k"] - 0.01 * row["m"]) <= 4 * math.sqrt(0.01 * row["m"]) + 1
