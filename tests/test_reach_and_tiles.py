"""Reviewer reach from stored summaries, and map tiles, against exact recounts."""

import datetime as dt
import math
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recordsmith.operators import reach, tiles
from recordsmith.plans import history, live
from recordsmith.sources import tables


def test_reach_within_five_percent(spark, both_scales):
    cols = ["user_id", "business_id", "date"]
    rows = tables.read_input(spark, both_scales, "review_history").select(*cols).unionByName(
        live.live_valid_table(spark, both_scales, dedup=True).select(*cols)).collect()
    want = {(a, b, None): set() for a, b in live.REACH_RANGES}
    for r in rows:
        for a, b in live.REACH_RANGES:
            if a <= dt.date(r.date.year, r.date.month, 1) <= b:
                want.setdefault((a, b, r.business_id), set()).add(r.user_id)
                want[a, b, None].add(r.user_id)
    got = {(r.first_month, r.last_month, r.business_id): r.reviewers for r in live.reviewer_reach(spark, both_scales).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - len(v)) <= max(1, 0.05 * len(v)) for k, v in want.items())


def test_reach_of_many_reviewers_in_many_months(spark):
    rows = spark.range(300_000).select((F.col("id") % 90_000).cast("string").alias("user_id"), (F.col("id") % 7).cast("string").alias("business_id"),
                                       F.add_months(F.lit(dt.date(2020, 1, 5)), (F.col("id") % 24).cast("int")).alias("date"))
    halves = [reach.monthly_reviewers(rows.where(f"id % 2 = {i}")) for i in (0, 1)]
    span = (dt.date(2020, 1, 1), dt.date(2021, 12, 1))
    got = {r.business_id: r.reviewers for r in reach.reach(halves[0].unionByName(halves[1]), [span]).collect()}
    exact = {r.business_id: r.n for r in rows.groupBy("business_id").agg(F.countDistinct("user_id").alias("n")).collect()} | {None: 90_000}
    assert all(abs(got[b] - n) <= 0.05 * n for b, n in exact.items())
    assert [r.reviewers for r in reach.reach(halves[0].where("false"), [span]).collect()] == [0]


def recount(rows):
    found = defaultdict(list)
    for r in rows:
        if r.latitude is None or r.longitude is None or math.isnan(r.latitude) or math.isnan(r.longitude) or abs(r.latitude) > 90:
            continue
        u, v = (r.longitude + 180) / 360, (1 - math.asinh(math.tan(math.radians(r.latitude))) / math.pi) / 2
        for z in range(19):
            x, y = math.floor(2**z * u), math.floor(2**z * v)
            if 0 <= x < 2**z and 0 <= y < 2**z:
                found[z, x, y].append(r)
    return {k: (len(v), len({r.business_id for r in v})) for k, v in found.items()}


def test_tiles(spark, both_scales):
    business = tables.read_input(spark, both_scales, "business_history")
    got = history.map_tiles(spark, both_scales).collect()
    assert {(r.zoom, r.x, r.y): (r.business_rows, r.distinct_businesses) for r in got} == recount(business.collect())
    whole = next(r for r in got if r.zoom == 0)
    means = business.where("latitude is not null and longitude is not null").agg(F.avg("latitude"), F.avg("longitude"), F.avg("stars")).first()
    assert (whole.avg_latitude, whole.avg_longitude, whole.avg_stars) == pytest.approx(tuple(means))


def test_views_read_only_their_part(spark):
    """Made-up places all over the world, and some that are on no map."""
    places = [(f"b{i}", math.degrees(math.sin(i)) % 170 - 85, (i * 37.7) % 360 - 180, float(i % 5)) for i in range(3000)]
    places += [("x", 90.0, 0.0, 1.0), ("x", 0.0, 180.0, 1.0), ("x", None, 1.0, 1.0), ("x", float("nan"), 1.0, 1.0), ("x", -91.0, 1.0, None), ("x", 0.0, -180.0, None)]
    b = spark.createDataFrame(places, "business_id string, latitude double, longitude double, stars double")
    want = recount(b.collect())
    path = f"{tempfile.mkdtemp(prefix='tiles-')}/tiles"
    tiles.write_tiles(tiles.map_tiles(b), path)
    for zoom, west, south, east, north in [(0, -180, -85, 180, 85), (6, 5.0, 40.0, 30.0, 60.0), (12, -10.0, -5.0, 10.0, 5.0)]:
        view = tiles.map_view(spark, path, zoom, west, south, east, north)
        x0, x1 = [math.floor(2**zoom * (lon + 180) / 360) for lon in (west, east)]
        y0, y1 = [math.floor(2**zoom * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2) for lat in (north, south)]
        assert {(r.zoom, r.x, r.y): (r.business_rows, r.distinct_businesses) for r in view.collect()} == {
            k: v for k, v in want.items() if k[0] == zoom and x0 <= k[1] <= x1 and y0 <= k[2] <= y1}
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(zoom" in plan and "GreaterThanOrEqual(cell" in plan
