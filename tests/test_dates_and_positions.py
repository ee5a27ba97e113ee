"""Calendar edges, session time zones, field positions, and live tables without or with odd messages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from recordsmith.operators.sessions import sessionize
from recordsmith.operators.sketches import approx_distinct
from recordsmith.operators.validate import BATCH, STREAM, conform
from recordsmith.plans import ingest, live, models
from recordsmith.plans.schema import parse_schema_document


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("rules", [BATCH, STREAM])
def test_dates_end_where_they_end(spark, rules):
    fields = parse_schema_document('[{"name": "t", "type": "DATETIME"}, {"name": "d", "type": "DATE"}]')
    given = [{"t": "2026-12-03 09:05:01"}, {"t": "2026-12-03 09:05:01\n"}, {"t": "0000-01-01 00:00:00"}, {"d": "2026-12-03"}, {"d": "2026-12-03\n"}, {"d": "0000-01-01"}]
    rows = spark.createDataFrame([(i, json.dumps(g)) for i, g in enumerate(given)], "i int, value string")
    bad = {r.i for r in conform(rows, fields, rules).where("error is not null").collect()}
    assert bad == {1, 2, 4, 5}


def test_sessions_ignore_the_session_time_zone(spark, new_york):
    times = ["2026-11-01 01:50:00", "2026-11-01 02:05:00", "2026-03-08 01:55:00", "2026-03-08 02:10:00", "2026-03-08 03:00:00"]
    rows = spark.createDataFrame([("u", t) for t in times], "u string, t string").select("u", F.col("t").cast("timestamp_ntz").alias("t"))
    assert sorted(r.reviews for r in sessionize(rows, "u", "t").collect()) == [1, 2, 2]


def test_positions_run_through_nested_fields(spark, sf_tiny):
    rows = [r for r in ingest.provision_tables(spark, sf_tiny).collect() if r.path == "schemas/business.json"]
    ordered = sorted(rows, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, len(rows) + 1))
    doc = {r.path: r.content for r in spark.read.parquet(f"{sf_tiny}/schema_files.parquet").collect()}["schemas/business.json"]

    def names(fields, parent=""):
        return [x for f in fields for x in [parent + f["name"], *names(f.get("fields", []), f"{parent}{f['name']}.")]]

    content = json.loads(doc)
    assert [r.field_path for r in ordered] == names(content["fields"] if isinstance(content, dict) else content)


def test_every_labelled_test_review_is_scored(spark, sf_small):
    reviews = spark.read.parquet(f"{sf_small}/review_history.parquet").where("text is not null and stars in (1, 2, 4, 5)")
    held = reviews.where(models.sketches.keep_fraction(F.col("review_id"), models.POLARITY_TEST_SHARE, seed=101))
    scored = models.review_sentiment_polarity(spark, sf_small).select("review_id")
    assert sorted(scored.collect()) == sorted(held.select("review_id").distinct().collect())


def test_small_groups_are_counted_closely(spark):
    rows = spark.range(20_000 * 39).select((F.col("id") % 20_000).alias("b"), F.col("id").cast("string").alias("u"))
    far = approx_distinct(rows, "b", "u", 0.01, "n").where(F.abs(F.col("n") - 39) > 1.95)
    assert far.count() == 0


def test_trend_totals_agree_in_every_grain(spark, sf_small):
    rows = live.review_trend_by_grain(spark, sf_small).collect()
    totals = {g: sum(r.reviews for r in rows if r.grain == g) for g in ("day", "week", "quarter", "year")}
    assert len(set(totals.values())) == 1 and min(totals.values()) > 0
    assert all(r.period_start.weekday() == 0 for r in rows if r.grain == "week")
    assert all(r.period_start.month in (1, 4, 7, 10) and r.period_start.day == 1 for r in rows if r.grain == "quarter")
