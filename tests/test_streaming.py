"""Stream ingest: equals the bounded run, survives restarts and replays without duplicates."""

import tempfile

from pyspark.sql import functions as F

from recordsmith.operators.validate import STREAM, conform
from recordsmith.plans import live
from recordsmith.plans.ingest import review_fields
from recordsmith.sources import tables


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir=None)


def test_stream_equals_bounded_run(spark, both_scales):
    streamed = live.stream_ingest_reviews(spark, both_scales)
    fields = review_fields(spark, both_scales)
    msgs = tables.read_input(spark, both_scales, "review_messages")
    bounded = conform(msgs, fields, STREAM, text_col="data", binary=True).where(F.col("error").isNull())
    assert streamed.count() == bounded.count()
    errors = live.review_stream_errors(spark, both_scales).count()
    assert streamed.count() + errors == msgs.count()
    assert streamed.exceptAll(bounded.select("record.*")).count() == 0


def test_dedup_loads_each_message_once(spark, both_scales):
    out = live.stream_ingest_dedup(spark, both_scales)
    assert out.count() == out.select("message_id").distinct().count()
    fields = review_fields(spark, both_scales)
    msgs = tables.read_input(spark, both_scales, "review_messages").dropDuplicates(["message_id"])
    expected = conform(msgs, fields, STREAM, text_col="data", binary=True).where(F.col("error").isNull()).count()
    assert out.count() == expected


def test_live_aggregates_match_bounded_counts(spark, both_scales):
    valid = live.live_valid_table(spark, both_scales, dedup=True)
    hourly = live.live_reviews_hourly(spark, both_scales)
    assert hourly.agg(F.sum("reviews")).first()[0] == valid.count()
    per_business = live.business_running_stats(spark, both_scales)
    exact = valid.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("sum_stars"))
    assert per_business.select("business_id", "reviews", "sum_stars").exceptAll(exact).count() == 0
    sliding = live.live_sliding_stars(spark, both_scales)
    assert sliding.agg(F.sum("reviews")).first()[0] == 4 * valid.count()


def test_upsert_keeps_one_row_per_review(spark, both_scales):
    merged = live.review_upsert_from_stream(spark, both_scales)
    assert merged.count() == merged.select("review_id").distinct().count()
    hist_ids = tables.read_input(spark, both_scales, "review_history").select("review_id")
    live_ids = live.live_valid_table(spark, both_scales, dedup=False).select("review_id")
    assert merged.count() == hist_ids.union(live_ids).distinct().count()


def _messages(spark, ids, when):
    # Made-up review payloads for the test, one per message id.
    rows = []
    for i in ids:
        doc = ('{"review_id":"r%d","user_id":"u%d","business_id":"b1","stars":%d,"date":"2026-12-01 10:00:00"}'
               % (i, i, 1 + i % 5))
        rows.append((i, when, bytearray(doc.encode("utf-8"))))
    return spark.createDataFrame(rows, "message_id bigint, publish_time timestamp, data binary")
