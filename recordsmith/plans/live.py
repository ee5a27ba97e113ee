"""Jobs over the review topic: stream ingest, publishing, topic audits and live aggregates.

The stored message table ``review_messages`` is read as a stream with the file source (a
deployment would point the same jobs at a spool folder or Kafka, see
``recordsmith.sources.topic``). Streaming jobs run until they have caught up with the topic and
return what their result table holds; their checkpoints and tables live in a fresh folder under
the session's shared working folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.operators import current, dashboard, reach, reports, rings, sessions, sketches
from recordsmith.operators.filters import Filters, filtered
from recordsmith.operators.validate import BATCH, conform
from recordsmith.plans.ingest import business_fields, review_fields
from recordsmith.plans.jobs import Destination, accepted, staged
from recordsmith.plans.schema import to_struct
from recordsmith.session import prepare, run_dir, work_dir
from recordsmith.sources import tables, topic
from recordsmith.streaming import ingest as stream
from recordsmith.streaming import listings, live, ratings, sinks
from recordsmith.streaming.live_tables import Kept, LiveTables

MESSAGES = "review_messages"


def _review_columns(spark: SparkSession, base: str) -> list[str]:
    return [f.name for f in review_fields(spark, base)]


def _read_loaded(spark: SparkSession, base: str, dest: Destination, columns: list[str]) -> DataFrame:
    """The typed table a stream ingest wrote, readable even when no valid row arrived."""
    schema = T.StructType(stream.CARRY_FIELDS + to_struct(review_fields(spark, base)).fields)
    return tables.read_table(spark, dest.table, columns, schema)


def _messages_stream(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return topic.read_spool_table(spark, base, MESSAGES)


def _messages_table(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return tables.read_input(spark, base, MESSAGES)


def _ingest(spark: SparkSession, base: str, name: str, dedup: bool, messages: DataFrame | None = None) -> Destination:
    root = run_dir(spark, name)
    dest = Destination(f"{root}/review", f"{root}/error")
    msgs = messages if messages is not None else _messages_stream(spark, base)
    stream.stream_ingest(spark, msgs, review_fields(spark, base), dest, f"{root}/checkpoint", dedup=dedup)
    return dest


def drained_reviews(spark: SparkSession, base: str, name: str) -> Destination:
    """The tables of a finished stream ingest that loaded each message once."""
    return _ingest(spark, base, name, dedup=True)


def stream_ingest_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Drain the review topic into fresh review and error tables; every delivery counts."""
    dest = _ingest(spark, base, "review_stream", dedup=False)
    return _read_loaded(spark, base, dest, _review_columns(spark, base))


def stream_ingest_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Drain the review topic loading each message id at most once."""
    dest = _ingest(spark, base, "review_stream_dedup", dedup=True)
    return _read_loaded(spark, base, dest, ["message_id", "publish_time"] + _review_columns(spark, base))


def review_stream_errors(spark: SparkSession, base: str) -> DataFrame:
    """Each rejected delivery with its first failing rule and field."""
    return stream.stream_errors(_messages_table(spark, base), review_fields(spark, base))


def publish_review_file(spark: SparkSession, base: str) -> DataFrame:
    """Publish every stored review line as one trimmed UTF-8 message; return what the topic holds."""
    folder = f"{run_dir(spark, 'review_topic')}/topic"
    topic.publish(tables.read_input(spark, base, "review_lines"), folder)
    published = topic.read_published(spark, folder)
    return published.select(
        F.col("attributes")["source_file"].alias("source_file"),
        F.col("attributes")["line_no"].cast("bigint").alias("line_no"),
        F.col("data").alias("payload"),
    )


def backfill_via_topic(spark: SparkSession, base: str) -> DataFrame:
    """Publish the stored review lines to a topic, then drain it with the stream ingest."""
    root = run_dir(spark, "review_backfill")
    folder = f"{root}/topic"
    topic.publish(tables.read_input(spark, base, "review_lines"), folder)
    dest = _ingest(spark, base, "review_backfill_load", dedup=False, messages=topic.read_spool(spark, folder))
    return _read_loaded(spark, base, dest, _review_columns(spark, base))


def topic_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Messages delivered more than once, with their delivery counts."""
    return (_messages_table(spark, base).groupBy("message_id").agg(
        F.min("publish_time").alias("publish_time"), F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") >= 2))


def republished_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty payloads carried by two or more distinct message ids, compared byte for byte."""
    msgs = _messages_table(spark, base).where(F.length("data") > 0)
    per_id = msgs.groupBy("data", "message_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("publish_time").alias("first"), F.max("publish_time").alias("last"))
    return (per_id.groupBy("data").agg(
        F.min("message_id").alias("first_message_id"),
        F.count(F.lit(1)).alias("message_ids"),
        F.sum("n").alias("deliveries"),
        F.min("first").alias("first_publish"),
        F.max("last").alias("last_publish"),
    ).where(F.col("message_ids") >= 2).drop("data"))


def _valid_stream(spark: SparkSession, base: str, dedup: bool = True) -> DataFrame:
    return stream.live_valid_rows(_messages_stream(spark, base), review_fields(spark, base), dedup)


def _drain(spark: SparkSession, name: str, aggregated: DataFrame, keys: list[str], mode: str = "update") -> DataFrame:
    root = run_dir(spark, name)
    return live.run_aggregate(spark, aggregated, keys, f"{root}/result", f"{root}/checkpoint", mode)


def live_reviews_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Valid live reviews per UTC hour of publish time, one per message id, never dropped for lateness."""
    agg = live.hourly_by_publish_time(_valid_stream(spark, base))
    return _drain(spark, "live_hourly", agg, ["window_start"]).select(
        "window_start", "window_end", "reviews", "avg_stars")


def live_reviews_by_written_day(spark: SparkSession, base: str) -> DataFrame:
    """Valid live reviews per calendar day of writing, late arrivals counted into their day."""
    agg = live.daily_by_written_day(_valid_stream(spark, base))
    return _drain(spark, "live_written_day", agg, ["day"]).select("day", "reviews", "avg_stars")


def business_running_stats(spark: SparkSession, base: str) -> DataFrame:
    """Running per-business live totals kept as streaming state."""
    agg = live.business_running_totals(_valid_stream(spark, base))
    out = _drain(spark, "live_business_stats", agg, ["business_id"])
    return out.select("business_id", "reviews", F.col("sum_stars").cast("bigint").alias("sum_stars"),
                      (F.col("sum_stars") / F.col("reviews")).alias("avg_stars"), "last_publish")


def live_top_businesses_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC publish day, the ten businesses with the most live reviews."""
    agg = live.daily_business_counts(_valid_stream(spark, base))
    return live.top_per_day(_drain(spark, "live_daily_business", agg, ["day", "business_id"]))


def live_sliding_stars(spark: SparkSession, base: str) -> DataFrame:
    """Mean live rating over 24-hour windows of publish time starting every 6 hours."""
    agg = live.sliding_by_publish_time(_valid_stream(spark, base))
    return _drain(spark, "live_sliding", agg, ["window_start"]).select(
        "window_start", "window_end", "reviews", "avg_stars")


def live_error_rate_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Share of rejected deliveries per UTC hour of publish time; every delivery counts."""
    conformed = stream.validated_messages(_messages_stream(spark, base), review_fields(spark, base))
    agg = live.hourly_error_rate(conformed)
    return _drain(spark, "live_error_rate", agg, ["window_start"]).select(
        "window_start", "deliveries", "errors", "bad_encoding", "error_rate")


def heavy_hitter_businesses_live(spark: SparkSession, base: str) -> DataFrame:
    """Businesses receiving at least 1% of valid live reviews (one per message id)."""
    counts = _drain(spark, "live_business_counts", live.business_counts(_valid_stream(spark, base)), ["business_id"])
    return live.heavy_hitters(counts)


def stream_lag_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC publish day, how late valid deliveries arrive relative to their written time."""
    agg = live.lag_profile(_valid_stream(spark, base, dedup=False))
    return _drain(spark, "live_lag", agg, ["publish_day"]).select(
        "publish_day", "valid_rows", "late_rows", "future_rows", "max_lag_seconds")


def watermarked_hourly_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Hourly live reviews by written time, each hour closed two hours after it ends; later rows drop."""
    agg = live.watermarked_hourly(_valid_stream(spark, base, dedup=False))
    return _drain(spark, "live_watermarked", agg, ["window_start"], mode="append").select(
        "window_start", "window_end", "reviews", "avg_stars")


def live_valid_table(spark: SparkSession, base: str, dedup: bool) -> DataFrame:
    """Valid live reviews with message id and publish time, as the stream ingest's final result."""
    msgs = _messages_table(spark, base)
    return stream.live_valid_rows(msgs, review_fields(spark, base), dedup)


def user_review_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewer, live review sessions separated by 30 minutes or more without a review.

    Sessions read their events several times, so the two columns are saved: messages are validated once.
    """
    work_dir(spark)
    events = live_valid_table(spark, base, dedup=True).select("user_id", "date").checkpoint()
    return sessions.sessionize(events, "user_id", "date", gap_minutes=30)


def _history_reviews(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_input(spark, base, "review_history")


def report_history_plus_live(spark: SparkSession, base: str) -> DataFrame:
    """Monthly reviews from loaded history and from every valid live delivery, with the mean rating."""
    cols = _review_columns(spark, base)
    hist = _history_reviews(spark, base).select(*cols, F.lit(True).alias("is_history"))
    live_rows = live_valid_table(spark, base, dedup=False).select(*cols, F.lit(False).alias("is_history"))
    both = hist.unionByName(live_rows)
    return both.groupBy(reports.month_of(F.col("date")).alias("month")).agg(
        F.count(F.when(F.col("is_history"), 1)).alias("history_rows"),
        F.count(F.when(~F.col("is_history"), 1)).alias("live_rows"),
        F.avg("stars").alias("avg_stars"),
    )


def all_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Loaded history and every valid live delivery as one review table, for any report."""
    cols = _review_columns(spark, base)
    return _history_reviews(spark, base).select(*cols).unionByName(live_valid_table(spark, base, dedup=False).select(*cols))


def key_metrics_with_live(spark: SparkSession, base: str) -> DataFrame:
    """Headline tile over loaded history and live reviews."""
    return reports.key_metrics(tables.read_input(spark, base, "business_history"), all_reviews(spark, base))


def engagement_with_live(spark: SparkSession, base: str) -> DataFrame:
    """Mean useful, funny and cool votes over loaded history and live reviews."""
    return reports.engagement(all_reviews(spark, base))


#: What the filtered details table shows: well-rated restaurants of one state.
DETAILS_FILTERS = Filters(state="QV", category="Restaurants", min_stars=4)


def filtered_details_with_live(spark: SparkSession, base: str) -> DataFrame:
    """The business details table under dashboard filters, over loaded history and live reviews."""
    b, r = filtered(tables.read_input(spark, base, "business_history"), all_reviews(spark, base), DETAILS_FILTERS)
    return reports.business_details(b, r)


#: What the dashboard shows: well-rated restaurants of three cities over five years.
PANEL_FILTERS = Filters(state=("QV", "RN"), city=("Harrow Vale", "Port Calder", "Kestrel Bay"), category="Restaurants",
                        min_stars=3, max_stars=5, date_from="2022-01-01 00:00:00", date_to="2027-01-01 00:00:00")


def dashboard_with_filters(spark: SparkSession, base: str) -> DataFrame:
    """All dashboard panels under one selection, over loaded history and live reviews."""
    b, r = filtered(tables.read_input(spark, base, "business_history"), all_reviews(spark, base), PANEL_FILTERS)
    return dashboard.panels(b, r)


#: Businesses of two cities with their reviews since July 2026.
RECENT_FILTERS = Filters(city=("Port Calder", "Tessel"), date_from="2026-07-01 00:00:00")


def filtered_business_details(spark: SparkSession, base: str) -> DataFrame:
    """Review metrics of each business that matches the filters, live reviews counted apart."""
    cols = ["business_id", "user_id", "stars", "date"]
    reviews = _history_reviews(spark, base).select(*cols, F.lit(False).alias("is_live")).unionByName(
        live_valid_table(spark, base, dedup=False).select(*cols, F.lit(True).alias("is_live")))
    b, r = filtered(tables.read_input(spark, base, "business_history"), reviews, RECENT_FILTERS)
    return reports.details_with_live(b, r)


def late_review_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Per business, valid live reviews dated more than a day before they were published."""
    return reports.late_reviews(live_valid_table(spark, base, dedup=True))


def review_trend_by_grain(spark: SparkSession, base: str) -> DataFrame:
    """Review volume and rating per day, week, quarter and year over loaded history and live reviews."""
    live_rows = live_valid_table(spark, base, dedup=False).select("date", "stars")
    return reports.review_trend_by_grain(_history_reviews(spark, base).select("date", "stars").unionByName(live_rows))


def approx_monthly_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct reviewers per month over loaded history and every valid live delivery."""
    cols = ["user_id", "date"]
    both = _history_reviews(spark, base).select(*cols).unionByName(
        live_valid_table(spark, base, dedup=False).select(*cols))
    return sketches.approx_monthly_users(both)


def review_upsert_from_stream(spark: SparkSession, base: str) -> DataFrame:
    """Merge live valid reviews into the deduplicated review table by review id, micro-batch by micro-batch.

    The table starts as the current rows of the loaded history. Each micro-batch adds its winners, which
    are then merged into the stored rows, one per review.
    """
    cols = _review_columns(spark, base)
    root = run_dir(spark, "review_upsert")
    start = current.review_candidates(current.review_current(_history_reviews(spark, base), cols), cols, "history")
    kept = LiveTables(spark, f"{root}/review_current", {"review": Kept(start.schema, lambda rows: current.resolve_reviews(rows, cols))})
    kept.start({"review": start})

    def merge(rows: DataFrame, batch_id: int) -> None:
        winners = current.resolve_reviews(current.review_candidates(rows, cols, "live"), cols)
        kept.apply(batch_id, lambda _: {"review": winners})

    stream.valid_batches(spark, _messages_stream(spark, base), review_fields(spark, base), merge, f"{root}/checkpoint")
    kept.compact()
    return kept.stored("review").select("review_id", "origin", "stars", "date", "text", "business_id", "user_id")


def live_rating_table(spark: SparkSession, base: str) -> DataFrame:
    """Reviews and rating per business and month, kept from the topic on top of the loaded history; edits move counts."""
    root = run_dir(spark, "live_ratings")
    kept = ratings.rating_tables(spark, f"{root}/ratings")
    ratings.start_ratings(kept, _history_reviews(spark, base))
    stream.valid_batches(spark, _messages_stream(spark, base), review_fields(spark, base),
                         lambda rows, batch_id: ratings.add_reviews(kept, rows, batch_id), f"{root}/checkpoint")
    kept.compact()
    return kept.stored("rating").select("*", (F.col("sum_stars") / F.col("reviews")).alias("avg_stars"))


#: Ranges of whole months for which the reach of businesses is reported.
REACH_RANGES = [(dt.date(2010, 1, 1), dt.date(2026, 12, 1)), (dt.date(2019, 7, 1), dt.date(2022, 2, 1)), (dt.date(2026, 10, 1), dt.date(2026, 12, 1))]


def reviewer_reach(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct reviewers per business and range of months, from summaries that live reviews extend."""
    root = run_dir(spark, "reviewer_reach")
    path = f"{root}/monthly_reviewers"
    tables.write_batch(reach.monthly_reviewers(_history_reviews(spark, base)), path, "history")
    stream.valid_batches(spark, _messages_stream(spark, base), review_fields(spark, base),
                         lambda rows, batch_id: tables.write_batch(reach.monthly_reviewers(rows), path, f"live-{batch_id:012d}"), f"{root}/checkpoint")
    return reach.reach(tables.read_table(spark, path), REACH_RANGES)


def live_reviews_with_business(spark: SparkSession, base: str) -> DataFrame:
    """Live reviews with their businesses' current listings, both read as one stream on top of the loaded businesses."""
    root = run_dir(spark, "reviews_with_business")
    kept = listings.joined_tables(spark, f"{root}/tables")
    kept.start({"business": listings.current_listings(listings.listings(tables.read_input(spark, base, "business_history"), "history")),
                "joined": spark.createDataFrame([], listings.JOINED)})
    of_business, of_review = business_fields(spark, base), review_fields(spark, base)
    lines = spark.readStream.schema("source_file string, line_no long, value string").option("pathGlobFilter", "business_lines.parquet").parquet(base)
    feeds = _messages_stream(spark, base).unionByName(lines, allowMissingColumns=True)

    def take(batch: DataFrame, batch_id: int) -> None:
        from_topic = F.col("message_id").isNotNull()
        reviews = stream.validated_messages(batch.where(from_topic).select("message_id", "data"), of_review)
        arrived = conform(batch.where(~from_topic).select("source_file", "line_no", "value"), of_business, BATCH)
        rows = [staged(reviews, "data"), staged(arrived)]
        listings.join_batch(kept, accepted(rows[0]).select("message_id", "record.*"),
                            listings.listings(accepted(rows[1]).select("source_file", "line_no", "record.*"), "new"), batch_id)

    sinks.run_until_caught_up(feeds.writeStream.foreachBatch(take), f"{root}/checkpoint")
    kept.compact()
    return kept.stored("joined")


def copied_review_rings(spark: SparkSession, base: str) -> DataFrame:
    """Rings of reviewers connected by posting the same texts of 50 characters or more, in loaded or live reviews."""
    work_dir(spark)
    loaded = tables.read_input(spark, base, "review_history").select("user_id", "text")
    live = live_valid_table(spark, base, dedup=True).select("user_id", "text")
    return rings.copied_text_rings(loaded.unionByName(live), shortest=50)
