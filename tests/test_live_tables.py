"""Tables that streams keep: one stored row per key, whatever fails, repeats or restarts."""

import datetime as dt
import json
import random
import tempfile
from collections import defaultdict

import pytest

from recordsmith.plans import live
from recordsmith.plans.ingest import review_fields
from recordsmith.sources import tables, topic
from recordsmith.streaming import ingest, ratings


def expected(rows):
    current = {}
    for r in rows:
        version = (r.date, r.stars, r.business_id.encode())
        current[r.review_id] = max(current.get(r.review_id, version), version)
    groups = defaultdict(list)
    for date, stars, business in current.values():
        groups[business.decode(), dt.date(date.year, date.month, 1)].append(stars)
    return {k: (len(v), sum(v)) for k, v in groups.items()}


def found(df):
    rows = df.collect()
    got = {(r.business_id, r.month): (r.reviews, r.sum_stars) for r in rows}
    assert len(got) == len(rows)
    return got


def test_ratings_of_history_and_topic(spark, both_scales):
    cols = ["review_id", "date", "stars", "business_id"]
    rows = tables.read_input(spark, both_scales, "review_history").select(*cols).unionByName(
        live.live_valid_table(spark, both_scales, dedup=True).select(*cols)).collect()
    assert found(live.live_rating_table(spark, both_scales)) == expected(rows)


def made_up(spark, seed, n=60):
    """Reviews of few ids, businesses and months, so that most are edits or repeats."""
    pick = random.Random(seed)
    rows = [(f"r{pick.randrange(25)}", dt.datetime(2026, pick.randrange(1, 4), 1), pick.randrange(1, 6), pick.choice("ab")) for _ in range(n)]
    return spark.createDataFrame(rows, ratings.REVIEWS)


def test_restarted_stream_goes_on(spark, sf_tiny):
    root, fields = tempfile.mkdtemp(prefix="ratings-stream-"), review_fields(spark, sf_tiny)
    batches = [made_up(spark, i) for i in (5, 6, 7)]
    for i, batch in enumerate(batches):
        bodies = [bytearray(json.dumps({"review_id": r.review_id, "user_id": "u", "business_id": r.business_id, "stars": r.stars, "date": str(r.date)}).encode())
                  for r in batch.collect()]
        rows = [(100 * i + j, dt.datetime(2026, 5, 1), body) for j, body in enumerate(bodies)]
        spark.createDataFrame(rows, "message_id long, publish_time timestamp, data binary").write.mode("append").parquet(f"{root}/topic")
        kept = ratings.rating_tables(spark, f"{root}/tables")
        ratings.start_ratings(kept, batch.limit(0))
        ingest.valid_batches(spark, topic.read_spool(spark, f"{root}/topic", max_files_per_trigger=1), fields,
                             lambda valid, batch_id: ratings.add_reviews(kept, valid, batch_id), f"{root}/checkpoint")
        if i == 1:
            kept.compact()
    rows = [r for b in batches for r in b.collect()]
    assert found(kept.read("rating")) == expected(rows)


def test_reviews_with_business_follow_the_snapshot(spark, both_scales):
    valid = {r.message_id: r for r in live.live_valid_table(spark, both_scales, dedup=True).collect()}
    business = {r.business_id: r for r in live_snapshot(spark, both_scales)}
    got = live.live_reviews_with_business(spark, both_scales).collect()
    assert len(got) == len(valid)
    for r in got:
        v, b = valid[r.message_id], business.get(r.business_id)
        assert (r.review_id, r.business_id, r.stars) == (v.review_id, v.business_id, v.stars)
        assert (r.waiting, r.business_source, r.listed_stars) == ((True, None, None) if b is None else (False, b.source, b.stars))
        if b is not None and b.source == "new":
            assert (r.name, r.city, r.state) == (b.name, b.city, b.state)


def live_snapshot(spark, base):
    from recordsmith.plans.ingest import business_current_snapshot

    return business_current_snapshot(spark, base).collect()
