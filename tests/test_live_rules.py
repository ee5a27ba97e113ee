"""Live aggregates and topic audits against plain-Python versions over the same rows."""

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd

from recordsmith.plans import live

UTC = dt.timezone.utc


def _valid(spark, base, dedup):
    return [r.asDict() for r in live.live_valid_table(spark, base, dedup).collect()]


def _utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(UTC).replace(tzinfo=None)


def test_top_businesses_per_day(spark, both_scales):
    counts = Counter((_utc(r["publish_time"]).date(), r["business_id"]) for r in _valid(spark, both_scales, True))
    per_day = defaultdict(list)
    for (day, bid), n in counts.items():
        per_day[day].append((-n, bid))
    expected = set()
    for day, items in per_day.items():
        for rank, (neg, bid) in enumerate(sorted(items)[:10], start=1):
            expected.add((day, rank, bid, -neg))
    got = {tuple(r) for r in live.live_top_businesses_daily(spark, both_scales).collect()}
    assert got == expected


def test_lag_profile(spark, both_scales):
    per_day = defaultdict(list)
    for r in _valid(spark, both_scales, False):
        pub = _utc(r["publish_time"])
        lag = (pub.replace(microsecond=0) - r["date"]).total_seconds()
        per_day[pub.date()].append(int(lag))
    expected = {d: (len(v), sum(x > 86400 for x in v), sum(x < 0 for x in v), max(v)) for d, v in per_day.items()}
    got = {r["publish_day"]: (r["valid_rows"], r["late_rows"], r["future_rows"], r["max_lag_seconds"])
           for r in live.stream_lag_profile(spark, both_scales).collect()}
    assert got == expected


def test_written_day_counts(spark, both_scales):
    rows = _valid(spark, both_scales, True)
    expected = Counter(r["date"].date() for r in rows)
    got = {r["day"]: r["reviews"] for r in live.live_reviews_by_written_day(spark, both_scales).collect()}
    assert got == dict(expected)


def test_error_rate_counts_every_delivery(spark, both_scales):
    got = live.live_error_rate_hourly(spark, both_scales).collect()
    msgs = pd.read_parquet(f"{both_scales}/review_messages.parquet")
    assert sum(r["deliveries"] for r in got) == len(msgs)
    errors = live.review_stream_errors(spark, both_scales).count()
    assert sum(r["errors"] for r in got) == errors
    for r in got:
        assert r["window_start"].minute == 0 and r["window_start"].second == 0
        assert abs(r["error_rate"] - r["errors"] / r["deliveries"]) < 1e-12


def test_heavy_hitters_threshold(spark, both_scales):
    rows = _valid(spark, both_scales, True)
    n = len(rows)
    counts = Counter(r["business_id"] for r in rows)
    got = {r["business_id"]: r["approx_reviews"] for r in live.heavy_hitter_businesses_live(spark, both_scales).collect()}
    for bid, c in counts.items():
        if c >= 0.01 * n:
            assert bid in got and abs(got[bid] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert bid not in got


def test_topic_audits(spark, both_scales):
    msgs = pd.read_parquet(f"{both_scales}/review_messages.parquet")
    deliveries = msgs.groupby("message_id").size()
    expected = {mid: n for mid, n in deliveries.items() if n >= 2}
    got = {r["message_id"]: r["deliveries"] for r in live.topic_redeliveries(spark, both_scales).collect()}
    assert got == expected
    nonempty = msgs[msgs["data"].map(len) > 0]
    groups = nonempty.groupby(nonempty["data"].map(bytes))
    expected_payloads = {}
    for _, g in groups:
        if g["message_id"].nunique() >= 2:
            expected_payloads[int(g["message_id"].min())] = (g["message_id"].nunique(), len(g))
    got_payloads = {r["first_message_id"]: (r["message_ids"], r["deliveries"])
                    for r in live.republished_payloads(spark, both_scales).collect()}
    assert got_payloads == expected_payloads


def test_monthly_active_users_within_bound(spark, both_scales):
    hist = pd.read_parquet(f"{both_scales}/review_history.parquet")[["user_id", "date"]]
    rows = _valid(spark, both_scales, False)
    both = pd.concat([hist, pd.DataFrame([(r["user_id"], r["date"]) for r in rows], columns=["user_id", "date"])])
    both["month"] = both["date"].dt.to_period("M").dt.start_time.dt.date
    exact = both.groupby("month").agg(reviews=("user_id", "size"), users=("user_id", "nunique"))
    got = {r["month"]: (r["reviews"], r["approx_users"]) for r in live.approx_monthly_active_users(spark, both_scales).collect()}
    assert set(got) == set(exact.index)
    for month, row in exact.iterrows():
        reviews, approx = got[month]
        assert reviews == row["reviews"]
        assert abs(approx - row["users"]) <= max(1, 0.03 * row["users"])
