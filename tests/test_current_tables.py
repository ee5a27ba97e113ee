"""Current-state tables and the publisher against plain-Python versions of their rules."""

import json

import pandas as pd
from pyspark.sql import functions as F

from recordsmith.operators.validate import BATCH, conform
from recordsmith.plans import history, ingest, live
from recordsmith.plans.ingest import business_fields
from recordsmith.session import prepare


def _key(v):
    return json.dumps(v, sort_keys=True, default=str)


def test_review_current_winners_and_versions(spark, both_scales):
    out = {r["review_id"]: r for r in history.review_current(spark, both_scales).collect()}
    pdf = pd.read_parquet(f"{both_scales}/review_history.parquet")
    assert len(out) == pdf["review_id"].nunique()
    for rid, g in pdf.groupby("review_id", dropna=False):
        rows = [tuple(None if pd.isna(x) else x for x in r) for r in g.itertuples(index=False)]
        best = max(rows, key=lambda r: (r[4], r[3]))
        got = out[rid]
        assert (got["date"], got["stars"]) == (best[4].to_pydatetime(), best[3])
        assert got["versions"] == len(set(rows))


def _valid_new_rows(spark, base):
    prepare(spark)
    lines = spark.read.parquet(f"{base}/business_lines.parquet")
    valid = conform(lines, business_fields(spark, base), BATCH).where(F.col("error").isNull())
    return [(r["source_file"], r["line_no"], r["record"].asDict(recursive=True))
            for r in valid.select("source_file", "line_no", "record").collect()]


def test_business_snapshot_rules(spark, both_scales):
    new = _valid_new_rows(spark, both_scales)
    hist = [r.asDict(recursive=True) for r in spark.read.parquet(f"{both_scales}/business_history.parquet").collect()]
    expected = {}
    for sf, ln, rec in new:
        cur = expected.get(rec["business_id"])
        if cur is None or (sf, ln) > cur[0]:
            expected[rec["business_id"]] = ((sf, ln), "new", rec["review_count"], rec["stars"])

    def rank(h):
        return (h["review_count"] is not None, h["review_count"] or 0, h["stars"] is not None, h["stars"] or 0.0)

    best_hist = {}
    for h in hist:
        b = best_hist.get(h["business_id"])
        if b is None or rank(h) > rank(b):
            best_hist[h["business_id"]] = h
    for bid, h in best_hist.items():
        if bid not in expected:
            expected[bid] = (None, "history", h["review_count"], h["stars"])
    got = {r["business_id"]: (r["source"], r["review_count"], r["stars"])
           for r in ingest.business_current_snapshot(spark, both_scales).collect()}
    assert got == {k: v[1:] for k, v in expected.items()}


def test_delivery_change_rules(spark, both_scales):
    new = _valid_new_rows(spark, both_scales)
    hist = [r.asDict(recursive=True) for r in spark.read.parquet(f"{both_scales}/business_history.parquet").collect()]
    latest, counts = {}, {}
    for sf, ln, rec in new:
        bid = rec["business_id"]
        counts[bid] = counts.get(bid, 0) + 1
        if bid not in latest or (sf, ln) > latest[bid][0]:
            latest[bid] = ((sf, ln), rec)
    hist_rows = {}
    for h in hist:
        hist_rows.setdefault(h["business_id"], set()).add(_key(h))
    expected = {}
    for bid, (_, rec) in latest.items():
        if bid not in hist_rows:
            status = "new"
        elif _key(rec) in hist_rows[bid]:
            status = "unchanged"
        else:
            status = "changed"
        expected[bid] = (status, counts[bid])
    got = {r["business_id"]: (r["status"], r["new_rows"]) for r in ingest.delivery_change_summary(spark, both_scales).collect()}
    assert got == expected


def test_published_payloads_are_trimmed_utf8(spark, both_scales):
    out = {(r["source_file"], r["line_no"]): bytes(r["payload"]) for r in live.publish_review_file(spark, both_scales).collect()}
    pdf = pd.read_parquet(f"{both_scales}/review_lines.parquet")
    assert len(out) == len(pdf)
    for row in pdf.itertuples():
        assert out[(row.source_file, row.line_no)] == row.value.strip().encode("utf-8")
