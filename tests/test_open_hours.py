"""Opening hours parsed from text against a plain-Python parser."""

import re

from recordsmith.plans import history

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _minutes(text):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})", text or "")
    if not m:
        return None
    oh, om, ch, cm = map(int, m.groups())
    if oh > 23 or ch > 23 or om > 59 or cm > 59:
        return None
    o, c = oh * 60 + om, ch * 60 + cm
    return c - o if c > o else c + 1440 - o


def test_weekly_open_hours_match_python(spark, data_root):
    for scale in ("sf0.01", "odd"):
        base = str(data_root / scale)
        got = sorted(tuple(r) for r in history.weekly_open_hours(spark, base).collect())
        expected = []
        for r in spark.read.parquet(f"{base}/business_history.parquet").select("business_id", "hours").collect():
            h = r["hours"].asDict() if r["hours"] is not None else {}
            texts = [h.get(d) for d in DAYS]
            mins = [_minutes(t) if t is not None else None for t in texts]
            expected.append((r["business_id"], sum(t is not None for t in texts),
                             sum(m or 0 for m in mins),
                             sum(t is not None and m is None for t, m in zip(texts, mins))))
        assert got == sorted(expected)
