"""All dashboard panels, filtered details and late reviews against plain recounts."""

import datetime as dt
from collections import defaultdict

import pytest

from recordsmith.operators import dashboard
from recordsmith.operators.filters import Filters, filtered
from recordsmith.plans import live
from recordsmith.sources import tables


def wanted(filter_value, *values):
    allowed = filter_value if filter_value is None or not isinstance(filter_value, str) else [filter_value]
    return allowed is None or any(v in allowed for v in values)


def mean(values):
    rated = [v for v in values if v is not None]
    return sum(rated) / len(rated) if rated else None


def categories_of(row):
    return {c.strip(" \t\n\r") for c in row.categories or []} - {""}


def recount(business, reviews, f):
    b = [r for r in business if wanted(f.state, r.state) and wanted(f.city, r.city) and wanted(f.category, *categories_of(r))]
    ids = {r.business_id for r in b}
    everywhere = f.state is f.city is f.category is None

    def within(r):
        date = str(r.date) if r.date else None
        return ((f.min_stars is None or r.stars is not None and r.stars >= f.min_stars) and (f.max_stars is None or r.stars is not None and r.stars <= f.max_stars)
                and (f.date_from is None or date and date >= f.date_from) and (f.date_to is None or date and date < f.date_to)
                and (everywhere or r.business_id in ids))

    r = [x for x in reviews if within(x)]
    groups = defaultdict(list, {("businesses", "all"): [], ("reviews", "all"): [], **{("engagement", v): [] for v in dashboard.VOTES}})
    for x in b:
        for key in [("businesses", "all"), ("state", x.state), ("city", x.city), *(("category", c) for c in categories_of(x))]:
            groups[key].append(x.stars)
    for x in r:
        for key in [("reviews", "all"), ("month", x.date and f"{x.date:%Y-%m}"), ("stars", None if x.stars is None else str(x.stars))]:
            groups[key].append(x.stars)
        for v in dashboard.VOTES:
            if x[v] is not None:
                groups["engagement", v].append(x[v])
    return {k: (len(v), pytest.approx(len(v) / len(r)) if k[0] == "stars" else (m if (m := mean(v)) is None else pytest.approx(m)))
            for k, v in groups.items() if k[1] is not None}


def panels(df):
    rows = df.collect()
    found = {(r.panel, r["item"]): (r.n, r.value) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("f", [
    live.PANEL_FILTERS, Filters(), Filters(state="QV"), Filters(category=["Bars", "Food"], max_stars=2),
    Filters(city="nowhere"), Filters(date_from="2026-12-01 00:00:00", min_stars=4)])
def test_panels(spark, both_scales, f):
    business, reviews = tables.read_input(spark, both_scales, "business_history"), live.all_reviews(spark, both_scales)
    assert panels(dashboard.panels(*filtered(business, reviews, f))) == recount(business.collect(), reviews.collect(), f)


def test_dashboard_query_equals_its_parts(spark, both_scales):
    business, reviews = tables.read_input(spark, both_scales, "business_history"), live.all_reviews(spark, both_scales)
    assert panels(live.dashboard_with_filters(spark, both_scales)) == recount(business.collect(), reviews.collect(), live.PANEL_FILTERS)


def test_filtered_details_count_live_reviews_apart(spark, both_scales):
    ids = {r.business_id for r in tables.read_input(spark, both_scales, "business_history").collect() if r.city in ("Port Calder", "Tessel")}
    want = {i: [] for i in ids}
    history = tables.read_input(spark, both_scales, "review_history").collect()
    for live_row, rows in ((0, history), (1, live.live_valid_table(spark, both_scales, dedup=False).collect())):
        for r in rows:
            if r.business_id in ids and r.date >= dt.datetime(2026, 7, 1):
                want[r.business_id].append((live_row, r.user_id, r.stars, r.date))
    got = live.filtered_business_details(spark, both_scales).collect()
    assert len(got) == len(ids)
    for r in got:
        own = want[r.business_id]
        assert (r.reviews, r.live_reviews, r.distinct_reviewers) == (len(own), sum(x[0] for x in own), len({x[1] for x in own}))
        assert r.last_review_date == max((x[3] for x in own), default=None)


def test_late_reviews_in_any_time_zone(spark, both_scales):
    per = defaultdict(list)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in live.live_valid_table(spark, both_scales, dedup=True).selectExpr("business_id", "date", "cast(publish_time as timestamp_ntz) p").collect():
        per[r.business_id].append((r.p - r.date > dt.timedelta(days=1), r.date, r.p))
    want = {b: (sum(x[0] for x in v), len(v), min(x[1] for x in v if x[0])) for b, v in per.items() if any(x[0] for x in v)}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = live.late_review_backlog(spark, both_scales).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.business_id: (r.late_reviews, r.live_reviews, r.oldest_date) for r in got} == want
