"""Dashboard filters before any report, live reviews in reports, and the origin of rejected records."""

import base64
import datetime as dt
import json
import re
import tempfile

from recordsmith.operators import reports
from recordsmith.operators.filters import Filters, filtered
from recordsmith.plans import ingest, live
from recordsmith.plans.ingest import business_fields
from recordsmith.sources import tables


def made_up(spark):
    b = spark.createDataFrame(
        [("a", "X", "Rome", [" Bars ", "Food"], 4.0), ("b", "X", "Oslo", ["Bars"], 3.0), ("c", "Y", "Rome", None, 5.0), ("d", None, None, [], 1.0)],
        "business_id string, state string, city string, categories array<string>, stars double")
    day = dt.datetime(2024, 5, 1)
    r = spark.createDataFrame(
        [("a", "u", 5, day), ("a", "v", 2, day), ("b", "u", 4, day), ("c", "u", 5, day + dt.timedelta(400)), ("z", "u", 5, day), ("a", "w", None, None)],
        "business_id string, user_id string, stars long, date timestamp_ntz")
    return b, r


def test_filters_before_two_reports(spark):
    b, r = made_up(spark)

    def details(**f):
        return {x.business_id: x.review_rows for x in reports.business_details(*filtered(b, r, Filters(**f))).collect()}

    assert details() == {"a": 3, "b": 1, "c": 1, "d": 0}
    assert details(city="Rome") == {"a": 3, "c": 1}
    assert details(city="Rome", state="X", min_stars=3) == {"a": 1}
    assert details(category="Bars", date_to="2024-05-01 00:00:00") == {"a": 0, "b": 0}
    years = reports.review_trend_by_grain(filtered(b, r, Filters(city="Rome", date_from="2025-01-01 00:00:00"))[1]).where("grain = 'year'")
    assert [(x.period_start, x.reviews) for x in years.collect()] == [(dt.date(2025, 1, 1), 1)]


def test_reports_count_history_and_live_reviews(spark, both_scales):
    history = spark.read.parquet(f"{both_scales}/review_history.parquet")
    loaded = live.stream_ingest_reviews(spark, both_scales)
    row = live.key_metrics_with_live(spark, both_scales).first()
    assert row.review_rows == history.count() + loaded.count()
    useful = [x.useful for x in history.select("useful").union(loaded.select("useful")).collect() if x.useful is not None]
    assert abs(live.engagement_with_live(spark, both_scales).first().avg_useful - sum(useful) / len(useful)) < 1e-9


def test_key_audits_parse_each_line_once(spark, both_scales):
    for job in (ingest.undeclared_keys, ingest.nested_undeclared_attributes, ingest.coerce_boolean_lenient):
        plan = job(spark, both_scales)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1, plan


def test_undeclared_keys_are_counted_by_line(spark, both_scales):
    declared = {f.name for f in business_fields(spark, both_scales)}
    expected = {}
    for line in tables.read_input(spark, both_scales, "business_lines").select("value").collect():
        try:
            record = json.loads(line.value)
        except (TypeError, ValueError):
            continue
        for key in set(record) - declared if isinstance(record, dict) else ():
            expected[key] = expected.get(key, 0) + 1
    assert {r.key_name: r.lines for r in ingest.undeclared_keys(spark, both_scales).collect()} == expected


def test_rule_sets_that_load_other_values(spark, tmp_path, both_scales):
    """Made-up review lines: one plain, one with another record under `body`, one with outer white space."""
    plain = next(r.value for r in tables.read_input(spark, both_scales, "review_lines").collect() if _loads_alike(r.value))
    record = json.loads(plain)
    lines = [plain, json.dumps(record | {"body": record | {"stars": 1 + record["stars"]}}), f"  {plain}\u00a0"]
    spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "source_file string, line_no long, value string").write.parquet(f"{tmp_path}/review_lines.parquet")
    spark.read.parquet(f"{both_scales}/schema_files.parquet").write.parquet(f"{tmp_path}/schema_files.parquet")
    found = {r.line_no: (r.values_differ, r.stream_code) for r in ingest.rule_set_differences(spark, str(tmp_path)).collect()}
    assert found[1] == (True, None) and 0 not in found and found.get(2, (False, None))[1] is None


def _loads_alike(value):
    try:
        record = json.loads(value)
    except (TypeError, ValueError):
        return False
    return isinstance(record, dict) and isinstance(record.get("stars"), int) and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", str(record.get("date"))) and all(
        isinstance(record.get(k), str) for k in ("review_id", "user_id", "business_id", "text")) and all(
        isinstance(record.get(k), int) for k in ("useful", "funny", "cool"))
