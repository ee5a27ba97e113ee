"""Replays, wider schemas, version histories, audits, rebuilds and file loads against plain recounts."""

import json
import tempfile
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from recordsmith.operators.audits import audit_loads
from recordsmith.operators.validate import BATCH, conform, valid_rows
from recordsmith.operators.versions import extend_history, read_history
from recordsmith.plans import deliveries, ingest, live, recovery
from recordsmith.plans.ingest import BUSINESS_SCHEMA, REVIEW_SCHEMA, business_fields, review_fields
from recordsmith.plans.schema import Field, check_wider, to_struct, with_added
from recordsmith.session import prepare
from recordsmith.sources import tables
from tests import pyrules


def schema_json(base, path):
    schemas = pd.read_parquet(f"{base}/schema_files.parquet")
    doc = json.loads(schemas.loc[schemas.path == path, "content"].iloc[0])
    return doc["fields"] if isinstance(doc, dict) else doc


def valid_lines(spark, base):
    prepare(spark)
    lines = tables.read_input(spark, base, "business_lines")
    return valid_rows(conform(lines, business_fields(spark, base), BATCH), "source_file", "line_no")


def test_replay_recovers_what_python_accepts_and_only_once(spark, both_scales):
    fields = review_fields(spark, both_scales)
    dest = live.drained_reviews(spark, both_scales, "replay_test")
    leading = to_struct(fields)
    loaded = tables.read_table(spark, dest.table, ["review_id"], leading).count()
    first = {r.message_id: r for r in recovery.replay(spark, fields, dest, deliveries.MENDED).collect()}

    schema = schema_json(both_scales, REVIEW_SCHEMA)
    messages = pd.read_parquet(f"{both_scales}/review_messages.parquet").drop_duplicates("message_id").set_index("message_id")
    for message_id, row in first.items():
        try:
            text = messages.data[message_id].decode()
            doc = json.loads(text)
            text = json.dumps(doc["body"]) if isinstance(doc, dict) and isinstance(doc.get("body"), dict) else text
        except UnicodeDecodeError:
            assert row.error_code == "BAD_ENCODING"
            continue
        except ValueError:
            pass
        code, path, _ = pyrules.validate(schema, text)
        assert (row.error_code, row.field_path, row.recovered) == (code, path, code is None), text
    recovered = [r for r in first.values() if r.recovered]
    assert recovered and all(r.record.date is not None for r in recovered)
    assert tables.read_table(spark, dest.table, ["review_id"], leading).count() == loaded + len(recovered)
    assert recovery.open_errors(spark, dest).count() == len(first) - len(recovered)

    again = recovery.replay(spark, fields, dest, deliveries.MENDED).collect()
    assert {r.message_id for r in again} == {m for m, r in first.items() if not r.recovered} and not any(r.recovered for r in again)
    assert tables.read_table(spark, dest.table, ["review_id"], leading).count() == loaded + len(recovered)


def test_replay_that_fails_midway_loses_nothing(spark, sf_tiny, monkeypatch):
    fields = review_fields(spark, sf_tiny)
    dest = live.drained_reviews(spark, sf_tiny, "replay_crash")
    before = recovery.open_errors(spark, dest).count()

    def crash(*_):
        raise OSError("made up")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(tables, "append", crash)
        recovery.replay(spark, fields, dest, deliveries.MENDED)
    assert recovery.open_errors(spark, dest).count() == before
    assert any(r.recovered for r in recovery.replay(spark, fields, dest, deliveries.MENDED).collect())


def test_wider_schema_keeps_every_row(spark, both_scales):
    out = deliveries.extend_business_schema(spark, both_scales)
    names = [f.name for f in business_fields(spark, both_scales)]
    parking = F.struct("attributes.RestaurantsTakeOut", "attributes.BusinessParking")
    narrow = out.withColumn("attributes", F.when(F.col("attributes").isNotNull(), parking))
    for origin, want in (("history", tables.read_input(spark, both_scales, "business_history")), ("delivery", ingest.batch_ingest_business(spark, both_scales))):
        rows = narrow.where(F.col("origin") == origin).select(*names)
        assert Counter(map(repr, rows.collect())) == Counter(map(repr, want.select(*names).collect()))
    assert out.where("origin = 'history' and (neighborhood is not null or attributes.WiFi is not null)").count() == 0

    added = {}
    schema = schema_json(both_scales, BUSINESS_SCHEMA)
    for line in pd.read_parquet(f"{both_scales}/business_lines.parquet").value:
        code, _, _ = pyrules.validate(schema, line)
        if code is None:
            doc = json.loads(line)
            pair = (doc.get("neighborhood"), (doc.get("attributes") or {}).get("WiFi"))
            added[pair] = added.get(pair, 0) + 1
    found = out.where("origin = 'delivery'").groupBy("neighborhood", "attributes.WiFi").count().collect()
    assert {(r[0], r[1]): r[2] for r in found} == added


def test_schemas_only_grow_by_optional_fields():
    old = (Field("id", "STRING", "REQUIRED"), Field("box", "RECORD", fields=(Field("n", "INTEGER"),)))
    check_wider(old, with_added(with_added(old, Field("m", "FLOAT"), under="box"), Field("note", "STRING")))
    for bad in (old[:1], with_added(old, Field("note", "STRING", "REQUIRED")), (old[0], Field("box", "STRING")),
                with_added(old[:1], Field("box", "RECORD", fields=(Field("n", "INTEGER", "REQUIRED"),)))):
        with pytest.raises(ValueError):
            check_wider(old, bad)
    with pytest.raises(ValueError):
        with_added(old, Field("x", "STRING"), under="id")


def versions_in_python(rows, columns):
    by_id = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.source_file.encode(), r.line_no)):
        values, versions = [r[c] for c in columns], by_id[r.business_id]
        if versions and versions[-1]["values"] == values:
            versions[-1]["lines"] += 1
            continue
        if versions:
            versions[-1]["to"] = (r.source_file, r.line_no)
        versions.append({"values": values, "from": (r.source_file, r.line_no), "to": (None, None), "lines": 1})
    return {(b, i): (*v["from"], *v["to"], v["lines"], v["values"][1]) for b, vs in by_id.items() for i, v in enumerate(vs, 1)}


def test_change_history(spark, both_scales):
    rows = valid_lines(spark, both_scales).collect()
    want = versions_in_python(rows, [f.name for f in business_fields(spark, both_scales)])
    got = deliveries.business_change_history(spark, both_scales).collect()
    assert {(r.business_id, r.version): (r.from_file, r.from_line, r.to_file, r.to_line, r.lines, r.name) for r in got} == want
    assert len(got) == len(want)


def test_history_extended_piece_by_piece(spark):
    """Made-up listings: returns to earlier values, repeats across deliveries, nulls, and a delivery written again."""
    rows = [("a", f"f{i // 4}", i % 4, v) for i, v in enumerate([1, 1, None, None, None, 1, 2, 2, 2, 2, 3, 1])] + [("b", "f1", 9, 5), ("b", "f2", 9, 5)]
    df = spark.createDataFrame(rows, "business_id string, source_file string, line_no long, v int").select(
        "business_id", "source_file", "line_no", F.struct("business_id", "v").alias("record"))
    path = f"{tempfile.mkdtemp(prefix='versions-')}/history"
    for delivery in ("f0", "f1", "f1", "f2"):
        schema = extend_history(spark, path, df.where(F.col("source_file") == delivery), delivery)
    got = {(r.business_id, r.version): (*r.begin, *(r.end or (None, None)), r.lines, r.record.v) for r in read_history(spark, path, schema).collect()}
    flat = df.select("business_id", "source_file", "line_no", "record.v").collect()
    assert got == versions_in_python(flat, ["business_id", "v"])
    with pytest.raises(ValueError):
        extend_history(spark, path, df.where("source_file = 'f0'"), "late")


def test_audit_of_correct_loads(spark, both_scales):
    got = deliveries.error_table_audit(spark, both_scales).collect()
    want = {}
    for feed, errors in (("business", ingest.business_load_errors(spark, both_scales)), ("review", ingest.review_file_load_errors(spark, both_scales))):
        codes = Counter((r.source_file, r.error_code) for r in errors.collect())
        for file, lines in Counter(pd.read_parquet(f"{both_scales}/{feed}_lines.parquet").source_file).items():
            own = {code: n for (f, code), n in codes.items() if f == file} or {None: 0}
            want |= {(feed, file, code): (n, lines, lines - sum(own.values()), 0, 0) for code, n in own.items()}
    assert {(r.feed, r.source_file, r.error_code): (r.error_rows, r.lines, r.loaded_rows, r.missing_lines, r.repeated_lines) for r in got} == want
    ids = {(r.feed, r.source_file): r.load_id for r in got}
    assert len(set(ids.values())) == len(ids) == len({(r.feed, r.source_file, r.load_id) for r in got})


def test_audit_finds_lost_and_repeated_lines(spark):
    def rows(places, **more):
        df = spark.createDataFrame(places, "source_file string, line_no long").withColumn("load_id", F.lit("x"))
        return df.withColumns({c: F.lit(v) for c, v in more.items()})

    lines = rows([("f", 1), ("f", 2), ("f", 3), ("g", 1)])
    got = audit_loads(lines, rows([("f", 1), ("f", 2), ("f", 2)]), rows([("f", 1)], error_code="BAD")).collect()
    assert {(r.source_file, r.error_code, r.loaded_rows, r.missing_lines, r.repeated_lines) for r in got} == {("f", "BAD", 3, 1, 2), ("g", None, 0, 1, 0)}


def test_rebuild_from_all_feeds(spark, both_scales):
    got = {r.business_id: r for r in deliveries.rebuild_from_raw_feeds(spark, both_scales).collect()}
    listings = {}
    for r in sorted(valid_lines(spark, both_scales).collect(), key=lambda r: (r.source_file, r.line_no)):
        listings[r.business_id] = r
    cols = ["review_id", "date", "stars", "business_id", "user_id"]
    reviews = {}
    for feed in (ingest.batch_ingest_review_files(spark, both_scales), live.stream_ingest_dedup(spark, both_scales)):
        for r in feed.select(*cols).collect():
            reviews[r.review_id] = max(reviews.get(r.review_id, r), r, key=lambda x: tuple(x)[1:])
    per = defaultdict(list)
    for r in reviews.values():
        per[r.business_id].append(r)
    assert got.keys() == listings.keys()
    for b, r in got.items():
        own = per[b]
        assert (r.name, r.city, r.listed_stars) == (listings[b].name, listings[b].city, listings[b].stars)
        assert (r.reviews, r.distinct_reviewers) == (len(own), len({x.user_id for x in own}))
        assert r.last_review_date == max((x.date for x in own), default=None)
        assert r.avg_review_stars == (pytest.approx(sum(x.stars for x in own) / len(own)) if own else None)
