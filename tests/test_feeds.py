"""Feeds of landed files against plain recounts: resends, repeated and broken runs, and deliveries taken back."""

import tempfile
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from recordsmith.operators.resends import line_digests, resends
from recordsmith.plans import feeds, ingest
from recordsmith.sources import load_log, tables


def resends_in_python(lines):
    files = defaultdict(set)
    for file, line_no, value in lines:
        files[file].add((line_no, value))
    names = sorted(files, key=str.encode)
    return {b: a for i, b in enumerate(names) for a in reversed(names[:i]) if files[b] <= files[a]}  # the earliest stays


def test_resends_of_made_up_files(spark):
    """Copies, copies of the first lines, of single lines, shifted lines, and files put together from two earlier ones."""
    files = {"a": "xyz", "b": "xyz", "c": "xy", "d": "yx", "e": "xyzw", "f": " " * 4, "g": "xyz", "h": "  ", "i": "xy z", "j": "yxz", "k": "xy  ", "A": "x"}
    lines = [(f, n, v) for f, text in files.items() for n, v in enumerate(text, 1)] + [("l", 3, "z"), ("m", 4, "w"), ("m", 4, "w")]
    got = resends(line_digests(spark.createDataFrame(lines, "source_file string, line_no long, value string"))).collect()
    want = resends_in_python(lines)
    assert {r.source_file: r.resend_of for r in got} == want and len(got) == len(want) > 5
    assert want["g"] == "a" and want["l"] == "a" and want["m"] == "e" and "k" not in want


def test_scheduled_load(spark, both_scales):
    got = feeds.scheduled_file_load(spark, both_scales).collect()
    want = {}
    for feed, errors in (("business", ingest.business_load_errors(spark, both_scales)), ("review", ingest.review_file_load_errors(spark, both_scales))):
        lines = pd.read_parquet(f"{both_scales}/{feed}_lines.parquet")
        before = resends_in_python(lines[["source_file", "line_no", "value"]].itertuples(index=False))
        rejected = Counter(r.source_file for r in errors.collect())
        for file, n in Counter(lines.source_file).items():
            resend = file in before
            want[feed, file] = ("resend" if resend else "loaded", before.get(file), n, 0 if resend else n - rejected[file], 0 if resend else rejected[file])
    assert {(r.feed, r.source_file): tuple(r)[2:] for r in got} == want and len(got) == len(want)


@pytest.fixture
def feed(spark, sf_tiny):
    return feeds.Feed("business", ingest.business_fields(spark, sf_tiny), tempfile.mkdtemp(prefix="feeds-") + "/tables")


def places(rows):
    return Counter((r.source_file, r.line_no) for r in rows.select("source_file", "line_no").collect())


def test_later_runs_take_only_new_files(spark, sf_tiny, feed, monkeypatch):
    lines = tables.read_input(spark, sf_tiny, "business_lines")
    first = lines.agg(F.min("source_file")).first()[0]
    feeds.take_new_files(spark, feed, lines.where(F.col("source_file") == first))
    seen = places(feeds.loaded_rows(spark, feed))
    assert seen and {f for f, _ in seen} == {first}

    def crash(*_):
        raise OSError("made up")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(load_log, "write", crash)
        feeds.take_new_files(spark, feed, lines)
    assert places(feeds.loaded_rows(spark, feed)) == seen  # rows of the broken run are there, but nobody sees them

    for _ in range(2):
        log = {r.source_file: r for r in feeds.take_new_files(spark, feed, lines).collect()}
        loaded = places(feeds.loaded_rows(spark, feed)) + places(feeds.error_rows(spark, feed))
        sent = {f for f, r in log.items() if r.status == "loaded"}
        assert loaded == Counter({k: n for k, n in places(lines).items() if k[0] in sent})
    assert len(log) == lines.select("source_file").distinct().count()


def test_undone_delivery(spark, both_scales):
    got = feeds.undo_delivery(spark, both_scales).collect()
    rows = ingest.conformed_business_lines(spark, both_scales).where("error is null").select("source_file", "line_no", "record").collect()
    latest = max(pd.read_parquet(f"{both_scales}/business_lines.parquet").source_file, key=str.encode)
    undone = Counter(r.record.business_id for r in rows if r.source_file == latest)
    current = {}
    for r in sorted(rows, key=lambda r: (r.source_file.encode(), r.line_no)):
        if r.source_file != latest:
            current[r.record.business_id] = (r.source_file, r.line_no, r.record.name, r.record.city, r.record.stars, r.record.review_count)
    assert {r.business_id: tuple(r)[1:] for r in got} == {b: (n, *current.get(b, [None] * 6)) for b, n in undone.items()}
    assert len(got) == len(undone)


def test_undoing_leaves_the_tables_as_if_never_loaded(spark, sf_tiny, feed):
    lines = tables.read_input(spark, sf_tiny, "business_lines")
    latest = lines.agg(F.max("source_file")).first()[0]
    feeds.take_new_files(spark, feed, lines.where(F.col("source_file") < latest))
    before = places(feeds.loaded_rows(spark, feed)), places(feeds.error_rows(spark, feed))
    feeds.take_new_files(spark, feed, lines.withColumn("source_file", F.when(F.col("source_file") == latest, "zz").otherwise(F.col("source_file")))
                         .withColumn("line_no", F.col("line_no") + F.when(F.col("source_file") == "zz", 1000).otherwise(0)))
    assert (places(feeds.loaded_rows(spark, feed)), places(feeds.error_rows(spark, feed))) != before
    for _ in range(2):
        load_log.undo(spark, feed.log, feed.name, "zz")
        assert (places(feeds.loaded_rows(spark, feed)), places(feeds.error_rows(spark, feed))) == before
    feeds.take_new_files(spark, feed, lines.where(F.col("source_file") < latest))
    assert places(feeds.loaded_rows(spark, feed)) == before[0]
