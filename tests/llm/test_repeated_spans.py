"""Repeated passages against a dictionary of all strings."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from recordsmith.llm import repeated_spans
from recordsmith.llm.repeated_spans import interleave, remove_repeats, transform


def plain(rows, length):
    texts = [((1 << 63) if i is None else i, i, (t or "").encode()) for i, t in rows]
    first = {}
    for order, _, t in texts:
        for k in range(len(t) - length + 1):
            s = t[k : k + length]
            first[s] = min(first.get(s, order), order)
    out = []
    for order, i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if first[t[k : k + length]] < order:
                gone[k : k + length] = True
        left = bytes(b for b, g in zip(t, gone) if not g)
        spans = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        out.append((i, len(t), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


def check(docs, length=50):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in remove_repeats(docs, length).collect()), key=str) == plain(rows, length)


def test_documents(spark, data_root):
    check(spark.read.parquet(str(data_root / "odd" / "documents.parquet")))


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_odd_texts(spark, monkeypatch, block):
    """Made-up texts: periodic ones, shared passages with different surroundings, texts of nearly 50 bytes."""
    monkeypatch.setattr(repeated_spans, "BLOCK", block)
    pick = random.Random(4)

    def word(n):
        return "".join(pick.choice("abcdé ") for _ in range(n))

    common = word(120)
    rows = [(i, word(40) + common[i % 9 :] + word(30), 0) for i in range(60)]
    rows += [(70, "a" * 900, 0), (71, "a" * 49, 0), (72, "b" + "a" * 50, 0), (73, "ab" * 300, 0), (74, "ba" * 200 + "\0" * 99, 0), (75, "\0" * 60, 0)]
    rows += [(None, common, 0), (None, common, 0), (80, None, 0), (80, "", 0), (5, common, 0), (90, common[:50], 0), (91, common[:49], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_spans int")
    check(docs)
    check(docs, 33)
    assert remove_repeats(docs.where("false")).count() == 0


def test_frequent_passage_is_dealt_apart(spark, monkeypatch):
    """Made-up texts: most share a passage amid different words, one document far away has it alone."""
    pick = random.Random(7)
    passage = "".join(pick.choice("abcdefgh ") for _ in range(130))
    rows = [(i, "".join(pick.choice("abcdefgh ") for _ in range(60)) + passage + str(i * 7919), 0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_spans int").repartition(3).unionByName(
        spark.createDataFrame([(-5, "xy" + passage[3:99], 0), (999, passage[40:], 0)], "doc_id long, text string, n_spans int"))
    check(docs)
    monkeypatch.setattr(repeated_spans, "FREQUENT", 2)
    check(docs)


def test_dealing_leaves_one_run_at_the_anchor_and_settles_copies():
    anchor = np.r_[np.full(40, 5), np.arange(100, 130), np.full(20, 9)]
    whole = np.r_[np.arange(40) // 10, np.zeros(50, int)]
    doc = np.r_[np.arange(40), np.arange(30), np.full(20, 3)]
    deal = repeated_spans.dealing(anchor, whole, doc)
    assert np.flatnonzero(deal == repeated_spans.HOME).tolist() == [0]
    assert np.flatnonzero(deal == repeated_spans.BY_TEXT).tolist() == [10, 20, 30]
    assert (deal == repeated_spans.COPY).sum() == 36 and (deal[40:] == repeated_spans.USUAL).all()


def runs_of(texts, length=50):
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.binary())], names=["doc", "text"])
    return list(repeated_spans._runs(length, 1)(iter([batch])))


def test_short_common_phrases_are_not_merged():
    """Made-up texts that share 30 bytes, less than a passage, and two that share a passage."""
    pick = random.Random(3)
    texts = ["".join(pick.choice("abcdefgh ") for _ in range(90)) + " in the middle of the night, " + "".join(pick.choice("abcdefgh ") for _ in range(90)) for _ in range(12)]
    texts = [t.encode() for t in texts]
    assert sum(b.num_rows for b in repeated_spans._shared(iter(runs_of(texts)))) == 0
    found = [r for b in repeated_spans._shared(iter(runs_of([*texts, b"xyz" + texts[4][20:75]]))) for r in b.to_pylist()]
    assert {r["doc"] for r in found} == {4, 12}


@pytest.mark.parametrize("piece", [70, 1 << 17])
@pytest.mark.parametrize("length", [50, 33])
def test_equal_strings_are_dealt_alike(monkeypatch, piece, length):
    """Made-up texts, some periodic; long texts are looked at in pieces."""
    monkeypatch.setattr(repeated_spans, "PIECE", piece)
    pick = random.Random(5)
    common = "".join(pick.choice("abcdefgh ") for _ in range(200))
    texts = [common[i * 9 :] + "ab" * (20 + i) + common[: 80 + i] for i in range(8)] + ["a" * 300, "b" + "a" * 60, "nineteen bytes long" * 12, common[3:40], ""]
    texts = [t.encode() for t in texts]
    runs = np.frombuffer(b"".join(r for b in runs_of(texts, length) for r in b.column("runs").to_pylist()), repeated_spans.RECORD)
    seen, begins = {}, []
    for r in runs:
        for i in range(r["n"]):
            at = int(r["at"]) + i
            begins.append((int(r["doc"]), at))
            beside = int(r["anchor"]) & 0xFFFFFFFF if i < r["early"] else int(r["whole"]) >> 32
            key = int(r["anchor"]) >> 32, bool(i < r["early"]), beside
            assert seen.setdefault(texts[r["doc"]][at : at + length], key) == key
    assert sorted(begins) == [(d, i) for d, t in enumerate(texts) for i in range(len(t) - length + 1)]


@pytest.mark.parametrize("depth", [12, 11])
def test_merged_transforms_sort_all_suffixes(depth):
    pick = np.random.default_rng(1)
    shards = [np.r_[pick.integers(1, 4, n), 0].astype(np.uint8) for n in (200, 90, 350)]
    made = [transform(s, depth) for s in shards]
    source, interval = interleave([symbols for _, symbols in made], depth)
    taken, merged = [iter(order) for order, _ in made], []
    for s in source:
        at = next(taken[s])
        merged.append(tuple(np.roll(shards[s], -at)[:depth]))
    assert merged == sorted(merged)
    assert len(set(merged)) == interval[-1] + 1 and all((a == b) == (i == j) for a, b, i, j in zip(merged, merged[1:], interval, interval[1:]))
