"""Exact and near duplicates against plain Python on small made-up rows and on the given tables."""

import hashlib
import random

import xxhash
from pyspark.sql import functions as F

from recordsmith.llm.components import components
from recordsmith.llm.exact_duplicates import exact_duplicates
from recordsmith.llm.simhash import covering_masks, fingerprint, near_duplicates

ODD = [(1, "a b"), (2, "a b"), (3, None), (4, ""), (5, "a b "), (5, "a b"), (5, "a b"), (None, "x"), (None, "x"), (7, "é" * 9000)]
SCHEMA = "doc_id long, text string, kept string, rows int, fingerprint int"


def odd_rows(spark):
    """Made-up rows: nulls, equal texts, an id with two texts, a row given twice, clashing columns."""
    return spark.createDataFrame([(*r, "other", 1, 2) for r in ODD], SCHEMA)


def test_exact_groups_on_odd_rows(spark):
    for keep, stays in (("largest", {"a b": 5, "": 4, "a b ": 5, "x": None, "é" * 9000: 7}), ("smallest", {"a b": 1, "": 3, "a b ": 5, "x": None, "é" * 9000: 7})):
        rows = exact_duplicates(odd_rows(spark), keep).collect()
        assert len(rows) == len(ODD)
        by = {hashlib.sha256(t.encode()).hexdigest(): (t, i) for t, i in stays.items()}
        sizes = {t: sum((x or "") == t for _, x in ODD) for t in stays}
        for r in rows:
            text, stay = by[r.text_sha256]
            assert (r.keep_id, r.group_size) == (stay, sizes[text])
        assert sum(r.kept for r in rows) == len(stays)


def test_exact_groups_of_documents(spark, both_scales):
    docs = spark.read.parquet(f"{both_scales}/documents.parquet")
    given = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    last, size = {}, {}
    for i, t in given:
        last[t] = max(last.get(t, i), i)
        size[t] = size.get(t, 0) + 1
    expected = sorted((i, last[t], size[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in given)
    out = exact_duplicates(docs, "largest")
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out.collect()) == expected
    assert out.where("kept").count() == len(last)


def test_no_documents(spark):
    empty = odd_rows(spark).where("false")
    assert exact_duplicates(empty).count() == 0
    assert near_duplicates(empty).count() == 0


def plain_fingerprint(text):
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashed = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def plain_components(ids, prints, distance=4):
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                root[find(i)] = find(j)
    least = {}
    for i, x in enumerate(ids):
        r = find(i)
        least[r] = x if least.get(r) is None else least[r] if x is None else min(x, least[r])
    return [least[find(i)] for i in range(len(ids))]


def test_near_groups_match_all_pairs(spark, both_scales):
    docs = spark.read.parquet(f"{both_scales}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(odd_rows(spark).select("doc_id", "text"))
    given = [(r.doc_id, r.text or "") for r in docs.collect()]
    prints = [plain_fingerprint(t) for _, t in given]
    roots = plain_components([i for i, _ in given], prints)
    expected = sorted((str(i), f"{p:016x}", str(c)) for (i, _), p, c in zip(given, prints, roots))
    got = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == expected


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    from recordsmith.llm import simhash

    pick = random.Random(7)
    prints = list({pick.getrandbits(10) << 40 | 5 for _ in range(400)} | {pick.getrandbits(63) for _ in range(50)})
    monkeypatch.setattr(simhash, "BUCKET", 20)
    classes = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.near_links(classes, 2)
    assert links.where(F.bit_count(F.expr("a ^ b")) > 2).count() == 0
    roots = {r.node: r.root for r in components(links).collect()}
    expected = plain_components(prints, prints, 2)
    groups = {}
    for p, c in zip(prints, expected):
        groups.setdefault(c, set()).add(roots.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_some_mask_avoids_any_few_bits():
    masks, pick = covering_masks((1 << 64) - 1, 4), random.Random(1)
    for _ in range(5000):
        flipped = sum(1 << b for b in pick.sample(range(64), 4))
        assert any(not m & flipped for m in masks)


def test_long_fingerprints_take_several_blocks():
    text = " ".join(str(i % 70001) for i in range(70010))
    assert fingerprint(text.encode(), 4) % (1 << 64) == plain_fingerprint(text)


def test_components_of_chains_and_loops(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1000), (2000, 1999), (1999, 2000)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert len({found[i] for i in range(301)}) == 1
    assert 1000 not in found and found[1999] == found[2000] != found[0]
