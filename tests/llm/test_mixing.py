"""Source targets against plain repeated sharing, and the copies drawn for them."""

from fractions import Fraction

import pytest

from recordsmith.llm.mixing import mix


def shared(sizes, weights=(3, 1, 2), share=Fraction(3, 2), most=2):
    """Targets by sharing again what is above a source's limit, until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, budget, left = {}, share * sum(sizes.values()), set(order)
    while left:
        level = budget / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] >= most * sizes[s]}
        for s in full or left:
            target[s] = most * sizes[s] if full else level * weight[s]
        budget -= sum(target[s] for s in full)
        left = left - full if full else set()
    return target


def check(rows):
    sizes, taken, longest = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        longest[r.source] = max(longest.get(r.source, 0), r.size)
        assert r.taken == r.copies * r.size <= 2 * r.size
    aims = shared(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(float(aims[r.source]), rel=1e-9)
    for s in sizes:
        assert abs(taken[s] - aims[s]) <= longest[s]


def test_sources_of_documents_meet_their_targets(spark, both_scales):
    docs = spark.read.parquet(f"{both_scales}/documents.parquet")
    first, again = mix(docs), mix(docs.repartition(5))
    check(first.collect())
    assert first.count() == docs.count()
    columns = ["doc_id", "text_key", "copies"]
    assert sorted(map(str, first.select(columns).collect())) == sorted(map(str, again.select(columns).collect()))


def test_odd_rows(spark):
    """Made-up rows: null and empty sources and texts, an id given twice, one source far larger, clashing columns."""
    rows = [(1, "a b c", None, 0), (1, "a b c", None, 0), (2, None, "", 0), (None, "x", "", 0), (3, "", "z", 0), (4, " \t\n", "z", 0)]
    rows += [(i, "w " * (i % 7 + 1), "big", 0) for i in range(10, 900)] + [(i, "word word more", "a", 0) for i in range(900, 930)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    out = mix(docs).collect()
    assert len(out) == len(rows)
    assert {r.size for r in out if r.source == "a"} == {2}
    check(out)
    assert mix(docs.where("false")).count() == 0


def test_every_document_has_its_chance(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 5), "s" if i % 2 else "t") for i in range(200)], "doc_id long, text string, source string")
    drawn = [0] * 200
    for seed in range(12):
        for r in mix(docs, seed=seed).collect():
            drawn[r.doc_id] += r.copies * r.source_size / r.target
    assert all(0 < d < 30 for d in drawn) and abs(sum(drawn) / 2400 - 1) < 0.05
