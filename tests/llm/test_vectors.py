"""Linked embeddings against all pairs."""

import numpy as np
import pytest

from recordsmith.llm import vectors
from recordsmith.llm.vectors import near_vectors


def all_pairs(rows, cosine=0.98):
    usable = [bool(r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and np.any(r.embedding)) for r in rows]
    scaled = [np.array(r.embedding, float) / np.abs(r.embedding).max() if u else None for r, u in zip(rows, usable)]
    unit = [x / np.linalg.norm(x) if u else None for x, u in zip(scaled, usable)]
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if usable[i] and usable[j] and rows[i].label == rows[j].label and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = {}
    for i, r in enumerate(rows):
        least[find(i)] = min(least.get(find(i), r.vec_id), r.vec_id)
    return sorted((r.vec_id, links[i], least[find(i)], r.vec_id == least[find(i)]) for i, r in enumerate(rows))


def check(spark, table, most_missing=0.0):
    expected = all_pairs(table.collect())
    got = sorted(tuple(r) for r in near_vectors(table).select("vec_id", "n_links", "component_id", "kept").collect())
    assert len(got) == len(expected)
    all_links = sum(e[1] for e in expected)
    assert 0 <= all_links - sum(g[1] for g in got) <= most_missing * all_links
    if not most_missing:
        assert got == expected


def test_embeddings(spark, both_scales):
    check(spark, spark.read.parquet(f"{both_scales}/embeddings.parquet"))


@pytest.mark.parametrize("block", [1024, 40])
def test_dense_groups_and_odd_vectors(spark, monkeypatch, block):
    """Made-up vectors: one dense group, copies, and everything that links with nothing."""
    monkeypatch.setattr(vectors, "BLOCK", block)
    pick = np.random.default_rng(5)
    base = pick.standard_normal(16)
    rows = [(i, (base + pick.standard_normal(16) * 0.07).tolist(), 1, "x") for i in range(150)]
    rows += [(200 + i, base.tolist(), i % 2, "x") for i in range(20)] + [(230 + i, pick.standard_normal(16).tolist(), 1, "x") for i in range(80)]
    nan, inf = float("nan"), float("inf")
    rows += [(400, None, 1, "x"), (401, [], 1, "x"), (402, [0.0] * 16, 1, "x"), (403, [None, 1.0], 1, "x"), (404, [nan, 1.0], 1, "x"), (405, [inf, 1.0], 1, "x")]
    rows += [(406, base.tolist(), None, "x"), (407, [1.0, 2.0], 1, "x"), (408, [2.0, 4.0], 1, "x"), (408, [2.0, 4.0], 1, "x"), (409, [1e200, 2e200], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, links string")
    check(spark, table, most_missing=0.01)
    assert near_vectors(table.where("false")).count() == 0
