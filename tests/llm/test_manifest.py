"""Merkle manifests against trees built from lists."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from recordsmith.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def digest(*values) -> str:
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The top and each leaf's siblings, level by level."""
    beside, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for at in run:
                for leaf in groups[at]:
                    beside[leaf] += [digests[j] for j in run if j != at]
        groups = [[leaf for j in run for leaf in groups[j]] for run in runs]
        digests = [sha256("".join(digests[j] for j in run).encode()).hexdigest() for run in runs]
    return digests[0], beside


def expected(rows) -> dict:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, digest(*r))) for s in sources]
    trees = [tree([digest(*r) for r in m]) for m in members]
    root, above = tree([t[0] for t in trees])
    return {(*r, i): (digest(*r), subroot, root, sha256("".join(side + up).encode()).hexdigest())
            for m, (subroot, beside), up in zip(members, trees, above) for i, (r, side) in enumerate(zip(m, beside))}


def records(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def build(docs):
    return manifest.build(docs, "source", ["doc_id"], manifest.record_digest(*[F.col(c) for c in COLUMNS]))


def made_up_rows():
    pick = random.Random(5)
    rows = [(i, "hot", f"text {i}") for i in range(5000)] + [(i, f"s{i % 40}", "é" * (i % 7)) for i in range(300)]
    return rows + [(1, None, None), (None, None, ""), (7, "alone", "x" * 100_000), *[(9, "", "tie")] * 2, (9, "", pick.choice("ab"))]


def test_every_record_and_changed_ones(spark):
    rows = made_up_rows()
    made = build(records(spark, rows))
    changed = F.col("record.doc_id") % 3 == 0
    proved = manifest.prove(made, made.leaves.withColumn("claimed", F.when(changed, F.sha2("leaf", 256)).otherwise(F.col("leaf")))).collect()
    want = sorted((repr(record[:3]), found) for record, found in expected(rows).items())
    assert sorted((repr(tuple(r.record)), (r.leaf, r.subroot, r.root, r.proof_sha256)) for r in proved) == want
    assert all(r.verified == (r.record.doc_id is None or r.record.doc_id % 3 != 0) for r in proved)
    assert made.root() == proved[0].root


def test_proofs_of_a_few_records_fetch_what_is_missing(spark):
    rows = made_up_rows()
    made = build(records(spark, rows))
    some = made.leaves.where("position % 613 = 5 or tree < 2").withColumn("claimed", F.col("leaf"))
    proved = manifest.prove(made, some).collect()
    assert len(proved) > 8 and all(r.verified for r in proved)
    want = {v for v in expected(rows).values()}
    assert all((r.leaf, r.subroot, r.root, r.proof_sha256) in want for r in proved)


def test_missing_nodes_are_the_fewest():
    assert list(manifest.missing(range(5000), 5000)) == []
    assert list(manifest.missing([0], 17)) == [(0, p) for p in range(1, 16)] + [(1, 1)]
    assert list(manifest.missing(range(16), 40)) == [(1, 1), (1, 2)]


def test_no_records_and_clashing_names(spark):
    empty = build(records(spark, []))
    assert empty.root() is None
    assert manifest.prove(empty, empty.leaves.withColumn("claimed", F.col("leaf"))).count() == 0
    odd = records(spark, [(1, "a", "x"), (2, "a", None)]).withColumns({c: F.lit(1) for c in ("tree", "position", "size", "leaf", "record", "root")})
    made = build(odd)
    proved = manifest.prove(made, made.leaves.withColumn("claimed", F.lit(None).cast("string"))).collect()
    assert [r.verified for r in proved] == [False, False] and {r.record.size for r in proved} == {1}
