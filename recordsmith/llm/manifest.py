"""Merkle manifests of datasets: one digest that commits to every record, and proofs for single records.

Records form one tree per group (a source, say), and the trees' tops form the tree of the dataset.
A record's proof holds the digests beside its path to the top. Many records are proved at once by an
octopus proof: all records of a block share the smallest set of digests that none of them yields.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.order import positions
from recordsmith.llm.work import batched, lookup, saved

#: Neighbours whose digests make the digest above them.
FAN_OUT = 16

#: Consecutive leaves of a tree that are proved together.
BLOCK = FAN_OUT**3

#: Number of the tree over all trees.
TOP = -1


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass(frozen=True)
class Manifest:
    """`leaves`: (tree, position, size, leaf, record), size being the number of leaves of the tree.
    `nodes`: (tree, level, place, digest, leaves) of all trees. `trees`: how many there are beside the top one."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int

    def root(self) -> str | None:
        """The digest that commits to the whole dataset; None if it has no records."""
        top = self.nodes.where(F.col("tree") == TOP).orderBy(F.desc("level")).select("digest").first()
        return top and top.digest


def _levels(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees whose leaves (tree, place, digest, leaves, width) are given; `width` counts a tree's nodes on their level."""
    level = saved(leaves.withColumn("level", F.lit(0)), "tree-level")
    found = level
    while not (growing := level.where("width > 1")).isEmpty():
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        above = growing.groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place")).agg(
            run.alias("run"), F.sum("leaves").alias("leaves"), F.ceil(F.first("width") / FAN_OUT).alias("width"), (F.first("level") + 1).alias("level"))
        level = saved(above.select("tree", "place", F.sha2(F.array_join("run.digest", ""), 256).alias("digest"), "leaves", "width", "level"), "tree-level")
        found = found.unionByName(level)
    return found.drop("width")


def build(records: DataFrame, group: str, order: list[str], digest: Column) -> Manifest:
    """The manifest of `records`, whose digests are `digest`.

    Records are ordered by `order`, then digest, in a tree for each value of `group`; trees are
    ordered by that value, null first. All columns are kept in `record`, whatever their names. Records
    equal in all of these are interchangeable. Without records there are no trees and no root.
    """
    keys = [f"order{i}" for i in range(len(order))]
    given = saved(records.select(F.col(group).alias("group"), *[F.col(c).alias(k) for c, k in zip(order, keys)],
                                 digest.alias("leaf"), F.struct("*").alias("record")), "records")
    placed = positions(given, ["group"], [*keys, "leaf"])
    trees = saved(positions(placed.where("position = 0").select("group"), [], ["group"]).select("group", F.col("position").alias("tree")), "trees")
    leaves = placed.join(trees.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    leaves = saved(leaves.select("tree", "position", "size", "leaf", "record"), "leaves")
    bottom = leaves.select("tree", F.col("position").alias("place"), F.col("leaf").alias("digest"), F.lit(1).cast("long").alias("leaves"), F.col("size").alias("width"))
    nodes = saved(_levels(bottom), "nodes")
    tops = nodes.groupBy(F.col("tree").alias("place")).agg(F.max_by("digest", "level").alias("digest"), F.max("leaves").alias("leaves"))
    n = trees.count()
    above = _levels(tops.withColumns({"tree": F.lit(TOP).cast("long"), "width": F.lit(n).cast("long")}))
    return Manifest(leaves, saved(nodes.unionByName(above), "nodes"), n)


def missing(places: Iterable[int], size: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the fewest nodes that, with the leaves at `places`, give the top of a tree of `size` leaves."""
    known, level = set(places), 0
    while size > 1:
        above = {p // FAN_OUT for p in known}
        yield from ((level, p) for a in sorted(above) for p in range(a * FAN_OUT, min(size, (a + 1) * FAN_OUT)) if p not in known)
        known, level, size = above, level + 1, -(-size // FAN_OUT)


def runs_above(digests: dict[tuple[int, int], str], places: Iterable[int], size: int) -> tuple[dict[tuple[int, int], str], str]:
    """The joined digests below each node above `places`, and the digest of the top; `digests` holds leaves and missing nodes."""
    known, level, runs = set(places), 0, {}
    while size > 1:
        above = {p // FAN_OUT for p in known}
        for a in above:
            run = runs[level + 1, a] = "".join(digests[level, p] for p in range(a * FAN_OUT, min(size, (a + 1) * FAN_OUT)))
            digests[level + 1, a] = sha256(run.encode()).hexdigest()
        known, level, size = above, level + 1, -(-size // FAN_OUT)
    return runs, digests[level, 0]


def _wanted(trees: int):
    """For each block of leaves, the nodes that its proofs need from elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block, size, places in zip(*[batch.column(c).to_pylist() for c in ("tree", "block", "size", "places")]):
                found = [(tree, *node) for node in missing(places, size)] + [(TOP, *node) for node in missing([tree], trees)]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tree] * len(found), pa.int64()), pa.array([block] * len(found), pa.int64()),
                         *[pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64()))]],
                        names=["for_tree", "for_block", "tree", "level", "place"])

    return run


def _path(runs: dict[tuple[int, int], str], place: int) -> Iterator[tuple[bytes, bytes]]:
    """The joined digests left and right of the path from a leaf to the top of its tree."""
    level = 1
    while (run := runs.get((level, place // FAN_OUT))) is not None:
        cut = place % FAN_OUT * 64
        yield run[:cut].encode(), run[cut + 64 :].encode()
        level, place = level + 1, place // FAN_OUT


def _expanded(trees: int, columns: list[str]):
    """The proof of every leaf of a block, from the block's leaves and the fetched nodes."""

    def expand(tree: int, size: int, members: pa.RecordBatch, nodes: list[dict]) -> pa.RecordBatch:
        fetched = {t: {(n["level"], n["place"]): n["digest"] for n in nodes if n["tree"] == t} for t in (tree, TOP)}
        places = members.column("position").to_pylist()
        leaves = {(0, p): leaf for p, leaf in zip(places, members.column("leaf").to_pylist())}
        runs, subroot = runs_above(fetched[tree] | leaves, places, size)
        top_runs, root = runs_above(fetched[TOP] | {(0, tree): subroot}, [tree], trees)
        top_path = list(_path(top_runs, tree))
        proofs, folds = [], []
        for place, digest in zip(places, members.column("claimed").to_pylist()):
            proof = sha256()
            for left, right in [*_path(runs, place), *top_path]:
                proof.update(left + right)
                digest = sha256(left + digest.encode() + right).hexdigest()
            proofs.append(proof.hexdigest())
            folds.append(digest)
        made = [[subroot] * len(places), [root] * len(places), proofs, folds]
        return pa.RecordBatch.from_arrays(
            [*[members.column(c) for c in ("record", "leaf", "claimed")], *[pa.array(m, pa.string()) for m in made]], names=columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            for i, (tree, size, nodes) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("tree", "size", "nodes")])):
                yield expand(tree, size, pa.RecordBatch.from_struct_array(members[i].values), nodes or [])

    return run


def prove(manifest: Manifest, chosen: DataFrame) -> DataFrame:
    """Proofs of `chosen`: any of the manifest's leaves, with a digest `claimed` of the record as it is now.

    Returns record, leaf and claimed with subroot and root, the tops of the tree and the dataset;
    proof_sha256, the digest of the proof's own digests, from the bottom up and left to right;
    folded_root, where the claimed digest leads with them; and verified, whether that is the root. A null
    claim counts as an empty text, which is no record's digest.
    """
    claims = chosen.withColumn("claimed", F.coalesce("claimed", F.lit("")))
    blocks = saved(
        claims.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"), "size")
        .agg(F.collect_list(F.struct("position", "leaf", "claimed", "record")).alias("members")), "blocks")
    asked = batched(blocks.select("tree", "block", "size", F.col("members.position").alias("places"))).mapInArrow(
        _wanted(manifest.trees), "for_tree long, for_block long, tree long, level int, place long")
    # The higher a node, the more blocks ask for it.
    answers = lookup(asked, manifest.nodes, ["tree", "level", "place"], "leaves", F.struct("for_tree", "for_block"))
    answers = answers.groupBy(F.col("for_tree").alias("tree"), F.col("for_block").alias("block")).agg(
        F.collect_list(F.struct("tree", "level", "place", "digest")).alias("nodes"))
    shape = claims.select("record", "leaf", "claimed").schema
    for column in ("subroot", "root", "proof_sha256", "folded_root"):
        shape = shape.add(column, "string")
    proved = batched(blocks.join(answers, ["tree", "block"], "left")).mapInArrow(_expanded(manifest.trees, shape.names), shape)
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
