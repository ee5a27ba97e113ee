"""A trie of conversations by their common first turns, with totals for every branch.

Branch totals are rolled up by centroid decomposition. Each component of the parent-edge forest is cut
at its centroid, the deepest node with half of the component's turns at or below it; the total below the
centroid is added to all nodes from there to the component's top; and the pieces go on by themselves. Two
nodes are parted once, so every total is whole, after as many rounds as halvings, however deep the trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.llm.order import positions
from recordsmith.llm.work import batched, lookup, partitions, saved

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Turns whose running digest one task computes at once; longer conversations take several such pieces.
PIECE = 4096

#: Conversation ids joined into one text at a time.
IDS = 4096

#: Turns in a component that one task takes apart by itself; larger ones are cut by joins first.
COMPONENT = 200_000

#: Values of a node that are summed over its branch.
VALUES = ["leaves", "saved_tokens"]


def _key(a: Column | str, b: Column | str) -> Column:
    return F.struct(F.coalesce(a, F.lit(0).cast("long")).alias("a"), F.coalesce(b, F.lit(0).cast("long")).alias("b"))


def prefixes(turns: DataFrame) -> DataFrame:
    """One saved row per turn with a 128-bit `node` for the conversation up to it, `parent` and `top` (its first turn).

    A node is the exclusive or of digests of all turns with their positions, so pieces of a long
    conversation are digested apart and then joined.
    """
    role, text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("h"), F.xxhash64(F.lit(7), text, role).alias("i"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = positions(saved(told, "turns"), ["conv_id"], ["turn", "h", "i"])
    placed = placed.select("conv_id", "position", "size", "words", F.floor(F.col("position") / PIECE).alias("piece"),
                           F.xxhash64("position", "h", "i").alias("a"), F.xxhash64("i", "h", "position").alias("b"))
    pieces = placed.where(F.col("size") > PIECE).groupBy("conv_id", "piece").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.min_by(F.struct("a", "b"), "position").alias("first"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("conv_id", "piece", F.bit_xor("a").over(earlier).alias("before_a"), F.bit_xor("b").over(earlier).alias("before_b"),
                           F.first("first").over(earlier).alias("first")).where("piece > 0")
    so_far = Window.partitionBy("conv_id", "piece").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    run = placed.select("*", F.bit_xor("a").over(so_far).alias("run_a"), F.bit_xor("b").over(so_far).alias("run_b"),
                        F.first(F.struct("a", "b")).over(so_far).alias("begin"))
    node_a, node_b = [F.col(f"run_{x}").bitwiseXOR(F.coalesce(f"before_{x}", F.lit(0))) for x in "ab"]
    return saved(run.join(pieces, ["conv_id", "piece"], "left").select(
        "conv_id", "position", "size", "words", _key(node_a, node_b).alias("node"),
        _key(node_a.bitwiseXOR(F.col("a")), node_b.bitwiseXOR(F.col("b"))).alias("parent"), F.coalesce("first", "begin").alias("top")), "prefixes")


def branch_totals(nodes: pa.RecordBatch) -> list[np.ndarray]:
    """`sum_<value>` of every node with the total of its branch added, for whole components sorted by depth."""
    keys, parents = [list(zip(nodes.column(f"{c}_a").to_pylist(), nodes.column(f"{c}_b").to_pylist())) for c in ("node", "parent")]
    n, at = len(keys), {key: i for i, key in enumerate(keys)}
    above = [-1 if begins else at[key] for key, begins in zip(parents, nodes.column("begins").to_pylist())]
    size = [1] * n
    for i in range(n - 1, -1, -1):
        if above[i] >= 0:
            size[above[i]] += size[i]
    # Nodes are numbered so that each branch is a run, from its top to `last`.
    number, free, top_of, roots = [0] * n, [0] * n, [0] * n, 0
    for i, p in enumerate(above):
        if p < 0:
            number[i] = top_of[i] = roots
            roots += size[i]
        else:
            number[i], top_of[i] = free[p], top_of[p]
            free[p] += size[i]
        free[i] = number[i] + 1
    order = np.argsort(number)
    last = np.arange(n) + np.array(size, np.int64)[order]
    up = np.array([-1 if p < 0 else number[p] for p in above], np.int64)[order]
    top = np.array(top_of, np.int64)[order]
    below = nodes.column("below").to_numpy(zero_copy_only=False)[order].copy()
    values = [nodes.column(v).to_numpy(zero_copy_only=False)[order] for v in VALUES]
    totals = [nodes.column(f"sum_{v}").to_numpy(zero_copy_only=False)[order].copy() for v in VALUES]
    live = np.arange(n)
    while len(live):
        half = live[2 * below[live] >= below[top[live]]]  # a path down from each top, which ends in the centroid
        centroid = np.zeros(n, np.int64)
        np.maximum.at(centroid, top[half], half)
        c = centroid[top[live]]
        inside, path = (live >= c) & (live < last[c]), (live <= c) & (c < last[live])
        for total, value in zip(totals, values):
            found = np.bincount(c[inside], value[live[inside]], n).astype(np.int64)
            total[live[path]] += found[c[path]]
        path &= live != c
        below[live[path]] -= below[c[path]]
        # The children of a centroid become tops.
        moved = live[inside & (live != c)]
        moved = moved[np.argsort(top[moved], kind="stable")]
        tops = np.maximum.accumulate(np.where(up[moved] == centroid[top[moved]], np.arange(len(moved)), 0))
        live = live[live != c]
        top[moved] = moved[tops]
    return [total[number] for total in totals]


def _in_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes components apart, many at a time; rows arrive sorted by component."""

    def solved(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes = pa.Table.from_batches(parts).sort_by("depth").combine_chunks().to_batches()[0]
        totals = [pa.array(t, pa.int64()) for t in branch_totals(nodes)]
        return pa.RecordBatch.from_arrays([nodes.column("node_a"), nodes.column("node_b"), *totals], names=["node_a", "node_b", *VALUES])

    held, rows, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        tops = batch.column("top_a").to_numpy()
        if rows >= COMPONENT and len(others := np.flatnonzero(tops != last)):
            yield solved([*held, batch.slice(0, others[0])])
            batch = batch.slice(others[0])
            held, rows = [], 0
        held.append(batch)
        rows, last = rows + batch.num_rows, tops[-1]
    if held:
        yield solved(held)


def _cut_large(nodes: DataFrame, paths: DataFrame, most: int) -> tuple[DataFrame | None, DataFrame]:
    """Cuts components of over `most` turns at their centroids until none is left: (centroids, all other nodes)."""
    done, small = [], []
    while True:
        tops = saved(nodes.where((F.col("node") == F.col("top")) & (F.col("below") > most)).select(
            "top", F.col("below").alias("all_below"), F.col("depth").alias("top_depth")), "large")
        if tops.isEmpty():
            break
        small.append(nodes.join(F.broadcast(tops), "top", "left_anti"))  # of n turns, n / most components at most are large
        large = nodes.join(F.broadcast(tops), "top")
        centroid = F.max_by(F.struct("node", "conv_id", "depth", "below"), "depth").alias("c")
        cuts = saved(large.where(2 * F.col("below") >= F.col("all_below")).groupBy("top", "top_depth").agg(centroid), "centroids")
        # The turn after a centroid's depth tells on which side of it the nodes of a conversation are.
        turns = paths.join(F.broadcast(cuts.select(F.col("c.depth").alias("position")).distinct()), "position", "left_semi")
        owners = nodes.join(F.broadcast(cuts), "top").where(F.col("depth") > F.col("c.depth"))
        owners = owners.groupBy("top", "conv_id", "c").agg(F.count(F.lit(1)).alias("rows")).withColumn("position", F.col("c.depth"))
        sides = owners.join(turns.select("conv_id", "position", F.col("node").alias("side"), "parent"), ["conv_id", "position"])
        sides = saved(sides.where(F.col("parent") == F.col("c.node")).select("top", "conv_id", "side", "rows"), "sides")
        placed = lookup(nodes.join(F.broadcast(tops.select("top")), "top"), sides, ["top", "conv_id"], "rows", F.col("depth"))
        placed = placed.join(F.broadcast(cuts), "top")
        under = F.col("side").isNotNull() & (F.col("depth") > F.col("c.depth"))
        at_cut = F.col("node") == F.col("c.node")
        placed = saved(placed.select(*nodes.columns, "c", under.alias("under"), at_cut.alias("at_cut"), "side"), "placed")
        sums = placed.where("under or at_cut").groupBy("top").agg(*[F.sum(v).alias(f"add_{v}") for v in VALUES])
        way = paths.drop("top").join(F.broadcast(cuts.select("top", "top_depth", "c", F.col("c.conv_id").alias("conv_id"))), "conv_id")
        way = way.where((F.col("position") < F.col("c.depth")) & (F.col("position") + 1 >= F.col("top_depth"))).select("top", "node", F.lit(True).alias("on_way"))
        added = placed.join(F.broadcast(sums), "top").join(way, ["top", "node"], "left")
        on_way = F.coalesce("on_way", F.lit(False))
        added = added.withColumns({
            **{f"sum_{v}": F.col(f"sum_{v}") + F.when(on_way, F.col(f"add_{v}")).otherwise(0) for v in VALUES},
            "below": F.col("below") - F.when(on_way & ~F.col("at_cut"), F.col("c.below")).otherwise(0),
            "top": F.when(F.col("under"), F.col("side")).otherwise(F.col("top"))})
        added = saved(added.select(*nodes.columns, "at_cut"), "cut")
        done.append(added.where("at_cut").drop("at_cut"))
        nodes = added.where("not at_cut").drop("at_cut")
    for part in small:
        nodes = nodes.unionByName(part)
    found = None
    for part in done:
        found = part if found is None else found.unionByName(part)
    return found, nodes


def rollup(nodes: DataFrame, paths: DataFrame, most: int = COMPONENT) -> DataFrame:
    """(node, leaves, saved_tokens): totals over the branch of every node."""
    state = saved(nodes.select("node", "parent", "top", "conv_id", "depth", "below", *VALUES, *[F.lit(0).cast("long").alias(f"sum_{v}") for v in VALUES]), "nodes")
    done, rest = _cut_large(state, paths, most)
    flat = rest.select(*[F.col(f"{c}.{x}").alias(f"{c}_{x}") for c in ("node", "parent") for x in "ab"], F.col("top.a").alias("top_a"),
                        (F.col("node") == F.col("top")).alias("begins"), "depth", "below", *VALUES, *[f"sum_{v}" for v in VALUES])
    dealt = batched(flat.repartition(partitions(flat), "top_a").sortWithinPartitions("top_a"))
    summed = dealt.mapInArrow(_in_tasks, "node_a long, node_b long, " + ", ".join(f"{v} long" for v in VALUES))
    summed = summed.select(_key("node_a", "node_b").alias("node"), *VALUES)
    return summed if done is None else summed.unionByName(done.select("node", *[F.col(f"sum_{v}").alias(v) for v in VALUES]))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest over the texts of each node, which arrive in order."""
    node, digest = None, None
    names = ["a", "b", "ends_sha256"]
    for batch in batches:
        for a, b, text in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "ids")]):
            if (a, b) != node:
                if node:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, digest.hexdigest())))])
                node, digest = (a, b), sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, digest.hexdigest())))])


def ends(last: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, in numerical order, of the conversations that end at each node.

    Ids are joined in runs; only nodes with several runs need one task to digest these in order.
    """
    run = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    runs = saved(last.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("run")).agg(run.alias("ids")), "ends")
    per_node = runs.groupBy("node").agg(F.count(F.lit(1)).alias("runs"), F.min("run").alias("run"))
    short = runs.join(per_node.where("runs = 1"), ["node", "run"]).select("node", F.sha2("ids", 256).alias("ends_sha256"))
    long = runs.join(per_node.where("runs > 1").select("node"), "node").select("node.a", "node.b", "run", "ids")
    long = batched(long.repartition(partitions(long), "a", "b").sortWithinPartitions("a", "b", "run"))
    long = long.mapInArrow(_joined_ids, "a long, b long, ends_sha256 string")
    return short.unionByName(long.select(_key("a", "b").alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = COMPONENT) -> DataFrame:
    """The trie of conversations (conv_id: an integer, turn, role, text), one row per node.

    A node stands for its members, all conversations that begin with the same turns: conv_id is the
    smallest of them and depth the number of turns, which together name the node. parent_conv_id names
    its parent; the root has no turns and no parent. n_convs and n_children count members and children,
    n_leaves the childless nodes of its branch. saved_tokens are the words that a cache of common
    beginnings saves in the branch: those of a node's last turn, for every member but one.
    ends_sha256 is the digest of the ids of members that end there.

    Turns come in order of turn (null first), then digest. Null roles and texts are empty; turns without
    a conv_id belong to none. `conversations` (conv_id) may name conversations without turns. No
    conversations give no rows. Other columns are not read.
    """
    paths = prefixes(turns)
    told = paths.where("position = 0").select("conv_id")
    silent = told.where("false")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        silent = saved(named.join(told, "conv_id", "left_anti"), "silent")
    members = saved(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("size") - F.col("position")).alias("below"),
        F.first("parent").alias("parent"), F.first("top").alias("top"), (F.first("position") + 1).alias("depth"), F.first("words").alias("words")), "members")
    children = members.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = members.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = saved(nodes.withColumns({"leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}), "nodes")

    top, conv_id, root = F.col("depth") == 1, F.min("conv_id").alias("conv_id"), _key(F.lit(None), F.lit(None))
    everyone = told.unionByName(silent).agg(conv_id, F.count(F.lit(1)).alias("n")).first()
    whole = nodes.agg(F.count_if(top).alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).first()
    above = told.sparkSession.range(1 if everyone.n else 0).select(
        root.alias("node"), *[F.lit(v).cast("long").alias(c) for c, v in (
            ("conv_id", everyone.conv_id), ("depth", 0), ("parent_conv_id", None), ("n_convs", everyone.n), ("n_children", whole.children),
            ("n_leaves", whole.leaves or 1), ("saved_tokens", whole.saved or 0))])

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("rows"))
    known = lookup(nodes.select("node", "conv_id", "depth", "parent", "n_convs", "n_children"), saved(parents, "parents"), ["parent"], "rows", F.col("conv_id"))
    known = known.withColumn("parent_conv_id", F.when(top, F.lit(everyone.conv_id)).otherwise(F.col("parent_conv_id"))).drop("parent")
    totals = rollup(nodes, paths, most).withColumnRenamed("leaves", "n_leaves")
    found = known.join(totals, "node").unionByName(above)
    last = paths.where("position = size - 1").select("node", "conv_id").unionByName(silent.select(root.alias("node"), "conv_id"))
    return found.join(ends(last), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
