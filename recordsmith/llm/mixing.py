"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.work import lookup, partitions, saved, text_key

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Residuals of so many branches meet in one node of the reduction tree.
FAN_IN = 16

#: What is left of a probability by rounding errors.
NOTHING = 1e-9


def _ranked(sources: DataFrame) -> DataFrame:
    """Adds `rank` (from 0) of each source by code point, null last, without sorting in one task."""
    placed = saved(sources.sort(F.col("source").isNull(), "source").withColumn("at", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("at", 33)
    counts = dict(placed.groupBy(part.alias("part")).count().collect())  # a row for each partition
    before, offsets = 0, []
    for p in sorted(counts):
        offsets += [F.lit(p), F.lit(before)]
        before += counts[p]
    if not offsets:
        return placed.select("*", F.lit(0).alias("rank"))
    return placed.withColumn("rank", F.create_map(*offsets)[part] + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)))


def targets(sources: DataFrame, weights: Sequence[int], share: Fraction, most: int) -> DataFrame:
    """Adds `target` to (source, source_size): words to take of each source.

    Sources take turns with `weights` by rank and divide `share` of all words; a target stops at
    `most` times its source's size, and the excess is shared again by weight until none is above.
    The level that solves this is found from sums alone.
    """
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    weighed = saved(_ranked(sources).withColumn("weight", weight), "weights")
    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        stopped = F.col("source_size") * F.lit(float(most)) <= F.col("weight") * F.lit(level)
        n, size, weight_left = weighed.agg(
            F.count_if(stopped), F.sum(F.when(stopped, F.col("source_size"))), F.sum(F.when(~stopped, F.col("weight")))).first()
        if n == full or not weight_left:
            break
        full, level = n, float((budget - most * (size or 0)) / weight_left)
    target = F.least(F.col("source_size") * F.lit(float(most)), F.col("weight") * F.lit(level))
    return weighed.select("source", "source_size", "documents", target.alias("target"))


def _pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle all documents of a (source, branch) but one, in one pass over sorted rows.

    Two open documents exchange words: one's chance rises and the other's falls by the same expected
    words, in a random direction that leaves both chances unbiased, until one is 0 or 1.
    """
    key = held = None
    for batch in batches:
        rows, out = batch.to_pylist(), []
        for row in rows:
            if (row["source"], row["branch"]) != key:
                if held:
                    out.append(held)
                key, held = (row["source"], row["branch"]), None
            if held is None:
                held = row
            else:
                a, b, p, q = held["size"], row["size"], held["chance"], row["chance"]
                up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
                moved = up if row["draw"] * (up + down) < down else -down
                held["chance"], row["chance"] = p + moved / a, q - moved / b
                for x in (held, row):
                    if min(x["chance"], 1 - x["chance"]) < NOTHING:
                        x["copies"], x["chance"] = x["copies"] + round(x["chance"]), None
                done = [x for x in (held, row) if x["chance"] is None]
                out += done
                held = None if len(done) == 2 else row if held["chance"] is None else held
        yield pa.RecordBatch.from_pylist(out, schema=batch.schema)
    if held:
        yield pa.RecordBatch.from_pylist([held], schema=batch.schema)


def _draw(level: int) -> Column:
    """A repeatable number in [0, 1) for each row and level of the tree."""
    return F.pmod(F.xxhash64("order", F.lit(level)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def rounded(rows: DataFrame) -> DataFrame:
    """Settle the `chance` of one more copy of every row, keeping each source's expected words.

    Rows are dealt over branches, so no source is in one task; what remains open of each branch, one
    row, goes up a reduction tree. The last open row of a source is drawn alone, so a source misses
    its target by less than one document.
    """
    branches = partitions(rows)
    is_open = (F.col("chance") > NOTHING) & (F.col("size") > 0)
    settled = [rows.where(~is_open).withColumn("copies", F.col("copies") + (F.col("draw") < F.col("chance")).cast("int"))]
    live = rows.where(is_open).withColumn("branch", F.pmod("order", F.lit(branches)))
    level = 0
    while True:
        dealt = live.repartition(partitions(rows), "source", "branch")
        dealt = dealt.sortWithinPartitions("source", "branch", F.desc("size"), "order")
        out = saved(dealt.mapInArrow(_pivot, dealt.schema), "pivoted")
        settled.append(out.where("chance is null").select(*rows.columns))
        level += 1
        live = out.where("chance is not null").withColumns({"branch": F.floor(F.col("branch") / FAN_IN), "draw": _draw(level)})
        if branches == 1:
            break
        branches = -(-branches // FAN_IN)
    settled.append(live.withColumn("copies", F.col("copies") + (F.col("draw") < F.col("chance")).cast("int")).select(*rows.columns))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: Fraction = Fraction(3, 2), most: int = 2, seed: int = 42) -> DataFrame:
    """How many copies of each document (doc_id, text, source) a mix of all sources takes.

    Returns one row per document: doc_id, text_key, size (words), source, source_size, target (of the
    source, in words), copies, taken (words, repeats counted). Null is a source of its own; null texts
    have no words. The same documents give the same copies at every run, in any order or partitioning.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = saved(docs.select("doc_id", text_key().alias("text_key"), "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    aims = saved(targets(sources, weights, share, most).withColumn("named", named).drop("source"), "targets")
    order = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    rows = lookup(sized.withColumns({"named": named, "order": order}), aims, ["named"], "documents", F.col("order"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("copies", F.floor(ratio).cast("int")).withColumn("chance", ratio - F.col("copies")).withColumn("draw", _draw(0))
    return rounded(rows).select("doc_id", "text_key", "size", "source", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
