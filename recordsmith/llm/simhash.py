"""Near duplicates by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.components import components
from recordsmith.llm.work import lookup, map_texts, partitions, saved

BITS = 64

#: Fingerprints compared with each other in one step; larger buckets are split by further masks.
BUCKET = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """Each bit is the majority of that bit in the XXH64 hashes (seed 42) of all word shingles.

    A-Z are lower-cased and words end at ASCII white space. Shingles count as often as they occur;
    with fewer words the whole sequence is the one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = [0, *ends[: n - 1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        block = [hashed(joined[a:b], 42) for a, b in zip(begins[at : at + (1 << 16)], stops[at : at + (1 << 16)])]
        ones += np.unpackbits(np.array(block, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_key, fingerprint as a signed long) of every whole text; null counts as empty."""

    def start():
        return lambda texts: [pa.array([xxhash.xxh64_intdigest(t, 42) for t in texts], pa.uint64()).view(pa.int64()),
                              pa.array([fingerprint(t, shingle) for t in texts], pa.int64())]

    return map_texts(docs, "text_key long, fingerprint long", start)


def covering_masks(free: int, distance: int) -> list[int]:
    """Masks over the bits of `free` of which one at least avoids any `distance` of those bits.

    Each bit has a non-zero code of distance + 1 bits, and mask v keeps the bits whose code has an
    odd number of ones in common with v. The codes of `distance` bits cannot span all codes, so some
    v is orthogonal to all of them, and its mask keeps none of those bits.
    """
    codes = (1 << (distance + 1)) - 1
    bits = [b for b in range(BITS) if free >> b & 1]
    coded = [(b, i % codes + 1) for i, b in enumerate(bits)]
    return [sum(1 << b for b, code in coded if (code & v).bit_count() & 1) for v in range(1, codes + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number it would count the bits of the absolute value


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints within `distance` that connect all that are so connected, one fewer than they are at most."""
    rest, a, b = prints[1:], [], []
    queue = [prints[0]]
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        near = _differing(rest, at) <= distance
        if near.any():
            found, rest = rest[near], rest[~near]
            a.append(np.full(len(found), at))
            b.append(found)
            queue.extend(found)
    empty = [np.empty(0, prints.dtype)]
    return np.concatenate(a or empty), np.concatenate(b or empty)


def _compare(distance: int):
    """For partitions sorted by (mask, kept): links within buckets; of buckets too large, the rows again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, large = [np.empty(0, np.int64)], None, False

        def close(members: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            return spanning_links(np.concatenate(members), distance)

        def batch_of(a, b, mask) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(mask, pa.int64())], names=["a", "b", "mask"])

        for batch in batches:
            mask, kept, prints = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("mask", "kept", "fingerprint"))
            if not len(mask):
                continue
            edges = np.flatnonzero((np.diff(mask) != 0) | (np.diff(kept) != 0)) + 1
            begins, ends = np.r_[0, edges], np.r_[edges, len(mask)]
            a, b = [], []
            # Buckets of two that lie inside the batch are nearly all there are: compare them at once.
            inner = np.arange(len(begins))[1:-1]
            pairs = inner[(ends - begins)[inner] == 2]
            near = _differing(prints[begins[pairs]], prints[begins[pairs] + 1]) <= distance
            a.append(prints[begins[pairs][near]])
            b.append(prints[begins[pairs][near] + 1])
            more = inner[(ends - begins)[inner] > 2]
            for i in (0, *more.tolist(), *([len(begins) - 1] if len(begins) > 1 else [])):
                members = prints[begins[i] : ends[i]]
                this = (mask[begins[i]], kept[begins[i]])
                if this != key:
                    if key is not None and not large and sum(map(len, held)) > 1:
                        x, y = close(held)
                        a.append(x)
                        b.append(y)
                    held, key, large = [], this, False
                held.append(members)
                if large or sum(map(len, held)) > BUCKET:
                    again = np.concatenate(held)
                    yield batch_of(again, again, np.full(len(again), this[0]))
                    held, large = [], True
            yield batch_of(np.concatenate(a), np.concatenate(b), np.zeros(sum(map(len, a)), np.int64))
        if not large and sum(map(len, held)) > 1:
            x, y = close(held)
            yield batch_of(x, y, np.zeros(len(x), np.int64))

    return run


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints connected by steps of at most `distance` bits.

    Every two fingerprints within `distance` agree under one of the 2 ** (distance + 1) - 1 covering
    masks, so comparing rows that agree under a mask misses no pair. Buckets beyond `BUCKET` rows are
    split again by covering masks of the bits not yet compared: each time about half of them are
    fixed, so after a few rounds no bucket can be large. No pairs are listed; a bucket gives at most
    one link fewer than it has rows.
    """
    rows, found = prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), []
    masks = [0]
    while masks:
        finer = {m: [m | more for more in covering_masks(~m & ((1 << BITS) - 1), distance)] for m in masks}
        choose = F.create_map(*[x for m, some in finer.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(s)) for s in some]))])
        dealt = rows.select("fingerprint", F.explode(choose[F.col("mask")]).alias("mask"))
        dealt = dealt.withColumn("kept", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sorted_rows = dealt.repartition(partitions(prints), "mask", "kept").sortWithinPartitions("mask", "kept")
        out = saved(sorted_rows.mapInArrow(_compare(distance), "a long, b long, mask long"), "compared")
        found.append(out.where("mask = 0").select("a", "b"))
        rows = out.where("mask <> 0").select(F.col("a").alias("fingerprint"), "mask").distinct()
        masks = [r[0] % (1 << BITS) for r in rows.select("mask").distinct().collect()]
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Groups of documents (doc_id, text) linked by fingerprints that differ in at most `distance` bits.

    Returns one row per document: doc_id, text_key, fingerprint (16 lowercase hex digits), component_id
    (smallest doc_id of the group), group_size, kept (one document of each group, with that smallest
    id). Texts without words have fingerprint zero and are linked like any other. Null texts count as
    empty. Other columns are not read.
    """
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    classes = saved(rows.groupBy("fingerprint").agg(first.alias("first"), F.count("*").alias("rows")), "classes")
    joined = components(near_links(classes, distance))
    rooted = classes.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = saved(rooted.withColumn("root", F.coalesce("root", "fingerprint")), "rooted")
    groups = rooted.groupBy("root").agg(F.min("first").alias("stay"), F.sum("rows").alias("group_size"), F.count("*").alias("classes"))
    named = lookup(rooted, saved(groups, "groups"), ["root"], "classes", F.col("fingerprint"))
    named = saved(named.select("fingerprint", "rows", "stay", "group_size"), "named")
    out = lookup(rows, named, ["fingerprint"], "rows", F.col("text_key") + F.coalesce("doc_id", F.lit(0)))
    return out.select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("stay.doc_id").alias("component_id"), "group_size",
        (F.col("doc_id").eqNullSafe(F.col("stay.doc_id")) & (F.col("text_key") == F.col("stay.text_key"))).alias("kept"))
