"""Near duplicates among embeddings: random hyperplanes, exact cosine, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.components import components
from recordsmith.llm.work import batched, lookup, partitions, saved

#: Vectors a bucket should hold on average, and chance of a pair at the threshold to share no table.
BUCKET, MISSED = 32, 0.001

#: Vectors compared at once. Larger buckets are cut into blocks, and each two blocks meet in a task.
BLOCK = 1024


def tables_for(rows: int, cosine: float) -> tuple[int, int]:
    """Bits of a table and number of tables: longer signatures for more rows, and tables until `MISSED` holds.

    Two vectors at an angle a are on the same side of a random plane with chance 1 - a / pi.
    """
    bits = max(6, min(30, math.ceil(math.log2(max(2, rows) / BUCKET))))
    together = (1 - math.acos(min(1.0, cosine)) / math.pi) ** bits
    return bits, 1 if together >= 1 else math.ceil(math.log(MISSED) / math.log(1 - together))


def _sign(bits: int, tables: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(bits)
        for batch in batches:
            keys = []
            for vector in batch.column("embedding").to_pylist():
                n = len(vector)
                if n not in planes:
                    planes[n] = np.random.default_rng([seed, n]).standard_normal((tables * bits, n))
                x = np.array(vector, np.float64)
                keys.append((((planes[n] @ (x / np.abs(x).max())) > 0).reshape(tables, bits) @ powers).astype(np.int32))
            made = pa.array(keys, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, "keys"])

    return run


def _connected(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(label, np.where(near, label[None, :], len(near)).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _verify(cosine: float):
    """Exact cosines within each run of equal (place, left, right); links are counted where a pair first meets."""

    def block(rows: list[dict]) -> tuple[list, list, list]:
        ids, copies = np.array([r["id"] for r in rows]), np.array([r["copies"] for r in rows])
        x, keys = np.array([r["embedding"] for r in rows], np.float64), np.array([r["keys"] for r in rows])
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
        near = x @ x.T >= cosine
        np.fill_diagonal(near, False)
        if rows[0]["left"] != rows[0]["right"]:
            part = np.array([r["part"] for r in rows])
            near &= part[:, None] != part[None, :]
        for t in range(rows[0]["table"]):
            near &= keys[:, t][:, None] != keys[:, t][None, :]
        linked = near @ copies
        some = np.flatnonzero(linked)
        return ids[some].tolist(), ids[_connected(near)[some]].tolist(), linked[some].tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            a, b, n = [], [], []
            for row in batch.to_pylist():
                at = (row["place"], row["left"], row["right"])
                if at != key:
                    if len(held) > 1:
                        for out, more in zip((a, b, n), block(held)):
                            out += more
                    key, held = at, []
                held.append(row)
            yield pa.RecordBatch.from_pydict({"a": a, "b": b, "links": n}, schema=LINKED)
        if len(held) > 1:
            yield pa.RecordBatch.from_pydict(dict(zip(("a", "b", "links"), block(held))), schema=LINKED)

    return run


LINKED = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])


def near_vectors(vectors: DataFrame, cosine: float = 0.98, seed: int = 42) -> DataFrame:
    """Links and groups of vectors (vec_id, embedding, label) with at least `cosine` and equal labels.

    Returns one row per vector: vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id of those connected), kept (vec_id = component_id). Every link counted is checked in double
    precision; a pair right at the threshold is missed with chance `MISSED`. Vectors that are null,
    empty, zero or hold null or non-finite components, and those without a label, link with nothing;
    nor do vectors of different lengths. Equal vectors are compared once and counted as often as they
    occur. Other columns are not read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    given = vectors.select("vec_id", "label", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    classes = given.where("sound").groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    classes = saved(classes.withColumn("id", F.monotonically_increasing_id()), "classes")
    bits, tables = tables_for(classes.count(), cosine)
    signed = batched(classes).mapInArrow(_sign(bits, tables, seed), f"{_ddl(classes)}, keys array<int>")
    signed = saved(signed.drop("first"), "signed")
    met = signed.select("*", F.posexplode("keys").alias("table", "key"))
    met = met.withColumn("place", F.struct("label", F.size("embedding").alias("length"), "table", "key"))
    # Only buckets beyond one block: each row goes to the block pairs that its own block is in.
    large = met.groupBy("place").count().where(F.col("count") > BLOCK).select("place", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    cut = met.join(large, "place", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("part", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cut = cut.withColumns({"left": F.least("part", "other"), "right": F.greatest("part", "other")}).drop("label", "key", "other", "blocks")
    dealt = cut.repartition(partitions(vectors), "place", "left", "right").sortWithinPartitions("place", "left", "right")
    links = saved(batched(dealt).mapInArrow(_verify(cosine), "a long, b long, links long"), "links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    rooted = classes.join(counts, "id", "left").join(components(links).withColumnRenamed("node", "id"), "id", "left")
    rooted = saved(rooted.withColumn("root", F.coalesce("root", "id")), "rooted")
    groups = saved(rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("classes")), "groups")
    named = lookup(rooted, groups, ["root"], "classes", F.col("id"))
    named = saved(named.select("label", "embedding", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "named")
    out = lookup(given.where("sound"), named, ["label", "embedding"], "copies", F.col("vec_id"))
    rest = given.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    out = out.select("vec_id", "n_links", "component_id").unionByName(rest)
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
