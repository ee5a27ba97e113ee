"""Byte-level BPE encoding by overlapping chunks, and decoding."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.llm.work import batched, map_texts, partitions, saved, slices

#: How the rank files' texts are split into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a chunk, of the stretch it shares with the next one, and at its end where a match may depend on what follows.
CHUNK, OVERLAP, UNSURE = 1 << 16, 1 << 10, 8


def encoding(rank_file: str, pattern: str = SPLIT) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank in each line), without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _encoder(rank_file: str, pattern: str):
    """Texts to ids as little-endian unsigned 32-bit integers."""

    def start():
        ranks = encoding(rank_file, pattern)
        return lambda texts: [[np.array(ranks.encode_ordinary(t.decode("utf-8", "replace")), "<u4").tobytes() for t in texts]]

    return start


def _cut(chunk: int, overlap: int):
    """Long texts as chunks, each with the first `overlap` characters of the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 0):
                for row, text in zip(part.column("row").to_pylist(), part.column("text").to_pylist()):
                    text = text.decode("utf-8", "replace")
                    for n, at in enumerate(range(0, len(text), chunk)):
                        yield pa.RecordBatch.from_pydict({"row": [row], "n": [n], "chunk": [text[at : at + chunk + overlap]]}, schema=pa.schema(
                            [("row", pa.int64()), ("n", pa.int32()), ("chunk", pa.string())]))

    return run


def _boundaries(pattern: str, chunk: int):
    """Where pre-tokens end in the stretches a chunk shares with its neighbours, counted from the stretch's begin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in batches:
            head, tail = [], []
            for text in batch.column("chunk").to_pylist():
                ends = np.fromiter((m.end() for m in split.finditer(text)), np.int64)
                sure = ends[ends <= len(text) - UNSURE]
                head.append(sure[sure <= OVERLAP].tolist())
                tail.append((sure[sure >= chunk] - chunk).tolist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("n"), pa.array(head, pa.list_(pa.int64())), pa.array(tail, pa.list_(pa.int64()))], names=["row", "n", "head", "tail"])

    return run


def stitched(long: DataFrame, pattern: str = SPLIT, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(row, piece, text): long texts (row: unique, text) cut where pre-tokens of the whole text end.

    Chunks are split into pre-tokens in parallel, each from its own begin. Splitting only looks ahead,
    so once two neighbours agree on one end in the stretch they share, they agree from there on, and
    the text can be cut there. Chunks that never agree stay together in one piece.
    """
    given = long.select("row", F.col("text").cast("binary").alias("text"))
    chunks = saved(batched(given).mapInArrow(_cut(chunk, overlap), "row long, n int, chunk string").repartition(partitions(long), "row", "n"), "chunks")
    ends = chunks.mapInArrow(_boundaries(pattern, chunk), "row long, n int, head array<long>, tail array<long>")
    order = Window.partitionBy("row").orderBy("n")
    met = ends.withColumn("begin", F.array_min(F.array_intersect("head", F.lag("tail").over(order))))
    met = met.select("row", "n", F.when(F.col("n") == 0, 0).otherwise(F.col("begin")).alias("begin"))
    met = met.withColumns({"end": F.lead("begin").over(order), "last": F.lead("n").over(order).isNull(), "piece": F.count("begin").over(order)})
    # Up to the next cut; without one, up to the next chunk's begin; the last chunk to its end.
    begin = F.coalesce("begin", F.lit(0))
    length = F.when(F.col("last"), F.length("chunk")).otherwise(F.lit(chunk) + F.coalesce("end", F.lit(0))) - begin
    parts = chunks.join(met, ["row", "n"]).select("row", "piece", "n", F.substring("chunk", begin + 1, length).alias("part"))
    joined = F.array_sort(F.collect_list(F.struct("n", "part")))
    return parts.groupBy("row", "piece").agg(F.array_join(joined.getField("part"), "").alias("text"))


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, ids) for every whole text of `docs`: its token ids as little-endian unsigned 32-bit integers.

    Null counts as empty and gives no ids. `rank_file` must exist on every worker. Texts longer than a
    chunk are cut by `stitched` and their pieces encoded by different tasks. Other columns are not read.
    """
    size = F.length(F.coalesce(F.col("text"), F.lit("")))
    short = map_texts(docs.where(size <= chunk), "ids binary", _encoder(rank_file, pattern))
    long = saved(docs.where(size > chunk).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "long")
    pieces = stitched(long, pattern, chunk).withColumn("at", F.struct("row", "piece"))
    coded = map_texts(pieces, "ids binary", _encoder(rank_file, pattern), keep="at")
    whole = coded.groupBy("at.row").agg(F.array_sort(F.collect_list(F.struct("at.piece", "ids"))).alias("pieces"))
    whole = whole.select("row", F.expr("aggregate(transform(pieces, p -> p.ids), X'', (a, b) -> concat(a, b))").alias("ids"))
    return short.unionByName(long.select("row", "doc_id").join(whole, "row").select("doc_id", "ids"))


def decode(coded: DataFrame, rank_file: str, pattern: str = SPLIT) -> DataFrame:
    """(doc_id, ids, bytes): the bytes of all tokens, joined. They are not decoded as text, so any ids give a result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = encoding(rank_file, pattern)
        for batch in batches:
            for part in slices(batch, "ids"):
                made = [ranks.decode_bytes(np.frombuffer(x, "<u4").tolist()) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(made, pa.binary())], names=["doc_id", "ids", "bytes"])

    kind = dict(coded.dtypes)["doc_id"]
    return batched(coded.select("doc_id", "ids")).mapInArrow(run, f"doc_id {kind}, ids binary, bytes binary")
