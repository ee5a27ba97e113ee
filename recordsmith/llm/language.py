"""Language identification by prediction by partial matching (PPM) over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.llm.work import map_texts, saved

#: Bytes of the longest context.
DEPTH = 4

#: Documents of each language that training reads at most, and characters that it takes of each.
SAMPLE_DOCUMENTS, SAMPLE_TEXT = 400, 1 << 14

#: Characters that training reads in all; with many languages each has less.
SAMPLE_TOTAL = 1 << 26

#: Contexts with their next byte whose code lengths a worker remembers.
REMEMBERED = 1 << 19

UNKNOWN = "und"


@dataclass(frozen=True)
class Order:
    """The contexts of one length: how often each was seen, with how many next bytes, and each next byte's count."""

    contexts: np.ndarray
    seen: np.ndarray
    kinds: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the DEPTH bytes before it (zeros before the begin), as one number, and the texts' lengths."""
    pad = b"\0" * DEPTH
    data = np.frombuffer(pad + pad.join(texts), np.uint8).astype(np.uint64)
    packed = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        packed |= data[DEPTH - back : len(data) - back] << np.uint64(8 * back)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    own = np.repeat(begins - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
    return packed[own], lengths


def context_tree(texts: list[bytes]) -> tuple[Order, ...]:
    """Counts of all contexts of 0 to DEPTH bytes. They stay as they are when texts are scored."""
    packed, orders = _grams(texts)[0], []
    for k in range(DEPTH + 1):
        grams, counts = np.unique(packed & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True)
        contexts, first, kinds = np.unique(grams >> np.uint64(8), return_index=True, return_counts=True)
        orders.append(Order(contexts, np.add.reduceat(counts, first), kinds, grams, counts))
    return tuple(orders)


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def code_lengths(tree: tuple[Order, ...], packed: np.ndarray) -> np.ndarray:
    """Bits that each byte costs after its context.

    From the longest context down: a byte seen there has its share of the counts; else an escape, as
    likely as the context had different next bytes, leads to the context one shorter, and from the
    empty one to 8 bits. Contexts never seen cost nothing to leave.
    """
    bits, left = np.zeros(len(packed)), np.ones(len(packed), bool)
    for k in range(DEPTH, -1, -1):
        order, grams = tree[k], packed & np.uint64((1 << 8 * (k + 1)) - 1)
        at, known = _find(order.contexts, grams >> np.uint64(8))
        byte, seen = _find(order.grams, grams)
        total = order.seen[at] + order.kinds[at]
        bits += np.where(left & known, np.log2(total / np.where(seen, order.counts[byte], order.kinds[at])), 0)
        left &= ~seen
    return bits + 8 * left


class Coder:
    """Code lengths of texts under the trees of all languages, with a memory of those computed."""

    def __init__(self, trees: list[tuple[Order, ...]]):
        self.trees = trees
        self.known, self.bits = pd.Index(np.empty(0, np.uint64)), np.empty((0, len(trees)), np.float32)

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        at = self.known.get_indexer(grams)
        new = grams[at < 0]
        if len(new):
            made = np.stack([code_lengths(t, new) for t in self.trees], axis=1).astype(np.float32)
            if len(self.known) + len(new) > REMEMBERED:
                kept = np.unique(at[at >= 0])
                self.known, self.bits = self.known[kept], self.bits[kept]
            self.known, self.bits = self.known.append(pd.Index(new)), np.concatenate([self.bits, made])
            at = self.known.get_indexer(grams)
        return self.bits[at]

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Total bits of each text (rows) under each tree (columns)."""
        out = np.zeros((len(texts), len(self.trees)))
        packed, lengths = _grams(texts)
        if len(packed):
            codes, distinct = pd.factorize(packed)
            bits, full = self._bits(distinct), lengths > 0
            begins = np.cumsum(lengths)[full] - lengths[full]
            for i in range(len(self.trees)):
                out[full, i] = np.add.reduceat(bits[:, i].astype(np.float64)[codes], begins)
        return out


def train(docs: DataFrame) -> dict[str, tuple[Order, ...]]:
    """A context tree for each `lang` of `docs` (doc_id, text, lang); null languages and texts are left out.

    Reads `SAMPLE_DOCUMENTS` of each language at most, chosen by a hash of their id, and `SAMPLE_TOTAL`
    characters in all. Of a text longer than `SAMPLE_TEXT` it takes a piece from a hashed position.
    """
    usable = docs.where((F.col("lang") != UNKNOWN) & (F.octet_length("text") > 0))
    sizes = saved(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "languages")
    each = SAMPLE_TOTAL // max(1, sizes.count())
    length = max(1, min(SAMPLE_TEXT, each))
    most = min(SAMPLE_DOCUMENTS, max(1, each // length))
    # About four times as many as are needed are left to rank, however common the language.
    hashed = F.xxhash64("doc_id")
    few = usable.select("doc_id", "lang").join(sizes, "lang").where(hashed.cast("double") <= F.lit(-(2.0**63)) + F.lit(2.0**64) * (4 * most) / F.col("size"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(hashed, "doc_id"))
    chosen = few.select("doc_id", "lang").distinct().withColumn("place", place).where(F.col("place") <= most)
    begin = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.char_length("text") - length + 1)).cast("int") + 1
    pieces = usable.select("doc_id", "lang", F.substr("text", begin, F.lit(length)).alias("text"))
    texts: dict[str, list[bytes]] = {}
    for lang, text in pieces.join(F.broadcast(chosen.drop("place")), ["doc_id", "lang"]).select("lang", "text").collect():
        texts.setdefault(lang, []).append(text.lower().encode())
    return {lang: context_tree(sorted(texts[lang])) for lang in sorted(texts)}


def identify(docs: DataFrame, model: dict[str, tuple[Order, ...]]) -> DataFrame:
    """(doc_id, lang_pred, score) for every whole text: the language under which it has the shortest code.

    `score` is that language's chance when all were equally likely before. Texts without a letter, null
    and empty ones too, are `und` with score 0, as is everything when no language was learnt.
    """
    names = list(model)
    shared = docs.sparkSession.sparkContext.broadcast(list(model.values()))

    def start():
        coder, letter = Coder(shared.value), regex.compile(r"\p{L}")

        def predict(given: list[bytes]) -> list:
            texts = [t.decode("utf-8", "replace").lower() for t in given]
            known = [bool(names) and letter.search(t) is not None for t in texts]
            if not any(known):
                return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
            bits = coder([t.encode() for t in texts])
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(np.minimum(0, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
            return [[names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.array(np.where(known, score, 0.0))]

        return predict

    return map_texts(docs, "lang_pred string, score double", start)
