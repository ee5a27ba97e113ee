"""Toxicity by compression distance: which of two Zstandard dictionaries makes a text shorter."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.work import batched, map_texts, slices

#: Labelled documents of each class that training reads at most, and characters that it takes of each.
SAMPLE_DOCUMENTS = 3000
SAMPLE_TEXT = 1 << 15

#: Words compressed together. Short windows keep one word's effect on the length visible.
WINDOW = 8

#: Bytes of ordinary language in both dictionaries, and of toxic language in one.
COMMON_BYTES, TOXIC_BYTES = 4096, 512

#: Stem lengths in bytes with the space before it, least log-likelihood ratio and least lift of a toxic stem.
STEM, RATIO, LIFT = (5, 9), 25.0, 6.0


@dataclass(frozen=True)
class Model:
    """Dictionaries and the weights that turn savings into a chance."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _windows(text: bytes) -> list[bytes]:
    words = _words(text)
    return [b" " + b" ".join(words[i : i + WINDOW]) for i in range(0, len(words), WINDOW)]


def _stems(texts: list[bytes]) -> tuple[Counter, int]:
    """Stems by the number of different words they follow, so repeated passages and copies add nothing."""
    pairs: set[tuple[bytes, bytes]] = set()
    for text in texts:
        words = _words(text)
        pairs.update(zip([b"", *words], words))
    count: Counter = Counter()
    for _, word in pairs:
        word = b" " + word
        for n in range(STEM[0], min(len(word), STEM[1]) + 1):
            count[word[:n]] += 1
    return count, max(1, len(pairs))


def _ratio(a: int, of_a: int, b: int, of_b: int) -> float:
    """Log-likelihood ratio of two rates against one common rate."""
    rate = (a + b) / (of_a + of_b)
    return 2 * sum(k * math.log(k / (n * rate)) for k, n in ((a, of_a), (b, of_b)) if k)


def _dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    (bad, n_bad), (good, n_good) = _stems(toxic), _stems(ordinary)
    scored = {s: _ratio(k, n_bad, good[s], n_good) for s, k in bad.items() if k >= 4 and k * n_good >= LIFT * (good[s] + 1) * n_bad}
    chosen: list[bytes] = []
    for stem in sorted(scored, key=lambda s: (-scored[s], s)):
        if scored[stem] < RATIO or sum(map(len, chosen)) + len(stem) > TOXIC_BYTES:
            break
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    grown = [max((s for s, k in bad.items() if s.startswith(c) and k >= 0.8 * bad[c]), key=lambda s: (len(s), s)) for c in chosen]
    common = b"".join(sorted(good, key=lambda s: (-good[s] * len(s), s))[: COMMON_BYTES // STEM[0]])[:COMMON_BYTES]
    # What both share stands last, nearest to the text: it is then coded alike, and only toxic stems make a difference.
    return common, b"".join(grown) + common


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    raw = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=32, dict_size=max(8, len(content)), min_match=5, write_content_size=0, write_checksum=0, write_dict_id=0)
    return zstandard.ZstdCompressor(dict_data=raw, compression_params=parameters)


def _features(texts: list[bytes], pair: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Per text, the mean saving of a window under the toxic dictionary and shares of windows over thresholds."""
    windows = [_windows(t) for t in texts]
    flat = [w for some in windows for w in some]
    out = np.zeros((len(texts), 4))
    if not flat:
        return out
    lengths = []
    for compressor in pair:
        made = compressor.multi_compress_to_buffer(flat)
        lengths.append(np.fromiter((len(made[i]) for i in range(len(made))), np.float64, len(made)))
    saving = lengths[0] - lengths[1]
    full = np.array([len(w) > 0 for w in windows])
    n = np.array([len(w) for w in windows])[full]
    begins = np.r_[0, np.cumsum(n)[:-1]]
    for i, x in enumerate((saving, saving >= 2, saving >= 3, saving >= 4)):
        out[full, i] = np.add.reduceat(x.astype(np.float64), begins) / n
    return out


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small ridge; the first weight is the constant."""
    x = np.c_[np.ones(len(x)), x]
    ridge, w = np.diag([1e-6, *[0.02] * (x.shape[1] - 1)]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic 0/1) marks.

    Reads at most `SAMPLE_DOCUMENTS` documents of each class, chosen by a hash of their id, so what
    is broadcast and collected is bounded; of a text longer than `SAMPLE_TEXT` it takes a piece from a hashed
    position. Half of the texts make the dictionaries, the other half
    sets the weights. Null labels are left out; of several labels of one
    document the largest counts. Without examples of both classes no text is called toxic.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS) for c in (0, 1)]
    begin = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.char_length("text") - SAMPLE_TEXT + 1)).cast("int") + 1
    pieces = docs.where("text is not null").select("doc_id", F.substr("text", begin, F.lit(SAMPLE_TEXT)).cast("binary").alias("text"))
    found = pieces.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("toxic", "text").collect()
    texts = [sorted(bytes(t) for label, t in found if label == c) for c in (0, 1)]
    if not texts[0] or not texts[1]:
        return Model(b"", b"", (-5.0, 0.0, 0.0, 0.0, 0.0))
    ordinary, toxic = _dictionaries(texts[1][::2], texts[0][::2])
    others = [some[1::2] or some for some in texts]
    w = _fit(_features(others[0] + others[1], [_compressor(ordinary), _compressor(toxic)]), np.repeat([0.0, 1.0], [len(t) for t in others]))
    # Classes are sampled alike; the constant goes back to their true ratio.
    counts = dict(known.groupBy("toxic").count().collect())
    shift = math.log(counts[1] / counts[0]) - math.log(len(others[1]) / len(others[0]))
    return Model(ordinary, toxic, (w[0] + shift, *w[1:]))


def _scorer(model: Model):
    def start():
        pair, w = [_compressor(model.ordinary), _compressor(model.toxic)], np.array(model.weights)
        return lambda texts: [pa.array(1 / (1 + np.exp(-np.clip(w[0] + _features(texts, pair) @ w[1:], -30, 30))))]

    return start


def score(docs: DataFrame, model: Model, keep: str = "doc_id") -> DataFrame:
    """(doc_id, score) for every whole text: the chance, 0 to 1, that it is toxic. Null counts as empty."""
    return map_texts(docs, "score double", _scorer(model), keep)


def keep_clean(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of `docs`, with all their columns, whose whole text scores below `least`."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model)()
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(t or "").encode() for t in part.column("text").to_pylist()]
                yield part.filter(pc.less(scores(texts)[0], least))

    return batched(docs).mapInArrow(run, docs.schema).select(*names)
