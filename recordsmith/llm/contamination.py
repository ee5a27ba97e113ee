"""Benchmark items inside documents, found by a generalised suffix automaton of the items' words.

The automaton accepts every run of words of any item. A document's words are fed to it one by one; it
keeps the longest run that ends at the current word and occurs in an item. Where that run is as long as a
window, its words are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.work import batched, saved, slices

#: Lower-cases A-Z and turns all other ASCII characters but a-z and digits into spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
WORD, BETWEEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+"), re.compile(rb"[^0-9A-Za-z\x80-\xff]")

#: Words of items in one automaton, which takes some 600 bytes for each. More items take several passes.
AUTOMATON_WORDS = 200_000

#: Bytes whose words are split off at once.
PIECE = 1 << 20

#: Bits of the table of neighbours.
TABLE = 22


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in pieces of about a megabyte: runs of ASCII letters and digits, lower-cased, and all beyond ASCII."""
    begin = 0
    while begin < len(text):
        gap = BETWEEN.search(text, begin + PIECE)
        end = gap.start() if gap else len(text)
        yield text[begin:end].translate(FOLD).split()
        begin = end


class Automaton:
    """States stand for runs of words with the same ends in the items; `shorter` leads to the next shorter runs."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window, self.ids = window, {}
        self.next, self.shorter, self.length = [{}], [-1], [0]
        ends, self.whole = [], {}
        for item, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self._extend(state, self.ids.setdefault(word, len(self.ids) + 1))
                if at >= window:
                    ends.append((state, item))
            if 0 < len(words) < window:
                self.whole.setdefault(state, set()).add(item)
        # The shortest match of each state with a window at its end, and the state that holds that window.
        self.alert, self.holds, self.items = [1 << 60] * len(self.next), [0] * len(self.next), {}
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up, size = self.shorter[state], self.length[state]
            if self.length[up] >= window:
                self.alert[state], self.holds[state] = 0, self.holds[up]
            else:
                self.holds[state] = state if size >= window or state in self.whole else self.holds[up]
                self.alert[state] = 0 if self.holds[up] else min(size, window) if self.holds[state] else 1 << 60
        for state, item in ends:
            self.items.setdefault(self.holds[state], set()).add(item)
        self.least = min([window, *(self.length[s] for s in self.whole)])
        self.neighbours = np.zeros(1 << TABLE, bool)
        for _, words in items:
            ids = np.array([self.ids[w] for w in words], np.uint64)
            self.neighbours[self._slot(ids)] = True

    def _state(self, length: int, following: dict[int, int], shorter: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.shorter.append(shorter)
        return len(self.next) - 1

    def _split(self, state: int, word: int, found: int) -> int:
        """A state of its own for those runs of `found` that are one word longer than `state`'s, or shorter."""
        new = self._state(self.length[state] + 1, dict(self.next[found]), self.shorter[found])
        self.shorter[found] = new
        while state >= 0 and self.next[state].get(word) == found:
            self.next[state][word] = new
            state = self.shorter[state]
        return new

    def _extend(self, state: int, word: int) -> int:
        """The state of an item's words up to `word`, given that of the words before."""
        found = self.next[state].get(word)
        if found is not None:
            return found if self.length[found] == self.length[state] + 1 else self._split(state, word, found)
        new = self._state(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            found = self.next[state][word]
            self.shorter[new] = found if self.length[found] == self.length[state] + 1 else self._split(state, word, found)
        return new

    @staticmethod
    def _slot(ids: np.ndarray) -> np.ndarray:
        return (ids[:-1] * np.uint64(0x9E3779B97F4A7C15) + ids[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - TABLE)

    def number(self, text: bytes) -> np.ndarray:
        """The items' number of each word, 0 for words that no item has."""
        found = [np.fromiter(map(self.ids.get, words, repeat(0)), np.uint32, len(words)) for words in pieces(text)]
        return np.concatenate(found) if found else np.zeros(0, np.uint32)

    def stretches(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs that may hold a window, as each two neighbours are neighbours in some item; elsewhere no match has two words."""
        known = ids > 0
        if self.least > 1:
            known = known[:-1] & known[1:] & self.neighbours[self._slot(ids.astype(np.uint64))]
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False))
        begins, ends = edges[::2], edges[1::2] + (self.least > 1)
        long = ends - begins >= self.least
        return zip(begins[long].tolist(), ends[long].tolist())

    def read(self, ids: list[int], at: int, hit: np.ndarray) -> set[str]:
        """Marks hit words of a stretch that begins at word `at`; returns the items they come from."""
        following, shorter, length, alert = self.next, self.shorter, self.length, self.alert
        state = match = 0
        seen, items = set(), set()
        for end, word in enumerate(ids, at + 1):
            while word not in following[state]:
                state = shorter[state]
                match = length[state]
            state = following[state][word]
            match += 1
            if match >= alert[state]:
                if match >= self.window:
                    hit[end - match : end] = True
                    seen.add(self.holds[state])
                else:
                    held = self.holds[state] if match == length[state] else self.holds[shorter[state]]
                    hit[end - length[held] : end] = True
                    seen.add(held)
        for state in seen:
            items |= self.items.get(state, set())
            while state > 0:  # whole items that end there too
                items |= self.whole.get(state, set())
                state = shorter[state]
        return items


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Bytes of the hit stretches, from the first byte of a word to the last byte of another."""
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
    wanted, found = {*edges[::2], *(e - 1 for e in edges[1::2])}, {}
    for i, word in enumerate(WORD.finditer(text)):
        if i in wanted:
            found[i] = word.span()
    return [{"begin": found[a][0], "end": found[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


def _search(items: list[tuple[str, bytes]], window: int, final: bool, names: list[str]):
    """Adds the hits of one automaton to what earlier ones found; the last pass turns them into spans."""

    columns = ["doc", "text", "items", *(["n_words", "n_hit", "spans"] if final else ["hits"])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton([(item, [w for part in pieces(text) for w in part]) for item, text in items], window)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                numbers = [automaton.number(t) for t in texts]
                begins = np.cumsum([0, *(len(n) + 1 for n in numbers)])
                ids = np.concatenate([x for n in numbers for x in (n, np.zeros(1, np.uint32))])  # a 0 keeps texts apart
                hit, found = np.zeros(len(ids), bool), [set(i) for i in part.column("items").to_pylist()]
                for begin, end in automaton.stretches(ids):
                    found[np.searchsorted(begins, begin, "right") - 1] |= automaton.read(ids[begin:end].tolist(), begin, hit)
                hits = []
                for i, (n, before) in enumerate(zip(numbers, part.column("hits").to_pylist())):
                    own = hit[begins[i] : begins[i] + len(n)]
                    hits.append(own | np.unpackbits(np.frombuffer(before, np.uint8), count=len(n)).astype(bool) if before else own)
                made = [part.column("doc"), part.column("text"), pa.array([sorted(f) for f in found], pa.list_(pa.string()))]
                if final:
                    spans = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
                    made += [pa.array([len(n) for n in numbers], pa.int64()), pa.array([int(h.sum()) for h in hits], pa.int64()),
                             pa.array([_spans(t, h) if h.any() else [] for t, h in zip(texts, hits)], spans)]
                else:
                    made.append(pa.array([np.packbits(h).tobytes() if h.any() else None for h in hits], pa.binary()))
                yield pa.RecordBatch.from_arrays([m for m, name in zip(made, columns) if name in names], names=names)

    return run


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, keep_text: bool = False) -> DataFrame:
    """Where documents (doc_id, text) repeat `items` (item_id, text): one row per document.

    A window is any `window` consecutive words of an item, or all words of a shorter one. Returns doc_id,
    items (sorted ids, as text, of items with a window in the document), n_words, n_hit (words inside a
    window) and spans (begin, end: bytes of the hit stretches), and the text as bytes if asked. Null texts
    are empty and have no words. Items without words are found nowhere; equal ids count as one item, and a
    null id as an empty one. No items hit nothing. Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    parts = saved(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), text.alias("text")), "items")
    # A word takes two bytes at least, with the gap behind it.
    passes = max(1, -(-(parts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (2 * AUTOMATON_WORDS)))
    found = docs.select(F.col("doc_id").alias("doc"), text.alias("text"), F.array().cast("array<string>").alias("items"), F.lit(None).cast("binary").alias("hits"))
    kind = dict(found.dtypes)["doc"]
    for i in range(passes):
        final = i == passes - 1
        chosen = parts.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()
        shape = {"doc": kind, "text": "binary", "items": "array<string>"}
        shape |= {"n_words": "long", "n_hit": "long", "spans": "array<struct<begin:long,end:long>>"} if final else {"hits": "binary"}
        if final and not keep_text:
            del shape["text"]
        searched = _search([(r.item, bytes(r.text)) for r in chosen], window, final, list(shape))
        found = batched(found).mapInArrow(searched, ", ".join(f"{c} {t}" for c, t in shape.items()))
        if not final:
            found = saved(found, "hits")
    return found.withColumnRenamed("doc", "doc_id")


def without_spans(text: str | Column, spans: str | Column) -> Column:
    """A text (UTF-8 bytes) without the bytes of `spans`."""
    data, spans = [F.col(c) if isinstance(c, str) else c for c in (text, spans)]
    begins = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["begin"], F.array(F.octet_length(data).cast("long")))
    return F.array_join(F.zip_with(begins, ends, lambda a, b: F.substr(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string")), "")


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """(doc_id, text) of documents with at most a share `most` of their words hit, without the hit stretches."""
    found = find_items(docs, items, window, keep_text=True)
    return found.where(F.col("n_hit") <= most * F.col("n_words")).select("doc_id", without_spans("text", "spans").alias("text"))
