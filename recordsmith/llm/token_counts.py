"""Token counts by a broadcast table of frequent words and a cache in each worker."""

from __future__ import annotations

import functools
import json
from collections import Counter
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordsmith.llm.work import map_texts

#: Words in the broadcast table, and words a worker's cache holds beside it.
FREQUENT, CACHED = 1 << 15, 1 << 18

#: Documents looked at to fill the table, and bytes of the longest of them.
SAMPLE_DOCUMENTS, SAMPLE_TEXT = 2000, 1 << 14

#: Longer words are counted each time and never kept.
LONGEST = 64

#: Visible Latin, Cyrillic and Chinese characters that composition leaves alone and whose lower case depends on no neighbour.
PLAIN = "!-~¡-įı-ɏЀ-ҁҊ-ԯ一-鿯"

#: How lower-case vocabularies with word ends cut a word, and all their rules before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": PIECES}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}


@functools.cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ranks(merges: list, suffix: str) -> dict[bytes, int] | None:
    """Merges as ranks of byte strings in which a space stands for the end of a word; None if two merges make the same token."""
    shown = [b for b in range(256) if 33 <= b < 127 or 161 <= b != 173]
    byte = {chr(b): bytes([b]) for b in shown}
    byte.update((chr(256 + i), bytes([b])) for i, b in enumerate(b for b in range(256) if b not in set(shown)))
    tokens = [bytes([b]) for b in range(256)] + [bytes([b, 32]) for b in range(256)]
    for merge in merges:
        token = "".join(merge if isinstance(merge, list) else merge.split(" "))
        tokens.append(b"".join(map(byte.__getitem__, token.removesuffix(suffix))) + b" " * token.endswith(suffix))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return ranks if len(ranks) == len(tokens) else None


@functools.cache
def _plain_lengths(path: str) -> tuple[regex.Pattern, Callable[[str], np.ndarray]] | None:
    """What no plain word has, and a function from lines of one plain word each to their token counts.

    The library takes most of its time to keep track of where each character came from. Counts do not
    need that, so plain words are merged without it. None if the file has other rules than `RULES`.
    """
    with open(path, encoding="utf-8") as file:
        given = json.load(file)
    model, added = given["model"], given["added_tokens"]
    changed = [model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges")] + [t["normalized"] for t in added]
    if {part: given[part] for part in RULES} != RULES or model["type"] != "BPE" or not model["end_of_word_suffix"] or any(changed):
        return None
    ranks = _ranks(model["merges"], model["end_of_word_suffix"])
    if ranks is None:
        return None
    coder = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
    pieces = regex.compile(PIECES)

    def lengths(lines: str) -> np.ndarray:
        ids = coder.encode_to_numpy(pieces.sub(r"\g<0> ", lines.lower()))
        return np.diff(np.flatnonzero(ids == ranks[b"\n"]), prepend=-1) - 1

    return regex.compile("|".join([rf"[^\n{PLAIN}]", *(regex.escape(t["content"]) for t in added)])), lengths


def _lengths(path: str, words: list[bytes]) -> dict[bytes, int]:
    """Token counts of different words without white space, by the library unless they are plain."""
    found, quick = {}, _plain_lengths(path)
    if quick:
        odd, lengths = quick
        plain = [w for w in words if len(w) <= LONGEST]
        lines = b"\n".join([*plain, b""]).decode("utf-8", "replace")
        if odd.search(lines):
            plain = [w for w, line in zip(plain, lines.split("\n")) if not odd.search(line)]
            lines = b"\n".join([*plain, b""]).decode("utf-8")
        if plain:
            found = dict(zip(plain, lengths(lines).tolist()))
    rest = [w for w in words if w not in found]
    if rest:
        coded = _tokenizer(path).encode_batch_fast([w.decode("utf-8", "replace") for w in rest], add_special_tokens=False)
        found.update((w, len(c.ids)) for w, c in zip(rest, coded))
    return found


def frequent_lengths(docs: DataFrame, path: str) -> dict[bytes, int]:
    """Token counts of the most frequent words of a few documents.

    The table only saves time: a word that it lacks is encoded where it is met. Reads just enough of
    the table to fill the sample, and shuffles nothing.
    """
    seen: Counter = Counter()
    for (text,) in docs.where(F.octet_length("text") <= SAMPLE_TEXT).select(F.col("text").cast("binary")).take(SAMPLE_DOCUMENTS):
        seen.update(w for w in bytes(text).split() if len(w) <= LONGEST)
    return _lengths(path, [w for w, _ in seen.most_common(FREQUENT)])


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text (null: empty) under a tokenizer file.

    The tokenizer must treat white space as a border between words and drop it, as those with word
    ends do: a text then has the tokens of its words, each encoded once. Special strings in a text
    count as the library has them by default; nothing is added, truncated or padded. `path` must
    exist on every worker. Other columns are not read.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, path))

    def start():
        known = dict(frequent.value)

        def count(texts: list[bytes]) -> list[int]:
            nonlocal known
            words = [text.split() for text in texts]
            new = list(set(chain.from_iterable(words)).difference(known))
            if new:
                known.update(_lengths(path, new))
            totals = [sum(map(known.__getitem__, w)) for w in words]
            if len(known) > FREQUENT + CACHED:
                known = dict(frequent.value)
            else:
                for word in new:
                    if len(word) > LONGEST:
                        del known[word]
            return totals

        return lambda texts: [pa.array(map(len, texts), pa.int64()), pa.array(count(texts), pa.int64())]

    return map_texts(docs, "n_bytes long, n_tokens long", start)
