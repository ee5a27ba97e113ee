"""Repeated passages by merging Burrows-Wheeler transforms of text shards.

A string of `length` bytes that two documents share has the same least 20-byte hash, its anchor, in
both, and the same bytes before or after it. So text is dealt by anchor: all occurrences of a string
meet in one place, where the transforms of bounded shards are merged, and text that no other document
has with its anchor and the bytes beside it never gets there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.work import SLICE_BYTES, batched, map_texts, partitions, saved

#: Bytes of an anchor. Shorter ones are shared by chance more often, longer ones cut text into more runs.
ANCHOR = 20

#: Bytes of a shard with a transform of its own, and of all strings merged at once.
SHARD, BLOCK = 1 << 16, 1 << 18

#: Odd multiplier of the rolling hash, and a random number for each byte value.
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.random.default_rng(2).integers(0, 1 << 63, 256, np.uint64)

#: Bytes of joined texts in which runs are looked for at once.
PIECE = 1 << 17

#: Runs of one anchor in a batch of texts from which on they are dealt apart.
FREQUENT = 16

#: How a run is dealt: with its anchor; so too, for a frequent anchor; with its text; anywhere, being a copy.
USUAL, HOME, BY_TEXT, COPY = range(4)

#: Runs are shuffled many to a row, in slices of a partition that are looked at one by one.
SLICES = 16

#: `anchor` ends in the hash of what stands before the anchor, `whole` begins with that of what stands after it.
#: The narrow numbers stand between `doc`'s leading zeros and each other's, which compresses well.
RECORD = np.dtype([("anchor", "<u8"), ("whole", "<u8"), ("text_key", "<i8"), ("doc", "<i8"), ("n", ">i4"), ("at", "<i4"), ("early", ">i4"), ("deal", "i1")])
RUN = "anchor long, doc long, text_key long, at int, n int, deal byte, copy boolean"
SPAN = "doc long, text_key long, at int, n int"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * BASE
    return x ^ (x >> np.uint64(29))


def _hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hashes of all strings of `ANCHOR` bytes, by joining hashes of 1, 2, 4, 8 and 16 bytes."""
    hashed, factor, made = BYTES[data], BASE, {}
    for size in (1, 2, 4, 8):
        joined = hashed[:-size] * factor
        joined += hashed[size:]
        made[2 * size] = hashed = joined
        factor = factor * factor
    out = hashed[:-4] * (BASE * BASE * BASE * BASE)
    out += made[4][16:]
    return out


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of begins of `length`-byte strings with one anchor, in joined texts that end at `ends`.

    Returns for each run: anchor, hash of the run's text, hashes of what stands before and after the
    anchor, first begin, number of begins, and how many of them are early. All strings of the early
    begins hold the bytes of the hash before the anchor, all others those of the hash after it. So
    strings can only be equal if that hash is too. A string that has its least hash at several places,
    as periodic text does, counts as early and has 0 for what stands before.
    """
    window, total = length - ANCHOR + 1, len(data) - length + 1
    half = window // 2
    with np.errstate(over="ignore"):
        short = _mixed(_hashes(data))
        rank = (short >> np.uint64(32)).astype(np.uint32)
        least, width = rank, 1
        while width * 2 <= window:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        least = np.minimum(least[:total], least[window - width : window - width + total])
        inside = np.ones(total, bool)
        inside[(ends[:-1, None] - np.arange(1, length)).ravel()] = False
        begins = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])])
        n = np.diff(np.r_[begins, total])
        first, n = begins[inside[begins]], n[inside[begins]]

        forward, backward = (np.lib.stride_tricks.sliding_window_view(r, window) for r in (rank, rank[::-1].copy()))

        def places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The first place of the least hash in strings that begin at `a`, and the last one in those at `b`."""
            return a + forward[a].argmin(1), b + window - 1 - backward[total - 1 - b].argmin(1)

        at, other = places(first, first + n - 1)
        alone = at == other
        if not alone.all():
            size = n[~alone]
            owner = np.repeat(np.arange(len(size)), size)
            each = np.arange(len(owner)) + np.repeat(first[~alone] - np.cumsum(size) + size, size)
            place, other = places(each, each)
            place[place != other] = -1
            begins = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])])
            counts = np.diff(np.r_[begins, len(each)])
            # In periodic text runs are long; no other run has more than `window` begins.
            parts = -(-counts // window)
            cut = window * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
            begins, counts = np.repeat(begins, parts), np.minimum(window, np.repeat(counts, parts) - cut)
            first, n, at = (np.r_[x[alone], y] for x, y in ((first, each[begins] + cut), (n, counts), (at, place[begins])))
        periodic = at < 0
        early = np.where(periodic, n, np.clip(at - half - first + 1, 0, n))
        anchor = np.where(periodic, _mixed(least[first].astype(np.uint64) * BASE), short[at])
        stop = first + n - 1 + length - ANCHOR
        whole = n.astype(np.uint64)
        for step in range(0, window - 1 + length, ANCHOR):
            whole = _mixed(whole * BASE + short[np.minimum(first + step, stop)])
        before = np.where(periodic, 0, rank[np.maximum(at - half, 0)])
        after = rank[np.minimum(at + window - half, len(rank) - 1)]
    return anchor, whole, before, after, first, n, early


def dealing(anchor: np.ndarray, whole: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """How to deal each run of a batch, so that no task gets all runs of a frequent anchor.

    Of such an anchor, a run whose text an earlier document of the batch has is settled as a copy. Of
    the others one goes to the anchor's place, to tell runs from elsewhere that they are not alone.
    """
    deal = np.full(len(anchor), USUAL, np.int8)
    ranked = np.sort(anchor)
    often = np.unique(ranked[FREQUENT - 1 :][ranked[FREQUENT - 1 :] == ranked[: max(0, len(ranked) - FREQUENT + 1)]])
    runs = np.flatnonzero(np.isin(anchor, often))
    if len(runs):
        runs = runs[np.lexsort((doc[runs], whole[runs], anchor[runs]))]
        a, w, d = anchor[runs], whole[runs], doc[runs]
        new_anchor = np.r_[True, a[1:] != a[:-1]]
        new_text = new_anchor | np.r_[True, w[1:] != w[:-1]]
        begins = np.flatnonzero(new_anchor)
        several = (np.minimum.reduceat(d, begins) < np.maximum.reduceat(d, begins))[np.cumsum(new_anchor) - 1]
        copy = d > d[np.flatnonzero(new_text)][np.cumsum(new_text) - 1]
        deal[runs] = np.where(~several, USUAL, np.where(copy, COPY, np.where(new_anchor, HOME, BY_TEXT)))
    return deal


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in groups of about `PIECE` bytes: their numbers, begins and bytes. Longer ones are cut, so that no string is lost."""
    which, begins, parts, size = [], [], [], 0
    for i, text in enumerate(texts):
        for begin in range(0, len(text) - length + 1, PIECE):
            part = text[begin : begin + PIECE + length - 1]
            which.append(i)
            begins.append(begin)
            parts.append(part)
            size += len(part)
            if size >= PIECE:
                yield which, begins, parts
                which, begins, parts, size = [], [], [], 0
    if parts:
        yield which, begins, parts


def _runs(length: int, places: int):
    """All runs of the texts, packed by the place that each is dealt to."""
    low = np.uint64(32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, docs, found = batch.column("text").to_pylist(), batch.column("doc").to_numpy(), []
            keys = np.array([xxhash.xxh64_intdigest(t, 42) - (1 << 63) for t in texts], np.int64)
            for which, begins, parts in _pieces(texts, length):
                ends = np.cumsum([len(p) for p in parts])
                anchor, whole, before, after, first, n, early = anchored_runs(np.frombuffer(b"".join(parts), np.uint8), ends, length)
                part = np.searchsorted(ends, first, "right")
                runs, text = np.empty(len(first), RECORD), np.array(which)[part]
                runs["at"] = first + (np.array(begins) - ends + [len(p) for p in parts])[part]
                runs["doc"], runs["text_key"], runs["n"], runs["early"] = docs[text], keys[text], n, early
                # A run without early begins, or with no others, has more of the hash of its text instead.
                runs["anchor"] = anchor << low | np.where(early > 0, before, whole & np.uint64(0xFFFFFFFF))
                runs["whole"] = np.where(early < n, after, whole & np.uint64(0xFFFFFFFF)) << low | whole >> low
                found.append((runs, anchor, whole))
            if found:
                runs, anchor, whole = (np.concatenate(x) for x in zip(*found))
                runs = runs.astype(RECORD)  # joining changes the order of bytes
                runs["deal"] = dealing(anchor, whole, runs["doc"])
                key = np.select([runs["deal"] <= HOME, runs["deal"] == BY_TEXT], [anchor, whole], (runs["doc"] + runs["at"]).view(np.uint64))
                with np.errstate(over="ignore"):
                    place = (_mixed(key) % np.uint64(places)).astype(np.int32)
                order = np.argsort(place, kind="stable")
                used, begins = np.unique(place[order], return_index=True)
                offsets = pa.py_buffer((np.r_[begins, len(runs)] * RECORD.itemsize).astype(np.int32))
                packed_runs = pa.Array.from_buffers(pa.binary(), len(used), [None, offsets, pa.py_buffer(runs[order])])
                yield pa.RecordBatch.from_arrays([pa.array(used), packed_runs], names=["place", "runs"])

    return run


def _several(runs: np.ndarray) -> pa.RecordBatch:
    """Of all runs dealt to one place, those that other documents may share.

    `copy` marks a run whose whole text an earlier document has: all its strings are repeats. Of the
    other runs, the early and the late begins pass on apart, each with an anchor of its own, when
    several documents have that anchor or it is frequent.
    """
    low, mask = np.uint64(32), np.uint64(0xFFFFFFFF)
    anchor = (runs["anchor"] >> low).astype(np.uint32)
    order = np.argsort(anchor)
    same = anchor[order[1:]] == anchor[order[:-1]]
    runs = runs[order[np.r_[False, same] | np.r_[same, False] | (runs["deal"][order] > USUAL)]]
    runs = runs[np.lexsort((runs["doc"], runs["whole"], runs["anchor"]))]
    anchor, whole, doc, deal = (np.ascontiguousarray(runs[c]) for c in ("anchor", "whole", "doc", "deal"))
    n, early = runs["n"].astype(np.int32), runs["early"].astype(np.int32)
    copy, often = np.zeros(len(runs), bool), np.zeros(len(runs), bool)
    if len(runs):
        new_text = np.r_[True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])]
        copy = (doc > doc[np.flatnonzero(new_text)][np.cumsum(new_text) - 1]) | (deal == COPY)
        new_anchor = np.r_[True, anchor[1:] >> low != anchor[:-1] >> low]
        often = (np.maximum.reduceat(deal, np.flatnonzero(new_anchor)) > USUAL)[np.cumsum(new_anchor) - 1]
    first, last = np.flatnonzero(~copy & (early > 0)), np.flatnonzero(~copy & (early < n))
    run = np.r_[first, last]
    key = np.r_[anchor[first], anchor[last] & ~mask | whole[last] >> low]
    skip, count = np.r_[np.zeros(len(first), np.int32), early[last]], np.r_[early[first], n[last] - early[last]]
    if len(run):
        order = np.lexsort((doc[run], key))
        run, key, skip, count = run[order], key[order], skip[order], count[order]
        new = np.r_[True, key[1:] != key[:-1]]
        begins, own = np.flatnonzero(new), doc[run]
        keep = (np.minimum.reduceat(own, begins) < np.maximum.reduceat(own, begins))[np.cumsum(new) - 1] | often[run]
        run, key, skip, count = run[keep], key[keep], skip[keep], count[keep]
    copies = np.flatnonzero(copy)
    chosen = np.r_[copies, run]
    columns = [np.r_[anchor[copies], key].view(np.int64), doc[chosen], runs["text_key"][chosen], runs["at"][chosen] + np.r_[np.zeros(len(copies), np.int32), skip],
               np.r_[n[copies], count], deal[chosen], np.arange(len(chosen)) < len(copies)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "doc", "text_key", "at", "n", "deal", "copy"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Looks at the runs of one place after another; rows are sorted by place."""
    held, at = [], None
    for batch in batches:
        for place, runs in zip(batch.column("place").to_pylist(), batch.column("runs").to_pylist()):
            if place != at and held:
                yield _several(np.frombuffer(b"".join(held), RECORD))
                held = []
            at = place
            held.append(runs)
    if held:
        yield _several(np.frombuffer(b"".join(held), RECORD))


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of all rotations of a text (below 2 MB) by their first `depth` symbols or more, and the four symbols before each."""
    # Eight symbols make the first key; each round then joins the ranks, of 21 bits, of three neighbouring stretches.
    keys, known = text.astype(np.uint64), 1
    while known < 8:
        keys, known = keys << np.uint64(8 * known) | np.roll(keys, -known), known * 2
    four = np.roll(keys >> np.uint64(32), 4).astype(np.uint32)
    while True:
        order = np.argsort(keys)
        ranked = keys[order]
        new = np.r_[False, ranked[1:] != ranked[:-1]]
        if known >= depth or new.sum() == len(text) - 1:
            break
        rank = np.empty_like(keys)
        rank[order] = np.cumsum(new).astype(np.uint64)
        keys, known = rank << np.uint64(42) | np.roll(rank, -known) << np.uint64(21) | np.roll(rank, -2 * known), known * 3
    return order, four[order]


def _numbered(symbols: np.ndarray) -> np.ndarray | None:
    """The rank of each item among the distinct ones, if 16 bits can hold it."""
    order = np.argsort(symbols)
    ranked = symbols[order]
    rank = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]], dtype=np.int32)
    if rank[-1] > 0xFFFF:
        return None
    out = np.empty(len(symbols), np.uint16)
    out[order] = rank
    return out


def interleave(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms by refining how they interleave: the shard of each merged suffix, and its interval.

    Before a round the suffixes are merged by their first h symbols. Putting the four symbols that precede
    each suffix before it, which a stable sort of the merged transform does, merges them by h + 4. Rounds
    take one or two symbols to make up `depth`, and where the shards hold too many different fours for the
    sort's 16 bits. Suffixes in one interval at the end have `depth` symbols in common. No suffix is
    compared with another.
    """
    before, cuts = np.concatenate(shards), np.cumsum([len(s) for s in shards])[:-1]
    two, four = before.astype(np.uint16), _numbered(before)
    most = 2 if four is None else 4
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s) for s in shards])
    interval, intervals, left = np.zeros(len(source), np.int32), 1, depth
    while left:
        step = most if left % most == 0 else min(2, left % most)
        merged = np.empty(len(source), np.uint16)
        for i, shard in enumerate(np.split(four if step == 4 else two if step == 2 else two & 0xFF, cuts)):
            merged[np.flatnonzero(source == i)] = shard
        order = np.argsort(merged, kind="stable")
        source, merged, interval = source[order], merged[order], interval[order]
        new = (merged[1:] != merged[:-1]) | (interval[1:] != interval[:-1])
        interval = np.zeros(len(source), np.int32)
        np.cumsum(new, out=interval[1:])
        if interval[-1] + 1 == intervals:
            break
        intervals, left = int(interval[-1]) + 1, left - step
    return source, interval


def repeats(strings: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of `length`-byte substrings that a string of an earlier document has too: string, first begin in it, number."""
    sizes = np.array([len(s) for s in strings])
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(strings), np.uint8)
    inside = np.ones(len(text), bool)
    inside[begins + sizes] = False
    text[inside] = np.frombuffer(b"".join(strings), np.uint8) + 1  # UTF-8 has no byte 255; 0 ends a string
    owner = np.repeat(np.arange(len(strings)), sizes + 1)
    cuts = begins[np.searchsorted(begins, np.arange(0, len(text), max(SHARD, len(text) // 200)))[1:].clip(max=len(begins) - 1)]
    edges = np.unique(np.r_[0, cuts, len(text)])
    made = [transform(text[a:b], length) for a, b in zip(edges[:-1], edges[1:])]
    source, interval = interleave([symbols for _, symbols in made], length)
    suffix = np.empty(len(text), np.int64)
    for i, (order, _) in enumerate(made):
        suffix[source == i] = order + edges[i]
    full = suffix + length <= (begins + sizes)[owner[suffix]]
    suffix, interval = suffix[full], interval[full]
    earlier = np.zeros(len(text), bool)
    if len(suffix):
        own = docs[owner[suffix]]
        starts = np.flatnonzero(np.r_[True, interval[1:] != interval[:-1]])
        least = np.repeat(np.minimum.reduceat(own, starts), np.diff(np.r_[starts, len(own)]))
        earlier[suffix] = least < own
    # No run goes on into the next string, as no substring begins at the last bytes of one.
    edges = np.flatnonzero(np.diff(np.r_[False, earlier, False]))
    first = edges[::2]
    return owner[first], first - begins[owner[first]], edges[1::2] - first


def _with_runs(batch: pa.RecordBatch, *fields: str) -> Iterator[tuple]:
    """For each row its number and, from its list `runs` (null: empty), the values of each field."""
    runs = batch.column("runs")
    ends = np.cumsum(runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
    values = runs.flatten()
    columns = [values.field(f).to_numpy(zero_copy_only=False).tolist() for f in fields]
    for i, (begin, end) in enumerate(zip([0, *ends], ends)):
        yield i, *(c[begin:end] for c in columns)


def _strings(length: int):
    """Cut the texts of open runs out of their documents; a text that a document repeats comes once, with all its places."""
    kinds = {"anchor": pa.int64(), "heavy": pa.bool_(), "doc": pa.int64(), "text_key": pa.int64(), "at": pa.list_(pa.int32()), "string": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=list(kinds))

        for batch in batches:
            docs, keys, texts = (batch.column(c).to_pylist() for c in ("doc", "text_key", "packed"))
            rows, size = [], 0
            for i, *runs in _with_runs(batch, "anchor", "heavy", "at", "n"):
                text, places = unpack.decompress(texts[i]), {}
                for anchor, heavy, at, n in zip(*runs):
                    places.setdefault((anchor, heavy, text[at : at + n + length - 1]), []).append(at)
                for (anchor, heavy, string), found in places.items():
                    rows.append((anchor, heavy, docs[i], keys[i], found, string))
                    size += len(string)
                if size > SLICE_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return run


def _merge(length: int):
    """Repeated strings among rows sorted by anchor; rows of a heavy anchor, or of one beyond `BLOCK` bytes, come back whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))], names=["doc", "text_key", "at", "n", "string"])

        def settled(rows: list[tuple]) -> pa.RecordBatch:
            out = []
            if len(rows) > 1:
                for i, begin, n in zip(*(x.tolist() for x in repeats([r[-1] for r in rows], np.array([r[2] for r in rows]), length))):
                    _, _, doc, key, places, _ = rows[i]
                    out += [(doc, key, at + begin, n, None) for at in places]
            return batch_of(out)

        def whole(rows: list[tuple]) -> pa.RecordBatch:
            return batch_of([(doc, key, at, 0, string) for _, _, doc, key, places, string in rows for at in places])

        # `done` holds whole groups to be merged together, `group` the rows of the anchor being read.
        done, group, anchor, size, group_size, large = [], [], None, 0, 0, False
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "heavy", "doc", "text_key", "at", "string"))):
                if row[0] != anchor:
                    if large:
                        yield whole(group)
                    elif len(group) > 1:
                        done, size = done + group, size + group_size
                    anchor, group, group_size, large = row[0], [], 0, row[1]
                    if size > BLOCK:
                        yield settled(done)
                        done, size = [], 0
                group.append(row)
                group_size += len(row[-1])
                if group_size > BLOCK:
                    yield whole(group)
                    group, group_size, large = [], 0, True
        if large:
            yield whole(group)
            group = []
        yield settled(done + group)

    return run


def _strip(length: int):
    """Digest of what is left of each text without its repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            rows, ids, texts = [], batch.column("doc_id").to_pylist(), batch.column("packed").to_pylist()
            for i, begins, counts in _with_runs(batch, "at", "n"):
                text, end, kept, spans = unpack.decompress(texts[i]), 0, [], 0
                for at, n in sorted(zip(begins, counts)):
                    stop = at + n + length - 1
                    if at > end or not spans:
                        kept.append(text[end:at])
                        spans += 1
                    end = max(end, stop)
                kept.append(text[end:])
                left = b"".join(kept)
                rows.append({"doc_id": ids[i], "n_bytes": len(text), "n_removed": len(text) - len(left), "n_spans": spans, "kept_sha256": hashlib.sha256(left).hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    return run


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """(doc, text_key, at, n): n begins from `at` on of strings that also begin in an earlier document."""
    n = partitions(docs)
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc")
    texts = docs.where(F.octet_length("text") >= length).select(order, F.col("text").cast("binary").alias("text"))
    runs = batched(texts).mapInArrow(_runs(length, n * SLICES), "place int, runs binary")
    dealt = runs.repartitionById(n, F.expr(f"cast(place div {SLICES} as int)")).sortWithinPartitions("place")
    shared = saved(batched(dealt).mapInArrow(_shared, RUN), "shared")
    # Of equal texts only the earliest is compared with other texts of its anchor.
    left = shared.where("not copy")
    # An anchor is heavy with over a thousandth of these runs, so there are below a thousand, if they are too long to merge at once.
    often = left.where(f"deal > {USUAL}").groupBy("anchor").agg(F.count("*").alias("runs"), F.sum(F.col("n") + length - 1).alias("bytes"))
    heavy = often.where((F.col("bytes") > BLOCK) & (F.col("runs") * 1000 > left.agg(F.count("*")).scalar())).select("anchor", F.lit(True).alias("heavy"))
    marked = left.join(F.broadcast(heavy), "anchor", "left").withColumn("heavy", F.coalesce("heavy", F.lit(False)))
    open_runs = marked.groupBy("doc", "text_key").agg(F.collect_list(F.struct("anchor", "heavy", "at", "n")).alias("runs"))
    found = open_runs.join(packed(docs).drop("doc_id").dropDuplicates(["doc", "text_key"]), ["doc", "text_key"])
    strings = batched(found).mapInArrow(_strings(length), "anchor long, heavy boolean, doc long, text_key long, at array<int>, string binary")
    place = F.when(F.col("heavy"), F.xxhash64("doc", "at")).otherwise(F.col("anchor"))
    merged = batched(strings.repartition(n, place).sortWithinPartitions("anchor")).mapInArrow(_merge(length), f"{SPAN}, string binary")
    merged = saved(merged, "merged")
    # An anchor with very many different texts: its strings are dealt again one by one.
    single = merged.where("string is not null").withColumn("i", F.explode(F.sequence(F.lit(0), F.octet_length("string") - length)))
    single = single.select("doc", "text_key", (F.col("at") + F.col("i")).alias("at"), F.lit(1).alias("n"), F.substring("string", F.col("i") + 1, F.lit(length)).alias("string"))
    least = single.groupBy("string").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    # Saved, so that Spark can split the rows of a very common string in the join.
    least = saved(least.select(F.col("string").alias("common"), "first"), "least")
    again = single.join(least, (F.col("string") == F.col("common")) & (F.col("first") < F.col("doc"))).select("doc", "text_key", "at", "n")
    return shared.where("copy").select("doc", "text_key", "at", "n").unionByName(merged.where("string is null").drop("string")).unionByName(again)


def packed(docs: DataFrame) -> DataFrame:
    """(doc_id, doc, text_key, packed): texts compressed, as they are shuffled."""

    def start():
        pack = zstandard.ZstdCompressor(level=3)
        return lambda texts: [[xxhash.xxh64_intdigest(t, 42) - (1 << 63) for t in texts], [pack.compress(t) for t in texts]]

    out = map_texts(docs, "text_key long, packed binary", start)
    return out.withColumn("doc", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Take out of each document (doc_id, text) all bytes of strings that begin in an earlier document too.

    Strings have `length` bytes of UTF-8, lie within a document and are judged on the texts as given;
    "earlier" is a smaller doc_id, null being largest. Returns one row per document: doc_id, n_bytes,
    n_removed, n_spans (maximal runs taken out), kept_sha256 (of the bytes left, joined). Null texts
    count as empty. Rows with one id do not take text from each other. Other columns are not read.
    """
    spans = repeated_runs(docs, length).groupBy("doc", "text_key").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    whole = packed(docs).join(spans, ["doc", "text_key"], "left").select("doc_id", "packed", "runs")
    return batched(whole).mapInArrow(_strip(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
