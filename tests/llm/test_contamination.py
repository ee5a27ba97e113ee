"""Items found in documents, against a search of every window in every document."""

import random
import re

import pytest
from pyspark.sql import functions as F

from recordsmith.llm import contamination


def words(text):
    folded = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(docs, items, window):
    wanted = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1)) if w else []:
            wanted.setdefault(tuple(w[i : i + window]), set()).add(str(item))
    rows = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in wanted}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in wanted:
                    hit |= set(range(i, i + size))
                    found |= wanted[tuple(w[i : i + size])]
        rows.append((str(doc), len(w), len(hit), sorted(found)))
    return sorted(rows)


def found(df):
    return sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in df.collect())


def tables(spark, docs, items):
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("window, letters, seed", [(3, "abc", 1), (4, "ab", 2), (2, "abcdé", 3), (5, "aab", 4)])
def test_random_texts(spark, monkeypatch, window, letters, seed):
    """Few different words, so that windows overlap and short items lie in long ones; also in several passes."""
    pick = random.Random(seed)
    docs = [(i, " ".join(pick.choices(letters, k=pick.randrange(60)))) for i in range(150)]
    items = [(i, ", ".join(pick.choices(letters, k=pick.randrange(window * 2)))) for i in range(2, 14)]
    for some in (items, items[:3], [i for i in items if len(words(i[1])) >= window]):
        assert found(contamination.find_items(*tables(spark, docs, some), window)) == expected(docs, some, window)
    monkeypatch.setattr(contamination, "AUTOMATON_WORDS", 20)
    assert found(contamination.find_items(*tables(spark, docs, items), window)) == expected(docs, items, window)


def test_given_documents(spark, both_scales):
    docs, items = [spark.read.parquet(f"{both_scales}/{t}.parquet") for t in ("documents", "benchmark")]
    got = found(contamination.find_items(docs, items))
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 10)
    assert any(r[2] for r in got)


def test_odd_rows_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(contamination, "PIECE", 50)
    docs = [(1, None), (None, ""), (2, "One TWO three"), (2, "One TWO three"), (3, "x " * 5000 + "one. two--three four" + "y" * 999), (4, "?!")]
    items = [(None, "one two three"), (7, None), (8, "..."), (9, "two three")]
    given, asked = tables(spark, docs, items)
    given = given.withColumns({c: F.lit(1) for c in ("items", "hits", "doc", "n_words")})
    got = {str(r.doc_id): (r.n_words, r.n_hit, r["items"]) for r in contamination.find_items(given, asked).collect()}
    assert got == {"1": (0, 0, []), "None": (0, 0, []), "2": (3, 3, ["", "9"]), "3": (5004, 3, ["", "9"]), "4": (0, 0, [])}
    assert contamination.find_items(given.where("false"), asked).count() == 0
    assert {r.n_hit for r in contamination.find_items(given, asked.where("false")).collect()} == {0}


def test_texts_without_items(spark):
    docs = [(1, "Été: one two, three! Fin."), (2, "one two three"), (3, "clean"), (4, "one two three; one two three; a b c d e f g")]
    rest = contamination.remove_items(*tables(spark, docs, [(1, "one two three")]), window=3, most=0.6).collect()
    assert {r.doc_id: r.text for r in rest} == {1: "Été: ! Fin.", 3: "clean", 4: "; a b c d e f g"}
