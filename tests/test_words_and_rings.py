"""Distinctive words and rings of copied reviews against SQL and plain recounts."""

import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from recordsmith.operators import rings, words
from recordsmith.plans import history, live
from recordsmith.session import work_dir
from tests.oracle import assert_same


def test_words_match_sql(spark, both_scales):
    assert_same(history.often_mentioned_words(spark, both_scales), both_scales, words.OFTEN_MENTIONED_WORDS_SQL)


def test_words_of_made_up_reviews(spark):
    """Repeats, other cases, combining marks, a word that all businesses have, and texts without words."""
    work_dir(spark)
    rows = [("a", "u", "Soup soup SOUP, food"), ("a", "v", "soup-café food"), ("a", "v", "Soup"), ("b", "u", "ÉTÉ été food x2y"), ("c", "u", "42 !"), ("d", "u", None)]
    got = words.distinctive_words(spark.createDataFrame(rows, "business_id string, user_id string, text string"), top=2).collect()
    assert [tuple(r)[:5] for r in sorted(got)] == [("a", 1, "soup", 2, 1), ("a", 2, "café", 1, 1), ("b", 1, "x", 1, 1), ("b", 2, "y", 1, 1)]


def rings_in_python(reviews, shortest):
    users = defaultdict(set)
    for user, text in reviews:
        folded = re.sub(r"\s+", " ", (text or "").strip()).lower()
        if len(folded) >= shortest:
            users[folded].add(user)
    users = {t: u for t, u in users.items() if len(u) > 1}
    groups = []
    for members in users.values():
        touched = [g for g in groups if g & members]
        groups = [g for g in groups if not g & members] + [members.union(*touched)]
    copied = Counter(u for members in users.values() for u in members)
    return {u: (min(g), len(g), copied[u]) for g in groups for u in g}


def test_rings_of_given_reviews(spark, both_scales):
    got = live.copied_review_rings(spark, both_scales).collect()
    loaded = pd.read_parquet(f"{both_scales}/review_history.parquet")[["user_id", "text"]].itertuples(index=False)
    streamed = live.stream_ingest_dedup(spark, both_scales).select("user_id", "text").collect()
    want = rings_in_python([*loaded, *streamed], 50)
    assert {r.user_id: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 0


@pytest.mark.parametrize("case", ["chain", "star", "none"])
def test_rings_of_made_up_reviews(spark, case):
    """A long chain of reviewers in mixed order, one text that all share, and texts that are too short or nobody else's."""
    work_dir(spark)
    if case == "chain":
        order = [f"u{i * 37 % 101}" for i in range(101)]
        rows = [(u, f"text {i // 2 * 2}") for i, u in enumerate(order)] + [(u, f"Text  {(i + 1) // 2 * 2 + 1001} ") for i, u in enumerate(order)]
    elif case == "star":
        rows = [(f"u{i}", " the same\ttext") for i in range(300)] * 2 + [("u7", "own text"), ("v", None)]
    else:
        rows = [("a", "hi"), ("b", "hi"), ("c", "own text"), ("c", "own text"), ("d", None)]
    got = rings.copied_text_rings(spark.createDataFrame(rows, "user_id string, text string"), shortest=5).collect()
    assert {r.user_id: tuple(r)[1:] for r in got} == rings_in_python(rows, 5)
    assert len(got) == {"chain": 101, "star": 300, "none": 0}[case]
