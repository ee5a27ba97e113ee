"""Tries of conversations against one built from dictionaries. All turns are made up."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from recordsmith.llm.prefix_trie import prefix_trie

SHAPE = "conv_id long, turn int, role string, text string"


def expected(told: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children, leaves, saved = {}, dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * words
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(told[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children.get(node, 0),
                     leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def rows_of(told):
    return [(c, i, role, text) for c, turns in told.items() for i, (role, text) in enumerate(turns)]


def found(df):
    return sorted(tuple(r) for r in df.collect())


def made_up(seed: int, n: int) -> dict:
    pick = random.Random(seed)
    told = {}
    for c in range(n):
        begin = list(told[pick.choice(list(told))]) if told and pick.random() < 0.7 else []
        begin = begin[: pick.randrange(len(begin) + 1)]
        told[pick.choice([c, -c, c * 10**6])] = begin + [(pick.choice("ua"), " ".join("x" * pick.randrange(1, 3) for _ in range(pick.randrange(4)))) for _ in range(pick.randrange(1, 4))]
    return told


@pytest.mark.parametrize("most", [200_000, 30, 3])
def test_random_conversations(spark, most):
    """Components are taken apart by tasks alone, and by joins down to a few turns."""
    told = made_up(most, 300)
    assert found(prefix_trie(spark.createDataFrame(rows_of(told), SHAPE), most=most)) == expected(told)


def test_long_conversations_and_many_equal_ones(spark):
    told = {1: [("u", f"word {i}") for i in range(9000)]}
    told |= {2: told[1][:8500] + [("a", "other")], 3: told[1][:4096]}
    nodes = found(prefix_trie(spark.createDataFrame(rows_of(told), SHAPE), most=2000))
    assert len(nodes) == 9002 and {n[5] for n in nodes} == {1, 2}
    at = {(n[0], n[1]): n for n in nodes}
    assert at[1, 0][6] == 2 * (4096 * 2 + 4404) and at[1, 4096][6] == 4 + 2 * 4404 and at[1, 8501][6] == 0 and at[2, 8501][2] == 1
    same = {c: [("u", "hello"), ("a", "hi")] for c in range(-5, 20000, 3)}
    assert found(prefix_trie(spark.createDataFrame(rows_of(same), SHAPE))) == expected(same)


def test_odd_rows(spark):
    """Nulls, ties, other columns, conversations without turns, no conversations."""
    rows = [(1, None, "u", "first"), (1, 3, None, None), (1, 3, None, None), (2, 0, "u", "first"), (2, 1, "", ""), (None, 0, "u", "nobody")]
    turns = spark.createDataFrame(rows, SHAPE).withColumns({c: F.lit("x") for c in ("position", "size", "node", "words")})
    told = {1: [("u", "first"), ("", ""), ("", "")], 2: [("u", "first"), ("", "")], -7: []}
    assert found(prefix_trie(turns, spark.createDataFrame([(-7,), (1,), (None,)], "conv_id int"))) == expected(told)
    assert found(prefix_trie(turns.where("false"), spark.createDataFrame([(5,)], "conv_id long"))) == expected({5: []})
    assert found(prefix_trie(turns.where("false"))) == []
