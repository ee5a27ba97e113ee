"""Encoding against the tokenizer library on whole texts, and the way back."""

import random

import numpy as np
import pytest

from recordsmith.llm.byte_pairs import decode, encode, encoding
from recordsmith.llm.queries import tokenizer_file

ODD = [None, "", " ", "it's  they'll\n\n\n  x", "a" * 5000, " " * 3000 + "b", "​\x1c\x85\xa0 é́ 漢字かな🙂 " * 300, "<|endoftext|> '", "12 345\t\r\n6"]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


def check(docs, ranks, **options):
    library = encoding(ranks)
    given = sorted((str(r.doc_id), library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect())
    got = decode(encode(docs, ranks, **options), ranks).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), bytes(r.bytes)) for r in got) == given


def test_documents(spark, both_scales, ranks):
    docs = spark.read.parquet(f"{both_scales}/documents.parquet")
    check(docs, ranks)
    check(docs, ranks, chunk=2500)


def test_odd_texts_whole_and_in_chunks(spark, ranks):
    """Made-up texts that are hard to cut: no boundary for long, runs of white space, contractions."""
    pick = random.Random(3)
    mixed = ["".join(pick.choice(["'", "'l", "'ll", " ", "  ", "\n", "a", "É", "7", "!", "\x1c"]) for _ in range(9000)) for _ in range(6)]
    docs = spark.createDataFrame([(i // 2, t, b"x") for i, t in enumerate(ODD + mixed)], "doc_id long, text string, ids binary")
    check(docs, ranks)
    check(docs, ranks, chunk=1100)
    assert encode(docs.where("false"), ranks).count() == 0
