"""The corpus operators applied to the corpus tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm import (
    byte_pairs, contamination, exact_duplicates, language, mixing, repeated_spans, reputation, simhash, token_counts, toxicity, vectors)
from recordsmith.sources.tables import read_input


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, from its id alone, so that it never changes."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.Model:
    """Learnt from four of five labelled documents; the rest measure it."""
    return toxicity.train(docs, read_input(spark, sf_dir, "labels").where(fold(5) != 0))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chance that each document is toxic, and whether it was held out of training."""
    docs = read_input(spark, sf_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(spark, docs, sf_dir))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with exactly the same text; the newest (largest doc_id) of each group stays."""
    return exact_duplicates.exact_duplicates(read_input(spark, sf_dir, "documents"), keep="largest").drop("text_key")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 4-word shingles differ in at most 4 bits."""
    return simhash.near_duplicates(read_input(spark, sf_dir, "documents"), shingle=4, distance=4).drop("text_key")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies of each document in a mix of one and a half times all words, with sources weighed 3, 1, 2."""
    return mixing.mix(read_input(spark, sf_dir, "documents")).drop("text_key", "source")


def digests_of_tokens(docs: DataFrame, rank_file: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token count of each document, and digests of its ids and of the bytes they decode to; `keep` may name ids and bytes."""
    coded = byte_pairs.decode(byte_pairs.encode(docs, rank_file), rank_file)
    return coded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"), *keep)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary and decoded again."""
    return digests_of_tokens(read_input(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings with the same label and a cosine of at least 0.98, in groups."""
    return vectors.near_vectors(read_input(spark, sf_dir, "embeddings"), cosine=0.98)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learnt from two of three documents, and whether it was held out."""
    docs = read_input(spark, sf_dir, "documents")
    found = language.identify(docs, language.train(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def token_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document under a vocabulary with word ends, and whether they exceed a context of 2048."""
    counted = token_counts.count_tokens(read_input(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


#: (verdict, rule) of the URL list.
URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each page allowed or blocked by the URL list, else by how many of its host's pages are noise."""
    return reputation.judge(read_input(spark, sf_dir, "pages"), URL_RULES, reputation.looks_bad("html"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the passages of 50 bytes or more that an earlier one has."""
    return repeated_spans.remove_repeats(read_input(spark, sf_dir, "documents"), length=50)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in ten words running of a benchmark item, and which items those are."""
    found = contamination.find_items(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
