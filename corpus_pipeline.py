"""From raw documents to training tokens: filter, remove copies, mix sources, encode.

Each stage takes the documents its predecessor kept, as a table written and read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm import exact_duplicates, mixing, queries, simhash, toxicity
from recordsmith.llm.work import saved, take


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that compress no better with the dictionary of toxic language than ordinary ones do."""
    return toxicity.keep_clean(docs, queries.toxicity_model(spark, docs, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the smallest doc_id."""
    return take(docs, exact_duplicates.exact_duplicates(docs).where("kept").withColumn("copies", F.lit(1)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    return take(docs, simhash.near_duplicates(docs, shingle=4, distance=4).where("kept").withColumn("copies", F.lit(1)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated until every source has its share of the words."""
    return take(docs, mixing.mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (little-endian 32-bit numbers) of all documents of the mix, repeats included, with counts and digests."""
    return queries.digests_of_tokens(docs, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep=("ids",))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder; returns what the last one made."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
