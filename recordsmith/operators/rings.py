"""Reviewers connected by posting the same texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.functions.coerce import strip_ws_col


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node of ``links`` (a, b); the root is the smallest node of its group.

    By turns every node hands its greater, then its smaller neighbours to the smallest one that it knows,
    until each node is linked to its root alone. The number of links never grows, long chains shrink fast,
    and nothing but a checksum of the links reaches the driver. Each round is cut off by a checkpoint.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    checksum = [F.count(F.lit(1)), *[F.bit_xor(F.xxhash64(F.lit(salt), "a", "b")) for salt in (1, 2)]]
    before, now = None, links.agg(*checksum).first()
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = moved.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        before, now = now, links.agg(*checksum).first()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.toDF("node", "root").unionByName(roots)


def folded(text: Column) -> Column:
    """Text as copies are compared: outer white space removed, inner runs reduced to one space, lower case."""
    return F.lower(F.regexp_replace(strip_ws_col(text), r"(?U)\s+", " "))


def copied_text_rings(reviews: DataFrame, shortest: int) -> DataFrame:
    """Rings of reviewers who share texts of at least ``shortest`` characters, from (user_id, text).

    One row per reviewer with a text that another one has too: the smallest user_id of the ring, its size, and
    the reviewer's number of such texts. All users of a text are linked to the smallest of them, so a text
    with many users makes as many links, not all their pairs. Digests stand for the texts in all shuffles.
    """
    texts = reviews.select("user_id", folded(F.col("text")).alias("text")).where(F.length("text") >= shortest)
    uses = texts.select("user_id", F.unhex(F.sha2("text", 256)).alias("digest")).distinct().checkpoint()
    shared = uses.groupBy("digest").agg(F.count(F.lit(1)).alias("users"), F.min("user_id").alias("first")).where("users > 1")
    copies = uses.join(shared, "digest").checkpoint()
    rings = connected(copies.select(F.col("user_id").alias("a"), F.col("first").alias("b")))
    sizes = rings.groupBy("root").agg(F.count(F.lit(1)).alias("ring_size"))
    copied = copies.groupBy("user_id").agg(F.count(F.lit(1)).alias("copied_texts"))
    return copied.join(rings.withColumnRenamed("node", "user_id"), "user_id").join(sizes, "root").select(
        "user_id", F.col("root").alias("ring_id"), "ring_size", "copied_texts")
