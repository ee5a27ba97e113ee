"""Exact duplicates by merging sorted runs of digests in binomial rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.work import lookup, partitions, saved

#: Runs that meet in one merge.
FAN_IN = 8

#: A text is named by its SHA-256, checked by its length and an independent 64-bit hash.
NAME = ["text_sha256", "n_bytes", "check"]


def digests(docs: DataFrame) -> DataFrame:
    """One narrow row per document: `row` (unique), doc_id and the digest of the whole text (null: empty)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("check"))


def _digit(cell: Column, unit: int) -> Column:
    return F.floor(cell / F.lit(unit)).cast("int") % F.lit(FAN_IN)


def merge_runs(runs: DataFrame, largest: bool) -> DataFrame:
    """One row per text with the document that stays, its group's size, and no more.

    Digest space is cut into FAN_IN ** rounds cells, and so are the runs, by the partition they come
    from. In round r, the FAN_IN runs whose cells agree but for digit r exchange rows, so that digit
    r is then the digest's own. Each round merges equal neighbours of sorted runs, so a text with a
    third of all rows has shrunk to FAN_IN rows at most wherever it is merged next.
    """
    n = partitions(runs)
    rounds = 1
    while FAN_IN**rounds < n:
        rounds += 1
    cells = FAN_IN**rounds
    stays = F.max if largest else F.min
    own = F.pmod(F.col("check"), F.lit(cells)).cast("int")
    merged = runs.select(*NAME, F.struct("doc_id", "row").alias("stay"), F.lit(1).cast("long").alias("group_size"),
                         F.pmod(F.spark_partition_id(), F.lit(cells)).alias("run"))
    for r in range(rounds):
        unit = FAN_IN ** (rounds - 1 - r)
        cell = F.col("run") + (_digit(own, unit) - _digit(F.col("run"), unit)) * F.lit(unit)
        dealt = merged.withColumn("run", cell).repartition(n, "run").sortWithinPartitions("run", *NAME)
        merged = dealt.groupBy("run", *NAME).agg(stays("stay").alias("stay"), F.sum("group_size").alias("group_size"))
    return merged.select(*NAME, F.col("stay.doc_id").alias("keep_id"), F.col("stay.row").alias("keep_row"), "group_size")


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Which documents (doc_id, text) repeat a text, and which one of each group stays.

    Returns one row per document: doc_id, keep_id, group_size, kept, text_sha256, text_key. Texts are
    equal when all their bytes are; null counts as empty. `keep` is "smallest" or "largest" doc_id;
    among rows with that same id one stays. Null ids are smallest. Other columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    runs = saved(digests(docs), "digests")
    groups = saved(merge_runs(runs, keep == "largest"), "texts")
    found = lookup(runs, groups.withColumn("rows", F.col("group_size")), NAME, "rows", F.col("row"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                        "text_sha256", F.col("check").alias("text_key"))
