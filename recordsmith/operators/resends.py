"""Files that were sent before: every line of theirs is in one earlier file, under the same number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE = ["line_no", "digest"]


def line_digests(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, digest): all that is needed of a line to find it again in other files."""
    return lines.select("source_file", "line_no", F.unhex(F.sha2("value", 256)).alias("digest"))


def resends(digests: DataFrame) -> DataFrame:
    """(source_file, resend_of) for each file whose lines are all in a single file that sorts before it.

    ``resend_of`` is the first such file. Equal files are found by a digest of the whole file. Of each set of
    them the first is compared with those files alone that share its rarest line, so that lines which every
    file has, such as empty ones, bring no files together.
    """
    digests = digests.select("source_file", *LINE).distinct()
    content = [F.bit_xor(F.xxhash64(F.lit(salt), *LINE)).alias(f"content{salt}") for salt in (1, 2)]
    files = digests.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), *content)
    same = ["lines", "content1", "content2"]
    firsts = files.groupBy(*same).agg(F.min("source_file").alias("first"))
    lines = digests.join(firsts.select(F.col("first").alias("source_file")), "source_file", "left_semi")

    holders = lines.groupBy(*LINE).agg(F.count(F.lit(1)).alias("holders"))
    rarest = lines.join(holders, LINE).groupBy("source_file").agg(F.min(F.struct("holders", *LINE)).alias("rarest"))
    earlier = lines.withColumnRenamed("source_file", "earlier")
    pairs = (rarest.where("rarest.holders > 1").select("source_file", "rarest.line_no", "rarest.digest")
             .join(earlier, LINE).where("earlier < source_file").select("source_file", "earlier"))
    shared = pairs.join(lines, "source_file").join(earlier, ["earlier", *LINE]).groupBy("source_file", "earlier").agg(F.count(F.lit(1)).alias("lines"))
    within = shared.join(firsts.withColumnRenamed("first", "source_file"), ["source_file", "lines"]).groupBy(
        F.col("source_file").alias("first")).agg(F.min("earlier").alias("larger"))
    found = files.join(firsts, same).join(within, "first", "left")
    before = F.coalesce("larger", F.when(F.col("first") != F.col("source_file"), F.col("first")))
    return found.select("source_file", before.alias("resend_of")).where("resend_of is not null")
