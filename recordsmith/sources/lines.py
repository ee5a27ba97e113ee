"""Landed files read as raw lines: (source_file, line_no, value).

Lines are split on line feeds only, so a carriage return stays in the line (JSON treats it as
white space). Line numbers are exact and 1-based per file without sorting any file: every file
split is read as a contiguous run of lines, so a line's number is its position within its split
plus the number of lines in the earlier splits of the same file. The split sizes are a small
table (one row per split), and only that table is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw lines of text files with their file path and 1-based line number."""
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__row"),
        "value",
    )
    splits = raw.groupBy("source_file", "__split").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    earlier = Window.partitionBy("source_file").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", "__split", "__first",
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    return raw.join(offsets, ["source_file", "__split"]).select(
        "source_file",
        (F.col("__offset") + F.col("__row") - F.col("__first") + 1).alias("line_no"),
        "value",
    )
