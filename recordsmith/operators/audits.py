"""Reconciling loads: what became of each line, as the written tables tell it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_loads(lines: DataFrame, loaded: DataFrame, errors: DataFrame) -> DataFrame:
    """Per file and error code, the lines that landed and those that got lost or landed twice.

    ``lines`` (source_file, line_no) came in; ``loaded`` and ``errors`` are rows of the written tables with the
    same columns and ``load_id``, errors with their ``error_code``. A file without errors has one row without a code.
    """
    place = ["source_file", "line_no"]
    none = F.lit(None).cast("string").alias("load_id")
    every = lines.select(*place, none, F.lit(1).alias("line"), F.lit(0).alias("valid"), F.lit(0).alias("error")).unionByName(
        loaded.select(*place, "load_id", F.lit(0).alias("line"), F.lit(1).alias("valid"), F.lit(0).alias("error"))).unionByName(
        errors.select(*place, "load_id", F.lit(0).alias("line"), F.lit(0).alias("valid"), F.lit(1).alias("error")))
    per_line = every.groupBy(*place).agg(
        F.max("load_id").alias("load_id"), F.sum("line").alias("lines"), F.sum("valid").alias("valid"), (F.sum("valid") + F.sum("error")).alias("found"))
    per_file = per_line.groupBy("source_file").agg(
        F.max("load_id").alias("load_id"), F.sum("lines").alias("lines"), F.sum("valid").alias("loaded_rows"),
        F.count_if((F.col("lines") > 0) & (F.col("found") == 0)).alias("missing_lines"), F.count_if(F.col("found") > 1).alias("repeated_lines"))
    codes = errors.groupBy("source_file", "error_code").agg(F.count(F.lit(1)).alias("error_rows"))
    return per_file.join(codes, "source_file", "left").select(
        "source_file", "error_code", "load_id", F.coalesce("error_rows", F.lit(0)).alias("error_rows"), "lines", "loaded_rows", "missing_lines", "repeated_lines")
