"""A log of the files that feeds have taken. It also decides which loads readers see.

Each landed file is a load of its own, named after the file, in the feed's typed table and in its error
table. An entry of the log appears at once or not at all and counts for both tables, so readers never see
half of a load or of its withdrawal. Entries are only added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.sources import tables

LOADED, RESEND, UNDONE = "loaded", "resend", "undone"

SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("source_file", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("resend_of", T.StringType()), *[T.StructField(c, T.LongType()) for c in ("lines", "loaded_rows", "error_rows")]])


def load_of(source_file: Column) -> Column:
    """The load id of a file; the same in every run, so that a repeated load replaces itself."""
    return F.md5(source_file.cast("binary"))


def entries(spark: SparkSession, log: str, feed: str) -> DataFrame:
    """All entries of one feed, none if there is no log yet."""
    tables.provision(spark, log, SCHEMA)
    return tables.read_table(spark, log, SCHEMA.fieldNames(), SCHEMA).where(F.col("feed") == feed)


def write(files: DataFrame, log: str) -> None:
    """Add entries, all of them at once: one file of one new partition."""
    tables.append(files.select(*SCHEMA.fieldNames()).repartition(1), log)


def undo(spark: SparkSession, log: str, feed: str, source_file: str) -> None:
    """Take a loaded file back out of its feed's tables. The file stays in the log, so no later run takes it again."""
    of_file = entries(spark, log, feed).where(F.col("source_file") == source_file)
    if {r.status for r in of_file.select("status").distinct().collect()} == {LOADED}:
        write(of_file.withColumn("status", F.lit(UNDONE)), log)


def visible(rows: DataFrame, log: str, feed: str) -> DataFrame:
    """Rows of a feed's table (with ``load_id``) whose loads are complete and not undone."""
    state = entries(rows.sparkSession, log, feed).groupBy("source_file").agg(F.collect_set("status").alias("states"))
    loads = state.where(F.col("states") == F.array(F.lit(LOADED))).select(load_of(F.col("source_file")).alias(tables.LOAD_COLUMN))
    return rows.join(loads, tables.LOAD_COLUMN, "left_semi")
