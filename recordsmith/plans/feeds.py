"""Feeds of landed files: take what is new, skip what was sent before, take a delivery back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.operators.current import pick_max
from recordsmith.operators.resends import line_digests, resends
from recordsmith.operators.validate import BATCH, Rules
from recordsmith.plans.ingest import business_fields, review_fields
from recordsmith.plans.jobs import ORIGIN, Destination, batch_ingest
from recordsmith.plans.schema import ERROR_TABLE_SCHEMA, Field, to_struct
from recordsmith.session import run_dir, work_dir
from recordsmith.sources import load_log, tables

DIGESTS = T.StructType([*ORIGIN, T.StructField("digest", T.BinaryType())])


@dataclass(frozen=True)
class Feed:
    """Where a feed's files land (a table of lines, or text files by ``read_lines``), and where they go."""

    name: str
    fields: tuple[Field, ...]
    root: str
    rules: Rules = BATCH
    skips_resends: bool = True

    @property
    def dest(self) -> Destination:
        return Destination(f"{self.root}/{self.name}", f"{self.root}/{self.name}_error")

    @property
    def log(self) -> str:
        return f"{self.root}/log"


def take_new_files(spark: SparkSession, feed: Feed, lines: DataFrame) -> DataFrame:
    """Load the files among ``lines`` (source_file, line_no, value) that the log does not name; returns the feed's log.

    A file whose lines are all in one earlier file is logged as a resend and not loaded, unless the feed takes
    resends too. Each file is a load of
    its own that a repeated run writes over, and the log is written last: a run that fails before leaves nothing
    that readers see, and the next one takes the same files again. Digests of the lines are kept, so that
    later files are compared with earlier ones without reading these again.
    """
    work_dir(spark)
    known = load_log.entries(spark, feed.log, feed.name).select("source_file").distinct()
    new = lines.join(known, "source_file", "left_anti")
    digests = f"{feed.root}/{feed.name}_digests"
    tables.provision(spark, digests, DIGESTS)
    tables.append_loads(line_digests(new).withColumn(tables.LOAD_COLUMN, load_log.load_of(F.col("source_file"))), digests)
    every = tables.read_table(spark, digests, DIGESTS.fieldNames(), DIGESTS)
    files = every.join(known, "source_file", "left_anti").groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    earlier = resends(every) if feed.skips_resends else files.select("source_file", F.lit(None).cast("string").alias("resend_of"))
    found = files.join(earlier, "source_file", "left").checkpoint()

    first_sent = found.where("resend_of is null").select("source_file")
    load = load_log.load_of(F.col("source_file"))
    batch_ingest(spark, new.join(first_sent, "source_file", "left_semi"), feed.fields, feed.dest, feed.rules, load_id=load)
    counted = found.withColumn(tables.LOAD_COLUMN, load)
    for path, schema, name in ((feed.dest.table, T.StructType(ORIGIN), "loaded_rows"), (feed.dest.error_table, ERROR_TABLE_SCHEMA, "error_rows")):
        rows = tables.read_table(spark, path, [tables.LOAD_COLUMN], schema).groupBy(tables.LOAD_COLUMN).agg(F.count(F.lit(1)).alias(name))
        counted = counted.join(rows, tables.LOAD_COLUMN, "left").fillna(0, [name])
    status = F.when(F.col("resend_of").isNull(), load_log.LOADED).otherwise(load_log.RESEND)
    load_log.write(counted.select(F.lit(feed.name).alias("feed"), status.alias("status"), "*"), feed.log)
    return load_log.entries(spark, feed.log, feed.name)


def loaded_rows(spark: SparkSession, feed: Feed) -> DataFrame:
    """The typed table as readers see it: complete loads that nobody has undone, with the line of each row."""
    schema = T.StructType(to_struct(feed.fields).fields + ORIGIN)
    rows = tables.read_table(spark, feed.dest.table, [*schema.fieldNames(), tables.LOAD_COLUMN], schema)
    return load_log.visible(rows, feed.log, feed.name).drop(tables.LOAD_COLUMN)


def error_rows(spark: SparkSession, feed: Feed) -> DataFrame:
    """The error table as readers see it."""
    names = [*ERROR_TABLE_SCHEMA.fieldNames(), tables.LOAD_COLUMN]
    rows = tables.read_table(spark, feed.dest.error_table, names, ERROR_TABLE_SCHEMA)
    return load_log.visible(rows, feed.log, feed.name).drop(tables.LOAD_COLUMN)


def scheduled_file_load(spark: SparkSession, base: str) -> DataFrame:
    """Take all landed business and review files that are new, and return the log: what became of each file."""
    root = run_dir(spark, "feeds")
    business = Feed("business", business_fields(spark, base), root)
    review = Feed("review", review_fields(spark, base), root)
    for feed in (business, review):
        take_new_files(spark, feed, tables.read_input(spark, base, f"{feed.name}_lines"))
    return load_log.entries(spark, business.log, "business").unionByName(load_log.entries(spark, review.log, "review"))


def undo_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Load all landed business files, take the latest one back out, and return what each of its businesses falls back to.

    One row per business with a valid line in that file; without one in any other file, the business is gone
    and its values are null.
    """
    feed = Feed("business", business_fields(spark, base), run_dir(spark, "business_undo"), skips_resends=False)
    take_new_files(spark, feed, tables.read_input(spark, base, "business_lines"))
    latest = load_log.entries(spark, feed.log, feed.name).agg(F.max("source_file")).first()[0]
    undone = loaded_rows(spark, feed).where(F.col("source_file") == F.lit(latest)).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("undone_lines")).checkpoint()
    load_log.undo(spark, feed.log, feed.name, latest)

    place, values = ["source_file", "line_no"], ["name", "city", "stars", "review_count"]
    left = loaded_rows(spark, feed).join(undone, "business_id", "left_semi")
    current = pick_max(left, "business_id", [F.col(c) for c in place], [*place, *values])
    return undone.join(current.withColumnsRenamed({"source_file": "restored_file", "line_no": "restored_line"}), "business_id", "left")
