"""Jobs over whole deliveries: replays, wider schemas, version histories, audits and rebuilds.

Each function takes a Spark session and the folder holding the input tables, writes its tables under a
fresh folder inside the session's shared working folder, and returns what these tables then say.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.functions.coerce import BATCH_DATETIME_TEXT
from recordsmith.operators.audits import audit_loads
from recordsmith.operators.current import pick_max
from recordsmith.operators.validate import BATCH, STREAM, conform, error_table_rows
from recordsmith.operators.versions import extend_history, read_history
from recordsmith.plans import recovery
from recordsmith.plans.ingest import business_fields, review_fields
from recordsmith.plans.jobs import ORIGIN, Destination, accepted, batch_ingest, rejected, staged
from recordsmith.plans.live import drained_reviews
from recordsmith.plans.schema import ERROR_TABLE_SCHEMA, Field, check_wider, to_struct, with_added
from recordsmith.session import prepare, run_dir
from recordsmith.sources import releases, tables
from recordsmith.streaming.ingest import validated_messages

#: Stream rules mended to take every date that landed files may have, such as one with a T.
MENDED = replace(STREAM, name="stream with dates of files", datetime_text=BATCH_DATETIME_TEXT)


def replay_rejected_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Drain the topic, then load those of its rejected reviews that pass under mended date rules.

    One row per rejected message: whether it was recovered, with its values, or else why it still fails.
    """
    dest = drained_reviews(spark, base, "review_replay")
    found = recovery.replay(spark, review_fields(spark, base), dest, MENDED)
    values = [F.col(f"record.{c}").alias(c) for c in ("review_id", "user_id", "business_id", "stars", "date")]
    return found.select("message_id", "recovered", "error_code", "field_path", *values)


def extend_business_schema(spark: SparkSession, base: str) -> DataFrame:
    """Load a delivery with two more fields into the loaded business table, whose rows stay as they are.

    Old files are not rewritten; read under the wider schema, they have nulls for the new fields.
    """
    fields = business_fields(spark, base)
    wider = with_added(with_added(fields, Field("neighborhood", "STRING")), Field("WiFi", "STRING"), under="attributes")
    check_wider(fields, wider)
    root = run_dir(spark, "business_wider")
    dest = Destination(f"{root}/business", f"{root}/error")
    tables.provision(spark, dest.table, to_struct(fields))
    tables.append(tables.read_input(spark, base, "business_history").select(*[f.name for f in fields]), dest.table, "history")
    batch_ingest(spark, tables.read_input(spark, base, "business_lines"), wider, dest)
    names = [f.name for f in wider]
    rows = tables.read_table(spark, dest.table, [tables.LOAD_COLUMN, *names], to_struct(wider))
    origin = F.when(F.col(tables.LOAD_COLUMN) == "history", "history").otherwise("delivery")
    return rows.select(origin.alias("origin"), *names)


def business_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each business's listing, with the lines that brought and replaced it.

    All files but the latest make up the history; the latest then extends it, as each later one would.
    """
    prepare(spark)
    lines = tables.read_input(spark, base, "business_lines")
    rows = accepted(staged(conform(lines, business_fields(spark, base), BATCH)))
    versions = rows.select(F.col("record.business_id").alias("business_id"), "source_file", "line_no", "record")
    path = f"{run_dir(spark, 'business_versions')}/history"
    latest = F.lit(lines.agg(F.max("source_file")).first()[0])
    extend_history(spark, path, versions.where(F.col("source_file") < latest), "earlier")
    schema = extend_history(spark, path, versions.where(F.col("source_file") == latest), "latest")
    return read_history(spark, path, schema).select(
        "business_id", "version", F.col("begin.source_file").alias("from_file"), F.col("begin.line_no").alias("from_line"),
        F.col("end.source_file").alias("to_file"), F.col("end.line_no").alias("to_line"), "lines",
        *[F.col(f"record.{c}").alias(c) for c in ("name", "city", "stars", "review_count", "is_open")])


def _audited(spark: SparkSession, lines: DataFrame, fields: tuple[Field, ...], feed: str) -> DataFrame:
    root = run_dir(spark, f"audit_{feed}")
    dest = Destination(f"{root}/{feed}", f"{root}/error")
    per_file = F.concat(F.lit(tables.new_load_id() + "-"), F.md5(F.col("source_file").cast("binary")))
    batch_ingest(spark, lines, fields, dest, load_id=per_file)
    place = ["source_file", "line_no", tables.LOAD_COLUMN]
    loaded = tables.read_table(spark, dest.table, place, T.StructType(ORIGIN))
    errors = tables.read_table(spark, dest.error_table, [*place, "error_code"], ERROR_TABLE_SCHEMA)
    return audit_loads(lines, loaded, errors).select(F.lit(feed).alias("feed"), "*")


def error_table_audit(spark: SparkSession, base: str) -> DataFrame:
    """Load every landed file as a load of its own, then check from the written tables that each line landed once."""
    business = _audited(spark, tables.read_input(spark, base, "business_lines"), business_fields(spark, base), "business")
    return business.unionByName(_audited(spark, tables.read_input(spark, base, "review_lines"), review_fields(spark, base), "review"))


def rebuild_from_raw_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the business, review, error and business details tables from all raw feeds and publish them together."""
    prepare(spark)
    root, release = run_dir(spark, "rebuild"), releases.new_release()
    of_business, of_review = business_fields(spark, base), review_fields(spark, base)
    business = staged(conform(tables.read_input(spark, base, "business_lines"), of_business, BATCH))
    review = staged(conform(tables.read_input(spark, base, "review_lines"), of_review, BATCH))
    messages = tables.read_input(spark, base, "review_messages").dropDuplicates(["message_id"])
    live = staged(validated_messages(messages, of_review), "data")

    listing = accepted(business).select("record.*", "source_file", "line_no")
    listing = pick_max(listing, "business_id", [F.col("source_file"), F.col("line_no")], [f.name for f in of_business])
    releases.stage(listing, root, release, "business")
    reviews = accepted(review).select("record.*").unionByName(accepted(live).select("record.*"))
    reviews = pick_max(reviews, "review_id", [F.col(c) for c in ("date", "stars", "business_id", "user_id")], [f.name for f in of_review])
    releases.stage(reviews, root, release, "review")
    errors = [error_table_rows(rejected(rows), column, binary=column == "data").withColumn("feed", F.lit(feed))
              for feed, rows, column in (("business", business, "value"), ("review", review, "value"), ("topic", live, "data"))]
    releases.stage(errors[0].unionByName(errors[1]).unionByName(errors[2]), root, release, "error")

    current = releases.read(spark, root, "review", release).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.countDistinct("user_id").alias("distinct_reviewers"),
        F.avg("stars").alias("avg_review_stars"), F.max("date").alias("last_review_date"))
    details = releases.read(spark, root, "business", release).join(current, "business_id", "left").select(
        "business_id", "name", "city", "state", F.col("stars").alias("listed_stars"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reviews", "distinct_reviewers")], "avg_review_stars", "last_review_date")
    releases.stage(details, root, release, "business_details")
    releases.publish(spark, root, release)
    return releases.read(spark, root, "business_details")
