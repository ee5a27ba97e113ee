"""Ingest jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the input tables
(``business_lines``, ``review_lines``, ``schema_files`` ...) and returns a DataFrame. Jobs that
write tables do so under a fresh folder inside the session's shared working folder and return
what they read back from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions import coerce as C
from recordsmith.functions import records as R
from recordsmith.operators import current
from recordsmith.operators.reports import with_total
from recordsmith.operators.validate import BATCH, STREAM, conform, rejected_rows, valid_rows
from recordsmith.plans.jobs import Destination, batch_ingest, error_schema
from recordsmith.plans.schema import flatten, load_schema_table, schema_for, to_struct
from recordsmith.session import prepare, run_dir
from recordsmith.sources import tables

BUSINESS_SCHEMA = "schemas/business.json"
REVIEW_SCHEMA = "schemas/review.json"
ERROR_SCHEMA = "schemas/error.json"


def business_fields(spark: SparkSession, base: str):
    return schema_for(spark, tables.read_input(spark, base, "schema_files"), BUSINESS_SCHEMA)


def review_fields(spark: SparkSession, base: str):
    return schema_for(spark, tables.read_input(spark, base, "schema_files"), REVIEW_SCHEMA)


def conformed_business_lines(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    lines = tables.read_input(spark, base, "business_lines")
    return conform(lines, business_fields(spark, base), BATCH)


def batch_ingest_business(spark: SparkSession, base: str) -> DataFrame:
    """Load landed business lines into a fresh business table and error table; return the table."""
    fields = business_fields(spark, base)
    root = run_dir(spark, "business_load")
    dest = Destination(f"{root}/business", f"{root}/error")
    lines = tables.read_input(spark, base, "business_lines")
    batch_ingest(spark, lines, fields, dest, BATCH)
    return tables.read_table(spark, dest.table, [f.name for f in fields], to_struct(fields))


def batch_ingest_review_files(spark: SparkSession, base: str) -> DataFrame:
    """Load stored review lines with the batch rules into a fresh review table; return the table."""
    fields = review_fields(spark, base)
    root = run_dir(spark, "review_file_load")
    dest = Destination(f"{root}/review", f"{root}/error")
    lines = tables.read_input(spark, base, "review_lines")
    batch_ingest(spark, lines, fields, dest, BATCH)
    return tables.read_table(spark, dest.table, [f.name for f in fields], to_struct(fields))


def business_load_errors(spark: SparkSession, base: str) -> DataFrame:
    """Why each rejected business line failed: first failing rule and field path."""
    rejected = rejected_rows(conformed_business_lines(spark, base), "source_file", "line_no")
    return rejected.select("source_file", "line_no", "error_code", "field_path", "error_id")


def ingest_counts_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: lines, accepted and rejected records, distinct accepted business ids."""
    c = conformed_business_lines(spark, base)
    ok = F.col("error").isNull()
    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, 1)).alias("valid_rows"),
        F.count(F.when(~ok, 1)).alias("error_rows"),
        F.countDistinct(F.when(ok, F.col("record.business_id"))).alias("distinct_business_ids"),
    )


def provision_tables(spark: SparkSession, base: str) -> DataFrame:
    """Column definitions of every schema document, creating the destination tables if missing.

    Destination ``<name>`` comes from ``schemas/<name>.json``; the error table gets the columns of
    its document plus error_code, field_path, raw and the origin of the record.
    """
    schema_files = tables.read_input(spark, base, "schema_files")
    docs = load_schema_table(spark, schema_files)
    root = run_dir(spark, "provision")
    rows = []
    for path, fields in sorted(docs.items()):
        name = path.rsplit("/", 1)[-1].removesuffix(".json")
        schema = error_schema(fields) if name == "error" else to_struct(fields)
        tables.provision(spark, f"{root}/{name}", schema)
        for pos, fpath, f in flatten(fields):
            rows.append((path, pos, fpath, f.data_type().simpleString(), not f.required))
    out_schema = "path string, position int, field_path string, spark_type string, nullable boolean"
    return spark.createDataFrame(rows, out_schema)


def _object_documents(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    lines = tables.read_input(spark, base, "business_lines")
    hashed = lines.select("source_file", "line_no", "value", F.expr(R.text_hash("value")).alias("hash"))
    # Filters are not pushed below a generator, where they would repeat the parse.
    parsed = hashed.select("source_file", "line_no", "hash", F.explode(F.array(F.expr(R.wrapped_parse("value", "hash")))).alias("wrapped"))
    doc = F.expr(R.parsed_document("hash", "wrapped"))
    return parsed.select("source_file", "line_no", doc.alias("doc")).where(C.is_object_col(F.col("doc")))


def _key_counts(docs: DataFrame, obj_path: str, declared: list[str]) -> DataFrame:
    keys = F.map_keys(F.try_variant_get(F.col("doc"), obj_path, "map<string,variant>"))
    exploded = docs.select(F.explode(keys).alias("key_name"))
    return (exploded.where(~F.col("key_name").isin(declared))
            .groupBy("key_name").agg(F.count(F.lit(1)).alias("lines")))


def undeclared_keys(spark: SparkSession, base: str) -> DataFrame:
    """Top-level keys of landed business records that the schema does not declare, with line counts."""
    declared = [f.name for f in business_fields(spark, base)]
    return _key_counts(_object_documents(spark, base), "$", declared)


def nested_undeclared_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Keys inside the attributes object of landed business records that the schema does not declare."""
    attrs = next(f for f in business_fields(spark, base) if f.name == "attributes")
    declared = [f.name for f in attrs.fields]
    return _key_counts(_object_documents(spark, base), "$.attributes", declared)


def coerce_boolean_lenient(spark: SparkSession, base: str) -> DataFrame:
    """Strict (batch) and lenient (stream) readings of attributes.RestaurantsTakeOut, side by side."""
    docs = _object_documents(spark, base)
    attrs = F.try_variant_get(F.col("doc"), "$.attributes", "variant")
    v = F.try_variant_get(F.col("doc"), "$.attributes.RestaurantsTakeOut", "variant")
    held = (docs.where(C.is_object_col(attrs)).select("source_file", "line_no", v.alias("v"))
            .where(F.col("v").isNotNull()).select("*", F.schema_of_variant("v").alias("k")))
    null = F.is_variant_null(F.col("v"))
    strict = F.when(~null, F.expr(C.to_boolean_strict("v", "k")))
    return held.select(
        "source_file",
        "line_no",
        strict.alias("strict"),
        (~null & strict.isNull()).alias("strict_rejected"),
        F.when(~null, F.expr(C.to_boolean_lenient("v", "k"))).alias("lenient"),
    )


SNAPSHOT_COLUMNS = ["business_id", "name", "city", "state", "stars", "review_count", "is_open", "categories"]


def _new_business_rows(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    fields = business_fields(spark, base)
    valid = valid_rows(conformed_business_lines(spark, base), "source_file", "line_no")
    return valid, [f.name for f in fields]


def business_current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Upsert a delivery's valid businesses into the loaded table as one current row per id.

    The snapshot replaces the previous one atomically, as a new version of the table.
    """
    new_rows, _ = _new_business_rows(spark, base)
    history = tables.read_input(spark, base, "business_history")
    snapshot = current.business_snapshot(new_rows, history, SNAPSHOT_COLUMNS)
    path = f"{run_dir(spark, 'business_current')}/business"
    tables.replace_snapshot(snapshot, path)
    return tables.read_snapshot(spark, path).select("business_id", "source", *SNAPSHOT_COLUMNS[1:])


def delivery_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """Classify each business id of a delivery as new, changed or unchanged against the loaded table."""
    new_rows, columns = _new_business_rows(spark, base)
    history = tables.read_input(spark, base, "business_history").select(*columns)
    return current.delivery_changes(new_rows, history, columns)


def review_file_load_errors(spark: SparkSession, base: str) -> DataFrame:
    """Why each rejected stored review line failed under the batch rules: first rule and field path."""
    prepare(spark)
    lines = tables.read_input(spark, base, "review_lines")
    rejected = rejected_rows(conform(lines, review_fields(spark, base), BATCH), "source_file", "line_no")
    return rejected.select("source_file", "line_no", "error_code", "field_path", "error_id")


def load_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected business lines per (error_code, field_path), with their share of all lines."""
    c = conformed_business_lines(spark, base)
    per = (c.where(F.col("error").isNotNull())
           .groupBy(F.col("error.code").alias("error_code"), F.col("error.path").alias("field_path"))
           .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("error_id").alias("distinct_texts")))
    total = c.agg(F.count(F.lit(1)).alias("__total"))
    return with_total(per, total).select(
        "error_code", "field_path", "lines", "distinct_texts", (F.col("lines") / F.col("__total")).alias("share"))


def rule_set_differences(spark: SparkSession, base: str) -> DataFrame:
    """Stored review lines whose outcome differs between the batch rules and the stream rules.

    A backfill through the topic applies the stream rules, so these are the lines that load
    differently from a direct batch load of the same file (dates with 'T', enveloped records ...).
    `values_differ` marks lines that both rules load, but with other values. The stream rules see a
    line as it is published, without outer white space.
    """
    prepare(spark)
    fields = review_fields(spark, base)
    lines = tables.read_input(spark, base, "review_lines")
    batch = conform(lines, fields, BATCH).select(
        "source_file", "line_no", C.strip_ws_col(F.col("value")).alias("value"), F.col("error.code").alias("batch_code"),
        F.col("error.path").alias("batch_path"), F.col("record").alias("batch_record"))
    both = conform(batch, fields, STREAM).select(
        "source_file", "line_no", "batch_code", "batch_path",
        F.col("error.code").alias("stream_code"), F.col("error.path").alias("stream_path"),
        (F.col("batch_record") != F.col("record")).alias("differ")).withColumn("values_differ", F.coalesce("differ", F.lit(False))).drop("differ")
    return both.where(F.col("values_differ") | ~F.col("batch_code").eqNullSafe(F.col("stream_code"))
                      | ~F.col("batch_path").eqNullSafe(F.col("stream_path")))
