"""The review topic: a stream of ``(message_id, publish_time, data)`` deliveries.

Two transports give the same columns:

- a spool folder of Parquet files, one or more files per publish run, read with Spark's file
  stream source (the source records processed files in the checkpoint, so each file is read
  once per consumer);
- Kafka, where the record value is the payload, the record timestamp the publish time and the
  partition and offset form the message id. The Kafka connector is a separate Spark package and
  must be on the classpath to use it.

``publish`` writes lines as messages to a spool folder: each line is stripped of surrounding
white space and encoded as UTF-8, without validation, deduplication or reordering.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.functions.records import encode_payload

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("data", T.BinaryType(), True),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType()), True),
    ]
)
MESSAGE_COLUMNS = ["message_id", "publish_time", "data"]


def read_spool(spark: SparkSession, folder: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the messages stored as Parquet files in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(
        T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name in MESSAGE_COLUMNS]))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*MESSAGE_COLUMNS)


def read_spool_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Stream one stored message table ``<base>/<name>.parquet`` as a topic."""
    return read_spool(spark, base, file_glob=f"{name}.parquet")


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic as messages; the id packs the partition above a 48-bit offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    df = reader.load()
    message_id = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")
    return df.select(message_id.alias("message_id"), F.col("timestamp").alias("publish_time"),
                     F.col("value").alias("data"))


def messages_from_lines(lines: DataFrame, run_id: str | None = None, text_col: str = "value") -> DataFrame:
    """One message per line: trimmed UTF-8 payload, a fresh id, the publish time and the line's origin."""
    run_id = run_id or uuid.uuid4().hex
    origin = [c for c in ("source_file", "line_no") if c in lines.columns]
    # The id hashes the run with the line's origin; lines without one use their position in the run.
    where = [F.col(c) for c in origin] if len(origin) == 2 else [F.monotonically_increasing_id()]
    ident: list[Column] = [F.lit(run_id)] + where
    attrs = F.create_map(*[x for c in origin for x in (F.lit(c), F.col(c).cast("string"))]) if origin else \
        F.lit(None).cast("map<string,string>")
    return lines.select(
        F.xxhash64(*ident).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("message_id"),
        F.current_timestamp().alias("publish_time"),
        encode_payload(F.col(text_col)).alias("data"),
        attrs.alias("attributes"),
    )


def publish(lines: DataFrame, folder: str, text_col: str = "value") -> str:
    """Append one message per line to the spool folder; returns the publish run id."""
    run_id = uuid.uuid4().hex
    messages_from_lines(lines, run_id, text_col).write.mode("append").parquet(folder)
    return run_id


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Everything published to a spool folder, as a bounded table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder)


def publish_kafka(lines: DataFrame, bootstrap_servers: str, topic_name: str, text_col: str = "value") -> str:
    """Write one Kafka record per line (key: message id, value: trimmed UTF-8 payload); returns the run id.

    Needs the Kafka connector on the classpath.
    """
    run_id = uuid.uuid4().hex
    messages = messages_from_lines(lines, run_id, text_col)
    (messages.select(F.col("message_id").cast("string").alias("key"), F.col("data").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic_name)
     .save())
    return run_id
