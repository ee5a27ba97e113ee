"""Stream ingest: topic deliveries to the typed table and the error table.

Deliveries are validated with the stream rules by the same projection the batch job uses. Each
micro-batch is validated once (persisted), then written to both tables as that batch's
partition, so a replay after a crash, even between the two writes, adds nothing twice. With
``dedup`` each message id is loaded at most once: seen ids are kept as streaming state in the
checkpoint's state store, so redeliveries are dropped however late they arrive, and across
restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recordsmith.operators.validate import STREAM, Rules, conform, error_table_rows, valid_rows
from recordsmith.plans.jobs import Destination, provision_destination
from recordsmith.plans.schema import Field
from recordsmith.session import prepare
from recordsmith.sources import tables
from recordsmith.streaming import sinks

CARRY = ("message_id", "publish_time")
CARRY_FIELDS = [T.StructField("message_id", T.LongType()), T.StructField("publish_time", T.TimestampType())]


def validated_messages(messages: DataFrame, fields: tuple[Field, ...], rules: Rules = STREAM) -> DataFrame:
    """Conform topic messages (bounded or streaming); payload bytes are in ``data``."""
    return conform(messages, fields, rules, text_col="data", binary=True)


def live_valid_rows(messages: DataFrame, fields: tuple[Field, ...], dedup: bool = True) -> DataFrame:
    """Valid reviews of a message stream with their message id and publish time.

    With ``dedup`` each message id is kept once; the seen ids are streaming state.
    """
    if dedup:
        messages = messages.dropDuplicates(["message_id"])
    return valid_rows(validated_messages(messages, fields), *CARRY)


def batch_writer(fields: tuple[Field, ...], dest: Destination, checkpoint: str, rules: Rules = STREAM):
    """The foreachBatch function of the ingest: validate once, write both tables as the batch's partition."""
    tag = sinks.stream_tag(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        conformed = validated_messages(batch, fields, rules).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            key = sinks.batch_key(tag, batch_id)
            tables.write_batch(valid_rows(conformed, *CARRY), dest.table, key)
            tables.write_batch(error_table_rows(conformed, "data", binary=True), dest.error_table, key)
        finally:
            conformed.unpersist()

    return write_batch


def stream_ingest(
    spark: SparkSession,
    messages: DataFrame,
    fields: tuple[Field, ...],
    dest: Destination,
    checkpoint: str,
    dedup: bool = False,
    rules: Rules = STREAM,
    run: bool = True,
) -> StreamingQuery | None:
    """Start (and by default drain) the ingest of a message stream into ``dest``."""
    prepare(spark)
    sinks.prepare_streaming(spark)
    provision_destination(spark, fields, dest, leading=CARRY_FIELDS)
    if dedup:
        messages = messages.dropDuplicates(["message_id"])
    writer = messages.writeStream.foreachBatch(batch_writer(fields, dest, checkpoint, rules))
    if not run:
        return writer.option("checkpointLocation", checkpoint).start()
    return sinks.run_until_caught_up(writer, checkpoint)


def stream_errors(messages: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """One row per rejected delivery: message id, publish time, failing rule and field."""
    c = validated_messages(messages, fields)
    return c.where(F.col("error").isNotNull()).select(
        "message_id", "publish_time", F.col("error.code").alias("error_code"), F.col("error.path").alias("field_path"))


def valid_batches(
    spark: SparkSession,
    messages: DataFrame,
    fields: tuple[Field, ...],
    take: Callable[[DataFrame, int], None],
    checkpoint: str,
    run: bool = True,
) -> StreamingQuery | None:
    """Hand the valid rows of each micro-batch, with its id, to ``take``, which must bear the same batch twice."""
    prepare(spark)
    writer = messages.writeStream.foreachBatch(
        lambda batch, batch_id: take(valid_rows(validated_messages(batch, fields), *CARRY), batch_id))
    if not run:
        return writer.option("checkpointLocation", checkpoint).start()
    return sinks.run_until_caught_up(writer, checkpoint)
