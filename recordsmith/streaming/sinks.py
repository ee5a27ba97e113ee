"""Idempotent micro-batch sinks and helpers to run a stream until it has caught up.

Each micro-batch writes its rows as one partition keyed by the stream and the batch id. When a
batch is replayed after a failure (including a failure between two table writes), its partition
is overwritten, so no row is added twice. Tables with one row per key are in ``live_tables``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession, rocksdb: bool = False) -> None:
    """Optionally keep large streaming state (seen message ids, running totals) in RocksDB.

    By default the session's state store provider is left as configured; clusters with large
    state should name the RocksDB provider in their session settings (see the README).
    """
    if rocksdb and not spark.conf.get(STATE_STORE_PROVIDER, None):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def stream_tag(checkpoint: str) -> str:
    """A stable short name for the stream owning ``checkpoint``."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:10]


def batch_key(tag: str, batch_id: int) -> str:
    return f"{tag}-{batch_id:012d}"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, then stop; the checkpoint lets a later run continue."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream did not catch up within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query
