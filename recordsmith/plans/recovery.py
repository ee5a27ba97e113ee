"""The life of rejected records: open until a replay under mended rules loads them.

A replay appends what now passes to the typed table, as a load of its own. That one write also closes
the errors: an error is open as long as no replay has loaded its record. A replay that fails midway has
therefore done nothing, and one that is repeated finds only what is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.operators.validate import Rules, conform, record_bytes
from recordsmith.plans.jobs import Destination, accepted, staged
from recordsmith.plans.schema import ERROR_TABLE_SCHEMA, Field
from recordsmith.session import prepare
from recordsmith.sources import tables

REPLAY = "replay-"

#: What names a record of the topic; records of files are named by file and line.
MESSAGE = ("message_id",)
LINE = ("source_file", "line_no")


def open_errors(spark: SparkSession, dest: Destination, record: tuple[str, ...] = MESSAGE) -> DataFrame:
    """Rows of the error table whose records no replay has loaded; only the replays' own loads are looked at."""
    names = T.StructType([f for f in ERROR_TABLE_SCHEMA.fields if f.name in record])
    loaded = tables.read_table(spark, dest.table, [*record, tables.LOAD_COLUMN], names)
    recovered = loaded.where(F.col(tables.LOAD_COLUMN).startswith(REPLAY)).select(*record).distinct()
    return tables.read_table(spark, dest.error_table, schema=ERROR_TABLE_SCHEMA).join(recovered, list(record), "left_anti")


def replay(spark: SparkSession, fields: tuple[Field, ...], dest: Destination, rules: Rules, record: tuple[str, ...] = MESSAGE) -> DataFrame:
    """Validate all open errors again under ``rules`` and load those that pass.

    Returns one row per open error: what names the record, ``recovered``, the first failure that is left
    (``error_code``, ``field_path``) and the typed ``record``. Records that still fail stay open.
    """
    prepare(spark)
    carried = [c for c in ("message_id", "publish_time", "source_file", "line_no") if c in record or (c == "publish_time" and record == MESSAGE)]
    errors = open_errors(spark, dest, record)
    again = errors.select(*carried, record_bytes(F.col("raw"), F.col("error_code")).alias("data"))
    rows = staged(conform(again, fields, rules, text_col="data", binary=True), "data")
    tables.append(accepted(rows).select(*carried, "record.*"), dest.table, REPLAY + tables.new_load_id())
    return rows.select(*record, F.col("error").isNull().alias("recovered"), F.col("error.code").alias("error_code"),
                       F.col("error.path").alias("field_path"), "record")
