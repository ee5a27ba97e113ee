"""Parquet tables addressed by path: input tables, append-only destinations and snapshots.

Every write goes through Spark's file commit protocol with dynamic partition overwrite, so each
write lands as one partition folder that appears whole or not at all:

- ``append`` adds a new ``load_id`` partition; running a load again appends again.
- ``write_batch`` writes the partition of one stream micro-batch; replaying the batch overwrites
  that partition instead of adding rows twice.
- ``replace_snapshot`` writes a new ``version`` partition; readers take the newest one, so the
  table is replaced atomically and the previous version stays readable until cleaned up.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COLUMN = "load_id"
VERSION_COLUMN = "version"


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def _nullable(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _nullable(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_nullable(dt.elementType), True)
    return dt


def provision(spark: SparkSession, path: str, schema: T.StructType, partition: str = LOAD_COLUMN) -> bool:
    """Create an empty table with ``schema`` at ``path`` unless one exists; True if it was created.

    An existing table and its rows are left untouched. Parquet cannot enforce NOT NULL, so
    required fields are checked by the validator before any row is written.
    """
    if exists(spark, path):
        return False
    fields = [T.StructField(f.name, _nullable(f.dataType), True) for f in schema.fields]
    empty_schema = T.StructType(fields + [T.StructField(partition, T.StringType(), True)])
    (spark.createDataFrame([], empty_schema).write.mode("append").partitionBy(partition)
     .parquet(path))
    return True


def _write_partition(df: DataFrame, path: str, column: str, value: str | None) -> None:
    (df.withColumn(column, F.col(column) if value is None else F.lit(value)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def new_load_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def append(df: DataFrame, path: str, load_id: str | None = None) -> str:
    """Append ``df`` as one new load; returns the load id."""
    load_id = load_id or new_load_id()
    _write_partition(df, path, LOAD_COLUMN, load_id)
    return load_id


def append_loads(df: DataFrame, path: str) -> None:
    """Append the rows of several loads, each named in its rows' ``load_id``; a load written again replaces itself."""
    _write_partition(df, path, LOAD_COLUMN, None)


def write_batch(df: DataFrame, path: str, batch_key: str) -> None:
    """Write one micro-batch under its key; a replay of the same key replaces it."""
    _write_partition(df, path, LOAD_COLUMN, batch_key)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Rows of a load table; with ``schema`` it also reads a table whose loads wrote no rows yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(
            [T.StructField(f.name, _nullable(f.dataType), True) for f in schema.fields]
            + [T.StructField(LOAD_COLUMN, T.StringType(), True)]))
    df = reader.parquet(path)
    return df.select(*columns) if columns else df.drop(LOAD_COLUMN)


def replace_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as the newest version of a snapshot table; returns the version."""
    now = time.time_ns()
    version = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}"
    _write_partition(df, path, VERSION_COLUMN, version)
    return version


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a snapshot table; the version filter prunes the other versions' files."""
    df = spark.read.parquet(path)
    latest = df.agg(F.max(VERSION_COLUMN)).first()[0]
    return df.where(F.col(VERSION_COLUMN) == F.lit(latest)).drop(VERSION_COLUMN)
