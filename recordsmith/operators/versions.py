"""Version histories that deliveries extend, kept as a table that is only added to.

Each delivery adds one row for every version that it opens, continues or closes; a version is the sum of
its rows. A delivery that is written again replaces its own rows, so a repeated run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.sources import tables




def history_schema(key: T.StructField, record: T.DataType) -> T.StructType:
    place = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())])
    return T.StructType([key, T.StructField("version", T.IntegerType()), *[T.StructField(c, place) for c in ("begin", "last", "end")],
                         T.StructField("lines", T.LongType()), T.StructField("record", record)])


def read_history(spark: SparkSession, path: str, schema: T.StructType, without: str | None = None) -> DataFrame:
    """One row per key and version: where it begins, its last line so far, where the next one begins, its lines and record."""
    rows = tables.read_table(spark, path, [*schema.fieldNames(), tables.LOAD_COLUMN], schema)
    if without is not None:
        rows = rows.where(F.col(tables.LOAD_COLUMN) != without)
    key = schema.fieldNames()[0]
    return rows.groupBy(key, "version").agg(
        F.max("begin").alias("begin"), F.max("last").alias("last"), F.max("end").alias("end"), F.sum("lines").alias("lines"),
        F.first("record", ignorenulls=True).alias("record"))


def extend_history(spark: SparkSession, path: str, lines: DataFrame, delivery: str) -> T.StructType:
    """Add a delivery's records (key, source_file, line_no, record) to the history at ``path``; returns its schema.

    Per key, a line opens a version when its record differs from the line before it in any value, nulls
    being equal. Deliveries come in the order of their files and lines; one that begins before the end of
    what is known raises ValueError, as it would rewrite closed versions.
    """
    key = lines.columns[0]
    schema = history_schema(lines.schema[key], lines.schema["record"].dataType)
    tables.provision(spark, path, schema)
    known = read_history(spark, path, schema, without=delivery)
    place = F.struct(F.col("source_file"), F.col("line_no"))
    newest, earliest = known.agg(F.max("last")).first()[0], lines.agg(F.min(place)).first()[0]
    if newest and earliest and tuple(earliest) <= tuple(newest):
        raise ValueError(f"delivery {delivery} begins at {tuple(earliest)}, before the known end {tuple(newest)}")
    touched = lines.select(key).distinct()
    still_open = known.where("end is null").join(touched, key, "left_semi").select(
        key, F.col("last").alias("place"), "record", F.col("version").alias("known"), F.lit(0).cast("long").alias("lines"))
    arriving = lines.select(key, place.alias("place"), "record", F.lit(None).cast("int").alias("known"), F.lit(1).cast("long").alias("lines"))
    in_order = Window.partitionBy(key).orderBy("place")
    before = F.lag(F.struct("record")).over(in_order)
    opens = F.col("known").isNull() & (before.isNull() | ~F.struct("record").eqNullSafe(before))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    steps = arriving.unionByName(still_open).withColumn("opens", opens)
    steps = steps.withColumn("version", (F.coalesce(F.max("known").over(so_far), F.lit(0)) + F.sum(F.col("opens").cast("int")).over(so_far)).cast("int"))
    found = steps.groupBy(key, "version").agg(
        F.min(F.when(F.col("opens"), F.col("place"))).alias("begin"), F.max("place").alias("last"), F.sum("lines").alias("lines"),
        F.first(F.when(F.col("opens"), F.col("record")), ignorenulls=True).alias("record"))
    found = found.withColumn("end", F.lead("begin").over(Window.partitionBy(key).orderBy("version")))
    tables.write_batch(found.where((F.col("lines") > 0) | F.col("end").isNotNull()).select(*schema.fieldNames()), path, delivery)
    return schema
