"""What the corpus operators share: saved tables, row lookups under skew, and Python over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.session import run_dir

#: Bytes of text handed to Python code at once; longer texts come alone.
SLICE_BYTES = 1 << 20

#: Bytes of rows sent to Python at once.
BATCH_BYTES = 4 << 20

#: Groups that `lookup` broadcasts. Any key with over a thousandth of all rows is among them.
HOT_GROUPS = 1000


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared working folder and read again, which cuts its lineage.

    A lost executor then costs a reread, not a recomputation, and rows keep ids given before.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(rows: DataFrame, groups: DataFrame, keys: list[str], weight: str, spread: Column) -> DataFrame:
    """Left join of `rows` with the row of `groups` (unique by `keys`) that each belongs to.

    `weight` is the number of rows of a group. The `HOT_GROUPS` heaviest groups are broadcast, and
    their rows are spread by `spread` in the shuffled join, so no task gets all rows of a hot key.
    `groups` should be a saved table, as it is read twice. `weight` is not in the result.
    """
    values = [c for c in groups.columns if c not in (*keys, weight)]
    hot = groups.orderBy(F.desc(weight), *keys).limit(HOT_GROUPS)
    hot = hot.select(*keys, F.struct(*values).alias("_hot"))
    cold = groups.select(*keys, F.lit(0).alias("_spread"), F.struct(*values).alias("_cold"))
    near = rows.join(F.broadcast(hot), keys, "left")
    near = near.withColumn("_spread", F.when(F.col("_hot").isNull(), 0).otherwise(F.pmod(F.xxhash64(spread), F.lit(4096)).cast("int")))
    out = near.join(cold, [*keys, "_spread"], "left").withColumn("_found", F.coalesce("_hot", "_cold"))
    return out.select(*rows.columns, *[F.col(f"_found.{v}").alias(v) for v in values])


def text_key(text: str = "text") -> Column:
    """A 64-bit hash of a text; with the document's id it names the document's row."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def take(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of `docs` that `chosen` (doc_id, text_key, copies) names, each `copies` times.

    Rows equal in doc_id and text count as one document: the copies come from one of them.
    """
    wanted = chosen.groupBy(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.col("text_key").alias("_key"))
    wanted = wanted.agg(F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
    keyed = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "_key": text_key()})
    first = Window.partitionBy("_id", "_key").orderBy(*[F.col(c) for c, t in docs.dtypes if c in ("lang", "source")] or [F.lit(1)])
    found = keyed.join(wanted, ["_id", "_key"]).withColumn("_nth", F.row_number().over(first)).where("_nth = 1")
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def batched(df: DataFrame) -> DataFrame:
    """`df`, of which Python code gets at most `BATCH_BYTES` (or one row) at a time.

    By default it is 64 MB, of which a worker holds several copies. The setting stays in the session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most `most` bytes in a binary column, or one row."""
    begin = total = 0
    for i, value in enumerate(batch.column(column)):
        size = len(value.as_buffer()) if value.is_valid else 0
        if total and total + size > most:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    if batch.num_rows > begin:
        yield batch.slice(begin)


def map_texts(docs: DataFrame, columns: str, start: Callable[[], Callable[[list[bytes]], list]], keep: str = "doc_id") -> DataFrame:
    """Column `keep` of every document beside new `columns` computed from its whole text in Python.

    `start` runs once in a task and returns a function from the texts as UTF-8 (null: empty) to one
    list or array for each new column. No shuffle; memory is bounded by `SLICE_BYTES` or one text.
    """
    kind = dict(docs.dtypes)[keep]
    given = docs.select(F.col(keep).alias("key"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    schema = f"key {kind}, {columns}"
    names = given.sparkSession.createDataFrame([], schema).columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, "text"):
                made = compute(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("key"), *[x if isinstance(x, pa.Array) else pa.array(x) for x in made]], names=names)

    return batched(given).mapInArrow(run, schema).withColumnRenamed("key", keep)
