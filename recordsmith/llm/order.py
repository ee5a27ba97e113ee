"""Positions of rows within their groups, found without any group passing through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.llm.work import partitions, saved

#: Characters of a text by which rows are dealt to partitions; the sort within them compares it all.
PREFIX = 32


def _dealing_key(column: str, kind: str) -> Column:
    return F.substring(column, 1, PREFIX) if kind == "string" else F.col(column)


def positions(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """`rows` as a saved table, with `position` (from 0) in the `order` of their group and the group's `size`.

    Nulls come first, and null is a group of its own. Rows are sorted across partitions, so a group
    with a third of all rows fills a third of the tasks; only each partition's share of a group is counted.
    """
    kinds = dict(rows.dtypes)
    keys = [*group, *order]
    dealt = rows.repartitionByRange(partitions(rows), *[_dealing_key(k, kinds[k]) for k in keys]).sortWithinPartitions(*keys)
    placed = saved(dealt.withColumn("_row", F.monotonically_increasing_id()), "positions").withColumn("_part", F.shiftright("_row", 33))
    runs = placed.groupBy("_part", *group).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    parts = Window.partitionBy(*group)
    before = F.coalesce(F.sum("_rows").over(parts.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("_part").alias("_run"), *[F.col(g).alias(f"_{i}") for i, g in enumerate(group)],
                       (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(parts).alias("size"))
    same = F.col("_part") == F.col("_run")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_{i}"))
    return placed.join(runs, same).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("position"), "size")
