"""Connected components of a distributed graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.work import saved


def _rank(column: str, salt: int) -> Column:
    return F.struct(F.xxhash64(F.col(column), F.lit(salt)).alias("hash"), F.col(column).alias("id"))


def _undirected(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links with the smaller end first, without loops."""
    ends = links.where(F.col(a) != F.col(b))
    return ends.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b: long); nodes of one component share a root.

    Each round every node joins its neighbour, or itself, of the least hashed id, and links are
    moved to the chosen nodes. A constant share of the nodes vanishes a round, whatever the order
    of ids, so long chains take few rounds. Only emptiness tests reach the driver. Links of a node
    to itself are ignored; an empty table of links gives no rows.
    """
    links = saved(_undirected(links, "a", "b"), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = F.min(F.least(_rank("a", len(rounds)), _rank("b", len(rounds))))
        joined = saved(both.groupBy(F.col("a").alias("node")).agg(least.getField("id").alias("root")), "contracted")
        rounds.append(joined)
        moved = links.join(joined.toDF("a", "a_root"), "a").join(joined.toDF("b", "b_root"), "b")
        links = saved(_undirected(moved, "a_root", "b_root"), "links")
    if not rounds:
        return links.toDF("node", "root")
    found = rounds[-1]
    for joined in reversed(rounds[:-1]):
        found = joined.join(found.toDF("root", "last"), "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
