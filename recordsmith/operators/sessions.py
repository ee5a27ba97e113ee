"""Activity sessions per key: runs of events separated by less than a gap.

A session is a maximal run of a key's events, ordered by time, in which each event comes less
than ``gap`` after the previous one; events at the same time share a session.

The computation never puts all of one key's events in one task, so a key holding a large
share of all rows (one very active reviewer) is handled like any other:

1. events collapse to distinct (key, time) points with a count;
2. points are bucketed by hour; a window over one (key, hour) bucket finds each point's
   predecessor, and the last point of the previous hour covers the bucket's first point, so
   every point knows whether it starts a session;
3. a window over one row per (key, active hour) turns the per-hour start counts into a running
   session number, which is bounded by the key's active hours rather than its rows;
4. points are grouped by (key, session number) with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.functions.coerce import ntz_as_utc


def sessionize(df: DataFrame, key: str, ts: str, gap_minutes: int = 30) -> DataFrame:
    """One row per session: key, session_start, session_end (last event plus the gap), reviews."""
    if gap_minutes > 60:
        raise ValueError("the hourly bucketing needs a gap of at most one hour")
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    points = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
              .groupBy(key, ts).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("bucket", F.floor(F.unix_seconds(ntz_as_utc(F.col(ts))) / 3600)))
    previous_hour_last = points.groupBy(key, "bucket").agg(F.max(ts).alias("prev_bucket_last")).select(
        key, (F.col("bucket") + 1).alias("bucket"), "prev_bucket_last")
    in_bucket = Window.partitionBy(key, "bucket").orderBy(ts)
    prev = F.coalesce(F.lag(ts).over(in_bucket), F.col("prev_bucket_last"))
    flagged = points.join(previous_hour_last, [key, "bucket"], "left").withColumn(
        "is_start", (prev.isNull() | (F.col(ts) >= prev + gap)).cast("int"))
    local = flagged.withColumn(
        "local_no", F.sum("is_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts_per_bucket = flagged.groupBy(key, "bucket").agg(F.sum("is_start").alias("starts"))
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts_per_bucket.select(key, "bucket", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("offset"))
    numbered = local.join(offsets, [key, "bucket"]).withColumn("session_no", F.col("offset") + F.col("local_no"))
    return numbered.groupBy(key, "session_no").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("last_event"), F.sum("n").alias("reviews")
    ).select(key, "session_start", (F.col("last_event") + gap).alias("session_end"),
             F.col("reviews").cast("bigint").alias("reviews"))
