"""Business counts on the square tiles of web maps, at every zoom level."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The deepest zoom level; a tile there is some 150 m wide.
DEEPEST = 18


def _place(longitude: float | Column, latitude: float | Column) -> tuple[Column, Column]:
    """Where a point lies on the map, from 0 to 1 eastwards and southwards."""
    x = (F.lit(longitude) + 180) / 360
    return x, (1 - F.asinh(F.tan(F.radians(F.lit(latitude)))) / math.pi) / 2


def cell(x: Column, y: Column) -> Column:
    """A tile's place along a curve through all tiles of its zoom (bits of x and y in turn), so that neighbours are mostly near."""
    bits = [F.shiftleft(F.shiftright(v, i).bitwiseAND(F.lit(1).cast("long")), 2 * i + at) for i in range(DEEPEST) for at, v in enumerate((x, y))]
    return reduce(Column.bitwiseOR, bits)


def map_tiles(b: DataFrame) -> DataFrame:
    """Rows, distinct businesses and mean position and stars per (zoom, x, y), with the tile's ``cell``.

    Rows without a place on the map are left out. Every row is placed once, at the deepest zoom, and
    summed per tile and business; each level above is part of the same numbers.
    """
    side = 1 << DEEPEST
    x, y = [F.floor(v * side) for v in _place(F.col("longitude"), F.col("latitude"))]
    on_map = F.col("latitude").between(-90, 90) & ~F.isnan("latitude") & ~F.isnan("longitude")
    placed = b.where(on_map).select("business_id", "latitude", "longitude", F.col("stars").cast("double").alias("stars"), x.alias("x"), y.alias("y"))
    placed = placed.where(F.col("x").between(0, side - 1) & F.col("y").between(0, side - 1))
    sums = [F.count(F.lit(1)).alias("business_rows"), F.count("stars").alias("rated"), *[F.sum(c).alias(c) for c in ("latitude", "longitude", "stars")]]
    deepest = placed.groupBy("x", "y", "business_id").agg(*sums)
    again = [F.sum(c).alias(c) for c in ("business_rows", "rated", "latitude", "longitude", "stars")]
    zooms = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))))
    up = [F.expr(f"shiftright({c}, {DEEPEST} - zoom)").alias(c) for c in ("x", "y")]
    per_business = zooms.groupBy("zoom", *up, "business_id").agg(*again)
    tiles = per_business.groupBy("zoom", "x", "y").agg(*again, F.count(F.lit(1)).alias("distinct_businesses"))
    mean = [(F.col(c) / F.col("business_rows")).alias(f"avg_{c}") for c in ("latitude", "longitude")]
    return tiles.select("zoom", "x", "y", "business_rows", "distinct_businesses", *mean, F.try_divide("stars", "rated").alias("avg_stars"),
                        cell(F.col("x"), F.col("y")).alias("cell"))


def write_tiles(tiles: DataFrame, path: str) -> None:
    """A folder for each zoom, with tiles in the order of the curve, so that each file holds one part of the map."""
    tiles.repartitionByRange("zoom", "cell").sortWithinPartitions("zoom", "cell").write.partitionBy("zoom").parquet(path)


def map_view(spark: SparkSession, path: str, zoom: int, west: float, south: float, east: float, north: float) -> DataFrame:
    """The tiles that a view shows. Other zooms are not read, nor files whose cells all lie off the view's stretch of the curve."""
    corners = spark.range(1).select(*[F.floor(F.greatest(F.lit(0.0), F.least(v * (1 << zoom), F.lit((1 << zoom) - 1.0)))).alias(c) for c, v in (
        *zip(("x0", "y0"), _place(west, north)), *zip(("x1", "y1"), _place(east, south)))])
    r = corners.select("*", cell(F.col("x0"), F.col("y0")).alias("c0"), cell(F.col("x1"), F.col("y1")).alias("c1")).first()
    return spark.read.parquet(path).where(
        (F.col("zoom") == zoom) & F.col("cell").between(r.c0, r.c1) & F.col("x").between(r.x0, r.x1) & F.col("y").between(r.y0, r.y1))
