"""Planar proximity between incidents and points.

A fixed centre is a filter.  A table of points (landmarks) is a range
join, done as an equi-join on grid cells: with the cell side equal to the
radius (in feet, rounded up), any incident within the radius of a point
lies in the point's cell or one of its eight neighbours.  Points are
replicated to those nine cells, incidents keep their own cell, and the
exact distance test runs on the joined pairs.  The smaller side is
broadcast when its runtime size allows (adaptive execution decides);
otherwise both sides shuffle on the cell and skewed cells are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.geo import (DEFAULT_CENTER, DEFAULT_RADIUS_M,
                                     METRES_PER_FOOT, distance_m)


def with_distance(df: DataFrame, center=DEFAULT_CENTER,
                  unit_to_m: float = METRES_PER_FOOT) -> DataFrame:
    """Add distance_m from ``center``; rows without coordinates are dropped."""
    return (df.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
            .withColumn("distance_m", distance_m("x", "y", center[0], center[1], unit_to_m)))


def within_radius(df: DataFrame, center=DEFAULT_CENTER,
                  radius_m: float = DEFAULT_RADIUS_M,
                  unit_to_m: float = METRES_PER_FOOT) -> DataFrame:
    """Rows strictly closer than ``radius_m`` to ``center``, with distance_m."""
    return (with_distance(df, center, unit_to_m)
            .filter(F.col("distance_m") < F.lit(float(radius_m))))


def distance_bands(df: DataFrame, center=DEFAULT_CENTER,
                   width_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(band, n): rows per ring of ``width_m`` metres around ``center``.

    Rings too far out for an integer number share the band NULL.
    """
    return (with_distance(df, center)
            .groupBy(F.floor(F.col("distance_m") / F.lit(float(width_m))).try_cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("n")))


def near_points(df: DataFrame, points: DataFrame, point_id: str = "landmark_id",
                px: str = "x", py: str = "y", radius_m: float = DEFAULT_RADIUS_M,
                unit_to_m: float = METRES_PER_FOOT) -> DataFrame:
    """Pairs of rows and points closer than ``radius_m``.

    ``df`` needs x, y; the result keeps all of its columns and adds the
    point id and distance_m.  A row may pair with several points.
    """
    cell = radius_m / unit_to_m * 1.001  # a little over the radius, in feet
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1)])
    grid = (points.select(F.col(point_id), F.col(px).alias("_px"), F.col(py).alias("_py"))
            .withColumn("_o", F.explode(offsets))
            .select(point_id, "_px", "_py",
                    (F.floor(F.col("_px") / cell) + F.col("_o.dx")).alias("_cx"),
                    (F.floor(F.col("_py") / cell) + F.col("_o.dy")).alias("_cy")))
    cells = (df.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
             .withColumn("_cx", F.floor(F.col("x") / cell))
             .withColumn("_cy", F.floor(F.col("y") / cell)))
    return (cells.join(grid, ["_cx", "_cy"])
            .withColumn("distance_m", distance_m("x", "y", F.col("_px"), F.col("_py"), unit_to_m))
            .filter(F.col("distance_m") < F.lit(float(radius_m)))
            .drop("_cx", "_cy", "_px", "_py"))
