"""Spatial hot spots of planar points by Spark's k-means."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.geo import METRES_PER_FOOT


def assign_clusters(points: DataFrame, k: int = 8, max_iter: int = 100, tolerance_m: float = 30.0,
                    seed: int = 0) -> DataFrame:
    """Add ``cluster`` and its centre (center_x, center_y) to each point.

    ``points`` has finite x and y in feet.  Fitting stops when no centre moves
    more than ``tolerance_m`` metres, well below the 100-metre scale of the
    proximity jobs; a warning tells if ``max_iter`` rounds did not get there.
    Fewer distinct points than ``k`` give fewer clusters, and none give no rows.
    """
    if points.isEmpty():
        return points.withColumns({"cluster": F.lit(0), "center_x": F.lit(0.0), "center_y": F.lit(0.0)})
    placed = VectorAssembler(inputCols=["x", "y"], outputCol="_xy").transform(points)
    model = KMeans(k=k, maxIter=max_iter, tol=tolerance_m / METRES_PER_FOOT, seed=seed,
                   featuresCol="_xy", predictionCol="cluster").fit(placed)
    if model.summary.numIter >= max_iter:
        warnings.warn(f"k-means had not settled after {max_iter} rounds", stacklevel=2)
    centre = F.element_at(F.array(*[F.array(F.lit(float(x)), F.lit(float(y))) for x, y in model.clusterCenters()]),
                          F.col("cluster") + 1)
    return model.transform(placed).withColumns({"center_x": centre[0], "center_y": centre[1]}).drop("_xy")


def hotspots(points: DataFrame, k: int = 8) -> DataFrame:
    """(cluster, center_x, center_y, n, mean_distance_m, max_distance_m)."""
    assigned = assign_clusters(points, k)
    d = F.sqrt((F.col("x") - F.col("center_x")) ** 2
               + (F.col("y") - F.col("center_y")) ** 2) * F.lit(METRES_PER_FOOT)
    return (assigned.groupBy("cluster", "center_x", "center_y")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(d).alias("mean_distance_m"),
                 F.max(d).alias("max_distance_m")))
