"""Hotspot queries over the cleaned collisions: busiest grid cells, connected
dense areas and k-means clusters of collision locations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.operators.geo import connected_areas, equirectangular, grid_cells
from kerbside.plans.prepare import cleaned_collisions

HOTSPOT_CELLS = 100
DENSITY_FACTOR = 3.0


def cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Collisions and fatal-or-serious collisions per one-hundredth-degree cell."""
    located = grid_cells(cleaned_collisions(spark, root))
    return located.groupBy("cell_row", "cell_col").agg(
        F.count(F.lit(1)).cast("long").alias("collisions"),
        F.count_if(F.col("collision_severity").isin(1, 2)).cast("long").alias("ksi"))


def hotspot_grid_cells(spark: SparkSession, root: str, top: int = HOTSPOT_CELLS) -> DataFrame:
    """The ``top`` busiest cells, ties broken by cell_row then cell_col.

    ``orderBy().limit()`` plans as a top-k: each task keeps its best ``top``
    cells and only those are merged.
    """
    best = cell_counts(spark, root).orderBy(F.col("collisions").desc(), "cell_row", "cell_col").limit(top)
    w = Window.orderBy(F.col("collisions").desc(), "cell_row", "cell_col")
    return best.select(F.row_number().over(w).cast("long").alias("rank"), "cell_row", "cell_col",
                       "collisions", "ksi")


def hotspot_grid_clusters(spark: SparkSession, root: str,
                          density_factor: float = DENSITY_FACTOR) -> DataFrame:
    """Dense cells grouped into touching areas labelled by their smallest cell.

    A cell is dense when its collisions reach ``max(2, density_factor * m)``
    with m the mean collisions per non-empty cell.
    """
    counts = cell_counts(spark, root).checkpoint()
    mean = counts.agg(F.avg("collisions").alias("m")).first().m or 0.0
    dense = (counts.where(F.col("collisions") >= max(2.0, density_factor * mean))
             .select("cell_row", "cell_col", "collisions")).checkpoint()
    areas = connected_areas(dense)
    sizes = areas.groupBy("area_row", "area_col").agg(F.count(F.lit(1)).cast("long").alias("area_cells"))
    sized = areas.join(sizes, ["area_row", "area_col"])
    return dense.join(sized, ["cell_row", "cell_col"]).select(
        "cell_row", "cell_col", "collisions", "area_row", "area_col", "area_cells")


def hotspot_kmeans(spark: SparkSession, root: str, k: int = 12, seed: int = 7) -> DataFrame:
    """Assign each located, cleaned collision to one of ``k`` k-means clusters
    of positions and give the cluster's centre.

    Training runs as Spark ML's distributed k-means (k-means|| start) on an
    equal-area-ish projection of latitude and longitude.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    located = cleaned_collisions(spark, root).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    y, x = equirectangular(F.col("latitude"), F.col("longitude"))
    points = located.select("collision_index", "latitude", "longitude", y.alias("_y"), x.alias("_x"))
    features = VectorAssembler(inputCols=["_y", "_x"], outputCol="features").transform(points).persist()
    try:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40).fit(features)
        centres = spark.createDataFrame(
            [(i, float(c[0]), float(c[1]) / math.cos(math.radians(54.0)))
             for i, c in enumerate(model.clusterCenters())],
            "cluster int, centre_latitude double, centre_longitude double")
        assigned = model.transform(features).select("collision_index", "latitude", "longitude", "cluster")
        sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
        out = assigned.join(F.broadcast(centres), "cluster").join(F.broadcast(sizes), "cluster").select(
            "collision_index", "latitude", "longitude", F.col("cluster").cast("long").alias("cluster"),
            "centre_latitude", "centre_longitude", "cluster_size")
        return out.checkpoint()
    finally:
        features.unpersist()
