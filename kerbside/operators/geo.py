"""Spatial operators: grid cells, connected dense areas and k-means centres."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grid_index(c: Column, cells_per_degree: int = 100) -> Column:
    """Floor of ``c * cells_per_degree`` on the value's shortest decimal form,
    so 52.95 lands in cell 5295 although its binary double is below it."""
    exact = c.cast("string").cast("decimal(38,12)")
    return F.floor(exact * F.lit(cells_per_degree)).cast("long")


def grid_cells(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
               cells_per_degree: int = 100) -> DataFrame:
    """Rows with both coordinates, with their (cell_row, cell_col)."""
    located = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return located.withColumns({"cell_row": grid_index(F.col(lat), cells_per_degree),
                                "cell_col": grid_index(F.col(lon), cells_per_degree)})


def connected_areas(cells: DataFrame) -> DataFrame:
    """Label cells that touch (8-neighbourhood), transitively, by the smallest
    (cell_row, cell_col) of their area.

    Minimum-label propagation: every round each cell takes the smallest label
    among itself and its eight neighbours, then the label that this label's
    own cell has, until no label changes.  The second step makes labels jump,
    so a long chain of cells needs few rounds.  Each round joins at most nine
    messages per cell; the labels are checkpointed every round so the lineage
    stays one round deep.
    """
    keys = cells.select("cell_row", "cell_col").distinct()
    labels = keys.select("cell_row", "cell_col",
                         F.struct(F.col("cell_row").alias("r"), F.col("cell_col").alias("c")).alias("label"))
    labels = labels.checkpoint()
    offsets = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                        for dr in (-1, 0, 1) for dc in (-1, 0, 1)])
    while True:
        msgs = labels.select(F.inline(F.transform(offsets, lambda o: F.struct(
            (F.col("cell_row") + o["dr"]).alias("to_row"), (F.col("cell_col") + o["dc"]).alias("to_col")))),
            "label")
        reached = msgs.join(keys, (msgs["to_row"] == keys["cell_row"]) & (msgs["to_col"] == keys["cell_col"]))
        near = reached.groupBy("cell_row", "cell_col").agg(F.min("label").alias("label")).checkpoint()
        further = near.select(F.col("cell_row").alias("r"), F.col("cell_col").alias("c"), F.col("label").alias("further"))
        new = (near.join(further, (F.col("label.r") == F.col("r")) & (F.col("label.c") == F.col("c")))
               .select("cell_row", "cell_col", F.col("further").alias("label")).checkpoint())
        changed = (new.join(labels.withColumnRenamed("label", "old"), ["cell_row", "cell_col"])
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.select("cell_row", "cell_col", F.col("label.r").alias("area_row"),
                         F.col("label.c").alias("area_col"))


def equirectangular(lat: Column, lon: Column, ref_lat: float = 54.0) -> tuple[Column, Column]:
    """Planar coordinates in degrees of latitude, longitude shrunk by
    cos(reference latitude) so that distances are roughly isotropic."""
    return lat, lon * F.lit(math.cos(math.radians(ref_lat)))
