"""Spatial clustering of accidents. Both jobs pre-aggregate by cell, so even a high-volume cell is a single row."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count
from wetlane.functions.grid import STEPS_PER_DEGREE, grid_steps, in_country
from wetlane.functions.text import all_not_null
from wetlane.operators.columns import create_literal_df
from wetlane.operators.components import connected_components
from wetlane.operators.joins import lookup_join
from wetlane.operators.numbering import add_global_row_number
from wetlane.schemas import CELL_KEY
from wetlane.sources.workspace import materialize


def _count_by_cell(accidents: DataFrame) -> DataFrame:
    """Count accidents per cell and add the cell's integer grid coordinates as `y` and `x`."""
    counts = (
        accidents.where(all_not_null(*CELL_KEY)).groupBy(*CELL_KEY).agg(row_count())
    )
    return counts.withColumns({"y": grid_steps("lat_r"), "x": grid_steps("lon_r")})


def find_hotspots(accidents: DataFrame, min_accidents: int = 5) -> DataFrame:
    """Assign each dense cell to a hotspot: a connected component of adjacent dense cells, including diagonals.

    A hotspot is identified by its cell with the smallest latitude, then longitude.
    """
    dense_cells = add_global_row_number(
        _count_by_cell(accidents).where(F.col("accidents") >= min_accidents),
        CELL_KEY,
        "node",
    )
    # Checking four of the eight neighbours yields each adjacent pair exactly once.
    neighbours = dense_cells.selectExpr(
        "node AS a",
        "stack(4, y, x + 1, y + 1, x - 1, y + 1, x, y + 1, x + 1) AS (y, x)",
    )
    edges = neighbours.join(dense_cells.selectExpr("node AS b", "y", "x"), ["y", "x"])
    components = connected_components(edges)
    members = dense_cells.join(components, "node", "left").withColumn(
        "hotspot", F.coalesce("component", "node")
    )
    totals = members.groupBy("hotspot").agg(
        F.min_by("lat_r", "node").alias("hotspot_lat"),
        F.min_by("lon_r", "node").alias("hotspot_lon"),
        row_count("hotspot_cells"),
        F.sum("accidents").alias("hotspot_accidents"),
    )
    return lookup_join(
        members.select(*CELL_KEY, "accidents", "hotspot"), totals, ["hotspot"]
    ).drop("hotspot")


def fit_kmeans_centroids(
    accidents: DataFrame, n_clusters: int = 20, n_iterations: int = 10
) -> DataFrame:
    """Run Lloyd's k-means on the accidents within the country, initialized from the cells with the most accidents.

    MLlib's k-means does not accept initial centroids, and initialization must be deterministic across runs.
    """
    cells = materialize(_count_by_cell(accidents)).where(in_country(*CELL_KEY))
    seed_cells = (
        cells.orderBy(F.desc("accidents"), *CELL_KEY)
        .limit(n_clusters)
        .select("y", "x")
        .collect()
    )
    centroids = np.array(seed_cells, dtype=float).reshape(-1, 2)
    cluster_sizes = {}
    for _ in range(n_iterations if seed_cells else 0):
        cluster_totals = _aggregate_by_nearest_centroid(cells, centroids).collect()
        cluster_sizes = {cluster_id: size for cluster_id, size, _, _ in cluster_totals}
        for cluster_id, size, y_sum, x_sum in cluster_totals:
            centroids[cluster_id - 1] = y_sum / size, x_sum / size
    rows = [
        (cluster_id, *(centroid / STEPS_PER_DEGREE), cluster_sizes.get(cluster_id, 0))
        for cluster_id, centroid in enumerate(centroids, 1)
    ]
    schema = "centre_no int, latitude double, longitude double, accidents bigint"
    return create_literal_df(accidents.sparkSession, rows, schema)


def _aggregate_by_nearest_centroid(
    cells: DataFrame, centroids: np.ndarray
) -> DataFrame:
    """Sum accidents and their coordinates by nearest centroid. Integer sums make the result order-independent."""
    with_centroids = cells.withColumns(
        {"ys": F.lit(centroids[:, 0]), "xs": F.lit(centroids[:, 1])}
    )
    with_distances = with_centroids.selectExpr(
        "*",
        "zip_with(ys, xs, (b, a) -> (y - b) * (y - b) + (x - a) * (x - a)) AS distances",
    )
    return with_distances.groupBy(
        F.expr("array_position(distances, array_min(distances))")
    ).agg(
        F.sum("accidents"),
        F.expr("sum(bigint(y) * accidents)"),
        F.expr("sum(bigint(x) * accidents)"),
    )
