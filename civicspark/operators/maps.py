"""Build heat map datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicspark.operators.joins import join_null_safe
from civicspark.operators.rankings import TOP_AREAS_LIMIT, get_top_areas

# Placeholder heat points lie on a diagonal through the map centre, PLACEHOLDER_STEP degrees apart per rank.
MAP_CENTRE = (49.246, -123.116)
PLACEHOLDER_STEP = 0.01
RANK_AT_CENTRE = 6

CELLS_PER_DEGREE = 100

# The range checks also reject NaN. Exports use (0, 0) for an unknown location.
HAS_VALID_COORDINATES = """(
    latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude != 0 OR longitude != 0))"""


def build_placeholder_heat_points(
    ranking: DataFrame, centre: tuple[float, float] = MAP_CENTRE
) -> DataFrame:
    """Build placeholder heat points, flagged ``synthetic``, for ranked neighbourhoods with unknown coordinates."""
    offset = f"{PLACEHOLDER_STEP}D * (area_rank - {RANK_AT_CENTRE})"
    return ranking.selectExpr(
        "*",
        f"{centre[0]}D + {offset} AS latitude",
        f"{centre[1]}D + {offset} AS longitude",
        "true AS synthetic",
    )


def build_geolocated_heat_points(ranking: DataFrame, centroids: DataFrame) -> DataFrame:
    """Build heat points at ranked neighbourhoods' centroids. Coordinates are null if ``centroids`` has no match."""
    coordinates = centroids.select("neighbourhood", "latitude", "longitude")
    joined_df = ranking.join(coordinates, "neighbourhood", "left")
    return joined_df.selectExpr(
        *ranking.columns, "latitude", "longitude", "false AS synthetic"
    )


def compute_area_centroids(requests: DataFrame) -> DataFrame:
    """Compute each neighbourhood's volume and the centroid of its requests with valid coordinates."""
    return requests.groupBy("neighbourhood").agg(
        expr("count(*) AS volume"),
        expr(f"count_if({HAS_VALID_COORDINATES}) AS n_located"),
        expr(f"avg(latitude) FILTER (WHERE {HAS_VALID_COORDINATES}) AS latitude"),
        expr(f"avg(longitude) FILTER (WHERE {HAS_VALID_COORDINATES}) AS longitude"),
    )


def get_top_area_centroids(
    requests: DataFrame, limit: int = TOP_AREAS_LIMIT
) -> DataFrame:
    """Return the top neighbourhoods by volume, with the centroids of their requests."""
    return get_top_areas(compute_area_centroids(requests), limit)


def build_heatmap_grid(
    requests: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Count requests per category and grid cell, with a ``weight`` relative to the category's highest cell volume."""
    cell_counts = (
        requests.filter(HAS_VALID_COORDINATES)
        .groupBy(
            "category",
            expr(f"int(floor(latitude * {cells_per_degree})) AS lat_cell"),
            expr(f"int(floor(longitude * {cells_per_degree})) AS lon_cell"),
        )
        .agg(expr("count(*) AS volume"))
    )
    peaks = cell_counts.groupBy("category").agg(expr("max(volume) AS peak"))
    return join_null_safe(cell_counts, peaks, ["category"]).selectExpr(
        *cell_counts.columns, "volume / peak AS weight"
    )
