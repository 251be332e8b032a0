"""Resolve positions to time zones with a spatial join against time zone polygons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.columns import as_column
from canlake.functions.numeric import is_finite
from canlake.operators.joins import broadcast_if_small
from canlake.operators.points import (
    COORDINATES,
    is_valid_coordinate,
    is_signal,
    position_fixes,
)

# Grid cells are short and wide because rays are cast east: any edge in a cell's latitude band is a candidate crossing.
CELL_HEIGHT_DEGREES = 0.125
CELL_WIDTH_DEGREES = 16.0


def with_time_zone(
    positions: DataFrame, rings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Look up the `tz` of each `latitude` and `longitude`; `keys` must uniquely identify a position.

    Uses a ray-casting point-in-polygon test: a position is in a zone if a ray due east crosses the zone's rings an
    odd number of times, which handles islands and holes. Southern and western borders are inclusive; northern and
    eastern ones are exclusive. If zones overlap, the first by name is used. Outside all zones, `tz` is null.
    """
    lat, lon = map(F.col, COORDINATES)
    ray_crosses_edge = [
        F.when(is_finite(lat) & is_finite(lon), _grid_row(lat)) == F.col("cell_row"),
        _grid_column(lon) == F.col("cell_column"),
        F.expr("(from_lat > latitude) <> (to_lat > latitude)"),
        F.expr(
            "longitude < from_lon + try_divide((to_lon - from_lon) * (latitude - from_lat), to_lat - from_lat)"
        ),
    ]
    coordinates = [F.first(name).alias(name) for name in COORDINATES]
    return (
        positions.join(
            broadcast_if_small(_index_edges_by_cell(rings)), ray_crosses_edge, "left"
        )
        .groupBy(*keys, "tz")
        .agg(*coordinates, F.count("tz").alias("crossings"))
        .groupBy(*keys)
        .agg(
            *coordinates,
            F.min(F.when(F.col("crossings") % 2 == 1, F.col("tz"))).alias("tz")
        )
    )


def resolve_file_time_zones(samples: DataFrame, rings: DataFrame) -> DataFrame:
    """Return each file's `tz`, based on its first valid latitude and longitude. Files with neither are omitted."""
    first_coordinates = [
        F.min(F.when(is_signal(name), F.struct("ats", "value")))["value"].alias(name)
        for name in COORDINATES
    ]
    first_positions = (
        samples.filter(is_valid_coordinate())
        .groupBy("file_name")
        .agg(*first_coordinates)
    )
    return with_time_zone(first_positions, rings, ["file_name"]).select(
        "file_name", "tz"
    )


def resolve_position_time_zones(samples: DataFrame, rings: DataFrame) -> DataFrame:
    """Return the `tz` of every position fix, for machines that change time zone while recording."""
    return with_time_zone(position_fixes(samples), rings, ["file_name", "ats"])


def _index_edges_by_cell(rings: DataFrame) -> DataFrame:
    """Index each polygon edge by every grid cell from which a ray could cross it.

    Cells west of the entire ring are skipped, since a ray from there crosses the ring an even number of times.
    """
    edges = rings.selectExpr(
        "tz",
        "array_min(points.lon) AS ring_west",
        "transform(points, (corner, at) -> struct(corner, points[(at + 1) % size(points)] AS following)) AS sides",
    ).selectExpr("tz", "ring_west", "inline(sides)")
    edges = edges.selectExpr(
        "tz",
        "ring_west",
        "corner.lon AS from_lon",
        "corner.lat AS from_lat",
        "following.lon AS to_lon",
        "following.lat AS to_lat",
    ).filter(is_finite(F.expr("ring_west + from_lon + from_lat + to_lon + to_lat")))
    grid_rows = F.sequence(_grid_row("from_lat"), _grid_row("to_lat"))
    grid_columns = F.sequence(
        _grid_column("ring_west"), _grid_column(F.greatest("from_lon", "to_lon"))
    )
    return (
        edges.withColumn("cell_row", F.explode(grid_rows))
        .withColumn("cell_column", F.explode(grid_columns))
        .drop("ring_west")
    )


def _grid_row(latitude: Column | str) -> Column:
    return F.floor(as_column(latitude) / CELL_HEIGHT_DEGREES)


def _grid_column(longitude: Column | str) -> Column:
    return F.floor(as_column(longitude) / CELL_WIDTH_DEGREES)
