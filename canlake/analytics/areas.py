"""Detection of contiguous areas covered by machines."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.numeric import floor_div
from canlake.operators.components import (
    connected_components,
    local_connected_components,
)
from canlake.operators.joins import join_lookup
from canlake.operators.points import position_fixes
from canlake.workspace import checkpoint

CELLS_PER_DEGREE = 5000
TILE_CELLS = 512

# A cell's id is x * _COLUMN + y + _COLUMN / 2, so ids sort by x and then y.
_COLUMN = 1 << 32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _COLUMN - 1, _COLUMN, _COLUMN + 1)


def worked_areas(
    samples: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return one row per 8-connected component of grid cells with position fixes, keyed by its minimum cell.

    Components are first labelled locally in square tiles that overlap by one cell. The distributed
    connected-components step then only has to merge local components that share a cell in an overlap.
    """
    x = F.floor(F.col("longitude") * cells_per_degree)
    y = F.floor(F.col("latitude") * cells_per_degree)
    visits = checkpoint(
        position_fixes(samples)
        .where(
            F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
        )
        .groupBy((x * _COLUMN + y + _COLUMN // 2).alias("cell"), "file_name")
        .agg(F.count("*").alias("fixes"))
    )
    tiled = visits.select("cell").distinct()
    for name, coordinate in zip(("tile_x", "tile_y"), _unpack_cell_id("cell")):
        tiles = F.sequence(
            floor_div(coordinate - 1, tile_cells), floor_div(coordinate, tile_cells)
        )
        tiled = tiled.withColumn(name, F.explode(tiles))
    # A cell belongs to at most four tiles, which bounds the size of collect_set.
    local_components = checkpoint(
        tiled.groupBy("tile_x", "tile_y")
        .applyInPandas(_label_tile_components, "cell bigint, patch bigint")
        .groupBy("cell")
        .agg(F.min("patch").alias("node"), F.collect_set("patch").alias("patches"))
    )
    components = connected_components(
        local_components.select(
            F.col("node").alias("a"), F.explode("patches").alias("b")
        )
    )
    areas = join_lookup(local_components.drop("patches"), components, ["node"], "left")

    cell_x, cell_y = _unpack_cell_id(F.coalesce("component", "node"))
    return (
        visits.join(areas, "cell")
        .groupBy(cell_x.alias("cell_x"), cell_y.alias("cell_y"))
        .agg(
            F.count_distinct("cell").alias("cells"),
            F.sum("fixes").alias("fixes"),
            F.count_distinct("file_name").alias("files"),
        )
    )


def _unpack_cell_id(cell: Column | str) -> tuple[Column, Column]:
    return floor_div(cell, _COLUMN), F.pmod(cell, F.lit(_COLUMN)) - _COLUMN // 2


def _label_tile_components(tile: pd.DataFrame) -> pd.DataFrame:
    """Label each cell with the minimum cell id of its connected component within the tile."""
    cells = np.sort(tile["cell"].to_numpy())
    neighbours = cells[:, None] + np.array(_FORWARD_NEIGHBOUR_OFFSETS)
    neighbour_indices = np.searchsorted(cells, neighbours) % len(cells)
    is_occupied = cells[neighbour_indices] == neighbours
    roots = local_connected_components(
        len(cells), np.nonzero(is_occupied)[0], neighbour_indices[is_occupied]
    )
    return pd.DataFrame({"cell": cells, "patch": cells[roots]})
