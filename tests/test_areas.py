import math
import random
from collections import defaultdict

import pytest

from canlake import schemas
from canlake.analytics.areas import worked_areas
from canlake.operators.components import connected_components
from canlake.queries import signals
from canlake.queries.definitions import load_sql
from tests.support import collect_sorted_rows, run_sql, sample, table, arrow_to_tuples


def flood_fill(fixes):
    files_by_cell = defaultdict(list)
    for file_name, _, latitude, longitude in fixes:
        if abs(latitude) <= 90 and abs(longitude) <= 180:
            files_by_cell[
                math.floor(longitude * 5000), math.floor(latitude * 5000)
            ].append(file_name)
    areas, unvisited = [], set(files_by_cell)
    while unvisited:
        area = [unvisited.pop()]
        for x, y in area:
            neighbors = {
                (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbors
            area += neighbors
        files = [file_name for cell in area for file_name in files_by_cell[cell]]
        areas.append((*min(area), len(area), len(files), len(set(files))))
    return sorted(areas)


def test_areas_match_flood_fill(spark, data_dir):
    fixes = arrow_to_tuples(run_sql(data_dir, load_sql("position_fixes")))
    assert collect_sorted_rows(
        signals.worked_field_clusters(spark, data_dir)
    ) == flood_fill(fixes)


def test_areas_merge_across_tiles_around_origin(spark):
    rng = random.Random(2)
    coordinates = [
        (rng.uniform(-20, 20) / 5000, rng.uniform(-20, 20) / 5000) for _ in range(800)
    ]
    coordinates += [(90.0, 180.0), (90.0, -180.0), (-90.0, -180.0), (90.1, 0.0)]
    fixes = [
        (f"{ats % 5}.asc", ats, latitude, longitude)
        for ats, (latitude, longitude) in enumerate(coordinates)
    ]
    records = [
        sample(axis, ats, value, file_name=file_name)
        for file_name, ats, *position in fixes
        for axis, value in zip(("latitude", "longitude"), position)
    ]
    assert collect_sorted_rows(
        worked_areas(table(spark, schemas.SIGNALS, records), tile_cells=3)
    ) == flood_fill(fixes)


@pytest.mark.parametrize("edges_per_task", [0, 1000])
def test_connected_components_of_chain_star_and_cycle(spark, edges_per_task):
    chain_nodes = random.Random(3).sample(range(100, 130), 30)
    star_edges = [(50, node) for node in range(40, 60)]
    cycle_edges = [(-3, 1), (1, 2), (2, -3), (2, 1)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *cycle_edges, (7, 7)]
    expected = (
        [(node, 100) for node in range(101, 130)]
        + [(node, 40) for node in range(41, 60)]
        + [(1, -3), (2, -3)]
    )
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    assert collect_sorted_rows(
        connected_components(edges_df, edges_per_task)
    ) == sorted(expected)
