import statistics

import pytest

from canlake import schemas
from canlake.analytics.baselines import clipped_baselines
from canlake.queries import fleet
from canlake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    table,
    arrow_to_tuples,
)

VALUES_BY_METRIC_SQL = """
    SELECT machine_vin, metric_name, list(metric_value) FROM published_metrics
    WHERE metric_name IS NOT NULL AND isfinite(metric_value) GROUP BY ALL
"""


def reference_sigma_clip(values):
    inliers, passes = values, 0
    while passes < 10:
        mean, stddev = statistics.mean(inliers), statistics.pstdev(inliers)
        next_inliers = [
            value for value in inliers if abs(value - mean) <= 3.000001 * stddev
        ]
        if next_inliers == inliers:
            break
        inliers, passes = next_inliers, passes + 1
    return (
        len(inliers),
        len(values) - len(inliers),
        passes,
        statistics.mean(inliers),
        statistics.pstdev(inliers),
    )


def expected_rows(data_dir):
    return [
        (vin, name, *reference_sigma_clip(values))
        for vin, name, values in arrow_to_tuples(
            run_sql(data_dir, VALUES_BY_METRIC_SQL)
        )
    ]


def test_baselines_match_reference_sigma_clipping(spark, data_dir):
    assert_same_rows(
        collect_sorted_rows(fleet.clipped_signal_baselines(spark, data_dir)),
        expected_rows(data_dir),
    )


def test_baselines_handle_mixed_group_sizes(spark, recorded_dir):
    baselines_df = clipped_baselines(
        read_table(spark, recorded_dir, "published_metrics"), values_per_task=20
    )
    assert_same_rows(collect_sorted_rows(baselines_df), expected_rows(recorded_dir))


@pytest.mark.parametrize("values_per_task", [0, 1000])
def test_clipping_stops_after_ten_passes_or_at_zero_variance(spark, values_per_task):
    metrics = {
        "spiky": [1.0, 2.0] * 20 + [10.0**power for power in range(2, 16)],
        "flat": [0.1] * 49 + [4e9],
        "lone": [7.0],
    }
    records = [
        {"machine_vin": "V", "metric_name": name, "metric_value": v}
        for name in metrics
        for v in metrics[name]
    ]
    rows = collect_sorted_rows(
        clipped_baselines(
            table(spark, schemas.PUBLISHED, records), values_per_task=values_per_task
        )
    )
    assert_same_rows(
        rows,
        [
            ("V", name, *reference_sigma_clip(values))
            for name, values in metrics.items()
        ],
    )
    assert (rows[0][-1], rows[2][4]) == (0.0, 10)
