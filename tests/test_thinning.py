import math
from collections import defaultdict

import numpy as np
import pytest

from canlake import schemas
from canlake.analytics import thinning
from canlake.analytics.thinning import thin_signals
from canlake.queries import signals
from canlake.sources.tables import read_table
from tests.support import SECOND, collect_sorted_rows, sample, read_signal_series, table


def points_kept_naively(points):
    times = np.array([ats - points[0][0] for ats, _ in points])
    values = np.array([value for _, value in points])
    retained_indices = sorted({0, len(points) - 1})
    while (
        errors := np.abs(
            values - np.interp(times, times[retained_indices], values[retained_indices])
        )
    ).max() > 0.05 * np.ptp(values):
        retained_indices = sorted([*retained_indices, errors.argmax()])
    return len(retained_indices)


def assert_valid_downsampling(downsampled_rows, series):
    retained_points = defaultdict(list)
    for file_name, signal, ats, value in downsampled_rows:
        retained_points[file_name, signal].append((ats, value))
    assert retained_points.keys() == series.keys()
    for key, points in series.items():
        assert len(set(retained_points[key]) & set(points)) == len(retained_points[key])
        assert (retained_points[key][0], retained_points[key][-1]) == (
            points[0],
            points[-1],
        )
        start_ats = points[0][0]
        times, values = np.array([(ats - start_ats, value) for ats, value in points]).T
        polyline = np.array(
            [(ats - start_ats, value) for ats, value in retained_points[key]]
        ).T
        assert (
            np.abs(values - np.interp(times, *polyline))
            <= 0.05 * np.ptp(values) + 1e-9 * np.abs(values)
        ).all()
        assert np.ptp(values) > 0 or len(retained_points[key]) <= 2


def test_compression_stays_within_tolerance_with_few_points(spark, data_dir):
    series = read_signal_series(data_dir)
    downsampled_rows = collect_sorted_rows(
        signals.compress_signal_series(spark, data_dir)
    )
    assert_valid_downsampling(downsampled_rows, series)
    assert len(downsampled_rows) <= 1.02 * sum(
        map(points_kept_naively, series.values())
    )


def test_chunked_series_stay_within_tolerance(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("canlake.analytics.thinning.SINGLE_SPLIT_ROUNDS", 2)
    downsampled_df = thin_signals(
        read_table(spark, awkward_dir, "signal_values"), points_per_piece=20
    )
    assert_valid_downsampling(
        collect_sorted_rows(downsampled_df), read_signal_series(awkward_dir)
    )


def test_long_constant_series_keeps_only_endpoints(spark):
    samples_df = table(
        spark,
        schemas.SIGNALS,
        [sample("gear", i * 30 * SECOND, 2.0) for i in range(200)],
    )
    assert collect_sorted_rows(
        thin_signals(samples_df, points_per_piece=10), "ats"
    ) == [(0,), (199 * 30 * SECOND,)]


def test_long_periodic_signal_point_count_is_close_to_reference(spark):
    noise = np.random.default_rng(2).normal(0, 0.5, 20_000)
    points = [
        (i * 10_000, round(100 * math.sin(i / 40) + error, 1))
        for i, error in enumerate(noise.tolist())
    ]
    downsampled_rows = collect_sorted_rows(
        thin_signals(
            table(spark, schemas.SIGNALS, [sample("angle", *point) for point in points])
        )
    )
    assert_valid_downsampling(downsampled_rows, {("a.asc", "angle"): points})
    assert len(downsampled_rows) <= 1.1 * points_kept_naively(points)


@pytest.mark.parametrize("points_per_piece", [100_000, 2_000])
def test_long_piecewise_linear_signal_point_count_is_close_to_reference(
    spark, points_per_piece
):
    waveforms = {"ramp": np.linspace(0, 1, 20_000)}
    for cycles in (1, 4, 9):
        phase = np.linspace(0, cycles, 20_000) % 1
        triangle = np.abs(2 * phase - 1)
        waveforms |= {
            f"triangle {cycles}": triangle,
            f"sawtooth {cycles}": phase,
            f"trapezoid {cycles}": triangle.clip(0.3, 0.7),
        }
    series = {
        ("a.asc", name): list(zip(range(0, 2 * 10**9, 100_000), waveform.tolist()))
        for name, waveform in waveforms.items()
    }
    samples_df = table(
        spark,
        schemas.SIGNALS,
        [
            sample(name, *point)
            for (_, name), signal_points in series.items()
            for point in signal_points
        ],
    )
    downsampled_rows = collect_sorted_rows(
        thin_signals(samples_df, points_per_piece=points_per_piece)
    )
    assert_valid_downsampling(downsampled_rows, series)
    for key, points in series.items():
        assert sum(
            row[:2] == key for row in downsampled_rows
        ) <= 1.25 * points_kept_naively(points), key


def test_oversized_segment_is_split_only_at_vertices(spark, monkeypatch):
    monkeypatch.setattr("canlake.analytics.thinning.SINGLE_SPLIT_ROUNDS", 1)
    triangle = np.abs(2 * (np.linspace(0, 4, 20_000) % 1) - 1)
    points = list(zip(range(0, 2 * 10**9, 100_000), triangle.tolist()))
    samples_df = table(
        spark, schemas.SIGNALS, [sample("angle", *point) for point in points]
    )
    downsampled_rows = collect_sorted_rows(
        thin_signals(samples_df, points_per_piece=600)
    )
    assert_valid_downsampling(downsampled_rows, {("a.asc", "angle"): points})
    assert len(downsampled_rows) <= points_kept_naively(points)


def test_plan_size_estimate_stays_bounded_across_iterations(spark):
    points = [(i * 60 * SECOND, (-1.1) ** i) for i in range(9)]
    samples_df = table(
        spark,
        schemas.SIGNALS,
        [sample("angle", *point) for point in points] + [sample("gear", 0, 1.0)],
    )
    downsampled_df = thin_signals(samples_df, points_per_piece=1)
    assert_valid_downsampling(
        collect_sorted_rows(downsampled_df),
        {("a.asc", "angle"): points, ("a.asc", "gear"): [(0, 1.0)]},
    )
    assert (
        len(
            str(
                downsampled_df._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        < 15
    )


def test_sequential_and_vectorised_splitting_keep_same_points():
    times = np.arange(4_000)
    rng = np.random.default_rng(3)
    for values in (
        times // 7 % 2 * 1.0,
        np.sin(times / 40),
        rng.normal(size=4_000).cumsum(),
        np.ones(4_000),
    ):
        initial_segments = [(0, 3_999, 0.05 * np.ptp(values))]
        short_segments = list(
            thinning._iter_short_segments(times, values, initial_segments.copy())
        )
        retained_indices = [
            thinning._douglas_peucker_indices(
                times, values, *map(np.array, zip(*segments))
            )
            for segments in (initial_segments, short_segments)
        ]
        assert (
            np.array_equal(*retained_indices)
            and max(end - start for start, end, _ in short_segments)
            <= thinning.MAX_VECTORISED_SEGMENT_POINTS
        )
