import random
from collections import Counter
from itertools import groupby, pairwise

from hypothesis import given
from hypothesis import strategies as st

from canlake import schemas
from canlake.analytics.rainflow import extract_full_cycles, rainflow_cycles
from canlake.queries import signals
from tests.support import SECOND, collect_sorted_rows, sample, read_signal_series, table


def reference_rainflow_count(values):
    """Return full- and half-cycle ranges by repeatedly removing the leftmost closed cycle."""
    deduped = [value for value, _ in groupby(values)]
    local_extrema = [
        b for a, b, c in zip(deduped, deduped[1:], deduped[2:]) if (a < b) != (b < c)
    ]
    reversals = deduped[:1] + local_extrema + deduped[1:][-1:]
    full_ranges = []
    while True:
        for i in range(len(reversals) - 3):
            a, b, c, d = reversals[i : i + 4]
            if abs(b - c) <= abs(a - b) and abs(b - c) <= abs(c - d):
                full_ranges.append(abs(b - c))
                del reversals[i + 1 : i + 3]
                break
        else:
            return full_ranges, [abs(a - b) for a, b in pairwise(reversals)]


def expected_rows(values_by_file):
    rows = []
    for file_name, values in values_by_file.items():
        full_counts, half_counts = (
            Counter(int(cycle_range / 10) for cycle_range in ranges)
            for ranges in reference_rainflow_count(values)
        )
        rows += [
            (file_name, range_bin, full_counts[range_bin], half_counts[range_bin])
            for range_bin in full_counts | half_counts
        ]
    return sorted(rows)


def test_cycles_match_reference_implementation(spark, data_dir):
    pressures = {
        file_name: [value for _, value in points]
        for (file_name, signal), points in read_signal_series(data_dir).items()
        if signal == "hydraulic_pressure"
    }
    assert collect_sorted_rows(
        signals.rainflow_cycles(spark, data_dir)
    ) == expected_rows(pressures)


def test_cycles_close_across_minute_and_day_boundaries(spark):
    rng = random.Random(1)
    random_values = [float(rng.randrange(0, 300, 5)) for _ in range(900)]
    values_by_file = {
        "long.asc": random_values,
        "flat.asc": [3.0] * 5,
        "one.asc": [1.0],
    }
    timestamps = [i * 7 * SECOND + i // 100 * 90_000 * SECOND for i in range(900)]
    records = [
        sample("hydraulic_pressure", ats, value, file_name=name)
        for name, series in values_by_file.items()
        for ats, value in zip(timestamps, series)
    ]
    assert collect_sorted_rows(
        rainflow_cycles(table(spark, schemas.SIGNALS, records))
    ) == expected_rows(values_by_file)


@given(st.lists(st.lists(st.integers(0, 6), max_size=12), max_size=5))
def test_chunked_count_with_merged_residues_matches_full_series_count(chunks):
    chunk_results = [extract_full_cycles(chunk) for chunk in chunks]
    cross_chunk_ranges, residue = extract_full_cycles(
        value for _, chunk_residue in chunk_results for value in chunk_residue
    )
    full_ranges, half_ranges = reference_rainflow_count(
        [value for chunk in chunks for value in chunk]
    )
    assert sorted(
        cross_chunk_ranges
        + [cycle_range for ranges, _ in chunk_results for cycle_range in ranges]
    ) == sorted(full_ranges)
    assert [abs(a - b) for a, b in pairwise(residue)] == half_ranges
