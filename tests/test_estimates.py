"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from canlake import schemas
from canlake.analytics.traffic import distinct_payloads, payload_sketches
from canlake.queries import frames, signals
from tests.support import (
    make_frame,
    collect_sorted_rows,
    run_sql,
    table,
    arrow_to_tuples,
)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    query = """
        SELECT common_signal_name, list(value ORDER BY value) FROM signal_values
        WHERE common_signal_name IS NOT NULL AND isfinite(value) GROUP BY ALL
    """
    values_by_signal = dict(arrow_to_tuples(run_sql(data_dir, query)))
    approx_rows = collect_sorted_rows(signals.approx_signal_quantiles(spark, data_dir))
    assert [row[:2] for row in approx_rows] == sorted(
        (name, len(values)) for name, values in values_by_signal.items()
    )
    for name, count, *estimates in approx_rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.01, 0.5, 0.95, 0.99), estimates):
            lower_rank = bisect_left(values_by_signal[name], estimate)
            upper_rank = bisect_right(values_by_signal[name], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * count + 1
                and upper_rank >= (quantile - 0.002) * count - 1
            )


def test_approx_distinct_payload_counts_are_within_five_percent(spark, data_dir):
    query = """
        SELECT pgn, count(*), count(DISTINCT [b1, b2, b3, b4, b5, b6, b7, b8]::VARCHAR) FROM can_frames
        GROUP BY ROLLUP (pgn) ORDER BY pgn NULLS FIRST
    """
    exact_rows = arrow_to_tuples(run_sql(data_dir, query))
    approx_rows = collect_sorted_rows(frames.approx_distinct_payloads(spark, data_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for (*_, estimate), (*_, exact) in zip(approx_rows, exact_rows):
        assert estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_sketches_merge_across_files_and_distinguish_null_positions(spark):
    earlier_df = table(
        spark,
        schemas.FRAMES,
        [
            make_frame(1, [1, None]),
            make_frame(2, [None, 1]),
            make_frame(None),
            make_frame(3, [11, 1]),
        ],
    )
    later_df = table(
        spark,
        schemas.FRAMES,
        [
            make_frame(1, [1], file_name="b.asc"),
            make_frame(2, [1, 11], file_name="b.asc"),
        ],
    )
    merged_df = distinct_payloads(
        payload_sketches(earlier_df).union(payload_sketches(later_df))
    )
    assert collect_sorted_rows(merged_df) == [(None, 6, 5), ("0xF004", 6, 5)]
