"""Check that skew-resistant operators match their built-in equivalents and produce the expected query plans."""

import random
import re
from fractions import Fraction
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from canlake import schemas
from canlake.analytics.alignment import rolling_stats
from canlake.analytics.faults import EPISODE_KEYS, freeze_frames
from canlake.analytics.timing import message_gaps
from canlake.operators.clock import extract_frames
from canlake.operators.decode import decode_frames
from canlake.operators.downsample import downsample_wide, reduce_tallies
from canlake.operators.intervals import range_join
from canlake.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from canlake.operators.partitions import aggregate_in_bounded_partitions
from canlake.operators.quantiles import describe_integers
from canlake.operators.series import BLOCK, SeriesSpec
from canlake.plans.lake import Lake, read_fleet
from canlake.plans.maintenance import compact_published
from canlake.queries import get_query_registry
from canlake.queries.definitions import load_sql
from canlake.sources.tables import read_table
from tests.support import (
    SECOND,
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    sample,
    table,
    arrow_to_tuples,
    utc,
)

QUERIES = get_query_registry()
SERIES = SeriesSpec(["key"], ties=["tie"], block_width=10)


def full_series_window():
    return Window.partitionBy("key").orderBy("ats", "tie")


def assert_time_windows_partitioned_by_block(df):
    window_partition_keys = re.findall(
        r"windowspecdefinition\(([^)]*?)\b(?:ats|_w0)#", get_physical_plan(df)
    )
    assert window_partition_keys and all(
        BLOCK in keys for keys in window_partition_keys
    )


@pytest.fixture(scope="module")
def events(spark):
    """Return events skewed towards one hot key, with timestamp ties, bursts and long gaps."""
    rng = random.Random(5)
    event_keys = {
        (
            rng.choice(["hot", "hot", "hot", "a", "b", None]),
            rng.randrange(-6, 6) ** 3 + rng.randrange(9),
            tie,
        )
        for tie in range(3)
        for _ in range(150)
    }
    rows = [
        (*event_key, rng.randrange(99)) for event_key in sorted(event_keys, key=str)
    ]
    return spark.createDataFrame(rows, "key string, ats long, tie int, value long")


@pytest.fixture
def nothing_is_small(setting):
    setting(BROADCAST_LIMIT_SETTING, "-1")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("canlake.operators.partitions.ROWS_PER_TASK", 100)


def test_with_previous_matches_lag_across_empty_blocks(events):
    expected_df = events.withColumn("before", F.lag("value").over(full_series_window()))
    assert collect_sorted_rows(
        SERIES.with_previous(events), *events.columns, "previous.value"
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("reach", [0, 3, 10])
def test_with_neighbours_crosses_block_boundaries_within_reach(events, reach):
    neighbour_cols = [
        F.when(
            F.abs(offset_fn("ats").over(full_series_window()) - F.col("ats")) <= reach,
            offset_fn("value").over(full_series_window()),
        )
        for offset_fn in (F.lag, F.lead)
    ]
    actual_df = SERIES.with_neighbours(events, reach)
    assert collect_sorted_rows(
        actual_df, *events.columns, "previous.value", "next.value"
    ) == collect_sorted_rows(events.select("*", *neighbour_cols))


def test_with_neighbours_rejects_reach_above_block_width(events):
    with pytest.raises(ValueError):
        SERIES.with_neighbours(events, 11)


@pytest.mark.parametrize("combine", [F.sum, F.min, F.max])
def test_running_aggregates_accumulate_across_blocks(events, combine):
    value_expr = F.when(F.col("value") % 7 == 0, F.col("value"))
    expected_df = events.withColumn(
        "so_far", combine(value_expr).over(full_series_window())
    )
    assert collect_sorted_rows(
        SERIES.with_running(events, combine, so_far=value_expr)
    ) == collect_sorted_rows(expected_df)


def test_quantiles_across_value_ranges_are_exact(events):
    scaled_df = events.dropna().withColumn("value", F.col("ats") * F.col("value") * 50)
    expected_df = scaled_df.groupBy("key").agg(
        F.count("*"),
        F.min("value"),
        F.median("value"),
        F.max("value"),
        F.percentile_approx("value", 0.875, 10**6),
    )
    assert collect_sorted_rows(
        describe_integers(scaled_df, ["key"], "value", high=Fraction(7, 8))
    ) == collect_sorted_rows(expected_df)


def test_rolling_stats_matches_sql_without_range_frames(spark, awkward_dir):
    stats_df = rolling_stats(read_table(spark, awkward_dir, "signal_values"))
    assert_matches_sql(stats_df, awkward_dir, load_sql("rolling_signal_stats"))
    assert "RangeFrame" not in get_physical_plan(
        stats_df
    )  # Runtime must stay linear on dense windows


def test_range_join_handles_intervals_of_any_length(spark):
    points = [("k", ts) for ts in (-(2**63), -1, 0, 2**24 - 1, 2**24, 2**40, 2**62)]
    intervals = [
        ("k", *bounds)
        for bounds in [
            (0, 2**24),
            (-5, 2**35),
            (1, 2**50),
            (-(2**63), 2**63 - 1),
            (3, 3),
            (9, 1),
        ]
    ]
    left_df = spark.createDataFrame(points, ["key", "at"])
    right_df = spark.createDataFrame(intervals, ["key", "a", "b"])
    joined_df = range_join(left_df, right_df, ["key"], "at", "a", "b")
    assert collect_sorted_rows(joined_df) == sorted(
        ("k", ts, start, end)
        for _, ts in points
        for _, start, end in intervals
        if start <= ts < end
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, events, nothing_is_small, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)], ["key", "extra"]
    )
    assert collect_sorted_rows(
        join_lookup(events, lookup_df, ["key"], how)
    ) == collect_sorted_rows(events.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, nothing_is_small, setting
):
    setting("spark.sql.shuffle.partitions", "32")
    facts_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined_df = join_lookup(facts_df, spark.range(-1, 30_000).toDF("key"), ["key"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 4_000


def test_lookup_is_broadcast_only_within_size_limit(
    spark, events, nothing_is_small, setting
):
    lookup_df = spark.createDataFrame([("hot", "x" * 1000)], ["key", "text"])
    for limit, is_shuffled in (("2000", False), ("1000", True)):
        setting(BROADCAST_LIMIT_SETTING, limit)
        assert (
            "hashpartitioning"
            in get_physical_plan(join_lookup(events, lookup_df, ["key"]))
        ) == is_shuffled


@pytest.mark.parametrize(
    "name",
    [
        "parse_asc_frames",
        "frames_on_absolute_time",
        "frames_with_bus_alias",
        "decode_frames",
        "sample_buckets",
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, recorded_dir, name):
    assert not re.search(
        "partitioning|Python|Arrow",
        get_physical_plan(QUERIES[name](spark, recorded_dir)),
    )


@pytest.mark.parametrize("true_width", [False, True])
def test_decode_codegen_stays_below_jit_method_size_limit(
    spark, recorded_dir, setting, true_width
):
    setting("spark.sql.adaptive.enabled", "false")
    lines_df = read_table(spark, recorded_dir, "asc_lines")
    stored_frames_df = read_table(spark, recorded_dir, "can_frames")
    for frames_df in (extract_frames(lines_df), stored_frames_df):
        code = get_physical_plan(
            decode_frames(frames_df, read_fleet(spark, recorded_dir), true_width),
            "codegen",
        )
        assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_line_regex_is_evaluated_once(spark, recorded_dir):
    assert (
        get_physical_plan(
            QUERIES["frames_on_absolute_time"](spark, recorded_dir)
        ).count("([RT])x")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "clock_drift_per_file",
        "gateway_forwarding_delays",
        "multi_packet_messages",
        "payload_bit_activity",
        "message_dropouts",
        "resample_to_grid",
        "rolling_signal_stats",
        "geotag_samples",
        "state_episodes",
        "fuel_and_distance",
    ],
)
def test_time_windows_are_partitioned_by_block(spark, recorded_dir, name):
    assert_time_windows_partitioned_by_block(QUERIES[name](spark, recorded_dir))


def test_message_gaps_windows_are_partitioned_by_block(spark, recorded_dir):
    assert_time_windows_partitioned_by_block(
        message_gaps(read_table(spark, recorded_dir, "can_frames"))
    )


def test_signal_scan_uses_predicate_pushdown_and_column_pruning(spark, recorded_dir):
    plan = get_physical_plan(QUERIES["state_episodes"](spark, recorded_dir))
    assert "In(common_signal_name, [gear,pto_state,torque_mode])" in plan
    assert (
        "struct<file_name:string,ats:bigint,common_signal_name:string,value:double>"
        in plan
    )


def test_freeze_frames_does_not_shuffle_samples_per_episode(spark):
    onsets = range(-50, 100)
    points = {ats: float(ats * 7 % 11) for ats in range(-45, 85, 2)}
    episodes_df = spark.createDataFrame(
        [("a.asc", "1", "0x00", 1, 0, ats) for ats in onsets], list(EPISODE_KEYS)
    )
    records = [
        sample("load", ats, value - offset)
        for ats, value in points.items()
        for offset in (0, 20)
    ]
    freeze_frames_df = freeze_frames(
        episodes_df, table(spark, schemas.SIGNALS, records), lead_us=10
    )

    def build_expected_row(onset):
        ages = [age for age in range(10) if onset - age in points]
        values = [points[onset - age] for age in ages]
        return (
            (onset, values[0], ages[0], min(values), max(values))
            if ages
            else (onset, None, None, None, None)
        )

    assert not re.search(
        r"hashpartitioning\([^)]*common_signal_name",
        get_physical_plan(freeze_frames_df),
    )
    actual = collect_sorted_rows(
        freeze_frames_df,
        "active_ats",
        "onset_value",
        "age_us",
        "min_value",
        "max_value",
    )
    assert actual == list(map(build_expected_row, onsets))


@pytest.mark.parametrize("keys, shuffles", [(500, 1), (2, 2)])
def test_only_hot_keys_are_aggregated_before_repartitioning(
    spark, small_tasks, keys, shuffles
):
    input_df = spark.range(1_000).selectExpr(f"id % {keys} AS key", "id % 3 AS kind")
    aggregated_df = aggregate_in_bounded_partitions(
        input_df, ["key"], lambda df: df.groupBy("key", "kind").count()
    )
    assert (
        get_physical_plan(aggregated_df).count("hashpartitioning") == shuffles
        and aggregated_df.rdd.getNumPartitions() == 10
    )
    assert collect_sorted_rows(aggregated_df) == collect_sorted_rows(
        input_df.groupBy("key", "kind").count()
    )


def test_compaction_bounds_file_size_with_identical_timestamps(
    spark, small_tasks, tmp_path
):
    base_record = {
        "project_name": "grain",
        "data_year": 2024,
        "file_name": "a.asc",
        "utc_epoch": 0,
    }
    values = [None, float("nan"), -0.0, *map(float, range(498))]
    records = [
        {**base_record, "metric_value": value, "ingest_ts": utc(2024, 1, day)}
        for day in (1, 2)
        for value in values
    ]
    published = Lake(spark, str(tmp_path)).published
    published.append(table(spark, schemas.PUBLISHED, records))
    assert collect_sorted_rows(compact_published(published)) == [
        ("grain", 2024, "a.asc", 1_002, 500, utc(2024, 1, 2))
    ]
    assert (
        max(
            count
            for _, count in published.read()
            .groupBy(F.input_file_name())
            .count()
            .collect()
        )
        < 100
    )


def test_compaction_uses_single_sort_and_shuffle(spark, awkward_dir, tmp_path):
    published = Lake(spark, str(tmp_path), publish_as="sorted_once").published
    published.append(read_table(spark, awkward_dir, "published_metrics"))
    with mock.patch.object(
        published, "overwrite", wraps=published.overwrite
    ) as mock_overwrite:
        compact_published(published)
    plan = get_physical_plan(mock_overwrite.call_args.args[0], "simple")
    assert (
        plan.count("Sort [") == plan.count("Exchange") == 1 and "Aggregate" not in plan
    )
    for part_file in Path(published.current_folder()).rglob("*.parquet"):
        stored_rows = arrow_to_tuples(
            pq.ParquetFile(part_file).read(["file_name", "utc_epoch"])
        )
        assert stored_rows == sorted(stored_rows)


def test_compaction_deduplicates_nulls_nans_and_signed_zeros(spark, tmp_path):
    early = utc(2024, 1, 1)
    late = utc(2024, 1, 2)
    nan = float("nan")
    rows = [
        *[(None, None, ingest_ts) for ingest_ts in (None, early, early)],
        *[("", nan, None)] * 2,
        *[
            ("a.asc", 0.0, early),
            ("a.asc", -0.0, late),
            ("a.asc", 1.0, early),
            ("A.asc", 1.0, late),
        ],
    ]
    columns = ("file_name", "metric_value", "ingest_ts")
    published = Lake(spark, str(tmp_path)).published
    published.append(
        table(spark, schemas.PUBLISHED, [dict(zip(columns, row)) for row in rows])
    )
    compact_published(published)
    assert [
        (name, str(value), ingest_ts)
        for name, value, ingest_ts in collect_sorted_rows(published.read(), *columns)
    ] == [
        (None, "None", early),
        ("", "nan", None),
        ("A.asc", "1.0", late),
        ("a.asc", "0.0", late),
        ("a.asc", "1.0", early),
    ]


def test_compaction_reads_large_published_file_in_bounded_partitions(
    spark, small_tasks, setting, tmp_path
):
    setting("spark.sql.files.openCostInBytes", "1")
    records = [
        {"project_name": "grain", "data_year": 2024, "utc_epoch": epoch}
        for epoch in range(5_000)
    ]
    published = Lake(spark, str(tmp_path), publish_as="one_file").published
    partition_sizes = []
    published.append(table(spark, schemas.PUBLISHED, records).coalesce(1))

    def record_partition_sizes(_):
        partition_sizes.extend(
            count
            for _, count in published.read()
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )

    with mock.patch.object(published, "overwrite", record_partition_sizes):
        compact_published(published)
    assert sum(partition_sizes) == 5_000 and max(partition_sizes) <= 300


def test_downsample_wide_bounds_partition_size(spark, small_tasks):
    records = [
        sample("load", i * SECOND // 2, float(i), downsample_mode="median")
        for i in range(2_000)
    ]
    wide_df = downsample_wide(
        table(spark, schemas.SIGNALS, [*records, sample("only_at_start", 0, 1.0)]), 1
    )
    assert collect_sorted_rows(wide_df) == [
        (second, "a.asc", 2 * second + 0.5) for second in range(1, 1_000)
    ]
    assert (
        max(
            count
            for _, count in wide_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 100
    )


def test_downsample_wide_scans_input_only_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    records = [
        sample("ignored", 0, None, downsample_mode=None),
        *[sample("load", SECOND, 7.0)] * 2,
        *[sample("load", ats, 1.0) for ats in (None, -(2**63))],
        *[
            sample("load", second * SECOND, 2.0, file_name=name)
            for second in (3, 4)
            for name in (None, "")
        ],
        sample("load", None, 3.0, file_name="untimed.asc"),
    ]
    samples_df = table(spark, schemas.SIGNALS, records).mapInArrow(
        count_rows, schemas.SIGNALS
    )
    assert collect_sorted_rows(downsample_wide(samples_df, 1, ["load"])) == [
        (1, "a.asc", 7.0),
        (4, "", 2.0),
    ]
    assert rows_read.value == 2 * len(records)
    assert (
        collect_sorted_rows(
            downsample_wide(samples_df.filter("ats IS NULL"), 1, ["load"])
        )
        == []
    )


def test_unselected_signals_keep_output_rows_but_are_not_ranked(spark):
    unselected_records = [
        sample(f"other {i % 5}", i * SECOND // 20, float(i), downsample_mode="median")
        for i in range(60)
    ]
    samples_df = table(
        spark,
        schemas.SIGNALS,
        [
            *unselected_records,
            sample("load", SECOND, 7.0),
            sample("empty", 3 * SECOND, None),
        ],
    )
    with mock.patch(
        "canlake.operators.downsample.reduce_tallies", wraps=reduce_tallies
    ) as mock_reduce:
        assert collect_sorted_rows(downsample_wide(samples_df, 1, ["load"])) == [
            (1, "a.asc", 7.0),
            (2, "a.asc", None),
        ]
    assert mock_reduce.call_args.args[0].count() <= 4
