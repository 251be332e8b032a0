"""Tests for pipeline operator options beyond the defaults used by the named queries."""

import math

import pytest
from pyspark.sql import functions as F

from canlake import schemas
from canlake.operators import downsample, machines, worklist, zones
from canlake.operators.publish import published_metrics
from canlake.queries import files, signals
from canlake.sources.tables import read_table
from tests.support import (
    MAC,
    SECOND,
    make_frame,
    log_name,
    collect_sorted_rows,
    sample,
    table,
    utc,
)

ASSIGNMENT = {
    "mac_address": MAC,
    "machine_vin": "V",
    "machine_build_version": "v1",
    "start_ts": utc(2020, 1, 1),
}


@pytest.fixture
def entries(spark):
    names = ["b_can.asc", "a-can.asc", "can.asc", "b_can.asc", "C_can.asc"]
    rows = [(f"/{i}/{name}", name, i) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, ["path", "file_name", "size"])


def test_suffix_is_matched_as_pattern_unless_literal(entries):
    assert collect_sorted_rows(
        worklist.filter_by_suffix(entries, "_can.asc"), "size"
    ) == [(0,), (1,), (3,), (4,)]
    assert collect_sorted_rows(
        worklist.filter_by_suffix(entries, "_can.asc", literal=True), "size"
    ) == [(0,), (3,), (4,)]


def test_anti_join_keeps_all_entries_when_target_is_missing(entries):
    assert worklist.anti_join_files(entries, None).count() == 5
    assert collect_sorted_rows(
        worklist.anti_join_files(entries, worklist.filter_larger_than(entries, 2)),
        "size",
    ) == [(1,), (2,)]


@pytest.mark.parametrize("batch_size, count", [(3, 3), (9, 5), (0, 5), (-1, 5)])
def test_batch_entries_are_numbered_in_file_name_order(
    entries, setting, batch_size, count
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    batch = worklist.take_numbered_batch(entries, batch_size)
    assert (
        collect_sorted_rows(batch, "batch_position", "size")
        == [(1, 4), (2, 1), (3, 0), (4, 3), (5, 2)][:count]
    )


def test_worklist_applies_suffix_size_and_batch_size_options(spark, recorded_dir):
    csv_files = files.select_files_to_process(spark, recorded_dir, ".csv")
    assert {name[-4:] for (name,) in collect_sorted_rows(csv_files, "file_name")} == {
        ".csv"
    }
    assert (
        files.select_files_to_process(spark, recorded_dir, size_above=2**60).count()
        == 0
    )
    assert (
        0
        < files.select_files_to_process(spark, recorded_dir, batch_size=9)
        .select("path")
        .distinct()
        .count()
        <= 9
    )


def test_raw_columns_can_be_kept(spark, recorded_dir):
    assert (
        signals.read_signals_for_worklist(spark, recorded_dir, keep_raw=True).columns
        == schemas.SIGNALS.names
    )


def test_point_in_time_join_accepts_custom_column_names(spark):
    events = spark.createDataFrame(
        [("k", 9), ("k", 10), ("k", 20)], "unit string, seen bigint"
    )
    start, end = (utc(1970, 1, 1, 0, 0, second, 900) for second in (10, 20))
    periods = spark.createDataFrame([("k", start, end)], ["id", "a", "b"])
    assert collect_sorted_rows(
        machines.join_valid_at(events, periods, "unit", "id", "seen", "a", "b")
    ) == [("k", 10, "k")]


@pytest.mark.parametrize(
    "open_end, aliases", [(False, ["Engine", "B", "C"]), (True, ["Engine", "Cab", "C"])]
)
def test_open_ended_alias_matches_only_when_enabled(spark, open_end, aliases):
    base_alias = {"machine_vin": "V", "machine_build_version": "v1", "start_ts": "0"}
    alias_records = [
        {**base_alias, "bus_number": 1, "bus_alias": "Engine", "end_ts": 2**40},
        {**base_alias, "bus_number": 2, "bus_alias": "Cab"},
    ]
    aliased = machines.with_bus_alias(
        table(
            spark,
            schemas.FRAMES,
            [make_frame(0, net=net, file_name=log_name()) for net in "123"],
        ),
        table(spark, schemas.ASSIGNMENTS, [ASSIGNMENT]),
        table(spark, schemas.BUS_ALIASES, alias_records),
        open_end,
    )
    assert collect_sorted_rows(aliased, "native_bus", "alias") == list(
        enumerate(aliases, start=1)
    )


def test_each_downsample_mode_applies_its_aggregation(spark):
    values = [None, 3.0, 1.0, 2.0, 2.0, 1.0, 9.0, 4.0, 5.0, None]
    records = [
        sample("s", SECOND + i, value, downsample_mode=mode)
        for mode in downsample.MODES
        for i, value in enumerate(values)
    ]
    bucketed = downsample.with_sample_time(
        table(spark, schemas.SIGNALS, [sample("s", 0, 99.0), *records]), rate=1
    )
    value_by_mode = dict(
        collect_sorted_rows(
            downsample.aggregate_by_mode(bucketed), "downsample_mode", "value"
        )
    )
    assert value_by_mode == {
        "max": 9.0,
        "median": 2.5,
        "mode": 2.0,
        "first": 3.0,
        "last": 5.0,
        "timestamp": 9.0,
    }


def test_only_median_and_mode_need_per_value_counts(spark):
    records = [
        sample("s", ats, float(ats % 7), downsample_mode=mode)
        for mode in downsample.MODES
        for ats in range(100)
    ]
    value_counts = downsample.tally_values(
        table(spark, schemas.SIGNALS, records).withColumn("sample", F.lit(0))
    )
    rows_by_mode = dict(
        collect_sorted_rows(value_counts.groupBy("downsample_mode").count())
    )
    assert rows_by_mode == {
        "max": 1,
        "median": 7,
        "mode": 7,
        "first": 1,
        "last": 1,
        "timestamp": 1,
    }


def test_warns_when_rate_exceeds_sample_time_resolution(spark):
    with pytest.warns(UserWarning, match="merged"):
        downsample.with_sample_time(table(spark, schemas.SIGNALS, []), rate=11)


def test_wide_columns_handle_name_collisions_and_special_characters(spark):
    names = ["gear", "Gear", "file_name", "a.b `c`"]
    records = [
        sample("gear", 0, 0.0),
        *[sample(name, SECOND, float(i)) for i, name in enumerate(names)],
    ]
    wide = downsample.downsample_wide(
        table(spark, schemas.SIGNALS, records), 1, [*names, "absent"]
    )
    assert wide.columns == [
        "time_stamp",
        "file_name",
        "gear",
        "Gear_",
        "file_name_",
        "a.b `c`",
        "absent",
    ]
    assert collect_sorted_rows(wide) == [(1, "a.asc", 0.0, 1.0, 2.0, 3.0, None)]

    conformed = downsample.with_signal_columns(wide, ["a.b `c`", "new", "Gear"])
    assert conformed.dtypes[2:] == [
        ("a.b `c`", "double"),
        ("new", "double"),
        ("Gear", "double"),
    ]
    assert collect_sorted_rows(conformed) == [(1, "a.asc", 3.0, None, 1.0)]


def test_time_zone_lookup_handles_holes_islands_overlaps_and_boundaries(
    spark, awkward_dir
):
    expected_zones = {
        (2.0, 2.0): "Europe/Berlin",
        (5.0, 5.0): None,
        (7.0, 7.0): "Europe/Berlin",
        (14.0, 14.0): "Asia/Kathmandu",
        (0.0, 0.0): "Europe/Berlin",
        (17.0, 5.0): None,
        (5.0, 17.0): None,
        (1e300, 2.0): None,
        (2.0, math.nan): None,
        (None, 2.0): None,
    }
    rows = [(i, *coordinates) for i, coordinates in enumerate(expected_zones)]
    positions = spark.createDataFrame(rows, ["at", "latitude", "longitude"])
    result = zones.with_time_zone(
        positions, read_table(spark, awkward_dir, "tz_rings"), ["at"]
    )
    assert collect_sorted_rows(result, "at", "tz") == list(
        enumerate(expected_zones.values())
    )


def test_published_rows_use_given_year_and_ingest_timestamp(spark, awkward_dir):
    samples = table(
        spark,
        schemas.SIGNALS,
        [sample("gear", ats, 1.0, file_name=log_name()) for ats in (SECOND, None)],
    )
    assignments = table(spark, schemas.ASSIGNMENTS, [ASSIGNMENT])
    rings = read_table(spark, awkward_dir, "tz_rings")
    published = published_metrics(samples, assignments, rings, 1999, utc(2025, 1, 1))
    expected = (1999, utc(1970, 1, 1, 0, 0, 1), None, utc(2025, 1, 1))
    assert collect_sorted_rows(
        published, "data_year", "utc_ts", "local_ts", "ingest_ts"
    ) == [expected]
