"""Tests for the batch jobs, run on a small set of synthetic text logs."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from canlake import cli, schemas
from canlake.functions.times import epoch_micros
from canlake.operators.clock import extract_frames
from canlake.operators.decode import decode_frames
from canlake.operators.downsample import downsample_wide
from canlake.operators.worklist import get_pending_logs, with_file_name
from canlake.plans import maintenance, stages
from canlake.plans.lake import Lake, read_fleet
from canlake.plans.nightly import get_file_outcomes, run_nightly
from canlake.sources.listing import list_landing_folders
from canlake.sources.logs import LogFiles, LogTable, read_log_lines
from canlake.sources.store import KeyedStore
from canlake.sources.tables import read_table
from canlake.streaming import jobs
from tests.support import (
    MAC,
    SECOND,
    SimulatedCrash,
    create_arrow_table,
    make_frame,
    log_name,
    get_physical_plan,
    collect_sorted_rows,
    sample,
    stop_in_load,
    table,
    utc,
)

CLOCK_LINE = "0.5 1 18FEE61Cx Rx d 8 00 00 0A 05 04 27 FF FF"
INVALID_CLOCK_LINE = "0.5 1 18FEE61Cx Rx d 8 00 00 0A 0D 04 27 FF FF"
SPEED_LINES = [
    f"{seconds} 1 0CF00400x Rx d 2 {low_byte:02X} 01"
    for seconds, low_byte in [(2.6, 8), (0.6, 0), (1.6, 2), (1.7, 4)]
]
UNDATED_FILE = f"Logger{MAC}_undated.asc"

LOGS = {
    log_name(1): ["date today", CLOCK_LINE, *SPEED_LINES, "junk"],
    log_name(2): SPEED_LINES,
    log_name(3): [CLOCK_LINE],
    log_name(4): [CLOCK_LINE, SPEED_LINES[0]],
    UNDATED_FILE: [INVALID_CLOCK_LINE, SPEED_LINES[0]],
    log_name(1, mac="ff"): [CLOCK_LINE, *SPEED_LINES],
}
PURGED_FILE = log_name(5)

EXPECTED_OUTCOMES = [
    (log_name(1), 5, 4, 2, 4, None),
    (log_name(2), 0, 0, 0, 0, "extract"),
    (log_name(3), 1, 0, 0, 0, "parse"),
    (log_name(4), 2, 1, 0, 1, "downsample"),
    (PURGED_FILE, 0, 0, 0, 0, "extract"),
    (UNDATED_FILE, 2, 1, 0, 0, "downsample"),
]


@pytest.fixture
def inputs(tmp_path):
    """Create an input directory with the logs under raw/ and their metadata tables."""
    input_dir = tmp_path / "inputs"
    (input_dir / "raw").mkdir(parents=True)
    for name, lines in LOGS.items():
        (input_dir / "raw" / name).write_text("\r\n".join(lines))
    base_entry = {
        "stage": "raw",
        "project_name": "grain",
        "data_year": 2023,
        "size": 77,
    }
    assignment = {
        "mac_address": MAC,
        "project_name": "grain",
        "software_program": "alder",
        "start_ts": utc(1970, 1, 1),
    }
    message_fields = {
        "wire_pgn": "0xF004",
        "software_program": "alder",
        "start_bit": 0,
        "size_bits": 16,
    }
    signal_fields = {"common_signal_name": "engine_speed", "downsample_mode": "median"}
    records = {
        "file_listing": [
            {**base_entry, "path": f"{input_dir}/raw/{name}"}
            for name in [*LOGS, PURGED_FILE]
        ],
        "logger_assignments": [assignment],
        "signal_dictionary": [
            message_fields | signal_fields | {"scale_factor": 0.5, "scale_offset": 0.0}
        ],
    }
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            create_arrow_table(schema, records.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def published(spark, lake, awkward_dir):
    lake.published.append(read_table(spark, awkward_dir, "published_metrics"))
    return lake.published


def get_file_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def test_nightly_run_populates_all_stores_and_is_idempotent(lake, inputs):
    assert collect_sorted_rows(run_nightly(lake, inputs, 2024)) == EXPECTED_OUTCOMES
    start = int(utc(2024, 5, 1, 10).timestamp())
    wide_rows = collect_sorted_rows(
        lake.wide.read(), "time_stamp", "engine_speed", "gear"
    )
    assert wide_rows == [(start + 1, 129.5, None), (start + 2, 132.0, None)]
    assert collect_sorted_rows(lake.failures.read(), "failure_type", "file_name") == [
        ("downsample", log_name(4)),
        ("downsample", UNDATED_FILE),
        ("extract", log_name(2)),
        ("extract", PURGED_FILE),
        ("parse", log_name(3)),
        ("publish", UNDATED_FILE),
    ]
    source_metadata = collect_sorted_rows(
        lake.failures.read(), "project_name", "data_year", "mac_address", "file_size"
    )
    assert set(source_metadata) == {("grain", 2023, MAC, 77)}
    assert list(Path(lake.frames.path).glob(f"_loads/*/file_name={log_name(1)}"))
    assert list(
        Path(lake.published.path).glob("_loads/*/project_name=grain/data_year=2024")
    )

    mtimes_before = get_file_mtimes(lake.root)
    assert collect_sorted_rows(run_nightly(lake, inputs, 2024)) == EXPECTED_OUTCOMES
    assert get_file_mtimes(lake.root) == mtimes_before


def test_nightly_batches_skip_failed_files_and_resume_after_crash(lake, inputs):
    assert (
        collect_sorted_rows(run_nightly(lake, inputs, 2024, batch_size=3))
        == EXPECTED_OUTCOMES[:3]
    )
    with stop_in_load(lake.signals.path), pytest.raises(SimulatedCrash):
        run_nightly(lake, inputs, 2024, batch_size=2)
    assert (
        collect_sorted_rows(run_nightly(lake, inputs, 2024, batch_size=1))
        == EXPECTED_OUTCOMES
    )


def test_large_backlog_is_fully_extracted_across_multiple_loads(
    lake, inputs, monkeypatch
):
    monkeypatch.setattr(stages, "LOGS_PER_LOAD", 3)
    assert collect_sorted_rows(run_nightly(lake, inputs, 2024)) == EXPECTED_OUTCOMES
    assert len(lake.frames.loads()) == 2


def test_log_purged_after_extraction_is_still_published(spark, lake, inputs):
    def run_pipeline():
        run_nightly(
            lake,
            inputs,
            2024,
            listing=list_landing_folders(spark, [f"{inputs}/raw"], "grain", 2024),
        )

    with stop_in_load(lake.signals.path), pytest.raises(SimulatedCrash):
        run_pipeline()
    Path(inputs, "raw", log_name(1)).unlink()
    run_pipeline()
    assert collect_sorted_rows(get_file_outcomes(lake)) == [
        outcome for outcome in EXPECTED_OUTCOMES if outcome[0] != PURGED_FILE
    ]
    assert lake.obsolete_folders() == [f"{lake.signals.path}/_loads/load_no=1"]


def test_extract_reads_unusual_file_names_and_isolates_invalid_logs(
    spark, lake, tmp_path
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "folder.asc").mkdir(parents=True)
    for name in ("binary.asc", ".binary.asc"):
        (landing_dir / name).write_bytes(bytes(range(256)) * 50)
    for name in ("plain.asc", "_hidden.asc", "at 10:30.asc"):
        (landing_dir / name).write_text(f"{CLOCK_LINE}\r\n{SPEED_LINES[0]}\r\n")
    stages.extract(
        lake, list_landing_folders(spark, [str(landing_dir)], "grain", 2024), LogFiles()
    )
    expected = [
        (name, byte)
        for name in ("30.asc", "_hidden.asc", "plain.asc")
        for byte in (0, 8)
    ]
    assert collect_sorted_rows(lake.frames.read(), "file_name", "b1") == expected
    assert collect_sorted_rows(lake.failures.read(), "file_name") == [
        (".binary.asc",),
        ("binary.asc",),
        ("folder.asc",),
    ]


def test_invalid_rate_is_rejected_before_any_write(lake, inputs):
    with pytest.raises(ValueError):
        run_nightly(lake, inputs, 2024, rate=0.5)
    assert not get_file_mtimes(lake.root)


def test_backlog_resumes_from_incomplete_batch(spark, lake, inputs):
    entries = get_pending_logs(read_table(spark, inputs, "file_listing"))
    with stop_in_load(lake.frames.path, after=1), pytest.raises(SimulatedCrash):
        stages.extract_backlog(lake, entries, LogFiles(), batch_size=3)
    assert collect_sorted_rows(lake.frames.files()) == [
        (log_name(1), 5),
        (log_name(3), 1),
    ]
    mtimes_before = get_file_mtimes(lake.root)

    assert len(stages.extract_backlog(lake, entries, LogFiles(), batch_size=3)) == 2
    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()
    assert [
        count
        for _, count in collect_sorted_rows(
            lake.frames.read().groupBy("file_name").count()
        )
    ] == [5, 1, 2, 2, 5]


def test_log_table_source_yields_same_frames(spark, lake, inputs):
    lines = read_log_lines(spark, [f"{inputs}/raw"])
    entries = with_file_name(stages.build_listing_entries(lines.select("path")))
    assert (
        len(stages.extract_backlog(lake, entries, LogTable(lines), batch_size=4)) == 2
    )
    assert collect_sorted_rows(lake.frames.read()) == collect_sorted_rows(
        extract_frames(lines)
    )


def test_failed_files_are_retried_only_on_request(spark, lake, inputs):
    entries = get_pending_logs(read_table(spark, inputs, "file_listing"))
    stages.extract(lake, entries, LogFiles())
    Path(inputs, "raw", PURGED_FILE).write_text(CLOCK_LINE)
    assert stages.extract(lake, entries, LogFiles()) is None
    load = stages.extract(
        lake, entries, LogFiles(), intake=stages.BatchPolicy(retry_failed=True)
    )
    assert collect_sorted_rows(lake.frames.files(load)) == [(PURGED_FILE, 1)]


def test_samples_are_sorted_across_part_files(spark, lake, recorded_dir, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    frames = read_table(spark, recorded_dir, "can_frames").dropna(subset="ats")
    stages.decode(
        lake,
        stages.build_listing_entries(frames.select("file_name")),
        frames,
        read_fleet(spark, recorded_dir),
    )
    part_files = sorted(Path(lake.signals.path).glob("_loads/load_no=*/*.parquet"))
    sort_keys = [
        (row["file_name"], row["ats"])
        for part_file in part_files
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)


def test_backfill_is_idempotent(spark, lake, inputs):
    for _ in range(2):
        maintenance.backfill_signals(
            read_log_lines(spark, [f"{inputs}/raw"]),
            read_fleet(spark, inputs),
            lake.signals,
        )
        assert collect_sorted_rows(lake.signals.read(), "raw_value") == [
            (256,),
            (258,),
            (260,),
            (264,),
            (264,),
            (264,),
        ]


def test_redelivery_replaces_only_logs_that_yield_frames(spark, lake, inputs):
    def redeliver(*counters):
        lines = read_log_lines(
            spark, [f"{inputs}/raw/{log_name(counter)}" for counter in counters]
        )
        return [
            outcome
            for _, outcome in collect_sorted_rows(
                maintenance.replace_redelivered(lines, lake.frames)
            )
        ]

    assert redeliver(1, 3) == ["added", "added"]
    Path(inputs, "raw", log_name(1)).write_text(CLOCK_LINE)
    Path(inputs, "raw", log_name(3)).write_text("junk")
    assert redeliver(1, 3, 4) == ["replaced", "kept", "added"]
    stored_rows = collect_sorted_rows(lake.frames.read())
    assert [row[0] for row in stored_rows] == [
        log_name(1),
        log_name(3),
        log_name(4),
        log_name(4),
    ]
    redeliver(1, 3, 4)
    assert collect_sorted_rows(lake.frames.read()) == stored_rows


def test_stores_match_fresh_run_after_redelivery(spark, lake, inputs, tmp_path):
    def collect_store_rows(lake):
        return [
            collect_sorted_rows(store.read().drop("ingest_ts"))
            for store in (lake.frames, lake.signals, lake.wide, lake.published)
        ]

    run_nightly(lake, inputs, 2024)
    unaffected_rows = (
        lake.published.read().filter(f"file_name = '{log_name(4)}'").collect()
    )
    redelivered_logs = {
        log_name(1): [CLOCK_LINE],
        log_name(3): [CLOCK_LINE, *SPEED_LINES],
    }
    for name, lines in redelivered_logs.items():
        Path(inputs, "raw", name).write_text("\n".join(lines))
    maintenance.replace_redelivered(
        read_log_lines(spark, [f"{inputs}/raw/{name}" for name in redelivered_logs]),
        lake.frames,
    )
    with stop_in_load(lake.wide.path), pytest.raises(SimulatedCrash):
        run_nightly(lake, inputs, 2024)
    fresh_lake = Lake(spark, str(tmp_path / "fresh"))
    assert collect_sorted_rows(run_nightly(lake, inputs, 2024)) == collect_sorted_rows(
        run_nightly(fresh_lake, inputs, 2024)
    )
    assert collect_store_rows(lake) == collect_store_rows(fresh_lake)
    assert (
        lake.published.read().filter(f"file_name = '{log_name(4)}'").collect()
        == unaffected_rows
    )
    with pytest.raises(ValueError, match="1 rows per second"):
        run_nightly(lake, inputs, 2024, rate=2)


def test_downstream_update_reads_changes_once_and_retries_failures_on_request(
    spark, lake, inputs
):
    fleet = read_fleet(spark, inputs)
    rings = read_table(spark, inputs, "tz_rings")
    lake.frames.append(extract_frames(read_log_lines(spark, [f"{inputs}/raw"])))
    with (
        mock.patch.object(
            lake.signals, "changed_since", wraps=lake.signals.changed_since
        ) as changed_since_spy,
        mock.patch.object(
            lake.signals, "read_files", wraps=lake.signals.read_files
        ) as read_files_spy,
    ):
        stages.update_downstream(lake, fleet, rings, 2024)
    assert changed_since_spy.call_count == read_files_spy.call_count == 1

    lake.published.replace_files(
        lake.published.read().limit(0), cleared=lake.wide.files()
    )
    for retry_failed, expected_files in (
        (False, [(log_name(4), 1)]),
        (True, [(log_name(1), 4), (log_name(4), 1)]),
    ):
        stages.update_downstream(lake, fleet, rings, 2024, retry_failed=retry_failed)
        assert collect_sorted_rows(lake.published.files()) == expected_files


def test_unprocessed_logs_take_priority_over_retries(spark, lake, inputs):
    entries = get_pending_logs(read_table(spark, inputs, "file_listing"))
    stages.extract(lake, entries, LogFiles(), intake=stages.BatchPolicy(2))
    load = stages.extract(
        lake, entries, LogFiles(), intake=stages.BatchPolicy(1, retry_failed=True)
    )
    assert collect_sorted_rows(lake.frames.files(load)) == [(log_name(3), 1)]


def test_failure_metadata_comes_from_first_raw_entry_and_is_never_null(
    spark, lake, inputs
):
    base_entry = {"stage": "raw", "data_year": 2020}
    listing_records = [
        {"path": "/b/a.asc", "project_name": "second", "size": 2},
        {"path": "/a/a.asc", "project_name": "first", "size": 1},
    ]
    listing = table(
        spark, schemas.LISTING, [base_entry | record for record in listing_records]
    )
    samples = table(
        spark,
        schemas.SIGNALS,
        [sample("gear", 1, 1.0, file_name=name) for name in ("a.asc", "b.asc")],
    )
    entries = stages.build_listing_entries(samples.select("file_name"), 2024, listing)
    stages.publish(
        lake,
        entries,
        samples,
        read_fleet(spark, inputs).assignments,
        read_table(spark, inputs, "tz_rings"),
        2024,
    )
    stages.downsample(
        lake, stages.build_listing_entries(samples.select("file_name")), samples
    )
    assert collect_sorted_rows(
        lake.failures.read(), "failure_type", "project_name", "data_year", "file_size"
    ) == [
        *[("downsample", "unknown", 0, 0)] * 2,
        ("publish", "first", 2024, 1),
        ("publish", "unknown", 2024, 0),
    ]


def test_decode_prunes_partitions_by_file_and_decodes_once(spark, lake, inputs):
    lake.frames.append(extract_frames(read_log_lines(spark, [f"{inputs}/raw"])))
    for file in Path(lake.frames.path).glob("_loads/*/*/*.parquet"):
        if log_name(4) not in str(file):
            file.write_text("damaged on purpose, to show that it is not opened")
    worklist = spark.createDataFrame([(log_name(4),)], "file_name string")
    samples = stages.ordered_samples(lake.frames, read_fleet(spark, inputs), worklist)
    assert collect_sorted_rows(samples, "raw_value") == [(264,)]
    plan = get_physical_plan(
        stages.ordered_samples(lake.frames, read_fleet(spark, inputs), worklist),
        "simple",
    )
    assert plan.index("AS raw_value") < plan.index("rangepartitioning")


def test_new_frames_are_indexed_without_rescanning(spark, lake):
    original_finish = KeyedStore.finish

    def corrupt_and_finish(store, load):
        for file in Path(store.path).glob("_loads/*/*/*.parquet"):
            # Deliberately corrupt the file to verify that it is never opened.
            file.write_text("not Parquet")
        original_finish(store, load)

    records = [make_frame(ats, file_name=log_name(ats % 2)) for ats in range(7)]
    with mock.patch.object(KeyedStore, "finish", corrupt_and_finish):
        lake.frames.append(table(spark, schemas.FRAMES, records).repartition(3))
    assert collect_sorted_rows(lake.frames.files()) == [
        (log_name(0), 4),
        (log_name(1), 3),
    ]


def test_frame_index_matches_stored_partitions(spark, lake, tmp_path):
    def create_frames_df(*names):
        return table(
            spark, schemas.FRAMES, [make_frame(None, file_name=name) for name in names]
        )

    def get_verified_index_counts():
        counts = collect_sorted_rows(lake.frames.files())
        assert counts == collect_sorted_rows(
            lake.frames.read().groupBy("file_name").count()
        )
        return dict(counts)

    lake.frames.append(create_frames_df())
    assert get_verified_index_counts() == {}
    lake.frames.append(
        create_frames_df(
            None,
            "",
            "__HIVE_DEFAULT_PARTITION__",
            "a._COPYING_",
            "007",
            "007",
            "a b/c=%41",
        )
    )
    assert get_verified_index_counts() == {"": 3, "007": 2, "a b/c=%41": 1}
    lake.frames.replace_files(create_frames_df("007"), cleared=create_frames_df(""))
    with stop_in_load(lake.frames.path), pytest.raises(SimulatedCrash):
        lake.frames.append(create_frames_df("unfinished"))
    create_frames_df("theirs").write.parquet(f"{tmp_path}/theirs")
    lake.frames.adopt(f"{tmp_path}/theirs")
    assert get_verified_index_counts() == {"007": 1, "a b/c=%41": 1, "theirs": 1}


def test_reset_clock_repair_is_idempotent(spark, lake):
    reset_ats, file_name_ats = (
        int(dt.timestamp()) * SECOND for dt in (utc(1985, 1, 1), utc(2024, 5, 1, 10))
    )
    ats_by_file = {
        log_name(1): [None, reset_ats, reset_ats + 5],
        log_name(2): [file_name_ats + 7],
        "undated.asc": [reset_ats],
    }
    lake.frames.append(
        table(
            spark,
            schemas.FRAMES,
            [
                make_frame(ats, file_name=name)
                for name in ats_by_file
                for ats in ats_by_file[name]
            ],
        )
    )
    assert collect_sorted_rows(
        maintenance.repair_reset_clocks(lake.frames), "outcome"
    ) == [("kept",), ("repaired",), ("unrepairable",)]
    assert [
        ats for _, ats in collect_sorted_rows(lake.frames.read(), "file_name", "ats")
    ] == [None, file_name_ats, file_name_ats + 5, file_name_ats + 7, reset_ats]
    mtimes_before = get_file_mtimes(lake.root)
    assert (
        maintenance.repair_reset_clocks(lake.frames)
        .filter("outcome = 'repaired'")
        .isEmpty()
    )
    assert get_file_mtimes(lake.root) == mtimes_before


def test_redecode_removes_samples_of_deleted_definition_and_is_idempotent(
    spark, lake, inputs
):
    fleet = read_fleet(spark, inputs)
    frames = extract_frames(read_log_lines(spark, [f"{inputs}/raw"]))
    definition = fleet.dictionary.first().asDict() | {"definition_id": 1}
    revisions = [
        definition
        | {"revision_id": day, "changed_at": utc(2024, 1, day), "is_deleted": day > 1}
        for day in (1, 3)
    ]
    history = table(spark, schemas.DICTIONARY_HISTORY, revisions)
    lake.signals.append(decode_frames(frames, fleet))
    for expected_count in (3, 0):
        redecoded = maintenance.redecode_changed(
            frames, lake.signals, history, fleet, epoch_micros(utc(2024, 1, 2))
        )
        assert (
            redecoded.count() == expected_count
            and lake.signals.read().isEmpty()
            and lake.signals.last_load() == 2
        )


def test_compaction_is_crash_safe_and_idempotent(published):
    initial_count = published.read().count()
    with stop_in_load(published.path), pytest.raises(SimulatedCrash):
        maintenance.compact_published(published)
    assert published.read().count() == initial_count
    assert (
        maintenance.compact_published(published)
        .filter("rows_after < rows_before")
        .count()
        > 0
    )
    assert (
        maintenance.compact_published(published)
        .filter("rows_after <> rows_before")
        .count()
        == 0
    )


def test_rescale_updates_only_values_and_is_idempotent(spark, published, awkward_dir):
    dictionary = read_table(spark, awkward_dir, "signal_dictionary")
    before = published.read().drop("metric_value")
    assert (
        maintenance.rescale_published(published, dictionary)
        .filter("updated_rows > 0")
        .count()
        > 0
    )
    assert (
        maintenance.rescale_published(published, dictionary)
        .filter("updated_rows > 0")
        .count()
        == 0
    )
    assert len(published.loads()) == 2
    after = published.read().drop("metric_value")
    assert before.count() == after.count() and before.exceptAll(after).isEmpty()


def test_cli_runs_jobs_and_queries(spark, lake, inputs, tmp_path, capsys):
    cli.main(
        [
            "nightly",
            "--data",
            inputs,
            "--lake",
            lake.root,
            "--year",
            "2024",
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report"))
        == EXPECTED_OUTCOMES
    )
    cli.main(["query", "file_assignment_audit", "--data", inputs])
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert "unknown_logger" in stdout and "rainflow_cycles" in stdout


def test_cli_runs_streaming_jobs(spark, inputs, tmp_path):
    cli.main(
        [
            "stream",
            "extraction",
            "--landing",
            f"{inputs}/raw",
            "--folder",
            f"{tmp_path}/live",
        ]
    )
    frames = jobs.extraction(spark, f"{tmp_path}/live").result.read()
    assert collect_sorted_rows(frames) == collect_sorted_rows(
        extract_frames(read_log_lines(spark, [f"{inputs}/raw"]))
    )

    frames.write.parquet(f"{tmp_path}/sent")
    cli.main(
        [
            "stream",
            "decoding",
            "--landing",
            f"{tmp_path}/sent",
            "--folder",
            f"{tmp_path}/next",
            "--data",
            inputs,
        ]
    )
    assert (
        jobs.decoding(spark, f"{tmp_path}/next", read_fleet(spark, inputs))
        .result.read()
        .count()
        == 6
    )


def test_cli_runs_maintenance_jobs(spark, lake, inputs, tmp_path, capsys):
    def run_command(command, *args):
        cli.main(
            [command, "--lake", lake.root, "--output", f"{tmp_path}/{command}", *args]
        )
        return collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{command}"))

    log_path = f"{inputs}/raw/{log_name(1)}"
    lake.signals.append(read_table(spark, inputs, "signal_values"))
    assert run_command("redeliver", "--logs", log_path) == [(log_name(1), "added")]
    assert run_command("backfill", "--logs", log_path, "--data", inputs) == [
        (log_name(1), 4)
    ]
    assert run_command("status") == [(log_name(1), 5, 4, 0, 0, "downsample")]
    assert run_command("rescale", "--data", inputs) == run_command("compact") == []
    cli.main(["obsolete", "--lake", lake.root])
    assert capsys.readouterr().out.split() == [f"{lake.signals.path}/_loads/load_no=1"]


def test_cli_adopts_external_store(spark, lake, inputs, tmp_path):
    def run_command(command, *args):
        cli.main(
            [command, "--lake", lake.root, "--output", f"{tmp_path}/{command}", *args]
        )
        return collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{command}"))

    external_path = f"{tmp_path}/theirs"
    frames = extract_frames(read_log_lines(spark, [f"{inputs}/raw/{log_name(1)}"]))
    frames.withColumn("filename", frames["file_name"]).write.partitionBy(
        "filename"
    ).parquet(external_path)
    mtimes_before = get_file_mtimes(external_path)
    assert run_command("adopt", "--frames", external_path) == [(log_name(1), 5)]
    assert lake.frames.adopt(external_path).number == 1
    assert run_command("repair-clocks") == [(log_name(1), "kept", 0)]
    assert (
        run_command(
            "update", "--data", inputs, "--year", "2024", "--publish-as", "fleet.live"
        )
        == EXPECTED_OUTCOMES[:1]
    )
    assert spark.table("fleet.live").count() == 4
    assert run_command("redecode", "--data", inputs, "--decoded-at", "2024-12-01") == []
    assert (
        len(
            run_command(
                "export",
                "--to",
                f"{tmp_path}/logs",
                "--quarantine",
                f"{tmp_path}/refused",
            )
        )
        == 1
    )
    assert collect_sorted_rows(
        extract_frames(read_log_lines(spark, [f"{tmp_path}/logs"]))
    ) == collect_sorted_rows(frames)
    assert get_file_mtimes(external_path) == mtimes_before


def test_operators_can_be_chained_without_stores(spark, inputs):
    frames = extract_frames(read_log_lines(spark, [f"{inputs}/raw"]))
    samples = decode_frames(frames, read_fleet(spark, inputs))
    wide = downsample_wide(samples, rate=1, signals=["engine_speed", "fuel_rate"])
    assert collect_sorted_rows(wide.drop("time_stamp")) == [
        (log_name(1), 129.5, None),
        (log_name(1), 132.0, None),
    ]
