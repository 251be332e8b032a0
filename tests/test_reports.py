"""Tests for reports on small synthetic inputs, checked against hand-computed results."""

from pathlib import Path

from canlake import schemas
from canlake.analytics import dictionary, events, faults, timing, transport
from canlake.operators.decode import FleetTables
from canlake.plans.export import export_logs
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
    "machine_vin": "V1",
    "software_program": "alder",
    "start_ts": utc(2024, 1, 1),
}


def frames(spark, *records):
    return table(spark, schemas.FRAMES, records)


def definition(name, **overrides):
    defaults = {
        "start_bit": 0,
        "size_bits": 8,
        "scale_factor": 1.0,
        "scale_offset": 0.0,
    }
    return {
        "software_program": "alder",
        "wire_pgn": "0xF004",
        "common_signal_name": name,
        **defaults,
        **overrides,
    }


def make_fault_frame(second, *dtc_bytes, **overrides):
    return make_frame(
        second * SECOND,
        [4, 255, *(dtc_bytes or (0, 0, 0, 0))],
        pgn="0xFECA",
        **overrides,
    )


def test_overheat_event_ends_below_lower_threshold(spark):
    temperatures = [104.0, 105.0, 108.0, 103.0, 102.9, 104.9, 106.0]
    records = [
        sample("coolant_temp", ats, value) for ats, value in enumerate(temperatures)
    ]
    records += [
        sample("engine_load", ats, value)
        for ats, value in [(0, 10.0), (1, 60.0), (3, 90.0), (4, 10.0)]
    ]
    result = events.overheat_events(table(spark, schemas.SIGNALS, records))
    assert collect_sorted_rows(result) == [
        ("a.asc", 1, 3, 108.0, False, 75.0),
        ("a.asc", 6, 6, 106.0, True, None),
    ]


def test_packets_are_matched_to_latest_announcement(spark):
    announcement = [32, 9, 0, 2, 255, 0xCA, 0xFE, 0]
    can_frames = frames(
        spark,
        make_frame(10, announcement, pgn="0xECFF"),
        make_frame(11, [2, 8, 9, 255, 255, 255, 255, 255], pgn="0xEBFF"),
        make_frame(12, [1, 1, 2, 3, 4, 5, 6, 7], pgn="0xEBFF"),
        make_frame(13, [1, 0, 0, 0, 0, 0, 0, 0], pgn="0xEBFF"),
        make_frame(20, announcement, pgn="0xECFF"),
        make_frame(21, [1, 1, 2, 3, 4, 5, 6, 7], pgn="0xEBFF"),
        make_frame(22, [2, 8, 9, 0, 0, 0, 0, 0], pgn="0xEBFF", sa="0x03"),
    )
    result = collect_sorted_rows(
        transport.multi_packet_messages(can_frames).drop("file_name", "net", "sa")
    )
    assert result == [
        (10, 65226, 9, 2, 2, "010203040506070809"),
        (20, 65226, 9, 2, 1, None),
    ]


def test_forwarding_delay_is_measured_from_latest_source_frame(spark):
    transmissions = [
        (0, "1"),
        (100, "1"),
        (400, "2"),
        (10_000, "1"),
        (10_700, "2"),
        (20_000, "1"),
        (22_001, "2"),
    ]
    can_frames = frames(
        spark,
        *(make_frame(ats, [7], net=net) for ats, net in transmissions),
        make_frame(10_100, [8], net="2"),
    )
    assert collect_sorted_rows(timing.forwarding_delays(can_frames)) == [
        ("a.asc", "0xF004", "1", "2", 2, 300, 500.0, 700)
    ]


def test_definitions_conflict_when_period_bus_and_command_overlap(spark):
    definitions = [
        definition("gear", end_ts=100),
        definition("gear", start_ts=100, bus_alias="A"),
        definition("gear", start_ts=50, bus_alias="B"),
        *(
            definition("speed", std_cmd_bytes="set", wire_cmd_bytes=command)
            for command in ("0x53", "0x5301", "0x5302")
        ),
        definition("alone"),
    ]
    result = dictionary.dictionary_conflicts(
        table(spark, schemas.DICTIONARY, definitions)
    )
    assert collect_sorted_rows(result) == [
        ("alder", "0xF004", "gear", 3, 1),
        ("alder", "0xF004", "speed", 3, 2),
    ]


def test_dictionary_usage_distinguishes_valid_null_valued_and_unused_definitions(spark):
    definitions = [
        definition("works"),
        definition("beyond", start_bit=8),
        definition("dead", bus_alias="Z"),
    ]
    fleet = FleetTables(
        table(spark, schemas.ASSIGNMENTS, [ASSIGNMENT]),
        table(spark, schemas.BUS_ALIASES, []),
        table(spark, schemas.DICTIONARY, definitions),
    )
    can_frames = frames(
        spark,
        *(make_frame(1, [5], file_name=log_name(counter)) for counter in (1, 1, 2)),
    )
    result = collect_sorted_rows(
        dictionary.dictionary_usage(can_frames, fleet).drop(
            "software_program", "wire_pgn"
        )
    )
    assert result == [
        ("beyond", 1, 2, 3, 3),
        ("dead", 1, 0, 0, 0),
        ("works", 1, 2, 3, 0),
    ]


def test_clock_audit_allows_one_day_skew_from_file_name_timestamp(spark):
    file_name_ts = int(utc(2024, 5, 1, 10).timestamp())
    skew_by_file = {
        log_name(1): 86_400,
        log_name(2): 86_401,
        log_name(3): -86_401,
        "plain.asc": 0,
    }
    records = [
        make_frame((file_name_ts + seconds) * SECOND, file_name=name)
        for name, seconds in skew_by_file.items()
    ]
    result = timing.clock_audit(
        frames(spark, *records, make_frame(None, file_name=log_name(4)))
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result, "file_name", "seconds_ahead", "status")
    ] == [
        (86_400, "ok"),
        (86_401, "late"),
        (-86_401, "early"),
        (None, "untimed"),
        (None, "unstamped"),
    ]


def test_fault_episode_spans_consecutive_reports_of_the_fault(spark):
    overheat_code = (0x84, 0x1C, 0)
    can_frames = frames(
        spark,
        make_fault_frame(1),
        make_fault_frame(10, *overheat_code, 1),
        make_frame(200 * SECOND, [32, 10, 0, 2, 255, 0xCA, 0xFE, 0], pgn="0xECFF"),
        make_frame(200 * SECOND + 1, [1, 4, 255, *overheat_code, 130, 1], pgn="0xEBFF"),
        make_frame(
            200 * SECOND + 2, [2, 0, 0x23, 127, 255, 255, 255, 255], pgn="0xEBFF"
        ),
        make_fault_frame(201),
        make_fault_frame(202, *overheat_code, 3),
    )
    episodes = faults.fault_episodes(can_frames)
    assert collect_sorted_rows(episodes.drop("file_name", "net", "sa")) == [
        (7300, 0, 10 * SECOND, 200 * SECOND, 201 * SECOND, 2, 2),
        (7300, 0, 202 * SECOND, 202 * SECOND, None, 1, 3),
        (65537, 3, 200 * SECOND, 200 * SECOND, 201 * SECOND, 1, None),
    ]
    readings = [(5, 1.0), (6, 104.0), (9, 98.0), (9, 99.0), (11, 200.0)]
    samples = table(
        spark,
        schemas.SIGNALS,
        [sample("coolant_temp", second * SECOND, value) for second, value in readings],
    )
    freeze_frame_rows = collect_sorted_rows(
        faults.freeze_frames(episodes, samples).drop(*faults.EPISODE_KEYS)
    )
    assert freeze_frame_rows == [
        (None,) * 5,
        (None,) * 5,
        ("coolant_temp", 99.0, SECOND, 99.0, 104.0),
    ]


def test_fault_rates_deduplicate_gateway_copies_and_include_fault_free_logs(spark):
    fault_frames = [
        make_fault_frame(1, 1, 0, 0, 1, file_name=log_name(1), net=net) for net in "12"
    ]
    can_frames = frames(
        spark,
        *fault_frames,
        *(make_fault_frame(second, file_name=log_name(2)) for second in range(8)),
    )
    rates = faults.fault_rates(
        faults.fault_episodes(can_frames),
        can_frames,
        table(spark, schemas.ASSIGNMENTS, [ASSIGNMENT, ASSIGNMENT]),
    )
    assert collect_sorted_rows(rates) == [(None, None, "0x00", 1, 0, 1, 1, 1, 9, 400.0)]


def test_export_writes_text_logs_and_quarantines_invalid_frames(spark, tmp_path):
    records = [
        make_frame(SECOND + 2_690, [1, 171], pgn="0x1fd01", dlc="2"),
        make_frame(SECOND, dlc="0"),
        make_frame(5, [None, 1]),
    ]
    logs = export_logs(
        frames(spark, *records, make_frame(0, file_name="../up")),
        f"{tmp_path}/logs",
        f"{tmp_path}/refused",
    )
    assert Path(tmp_path, "logs", "a.asc").read_text().splitlines() == [
        "date Thu Jan 01 12:00:01.000 AM 1970",
        "base hex  timestamps absolute",
        "internal events logged",
        "Begin Triggerblock Thu Jan 01 12:00:01.000 AM 1970",
        "0.000000 1 18F00400x Rx d 0",
        "0.002690 1 19FD0100x Rx d 2 01 AB",
    ]
    assert collect_sorted_rows(logs, "path") == sorted(
        (file.name,) for file in Path(tmp_path, "logs").iterdir()
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/refused"), "ats") == [
        (5,)
    ]
