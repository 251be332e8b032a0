"""Tests for frame parsing and clock alignment. The log lines, including malformed ones, are synthetic."""

import pytest

from canlake import schemas
from canlake.operators.clock import (
    ClockConfig,
    extract_frames,
    compute_clock_offsets_from_lines,
)
from canlake.operators.frames import parse_frames, get_rejected_lines
from canlake.sources.tables import read_table
from tests.support import SECOND, log_name, collect_sorted_rows, table, utc

NULL_PAYLOAD = (None,) * 8


def lines_of(spark, lines, path="/raw/a.asc"):
    return table(
        spark,
        schemas.LOG_LINES,
        [
            {"path": path, "line_no": line_no, "value": line}
            for line_no, line in enumerate(lines)
        ],
    )


def make_clock_line(seconds, quarter_seconds, month=6, identifier="18FEE61C"):
    """Build a log line for a clock message reporting 21:41 on 10 June 2020 by default."""
    return f"{seconds} 2 {identifier}x Rx d 8 {quarter_seconds:02X} 29 15 {month:02X} 28 23 FF FF"


def test_parses_frame_lines_into_typed_columns(spark):
    lines = [
        "0.000249 21  0CF01A00x   Rx  d 8 F1 FF 63 6F 44 00 0a FF",
        "12.5 3 1Bfe9103x Tx d 2 01 02",
    ]
    assert collect_sorted_rows(parse_frames(lines_of(spark, lines))) == [
        (
            "a.asc",
            249,
            "21",
            "3",
            "0xF01A",
            "0xF1",
            "0xF1FF",
            "0xF1FF63",
            "0x00",
            "R",
            "8",
        )
        + (241, 255, 99, 111, 68, 0, 10, 255),
        (
            "a.asc",
            12_500_000,
            "3",
            "6",
            "0x3fe91",
            "0x01",
            "0x0102",
            "None",
            "0x03",
            "T",
            "2",
        )
        + (1, 2)
        + NULL_PAYLOAD[2:],
    ]


@pytest.mark.parametrize(
    "tail, payload",
    [
        ("0", NULL_PAYLOAD),
        ("2 01 02 ", NULL_PAYLOAD),
        ("2 01  02", NULL_PAYLOAD),
        ("2 01\t02", NULL_PAYLOAD),
        ("2 01 02;note", (1, 2) + NULL_PAYLOAD[2:]),
        ("12 01", (2, 1) + NULL_PAYLOAD[2:]),
        ("3 0102 80000000 03", (258, None, 3) + NULL_PAYLOAD[3:]),
        ("8" + " 07" * 5000, (7,) * 8),
        ("8" + " 80" * 8 + " ", NULL_PAYLOAD),
        ("8" + " 80" * 8 + "0", (128,) * 7 + (2048,)),
        ("3 0 " + "0" * 30 + "a " + "F" * 30, (0, 10, None) + NULL_PAYLOAD[3:]),
    ],
    ids=range(11),
)
def test_keeps_frames_with_malformed_payloads(spark, tail, payload):
    frames_df = parse_frames(lines_of(spark, [f"1.0 1 18FE9103x Rx d {tail}"]))
    assert collect_sorted_rows(frames_df, *schemas.PAYLOAD_BYTES) == [payload]


def test_disabling_exact_time_reproduces_timestamp_truncation(spark):
    lines_df = lines_of(spark, ["0.000249 1 18FE9103x Rx d 0"])
    assert collect_sorted_rows(parse_frames(lines_df, exact_time=False), "rts") == [
        (248,)
    ]


def test_rejected_lines_report_first_matching_reason(spark):
    expected_reasons = {
        "internal " + make_clock_line("1.0", 0): "header",
        " \t": "blank",
        "1.0 1 7FF Rx d 1 00": "no_frame",
        "9" * 200_000: "no_frame",
        "1.0 1 Z8FE9103x Rx d 1 00": "bad_priority",
    }
    rejected_df = get_rejected_lines(
        lines_of(spark, [*expected_reasons, make_clock_line("1.0", 0)])
    )
    assert dict(collect_sorted_rows(rejected_df, "value", "reason")) == expected_reasons


def test_every_line_is_parsed_or_rejected(spark, data_dir):
    lines_df = read_table(spark, data_dir, "asc_lines")
    assert (
        parse_frames(lines_df).count() + get_rejected_lines(lines_df).count()
        == lines_df.count()
    )


def test_aligns_frames_to_first_whole_second_tick(spark):
    lines_df = lines_of(
        spark,
        [
            make_clock_line("0.933582", 212),
            make_clock_line("0.533635", 211),
            make_clock_line("0.733681", 212),
        ],
    )
    assert collect_sorted_rows(extract_frames(lines_df), "ats") == [
        (1591825312266319 + rts,) for rts in (533635, 733681, 933582)
    ]


def test_log_without_clock_tick_yields_no_frames(spark):
    lines_df = lines_of(
        spark,
        [
            make_clock_line("0.1", 209),
            make_clock_line("0.2", 212, identifier="19FEE61C"),
        ],
    )
    assert collect_sorted_rows(extract_frames(lines_df)) == []


@pytest.mark.parametrize(
    "name, source, ats",
    [
        (log_name(), "name", int(utc(2024, 5, 1, 10).timestamp()) * SECOND),
        ("a.asc", "none", None),
    ],
)
def test_invalid_first_tick_falls_back_to_file_name_timestamp(spark, name, source, ats):
    lines_df = lines_of(
        spark, [make_clock_line("1.0", 0, month=13), make_clock_line("2.0", 4)], name
    )
    assert collect_sorted_rows(
        compute_clock_offsets_from_lines(lines_df), "tick_rts", "clock_source"
    ) == [(SECOND, source)]
    assert collect_sorted_rows(extract_frames(lines_df), "ats") == [
        (ats,),
        (ats and ats + SECOND,),
    ]


@pytest.mark.parametrize(
    "clock, tick",
    [
        (ClockConfig(), 1),
        (ClockConfig(turnover_only=True), 3),
        (ClockConfig("0x1FEE6", "0x28"), 4),
    ],
)
def test_clock_config_selects_reference_tick(spark, clock, tick):
    other_clock_line = make_clock_line("4.0", 0, identifier="19FEE628")
    lines = [
        make_clock_line("1.0", 4),
        make_clock_line("2.0", 4),
        make_clock_line("3.0", 8),
        other_clock_line,
    ]
    assert collect_sorted_rows(
        compute_clock_offsets_from_lines(lines_of(spark, lines), clock), "tick_rts"
    ) == [(tick * SECOND,)]
