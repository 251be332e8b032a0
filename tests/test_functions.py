"""Tests for column expressions against hand-computed expected values."""

from datetime import datetime
from decimal import Decimal
from itertools import zip_longest

import pytest
from pyspark.sql import functions as F

from canlake.functions import geo, j1939, names, numeric, payload, times
from canlake.schemas import PAYLOAD_BYTES
from tests.support import MAC, log_name, utc

SAMPLE_PAYLOAD = (210, 41, 21, 6, 40, 35, 255, 249)


def assert_expression_results(
    spark, expression, input_schema, cases, payload_bytes=SAMPLE_PAYLOAD
):
    """Check the expression against each case, given as the input column values followed by the expected result."""
    df = spark.createDataFrame([case[:-1] for case in cases], input_schema)
    df = df.withColumns(
        {
            name: F.lit(byte).cast("int")
            for name, byte in zip_longest(PAYLOAD_BYTES, payload_bytes)
        }
    )
    results = df.withColumns(payload.packed_payload()).select(expression).collect()
    assert [row[0] for row in results] == [case[-1] for case in cases]


def test_file_name_is_extracted_from_trailing_valid_characters(spark):
    cases = [
        ("a.asc", "a.asc"),
        ("s3a://bucket/2024/a.asc", "a.asc"),
        ("x/filename=a.asc//", "a.asc"),
        ("x/a%20b.asc", "20b.asc"),
        ("x/a (2)_b.asc", "_b.asc"),
        ("x/prüfstand_1.asc", "prüfstand_1.asc"),
        ("x/a.asc.#", "none"),
        ("x/a.asc\n", "none"),
        ("/", "none"),
        (None, "none"),
    ]
    assert_expression_results(spark, names.file_name_of("path"), "path string", cases)


def test_logger_id_is_lowercase_hex_before_underscore(spark):
    cases = [
        (log_name(), MAC),
        ("copy_Logger_0a-1b_x", "0a-1b"),
        ("Logger0A_x", ""),
        ("x.asc", ""),
        (None, ""),
    ]
    assert_expression_results(spark, names.logger_of("name"), "name string", cases)


def test_log_start_is_zero_unless_first_timestamp_is_valid(spark):
    invalid_timestamps = [
        f"{day}_000000"
        for day in ("2023-02-29", "2024-13-01", "2024-01-00", "0000-01-01")
    ]
    invalid_timestamps += [
        f"2024-01-01_{time}" for time in ("240000", "006000", "000060")
    ]
    cases = [
        (log_name(stamp="2020-06-10_154808"), 1591804088),
        (log_name(stamp="2024-02-29_000000"), int(utc(2024, 2, 29).timestamp())),
        ("a_2020-06-10_154808.asc", 0),
        ("a_2024-02-30_000000_2020-06-10_154808_", 0),
        ("a_2024-02-01_240000_2020-06-10_154808_", 0),
        *[(log_name(stamp=timestamp), 0) for timestamp in invalid_timestamps],
    ]
    assert_expression_results(spark, names.log_start_of("name"), "name string", cases)


def test_default_bus_alias_repeats_letter_after_z(spark):
    cases = [(0, ""), (1, "A"), (26, "Z"), (27, "AA"), (54, "BBB"), (104, "ZZZZ")]
    cases += [(105, None), (-1, None), (None, None)]
    assert_expression_results(spark, j1939.default_bus_alias("bus"), "bus int", cases)


def test_only_addressed_messages_have_a_destination(spark):
    cases = [
        ("0xEF21", "0x21"),
        ("0xFEE6", None),
        ("0x1FEE6", None),
        ("0xfee6", "0xe6"),
        ("E21", None),
    ]
    assert_expression_results(
        spark, j1939.destination_address("pgn"), "pgn string", cases
    )


def test_byte_field_reads_whole_bytes_or_truncates_to_first_byte(spark):
    cases = [
        (3, 8, 210),
        (8, 16, 5417),
        (0, 24, 1386962),
        (0, 32, 102050258),
        (56, 16, None),
        (4, 4, 13),
        (0, 12, 210),
        (6, 4, 3),
        (8, 0, 41),
        (9, 0, None),
        (-1, 8, None),
        (None, 8, None),
    ]
    assert_expression_results(
        spark, payload.byte_field("start", "size"), "start int, size int", cases
    )


def test_bit_field_matches_integer_arithmetic_at_every_offset(spark):
    packed_payload = int.from_bytes(bytes(SAMPLE_PAYLOAD), "little")
    cases = []
    for start in range(64):
        for size in range(1, 65):
            unsigned = (
                packed_payload >> start & 2**size - 1
                if start + size <= 64 and size < 64
                else None
            )
            signed = unsigned and unsigned - (unsigned >> size - 1 << size)
            cases += [(start, size, None, unsigned), (start, size, True, signed)]
    assert_expression_results(
        spark,
        payload.bit_field("start", "size", "signed"),
        "start int, size int, signed boolean",
        cases,
    )


def test_bit_field_validates_only_the_bytes_it_reads(spark):
    cases = [
        (0, 8, False, 1),
        (7, 2, False, None),
        (16, 1, False, None),
        (24, 8, True, -1),
    ]
    field = payload.bit_field("start", "size", "signed")
    assert_expression_results(
        spark,
        field,
        "start int, size int, signed boolean",
        cases,
        (1, 256, None, 255, 0, 0, 0, 0),
    )


def test_commands_require_all_bytes_to_be_valid(spark):
    commands = F.array(*map(payload.command_bytes, (1, 2, 3)))
    assert_expression_results(
        spark, commands, "unused int", [(0, ["0x0A", "0x0A00", "None"])], (10, 0, 256)
    )
    assert_expression_results(
        spark, commands, "unused int", [(0, ["None"] * 3)], (None, 1, 1)
    )


@pytest.mark.parametrize(
    "rate, cases",
    [
        (
            1,
            [
                (1_999_999, "1.0"),
                (-999_999, "0.0"),
                (10**17 - 1, "99999999999.0"),
                (10**17, None),
                (2**63 - 1, None),
            ],
        ),
        (
            4,
            [
                (249_999, "0.0"),
                (250_000, "0.3"),
                (750_000, "0.8"),
                (-1_250_000, "-1.3"),
                (-(2**63), None),
            ],
        ),
        (3.9, [(333_333, "0.0"), (333_334, "0.3"), (666_667, "0.7")]),
        (20, [(50_000, "0.1"), (100_000, "0.1"), (950_000, "1.0")]),
    ],
)
def test_sample_times(spark, rate, cases):
    assert_expression_results(
        spark,
        times.sample_time("ats", rate),
        "ats bigint",
        [(ats, expected and Decimal(expected)) for ats, expected in cases],
    )


@pytest.mark.parametrize("rate", [0, 0.9, -2, float("nan")])
def test_rejects_sample_rates_below_one(rate):
    with pytest.raises(ValueError):
        times.validate_sample_rate(rate)


def test_local_time_handles_dst_and_unknown_time_zones(spark):
    dst_start = int(utc(2024, 3, 31, 1).timestamp()) * 10**6
    cases = [
        (dst_start - 1, "Europe/Berlin", datetime(2024, 3, 31, 1, 59, 59, 999_999)),
        (dst_start, "Europe/Berlin", datetime(2024, 3, 31, 3)),
        (dst_start, "Asia/Kathmandu", datetime(2024, 3, 31, 6, 45)),
        (dst_start, "Nowhere/Known", None),
        (dst_start, None, None),
        (2**63 - 1, "Europe/Berlin", None),
    ]
    assert_expression_results(
        spark, times.to_local_time("ats", "tz"), "ats bigint, tz string", cases
    )


def test_floor_division_is_exact_across_bigint_range(spark):
    cases = [
        (value, value // 7) for value in (0, 6, 7, -1, -7, -8, 2**63 - 1, -(2**63))
    ]
    assert_expression_results(
        spark, numeric.floor_div("value", 7), "value bigint", cases
    )


def test_great_circle_distances(spark):
    distance_m = F.round(
        geo.great_circle_m(F.lit(0.0), F.lit(179.5), F.col("lat"), F.col("lon"))
    )
    cases = [
        (0.0, 179.5, 0.0),
        (0.0, -179.5, 111_195.0),
        (90.0, 0.0, 10_007_543.0),
        (None, 0.0, None),
    ]
    assert_expression_results(spark, distance_m, "lat double, lon double", cases)
