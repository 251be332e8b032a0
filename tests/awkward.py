"""Generators for a small edge-case dataset: ties, nulls, NaN, duplicates, unusual names and block boundaries.

All data is synthetic, including the deliberately malformed log lines.
"""

import math
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from canlake import schemas
from tests.support import (
    MAC,
    SECOND,
    create_arrow_table,
    make_frame,
    log_name,
    sample,
    utc,
)

OTHER_MAC = "02-00-00-00-00-02"
BUSY_MAC = "02-00-00-00-00-03"
LOG_START = int(utc(2024, 5, 1, 10).timestamp())
CLOCK_RESET_START = int(utc(1985, 12, 31, 23, 50).timestamp()) * SECOND
EDGE_CASE_VALUES = (None, math.nan, math.inf, -math.inf)

FILE_NAMES = [
    log_name(1),
    log_name(2, "2024-05-01_100001"),
    log_name(5, "2024-05-01_110001"),
    log_name(9, "2024-05-01_120002"),
    log_name(1, "2024-05-01_235959", OTHER_MAC),
    log_name(4, "2024-05-02_000000", OTHER_MAC),
    log_name(7, "2024-05-02_000000", OTHER_MAC),
    log_name(1, mac=BUSY_MAC),
    log_name(3, "2024-02-30_100000", BUSY_MAC),
    log_name(6, "2024-05-01_100060", BUSY_MAC),
    log_name(8, "0000-05-01_100000", BUSY_MAC),
    log_name(1, "2019-01-01_000000"),
    log_name(1, mac="ff-ff"),
    log_name(1, mac="02-0A"),
    f"Logger_{BUSY_MAC}_00001_2024-05-01_100000.asc",
    f"prüfstand_{log_name(11)}",
    f"Logger{MAC}_2024-05-01_100000_2024-06-01_240000.asc",
    "bench-can.asc",
]
PATH_PREFIXES = ("", "_at 10:30 ", ". ", "old%20", "a (2) ", "x+y[1]{z}*")
SIGNALS = "engine_speed engine_load fuel_rate ground_speed hydraulic_pressure coolant_temp gear pto_state gps_time".split()
EDGE_CASE_SIGNALS = (
    None,
    "",
    "Gear",
    "file_name",
    "cab temp.left",
    "düse",
    "a`b",
    "stuck",
)
AGGREGATION_MODES = ("max", "median", "mode", "first", "last", "timestamp", "MAX", None)
PGNS = ("0xF004", "0xEF27", "0x1FD01", "0xfe91", "0xD0", "F1")


def write_edge_case_tables(output_dir, seed=0, empty=False):
    rng = random.Random(seed)
    lines = list(_generate_log_lines(rng))
    records = {
        "asc_lines": lines,
        "file_listing": _generate_file_listing(
            rng, sorted({line["path"] for line in lines})
        ),
        "can_frames": _add_duplicates(rng, _generate_frames(rng)),
        "signal_values": _add_duplicates(rng, _generate_samples(rng)),
        "published_metrics": _add_duplicates(rng, _generate_published_metrics(rng)),
        "failed_files": _add_duplicates(rng, _generate_failures(rng)),
        "activity_labels": _generate_labels(rng),
        "logger_assignments": _generate_assignments(),
        "bus_aliases": _add_duplicates(rng, _generate_bus_aliases(rng)),
        "signal_dictionary": _add_duplicates(rng, _generate_signal_definitions(rng)),
        "tz_rings": _generate_polygon_rings(),
        "diagnostic_frames": _add_duplicates(rng, _generate_fault_frames(rng)),
        "dictionary_history": _generate_revisions(rng),
    }
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            create_arrow_table(schema, [] if empty else records[name]),
            output_dir / f"{name}.parquet",
        )


def _add_duplicates(rng, records):
    records = list(records)
    records += rng.choices(records, k=len(records) // 8)
    rng.shuffle(records)
    return records


def _choose_default_or_edge_case(rng, default, *edge_cases, odds=0.1):
    return rng.choice(edge_cases) if rng.random() < odds else default


def _generate_timestamps(rng, start, count, steps):
    for _ in range(count):
        start += rng.choice(steps)
        yield start


def _generate_clock_payload(rng):
    payload = [
        rng.choice([0, 1, 4, 4, 8, 236, 240]),
        59,
        23,
        2,
        rng.choice([112, 113, 116, 117]),
        39,
        255,
        255,
    ]
    payload[rng.randrange(8)] = _choose_default_or_edge_case(
        rng, 2, 0, 60, 9000, odds=0.3
    )
    return payload


def _generate_log_lines(rng):
    corruptions = [
        lambda line: line + " ",
        lambda line: line + "\t",
        lambda line: line + "  Length = 12",
        lambda line: line + "Z 01",
        lambda line: line + " 01 02 03",
        lambda line: line.replace(" ", "\t", 5),
        lambda line: line.replace("d 8 ", "d 12 "),
        lambda line: line.replace(
            "d 8 ", "d 8 7FFFFFFF 80000000 00000000000000000000A1 FFFFFFFFFFFFFFFFFF "
        ),
        lambda line: line[: rng.randrange(len(line))],
        lambda line: line.lower().replace("rx", "Rx"),
        lambda line: line.replace(" 18", " Z8", 1),
        lambda line: line.replace(" 18", " Z8", 1) + "; " + line,
        lambda line: "// ünï, 1.2." + line,
        lambda line: "internal " + line,
        lambda line: " date " + line,
        lambda line: "99999999999999" + line,
        lambda line: rng.choice(
            ["", " \t", " ", "٣.٥ 1 18F00400x Rx d 0", "1.0 1 7FF Rx d 1 00"]
        ),
    ]
    for file_index, name in enumerate(FILE_NAMES + FILE_NAMES[:3]):
        lines = ["date 2024-05-01", "base hex", "Begin capture"]
        for _ in range(rng.choice([0, 40, 80]) if file_index else 80):
            is_clock = file_index % 7 != 3 and rng.random() < 0.25
            can_id = (
                "18FEE61C"
                if is_clock
                else rng.choice(["0CF00400", "18EF2731", "19FD0192", "1BFEE61C"])
            )
            payload = (
                _generate_clock_payload(rng)
                if is_clock
                else rng.choices([0, 1, 0x53, 255], k=8)
            )
            seconds = (
                f"{rng.randrange(8)}.{rng.choice(['0', '000249', '5000', '123456789'])}"
            )
            payload_hex = " ".join(f"{byte:02X}" for byte in payload)
            line = f"{seconds} {rng.choice([1, 2, 27])} {can_id}x Rx d 8 {payload_hex}"
            lines.append(rng.choice(corruptions)(line) if rng.random() < 0.3 else line)
        lines_by_path = {
            f"/lake/raw/p{file_index // len(FILE_NAMES)}/{rng.choice(PATH_PREFIXES)}{name}": lines
        }
        if file_index % 6 == 0:
            lines_by_path |= {
                f"/lake/raw/p 2/copy_{file_index}.asc": lines,
                f"/lake/raw/p 2/mirror_{file_index}.asc": lines[::-1],
            }
        for path, content in lines_by_path.items():
            for line_no, value in zip(
                _generate_timestamps(rng, -5, len(content), [1, 1, 2, 40_000]), content
            ):
                yield {"path": path, "line_no": line_no, "value": value}


def _generate_file_listing(rng, log_paths):
    extra_names = [
        "_SUCCESS",
        "_delta_log/",
        "x.asc.~",
        "can.asc",
        "A_CAN.ASC",
        "sub//",
        "𝒜²_can.asc",
        "nl_can.asc\n",
    ]
    entries = [("raw", path) for path in log_paths]
    entries += [
        ("raw", f"/lake/raw/p3/{name}") for name in extra_names + FILE_NAMES[::3]
    ]
    for stage, names in (
        ("extracted", FILE_NAMES[1::3] + FILE_NAMES[1:5]),
        ("parsed", FILE_NAMES[2:6] * 2),
        ("other", FILE_NAMES[:2]),
    ):
        entries += [
            (stage, f"/lake/{stage}/{index}/filename={name}/")
            for index, name in enumerate(names)
        ]
        entries += [(stage, f"/lake/{stage}/{name}") for name in extra_names[:2]]
    for stage, path in entries:
        yield {
            "path": path,
            "stage": stage,
            "project_name": rng.choice(["grain", "forage"]),
            "data_year": rng.choice([2023, 2024]),
            "size": _choose_default_or_edge_case(rng, 2**33, 0, 4096, 4097, odds=0.3),
            "modified_at": utc(2024, 5, rng.randint(1, 9)),
        }


def _generate_assignments():
    log_start = utc(2024, 5, 1, 10)
    assignments = [
        (
            MAC,
            "VIN1",
            "alder",
            log_start + timedelta(milliseconds=500),
            log_start + timedelta(hours=2, seconds=2.5),
        ),
        (MAC, "VIN2", "alder", None, None),
        (OTHER_MAC, "VIN2", "birch", log_start, utc(2024, 5, 2)),
        (OTHER_MAC, "VIN1", "alder", utc(2024, 5, 2), None),
        (OTHER_MAC, "VIN1", "alder", utc(2024, 5, 2), None),
        (BUSY_MAC, "VIN1", "alder", utc(1969, 1, 1), None),
        (BUSY_MAC, "VIN3", None, log_start, None),
        (BUSY_MAC, "VIN2", "birch", log_start, utc(2020, 1, 1)),
        ("02-0A", "VIN3", "alder", log_start, None),
    ]
    for mac, vin, program, start, end in assignments:
        machine = {
            "machine_vin": vin,
            "machine_name": None,
            "machine_model": "M",
            "machine_build_version": "v1",
        }
        period = {"start_ts": start, "end_ts": end}
        yield {
            "mac_address": mac,
            "project_name": "gr/ain=1",
            "software_program": program,
            **machine,
            **period,
        }


def _generate_bus_aliases(rng):
    for _ in range(24):
        yield {
            "project_name": "grain",
            "machine_vin": rng.choice(["VIN1", "VIN2"]),
            "machine_build_version": _choose_default_or_edge_case(rng, "v1", "V1"),
            "bus_number": rng.choice([1, 2, 105]),
            "bus_alias": rng.choice("ABc"),
            "start_ts": rng.choice(
                ["0", str(LOG_START), str(LOG_START + 1), "", "tbd", "1.5"]
            ),
            "end_ts": rng.choice([None, LOG_START, LOG_START + 1, 2 * LOG_START]),
            "ingest_ts": "2024-01-01 00:00:00",
        }


def _generate_signal_definitions(rng):
    for _ in range(220):
        command = rng.choice(["0x53", "0x5301", "0x530100", "0x00", "None", "", None])
        yield {
            "wire_pgn": _choose_default_or_edge_case(rng, rng.choice(PGNS), None),
            "wire_cmd_bytes": command,
            "std_cmd_bytes": rng.choice([None, "set"]),
            "software_program": _choose_default_or_edge_case(
                rng, "alder", "birch", None, odds=0.3
            ),
            "software_version": rng.choice(
                [f"3.{minor}.0" for minor in range(8, 40)] + [None]
            ),
            "bus_alias": rng.choice([None, None, "A", "B"]),
            "start_ts": rng.choice([None, None, 0, LOG_START, LOG_START + 1]),
            "end_ts": rng.choice([None, None, LOG_START, LOG_START + 1, 2 * LOG_START]),
            "start_bit": _choose_default_or_edge_case(
                rng, rng.randrange(64), None, -1, -8, 0, 0, 8, 64, 2**31 - 1, odds=0.4
            ),
            "size_bits": rng.choice(
                [None, -1, 0, 0, 1, 3, 8, 8, 12, 16, 16, 24, 32, 40, 63, 64, 2**31 - 1]
            ),
            "scale_offset": _choose_default_or_edge_case(rng, -40.0, *EDGE_CASE_VALUES),
            "scale_factor": _choose_default_or_edge_case(
                rng, 0.5, 2.0, 2.0, None, math.nan, odds=0.3
            ),
            "is_signed": rng.choice([True, False, None]),
            "common_signal_name": rng.choice(["engine_speed", "gear", None]),
            "downsample_mode": rng.choice(AGGREGATION_MODES),
        }


def _generate_frames(rng):
    def make_noisy_frame(ats, payload, **columns):
        payload = [
            _choose_default_or_edge_case(rng, byte, None, 256, odds=0.01)
            for byte in payload
        ]
        for length in (1, 2, 3):
            if all(byte is not None and byte < 256 for byte in payload[:length]):
                columns[f"cmd{length}"] = "0x" + bytes(payload[:length]).hex().upper()
        return make_frame(
            _choose_default_or_edge_case(rng, ats, None, odds=0.02), payload, **columns
        )

    for name, start in zip(
        FILE_NAMES[:10],
        [-130 * SECOND, 0, CLOCK_RESET_START, LOG_START * SECOND, 0, CLOCK_RESET_START]
        * 2,
    ):
        for ats in _generate_timestamps(
            rng,
            start,
            120,
            [0, SECOND, SECOND, SECOND, 2 * SECOND, 9 * SECOND, 130 * SECOND],
        ):
            bus = _choose_default_or_edge_case(
                rng, rng.choice("12"), "0", "27", "104", "105", "-1", "x", "99999999999"
            )
            pgn = _choose_default_or_edge_case(rng, PGNS[0], *PGNS, odds=0.4)
            yield make_noisy_frame(
                ats,
                rng.choices([0, 1, 0x53, 0x80, 255], k=8),
                file_name=name,
                net=bus,
                pgn=pgn,
            )
        for ats in _generate_timestamps(rng, start, 30, [0, SECOND, 70 * SECOND]):
            yield make_noisy_frame(
                ats,
                _generate_clock_payload(rng),
                file_name=name,
                pgn="0xFEE6",
                sa="0x1C",
            )
        for ats in _generate_timestamps(
            rng, start - 15_000, 50, [0, 0, 1, 500, 1000, 2000, 2001]
        ):
            yield make_noisy_frame(
                ats,
                [7, _choose_default_or_edge_case(rng, 0, 1)],
                file_name=name,
                net=rng.choice(["1", "1", "10", "2"]),
            )
        for ats in _generate_timestamps(rng, start, 70, [0, 0, 1, SECOND, 50 * SECOND]):
            control = _choose_default_or_edge_case(rng, 32, 16)
            size = rng.choice([0, 7, 9, 14, 15])
            announcement = [control, size, 0, rng.randrange(4), 255, 1, 2, 3]
            packet = [rng.randrange(4), *rng.choices([0, 10, 255], k=7)]
            pgn, payload = (
                ("0xECFF", announcement) if rng.random() < 0.2 else ("0xEBFF", packet)
            )
            yield make_noisy_frame(ats, payload, file_name=name, pgn=pgn)


def _generate_fault_frames(rng):
    def generate_dtc_bytes():
        code = rng.choice(
            [
                (0x84, 0x1C, 0),
                (0x84, 0x1C, 0),
                (0x84, 0x1C, 3),
                (1, 0, 0xE2),
                (0, 0, 0),
                (255, 255, 255),
            ]
        )
        return [*code, rng.choice([1, 5, 127, 130, 255])]

    for name in (*FILE_NAMES[:9], *FILE_NAMES[11:13]):
        for start in (-70 * SECOND, (LOG_START - 30) * SECOND):
            for ats in _generate_timestamps(
                rng,
                start,
                60,
                [0, 1, SECOND, SECOND, SECOND - 1, 5 * SECOND, 0, 20 * SECOND],
            ):
                sender = {
                    "file_name": name,
                    "net": rng.choice("112"),
                    "sa": _choose_default_or_edge_case(rng, "0x00", "0x03"),
                }
                if rng.random() < 0.7:
                    payload = [
                        _choose_default_or_edge_case(rng, byte, None, 256, odds=0.01)
                        for byte in [4, 255, *generate_dtc_bytes()]
                    ]
                    yield make_frame(
                        _choose_default_or_edge_case(rng, ats, None),
                        payload,
                        pgn=_choose_default_or_edge_case(rng, "0xFECA", "0xfeca"),
                        **sender,
                    )
                    continue
                data = [
                    4,
                    255,
                    *generate_dtc_bytes(),
                    *generate_dtc_bytes(),
                    *generate_dtc_bytes(),
                ]
                size = rng.choice([1, 10, 13, 14])
                yield make_frame(
                    ats,
                    [
                        32,
                        size,
                        0,
                        2,
                        255,
                        _choose_default_or_edge_case(rng, 0xCA, 0xCB),
                        0xFE,
                        0,
                    ],
                    pgn="0xECFF",
                    **sender,
                )
                for seq_no in _choose_default_or_edge_case(rng, (1, 2), (1,)):
                    yield make_frame(
                        ats + seq_no,
                        [seq_no, *data[7 * seq_no - 7 : 7 * seq_no]],
                        pgn="0xEBFF",
                        **sender,
                    )


def _generate_revisions(rng):
    """Generate revisions whose latest edits cover a one-second window of log starts, leaving some files unaffected."""
    revisions = []
    for definition_id, definition in enumerate(_generate_signal_definitions(rng)):
        has_narrow_window = definition_id % 4 == 0
        definition |= (
            {"start_ts": LOG_START, "end_ts": LOG_START + 1}
            if has_narrow_window
            else {}
        )
        for _ in range(rng.randint(1, 4)):
            changed_at = rng.choice(
                [
                    utc(2024, 1, 1),
                    utc(2024, 12, 1),
                    *[utc(2024, 12, 2)] * has_narrow_window,
                ]
            )
            changes = {
                "start_bit": _choose_default_or_edge_case(
                    rng, definition["start_bit"], 8, odds=0.3
                ),
                "is_deleted": rng.random() < 0.2,
            }
            revisions.append(
                definition
                | changes
                | {"definition_id": definition_id, "changed_at": changed_at}
            )
    rng.shuffle(revisions)
    return [
        revision | {"revision_id": revision_id}
        for revision_id, revision in enumerate(revisions)
    ]


def _generate_samples(rng):
    steps = [
        0,
        1,
        249_999,
        250_000,
        250_000,
        500_000,
        500_000,
        SECOND,
        2 * SECOND,
        3 * SECOND,
        5 * SECOND,
    ]
    values_by_signal = {
        "coolant_temp": [90, 102.9, 103, 104, 105, 105, 110],
        "gear": [1] * 8 + [2],
        "stuck": [0.1],
    }
    for file_index, name in enumerate(FILE_NAMES[:9]):
        start = [-40 * SECOND, LOG_START * SECOND - 20 * SECOND][file_index % 2]
        timestamps = list(
            _generate_timestamps(rng, start, [3, 110, 130][file_index % 3], steps)
        )
        timestamps += [ats + 600 * SECOND for ats in timestamps[-15:]]
        for ats in timestamps:
            for signal in SIGNALS + rng.sample(EDGE_CASE_SIGNALS, 3):
                default = rng.choice(
                    values_by_signal.get(signal, [0, 1, 5, 20, 20, 35.5, 100, 250])
                )
                value = _choose_default_or_edge_case(
                    rng,
                    1.7e9 + ats % 97 if signal == "gps_time" else float(default),
                    *EDGE_CASE_VALUES,
                )
                mode = _choose_default_or_edge_case(
                    rng,
                    AGGREGATION_MODES[(len(signal or "") + file_index) % 6],
                    *AGGREGATION_MODES,
                )
                if rng.random() < 0.85:
                    sample_ats = _choose_default_or_edge_case(rng, ats, None, odds=0.02)
                    yield sample(
                        signal, sample_ats, value, file_name=name, downsample_mode=mode
                    )
            for axis in ("latitude", "longitude")[: 1 if file_index == 3 else 2]:
                value = _choose_default_or_edge_case(
                    rng, rng.randrange(-4, 44) / 2, *EDGE_CASE_VALUES, 219.5, odds=0.05
                )
                raw_value = _choose_default_or_edge_case(
                    rng, 1, None, 4294967295, odds=0.2
                )
                yield sample(
                    axis,
                    _choose_default_or_edge_case(rng, ats, None, odds=0.002),
                    value,
                    file_name=name,
                    raw_value=raw_value,
                )
    for ats in (10**17 - 1, 10**17, -(10**17), 1 - 10**17):
        yield sample("gear", ats, 1.0, file_name="far_from_now.asc")


def _generate_published_metrics(rng):
    versions = [
        "3.9.0",
        "3.10.0",
        "03.9.0",
        "3.11.0",
        "3.9",
        "3.9.0\n",
        "1234567890.0.0",
        None,
    ]
    for file_index, name in enumerate(FILE_NAMES[4:13]):
        steps = [0, 0, 0, 0, 1, 500_000, 64 * SECOND, 300 * SECOND, 300 * SECOND + 1]
        for epoch in _generate_timestamps(rng, -3600 * SECOND, 220, steps):
            local_ts = datetime(1970, 1, 1) + timedelta(microseconds=epoch)
            raw_value = _choose_default_or_edge_case(
                rng, float(rng.choice([78, 80, 80, 82, 100])), 280.0, 5000.0, 1e6, 4e9
            )
            record = {
                "project_name": (
                    ["grain", "Grain ", "o'rchard"][file_index % 3]
                    if file_index < 7
                    else ["", "007"][file_index % 2]
                ),
                "data_year": 2023 + file_index % 2,
                "machine_vin": f"VIN{file_index // 7}",
                "machine_model": _choose_default_or_edge_case(rng, "M", None),
                "software_program": _choose_default_or_edge_case(rng, "alder", None),
                "software_version": rng.choice(versions),
                "file_name": name,
                "utc_epoch": epoch,
                "utc_ts": utc(1970, 1, 1) + timedelta(microseconds=epoch),
                "local_ts": _choose_default_or_edge_case(rng, local_ts, None),
                "logger_mac_address": MAC,
                "metric_name": rng.choice(
                    [*SIGNALS[:5], *SIGNALS[:2], "engine_hours", None]
                ),
                "metric_value_raw": _choose_default_or_edge_case(
                    rng, raw_value, *EDGE_CASE_VALUES
                ),
                "metric_value": _choose_default_or_edge_case(
                    rng, raw_value / 2 - 40, *EDGE_CASE_VALUES
                ),
                "source_address": "0x00",
            }
            for day in range(1, _choose_default_or_edge_case(rng, 2, 3, 4)):
                yield {**record, "ingest_ts": utc(2024, 6, day)}


def _generate_failures(rng):
    for _ in range(60):
        yield {
            "project_name": "grain",
            "data_year": 2024,
            "file_name": rng.choice([*FILE_NAMES, "_SUCCESS"]),
            "mac_address": "",
            "file_size": 1,
            "failure_type": rng.choice(["extract", "parse", "publish", "Parse"]),
            "ingest_ts": utc(2024, 6, rng.randint(1, 3)),
        }


def _generate_labels(rng):
    for label_id in range(60):
        start = (
            rng.choice([-40, LOG_START - 20]) * SECOND
            + rng.randrange(300) * SECOND // 2
        )
        duration = rng.choice(
            [-SECOND, 0, SECOND, 30 * SECOND, 30 * SECOND, 10**11, 10**15, 2**62]
        )
        activity = rng.choice(["idle", "work", "Work", None])
        name = rng.choice(FILE_NAMES[:9])
        interval = {"file_name": name, "start_ats": start, "end_ats": start + duration}
        yield {"label_id": label_id, "activity": activity, **interval}


def _generate_polygon_rings():
    def make_square(low, high):
        return [(low, low), (high, low), (high, high), (low, high)]

    rings = [
        ("Europe/Berlin", False, make_square(0, 17)),
        ("Europe/Berlin", True, make_square(4, 10)),
        ("Europe/Berlin", False, make_square(6, 8)),
        ("Asia/Kathmandu", False, [(12, 12), (21, 15), (16, 16), (15, 21)]),
        ("Nowhere/Known", False, [(-2, -2), (22, -2), (22, 3), (18, -0.5)]),
        ("Etc/UTC", False, [(1, 1)]),
        ("Etc/UTC", False, []),
    ]
    for ring_id, (tz, is_hole, vertices) in enumerate(rings):
        points = [{"lon": float(lon), "lat": float(lat)} for lon, lat in vertices]
        yield {"ring_id": ring_id, "tz": tz, "is_hole": is_hole, "points": points}
