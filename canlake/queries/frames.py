"""Queries on raw log lines, CAN frames and the signal dictionary."""

from pyspark.sql import DataFrame, SparkSession

from canlake.analytics import dictionary, timing, traffic, transport
from canlake.functions.j1939 import CLOCK_PGN, CLOCK_SOURCE
from canlake.operators import clock, decode
from canlake.operators.frames import parse_frames, get_rejected_lines
from canlake.operators.machines import with_bus_alias, with_machine
from canlake.operators.worklist import get_pending_decode_entries
from canlake.plans.lake import read_fleet
from canlake.sources.tables import read_table
from canlake.sources.worklists import select_worklist_frames
from canlake.workspace import materialize


def parse_asc_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines into frames with log-relative timestamps."""
    return parse_frames(read_table(spark, data_dir, "asc_lines"))


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines that yield no frame to a quarantine folder, and return them with their rejection reason."""
    return materialize(
        get_rejected_lines(read_table(spark, data_dir, "asc_lines")), "quarantine"
    )


def file_clock_offsets(
    spark: SparkSession, data_dir: str, pgn: str = CLOCK_PGN, source: str = CLOCK_SOURCE
) -> DataFrame:
    """Compute the offset from each log's relative clock to UTC."""
    return clock.compute_clock_offsets_from_lines(
        read_table(spark, data_dir, "asc_lines"), clock.ClockConfig(pgn, source)
    )


def clock_offsets_at_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log's offset to UTC at the point where the machine clock first rolls over to a new second."""
    return clock.compute_clock_offsets_from_lines(
        read_table(spark, data_dir, "asc_lines"), clock.ClockConfig(turnover_only=True)
    )


def frames_on_absolute_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines into frames with UTC timestamps."""
    return clock.extract_frames(read_table(spark, data_dir, "asc_lines"))


def read_frames_for_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored frames of files pending decoding, with their machine's software program."""
    pending = get_pending_decode_entries(read_table(spark, data_dir, "file_listing"))
    worklist = with_machine(pending, read_table(spark, data_dir, "logger_assignments"))
    return select_worklist_frames(_read_frames(spark, data_dir), worklist)


def frames_with_bus_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each frame with its machine's bus alias, software program and log start time."""
    fleet = read_fleet(spark, data_dir)
    return with_bus_alias(
        _read_frames(spark, data_dir), fleet.assignments, fleet.bus_aliases
    )


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all stored frames into scaled signal samples."""
    return decode.decode_frames(
        _read_frames(spark, data_dir), read_fleet(spark, data_dir)
    )


def decode_signed_bit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all stored frames into samples using each field's exact bit width and signedness."""
    samples = decode.decode_frames(
        _read_frames(spark, data_dir), read_fleet(spark, data_dir), true_width=True
    )
    return samples.select(
        "file_name", "ats", "common_signal_name", "raw_value", "value"
    )


def undecoded_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic not covered by the dictionary, by program and message type."""
    return dictionary.undecoded_traffic(
        _read_frames(spark, data_dir), read_fleet(spark, data_dir)
    )


def dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dictionary signal against the stored frames to find unused and faulty definitions."""
    return dictionary.dictionary_usage(
        _read_frames(spark, data_dir), read_fleet(spark, data_dir)
    )


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting definitions that would decode the same signal twice from one frame."""
    return dictionary.dictionary_conflicts(
        read_table(spark, data_dir, "signal_dictionary")
    )


def file_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored file's frame timestamps against the timestamp in its name."""
    return timing.clock_audit(_read_frames(spark, data_dir))


def clock_drift_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between the logger clock and the machine clock for each file."""
    return timing.clock_drift(_read_frames(spark, data_dir))


def message_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cycle time of each message per controller."""
    return timing.cycle_times(_read_frames(spark, data_dir))


def message_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dropouts in periodic messages."""
    return timing.dropouts(_read_frames(spark, data_dir))


def gateway_forwarding_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency of gateways forwarding frames between buses."""
    return timing.forwarding_delays(_read_frames(spark, data_dir))


def bus_load_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load on each bus per second."""
    return traffic.bus_load(_read_frames(spark, data_dir))


def controller_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic volume by source and destination controller."""
    return traffic.traffic_matrix(_read_frames(spark, data_dir))


def frequent_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent command bytes."""
    return traffic.frequent_commands(_read_frames(spark, data_dir))


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct payload count per message type from materialized per-file sketches."""
    sketches = materialize(
        traffic.payload_sketches(_read_frames(spark, data_dir)), "payload-sketches"
    )
    return traffic.distinct_payloads(sketches)


def payload_bit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each payload bit is set and toggled, per message type."""
    return traffic.bit_activity(_read_frames(spark, data_dir))


def multi_packet_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multi-packet broadcast messages."""
    return transport.multi_packet_messages(_read_frames(spark, data_dir))


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "can_frames")
