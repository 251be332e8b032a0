"""Export stored frames as ASC text logs for test bench replay and bus analysis tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.numeric import all_of
from canlake.functions.times import SECOND_US, to_local_time
from canlake.operators.joins import join_lookup
from canlake.schemas import PAYLOAD_BYTES
from canlake.sources.tables import write_table
from canlake.sources.text_files import write_lines
from canlake.workspace import checkpoint

# Patterns that a frame's string fields must match to be written as an ASC line.
FIELD_PATTERNS = {
    "net": "[0-9]+",
    "prty": "[0-7]",
    "dlc": "[0-9]",
    "dir": "[RT]",
    "pgn": "0x[123]?[0-9A-Fa-f]{4}",
    "sa": "0x[0-9A-Fa-f]{2}",
}
HEADER = (
    "date %s",
    "base hex  timestamps absolute",
    "internal events logged",
    "Begin Triggerblock %s",
)
HEADER_TIME_FORMAT = "EEE MMM dd hh:mm:ss.SSS a yyyy"
MAX_NAME_BYTES = 255


def export_logs(frames: DataFrame, output_dir: str, quarantine_dir: str) -> DataFrame:
    """Write one log per recording to `output_dir` and return each log's `file_name`, relative `path` and `size`.

    Timestamps are relative to the log's first frame. Frames that cannot be exported go to `quarantine_dir`, which
    must not exist yet. Invalid file names, such as those containing a slash, are sanitized and suffixed with a hash.
    """
    exportable = is_exportable()
    write_table(frames.filter(~exportable), quarantine_dir, mode="errorifexists")
    frames = frames.filter(exportable)
    logs = checkpoint(
        frames.groupBy("file_name")
        .agg(F.min("ats").alias("start"))
        .withColumn("path", _sanitize_file_name())
    )

    start_time = F.coalesce(
        F.date_format(to_local_time("start", F.lit("UTC")), HEADER_TIME_FORMAT),
        F.lit("unknown"),
    )
    header = F.array(*(F.format_string(line, start_time) for line in HEADER))
    # Header lines have a null timestamp, so they sort first.
    headers = logs.select("path", F.posexplode(header).alias("place", "value"))
    body = join_lookup(frames, logs, ["file_name"]).select(
        "path", "ats", format_frame_line(F.col("start")).alias("value")
    )
    lines = headers.unionByName(body, allowMissingColumns=True)
    return logs.join(
        write_lines(lines, ["ats", "place", "value"], output_dir), "path"
    ).select("file_name", "path", "size")


def is_exportable() -> Column:
    """Check whether a frame has a timestamp, well-formed fields, and contiguous payload bytes in the range 0-255."""
    field_checks = [
        F.col(name).rlike(rf"\A{pattern}\z") for name, pattern in FIELD_PATTERNS.items()
    ]
    payload_checks = [
        F.col(byte_col).isNull()
        | (F.col(byte_col).between(0, 255) & F.col(previous_col).isNotNull())
        for previous_col, byte_col in zip(("ats", *PAYLOAD_BYTES), PAYLOAD_BYTES)
    ]
    return all_of(
        [F.col("ats").isNotNull(), *field_checks, *payload_checks]
    ).eqNullSafe(True)


def format_frame_line(start_us: Column) -> Column:
    """Format an exportable frame as an ASC line, with its timestamp relative to `start_us` (epoch microseconds)."""
    elapsed_seconds = (
        ((F.col("ats").cast("decimal(20)") - start_us) / SECOND_US)
        .cast("decimal(21, 6)")
        .cast("string")
    )
    pgn, source_address = (
        F.conv(F.substring(name, 3, 5), 16, 10).cast("bigint") for name in ("pgn", "sa")
    )
    can_id = (
        F.shiftleft(F.col("prty").cast("bigint"), 26)
        + F.shiftleft(pgn, 8)
        + source_address
    )
    return F.concat_ws(
        " ",
        elapsed_seconds,
        "net",
        F.concat(F.lpad(F.hex(can_id), 8, "0"), F.lit("x")),
        F.concat("dir", F.lit("x")),
        F.lit("d"),
        "dlc",
        *(F.lpad(F.hex(name), 2, "0") for name in PAYLOAD_BYTES),
    )


def _sanitize_file_name() -> Column:
    name = F.col("file_name")
    is_unsafe = name.rlike(r"[/\x00]|\A\.{0,2}\z") | (
        F.octet_length(name) > MAX_NAME_BYTES
    )
    sanitized_name = F.concat_ws(
        "-",
        F.substring(F.regexp_replace(name, r"[^\w.-]", "_"), 1, 100),
        F.sha2(name, 256),
    )
    return F.when(is_unsafe, sanitized_name).otherwise(name)
