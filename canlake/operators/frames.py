"""Parse lines of ASC text into typed frames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions import asc, j1939
from canlake.functions.columns import with_optimizer_barrier
from canlake.functions.names import file_name_of
from canlake.functions.payload import extract_byte, command_bytes
from canlake.schemas import FRAMES, PAYLOAD_BYTES

RELATIVE_FRAME_COLUMNS = ["rts" if name == "ats" else name for name in FRAMES.names]


def parse_frames(
    lines: DataFrame, keep_path: bool = False, exact_time: bool = True
) -> DataFrame:
    """Parse each line (`path`, `value`) into a frame, skipping lines that do not contain one.

    `rts` is the log-relative timestamp in microseconds. Frames with an unparseable payload are kept,
    with null bytes. No shuffle is required.
    """
    id_prefix, hex_pairs, byte_tokens = map(F.col, ("lead", "pairs", "pieces"))
    payload = {
        name: F.coalesce(
            extract_byte(hex_pairs, 7 - i), asc.hex_value(F.get(byte_tokens, i))
        )
        for i, name in enumerate(PAYLOAD_BYTES)
    }
    frames = (
        _with_frame_fields(
            lines.select("path", "value").filter(~asc.is_header(F.col("value")))
        )
        .filter(id_prefix != "")
        .withColumns(
            {
                "lead": F.conv(id_prefix, 16, 10).cast("int"),
                "pairs": asc.hex_word(hex_pairs),
                "pieces": F.when(
                    byte_tokens != "", F.split(byte_tokens, " ", len(payload) + 1)
                ),
            }
        )
        .withColumns(payload)
        .withColumn("file_name", with_optimizer_barrier(file_name_of("path")))
        .withColumns(
            {
                "rts": asc.to_micros(F.col("seconds"), F.col("decimals"), exact_time),
                "prty": j1939.priority(id_prefix),
                "pgn": j1939.parameter_group(id_prefix, F.col("group")),
                "sa": j1939.hex_literal(F.col("source")),
                **{f"cmd{length}": command_bytes(length) for length in (1, 2, 3)},
            }
        )
        .withColumnsRenamed({"bus": "net", "direction": "dir", "length": "dlc"})
    )
    return frames.select(RELATIVE_FRAME_COLUMNS + (["path"] if keep_path else []))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_frames` skips, each with a rejection `reason`."""
    line = F.col("value")
    reason = (
        F.when(asc.is_header(line), "header")
        .when(
            F.col("seconds") == "",
            F.when(line.rlike(r"\S"), "no_frame").otherwise("blank"),
        )
        .when(F.col("lead") == "", "bad_priority")
    )
    metadata_cols = [name for name in lines.columns if name != "value"]
    return (
        _with_frame_fields(lines)
        .select(*metadata_cols, reason.alias("reason"), "value")
        .dropna(subset="reason")
    )


def _with_frame_fields(lines: DataFrame) -> DataFrame:
    """Add a string column for each frame field."""
    matched = lines.withColumn(
        "fields", with_optimizer_barrier(asc.frame_fields(F.col("value")))
    )
    field_exprs = [
        f"get(fields, {i}) AS `{name}`" for i, name in enumerate(asc.FRAME_FIELDS)
    ]
    return matched.selectExpr("*", *field_exprs)
