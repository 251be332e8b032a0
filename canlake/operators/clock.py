"""Convert log-relative timestamps to UTC using the machine's time-of-day frames."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.j1939 import (
    CLOCK_BYTES,
    CLOCK_PGN,
    CLOCK_SOURCE,
    clock_seconds,
    is_whole_second,
)
from canlake.functions.names import last_stamp_of
from canlake.functions.times import SECOND_US
from canlake.operators.frames import parse_frames
from canlake.operators.joins import join_lookup
from canlake.operators.series import SeriesSpec
from canlake.schemas import FRAMES


@dataclass(frozen=True)
class ClockConfig:
    """Settings that select the frames used as the time reference.

    The message has quarter-second resolution but is sent more often than that. With `turnover_only`,
    a frame is used only if its reading has just changed, which is closer to the true second boundary.
    """

    pgn: str = CLOCK_PGN
    source: str = CLOCK_SOURCE
    turnover_only: bool = False

    def sent_frame(self) -> Column:
        """Return whether a frame matches this clock's PGN and source address."""
        return (F.col("pgn") == self.pgn) & (F.col("sa") == self.source)

    def may_be_in(self, line: Column) -> Column:
        """Return a cheap prefilter, with no false negatives, for lines containing a frame from this clock."""
        return line.contains(f"{self.pgn[-4:]}{self.source[-2:]}x")


def find_second_rollovers(
    readings: DataFrame, keys: list[str], time_col: str
) -> DataFrame:
    """Return the distinct time-of-day readings where a log's clock rolls over to a whole second."""
    deduplicated = readings.select(*keys, time_col, *CLOCK_BYTES).distinct()
    lagged = SeriesSpec(keys, time_col, ties=CLOCK_BYTES).with_previous(deduplicated)
    return lagged.filter(
        is_whole_second() & (F.col("b1") != F.col("previous.b1"))
    ).drop("previous")


def compute_clock_offsets(
    frames: DataFrame, clock: ClockConfig = ClockConfig(), per_path: bool = False
) -> DataFrame:
    """Compute each log's `offset_us` from `rts` to epoch microseconds, using its first tick.

    A tick is a time-of-day frame on a whole second; logs without one are omitted. If the first tick has an
    invalid time, fall back to the timestamp in the file name, or to a null offset if there is none.
    `clock_source` records which case applied. Logs are keyed by file name or, with `per_path`, by path.
    """
    keys = ["path", "file_name"] if per_path else ["file_name"]
    readings = frames.filter(clock.sent_frame() & F.col("rts").isNotNull())
    ticks = (
        find_second_rollovers(readings, keys, "rts")
        if clock.turnover_only
        else readings.filter(is_whole_second())
    )
    frame_ts = F.col("stated")
    file_name_ts = F.col("named")
    source = (
        F.when(frame_ts.isNotNull(), "frame")
        .when(file_name_ts.isNotNull(), "name")
        .otherwise("none")
    )
    clock_ts = F.coalesce(frame_ts, file_name_ts)
    return (
        ticks.groupBy(keys)
        .agg(F.min(F.struct("rts", *CLOCK_BYTES)).alias("tick"))
        .select(*keys, "tick.*")
        .withColumns({"stated": clock_seconds(), "named": last_stamp_of("file_name")})
        .select(
            *keys,
            F.col("rts").alias("tick_rts"),
            clock_ts.alias("clock_ts"),
            source.alias("clock_source"),
            F.try_subtract(clock_ts * SECOND_US, "rts").alias("offset_us"),
        )
    )


def compute_clock_offsets_from_lines(
    lines: DataFrame, clock: ClockConfig = ClockConfig(), per_path: bool = False
) -> DataFrame:
    """Run `compute_clock_offsets` on raw text, parsing only the lines that may contain a tick."""
    candidates = parse_frames(
        lines.filter(clock.may_be_in(F.col("value"))), keep_path=per_path
    )
    return compute_clock_offsets(candidates, clock, per_path)


def to_absolute_time(
    frames: DataFrame, offsets: DataFrame, join_key: str = "file_name"
) -> DataFrame:
    """Replace `rts` with `ats` in epoch microseconds. Logs that have no row in `offsets` are dropped."""
    joined = join_lookup(frames, offsets.select(join_key, "offset_us"), [join_key])
    return joined.withColumn("ats", F.try_add("rts", "offset_us")).select(FRAMES.names)


def extract_frames(
    lines: DataFrame, clock: ClockConfig = ClockConfig(), per_path: bool = False
) -> DataFrame:
    """Parse the lines of complete logs into frames with absolute timestamps, ready for the frame store."""
    offsets = compute_clock_offsets_from_lines(lines, clock, per_path)
    frames = parse_frames(lines, keep_path=per_path)
    return to_absolute_time(frames, offsets, "path" if per_path else "file_name")
