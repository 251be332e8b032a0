"""Enrich logs with the machine that recorded them and that machine's bus aliases.

When a job supplies its file list, the logger and start time are parsed once per file name. Otherwise they are parsed
per row, so the joins involve only small dimension tables, need no extra pass and work on streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.j1939 import default_bus_alias
from canlake.functions.names import log_start_of, logger_of
from canlake.operators.joins import join_lookup
from canlake.schemas import PAYLOAD_BYTES

ALIASED_FRAME_COLUMNS = [
    *(
        "ats",
        "native_bus",
        "alias",
        "prty",
        "pgn",
        "cmd1",
        "cmd2",
        "cmd3",
        "sa",
        "dir",
        "dlc",
    ),
    *PAYLOAD_BYTES,
    *("file_name", "software_program", "log_ts"),
]


def with_logger_and_start(files: DataFrame) -> DataFrame:
    """Add `mac` ('' if unknown) and `log_ts` (epoch seconds, 0 if unknown), parsed from `file_name`."""
    return files.withColumns(
        {"mac": logger_of("file_name"), "log_ts": log_start_of("file_name")}
    )


def join_valid_at(
    df: DataFrame,
    periods: DataFrame,
    key: str = "mac",
    period_key: str = "mac_address",
    time_col: str = "log_ts",
    start_col: str = "start_ts",
    end_col: str = "end_ts",
    how: str = "inner",
) -> DataFrame:
    """Join each row to every validity period for its key that contains `time_col` (epoch seconds).

    The bounds are timestamps truncated to seconds. The end is exclusive, a null end is open-ended, and a null
    start never matches. Both bound columns are dropped from the result.
    """
    bounds = {
        name: F.unix_seconds(F.col(name).try_cast("timestamp_ltz"))
        for name in (start_col, end_col)
    }
    join_condition = (
        (F.col(key) == F.col(period_key))
        & (F.col(start_col) <= F.col(time_col))
        & is_before_end(time_col, end_col)
    )
    return df.join(periods.withColumns(bounds), join_condition, how).drop(
        start_col, end_col
    )


def is_before_end(time_col: str, end_col: str) -> Column:
    """Check whether a time is before an exclusive end, treating a null end as open-ended."""
    return F.col(end_col).isNull() | (F.col(time_col) < F.col(end_col))


def with_machine(
    df: DataFrame, assignments: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Add `log_ts` and the logger assignment that was active when each row's file started.

    Unmatched rows are dropped, and overlapping assignments produce one row each. For columns on both sides, such as
    `project_name`, the assignment takes precedence. Pass the `files` in `df` to resolve assignments once per file.
    """
    df = df.drop(*assignments.columns)
    if files is not None:
        return join_lookup(
            df,
            with_machine(files.select("file_name").distinct(), assignments),
            ["file_name"],
        )
    return join_valid_at(with_logger_and_start(df), assignments).drop("mac")


def filter_assigned_files(files: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep the rows whose file started during at least one assignment, without duplicating or modifying them."""
    return join_valid_at(with_logger_and_start(files), assignments, how="semi").select(
        files.columns
    )


def with_listed_alias(
    df: DataFrame, bus_aliases: DataFrame, allow_open_ended: bool = False
) -> DataFrame:
    """Add `native_bus` and the machine's `listed_alias` for that bus as of `log_ts` (null if there is none).

    Overlapping periods produce one row each. Periods with a null end are ignored unless `allow_open_ended` is set.
    """
    alias_lookup = bus_aliases.select(
        F.col("machine_vin").alias("_vin"),
        F.col("machine_build_version").alias("_build"),
        F.col("bus_number").alias("_bus"),
        F.col("start_ts").try_cast("bigint").alias("_start"),
        F.col("end_ts").alias("_end"),
        F.col("bus_alias").alias("listed_alias"),
    )
    join_conditions = [
        F.col("machine_vin") == F.col("_vin"),
        F.col("machine_build_version") == F.col("_build"),
        F.col("native_bus") == F.col("_bus"),
        F.col("_start") <= F.col("log_ts"),
        is_before_end("log_ts", "_end"),
    ]
    return (
        df.withColumn("native_bus", F.col("net").try_cast("int"))
        .join(
            alias_lookup if allow_open_ended else alias_lookup.dropna(subset="_end"),
            join_conditions,
            "left",
        )
        .drop("_vin", "_build", "_bus", "_start", "_end")
    )


def resolve_bus_aliases(
    frames: DataFrame, bus_aliases: DataFrame, allow_open_ended: bool = False
) -> DataFrame:
    """Add each frame's bus `alias` and select the columns needed for decoding.

    `frames` must already include the machine, build, software program and `log_ts`. A bus with no alias listed
    for the machine falls back to its default letter alias.
    """
    alias = F.coalesce("listed_alias", default_bus_alias("native_bus"))
    return (
        with_listed_alias(frames, bus_aliases, allow_open_ended)
        .withColumn("alias", alias)
        .select(ALIASED_FRAME_COLUMNS)
    )


def with_bus_alias(
    frames: DataFrame,
    assignments: DataFrame,
    bus_aliases: DataFrame,
    allow_open_ended: bool = False,
) -> DataFrame:
    """Look up each stored frame's machine from its file name, then apply `resolve_bus_aliases`."""
    return resolve_bus_aliases(
        with_machine(frames, assignments), bus_aliases, allow_open_ended
    )
