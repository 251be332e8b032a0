"""Signal dictionary checks for coverage gaps, unused definitions and conflicts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canlake.functions.numeric import LEAST_BIGINT
from canlake.operators.decode import FleetTables, decode_frames, with_decodable_flag
from canlake.operators.machines import with_bus_alias

SIGNAL_KEYS = ("software_program", "wire_pgn", "common_signal_name")
_SCOPE_KEYS = (*SIGNAL_KEYS, "scope_bus", "scope_command")


def undecoded_traffic(frames: DataFrame, fleet: FleetTables) -> DataFrame:
    """Count total frames, frames without a definition and affected files per software program and PGN."""
    aliased = with_bus_alias(frames, fleet.assignments, fleet.bus_aliases)
    return (
        with_decodable_flag(aliased, fleet.dictionary)
        .groupBy("software_program", "pgn", "file_name")
        .agg(
            F.count("*").alias("frames"),
            F.count_if(~F.col("is_decodable")).alias("undecoded"),
        )
        .groupBy("software_program", "pgn")
        .agg(
            F.sum("frames").alias("frame_rows"),
            F.sum("undecoded").alias("undecoded_rows"),
            F.count_if(F.col("undecoded") > 0).alias("undecoded_files"),
        )
    )


def dictionary_usage(frames: DataFrame, fleet: FleetTables) -> DataFrame:
    """Count dictionary definitions and the samples they decode per software program, PGN and signal.

    A signal with zero `sample_rows` is unused or defined for the wrong bus or command. A signal whose samples
    are all null (`valueless_rows`) has an invalid position or scale.
    """
    per_file = (
        decode_frames(frames, fleet, keep=["software_program", "pgn"])
        .withColumnRenamed("pgn", "wire_pgn")
        .groupBy(*SIGNAL_KEYS, "file_name")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col("value").isNull()).alias("valueless"),
        )
    )
    return (
        per_file.unionByName(
            fleet.dictionary.select(*SIGNAL_KEYS), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy(*SIGNAL_KEYS)
        .agg(
            F.count_if(F.col("samples") == 0).alias("definitions"),
            F.count("file_name").alias("files"),
            F.sum("samples").alias("sample_rows"),
            F.sum("valueless").alias("valueless_rows"),
        )
    )


def dictionary_conflicts(dictionary: DataFrame) -> DataFrame:
    """Find signals that would be decoded twice from one frame and count their conflicting definition pairs.

    Two definitions conflict if their validity periods overlap, they can match the same bus, and one command
    is a prefix of the other. To avoid a self-join, each definition is exploded into every scope (bus or
    wildcard bus, command prefix) that contains it. A sweep line over time then counts the pairs added at
    each period start, in the narrowest scope that contains both definitions.
    """
    command = F.when(F.col("std_cmd_bytes").isNull(), "").otherwise(
        F.col("wire_cmd_bytes")
    )
    definitions = dictionary.withColumn("command", command).dropna(
        subset=[*SIGNAL_KEYS, "command"]
    )

    same_bus = F.col("scope_bus").eqNullSafe(F.col("bus_alias"))
    same_command = F.col("scope_command") == F.col("command")
    match_types = {
        "whole_scope": same_bus & same_command,
        "narrower_command": same_bus & ~same_command,
        "narrower_bus": ~same_bus & same_command,
        "narrower_both": ~same_bus & ~same_command,
    }
    deltas = (
        _period_boundary_events(_explode_scopes(definitions))
        .groupBy(*_SCOPE_KEYS, "at", "change")
        .agg(
            *[
                (F.count_if(condition) * F.col("change")).alias(name)
                for name, condition in match_types.items()
            ]
        )
    )
    # Period ends are exclusive, so end events (-1) sort before start events at the same timestamp.
    sweep_window = Window.partitionBy(*_SCOPE_KEYS).orderBy("at", "change")
    active_counts = deltas.withColumns(
        {f"open_{name}": F.sum(name).over(sweep_window) for name in match_types}
    )
    after = [F.col(f"open_{name}") for name in match_types]
    before = [F.col(f"open_{name}") - F.col(name) for name in match_types]
    conflicts = (
        active_counts.filter(F.col("change") == 1)
        .groupBy(*SIGNAL_KEYS)
        .agg(
            F.sum(_count_pairs_in_scope(*after) - _count_pairs_in_scope(*before)).alias(
                "conflicting_pairs"
            )
        )
        .filter(F.col("conflicting_pairs") > 0)
    )
    return (
        definitions.groupBy(*SIGNAL_KEYS)
        .agg(F.count("*").alias("definitions"))
        .join(conflicts, list(SIGNAL_KEYS))
    )


def _explode_scopes(definitions: DataFrame) -> DataFrame:
    buses = F.array_distinct(F.array("bus_alias", F.lit(None)))
    prefixes = F.expr(
        "transform(sequence(0, length(command)), size -> left(command, size))"
    )
    return definitions.withColumn("scope_bus", F.explode(buses)).withColumn(
        "scope_command", F.explode(prefixes)
    )


def _period_boundary_events(definitions: DataFrame) -> DataFrame:
    """Emit a start event (`change` = 1) for each non-empty period and an end event (-1) unless it is open-ended."""
    start = F.coalesce("start_ts", F.lit(LEAST_BIGINT))
    end = F.col("end_ts")
    return (
        definitions.filter(end.isNull() | (start < end))
        .withColumn("change", F.explode(F.lit([1, -1])))
        .withColumn("at", F.when(F.col("change") == 1, start).otherwise(end))
        .dropna(subset="at")
    )


def _count_pairs_in_scope(
    exact: Column, by_command: Column, by_bus: Column, by_both: Column
) -> Column:
    """Count the definition pairs that belong to this scope but to no narrower one.

    The arguments count the active definitions that match the scope exactly or narrow it by command, bus or both.
    """
    return (
        F.shiftright(exact * (exact - 1), 1)
        + exact * (by_command + by_bus + by_both)
        + by_command * by_bus
    )
