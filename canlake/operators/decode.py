"""Decode frames into named, scaled signal samples."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.columns import with_optimizer_barrier
from canlake.functions.j1939 import destination_address
from canlake.functions.payload import (
    NO_COMMAND,
    bit_field,
    byte_field,
    packed_payload,
    scale_to_physical,
)
from canlake.operators.machines import resolve_bus_aliases, with_machine
from canlake.schemas import SIGNALS

# Matches definitions to frames. PGN and software program are the keys of a single hash join; one-, two-
# and three-byte commands are matched in the residual predicate, so the frames are scanned only once.
_DEFINITION_JOIN_CONDITION = f"""
    definition.wire_pgn = frame.pgn
    AND definition.software_program = frame.software_program
    AND (
        definition.std_cmd_bytes IS NULL
        OR definition.wire_cmd_bytes IN (frame.cmd1, frame.cmd2, frame.cmd3)
            AND definition.wire_cmd_bytes <> '{NO_COMMAND}'
    )
    AND (definition.bus_alias IS NULL OR definition.bus_alias = frame.alias)
    AND (definition.start_ts IS NULL OR definition.start_ts <= frame.log_ts)
    AND (definition.end_ts IS NULL OR frame.log_ts < definition.end_ts)
"""


@dataclass(frozen=True)
class FleetTables:
    """Manually maintained reference tables used to decode the fleet's frames.

    Spark broadcasts them based on their size on disk. Pass a table of unknown size, such as one read over JDBC,
    through `joins.broadcast_if_small` first.
    """

    assignments: DataFrame
    bus_aliases: DataFrame
    dictionary: DataFrame


def decode_aliased(
    aliased_frames: DataFrame,
    dictionary: DataFrame,
    true_width: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one sample per frame (from `with_bus_alias`) and matching definition.

    By default, fields are decoded byte-wise and unsigned, as in all stored signal tables. With `true_width`, they
    can span byte boundaries and be signed. `keep` lists additional frame columns to pass through.
    """
    raw_value = (
        bit_field("start_bit", "size_bits", "is_signed")
        if true_width
        else byte_field("start_bit", "size_bits")
    )
    return (
        aliased_frames.withColumns(packed_payload())
        .withColumn("da", with_optimizer_barrier(destination_address("pgn")))
        .alias("frame")
        .join(dictionary.alias("definition"), F.expr(_DEFINITION_JOIN_CONDITION))
        .withColumn("raw_value", raw_value)
        .withColumn(
            "value", scale_to_physical("raw_value", "scale_factor", "scale_offset")
        )
        .select(*SIGNALS.names, *[f"frame.{name}" for name in keep])
    )


def decode_frames(
    frames: DataFrame,
    fleet: FleetTables,
    true_width: bool = False,
    keep: Sequence[str] = (),
    files: DataFrame | None = None,
) -> DataFrame:
    """Decode batch or streaming frames into signal samples, using the definitions for each frame's machine.

    If the source `files` are provided, the machine is looked up once per file instead of once per frame.
    """
    # Much of the traffic has PGNs with no definition, so filter it out before any further processing.
    known_frames = frames.join(
        fleet.dictionary.select(F.col("wire_pgn").alias("pgn")), "pgn", "semi"
    )
    aliased_frames = resolve_bus_aliases(
        with_machine(known_frames, fleet.assignments, files), fleet.bus_aliases
    )
    return decode_aliased(aliased_frames, fleet.dictionary, true_width, keep)


def with_decodable_flag(aliased_frames: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `is_decodable`, which is true if at least one definition matches the frame."""
    has_definition = (
        dictionary.alias("definition")
        .filter(F.expr(_DEFINITION_JOIN_CONDITION).outer())
        .exists()
    )
    return aliased_frames.alias("frame").withColumn("is_decodable", has_definition)
