"""Column expressions for J1939 identifiers, bus aliases and the time-of-day message."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from canlake.functions.columns import as_column
from canlake.functions.numeric import trunc_div
from canlake.functions.times import utc_seconds

# PGN of the time-of-day message, source address of the controller with the trusted clock, and base year.
CLOCK_PGN = "0xFEE6"
CLOCK_SOURCE = "0x1C"
CLOCK_BASE_YEAR = 1985
CLOCK_BYTES = ("b1", "b2", "b3", "b4", "b5", "b6")

# Buses without a configured alias default to A to Z, then AA to ZZ, and so on up to ZZZZ.
HIGHEST_LETTERED_BUS = 104


def hex_literal(*digits: Column) -> Column:
    """Concatenate hex digits and add the `0x` prefix used for identifiers in all tables."""
    return F.concat(F.lit("0x"), *digits)


def priority(first_byte: Column) -> Column:
    """Extract the priority from the upper bits of an identifier's first byte, as a decimal string."""
    return F.shiftright(first_byte, 2).cast("string")


def parameter_group(first_byte: Column, group_digits: Column) -> Column:
    """Build the parameter group number (PGN): four hex digits, prefixed with the data page if it is nonzero."""
    data_page = first_byte.bitwiseAND(3)
    return hex_literal(
        F.when(data_page == 0, "").otherwise(data_page.cast("string")), group_digits
    )


def destination_address(pgn: Column | str) -> Column:
    """Extract the destination address from a PGN, returning null for broadcast messages."""
    has_destination = (F.length(pgn) >= 4) & (F.substring(pgn, -4, 1) != "F")
    return F.when(has_destination, hex_literal(F.substring(pgn, -2, 2)))


def default_bus_alias(bus: Column | str) -> Column:
    """Map a bus number to its default alias: '' for 0, A for 1, AA for 27, or null if out of range."""
    bus = as_column(bus)
    alias = F.repeat(
        F.char((bus - 1) % 26 + ord("A")), trunc_div(bus + 25, 26).cast("int")
    )
    return F.when(bus.between(0, HIGHEST_LETTERED_BUS), alias)


def clock_seconds() -> Column:
    """Decode b1 to b6 of a time-of-day frame to epoch seconds, returning null for invalid timestamps.

    Seconds and days are encoded in units of 0.25.
    """
    quarter_seconds, minute, hour, month, quarter_days, year_offset = map(
        F.col, CLOCK_BYTES
    )
    return utc_seconds(
        year=F.try_add(year_offset, F.lit(CLOCK_BASE_YEAR)),
        month=month,
        day=F.ceil(quarter_days / 4).cast("int"),
        hour=hour,
        minute=minute,
        second=F.shiftright(quarter_seconds, 2),
    )


def is_whole_second() -> Column:
    """Return whether the time encoded in a time-of-day frame falls on a whole second."""
    return F.col("b1") % 4 == 0
