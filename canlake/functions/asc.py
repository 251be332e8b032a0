"""Column expressions for parsing the ASC log format.

A frame line contains the seconds since the start of the log, bus, identifier, direction, length and payload bytes:

    0.055287 2   0CF01A00x   Rx  d 8 F1 FF 63 6F 44 FF FF FF
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from canlake.functions.numeric import all_of

# Prefixes that identify header lines.
HEADER_WORDS = ("date", "base", "internal", "Begin")

# Java's regex engine matches explicitly listed characters faster than ranges.
_HEX = "[0123456789abcdefABCDEF]"
_EIGHT_PAIRS = " ".join([_HEX + _HEX] * 8)

# Regex for a frame line, followed by the names of its capture groups.
FRAME_PATTERN = (
    r"(?<!\d)(\d+)\.(\d+)\s+"  # whole and fractional seconds
    r"(\d+)\s+"  # bus
    rf"(?:({_HEX}{_HEX})|\w\w)(\w{{4}})(\w\w)x\s+"  # identifier: first byte (if hex), parameter group, source address
    r"([RT])x\s+\w\s+(\d)\s*+"  # direction, frame type, single-digit length
    rf"(?:({_EIGHT_PAIRS})\z"  # fast path: a standard 8-byte payload, converted in one step
    rf"|({_HEX}++(?: {_HEX}++)*+)(?!\s))?"  # any other payload without tabs, repeated spaces or trailing spaces
)
FRAME_FIELDS = (
    "seconds",
    "decimals",
    "bus",
    "lead",
    "group",
    "source",
    "direction",
    "length",
    "pairs",
    "pieces",
)


def is_header(line: Column) -> Column:
    """Return whether a line is part of the log header."""
    return ~all_of(~line.startswith(prefix) for prefix in HEADER_WORDS)


def frame_fields(line: Column) -> Column:
    """Extract the `FRAME_FIELDS` of the first frame in a line as an array of strings.

    Unmatched fields are empty strings. Rewriting the line as a delimited record evaluates the regex once,
    whereas extracting the capture groups separately would evaluate it once per group.
    """
    replacement = ",".join(f"${group}" for group in range(1, len(FRAME_FIELDS) + 1))
    return F.split(
        F.regexp_replace(line, rf"(?s)\A(?:.*?{FRAME_PATTERN})?.*", replacement), ","
    )


def hex_word(hex_bytes: Column) -> Column:
    """Parse up to eight hex bytes as a big-endian 64-bit word, returning null for empty input."""
    return F.conv(F.replace(hex_bytes, F.lit(" ")), 16, -10).cast("bigint")


def hex_value(digits: Column) -> Column:
    """Parse a hex string of any length as an int, returning null on overflow."""
    # Nine significant digits already overflow an int. Truncate there, as conv raises an error on much longer input.
    significant_digits = F.substring(F.ltrim(digits, F.lit("0")), 1, 9)
    return F.conv(F.lpad(significant_digits, 9, "0"), 16, 10).try_cast("int")


def to_micros(seconds: Column, fraction: Column, exact: bool = True) -> Column:
    """Convert whole and fractional seconds to microseconds, truncating extra digits. Return null on overflow.

    With `exact=False` the value is parsed as a double, which occasionally loses a microsecond. Use this
    only to reproduce tables that were built that way.
    """
    if exact:
        return F.concat(seconds, F.rpad(fraction, 6, "0")).try_cast("bigint")
    return (F.concat_ws(".", seconds, fraction).try_cast("double") * 1e6).try_cast(
        "bigint"
    )
