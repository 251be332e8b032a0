"""Extract commands and bit fields from the payload columns b1 to b8.

A payload column may be null or, if the source line was malformed, outside the byte range.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from canlake.functions.columns import as_column
from canlake.functions.j1939 import hex_literal
from canlake.functions.numeric import sum_columns, shift_left, shift_right
from canlake.schemas import PAYLOAD_BYTES

# Sentinel value for a command with a null or out-of-range byte.
NO_COMMAND = "None"


def are_bytes(columns: Sequence[str] = PAYLOAD_BYTES) -> Column:
    """Return whether all the columns are in the range 0 to 255, or null if any is null."""
    return reduce(Column.bitwiseOR, map(F.col, columns)).between(0, 255)


def little_endian(columns: Sequence[Column | str] = PAYLOAD_BYTES) -> Column:
    """Pack up to eight bytes into a 64-bit word, least significant byte first."""
    return sum_columns(
        F.shiftleft(as_column(byte).cast("bigint"), 8 * i)
        for i, byte in enumerate(columns)
    )


def big_endian(columns: Sequence[str]) -> Column:
    """Pack up to eight bytes into a 64-bit word, most significant byte first."""
    return little_endian(columns[::-1])


def extract_byte(word: Column | str, byte_index: int) -> Column:
    """Extract one byte from a 64-bit word. Index 0 is the least significant byte."""
    return F.shiftright(word, 8 * byte_index).bitwiseAND(255).cast("int")


def hex_pairs(word: Column, length: int) -> Column:
    """Format a big-endian word of `length` bytes as a zero-padded uppercase hex string."""
    return F.lpad(F.hex(word), 2 * length, "0")


def command_bytes(length: int) -> Column:
    """Format the first `length` payload bytes as a command identifier, such as `0x5311`."""
    columns = PAYLOAD_BYTES[:length]
    command = hex_literal(hex_pairs(big_endian(columns), length))
    return F.when(are_bytes(columns), command).otherwise(NO_COMMAND)


def extract_bits(
    word: Column, start_bit: Column, size_bits: Column, signed: bool = False
) -> Column:
    """Extract `size_bits` bits, with `start_bit` as the least significant. The field must fit within the word."""
    return shift_right(
        shift_left(word, 64 - start_bit - size_bits), 64 - size_bits, signed
    )


def packed_payload() -> dict[str, Column]:
    """Return the helper columns required by `byte_field` and `bit_field`, to be added once per frame.

    Spark prunes any that are unused.
    """
    byte_checks = [F.shiftright(byte, 8) == 0 for byte in PAYLOAD_BYTES]
    return {
        "payload": F.array(*PAYLOAD_BYTES),
        "payload_bits": little_endian(
            [
                F.when(valid, F.col(b)).otherwise(0)
                for valid, b in zip(byte_checks, PAYLOAD_BYTES)
            ]
        ),
        "unusable_bits": little_endian(
            [F.when(valid, 0).otherwise(255) for valid in byte_checks]
        ),
    }


def byte_field(start_bit: Column | str, size_bits: Column | str) -> Column:
    """Extract an unsigned field from `packed_payload`, matching the byte-wise decoding of the stored signal tables.

    Fields of 8, 16, 24 or 32 bits are read as whole little-endian bytes, ignoring the bit offset. Other fields
    are truncated at the end of their first byte, and size 0 means one aligned byte. Return null if the position
    is negative or a required byte is missing. See `bit_field` for exact bit widths and signed values.
    """
    start_bit, size_bits = as_column(start_bit), as_column(size_bits)
    byte_index = F.shiftright(start_bit, 3)
    bit_offset = start_bit.bitwiseAND(7)
    first_byte = F.get("payload", byte_index)
    upper_bytes = [
        F.when(size_bits > 8 * i, F.get("payload", byte_index + i)).otherwise(0)
        for i in (1, 2, 3)
    ]
    low_bits = first_byte.bitwiseAND(255).cast("bigint")
    return (
        F.when(size_bits.isin(8, 16, 24, 32), little_endian([first_byte, *upper_bytes]))
        .when(
            size_bits > 0,
            extract_bits(low_bits, bit_offset, F.least(size_bits, F.lit(8))),
        )
        .when((size_bits == 0) & (bit_offset == 0), low_bits)
    )


def bit_field(
    start_bit: Column | str, size_bits: Column | str, is_signed: Column | str
) -> Column:
    """Extract a little-endian field of 1 to 63 bits at any offset in `packed_payload`.

    Signed fields use two's complement. Return null if the field is out of bounds or overlaps an invalid byte.
    """
    start_bit, size_bits = as_column(start_bit), as_column(size_bits)
    is_valid = (
        size_bits.between(1, 63)
        & start_bit.between(0, 64 - size_bits.cast("bigint"))
        & (extract_bits(F.col("unusable_bits"), start_bit, size_bits) == 0)
    )
    signed, unsigned = (
        extract_bits(F.col("payload_bits"), start_bit, size_bits, sign)
        for sign in (True, False)
    )
    return F.when(is_valid, F.when(as_column(is_signed), signed).otherwise(unsigned))


def scale_to_physical(
    raw_value: Column | str, factor: Column | str, offset: Column | str
) -> Column:
    """Convert a raw value to physical units by applying its scale factor and offset."""
    return as_column(raw_value).cast("double") * as_column(factor) + as_column(offset)
