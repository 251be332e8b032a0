"""Numeric helpers that are exact for 64-bit integers and handle NaN and infinity."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from canlake.functions.columns import as_column

LEAST_BIGINT = -(2**63)
GREATEST_BIGINT = 2**63 - 1


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def trunc_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero, without casting to double."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding down. The divisor must be positive."""
    value = as_column(value)
    return trunc_div(value, divisor) - (value % divisor < 0).cast("int")


def shift_left(value: Column, num_bits: Column) -> Column:
    """Shift left by a per-row number of bits."""
    return F.call_function("shiftleft", value, num_bits)


def shift_right(value: Column, num_bits: Column, signed: bool = False) -> Column:
    """Shift right by a per-row number of bits, with sign extension if `signed` is set."""
    return F.call_function(
        "shiftright" if signed else "shiftrightunsigned", value, num_bits
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)
