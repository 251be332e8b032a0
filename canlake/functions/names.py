"""Parse metadata from log paths and file names: `Logger<mac>_<yyyy-MM-dd>_<HHmmss>_<counter>_can.asc`."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from canlake.functions.columns import as_column

# Log file name patterns, the placeholder for paths without a file name, and metadata entries created by writers.
NAME_CHARACTER = r"[\p{L}\p{N}_.-]"
LOGGER_PATTERN = r"Logger_?([0-9a-f-]+)_"
STAMP_PATTERN = r"\d{4}-\d\d-\d\d_\d{6}"
NO_NAME = "none"
MARKER_NAMES = ("_SUCCESS", "_delta_log")

# Java's regex engine matches explicitly listed characters several times faster than Unicode categories.
_PLAIN_NAME = rf"\A[{string.ascii_letters}{string.digits}_.-]+\z"
# Matches every timestamp, but captures it only if the year is nonzero and the time of day is valid.
_CHECKED_STAMP = (
    rf"(?:((?!0000)\d{{4}}-\d\d-\d\d_(?:[01]\d|2[0-3])[0-5]\d[0-5]\d)|{STAMP_PATTERN})"
)


def file_name_of(path: Column | str) -> Column:
    """Extract the trailing file name characters of a path, which form a log's join key across all stores.

    Trailing slashes are ignored, so the file `x/a.asc` and the folder `x/filename=a.asc/` yield the same name.
    """
    path = as_column(path)
    trimmed_path = F.when(path.endswith("/"), F.rtrim(path, F.lit("/"))).otherwise(path)
    basename = F.substring_index(trimmed_path, "/", -1)
    name_pattern = rf"{_PLAIN_NAME}|(?<!{NAME_CHARACTER}){NAME_CHARACTER}++\z"
    return F.coalesce(F.regexp_substr(basename, F.lit(name_pattern)), F.lit(NO_NAME))


def logger_of(file_name: Column | str) -> Column:
    """Return the logger's MAC address from a file name, or '' if it is missing."""
    return F.coalesce(F.regexp_extract(file_name, LOGGER_PATTERN, 1), F.lit(""))


def log_start_of(file_name: Column | str) -> Column:
    """Return the recording start time in epoch seconds, or 0 if it cannot be parsed from the file name."""
    return F.coalesce(first_stamp_of(file_name), F.lit(0))


def first_stamp_of(file_name: Column | str) -> Column:
    """Return the first underscore-delimited timestamp (UTC) in epoch seconds, or null if missing or invalid."""
    return _stamp_seconds(F.regexp_extract(file_name, f"_{_CHECKED_STAMP}_", 1))


def last_stamp_of(file_name: Column | str) -> Column:
    """Like `first_stamp_of`, but parse the last timestamp preceded by an underscore, regardless of its suffix."""
    return _stamp_seconds(F.regexp_extract(file_name, rf"(?s)\A.*_{_CHECKED_STAMP}", 1))


def _stamp_seconds(timestamp_str: Column) -> Column:
    # File names are parsed for every frame, and this arithmetic is much faster than Spark's timestamp parser.
    epoch_days = F.unix_date(F.substring(timestamp_str, 1, 10).try_cast("date")).cast(
        "bigint"
    )
    hour, minute, second = (
        F.substring(timestamp_str, pos, 2).try_cast("int") for pos in (12, 14, 16)
    )
    return ((epoch_days * 24 + hour) * 60 + minute) * 60 + second
