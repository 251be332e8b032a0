"""Conversions between calendar fields, epoch time and sampling buckets.

All conversions are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from canlake.functions.columns import as_column
from canlake.functions.numeric import GREATEST_BIGINT, floor_div, trunc_div
from canlake.schemas import SAMPLE_TIME

SECOND_US = 1_000_000

# Timestamps at least this far from the epoch overflow the SAMPLE_TIME type.
SAMPLE_LIMIT_US = 10 ** (SAMPLE_TIME.precision - SAMPLE_TIME.scale) * SECOND_US
# Beyond this limit, adding a time zone offset could overflow. One corrupt timestamp must not fail the job.
MAX_ZONE_CONVERTIBLE_US = GREATEST_BIGINT - 86_400 * SECOND_US


def epoch_second(micros: Column | str) -> Column:
    """Convert epoch microseconds to epoch seconds, rounding down."""
    return floor_div(micros, SECOND_US)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def utc_seconds(
    year: Column,
    month: Column,
    day: Column,
    hour: Column,
    minute: Column,
    second: Column,
) -> Column:
    """Convert UTC calendar fields to epoch seconds, returning null for invalid timestamps."""
    # Spark would roll second 60 over into the next minute and accept years beyond four digits.
    in_range = year.between(1, 9999) & second.between(0, 59)
    timestamp = F.try_make_timestamp(
        year, month, day, hour, minute, second, F.lit("UTC")
    )
    return F.when(in_range, F.unix_seconds(timestamp))


def known_zone(zone_id: Column | str) -> Column:
    """Return the time zone ID, or null if the JVM does not recognise it."""
    return F.when(
        as_column(zone_id).isNotNull(),
        F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), zone_id),
    )


def to_local_time(
    micros: Column | str, zone_id: Column | str, is_known: bool = False
) -> Column:
    """Convert epoch microseconds to a local TIMESTAMP_NTZ, returning null for unknown time zones.

    Validating the zone is slower than the conversion. Set `is_known` to skip it for IDs returned by `known_zone`.
    """
    micros = as_column(micros)
    utc_ts = F.when(
        micros.between(-MAX_ZONE_CONVERTIBLE_US, MAX_ZONE_CONVERTIBLE_US),
        F.timestamp_micros(micros),
    )
    local_ts = F.from_utc_timestamp(
        utc_ts, as_column(zone_id) if is_known else known_zone(zone_id)
    )
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(local_ts),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def validate_sample_rate(rate: float) -> int:
    """Truncate a sampling rate to whole hertz, raising ValueError unless it is at least 1 Hz."""
    if not rate >= 1:
        raise ValueError(f"the sampling rate must be at least 1 Hz, got {rate}")
    return int(rate)


def sample_time(micros: Column | str, rate: float) -> Column:
    """Return the start of a timestamp's `rate` Hz bucket in epoch seconds, rounded half up to one decimal place.

    Bucketing truncates toward zero. The result is null if it overflows the `SAMPLE_TIME` type.
    Above 10 Hz, adjacent buckets can round to the same value.
    """
    micros = as_column(micros)
    rate = validate_sample_rate(rate)
    tenths = trunc_div(micros, SECOND_US) * 10
    if rate > 1:
        bucket_in_second = trunc_div(micros % SECOND_US * rate, SECOND_US)
        rounding_offset = F.when(micros < 0, -rate).otherwise(rate)
        tenths = tenths + trunc_div(bucket_in_second * 20 + rounding_offset, 2 * rate)
    return (
        tenths.try_cast(f"decimal({SAMPLE_TIME.precision},0)") * F.expr("0.1BD")
    ).cast(SAMPLE_TIME)
