"""Cleaned views of signal samples, with duplicates removed and conflicting values resolved."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.numeric import is_finite
from canlake.functions.times import epoch_second
from canlake.operators.quantiles import pivot_medians

SERIES_KEYS = ("file_name", "common_signal_name")
COORDINATES = ("latitude", "longitude")

# Sentinel raw value of a coordinate when the GPS receiver has no fix.
NO_FIX = 4294967295


def is_signal(*names: str) -> Column:
    """Check whether a sample belongs to one of the named signals."""
    return F.col("common_signal_name").isin(*names)


def is_valid_coordinate() -> Column:
    """Check whether a sample is a latitude or longitude reported with a GPS fix."""
    return is_signal(*COORDINATES) & (F.col("raw_value") != NO_FIX)


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    """Keep the samples that have a signal name, a timestamp and a finite value."""
    return samples.filter(
        F.col("common_signal_name").isNotNull()
        & F.col("ats").isNotNull()
        & is_finite("value")
    )


def signal_points(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by file, signal and timestamp, keeping the largest finite `value`."""
    return (
        filter_valid_samples(samples)
        .groupBy(*SERIES_KEYS, "ats")
        .agg(F.max("value").alias("value"))
    )


def pivot_signal_points(
    samples: DataFrame,
    signals: Sequence[str],
    file_keys: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Pivot to one row per `file_keys` and timestamp, with each signal's largest finite value as a column."""
    signal_exprs = [
        F.max(F.when(is_signal(name), F.col("value"))).alias(name) for name in signals
    ]
    return (
        filter_valid_samples(samples.filter(is_signal(*signals)))
        .groupBy(*file_keys, "ats")
        .agg(*signal_exprs)
    )


def position_fixes(samples: DataFrame) -> DataFrame:
    """Return one `latitude` and `longitude` for each file and timestamp at which both were reported."""
    return pivot_signal_points(
        samples.filter(is_valid_coordinate()), COORDINATES
    ).dropna()


def second_levels(samples: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Return one row per file and `epoch_second`, with each signal's exact median for that second as a column."""
    valid_samples = filter_valid_samples(samples).withColumn(
        "epoch_second", epoch_second("ats")
    )
    return pivot_medians(
        valid_samples,
        ["epoch_second", "file_name"],
        "common_signal_name",
        "value",
        signals,
    )
