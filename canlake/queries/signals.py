"""Queries on decoded signal samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from canlake.analytics import (
    alignment,
    areas,
    correlation,
    events,
    quality,
    rainflow,
    thinning,
)
from canlake.operators import downsample, zones
from canlake.operators.points import is_signal
from canlake.operators.publish import published_metrics
from canlake.operators.worklist import PARSED, anti_join_files, get_stage_entries
from canlake.plans.lake import WIDE_SIGNALS
from canlake.sources.tables import read_table
from canlake.sources.worklists import select_worklist_signals
from canlake.workspace import materialize


def read_signals_for_worklist(
    spark: SparkSession, data_dir: str, keep_raw: bool = False
) -> DataFrame:
    """Read the samples of files that are parsed but not yet published."""
    parsed = get_stage_entries(read_table(spark, data_dir, "file_listing"), PARSED)
    worklist = anti_join_files(parsed, read_table(spark, data_dir, "published_metrics"))
    return select_worklist_signals(_read_samples(spark, data_dir), worklist, keep_raw)


def sample_buckets(spark: SparkSession, data_dir: str, rate: float = 4) -> DataFrame:
    """Assign each sample to a time bucket, dropping each file's incomplete first bucket."""
    samples = _read_samples(spark, data_dir).select(
        "file_name", "ats", "common_signal_name", "downsample_mode", "value"
    )
    return downsample.with_sample_time(samples, rate)


def downsample_by_mode(
    spark: SparkSession, data_dir: str, rate: float = 2
) -> DataFrame:
    """Downsample each signal to a fixed rate, aggregating according to its `downsample_mode`."""
    return downsample.aggregate_by_mode(sample_buckets(spark, data_dir, rate))


def pivot_all_signals(spark: SparkSession, data_dir: str, rate: float = 1) -> DataFrame:
    """Pivot all signals into a wide table, materialize it and profile its columns."""
    wide_df = downsample.downsample_wide(_read_samples(spark, data_dir), rate)
    return quality.wide_column_profile(materialize(wide_df, "wide"))


def conform_wide_table(
    spark: SparkSession,
    data_dir: str,
    rate: float = 1,
    signals: Sequence[str] = WIDE_SIGNALS,
) -> DataFrame:
    """Pivot the requested signals present in the data, then conform the schema to the full `signals` list."""
    samples = _read_samples(spark, data_dir)
    available_signals = downsample.collect_signal_names(
        samples.filter(is_signal(*signals))
    )
    return downsample.with_signal_columns(
        downsample.downsample_wide(samples, rate, available_signals), signals
    )


def samples_as_metrics(
    spark: SparkSession, data_dir: str, data_year: int = 2024
) -> DataFrame:
    """Convert all samples to the published metrics format, with machine details, UTC time and local time."""
    assignments = read_table(spark, data_dir, "logger_assignments")
    rings = read_table(spark, data_dir, "tz_rings")
    return published_metrics(
        _read_samples(spark, data_dir), assignments, rings, data_year
    ).drop("ingest_ts")


def file_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each file's time zone from its first position."""
    return zones.resolve_file_time_zones(
        _read_samples(spark, data_dir), read_table(spark, data_dir, "tz_rings")
    )


def position_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the time zone of each recorded position."""
    return zones.resolve_position_time_zones(
        _read_samples(spark, data_dir), read_table(spark, data_dir, "tz_rings")
    )


def signal_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile gaps, conflicting values, value range and stuck sensors per file and signal."""
    return quality.quality_profile(_read_samples(spark, data_dir))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each signal, for use as plausibility limits."""
    return quality.signal_quantiles(_read_samples(spark, data_dir))


def resample_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each signal to whole seconds, with forward-filled and interpolated values."""
    return alignment.resample_to_seconds(_read_samples(spark, data_dir))


def geotag_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each sample with the machine's most recent position."""
    return alignment.geotag(_read_samples(spark, data_dir))


def rolling_signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's mean, minimum and maximum over a trailing five-second window."""
    return alignment.rolling_stats(_read_samples(spark, data_dir))


def state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group state signals into episodes of constant value."""
    return events.state_episodes(_read_samples(spark, data_dir))


def overheat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect coolant overheating events and report the engine load during each."""
    return events.overheat_events(_read_samples(spark, data_dir))


def fuel_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fuel consumed and distance driven in each recording."""
    return events.fuel_and_distance(_read_samples(spark, data_dir))


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between signals."""
    return correlation.signal_correlations(_read_samples(spark, data_dir))


def rainflow_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hydraulic load cycles by magnitude using rainflow counting."""
    return rainflow.rainflow_cycles(_read_samples(spark, data_dir))


def compress_signal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each signal to the points that reproduce its curve within 5% of its range."""
    return thinning.thin_signals(_read_samples(spark, data_dir))


def worked_field_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected areas that machines drove over."""
    return areas.worked_areas(_read_samples(spark, data_dir))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_values")
