"""Queries on the published table."""

from pyspark.sql import DataFrame, SparkSession

from canlake.analytics import baselines, fleet
from canlake.sources.tables import read_table


def machine_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's logged, running and moving time per local day."""
    return fleet.daily_usage(_read_published(spark, data_dir))


def engine_duty_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each model spent in each engine speed and load bin."""
    return fleet.engine_duty_map(_read_published(spark, data_dir))


def fleet_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each metric at the fleet, project, model and machine levels."""
    return fleet.metric_rollup(_read_published(spark, data_dir))


def software_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric between consecutive software versions."""
    return fleet.version_comparison(_read_published(spark, data_dir))


def top_pressure_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's top three recordings by peak hydraulic pressure."""
    return fleet.top_peaks(_read_published(spark, data_dir))


def clipped_signal_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline level and spread of each metric per machine."""
    return baselines.clipped_baselines(_read_published(spark, data_dir))


def _read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_metrics")
