"""Queries on diagnostic trouble codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canlake.analytics import faults
from canlake.models.fault_risk import forecast_onsets
from canlake.sources.tables import read_table


def active_fault_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which each trouble code became active and cleared."""
    return faults.fault_episodes(read_table(spark, data_dir, "diagnostic_frames"))


def fault_freeze_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal's readings at the onset of a trouble code and over the preceding five seconds."""
    return faults.freeze_frames(
        active_fault_codes(spark, data_dir),
        read_table(spark, data_dir, "signal_values"),
    )


def fault_rates_by_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trouble code's rate per logged hour and affected machine count, by model and build."""
    frames, assignments = (
        read_table(spark, data_dir, name)
        for name in ("diagnostic_frames", "logger_assignments")
    )
    return faults.fault_rates(faults.fault_episodes(frames), frames, assignments)


def forecast_fault_onsets(
    spark: SparkSession,
    data_dir: str,
    spn: int = 7300,
    fmi: int = 0,
    horizon_seconds: int = 3,
) -> DataFrame:
    """Predict the per-second risk that a trouble code (overheating by default) becomes active within the horizon."""
    frames = read_table(spark, data_dir, "diagnostic_frames")
    episodes = faults.fault_episodes(frames).filter(
        (F.col("spn") == spn) & (F.col("fmi") == fmi)
    )
    return forecast_onsets(
        read_table(spark, data_dir, "signal_values"), episodes, frames, horizon_seconds
    )
