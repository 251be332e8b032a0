"""Queries that train a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from canlake.models import activity, anomalies, bus_names, discovery, fuel, regimes
from canlake.sources.tables import read_table


def fuel_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fuel rate for each second from engine speed and load."""
    return fuel.predict_fuel_rate(read_table(spark, data_dir, "signal_values"))


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each second to one of four operating regimes by clustering engine speed, load and ground speed."""
    return regimes.cluster_operating_regimes(
        read_table(spark, data_dir, "signal_values")
    )


def anomalous_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each second from five core signals."""
    return anomalies.detect_anomalies(read_table(spark, data_dir, "signal_values"))


def activity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the machine's activity for each second."""
    samples = read_table(spark, data_dir, "signal_values")
    labels = read_table(spark, data_dir, "activity_labels")
    return activity.predict_activities(samples, labels)


def infer_bus_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer an alias for each recorded bus."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("can_frames", "logger_assignments", "bus_aliases")
    )
    return bus_names.infer_bus_aliases(*tables)


def discover_unknown_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate fields, with signedness and kind, for message types missing from the signal dictionary."""
    frames = read_table(spark, data_dir, "can_frames")
    dictionary = read_table(spark, data_dir, "signal_dictionary")
    return discovery.discover_signals(frames, dictionary)
