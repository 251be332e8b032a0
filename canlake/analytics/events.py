"""Per-recording state episodes, overheat events, and fuel and distance totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canlake.functions.geo import great_circle_m
from canlake.functions.numeric import LEAST_BIGINT
from canlake.functions.times import SECOND_US
from canlake.operators.joins import join_lookup
from canlake.operators.points import (
    SERIES_KEYS,
    is_signal,
    pivot_signal_points,
    position_fixes,
    signal_points,
    filter_valid_samples,
)
from canlake.operators.series import BLOCK, SeriesSpec
from canlake.workspace import checkpoint

STATE_SIGNALS = ("gear", "pto_state", "torque_mode")

# Longer gaps between samples are treated as recording pauses, and nothing is inferred across them.
MAX_STEP_US = 2 * SECOND_US
HOUR_US = 3600 * SECOND_US


def state_episodes(
    samples: DataFrame,
    signals: Sequence[str] = STATE_SIGNALS,
    max_gap_us: int = MAX_STEP_US,
) -> DataFrame:
    """Group consecutive equal values of state signals into episodes, with the value that directly follows, if any."""
    series = SeriesSpec(SERIES_KEYS)
    is_start = ~F.col("value").eqNullSafe(F.col("previous.value"))
    is_end = ~F.col("value").eqNullSafe(F.col("next.value"))
    # A segment is the part of an episode within one block. Its start is null if the episode began in an earlier block.
    segments = (
        series.with_neighbours(
            signal_points(samples.filter(is_signal(*signals))), max_gap_us
        )
        .withColumn(
            "start_ats", F.max(F.when(is_start, F.col("ats"))).over(series.within_block)
        )
        .groupBy(*SERIES_KEYS, BLOCK, "start_ats")
        .agg(
            F.max("ats").alias("end_ats"),
            F.max("value").alias("state_value"),
            F.count("*").alias("points"),
            F.max(F.when(is_end, F.col("next.value"))).alias("next_value"),
            F.bool_or(is_end).alias("has_ended"),
        )
    )
    # Complete episodes get their own window partition, so only segments at block boundaries are sorted per series.
    merge_window = Window.partitionBy(*SERIES_KEYS, "lane").orderBy("end_ats")
    return (
        segments.withColumn("lane", F.when(F.col("has_ended"), F.col("start_ats")))
        .withColumn("start_ats", F.max("start_ats").over(merge_window))
        .groupBy(*SERIES_KEYS, "lane", "start_ats")
        .agg(
            F.max("end_ats").alias("end_ats"),
            F.max("state_value").alias("state_value"),
            F.sum("points").alias("points"),
            F.max("next_value").alias("next_value"),
        )
        .drop("lane")
    )


def overheat_events(
    samples: DataFrame, on_threshold: float = 105.0, off_threshold: float = 103.0
) -> DataFrame:
    """Detect coolant overheating with hysteresis: events start at `on_threshold` and end below `off_threshold`.

    Each event includes its peak temperature, mean engine load, and whether it was `still_open` when the file ended.
    """
    if off_threshold > on_threshold:
        raise ValueError(
            "the limit that ends an event cannot lie above the one that starts it"
        )
    temperature = F.col("coolant_temp")
    ats = F.col("ats")
    # Overheating is rare, so only files that reach the threshold are processed in time order.
    overheated_files = (
        filter_valid_samples(samples.filter(is_signal("coolant_temp")))
        .groupBy("file_name")
        .agg(F.max(ats).alias("last_reading"), F.max("value").alias("highest"))
        .filter(F.col("highest") >= on_threshold)
    )
    signals = ["coolant_temp", "engine_load"]
    readings = join_lookup(
        samples.filter(is_signal(*signals)),
        overheated_files.drop("highest"),
        ["file_name"],
    )
    file_keys = ["file_name", "last_reading"]
    annotated = SeriesSpec(file_keys).with_running(
        pivot_signal_points(readings, signals, file_keys),
        F.max,
        heated_at=F.when(temperature >= on_threshold, ats),
        cooled_at=F.when(temperature < off_threshold, ats).otherwise(LEAST_BIGINT),
    )
    # At most one event occurs between two readings below the off threshold, so the earlier reading identifies it.
    event_keys = ["file_name", "cooled_at"]
    overheated_readings = checkpoint(
        annotated.filter(F.col("heated_at") > F.col("cooled_at"))
    )
    events = (
        overheated_readings.filter(temperature.isNotNull())
        .groupBy(event_keys)
        .agg(
            F.min(ats).alias("start_ats"),
            F.max(ats).alias("end_ats"),
            F.max(temperature).alias("peak_temp"),
            F.bool_or(ats == F.col("last_reading")).alias("still_open"),
        )
    )
    return (
        join_lookup(overheated_readings, events, event_keys)
        .filter(ats <= F.col("end_ats"))
        .groupBy("file_name", "start_ats", "end_ats", "peak_temp", "still_open")
        .agg(F.avg("engine_load").alias("mean_engine_load"))
    )


def fuel_and_distance(samples: DataFrame, max_gap_us: int = MAX_STEP_US) -> DataFrame:
    """Sum fuel used (litres) and distance (metres) per file, excluding pauses. Totals without usable data are null."""
    by_file = SeriesSpec(["file_name"])
    hours = (F.col("ats") - F.col("previous.ats")) / HOUR_US
    litres = (F.col("fuel_rate") + F.col("previous.fuel_rate")) / 2 * hours
    metres = great_circle_m(
        *map(
            F.col, ["previous.latitude", "previous.longitude", "latitude", "longitude"]
        )
    )
    fuel_steps = by_file.with_neighbours(
        pivot_signal_points(samples, ["fuel_rate"]), max_gap_us
    )
    fix_steps = by_file.with_neighbours(position_fixes(samples), max_gap_us)
    return (
        samples.select("file_name")
        .unionByName(
            fuel_steps.select("file_name", litres.alias("litres")),
            allowMissingColumns=True,
        )
        .unionByName(
            fix_steps.select("file_name", metres.alias("metres")),
            allowMissingColumns=True,
        )
        .groupBy("file_name")
        .agg(F.sum("litres").alias("fuel_litres"), F.sum("metres").alias("distance_m"))
    )
