"""Fleet reports built from the published table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canlake.functions.numeric import is_finite, shift_left
from canlake.functions.times import epoch_second
from canlake.operators.quantiles import pivot_medians

ROLLUP_LEVELS = ("fleet", "project", "model", "machine")
ROLLUP_KEYS = ("project_name", "machine_model", "machine_vin")


def valid_measurements(published: DataFrame) -> DataFrame:
    """Return the published rows that have a metric name and a finite value."""
    return published.filter(
        F.col("metric_name").isNotNull() & is_finite("metric_value")
    )


def finite_metric_value(metric: str) -> Column:
    """Return `metric_value` if it is finite and the row belongs to `metric`, otherwise null."""
    return F.when(
        (F.col("metric_name") == metric) & is_finite("metric_value"),
        F.col("metric_value"),
    )


def daily_usage(published: DataFrame) -> DataFrame:
    """Compute the file count, logged/running/moving seconds and engine hours per machine and local day.

    Seconds are aggregated into 64-bit bitmaps, which deduplicates overlapping files and keeps the shuffle small.
    """
    day_keys = ["machine_vin", "local_day"]
    second = epoch_second("utc_epoch")
    bit_mask = shift_left(F.lit(1).cast("bigint"), second.bitwiseAND(63).cast("int"))
    states = {
        "logged_seconds": F.lit(True),
        "running_seconds": finite_metric_value("engine_speed") > 0,
        "moving_seconds": finite_metric_value("ground_speed") >= 1,
    }
    file_bitmaps = (
        published.withColumns(
            {
                "local_day": F.col("local_ts").cast("date"),
                "word": F.shiftright(second, 6),
            }
        )
        .groupBy(*day_keys, "file_name", "word")
        .agg(
            *[
                F.bit_or(F.when(condition, bit_mask).otherwise(0)).alias(name)
                for name, condition in states.items()
            ],
            F.max(finite_metric_value("engine_hours")).alias("engine_hours"),
        )
    )
    max_engine_hours = F.max("engine_hours").alias("engine_hours")
    is_bitmap_row = F.col("word").isNotNull()
    return (
        file_bitmaps.groupingSets(
            [[*day_keys, "file_name"], [*day_keys, "word"]],
            *day_keys,
            "file_name",
            "word",
        )
        .agg(*[F.bit_or(name).alias(name) for name in states], max_engine_hours)
        .groupBy(day_keys)
        .agg(
            F.count("file_name").alias("files"),
            *[
                F.sum(F.when(is_bitmap_row, F.bit_count(name))).alias(name)
                for name in states
            ],
            max_engine_hours,
        )
    )


def engine_duty_map(
    published: DataFrame, speed_step: int = 100, load_step: int = 10
) -> DataFrame:
    """Compute the seconds and share of time spent in each engine speed and load bin, per machine model."""
    medians_per_second = pivot_medians(
        valid_measurements(published).withColumn("second", epoch_second("utc_epoch")),
        ["second", "file_name", "machine_model"],
        "metric_name",
        "metric_value",
        ["engine_speed", "engine_load"],
    )
    model_total = F.sum("seconds_in_band").over(Window.partitionBy("machine_model"))
    return (
        medians_per_second.dropna(subset=["engine_speed", "engine_load"])
        .groupBy(
            "machine_model",
            F.try_multiply(
                F.floor(F.col("engine_speed") / speed_step), F.lit(speed_step)
            ).alias("speed_from"),
            F.try_multiply(
                F.floor(F.col("engine_load") / load_step), F.lit(load_step)
            ).alias("load_from"),
        )
        .agg(F.count("*").alias("seconds_in_band"))
        .withColumn("share", F.col("seconds_in_band") / model_total)
    )


def metric_rollup(published: DataFrame) -> DataFrame:
    """Roll up each metric's row count, file count, min, mean and max at fleet, project, model and machine level."""
    file_stats = (
        valid_measurements(published)
        .groupBy("metric_name", *ROLLUP_KEYS, "file_name")
        .agg(
            F.count("*").alias("rows"),
            F.min("metric_value").alias("low"),
            F.sum("metric_value").alias("total"),
            F.max("metric_value").alias("high"),
        )
    )
    rollup_level = F.lit(ROLLUP_LEVELS[-1])
    for name, key in reversed(list(zip(ROLLUP_LEVELS, ROLLUP_KEYS))):
        rollup_level = F.when(F.grouping(key) == 1, name).otherwise(rollup_level)
    grouping_sets = [
        ["metric_name", *ROLLUP_KEYS[:depth]] for depth in range(len(ROLLUP_LEVELS))
    ]
    aggregations = {
        "sample_rows": F.sum("rows"),
        "files": F.count_distinct("file_name"),
        "min_value": F.min("low"),
        "mean_value": F.sum("total") / F.sum("rows"),
        "max_value": F.max("high"),
    }
    return (
        file_stats.groupingSets(grouping_sets, "metric_name", *ROLLUP_KEYS)
        .agg(
            rollup_level.alias("rollup_level"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .select("metric_name", "rollup_level", *ROLLUP_KEYS, *aggregations)
    )


def version_comparison(published: DataFrame) -> DataFrame:
    """Compare each metric's mean per software version with the previous version, weighting machines equally."""
    version_keys = ["software_program", "metric_name", "software_version"]
    version_parts = F.split("software_version", r"\.").try_cast("array<int>")
    version_window = Window.partitionBy("software_program", "metric_name").orderBy(
        version_parts, "software_version"
    )
    return (
        valid_measurements(published.filter(F.col("software_program").isNotNull()))
        .groupBy(*version_keys, "machine_vin")
        .agg(F.avg("metric_value").alias("machine_mean"))
        .filter(F.col("software_version").rlike(r"\A\d{1,9}\.\d{1,9}\.\d{1,9}\z"))
        .groupBy(version_keys)
        .agg(F.count("*").alias("machines"), F.avg("machine_mean").alias("mean_value"))
        .withColumns(
            {
                "previous_version": F.lag("software_version").over(version_window),
                "previous_mean": F.lag("mean_value").over(version_window),
            }
        )
    )


def top_peaks(
    published: DataFrame, metric: str = "hydraulic_pressure", top_n: int = 3
) -> DataFrame:
    """Return each machine's `top_n` files by peak value of `metric`, with the time each peak was first reached."""
    rank_window = Window.partitionBy("machine_vin").orderBy("peak", "file_name")
    return (
        valid_measurements(published.filter(F.col("metric_name") == metric))
        .groupBy("machine_vin", "file_name")
        .agg(
            F.min(
                F.struct((-F.col("metric_value")).alias("negated"), "utc_epoch")
            ).alias("peak")
        )
        .withColumn("peak_rank", F.row_number().over(rank_window))
        .filter(F.col("peak_rank") <= top_n)
        .selectExpr(
            "machine_vin",
            "peak_rank",
            "file_name",
            "peak.utc_epoch",
            "-peak.negated AS peak_value",
        )
    )
