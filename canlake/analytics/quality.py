"""Data quality profiling for decoded signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.columns import quoted
from canlake.functions.numeric import is_finite
from canlake.operators.downsample import SIGNAL_METADATA
from canlake.operators.points import SERIES_KEYS

PLAUSIBILITY_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def quality_profile(samples: DataFrame, min_stuck_timestamps: int = 10) -> DataFrame:
    """Profile each signal per file: missing timestamps and values, conflicting values, range and stuck sensors."""
    finite_value = F.when(is_finite("value"), F.col("value"))
    valid_value = F.when(F.col("ats").isNotNull(), finite_value)
    timestamp_stats = samples.groupBy(*SERIES_KEYS, "ats").agg(
        F.count("*").alias("rows"),
        F.count(finite_value).alias("valued"),
        F.min(valid_value).alias("low"),
        F.max(valid_value).alias("high"),
    )
    is_stuck = (F.col("instants") >= max(min_stuck_timestamps, 1)) & (
        F.col("min_value") == F.col("max_value")
    )
    return (
        timestamp_stats.groupBy(*SERIES_KEYS)
        .agg(
            F.sum("rows").alias("sample_rows"),
            F.sum(F.when(F.col("ats").isNull(), F.col("rows")).otherwise(0)).alias(
                "untimed_rows"
            ),
            F.sum(F.col("rows") - F.col("valued")).alias("valueless_rows"),
            F.count("low").alias("instants"),
            F.count_if(F.col("low") < F.col("high")).alias("conflicting_instants"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
        .withColumn("is_stuck", is_stuck)
    )


def signal_quantiles(samples: DataFrame, relative_error: float = 0.0002) -> DataFrame:
    """Compute approximate quantiles of each signal across all files, using mergeable sketches of bounded size."""
    estimates = F.percentile_approx(
        "value", list(PLAUSIBILITY_QUANTILES.values()), round(1 / relative_error)
    )
    return (
        samples.filter(F.col("common_signal_name").isNotNull() & is_finite("value"))
        .groupBy("common_signal_name")
        .agg(F.count("*").alias("sample_rows"), estimates.alias("estimates"))
        .withColumns(
            {
                name: F.col("estimates")[i]
                for i, name in enumerate(PLAUSIBILITY_QUANTILES)
            }
        )
        .drop("estimates")
    )


def wide_column_profile(wide_table: DataFrame) -> DataFrame:
    """Profile each signal column of a wide table: non-null count, min, max and total row count."""
    schema = wide_table.drop("time_stamp", "file_name").schema
    signal_names = F.lit(
        [field.metadata.get(SIGNAL_METADATA, field.name) for field in schema]
    ).cast("array<string>")
    signal_values = F.array(*map(quoted, schema.names)).cast("array<double>")
    return (
        wide_table.select(F.posexplode(signal_values).alias("place", "value"))
        .groupBy("place")
        .agg(
            F.get(signal_names, F.col("place")).alias("common_signal_name"),
            F.count("value").alias("filled_cells"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count("*").alias("table_rows"),
        )
        .drop("place")
    )
