"""Sigma-clipped baseline statistics per machine and metric."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.analytics.fleet import valid_measurements
from canlake.operators.joins import join_lookup
from canlake.workspace import (
    checkpoint_and_count,
    checkpoint_and_aggregate,
    materialize,
)

KEYS = ("machine_vin", "metric_name")
VALUES_PER_TASK = 200_000

_RESULT_COLUMNS = ("kept_rows", "removed_rows", "rounds", "mean_value", "stddev_value")


def clipped_baselines(
    published: DataFrame,
    sigma: float = 3.000001,
    max_iterations: int = 10,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute the mean and population standard deviation after iterative sigma clipping.

    Each iteration removes values more than `sigma` standard deviations from the mean. Sensor readings are
    quantised, so most metrics reduce to a short list of value counts that one task can fully clip. Metrics with
    more than about `values_per_task` distinct values, such as positions, use repeated distributed aggregations.
    """
    values = valid_measurements(published).select(
        *KEYS, F.col("metric_value").alias("value")
    )
    high_cardinality_keys, high_cardinality_count = checkpoint_and_count(
        values.groupBy(*KEYS)
        .agg(F.approx_count_distinct("value", 0.1).alias("steps"))
        .where(F.col("steps") > values_per_task)
        .select(*KEYS)
    )
    if not high_cardinality_count:
        return _clip_from_value_counts(values, sigma, max_iterations)
    quantised = join_lookup(values, high_cardinality_keys, KEYS, "anti")
    continuous = materialize(
        join_lookup(values, high_cardinality_keys, KEYS, "semi"), "values"
    )
    return _clip_from_value_counts(quantised, sigma, max_iterations).union(
        _clip_iteratively(continuous, sigma, max_iterations)
    )


def _clip_from_value_counts(
    values: DataFrame, sigma: float, max_iterations: int
) -> DataFrame:
    def sigma_clip(distinct_values: np.ndarray, counts: np.ndarray) -> tuple:
        total = counts.sum()
        for iteration in range(max_iterations + 1):
            mean = (
                distinct_values[0]
                if len(distinct_values) == 1
                else distinct_values @ counts / counts.sum()
            )
            stddev = np.sqrt((distinct_values - mean) ** 2 @ counts / counts.sum())
            is_outlier = np.abs(distinct_values - mean) > sigma * stddev
            if iteration == max_iterations or not is_outlier.any():
                break
            distinct_values = distinct_values[~is_outlier]
            counts = counts[~is_outlier]
        return counts.sum(), total - counts.sum(), iteration, mean, stddev

    @F.pandas_udf(
        "kept_rows bigint, removed_rows bigint, rounds int, mean_value double, stddev_value double"
    )
    def sigma_clip_udf(distinct_values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(sigma_clip, distinct_values, counts), columns=_RESULT_COLUMNS
        )

    return (
        values.groupBy(*KEYS, "value")
        .count()
        .groupBy(*KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("value", "count"))).alias("tally"))
        .withColumn("clipped", sigma_clip_udf("tally.value", "tally.count"))
        .select(*KEYS, "clipped.*")
    )


def _clip_iteratively(
    values: DataFrame, sigma: float, max_iterations: int
) -> DataFrame:
    """Sigma-clip each group using repeated distributed aggregations.

    The retained values always form the range [`low`, `high`], so each iteration needs only one state row per group.
    """

    def is_outlier(column: str) -> Column:
        return F.abs(F.col(column) - F.col("mean_value")) > sigma * F.col(
            "stddev_value"
        )

    statistics = [
        F.count("*").alias("kept_rows"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("stddev_value"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    has_variance = F.col("low") < F.col("high")
    has_outliers = has_variance & (is_outlier("low") | is_outlier("high"))
    state = values.groupBy(*KEYS).agg(
        F.count("*").alias("all_rows"), F.lit(0).alias("rounds"), *statistics
    )
    for iteration in range(1, max_iterations + 1):
        state, unconverged_count = checkpoint_and_aggregate(
            state, F.count_if(has_outliers)
        )
        if not unconverged_count:
            break
        clipped = (
            join_lookup(values, state.where(has_outliers), KEYS)
            .where(
                F.col("value").between(F.col("low"), F.col("high"))
                & ~is_outlier("value")
            )
            .groupBy(*KEYS, "all_rows")
            .agg(F.lit(iteration).alias("rounds"), *statistics)
        )
        state = state.where(~has_outliers).unionByName(clipped)
    return state.withColumns(
        {
            "removed_rows": F.col("all_rows") - F.col("kept_rows"),
            "stddev_value": F.when(has_variance, F.col("stddev_value")).otherwise(0.0),
        }
    ).select(*KEYS, *_RESULT_COLUMNS)
