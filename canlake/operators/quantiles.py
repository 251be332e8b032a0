"""Exact medians and quantiles from value counts (`tallies`): one row per distinct value, with its count as `weight`.

Counts are partially aggregated before the shuffle and ranked with a sort, which can spill to disk. Spark's built-in
exact `median` keeps all distinct values of a group in memory.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canlake.functions.numeric import floor_div
from canlake.workspace import checkpoint

VALUES_PER_RANGE = 1 << 16


def with_ranks(
    tallies: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add the group's `total` weight and `last_rank`, the 1-based rank of each value's last occurrence.

    Each group is sorted in a single task, so group size must be bounded, for example to one second of data.
    """
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return tallies.withColumns(
        {
            "last_rank": F.sum("weight").over(running_window),
            "total": F.sum("weight").over(full_window),
        }
    )


def contains_median() -> Column:
    """Return a predicate matching the one or two ranked values whose mean is the median."""
    return F.expr("total BETWEEN 2 * (last_rank - weight) AND 2 * last_rank")


def contains_quantile(quantile: Fraction) -> Column:
    """Return a predicate matching the smallest ranked value whose cumulative weight reaches `quantile` of the total."""
    scaled_target = F.col("total") * quantile.numerator
    previous_rank = F.col("last_rank") - F.col("weight")
    last_rank = F.col("last_rank")
    return (previous_rank * quantile.denominator < scaled_target) & (
        scaled_target <= last_rank * quantile.denominator
    )


def pivot_medians(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Pivot to one row per `keys` group, with an exact median for each of `pivot_values`. Groups must be bounded."""
    tallies = (
        df.filter(F.col(pivot_col).isin(*pivot_values))
        .groupBy(*keys, pivot_col, value_col)
        .agg(F.count("*").alias("weight"))
    )
    median_rows = with_ranks(
        tallies.repartition(*keys), [*keys, pivot_col], [value_col]
    ).filter(contains_median())
    median_exprs = [
        F.avg(F.when(F.col(pivot_col) == name, F.col(value_col))).alias(name)
        for name in pivot_values
    ]
    return median_rows.groupBy(*keys).agg(*median_exprs)


def describe_integers(
    df: DataFrame, keys: Sequence[str], value_col: str, **quantiles: Fraction
) -> DataFrame:
    """Compute the exact `total` count, `least`, `median`, `greatest` and named quantiles for groups of any size.

    Values are first bucketed into ranges and counted. Only the few ranges that contain a target rank are then
    sorted, each in its own task. Keys and values must not be null.
    """
    contains_target_rank = contains_median() | F.expr("last_rank IN (weight, total)")
    for quantile in quantiles.values():
        contains_target_rank |= contains_quantile(quantile)

    tallies = checkpoint(df.groupBy(*keys, value_col).agg(F.count("*").alias("weight")))
    tallies = tallies.withColumn("_range", floor_div(value_col, VALUES_PER_RANGE))
    range_counts = tallies.groupBy(*keys, "_range").agg(F.sum("weight").alias("weight"))
    target_ranges = (
        with_ranks(range_counts, keys, ["_range"])
        .filter(contains_target_rank)
        .selectExpr(
            *keys, "_range", "last_rank - weight AS _before", "total AS _overall"
        )
    )
    ranked_df = with_ranks(
        tallies.join(target_ranges, [*keys, "_range"]), [*keys, "_range"], [value_col]
    ).withColumns(
        {"last_rank": F.col("_before") + F.col("last_rank"), "total": F.col("_overall")}
    )
    return ranked_df.groupBy(*keys).agg(
        F.max("total").alias("total"),
        F.min(value_col).alias("least"),
        F.avg(F.when(contains_median(), F.col(value_col))).alias("median"),
        F.max(value_col).alias("greatest"),
        *[
            F.max(F.when(contains_quantile(quantile), F.col(value_col))).alias(name)
            for name, quantile in quantiles.items()
        ],
    )
