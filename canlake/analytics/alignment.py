"""Time alignment for signals with different sample rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canlake.functions.numeric import GREATEST_BIGINT, floor_div, trunc_div
from canlake.functions.times import SECOND_US, epoch_second
from canlake.operators.points import (
    COORDINATES,
    SERIES_KEYS,
    is_signal,
    position_fixes,
    signal_points,
)
from canlake.operators.series import BLOCK, SeriesSpec

FIX_SLOT_US = SECOND_US // 2


def resample_to_seconds(
    samples: DataFrame, max_age_us: int = 3 * SECOND_US
) -> DataFrame:
    """Resample each signal to whole seconds using both forward fill and linear interpolation.

    Values are forward-filled for less than `max_age_us`, and gaps longer than that are not interpolated.
    """
    subsecond_us = F.pmod("ats", F.lit(SECOND_US))
    first_age = F.pmod(-subsecond_us, F.lit(SECOND_US))
    age = F.col("age_us")
    step_us = F.col("next.ats") - F.col("ats")
    fill_duration_us = F.coalesce(step_us, F.lit(max_age_us))
    interpolated = (
        F.col("value") + (F.col("next.value") - F.col("value")) * age / step_us
    )
    return (
        SeriesSpec(SERIES_KEYS)
        .with_neighbours(signal_points(samples), max_age_us)
        .filter(first_age < fill_duration_us)
        .withColumn(
            "age_us",
            F.explode(F.sequence(first_age, fill_duration_us - 1, F.lit(SECOND_US))),
        )
        .select(
            *SERIES_KEYS,
            (epoch_second("ats") + trunc_div(subsecond_us + age, SECOND_US)).alias(
                "epoch_second"
            ),
            F.col("value").alias("held_value"),
            "age_us",
            F.when(age == 0, F.col("value"))
            .otherwise(interpolated)
            .alias("linear_value"),
        )
    )


def geotag(samples: DataFrame, max_age_us: int = 2 * SECOND_US) -> DataFrame:
    """As-of join each non-coordinate sample to its file's latest position fix, at most `max_age_us` old.

    Each fix is exploded into the half-second buckets in which it is valid, and samples join on their own
    bucket. This avoids sorting the samples by time and distributes long files across all tasks.
    """
    valid_until = F.coalesce(
        F.col("next.ats") - 1,
        F.try_add("ats", F.lit(max_age_us)),
        F.lit(GREATEST_BIGINT),
    )
    fixes = (
        SeriesSpec(["file_name"])
        .with_neighbours(position_fixes(samples), max_age_us)
        .select(
            F.col("file_name").alias("fix_file"),
            F.col("ats").alias("fix_ats"),
            *COORDINATES,
            valid_until.alias("valid_until"),
            F.explode(
                F.sequence(
                    floor_div("ats", FIX_SLOT_US), floor_div(valid_until, FIX_SLOT_US)
                )
            ).alias("slot"),
        )
    )
    non_coordinates = samples.filter(~is_signal(*COORDINATES).eqNullSafe(True)).select(
        "file_name", "ats", "common_signal_name", "value"
    )
    join_condition = [
        F.col("file_name") == F.col("fix_file"),
        floor_div("ats", FIX_SLOT_US) == F.col("slot"),
        F.col("ats").between(F.col("fix_ats"), F.col("valid_until")),
    ]
    # Null timestamps never match. They bypass the join to avoid skew, as a file's nulls would all go to one task.
    tagged = (
        non_coordinates.dropna(subset="ats")
        .join(fixes, join_condition, "left")
        .drop("fix_file", "valid_until", "slot")
    )
    return tagged.unionByName(
        non_coordinates.filter(F.col("ats").isNull()), allowMissingColumns=True
    )


def rolling_stats(samples: DataFrame, window_us: int = 5 * SECOND_US) -> DataFrame:
    """Compute each signal's rolling count, mean, min and max over the window (`ats` - `window_us`, `ats`].

    Spark recomputes a sliding frame for every row. With buckets of width `window_us`, each window is a prefix of
    one bucket plus a suffix of the previous one, so two running aggregates cover it in linear time.
    """
    bucketed = (
        signal_points(samples)
        .withColumn("spans_ago", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                BLOCK: floor_div("ats", window_us) + F.col("spans_ago"),
                "recent": F.expr("if(spans_ago = 0, value, NULL)"),
                "older": F.expr("if(spans_ago = 1, value, NULL)"),
            }
        )
    )
    offset_us = F.pmod("ats", F.lit(window_us))
    running_window = Window.partitionBy(BLOCK, *SERIES_KEYS).rowsBetween(
        Window.unboundedPreceding, 0
    )
    for part, order in (("recent", offset_us.asc()), ("older", offset_us.desc())):
        window = running_window.orderBy(order, "spans_ago")
        bucketed = bucketed.withColumns(
            {
                f"{part}_{agg}": F.expr(f"{agg}({part})").over(window)
                for agg in ("count", "sum", "min", "max")
            }
        )
    return bucketed.filter(F.col("spans_ago") == 0).selectExpr(
        *SERIES_KEYS,
        "ats",
        "value",
        "recent_count + older_count AS window_points",
        "(recent_sum + coalesce(older_sum, 0)) / (recent_count + older_count) AS mean_value",
        "least(recent_min, older_min) AS min_value",
        "greatest(recent_max, older_max) AS max_value",
    )
