"""Downsample signals from their native sample rates to fixed-rate tables."""

import warnings
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from canlake.functions.columns import quoted, unused_name
from canlake.functions.times import (
    SAMPLE_LIMIT_US,
    epoch_second,
    sample_time,
    validate_sample_rate,
)
from canlake.operators.joins import broadcast_if_small, join_lookup
from canlake.operators.partitions import aggregate_in_bounded_partitions
from canlake.operators.quantiles import contains_quantile, with_ranks
from canlake.operators.values import collect_distinct_values
from canlake.schemas import DOUBLE, LOAD_COLUMN, SAMPLE_TIME, STRING
from canlake.workspace import checkpoint_and_aggregate

MODES = ("max", "median", "mode", "first", "last", "timestamp")
SIGNAL_KEYS = ("file_name", "common_signal_name", "downsample_mode")

# Column metadata key that stores the original signal name in a wide table.
SIGNAL_METADATA = "signal"


def get_first_timestamps(samples: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the earliest valid timestamp per `file_name` as `first_ats` (null if none), plus any extra aggregates."""
    return samples.groupBy("file_name").agg(
        F.min(F.when(_has_valid_timestamp(), F.col("ats"))).alias("first_ats"),
        *aggregates,
    )


def with_sample_time(
    samples: DataFrame, rate: float, first_timestamps: DataFrame | None = None
) -> DataFrame:
    """Add `sample`, the start of the row's `rate` Hz bucket, and drop each file's first bucket.

    The first bucket is incomplete because recording starts partway through it. Rows without a valid timestamp
    are also dropped. Pass `first_timestamps` to reuse a precomputed result of `get_first_timestamps`.
    """
    bucketed = join_lookup(
        samples.filter(_has_valid_timestamp()),
        _get_first_buckets(samples, rate, first_timestamps),
        ["file_name"],
    )
    bucketed = bucketed.withColumn("sample", sample_time("ats", rate))
    return bucketed.filter(F.col("sample") > F.col("_first")).drop("_first")


def tally_values(samples: DataFrame, bucket: str = "sample") -> DataFrame:
    """Partially aggregate samples per signal and bucket, combining map-side before the shuffle.

    Median and mode keep one row per distinct `value`, with its count in `weight`. The other modes keep
    only the selected sample. `ats` is retained only for the modes that order by it.
    """
    return merge_partial_aggregates(
        samples.filter(_is_aggregatable()).withColumn("weight", F.lit(1)), bucket
    )


def merge_partial_aggregates(tallies: DataFrame, bucket: str = "sample") -> DataFrame:
    """Merge partial aggregates computed from different sets of samples."""
    value_key = F.when(_has_mode("median", "mode"), F.col("value"))
    sort_key = F.struct(
        F.when(_has_mode("first", "last", "mode"), F.col("ats")).alias("ats"), "value"
    )
    uses_min = _has_mode("first", "mode")
    selected_sample = F.coalesce(
        F.min(F.when(uses_min, sort_key)), F.max(F.when(~uses_min, sort_key))
    )
    return (
        tallies.groupBy(bucket, *SIGNAL_KEYS, value_key)
        .agg(selected_sample.alias("winner"), F.sum("weight").alias("weight"))
        .select(*SIGNAL_KEYS, bucket, "winner.*", "weight")
    )


def reduce_tallies(tallies: DataFrame, bucket: str = "sample") -> DataFrame:
    """Reduce partial aggregates to one value per file, signal, mode and bucket; see `aggregate_by_mode` for the rules.

    All modes share a single sort: median takes the weighted midpoint and every other mode takes the last row.
    """
    with_frequency = tallies.withColumn(
        "frequency", F.when(_has_mode("mode"), F.col("weight"))
    )
    keys = [bucket, *SIGNAL_KEYS]
    order_cols = ["frequency", "ats", "value"]
    next_value = F.lead("value").over(Window.partitionBy(*keys).orderBy(*order_cols))
    ranked = with_ranks(with_frequency, keys, order_cols).withColumn(
        "following", next_value
    )
    rank, total = F.col("last_rank"), F.col("total")
    is_selected = F.when(
        _has_mode("median"), contains_quantile(Fraction(1, 2))
    ).otherwise(rank == total)
    # Adding zero turns -0.0 into 0.0.
    current_value = F.col("value") + 0.0
    value = F.when(
        _has_mode("median") & (2 * rank == total),
        (current_value + F.col("following")) / 2,
    ).otherwise(current_value)
    return ranked.filter(is_selected).select(*SIGNAL_KEYS, bucket, value.alias("value"))


def aggregate_by_mode(samples: DataFrame, bucket: str = "sample") -> DataFrame:
    """Aggregate each signal's samples per bucket according to its `downsample_mode`, ignoring null values.

    - max, timestamp: the maximum. A timestamp signal keeps its row even if all values are null.
    - median: the exact median, averaging the two middle values if the count is even.
    - mode: the most frequent value; ties are broken by the latest first occurrence, then the larger value.
    - first, last: by timestamp; ties are broken by the smaller value for first and the larger for last.

    Samples with any other mode are dropped.
    """
    return reduce_tallies(tally_values(samples, bucket), bucket)


def wide_schema(signals: Sequence[str]) -> StructType:
    """Build the schema of a wide table: `time_stamp`, `file_name` and one double column per signal.

    Column names are case-insensitive, so underscores are appended to a signal name that collides with an
    earlier column. The original name is always stored in the column metadata.
    """
    fields = [StructField("time_stamp", SAMPLE_TIME), StructField("file_name", STRING)]
    used_names = {LOAD_COLUMN, *(field.name for field in fields)}
    for signal in dict.fromkeys(signals):
        name = signal
        while not name or name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        fields.append(StructField(name, DOUBLE, metadata={SIGNAL_METADATA: signal}))
    return StructType(fields)


def collect_signal_names(samples: DataFrame) -> list[str]:
    """Collect the sorted distinct signal names, bounded by Spark's limit on pivot values."""
    limit = int(samples.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    return collect_distinct_values(
        samples.dropna(subset="common_signal_name"), "common_signal_name", limit
    )


def pivot_signals(aggregated: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Pivot to one row per file and bucket, with one column per signal.

    Values of a signal aggregated under multiple modes are summed. A signal with no data gets an all-null column.
    """
    fields = wide_schema(signals).fields[2:]
    signal_names = F.lit([field.metadata[SIGNAL_METADATA] for field in fields]).cast(
        "array<string>"
    )
    positions = range(1, len(fields) + 1)
    # Pivot on positions instead of names so that dots, backticks and case cannot affect column resolution.
    pivoted = (
        aggregated.withColumn(
            "place", F.array_position(signal_names, F.col("common_signal_name"))
        )
        .groupBy(F.col("sample").alias("time_stamp"), "file_name")
        .pivot("place", list(positions))
        .sum("value")
    )
    signal_cols = [
        F.col(str(i)).alias(field.name, metadata=field.metadata)
        for i, field in zip(positions, fields)
    ]
    return pivoted.select("time_stamp", "file_name", *signal_cols)


def with_signal_columns(wide: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Align an existing wide table to a fixed list of signals, adding missing ones as null doubles."""
    existing_cols = {
        field.metadata.get(SIGNAL_METADATA, field.name): F.col(quoted(field.name))
        for field in wide.drop("time_stamp", "file_name").schema
    }
    null_col = F.lit(None).cast(DOUBLE)
    signal_cols = [
        existing_cols.get(field.metadata[SIGNAL_METADATA], null_col).alias(
            field.name, metadata=field.metadata
        )
        for field in wide_schema(signals).fields[2:]
    ]
    return wide.select("time_stamp", "file_name", *signal_cols)


def downsample_wide(
    samples: DataFrame,
    rate: float,
    signals: Sequence[str] | None = None,
    first_timestamps: DataFrame | None = None,
) -> DataFrame:
    """Downsample to a wide table at `rate` Hz, with a column for each of `signals` (default: all signals present)."""
    file_stats, row_counts = _get_first_timestamps_and_counts(samples)
    first_buckets = broadcast_if_small(
        _get_first_buckets(
            samples, rate, file_stats if first_timestamps is None else first_timestamps
        )
    )

    def drop_first_bucket(df: DataFrame) -> DataFrame:
        file_col, first_bucket_col = (
            unused_name(name, df) for name in ("_file", "_first")
        )
        join_condition = (F.col("file_name") == F.col(file_col)) & (
            F.col("time_stamp") > F.col(first_bucket_col)
        )
        return df.join(
            first_buckets.toDF(file_col, first_bucket_col), join_condition, "semi"
        )

    valid_samples = samples.filter(_has_valid_timestamp() & _is_aggregatable()).select(
        *SIGNAL_KEYS, "ats", "value"
    )
    if signals is None:
        last_bucket = sample_time(F.max("ats"), rate).alias("time_stamp")
        signals = collect_signal_names(
            drop_first_bucket(
                valid_samples.groupBy("file_name", "common_signal_name").agg(
                    last_bucket
                )
            )
        )
    else:
        valid_samples = _collapse_unselected_signals(valid_samples, signals)
    bucketed = valid_samples.withColumn("sample", sample_time("ats", rate))
    # The partial aggregation, final aggregation and pivot share a single shuffle by file and bucket.
    tallies = aggregate_in_bounded_partitions(
        bucketed, ["file_name", "sample"], tally_values, row_counts
    )
    return drop_first_bucket(pivot_signals(reduce_tallies(tallies), signals))


def _get_first_timestamps_and_counts(
    samples: DataFrame,
) -> tuple[DataFrame, tuple[int, int]]:
    """Compute first timestamps, total rows and max rows per file and second in one pass over rows with a valid `ats`."""
    by_second = samples.filter(_has_valid_timestamp()).groupBy(
        "file_name", epoch_second("ats")
    )
    per_second = by_second.agg(F.min("ats").alias("ats"), F.count("*").alias("rows"))
    file_stats = get_first_timestamps(
        per_second, F.sum("rows").alias("total"), F.max("rows").alias("largest")
    )
    return checkpoint_and_aggregate(
        file_stats, F.struct(F.sum("total"), F.max("largest"))
    )


def _collapse_unselected_signals(
    samples: DataFrame, signals: Sequence[str]
) -> DataFrame:
    """Collapse unselected signals into one null-named placeholder, which is enough to keep a row for their buckets."""
    is_selected = F.col("common_signal_name").isin(list(signals))
    masked_cols = {
        name: F.when(is_selected, F.col(name))
        for name in ("common_signal_name", "value")
    }
    mode = F.when(is_selected, F.col("downsample_mode")).otherwise("timestamp")
    return samples.withColumns({**masked_cols, "downsample_mode": mode})


def _get_first_buckets(
    samples: DataFrame, rate: float, first_timestamps: DataFrame | None
) -> DataFrame:
    if validate_sample_rate(rate) > 10**SAMPLE_TIME.scale:
        warnings.warn(
            f"sample times have one decimal, so buckets at {rate} Hz are merged",
            stacklevel=3,
        )
    first_timestamps = (
        get_first_timestamps(samples) if first_timestamps is None else first_timestamps
    )
    return first_timestamps.select(
        "file_name", sample_time("first_ats", rate).alias("_first")
    )


def _has_valid_timestamp() -> Column:
    return (F.col("ats") > -SAMPLE_LIMIT_US) & (F.col("ats") < SAMPLE_LIMIT_US)


def _has_mode(*modes: str) -> Column:
    return F.col("downsample_mode").isin(*modes)


def _is_aggregatable() -> Column:
    return _has_mode(*MODES) & (F.col("value").isNotNull() | _has_mode("timestamp"))
