"""Pairwise correlation between signals."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canlake.functions.times import epoch_second
from canlake.operators.points import filter_valid_samples

_PAIR_KEYS = ("signal_a", "signal_b")
_MOMENTS_SCHEMA = (
    "signal_a string, signal_b string, seconds bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)


def signal_correlations(samples: DataFrame, min_seconds: int = 30) -> DataFrame:
    """Compute the Pearson correlation of each signal pair over the seconds in which both have a value.

    Signals are downsampled to their maximum per second. To avoid exploding each second into pairs, every task
    uses matrix multiplication and emits one partial aggregate per signal pair in its partition.
    """
    # collect_list is bounded: it holds at most one value per signal in the dictionary.
    per_second = (
        filter_valid_samples(samples)
        .groupBy(
            epoch_second("ats").alias("second"),
            "file_name",
            F.col("common_signal_name").alias("name"),
        )
        .agg(F.max("value").alias("level"))
        .repartition("second", "file_name")
        .groupBy("second", "file_name")
        .agg(F.sort_array(F.collect_list(F.struct("name", "level"))).alias("signals"))
        .select(
            F.to_json("signals.name").alias("names"),
            F.col("signals.level").alias("levels"),
        )
    )
    moments = per_second.sortWithinPartitions(F.xxhash64("names")).mapInArrow(
        _compute_partition_moments, _MOMENTS_SCHEMA
    )

    pair_window = Window.partitionBy(*_PAIR_KEYS)
    weight = F.col("seconds")
    mean_shifts, norms = {}, []
    for side in "ab":
        mean = F.col(f"mean_{side}")
        sum_squares = F.col(f"squares_{side}")
        shift = F.col(f"shift_{side}")
        mean_shifts[f"shift_{side}"] = mean - F.sum(weight * mean).over(
            pair_window
        ) / F.sum(weight).over(pair_window)
        has_variance = (F.max(sum_squares) > 0) | (F.min(mean) < F.max(mean))
        norms.append(
            F.when(has_variance, F.sqrt(F.sum(sum_squares + weight * shift * shift)))
        )
    sum_products = F.sum(
        F.col("products") + weight * F.col("shift_a") * F.col("shift_b")
    )
    correlation = F.try_divide(sum_products, norms[0] * norms[1])
    return (
        moments.withColumns(mean_shifts)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum(weight).alias("shared_seconds"), correlation.alias("correlation"))
        .filter(F.col("shared_seconds") >= min_seconds)
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute counts, means and centred sums per signal pair.

    Consecutive rows with the same set of signals are processed as one matrix.
    """
    signal_index: dict[str, int] = {}
    moments = np.zeros((4, 0, 0))
    for batch in batches:
        runs = pc.run_end_encode(batch["names"])
        ends = runs.run_ends.to_pylist()
        for names, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            indices = np.array(
                [
                    signal_index.setdefault(name, len(signal_index))
                    for name in json.loads(names)
                ]
            )
            if new_signal_count := len(signal_index) - moments.shape[1]:
                moments = np.pad(
                    moments, [(0, 0), (0, new_signal_count), (0, new_signal_count)]
                )
            values = (
                batch["levels"][start:end].flatten().to_numpy().reshape(end - start, -1)
            )
            submatrix_index = (slice(None), indices[:, None], indices)
            moments[submatrix_index] = _merged(moments[submatrix_index], values)

    count, mean, sum_squares, sum_products = moments
    names = np.array(list(signal_index), dtype=object)
    a, b = np.nonzero((count > 0) & (names[:, None] < names))
    yield pa.record_batch(
        {
            "signal_a": pa.array(names[a], pa.string()),
            "signal_b": pa.array(names[b], pa.string()),
            "seconds": count[a, b].astype(np.int64),
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "squares_a": sum_squares[a, b],
            "squares_b": sum_squares[b, a],
            "products": sum_products[a, b],
        }
    )


def _merged(moments: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Merge a seconds-by-signals matrix into `moments`, where entry [a, b] describes a over the seconds shared with b.

    Uses the pairwise update of Chan, Golub and LeVeque. Unlike raw sums of squares, it is numerically stable
    for large values with low variance, and a constant signal has a variance of exactly zero.
    """
    count, mean, sum_squares, sum_products = moments
    shifted = values - values[0]
    shifted_mean = shifted.mean(axis=0)
    centred = shifted - shifted_mean
    batch_products = centred.T @ centred

    total = count + len(values)
    delta = (values[0] + shifted_mean)[:, None] - mean
    weighted_delta = delta * (count * len(values) / total)
    return np.stack(
        [
            total,
            mean + delta * (len(values) / total),
            sum_squares + batch_products.diagonal()[:, None] + weighted_delta * delta,
            sum_products + batch_products + weighted_delta * delta.T,
        ]
    )
