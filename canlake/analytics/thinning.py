"""Signal simplification with the Douglas-Peucker algorithm.

Each segment between two retained points is split at its farthest point until all points are within tolerance. Short
segments are simplified within a single task. Longer ones are split by a Spark aggregation over their time blocks.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.numeric import trunc_div
from canlake.operators.joins import join_lookup
from canlake.operators.points import SERIES_KEYS, signal_points
from canlake.operators.series import BLOCK, SeriesSpec
from canlake.workspace import checkpoint, checkpoint_and_count, materialize

POINTS_PER_CHUNK = 100_000
# Within a task, segments with more points than this are faster to split individually than in a vectorised batch.
MAX_VECTORISED_SEGMENT_POINTS = 256

# On a periodic signal, each round may split off only one cycle. After this many rounds, segments that are still long
# are therefore also split at each inner chunk's own split point. Chunks within tolerance add no split point.
SINGLE_SPLIT_ROUNDS = 24

_SEGMENT_KEYS = [*SERIES_KEYS, "left", "right", "allowance"]


def thin_signals(
    samples: DataFrame,
    tolerance: float = 0.05,
    points_per_piece: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """Simplify each series, keeping the linear interpolation error within `tolerance` times its value range.

    No task holds more than about twice `points_per_piece` points of a series.
    """
    series = SeriesSpec(SERIES_KEYS)
    points = signal_points(samples.dropna(subset="file_name"))
    packed = points.groupBy(series.block.alias(BLOCK), *SERIES_KEYS).agg(
        F.collect_list(F.struct("ats", "value")).alias("points"),
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    blocks = materialize(
        packed.withColumns(
            {"first": F.array_min("points"), "last": F.array_max("points")}
        ),
        "blocks",
    )
    last_chunk = trunc_div(
        F.sum("size") - F.max_by("size", BLOCK), points_per_piece
    ).alias("piece")
    long_series, long_count = checkpoint_and_count(
        blocks.groupBy(*SERIES_KEYS).agg(last_chunk).filter("piece > 1").drop("piece")
    )
    epsilon = (tolerance * (F.max("high") - F.min("low"))).alias("allowance")
    sorted_points = F.sort_array(F.flatten(F.collect_list("points"))).alias("points")
    short_series = (
        join_lookup(blocks, long_series, SERIES_KEYS, "anti")
        .groupBy(*SERIES_KEYS)
        .agg(epsilon, sorted_points)
    )
    simplified = short_series.mapInArrow(_thin_chunks, points.schema)
    if not long_count:
        return simplified

    blocks = join_lookup(blocks, long_series, SERIES_KEYS, "semi")
    block_keys = [BLOCK, *SERIES_KEYS]
    chunk_index = trunc_div(
        F.sum("size").over(series.across_blocks) - F.col("size"), points_per_piece
    )
    block_stats = checkpoint(blocks.drop("points").withColumn("piece", chunk_index))
    blocks = materialize(
        join_lookup(blocks, block_stats.select(*block_keys, "piece"), block_keys),
        "pieces",
    )
    segments = _split_long_segments(blocks, block_stats, epsilon)
    segment_points = (
        _join_segment_points(segments.filter(~F.col("fits")), blocks)
        .groupBy(_SEGMENT_KEYS)
        .agg(sorted_points)
    )
    endpoints = segments.select(*SERIES_KEYS, F.inline(F.array("left", "right"))).drop(
        "piece"
    )
    return simplified.union(
        segment_points.mapInArrow(_thin_chunks, points.schema)
        .union(endpoints)
        .distinct()
    )


def _split_long_segments(
    blocks: DataFrame, block_stats: DataFrame, epsilon: Column
) -> DataFrame:
    """Split each series iteratively until every segment is within tolerance (`fits`) or small enough for one task."""
    endpoints = F.min(F.struct("first.*", "piece")).alias("left"), F.max(
        F.struct("last.*", "piece")
    ).alias("right")
    chords = block_stats.groupBy(*SERIES_KEYS, "piece").agg(*endpoints)
    segments = block_stats.groupBy(*SERIES_KEYS).agg(
        *endpoints, epsilon, F.lit(False).alias("fits")
    )
    is_long = ~F.col("fits") & (F.col("right.piece") - F.col("left.piece") > 1)
    for round_index in itertools.count():
        # A checkpoint would preserve Spark's size estimate, whose number of digits doubles every round.
        segments = materialize(segments.hint("rebalance"), "lines")
        if segments.filter(is_long).isEmpty():
            return segments
        split_points = _find_farthest_points(segments.filter(is_long), blocks)
        if round_index == SINGLE_SPLIT_ROUNDS:
            split_points = checkpoint(split_points)
            split_points = split_points.unionByName(
                _find_chunk_split_points(split_points, chords, blocks)
            )
        segments = segments.filter(~is_long).unionByName(
            _split_segments(segments.filter(is_long), split_points)
        )


def _join_segment_points(segments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each segment to the `points` it spans, endpoints included, with one row per segment and block."""
    chunks = segments.select(
        *_SEGMENT_KEYS,
        F.explode(F.sequence("left.piece", "right.piece")).alias("piece"),
    )
    points = F.filter(
        "points",
        lambda point: point["ats"].between(F.col("left.ats"), F.col("right.ats")),
    )
    return join_lookup(blocks, chunks, [*SERIES_KEYS, "piece"]).select(
        *_SEGMENT_KEYS, "piece", points.alias("points")
    )


def _find_farthest_points(segments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the segments that exceed their tolerance, each with its farthest point as the split point (`cut`)."""

    def delta_from_left(point: Column, field: str) -> Column:
        return point[field] - F.col("left")[field]

    point = F.struct("ats", "value", "piece")
    right = F.col("right")
    fraction = delta_from_left(point, "ats") / delta_from_left(right, "ats")
    error = F.abs(
        delta_from_left(point, "value") - delta_from_left(right, "value") * fraction
    )
    return (
        _join_segment_points(segments, blocks)
        .select(*_SEGMENT_KEYS, "piece", F.inline("points"))
        .filter((error > F.col("allowance")) & ~F.isnan(error))
        .groupBy(_SEGMENT_KEYS)
        .agg(F.min(F.struct(-error, point.alias("point")))["point"].alias("cut"))
    )


def _find_chunk_split_points(
    segments: DataFrame, chords: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Find a split point (`cut`) in each of a segment's inner chunks whose own chord exceeds the tolerance."""
    join_keys = [*SERIES_KEYS, "piece"]
    inner_chunks = F.sequence(F.col("left.piece") + 1, F.col("right.piece") - 1)
    chunks = segments.select(*_SEGMENT_KEYS, F.explode(inner_chunks).alias("piece"))
    split_points = _find_farthest_points(
        chunks.select(*join_keys, "allowance").join(chords, join_keys), blocks
    )
    return chunks.join(
        split_points.select(*SERIES_KEYS, "cut.piece", "cut"), join_keys
    ).drop("piece")


def _split_segments(segments: DataFrame, split_points: DataFrame) -> DataFrame:
    """Split each segment at its split points. Segments without any are kept whole and flagged with `fits`."""
    split_points = split_points.groupBy(_SEGMENT_KEYS).agg(
        F.collect_set("cut").alias("cuts")
    )
    endpoints = F.sort_array(
        F.concat(F.array("left", "right"), F.coalesce("cuts", F.array()))
    )
    left_points, right_points = (
        F.slice("ends", start, F.size("ends") - 1) for start in (1, 2)
    )
    subsegments = F.inline(
        F.arrays_zip(left_points.alias("left"), right_points.alias("right"))
    )
    flagged = segments.join(split_points, _SEGMENT_KEYS, "left").withColumns(
        {"ends": endpoints, "fits": F.col("cuts").isNull()}
    )
    return flagged.select(*SERIES_KEYS, subsegments, "allowance", "fits")


def _thin_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["points"].value_lengths().to_numpy()
        times, values = (
            column.to_numpy() for column in batch["points"].flatten().flatten()
        )
        ends = np.cumsum(lengths) - 1
        segments = _iter_short_segments(
            times,
            values,
            list(zip(ends - lengths + 1, ends, batch["allowance"].to_numpy())),
        )
        indices = _douglas_peucker_indices(
            times, values, *map(np.array, zip(*segments))
        )
        keys = batch.select(list(SERIES_KEYS)).take(np.searchsorted(ends, indices))
        yield keys.append_column("ats", pa.array(times[indices])).append_column(
            "value", pa.array(values[indices])
        )


def _iter_short_segments(
    times: np.ndarray, values: np.ndarray, segments: list[tuple[int, int, float]]
) -> Iterator[tuple[int, int, float]]:
    """Split (left, right, epsilon) segments one at a time until they are short enough to vectorise.

    Uses the same split rule as `_douglas_peucker_indices`.
    """
    while segments:
        a, b, epsilon = segment = segments.pop()
        if b - a <= MAX_VECTORISED_SEGMENT_POINTS:
            yield segment
            continue
        fraction = (times[a + 1 : b] - times[a]) / (times[b] - times[a])
        error = np.abs(
            values[a + 1 : b] - values[a] - (values[b] - values[a]) * fraction
        )
        if (max_error := error.max()) > epsilon:
            tied = a + 1 + np.flatnonzero(error >= max_error)
            candidates = np.delete(tied, 1 + np.flatnonzero(tied[2:] - tied[:-2] == 2))
            farthest = candidates[np.abs(2 * candidates - a - b).argmin()]
            segments += [(a, farthest, epsilon), (farthest, b, epsilon)]
        else:
            yield from [(a, a, epsilon), (b, b, epsilon)]


def _douglas_peucker_indices(
    times: np.ndarray,
    values: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    epsilon: np.ndarray,
) -> np.ndarray:
    """Return the indices of the points to keep, vectorising the splits across all `left` to `right` segments."""
    keep_mask = np.zeros(len(times), dtype=bool)
    while True:
        keep_mask[left] = keep_mask[right] = True
        left, right, epsilon = (
            column[right - left > 1] for column in (left, right, epsilon)
        )
        if not len(left):
            return np.flatnonzero(keep_mask)
        inner_counts = right - left - 1
        offsets = np.cumsum(inner_counts) - inner_counts
        segment_ids = np.repeat(np.arange(len(left)), inner_counts)
        a, b = left[segment_ids], right[segment_ids]
        indices = a + 1 + np.arange(len(segment_ids)) - offsets[segment_ids]
        fraction = (times[indices] - times[a]) / (times[b] - times[a])
        error = np.abs(values[indices] - values[a] - (values[b] - values[a]) * fraction)
        max_error = np.maximum.reduceat(error, offsets)

        # Break ties by taking the most central point, excluding those inside a run of consecutive tied points.
        tied = np.concatenate([[False], error >= max_error[segment_ids], [False]])
        is_candidate = tied[1:-1] & ~(
            tied[:-2] & tied[2:] & (indices > a + 1) & (indices < b - 1)
        )
        centre_distance = np.where(
            is_candidate, np.abs(2 * indices - a - b), len(times)
        )
        farthest = np.minimum.reduceat(
            centre_distance * len(times) + indices, offsets
        ) % len(times)
        to_split = max_error > epsilon
        left, right = np.append(left[to_split], farthest[to_split]), np.append(
            farthest[to_split], right[to_split]
        )
        epsilon = np.tile(epsilon[to_split], 2)
