"""Four-point rainflow counting of load cycles for fatigue analysis.

A cycle that closes within a segment is also a cycle of the whole recording. Each minute is therefore counted
independently, and only the residues (unclosed turning points) are concatenated and recounted per day, then per file.
A residue diverges and then converges, so its length is at most twice the number of sensor quantisation levels.
"""

from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.columns import with_optimizer_barrier, let
from canlake.functions.numeric import floor_div
from canlake.operators.points import is_signal, signal_points
from canlake.operators.series import BLOCK_US

BLOCKS_PER_DAY = 1440


def rainflow_cycles(
    samples: DataFrame, signal: str = "hydraulic_pressure", band_width: float = 10.0
) -> DataFrame:
    """Count a signal's full and half cycles per file and `range_band`, binning cycle ranges by `band_width`."""

    @F.pandas_udf("residue array<double>, bands array<double>, cycles array<bigint>")
    def count_cycles(
        values: pd.Series, bands: pd.Series, cycles: pd.Series
    ) -> pd.DataFrame:
        results = []
        for segment, prior_bands, prior_cycles in zip(values, bands, cycles):
            ranges, residue = extract_full_cycles(segment.tolist())
            band_counts = Counter(
                cycle_range / band_width // 1 for cycle_range in ranges
            )
            for band, count in zip(prior_bands, prior_cycles):
                band_counts[band] += count
            results.append((residue, list(band_counts), list(band_counts.values())))
        return pd.DataFrame(results, columns=["residue", "bands", "cycles"])

    ordered_values = F.sort_array(F.collect_list(F.struct("ats", "value")))["value"]
    points = signal_points(samples.where(is_signal(signal)))
    blocks = points.groupBy("file_name", floor_div("ats", BLOCK_US).alias("place")).agg(
        ordered_values.alias("values")
    )
    segments = blocks.withColumn(
        "residue", with_optimizer_barrier(let(F.col("values"), _turning_points))
    ).withColumns(
        {
            "bands": F.array().cast("array<double>"),
            "cycles": F.array().cast("array<bigint>"),
        }
    )
    fields = ("residue", "bands", "cycles")
    segments = segments.select(
        "file_name", "place", count_cycles(*fields).alias("counted")
    )
    for parent_segment in (floor_div("place", BLOCKS_PER_DAY), F.lit(0)):
        segments = (
            segments.groupBy("file_name", parent_segment.alias("place"))
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "counted"))).alias(
                    "parts"
                )
            )
            .withColumn(
                "counted",
                count_cycles(
                    *[F.flatten(f"parts.counted.{field}") for field in fields]
                ),
            )
        )
    segments = segments.select("file_name", "counted.*")

    full_cycles = F.zip_with(
        "bands",
        "cycles",
        lambda band, count: F.struct(band.alias("band"), count.alias("closed")),
    )
    half_cycles = F.transform(
        F.slice("residue", 2, F.size("residue")),
        lambda value, i: F.struct(
            (F.abs(value - F.col("residue")[i]) / band_width).alias("band"),
            F.lit(0).cast("bigint").alias("closed"),
        ),
    )
    return (
        segments.select("file_name", F.inline(F.concat(full_cycles, half_cycles)))
        .groupBy("file_name", F.floor("band").alias("range_band"))
        .agg(
            F.sum("closed").alias("full_cycles"),
            F.count_if(F.col("closed") == 0).alias("half_cycles"),
        )
    )


def extract_full_cycles(values: Iterable[float]) -> tuple[list[float], list[float]]:
    """Return the ranges of the full cycles in a sequence and the residue of unclosed turning points."""
    ranges, residue = [], []
    for value in values:
        if residue and value == residue[-1]:
            continue
        if len(residue) >= 2 and (residue[-2] < residue[-1]) == (residue[-1] < value):
            residue.pop()
        residue.append(value)
        while len(residue) >= 4:
            a, b, c, d = residue[-4:]
            if abs(b - c) > min(abs(a - b), abs(c - d)):
                break
            ranges.append(abs(b - c))
            del residue[-3:-1]
    return ranges, residue


def _turning_points(values: Column) -> Column:
    """Reduce an array to its endpoints, peaks and valleys, the only values the pandas UDF needs."""

    def filter_turning_points(deduped: Column) -> Column:
        def is_turning_point(value: Column, i: Column) -> Column:
            return F.coalesce(
                (F.get(deduped, i - 1) < value) != (value < F.get(deduped, i + 1)),
                F.lit(True),
            )

        return F.filter(deduped, is_turning_point)

    return let(
        F.filter(values, lambda value, i: ~value.eqNullSafe(F.get(values, i - 1))),
        filter_turning_points,
    )
