"""Range join of point-in-time rows to the intervals that contain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.numeric import shift_right
from canlake.operators.values import collect_distinct_values

# Time cells (bins) are 2^n microseconds wide: 17 seconds, 5 hours, 200 days or 570 years.
CELL_WIDTH_BITS = (24, 34, 44, 54)
MAX_CELLS_PER_INTERVAL = 1024


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to every interval with the same keys where `start_col` <= `time_col` < `end_col`.

    Both sides are binned into time cells, which avoids skew and a per-key cross join for keys with many points
    and intervals. Each interval uses the smallest cell width at which it spans at most `MAX_CELLS_PER_INTERVAL` cells.
    """
    width_bits = F.col("_width")
    inclusive_end = F.col(end_col) - 1
    candidate_widths = [
        F.when(
            F.shiftright(inclusive_end, bits) - F.shiftright(start_col, bits)
            < MAX_CELLS_PER_INTERVAL,
            bits,
        )
        for bits in CELL_WIDTH_BITS
    ]
    sized_df = intervals.filter(F.col(start_col) < F.col(end_col)).withColumn(
        "_width", F.coalesce(*candidate_widths)
    )
    cells = F.sequence(
        shift_right(F.col(start_col), width_bits, signed=True),
        shift_right(inclusive_end, width_bits, signed=True),
    )
    distinct_widths = F.lit(
        collect_distinct_values(sized_df, "_width", len(CELL_WIDTH_BITS))
    ).cast("array<int>")
    return (
        points.withColumn("_width", F.explode(distinct_widths))
        .withColumn("_cell", shift_right(F.col(time_col), width_bits, signed=True))
        .join(
            sized_df.withColumn("_cell", F.explode(cells)), [*keys, "_width", "_cell"]
        )
        .filter(
            (F.col(start_col) <= F.col(time_col)) & (F.col(time_col) < F.col(end_col))
        )
        .drop("_width", "_cell")
    )
