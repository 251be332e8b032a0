"""Window operations on time series of any length.

A window over an entire series would process all data from a logger that never rotated its file in a single task.
Instead, each series is split into time blocks and windows are partitioned by block. Any context a block needs
from other blocks is added as overlap rows, which are dropped afterwards. Only block summaries, one row per
non-empty block, are sorted across a whole series.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from canlake.functions.numeric import floor_div
from canlake.functions.times import SECOND_US

BLOCK_US = 60 * SECOND_US

BLOCK = "_block"
_IS_OVERLAP = "_borrowed"


@dataclass(frozen=True)
class SeriesSpec:
    """Defines how rows are partitioned and ordered into time series.

    Rows with equal `keys` are ordered by the non-null integer column `time`, then by the tiebreakers in `ties`.
    The ordering must be strict: callers deduplicate first, which also bounds the number of rows per block.
    """

    keys: Sequence[str]
    time: str = "ats"
    ties: Sequence[str] = ()
    block_width: int = BLOCK_US

    @property
    def block(self) -> Column:
        """The index of the time block that contains the row."""
        return floor_div(self.time, self.block_width)

    @property
    def within_block(self) -> WindowSpec:
        """An ordered window over the rows of one block."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(self.time, *self.ties)

    @property
    def across_blocks(self) -> WindowSpec:
        """An ordered window over the block summaries of one series."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK)

    def with_previous(self, df: DataFrame) -> DataFrame:
        """Add `previous`: a struct of the preceding row's non-key columns, regardless of the time gap."""
        row_cols = self._row(df)
        base_df = df.withColumns({BLOCK: self.block, _IS_OVERLAP: F.lit(False)})
        # A scalar max uses hash aggregation, whereas a max over structs requires a sort.
        last_row = (
            F.struct(F.max(self.time).alias(self.time))
            if len(row_cols) == 1
            else F.max(F.struct(*row_cols))
        )
        overlap_df = (
            base_df.groupBy(*self.keys, BLOCK)
            .agg(last_row.alias("_last"))
            .select(
                *self.keys,
                "_last.*",
                F.lead(BLOCK).over(self.across_blocks).alias(BLOCK),
                F.lit(True).alias(_IS_OVERLAP),
            )
            .filter(F.col(BLOCK).isNotNull())
        )
        return (
            base_df.unionByName(overlap_df)
            .withColumn("previous", F.lag(F.struct(*row_cols)).over(self.within_block))
            .filter(~F.col(_IS_OVERLAP))
            .drop(BLOCK, _IS_OVERLAP)
        )

    def with_neighbours(self, df: DataFrame, max_gap: int) -> DataFrame:
        """Add `previous` and `next`: the adjacent rows as structs, or null if the time gap exceeds `max_gap`.

        The result keeps its `BLOCK` column so that later per-block operations avoid a shuffle.
        """
        row_struct = F.struct(*self._row(df))
        time = F.col(self.time)

        def add_neighbours(block_df: DataFrame) -> DataFrame:
            window = self.within_block
            block_df = block_df.withColumns(
                {
                    "previous": F.lag(row_struct).over(window),
                    "next": F.lead(row_struct).over(window),
                }
            )
            return block_df.withColumns(
                {
                    neighbour: F.when(
                        F.abs(F.col(neighbour)[self.time] - time) <= max_gap,
                        F.col(neighbour),
                    )
                    for neighbour in ("previous", "next")
                }
            )

        return self.apply_with_margin(df, add_neighbours, before=max_gap, after=max_gap)

    def apply_with_margin(
        self,
        df: DataFrame,
        transform_fn: Callable[[DataFrame], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Apply a transform whose `within_block` windows look back at most `before` and ahead at most `after`."""
        if max(before, after) > self.block_width:
            raise ValueError("a margin cannot be wider than a block")
        offset_in_block = F.pmod(self.time, F.lit(self.block_width))
        min_shift = F.when(offset_in_block < after, -1).otherwise(0)
        max_shift = F.when(offset_in_block >= self.block_width - before, 1).otherwise(0)
        exploded_df = df.withColumn(
            "_shift", F.explode(F.sequence(min_shift, max_shift))
        )
        result = transform_fn(
            exploded_df.withColumn(BLOCK, self.block + F.col("_shift"))
        )
        return result.filter(F.col("_shift") == 0).drop("_shift")

    def with_running(
        self, df: DataFrame, agg_fn: Callable[[str], Column], **exprs: Column
    ) -> DataFrame:
        """Add a running aggregate of each expression over the series, up to and including the current row.

        `agg_fn` must be able to merge its own partial results: `F.sum`, `F.min` or `F.max`.
        """
        base_df = df.withColumns(
            {**exprs, BLOCK: self.block, _IS_OVERLAP: F.lit(False)}
        )
        preceding_blocks = self.across_blocks.rowsBetween(Window.unboundedPreceding, -1)
        # These overlap rows have a null time, so each sorts first in its block.
        overlap_df = (
            base_df.groupBy(*self.keys, BLOCK)
            .agg(*[agg_fn(name).alias(name) for name in exprs])
            .withColumns({name: agg_fn(name).over(preceding_blocks) for name in exprs})
            .withColumn(_IS_OVERLAP, F.lit(True))
        )
        running_window = self.within_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            base_df.unionByName(overlap_df, allowMissingColumns=True)
            .withColumns({name: agg_fn(name).over(running_window) for name in exprs})
            .filter(~F.col(_IS_OVERLAP))
            .drop(BLOCK, _IS_OVERLAP)
        )

    def _row(self, df: DataFrame) -> list[str]:
        """Return the non-key column names, with the ordering columns first."""
        order_cols = [self.time, *self.ties]
        return order_cols + [
            name for name in df.columns if name not in (*self.keys, *order_cols)
        ]
