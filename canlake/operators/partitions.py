"""Scale the number of shuffle tasks with the row count to keep per-task memory bounded.

A sample takes about ten bytes on disk and twenty times that in a sort. Spark sizes tasks by the on-disk size, and
never creates more tasks than the session's shuffle partition count.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canlake.workspace import default_setting

SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"
ROW_GROUP_SETTING = "parquet.block.row.count.limit"

ROWS_PER_TASK = 250_000
# Minimum number of rows that justifies using another core.
ROWS_PER_CORE = 10_000


def estimate_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Return a task count that caps each task at about `ROWS_PER_TASK` rows and uses the available cores."""
    return max(
        math.ceil(num_rows / ROWS_PER_TASK),
        min(spark.sparkContext.defaultParallelism, 1 + num_rows // ROWS_PER_CORE),
    )


def min_scan_partitions(
    spark: SparkSession, num_tasks: int
) -> AbstractContextManager[None]:
    """Return a context manager that splits scans into roughly `num_tasks` tasks or more, as row groups allow.

    A task that feeds a shuffle with more than 200 partitions buffers all the rows it has read.
    """
    return default_setting(spark, SCAN_TASKS_SETTING, num_tasks)


def bounded_row_groups(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Parquet row groups at `ROWS_PER_TASK` rows, as scans cannot split them."""
    return default_setting(spark, ROW_GROUP_SETTING, ROWS_PER_TASK)


def aggregate_in_bounded_partitions(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    size_hint: tuple[int, int] | None = None,
) -> DataFrame:
    """Apply `agg_fn`, which groups by `keys` and other columns, in size-bounded partitions on `keys`.

    Intended for high-cardinality aggregations, which gain little from map-side partial aggregation. The input is
    repartitioned first unless a single key exceeds `ROWS_PER_TASK` rows. Rows per key are counted eagerly unless
    `size_hint` gives upper bounds as (total rows, rows per key).
    """
    total_rows, max_rows_per_key = (
        size_hint
        or df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    num_tasks = estimate_num_tasks(df.sparkSession, total_rows or 0)
    if total_rows and max_rows_per_key > ROWS_PER_TASK:
        return agg_fn(df).repartition(num_tasks, *keys)
    return agg_fn(df.repartition(num_tasks, *keys))
