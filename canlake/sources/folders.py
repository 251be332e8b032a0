"""I/O helpers for tables with one partition per log, where per-folder overhead outweighs the cost of the rows."""

import itertools
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from canlake.sources.filesystem import Locations, exists
from canlake.sources.tables import write_table
from canlake.workspace import checkpoint, default_setting

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4
BATCHES_PER_ROW_GROUP = 50

# The characters that Spark escapes in partition folder names, and its placeholder for null and empty strings.
_ESCAPED_CHARS_PATTERN = r"[\x00-\x1F\"#%'*/:=?\\\x7F{\[\]^]"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark treats a folder with this suffix as an incomplete upload and skips it.
_IGNORED_SUFFIX = "._COPYING_"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits file listing to a few tasks per core instead of one per path."""
    return default_setting(
        spark,
        LISTING_TASKS_SETTING,
        LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def write_partitioned_parquet(
    df: DataFrame, path: str, partition_col: str
) -> DataFrame | None:
    """Write a new Parquet table partitioned by a high-cardinality string column.

    On a mounted disk, Hadoop without its native library spawns a process for every folder and file, then moves the
    folders sequentially. To avoid this, tasks write directly to such disks. Each file is written atomically, a
    retried task overwrites its own output, and `_SUCCESS` marks completion. Return the partition value (`text`) and
    row count (`rows`) of each file visible to readers, or `None` when falling back to Spark's writer.
    """
    locations = Locations.of(df.sparkSession)
    if not locations.qualified(path).startswith("file:") or exists(
        df.sparkSession, path
    ):
        write_table(df, path, [partition_col], "errorifexists")
        return None

    def write_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for value, keyed_runs in itertools.groupby(
            _iter_partition_runs(batches, partition_col), key=lambda run: run[0]
        ):
            escaped_value = (
                re.sub(
                    _ESCAPED_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", value
                )
                or _HIVE_DEFAULT_PARTITION
            )
            folder = f"{root}/{partition_col}={escaped_value}"
            runs = (run for _, run in keyed_runs)
            temp_path, row_group = f"{folder}/.{uuid.uuid4().hex}", list(
                itertools.islice(runs, BATCHES_PER_ROW_GROUP)
            )
            filesystem.create_dir(folder)
            row_count = 0
            with pq.ParquetWriter(
                temp_path, row_group[0].schema, filesystem, store_schema=False
            ) as writer:
                while row_group:
                    writer.write_table(pa.Table.from_batches(row_group))
                    row_count += sum(batch.num_rows for batch in row_group)
                    row_group = list(itertools.islice(runs, BATCHES_PER_ROW_GROUP))
            filesystem.move(
                temp_path,
                f"{folder}/part-{TaskContext.get().partitionId():05}.snappy.parquet",
            )
            if not escaped_value.endswith(_IGNORED_SUFFIX):
                yield pa.record_batch(
                    {
                        "text": [
                            "" if escaped_value == _HIVE_DEFAULT_PARTITION else value
                        ],
                        "rows": [row_count],
                    }
                )

    filesystem, root = locations.open(path)
    filesystem.create_dir(root)
    sorted_df = df.fillna("", [partition_col]).sortWithinPartitions(partition_col)
    # Repartition the counts so that the checkpoint does not write one small file per writer task.
    counts = checkpoint(
        sorted_df.mapInArrow(write_part_files, "text string, rows bigint").repartition(
            "text"
        )
    )
    filesystem.open_output_stream(f"{root}/_SUCCESS").close()
    return counts


def _iter_partition_runs(
    batches: Iterator[pa.RecordBatch], partition_col: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield `(value, batch)` for each run of rows with the same partition value, dropping the partition column."""
    for batch in batches:
        runs = pc.run_end_encode(batch[partition_col])
        data_batch = batch.drop_columns([partition_col])
        run_ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield value, data_batch[start:end]
