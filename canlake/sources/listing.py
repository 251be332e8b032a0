"""Distributed listing of log and per-file output folders. Listing runs on the executors and opens no files."""

import itertools
import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canlake.operators.worklist import RAW, with_file_name, drop_marker_files
from canlake.sources.filesystem import Locations
from canlake.workspace import checkpoint_and_aggregate

ENTRIES_SCHEMA = "path string, size bigint"
ENTRIES_PER_BATCH = 10_000


def list_folders(folders: DataFrame, root: str = "") -> DataFrame:
    """List the `path`, `file_name` and `size` of each `folder`'s direct children, excluding marker files.

    Subfolders have a trailing slash and size 0, and a missing folder is treated as empty.
    `root` is prepended to the folders and omitted from the returned paths. Tasks emit entries in bounded batches.
    When each size needs a separate request, as on mounted disks, the requests are distributed across all tasks.
    """
    locations = Locations.of(folders.sparkSession)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder.rstrip("/") + "/"
            for batch in batches
            for folder in batch["folder"].to_pylist()
        ):
            yield from _iter_record_batches(
                (folder + name, size)
                for name, size in _list_children(*locations.open(root + folder))
            )

    entries = fill_missing_sizes(
        repartition_across_cores(folders.select("folder"), "folder")
        .distinct()
        .mapInArrow(list_entries, ENTRIES_SCHEMA),
        root,
    )
    return drop_marker_files(with_file_name(entries)).select(
        "path", "file_name", "size"
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a single folder. See `list_folders`."""
    return list_folders(_create_single_column_df(spark, "folder", [folder]))


def list_files_recursive(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the `path` and `size` of all files at or under the given paths, regardless of name."""
    locations, sizes_by_path = Locations.of(spark), {}
    for path in paths:
        filesystem, location = locations.open(path)
        file_info = filesystem.get_file_info(location)
        if file_info.type == fs.FileType.NotFound:
            raise FileNotFoundError(locations.qualified(path))
        sizes_by_path[path if file_info.is_file else path.rstrip("/") + "/"] = (
            file_info.size or 0
        )
    is_folder = F.col("path").endswith("/")
    entries = spark.createDataFrame(pa.table(_to_record_batch(sizes_by_path.items())))
    has_folders = any(path.endswith("/") for path in sizes_by_path)
    files = entries.filter(~is_folder)
    while has_folders:
        entries = list_folders(
            entries.filter(is_folder).select(F.col("path").alias("folder"))
        ).drop("file_name")
        entries, has_folders = checkpoint_and_aggregate(entries, F.count_if(is_folder))
        files = files.union(entries.filter(~is_folder))
    return files


def list_landing_folders(
    spark: SparkSession, folders: Sequence[str], project_name: str, data_year: int
) -> DataFrame:
    """List the landing folders that a project's loggers upload to, as raw-stage file listing entries."""
    metadata = {"stage": RAW, "project_name": project_name, "data_year": data_year}
    entries = list_folders(_create_single_column_df(spark, "folder", folders))
    return entries.withColumns({name: F.lit(value) for name, value in metadata.items()})


def filter_existing_files(entries: DataFrame, root: str = "") -> DataFrame:
    """Return the `path` and current `size` of the entries that exist as files under `root`."""
    return fill_missing_sizes(
        entries.select("path", F.lit(None).cast("bigint").alias("size")).distinct(),
        root,
    )


def fill_missing_sizes(entries: DataFrame, root: str = "") -> DataFrame:
    """Look up each null `size`, dropping the entry if its `path` is not an existing file."""
    locations = Locations.of(entries.sparkSession)

    def get_file_size(path: str) -> int | None:
        filesystem, location = locations.open(root + path)
        return filesystem.get_file_info(location).size

    def fill_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path_sizes = zip(batch["path"].to_pylist(), batch["size"].to_pylist())
            yield _to_record_batch(
                [
                    (path, get_file_size(path) if size is None else size)
                    for path, size in path_sizes
                ]
            ).drop_null()

    return repartition_across_cores(entries, "path").mapInArrow(
        fill_sizes, ENTRIES_SCHEMA
    )


def paths_to_worklist(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Build a worklist with `path` and `file_name` from an explicit list of paths."""
    return with_file_name(_create_single_column_df(spark, "path", paths))


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores. The rows are small, but each one triggers a file system request."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def _list_children(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    if not isinstance(filesystem, fs.LocalFileSystem):
        for entry in filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            yield (
                (entry.base_name, entry.size)
                if entry.is_file
                else (f"{entry.base_name}/", 0)
            )
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            yield from (
                (f"{entry.name}/", 0) if entry.is_dir() else (entry.name, None)
                for entry in entries
            )


def _iter_record_batches(
    entries: Iterator[tuple[str, int | None]],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(entries, ENTRIES_PER_BATCH)):
        yield _to_record_batch(chunk)


def _to_record_batch(entries) -> pa.RecordBatch:
    paths = [path for path, _ in entries]
    sizes = [size for _, size in entries]
    return pa.record_batch(
        {"path": pa.array(paths, pa.string()), "size": pa.array(sizes, pa.int64())}
    )


def _create_single_column_df(
    spark: SparkSession, column_name: str, values: Sequence[str]
) -> DataFrame:
    return spark.createDataFrame(pa.table({column_name: pa.array(values, pa.string())}))
