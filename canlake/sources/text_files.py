"""Text I/O beyond Spark's built-in source: arbitrary file names, line numbers, and one output file per path."""

import itertools
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canlake.operators.joins import join_lookup
from canlake.sources.filesystem import Locations
from canlake.sources.listing import ENTRIES_SCHEMA, repartition_across_cores
from canlake.workspace import checkpoint, scratch

# Suffix that Hadoop appends to a file name while the file is being copied.
IN_PROGRESS_SUFFIX = "._COPYING_"
BLOCK_BYTES = 4 << 20
_SEARCH_BYTES = 1 << 12


def read_lines(
    files: DataFrame, root: str = "", line_end: str | None = None
) -> DataFrame:
    """Read files (`path`, `size`) as lines (`path`, `value`). Tasks fetch line-aligned blocks for Spark to split."""
    return _read_blocks(files, root, line_end).select(
        "path", F.explode(_lines(line_end)).alias("value")
    )


def read_numbered_lines(
    files: DataFrame, root: str = "", line_end: str | None = None
) -> DataFrame:
    """Like `read_lines`, but add a 1-based `line_no`. Requires an extra pass to count the lines in each block."""
    blocks = _read_blocks(files, root, line_end).select(
        "path", "offset", _lines(line_end).alias("lines")
    )
    counts = blocks.select("path", "offset", F.size("lines").alias("count"))
    first_line_no = (
        F.sum("count").over(Window.partitionBy("path").orderBy("offset"))
        - F.col("count")
        + 1
    )
    numbered_blocks = join_lookup(
        blocks,
        counts.select("path", "offset", first_line_no.alias("first")),
        ["path", "offset"],
    )
    lines = numbered_blocks.select(
        "path", "first", F.posexplode("lines").alias("at", "value")
    )
    return lines.select(
        "path", (F.col("first") + F.col("at")).alias("line_no"), "value"
    )


def write_lines(lines: DataFrame, order_by: Sequence[str], folder: str) -> DataFrame:
    """Write lines (`path`, `value`) in sorted order to one file per path under `folder`; return `path` and `size`.

    Ranges of lines are sorted and written as fragments in parallel. Only the final concatenation of a file's
    fragments runs in a single task. Each file is published atomically.
    """
    locations = Locations.of(lines.sparkSession)

    def write_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, staging_dir = locations.open(scratch_folder)
        fs.create_dir(staging_dir)
        for path, chunks in itertools.groupby(
            iter_text_chunks(batches), key=lambda chunk: chunk[0]
        ):
            fragment = f"{staging_dir}/{uuid.uuid4().hex}"
            with fs.open_output_stream(fragment) as file:
                for _, text in chunks:
                    file.write(text)
            yield pa.record_batch(
                {
                    "path": [path],
                    "range": [TaskContext.get().partitionId()],
                    "fragment": [fragment],
                }
            )

    def concat_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, _), (target_fs, target_dir) = locations.open(
            scratch_folder
        ), locations.open(folder)
        target_fs.create_dir(target_dir)
        for row in (row for batch in batches for row in batch.to_pylist()):
            temp_path = f"{target_dir}/{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
            with target_fs.open_output_stream(temp_path) as file:
                for fragment in row["fragments"]:
                    with source_fs.open_input_stream(fragment) as fragment_file:
                        shutil.copyfileobj(fragment_file, file, BLOCK_BYTES)
                size = file.tell()
            target_fs.move(temp_path, f"{target_dir}/{row['path']}")
            yield pa.record_batch({"path": [row["path"]], "size": [size]})

    with scratch(lines.sparkSession) as scratch_folder:
        sorted_lines = lines.orderBy("path", *order_by).select("path", "value")
        fragments = sorted_lines.mapInArrow(
            write_fragments, "path string, range bigint, fragment string"
        )
        sorted_fragments = F.sort_array(F.collect_list(F.struct("range", "fragment")))[
            "fragment"
        ].alias("fragments")
        return checkpoint(
            repartition_across_cores(fragments, "path")
            .groupBy("path")
            .agg(sorted_fragments)
            .mapInArrow(concat_fragments, ENTRIES_SCHEMA)
        )


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the path and encoded text for each run of consecutive lines (`path`, `value`) with the same path."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        run_ends = runs.run_ends.to_pylist()
        for path, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield path, (
                "\n".join(batch["value"][start:end].to_numpy(zero_copy_only=False))
                + "\n"
            ).encode()


def _lines(line_end: str | None) -> Column:
    return F.split("text", "\n" if line_end in (None, "\n") else re.escape(line_end))


def _read_blocks(files: DataFrame, root: str, line_end: str | None) -> DataFrame:
    """Read files in blocks. Each `text` holds the lines that start in its byte range, minus the final terminator."""
    locations = Locations.of(files.sparkSession)
    block_bytes = BLOCK_BYTES

    def fetch_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            fs, file_path = locations.open(root + block["path"])
            with fs.open_input_file(file_path) as file:
                start, end = (
                    _find_line_start(file, block["offset"] + delta, line_end)
                    for delta in (0, block_bytes)
                )
                text = file.read_at(end - start, start).decode(
                    "utf-8" if start else "utf-8-sig", "replace"
                )
            if text:
                text = (
                    text if line_end else text.replace("\r\n", "\n").replace("\r", "\n")
                )
                yield pa.RecordBatch.from_pylist(
                    [block | {"text": text.removesuffix(line_end or "\n")}]
                )

    offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes))
    ).alias("offset")
    blocks = repartition_across_cores(
        files.filter(F.col("size") > 0).select("path", offsets), "path", "offset"
    )
    return blocks.mapInArrow(fetch_blocks, "path string, offset bigint, text string")


def _find_line_start(file: pa.NativeFile, offset: int, line_end: str | None) -> int:
    """Return the byte position of the first line that starts at or after `offset`."""
    if not offset:
        return 0
    line_end_pattern = re.compile(
        re.escape(line_end.encode()) if line_end else rb"\r\n?|\n"
    )
    for position in range(
        max(offset - len((line_end or "\n").encode()), 0), file.size(), _SEARCH_BYTES
    ):
        match = line_end_pattern.search(file.read_at(2 * _SEARCH_BYTES, position))
        if match and match.start() < _SEARCH_BYTES:
            return position + match.end()
    return file.size()
