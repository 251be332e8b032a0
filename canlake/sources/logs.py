"""Readers for raw ASC text logs."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canlake.operators.joins import filter_by_values
from canlake.schemas import STRING, make_schema
from canlake.sources.folders import limit_listing_parallelism
from canlake.sources.listing import filter_existing_files, list_files_recursive
from canlake.sources.tables import create_empty_table
from canlake.sources.text_files import read_lines
from canlake.workspace import checkpoint, checkpoint_and_aggregate

LINES_WITH_PATH_SCHEMA = make_schema(path=STRING, value=STRING)

# Spark plans a scan from a path list in driver memory. Above this limit, reads are planned on the executors instead.
MAX_PATHS_PER_SCAN = 250_000

# Spark's text source skips file names that start with `_` or `.`, and fails on paths that contain a colon.
_SPECIAL_PATH_PATTERN = r"(\A|/)[_.][^/]*\z|:"
_SCHEME_AND_HOST_PATTERN = r"\A\w+:(//[^/]*)?(?=/)"


def read_log_lines(
    spark: SparkSession, paths: Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read the lines (`path`, `value`) of the given files and of all files under the given folders.

    Paths are treated as literals, not glob patterns. Lines end at LF, CR or CRLF unless `line_end` is given.
    """
    return LogFiles(line_end=line_end).lines_of(list_files_recursive(spark, paths))


@dataclass(frozen=True)
class LogFiles:
    """Log source backed by text files. `root` is prepended to each listed path."""

    root: str = ""
    line_end: str | None = None

    def lines_of(self, entries: DataFrame) -> DataFrame:
        """Read the lines of each distinct `path` in `entries`, with no restriction on file count or file names.

        Large files are split across tasks. Logs deleted since they were listed are skipped.
        """
        is_special_path = F.regexp_replace(
            F.concat(F.lit(self.root), "path"), _SCHEME_AND_HOST_PATTERN, ""
        ).rlike(_SPECIAL_PATH_PATTERN)
        counts = F.struct(F.count_if(~is_special_path), F.count_if(is_special_path))
        paths, (regular_count, special_count) = checkpoint_and_aggregate(
            entries.select("path").distinct(), counts
        )
        if regular_count > MAX_PATHS_PER_SCAN:
            return self._read_in_blocks(paths)
        try:
            lines = self._scan(paths.filter(~is_special_path))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            lines = self._scan(
                filter_existing_files(paths.filter(~is_special_path), self.root)
            )
        return (
            lines.union(self._read_in_blocks(paths.filter(is_special_path)))
            if special_count
            else lines
        )

    def _scan(self, files: DataFrame) -> DataFrame:
        paths = files.select("path").toArrow()["path"].to_pylist()
        if not paths:
            return create_empty_table(files.sparkSession, LINES_WITH_PATH_SCHEMA)
        escaped_paths = [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", self.root + path) for path in paths
        ]
        # Spark reports a percent-encoded URI. Escape plus signs first so that url_decode does not turn them into spaces.
        uri = F.col("_metadata.file_path")
        path = F.when(
            uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
        ).otherwise(uri)
        with limit_listing_parallelism(files.sparkSession):
            lines = files.sparkSession.read.text(escaped_paths, lineSep=self.line_end)
        return lines.select(path.alias("path"), "value")

    def _read_in_blocks(self, paths: DataFrame) -> DataFrame:
        return read_lines(
            checkpoint(filter_existing_files(paths, self.root)),
            self.root,
            self.line_end,
        )


@dataclass(frozen=True)
class LogTable:
    """Log source backed by a table of archived lines."""

    lines: DataFrame

    def lines_of(self, entries: DataFrame) -> DataFrame:
        """Read the lines of each distinct `path` in `entries`."""
        return filter_by_values(self.lines, entries, "path")
