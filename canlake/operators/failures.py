"""Build failure ledger records for files dropped between pipeline stages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.names import first_stamp_of, logger_of
from canlake.operators.worklist import RAW, anti_join_files, get_stage_entries

EXTRACT, PARSE, DOWNSAMPLE, PUBLISH = FAILURE_TYPES = (
    "extract",
    "parse",
    "downsample",
    "publish",
)

# Defaults for when neither a listing nor the run provides a value. These ledger columns are never null.
UNKNOWN_ORIGIN = {"project_name": "unknown", "data_year": 0, "size": 0}


def with_origin(files: DataFrame, listing: DataFrame | None) -> DataFrame:
    """Add `project_name`, `data_year` and `size` from each file's first raw entry by path, falling back to defaults."""
    if listing is None:
        return files.withColumns(
            {name: F.lit(value) for name, value in UNKNOWN_ORIGIN.items()}
        )
    first_entry = F.min_by(F.struct(*UNKNOWN_ORIGIN), "path").alias("entry")
    origins = (
        get_stage_entries(listing, RAW)
        .groupBy("file_name")
        .agg(first_entry)
        .select("file_name", "entry.*")
    )
    return files.join(origins, "file_name", "left").fillna(UNKNOWN_ORIGIN)


def to_failure_records(
    entries: DataFrame, failure_type: str, ingest_ts: datetime | None = None
) -> DataFrame:
    """Convert each listing entry (`file_name`, `project_name`, `data_year`, `size`) to a failure record."""
    return entries.select(
        "project_name",
        "data_year",
        "file_name",
        logger_of("file_name").alias("mac_address"),
        F.timestamp_seconds(first_stamp_of("file_name")).alias("log_ts"),
        F.col("size").alias("file_size"),
        F.lit(failure_type).alias("failure_type"),
        F.lit(ingest_ts or datetime.now(UTC)).alias("ingest_ts"),
    )


def find_failed_files(
    upstream: DataFrame,
    downstream: DataFrame,
    entries: DataFrame,
    failure_type: str,
    ingest_ts: datetime | None = None,
) -> DataFrame:
    """Return failure records for files present in a stage's input but missing from its output.

    The result has one row per pair of upstream row and listing entry for each missing `file_name`.
    """
    missing_files = anti_join_files(upstream.select("file_name"), downstream)
    return to_failure_records(
        missing_files.join(entries, "file_name"), failure_type, ingest_ts
    )
