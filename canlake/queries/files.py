"""Queries that track files through the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from canlake.analytics import file_audit
from canlake.operators import worklist
from canlake.operators.machines import with_logger_and_start, with_machine
from canlake.schemas import PUBLISHED
from canlake.sources.tables import (
    read_distinct_catalog_values,
    read_table,
    register_table,
    derive_table_name,
)


def file_names_from_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file name from each listed path."""
    return worklist.with_file_name(_read_listing(spark, data_dir).select("path"))


def logger_and_start_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logger and recording start time from each raw file's name."""
    return with_logger_and_start(_read_raw_files(spark, data_dir))


def files_with_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw file to the machine its logger was assigned to when the recording started."""
    return with_machine(
        _read_raw_files(spark, data_dir),
        read_table(spark, data_dir, "logger_assignments"),
    )


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's entries that are missing from the next store downstream."""
    return worklist.get_unprocessed_entries(_read_listing(spark, data_dir))


def next_file_batch(
    spark: SparkSession,
    data_dir: str,
    ending: str = "_can.asc",
    size_above: int = 4096,
    batch_size: int = 25,
) -> DataFrame:
    """Return the next batch of pending logs in file name order."""
    pending_logs = worklist.get_pending_logs(
        _read_listing(spark, data_dir), ending, size_above
    )
    return worklist.take_numbered_batch(
        pending_logs.select("path", "file_name", "size"), batch_size
    )


def select_files_to_process(
    spark: SparkSession,
    data_dir: str,
    ending: str = worklist.LOG_SUFFIX,
    size_above: int = 0,
    batch_size: int = 0,
) -> DataFrame:
    """Build a run's worklist of pending logs, each with its start time and machine."""
    batch = worklist.take_batch(
        worklist.get_pending_logs(_read_listing(spark, data_dir), ending, size_above),
        batch_size,
    )
    return with_machine(
        batch.select("path", "file_name"),
        read_table(spark, data_dir, "logger_assignments"),
    )


def published_file_names(
    spark: SparkSession,
    data_dir: str,
    project_name: str = "grain",
    data_year: int = 2024,
    column: str = "file_name",
) -> DataFrame:
    """List the published files for one project and year, reading the table through the catalog."""
    folder = f"{data_dir}/published_metrics.parquet"
    table = derive_table_name("published_metrics", folder)
    register_table(spark, table, folder, PUBLISHED)
    return read_distinct_catalog_values(spark, table, project_name, data_year, column)


def file_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw log maps to exactly one machine, and report the reason if it does not."""
    return file_audit.assignment_audit(
        _read_listing(spark, data_dir),
        read_table(spark, data_dir, "logger_assignments"),
    )


def stage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of logs in each store and the remaining backlog, by project and year."""
    return file_audit.stage_backlog(
        _read_listing(spark, data_dir), read_table(spark, data_dir, "published_metrics")
    )


def open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded failures that no later run has resolved."""
    ledger = read_table(spark, data_dir, "failed_files")
    published = read_table(spark, data_dir, "published_metrics")
    return file_audit.unresolved_failures(
        ledger, _read_listing(spark, data_dir), published
    )


def missing_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing logs from gaps in each logger's sequence numbers."""
    return file_audit.missing_logs(_read_listing(spark, data_dir))


def duplicate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate logs uploaded under a different folder or file name."""
    return file_audit.duplicate_logs(read_table(spark, data_dir, "asc_lines"))


def _read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_listing")


def _read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return worklist.get_stage_entries(
        _read_listing(spark, data_dir), worklist.RAW
    ).select("path", "file_name")
