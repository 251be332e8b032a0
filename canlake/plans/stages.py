"""The four pipeline stages: extract, decode, downsample and publish.

Each stage takes listing entries (`file_name`, `project_name`, `data_year`, `size`) and skips files that it has
already stored or failed on. It appends a load, records files that produced no rows as failures, and returns
the load, or `None` if nothing was pending. `update_downstream` instead runs the last three stages
incrementally on changes in the lake's own stores. Both modes are safe to rerun.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.times import validate_sample_rate
from canlake.operators import failures
from canlake.operators.clock import ClockConfig, extract_frames
from canlake.operators.decode import FleetTables, decode_frames
from canlake.operators.downsample import downsample_wide
from canlake.operators.joins import filter_by_values
from canlake.operators.publish import published_metrics
from canlake.operators.worklist import anti_join_files, semi_join_files
from canlake.plans.lake import Lake
from canlake.sources.logs import MAX_PATHS_PER_SCAN, LogFiles, LogTable
from canlake.sources.store import FileStore, Load
from canlake.workspace import checkpoint, checkpoint_and_count

SIGNAL_ORDER = ("file_name", "ats", "common_signal_name")

# Larger backlogs are split into multiple loads, so an interruption loses at most one load of work.
LOGS_PER_LOAD = MAX_PATHS_PER_SCAN // 2

Producer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchPolicy:
    """A stage's maximum file names per batch (0 or less for no limit) and whether it retries failed files.

    Unattempted files are processed first, in name order, followed by failed files, least recently attempted first.
    """

    batch_size: int = 0
    retry_failed: bool = False


@dataclass(frozen=True)
class ChangeSet:
    """The changes to a store since a given load, computed once and shared by all downstream stages."""

    store: FileStore
    since: int
    retried: DataFrame | None = None
    """Additional files to reprocess."""

    @cached_property
    def files(self) -> DataFrame:
        """The names of the files that were added, replaced or removed, plus any retried files."""
        changed = self.store.changed_since(self.since)
        return checkpoint(
            changed if self.retried is None else changed.union(self.retried).distinct()
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The store's current rows for `files`."""
        return self.store.read_files(
            self.files, self.since if self.retried is None else None
        )


Source = FileStore | ChangeSet | DataFrame


def extract(
    lake: Lake,
    entries: DataFrame,
    logs: LogFiles | LogTable,
    clock: ClockConfig = ClockConfig(),
    intake: BatchPolicy = BatchPolicy(),
) -> Load | None:
    """Parse the log at each entry's `path` into frames with absolute timestamps, and return the last load written."""
    pending, pending_count = _get_pending_entries(
        lake, lake.frames, failures.EXTRACT, entries, intake
    )
    load = None
    num_chunks = math.ceil(pending_count / LOGS_PER_LOAD)
    for chunk_index in range(num_chunks):
        chunk = pending.filter(
            F.pmod(F.xxhash64("file_name"), F.lit(num_chunks)) == chunk_index
        )
        load = _append_and_record_failures(
            lake,
            lake.frames,
            failures.EXTRACT,
            chunk,
            extract_frames(logs.lines_of(chunk), clock),
        )
    return load


def extract_backlog(
    lake: Lake,
    entries: DataFrame,
    logs: LogFiles | LogTable,
    batch_size: int,
    clock: ClockConfig = ClockConfig(),
) -> list[Load]:
    """Extract all pending logs in batches, in file name order.

    Progress is tracked only in the stores, so rerunning after an interruption resumes from the unfinished batch.
    """
    entries, loads = checkpoint(entries), []
    while load := extract(lake, entries, logs, clock, BatchPolicy(batch_size)):
        loads.append(load)
    return loads


def decode(
    lake: Lake,
    entries: DataFrame,
    frames: FileStore | DataFrame,
    fleet: FleetTables,
    intake: BatchPolicy = BatchPolicy(),
) -> Load | None:
    """Decode the entries' frames into samples, written in sorted order to enable data skipping by file and time."""
    return _run_stage(
        lake,
        lake.signals,
        failures.PARSE,
        entries,
        intake,
        partial(ordered_samples, frames, fleet),
    )


def downsample(
    lake: Lake,
    entries: DataFrame,
    samples: FileStore | DataFrame,
    rate: float = 1,
    intake: BatchPolicy = BatchPolicy(),
) -> Load | None:
    """Downsample the entries' samples to `rate` Hz and append them to the lake's wide table.

    Passing entries from `downsample.get_first_timestamps` avoids the scan that finds each file's first bucket.
    """
    rate = validate_wide_rate(lake, rate)
    produce = partial(_build_wide_rows, lake, samples, rate)
    return _run_stage(
        lake, lake.wide, failures.DOWNSAMPLE, entries, intake, produce, rate=rate
    )


def publish(
    lake: Lake,
    entries: DataFrame,
    samples: FileStore | DataFrame,
    assignments: DataFrame,
    rings: DataFrame,
    data_year: int,
    intake: BatchPolicy = BatchPolicy(),
) -> Load | None:
    """Publish the entries' samples with machine details, UTC time and local time."""
    produce = partial(_build_metrics, samples, assignments, rings, data_year)
    return _run_stage(lake, lake.published, failures.PUBLISH, entries, intake, produce)


def update_downstream(
    lake: Lake,
    fleet: FleetTables,
    rings: DataFrame,
    data_year: int,
    rate: float = 1,
    listing: DataFrame | None = None,
    retry_failed: bool = False,
) -> None:
    """Incrementally update the signal, wide and published stores from the frame store.

    Each store records the last upstream load it processed as a watermark. Files added, replaced or removed
    upstream since that load are reprocessed in full and in one step; all other files are unchanged.
    """
    rate = validate_wide_rate(lake, rate)
    propagate = partial(_propagate_changes, lake, listing, retry_failed, looked_up={})
    propagate(
        lake.frames, lake.signals, failures.PARSE, partial(ordered_samples, fleet=fleet)
    )
    propagate(
        lake.signals,
        lake.wide,
        failures.DOWNSAMPLE,
        partial(_build_wide_rows, lake, rate=rate),
        rate=rate,
    )
    build_metrics = partial(
        _build_metrics, assignments=fleet.assignments, rings=rings, data_year=data_year
    )
    propagate(lake.signals, lake.published, failures.PUBLISH, build_metrics)


def ordered_samples(frames: Source, fleet: FleetTables, files: DataFrame) -> DataFrame:
    """Decode the given files into samples sorted by `SIGNAL_ORDER`.

    Frames are range-partitioned before decoding, so they are decoded only once. A file with null timestamps is
    salted across several partitions, each sorted independently.
    """
    null_ats_salt = F.when(
        F.col("ats").isNull(), F.xxhash64("pgn", "sa", "cmd3", "b4", "b5")
    )
    partitioned = _read_file_rows(frames, files).repartitionByRange(
        "file_name", "ats", null_ats_salt
    )
    return decode_frames(partitioned, fleet, files=files).sortWithinPartitions(
        *SIGNAL_ORDER
    )


def validate_wide_rate(lake: Lake, rate: float) -> int:
    """Return the sample rate as an integer, raising `ValueError` if it differs from the wide store's existing rate."""
    rate = validate_sample_rate(rate)
    stored_rate = lake.wide.notes().get("rate", rate)
    if stored_rate != rate:
        raise ValueError(
            f"the wide table has {stored_rate} rows per second, so rows at {rate} cannot be added"
        )
    return rate


def build_listing_entries(
    files: DataFrame, data_year: int | None = None, listing: DataFrame | None = None
) -> DataFrame:
    """Build listing entries from the distinct rows of `files`, enriched with raw log metadata from `listing` if given."""
    entries = failures.with_origin(files.distinct(), listing)
    return (
        entries
        if data_year is None
        else entries.withColumn("data_year", F.lit(data_year))
    )


def _build_wide_rows(
    lake: Lake, samples: Source, rate: int, files: DataFrame
) -> DataFrame:
    first_timestamps = files if "first_ats" in files.columns else None
    return downsample_wide(
        _read_file_rows(samples, files), rate, lake.wide_signals, first_timestamps
    )


def _build_metrics(
    samples: Source,
    assignments: DataFrame,
    rings: DataFrame,
    data_year: int,
    files: DataFrame,
) -> DataFrame:
    return published_metrics(
        _read_file_rows(samples, files), assignments, rings, data_year, files=files
    )


def _run_stage(
    lake: Lake,
    target: FileStore,
    failure_type: str,
    entries: DataFrame,
    intake: BatchPolicy,
    produce: Producer,
    **notes,
) -> Load | None:
    pending, pending_count = _get_pending_entries(
        lake, target, failure_type, entries, intake
    )
    return (
        _append_and_record_failures(
            lake, target, failure_type, pending, produce(pending), **notes
        )
        if pending_count
        else None
    )


def _get_pending_entries(
    lake: Lake,
    target: FileStore,
    failure_type: str,
    entries: DataFrame,
    intake: BatchPolicy,
) -> tuple[DataFrame, int]:
    failed_files = lake.failures.read().filter(F.col("failure_type") == failure_type)
    pending = anti_join_files(
        anti_join_files(entries, target.files()),
        None if intake.retry_failed else failed_files,
    )
    if intake.batch_size > 0:
        # Entries with the same file name form one log, so they must not be split across batches.
        last_attempts = failed_files.groupBy("file_name").agg(
            F.max("ingest_ts").alias("last_attempt")
        )
        file_names = (
            pending.select("file_name")
            .distinct()
            .join(last_attempts, "file_name", "left")
        )
        pending = semi_join_files(
            entries,
            file_names.orderBy("last_attempt", "file_name").limit(intake.batch_size),
        )
    return checkpoint_and_count(pending)


def _append_and_record_failures(
    lake: Lake,
    target: FileStore,
    failure_type: str,
    entries: DataFrame,
    rows: DataFrame,
    **notes,
) -> Load:
    load = target.append(rows, **notes)
    lake.failures.append(
        failures.to_failure_records(
            anti_join_files(entries, target.files(load)), failure_type
        )
    )
    return load


def _propagate_changes(
    lake: Lake,
    listing: DataFrame | None,
    retry_failed: bool,
    source: FileStore,
    target: FileStore,
    failure_type: str,
    produce: Callable[..., DataFrame],
    looked_up: dict[tuple[str, int], ChangeSet],
    **notes,
) -> None:
    def get_changes_since(load_number: int) -> ChangeSet:
        return looked_up.setdefault(
            (source.path, load_number), ChangeSet(source, load_number)
        )

    latest_load = source.last_load()
    target_watermark = target.notes().get("source_load", 0)
    if target_watermark < latest_load or retry_failed:
        if retry_failed:
            changes = ChangeSet(
                source,
                target_watermark,
                anti_join_files(source.files().select("file_name"), target.files()),
            )
        else:
            changes = get_changes_since(target_watermark)
        target.replace_files(
            produce(changes, files=changes.files),
            cleared=changes.files,
            source_load=latest_load,
            **notes,
        )
    # The failure ledger has its own watermark, so an interruption between the two writes loses no failure records.
    ledger_watermark = 0 if retry_failed else lake.failures.notes().get(failure_type, 0)
    if ledger_watermark < latest_load:
        failed_files = anti_join_files(
            semi_join_files(get_changes_since(ledger_watermark).files, source.files()),
            target.files(),
        )
        rows = failures.to_failure_records(
            failures.with_origin(failed_files, listing), failure_type
        )
        lake.failures.append(rows, **{failure_type: latest_load})


def _read_file_rows(source: Source, files: DataFrame) -> DataFrame:
    if isinstance(source, ChangeSet):
        return source.rows
    return (
        source.read_files(files)
        if isinstance(source, FileStore)
        else filter_by_values(source, files, "file_name")
    )
