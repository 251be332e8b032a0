"""Dry runs of the batch jobs. Each writes to a new scratch lake in the shared folder and reads its results back."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canlake.functions.times import SECOND_US, epoch_micros
from canlake.operators import failures, worklist
from canlake.operators.clock import compute_clock_offsets_from_lines
from canlake.operators.decode import FleetTables, decode_frames
from canlake.operators.downsample import get_first_timestamps
from canlake.operators.joins import broadcast_if_small, join_lookup
from canlake.operators.revisions import get_dictionary_as_of
from canlake.plans import export, maintenance, stages
from canlake.plans.lake import WIDE_SIGNALS, Lake, read_fleet
from canlake.sources.tables import read_table
from canlake.sources.text_files import read_numbered_lines
from canlake.workspace import new_scratch_path


def decode_signals_job(
    spark: SparkSession, data_dir: str, table_format: str = "parquet"
) -> DataFrame:
    """Decode the extracted files that are not yet parsed, and return the signal store."""
    lake = _create_empty_lake(spark, table_format=table_format)
    entries = worklist.get_pending_decode_entries(
        read_table(spark, data_dir, "file_listing")
    )
    stages.decode(
        lake,
        entries,
        read_table(spark, data_dir, "can_frames"),
        read_fleet(spark, data_dir),
    )
    return lake.signals.read()


def downsample_wide_job(
    spark: SparkSession,
    data_dir: str,
    rate: float = 1,
    signals: Sequence[str] = WIDE_SIGNALS,
) -> DataFrame:
    """Downsample each file's samples to `rate` rows per second, and return the wide table."""
    lake = _create_empty_lake(spark, wide_signals=signals)
    samples = read_table(spark, data_dir, "signal_values")
    stages.downsample(
        lake, stages.build_listing_entries(get_first_timestamps(samples)), samples, rate
    )
    return lake.wide.read()


def publish_tall_job(
    spark: SparkSession, data_dir: str, data_year: int = 2024
) -> DataFrame:
    """Publish the files missing from a copy of the published table, and return the appended rows."""
    lake = _create_lake_with_published(spark, data_dir)
    samples = read_table(spark, data_dir, "signal_values")
    assignments = read_table(spark, data_dir, "logger_assignments")
    rings = read_table(spark, data_dir, "tz_rings")
    entries = stages.build_listing_entries(
        samples.select("file_name"),
        data_year,
        read_table(spark, data_dir, "file_listing"),
    )
    return lake.published.read_load(
        stages.publish(lake, entries, samples, assignments, rings, data_year)
    )


def record_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the logs that fail extraction to a copy of the failure ledger, and return the appended rows."""
    ledger = _create_empty_lake(spark).failures
    lines = read_table(spark, data_dir, "asc_lines")
    ledger.append(read_table(spark, data_dir, "failed_files"))
    failed_files = failures.find_failed_files(
        upstream=worklist.with_file_name(lines.select("path").distinct()),
        downstream=compute_clock_offsets_from_lines(lines),
        entries=worklist.get_stage_entries(
            read_table(spark, data_dir, "file_listing"), worklist.RAW
        ),
        failure_type=failures.EXTRACT,
    )
    return ledger.read_load(ledger.append(failed_files))


def raw_logs_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all raw logs through parsing, clock alignment and decoding, and return the signal store."""
    signals = _create_empty_lake(spark).signals
    maintenance.backfill_signals(
        read_table(spark, data_dir, "asc_lines"), read_fleet(spark, data_dir), signals
    )
    return signals.read()


def replace_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw logs as a redelivery into a copy of the frame store, and summarize each stored file."""
    frames = _create_lake_with_frames(spark, data_dir).frames
    outcomes = maintenance.replace_redelivered(
        read_table(spark, data_dir, "asc_lines"), frames
    )
    return outcomes.join(
        maintenance.compute_frame_checksums(frames.read()), "file_name"
    )


def compact_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the published table, and return each file's row counts before and after."""
    return maintenance.compact_published(
        _create_lake_with_published(spark, data_dir).published
    )


def rescale_published_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the dictionary's scales to a copy of the published table, and summarize the updates per metric."""
    published = _create_lake_with_published(spark, data_dir).published
    return maintenance.rescale_published(
        published, read_table(spark, data_dir, "signal_dictionary")
    )


def repair_reset_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift files dated 1985 to their file name timestamp in a copy of the frame store, and summarize each file."""
    frames = _create_lake_with_frames(spark, data_dir).frames
    return maintenance.repair_reset_clocks(frames).join(
        maintenance.compute_frame_checksums(frames.read()), "file_name"
    )


def redecode_changed_definitions(
    spark: SparkSession,
    data_dir: str,
    decoded_at: datetime = datetime(2024, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Update a signal store decoded with an older dictionary, and return it with the re-decoded files flagged."""
    frames = read_table(spark, data_dir, "can_frames")
    history = read_table(spark, data_dir, "dictionary_history")
    old_dictionary = broadcast_if_small(
        get_dictionary_as_of(history, epoch_micros(decoded_at))
    )
    fleet = FleetTables(
        read_table(spark, data_dir, "logger_assignments"),
        read_table(spark, data_dir, "bus_aliases"),
        old_dictionary,
    )
    signals = _create_empty_lake(spark).signals
    signals.append(decode_frames(frames, fleet))
    redecoded_files = maintenance.redecode_changed(
        frames, signals, history, fleet, epoch_micros(decoded_at)
    )
    return join_lookup(
        signals.read(),
        redecoded_files.withColumn("redecoded", F.lit(True)),
        ["file_name"],
        "left",
    ).fillna(False)


def carry_redelivery_downstream(
    spark: SparkSession, data_dir: str, data_year: int = 2024
) -> DataFrame:
    """Populate a lake from the stored frames, propagate a redelivery of all logs, and count rows per file and store."""
    lake = _create_lake_with_frames(spark, data_dir)
    fleet = read_fleet(spark, data_dir)
    rings = read_table(spark, data_dir, "tz_rings")
    stages.update_downstream(lake, fleet, rings, data_year)
    outcomes = maintenance.replace_redelivered(
        read_table(spark, data_dir, "asc_lines"), lake.frames
    )
    stages.update_downstream(lake, fleet, rings, data_year)

    time_exprs = {
        "frames": "ats",
        "signals": "ats",
        "wide": f"bigint(time_stamp * {SECOND_US})",
        "published": "utc_epoch",
    }
    store_dfs = [
        getattr(lake, name)
        .read()
        .select(
            "file_name",
            F.lit(name).alias("store_name"),
            F.expr(time_expr).alias("time"),
        )
        for name, time_expr in time_exprs.items()
    ]
    file_stats = reduce(lambda acc, df: acc.union(df), store_dfs).groupBy(
        "file_name", "store_name"
    )
    file_stats = file_stats.agg(
        F.count("*").alias("stored_rows"),
        F.min("time").alias("first_us"),
        F.max("time").alias("last_us"),
    )
    expected = outcomes.select(
        "file_name", F.explode(F.lit(list(time_exprs))).alias("store_name"), "outcome"
    )
    return expected.join(file_stats, ["file_name", "store_name"], "left").fillna(
        {"stored_rows": 0}
    )


def export_frames_as_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored frames as one ASC log per recording, then read back and return the frame lines."""
    folder = new_scratch_path(spark, "export")
    logs = export.export_logs(
        read_table(spark, data_dir, "can_frames"),
        f"{folder}/logs",
        f"{folder}/quarantine",
    )
    lines = read_numbered_lines(logs, f"{folder}/logs/").filter(
        F.col("line_no") > len(export.HEADER)
    )
    return join_lookup(lines, logs, ["path"]).select("file_name", "line_no", "value")


def _create_empty_lake(spark: SparkSession, **layout) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"), **layout)


def _create_lake_with_frames(spark: SparkSession, data_dir: str) -> Lake:
    lake = _create_empty_lake(spark, folder_per_log=False)
    lake.frames.append(read_table(spark, data_dir, "can_frames"))
    return lake


def _create_lake_with_published(spark: SparkSession, data_dir: str) -> Lake:
    lake = _create_empty_lake(spark)
    lake.published.append(read_table(spark, data_dir, "published_metrics"))
    return lake
