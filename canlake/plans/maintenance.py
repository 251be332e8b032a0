"""Manually triggered jobs that rebuild or repair a store."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canlake.functions.columns import row_hash
from canlake.functions.j1939 import is_whole_second
from canlake.functions.names import last_stamp_of
from canlake.functions.numeric import is_finite
from canlake.functions.payload import scale_to_physical
from canlake.functions.times import SECOND_US
from canlake.operators.clock import ClockConfig, extract_frames
from canlake.operators.decode import FleetTables, decode_frames
from canlake.operators.joins import broadcast_if_small, join_lookup
from canlake.operators.partitions import min_scan_partitions, estimate_num_tasks
from canlake.operators.revisions import diff_definitions, get_dictionary_as_of
from canlake.plans.stages import ordered_samples
from canlake.sources.store import FileStore, Store
from canlake.workspace import checkpoint, checkpoint_and_count, checkpoint_and_aggregate

FILE_KEYS = ("project_name", "data_year", "file_name")
METRIC_KEYS = ("project_name", "data_year", "metric_name")
SCALE_KEYS = ("software_program", "software_version", "metric_name")

# Published values within this absolute tolerance of the recomputed value are not updated.
RESCALE_TOLERANCE = 0.000001

# After a power loss, a machine's clock resets to 1985, the J1939 epoch year.
RESET_YEAR_US = range(
    *(
        int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) * SECOND_US
        for year in (1985, 1986)
    )
)


def backfill_signals(
    lines: DataFrame,
    fleet: FleetTables,
    signals: Store,
    clock: ClockConfig = ClockConfig(),
) -> None:
    """Rebuild the signal store from raw log lines in one pass, without persisting the intermediate frames."""
    signals.overwrite(decode_frames(extract_frames(lines, clock), fleet))


def replace_redelivered(
    lines: DataFrame, frames: FileStore, clock: ClockConfig = ClockConfig()
) -> DataFrame:
    """Extract frames from redelivered logs, upsert them by file, and return each stored file's `outcome`.

    The outcome is `replaced`, `added` or `kept`. If a redelivered log yields no frames, its existing frames are kept.
    """
    existing_files = frames.files().select("file_name", F.lit(True).alias("was_stored"))
    load = frames.replace_files(extract_frames(lines, clock))
    outcome = (
        F.when(F.col("rows").isNull(), "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("added")
    )
    return existing_files.join(frames.files(load), "file_name", "full").select(
        "file_name", outcome.alias("outcome")
    )


def repair_reset_clocks(
    frames: FileStore, clock: ClockConfig = ClockConfig()
) -> DataFrame:
    """Shift files whose clock reset to 1985 to the timestamp in their file name.

    Each file is anchored at its first clock tick, falling back to its first frame. Returns `outcome` and `shift_us`
    per file. The outcome is `repaired`, `kept`, or `unrepairable` if the name has no timestamp after 1985.
    Payloads are not modified, and the repair is idempotent.
    """
    first_tick = F.min(F.when(clock.sent_frame() & is_whole_second(), F.col("ats")))
    anchors = (
        frames.read()
        .groupBy("file_name")
        .agg(F.coalesce(first_tick, F.min("ats")).alias("anchor"))
    )
    name_timestamp_us = last_stamp_of("file_name") * SECOND_US
    is_reset = F.col("anchor").between(RESET_YEAR_US[0], RESET_YEAR_US[-1])
    is_repairable = is_reset & (name_timestamp_us >= RESET_YEAR_US.stop)
    outcomes = anchors.select(
        "file_name",
        F.when(is_repairable, "repaired")
        .when(is_reset, "unrepairable")
        .otherwise("kept")
        .alias("outcome"),
        F.when(is_repairable, name_timestamp_us - F.col("anchor"))
        .otherwise(0)
        .alias("shift_us"),
    )
    outcomes, repairable_count = checkpoint_and_aggregate(
        outcomes, F.count_if(F.col("shift_us") != 0)
    )
    if repairable_count:
        shifts = outcomes.filter(F.col("shift_us") != 0)
        frames_with_shift = join_lookup(
            frames.read_files(shifts), shifts, ["file_name"]
        )
        frames.replace_files(
            frames_with_shift.withColumn("ats", F.try_add("ats", "shift_us"))
        )
    return outcomes


def redecode_changed(
    frames: FileStore | DataFrame,
    signals: FileStore,
    history: DataFrame,
    fleet: FleetTables,
    decoded_at: int | None = None,
) -> DataFrame:
    """Re-decode the files affected by changed signal definitions and return their names.

    `history` is used instead of the fleet's dictionary. The store's metadata tracks the last applied change. If none
    is recorded yet, `decoded_at` must give the as-of time (epoch microseconds) of the dictionary used to decode it.
    """
    decoded_at = signals.notes().get("dictionary_at", decoded_at)
    if decoded_at is None:
        raise ValueError(
            "the signal store does not say with which dictionary it was decoded; state that time"
        )
    latest_us = history.agg(
        F.greatest(F.max(F.unix_micros("changed_at")), F.lit(decoded_at))
    ).first()[0]
    current_dictionary = broadcast_if_small(get_dictionary_as_of(history, latest_us))
    changed_definitions = broadcast_if_small(
        diff_definitions(
            get_dictionary_as_of(history, decoded_at),
            get_dictionary_as_of(history, latest_us),
        )
    )
    frames_df = frames.read() if isinstance(frames, FileStore) else frames
    affected_files = checkpoint(
        decode_frames(frames_df, replace(fleet, dictionary=changed_definitions))
        .select("file_name")
        .distinct()
    )
    if signals.notes().get("dictionary_at") != latest_us:
        samples = ordered_samples(
            frames, replace(fleet, dictionary=current_dictionary), affected_files
        )
        signals.replace_files(samples, cleared=affected_files, dictionary_at=latest_us)
    return affected_files


def compute_frame_checksums(frames: DataFrame) -> DataFrame:
    """Compute the row count, time range and payload byte sum per file, for comparing copies of a frame store."""
    byte_sum = F.expr(" + ".join(f"coalesce(bigint(b{i}), 0)" for i in range(1, 9)))
    return frames.groupBy("file_name").agg(
        F.count("*").alias("frame_rows"),
        F.min("ats").alias("first_ats"),
        F.max("ats").alias("last_ats"),
        F.sum(byte_sum).alias("byte_sum"),
    )


def compact_published(published: Store) -> DataFrame:
    """Deduplicate and rewrite the published table, and return each file's row counts before and after.

    Duplicates match on every column except `ingest_ts`; the latest is kept. Range partitioning bounds the rows per
    task, and a content hash in the key co-locates duplicates while spreading other rows with the same timestamp.
    A single sort both finds duplicates and orders rows by file and time, so a task buffers each row only once.
    """
    original = published.read()
    num_tasks = estimate_num_tasks(published.spark, original.count())
    content_cols = [name for name in original.columns if name != "ingest_ts"]
    range_keys = [*FILE_KEYS, "utc_epoch", "_content"]
    partitioned = original.withColumn(
        "_content", row_hash(original.select(content_cols))
    ).repartitionByRange(num_tasks, *range_keys)
    dedup_window = Window.partitionBy(
        *range_keys, *(name for name in content_cols if name not in range_keys)
    ).orderBy(F.desc("ingest_ts"))
    deduped = partitioned.withColumn("_copy", F.row_number().over(dedup_window)).filter(
        F.col("_copy") == 1
    )
    # Duplicates may differ in the sign of a zero. Adding 0.0 normalizes -0.0 to 0.0, whichever row is kept.
    deduped = deduped.withColumns(
        {
            name: F.col(name) + 0.0
            for name, dtype in original.dtypes
            if dtype == "double"
        }
    )
    with min_scan_partitions(published.spark, num_tasks):
        published.overwrite(
            deduped.select(original.columns).sortWithinPartitions(
                *FILE_KEYS, "utc_epoch"
            )
        )

    counts_before = original.groupBy(*FILE_KEYS).agg(F.count("*").alias("rows_before"))
    counts_after = (
        published.read()
        .groupBy(*FILE_KEYS)
        .agg(
            F.count("*").alias("rows_after"),
            F.min("ingest_ts").alias("oldest_ingest_ts"),
        )
    )
    return counts_before.join(counts_after, list(FILE_KEYS))


def get_scale_corrections(dictionary: DataFrame) -> DataFrame:
    """Return the `factor` and `offset` for each program, version and metric with exactly one distinct finite scale."""
    scale = F.struct(
        F.col("scale_factor").alias("factor"), F.col("scale_offset").alias("offset")
    )
    return (
        dictionary.filter(is_finite("scale_factor") & is_finite("scale_offset"))
        .groupBy(
            "software_program",
            "software_version",
            F.col("common_signal_name").alias("metric_name"),
        )
        .agg(F.min(scale).alias("least"), F.max(scale).alias("greatest"))
        .filter(F.col("least") == F.col("greatest"))
        .select(*SCALE_KEYS, "least.*")
    )


def rescale_published(published: FileStore, dictionary: DataFrame) -> DataFrame:
    """Recompute published values that do not match the dictionary's scale, and return counts per metric.

    An initial column-pruned scan finds the files with stale values, and only those are rewritten. A store that
    only supports a full overwrite is scanned once for the rewrite.
    """
    value = F.col("metric_value")
    expected = scale_to_physical("metric_value_raw", "factor", "offset")
    is_within_tolerance = F.coalesce(
        is_finite(value) & (F.abs(value - expected) <= RESCALE_TOLERANCE), F.lit(False)
    )
    is_stale = F.coalesce(
        is_finite("metric_value_raw") & expected.isNotNull() & ~is_within_tolerance,
        F.lit(False),
    )

    def with_scale(df: DataFrame) -> DataFrame:
        return df.join(get_scale_corrections(dictionary), list(SCALE_KEYS), "left")

    stale_rows = with_scale(published.read()).filter(is_stale)
    update_counts, stale_group_count = checkpoint_and_count(
        stale_rows.groupBy(*METRIC_KEYS, "file_name").count()
    )
    corrected = F.when(is_stale & F.col("file_name").isNotNull(), expected).otherwise(
        value
    )
    if stale_group_count and published.has_plain_readers:
        published.overwrite(
            with_scale(published.read()).withColumn("metric_value", corrected)
        )
    elif stale_group_count:
        published.replace_files(
            with_scale(published.read_files(update_counts)).withColumn(
                "metric_value", corrected
            )
        )

    stored_rows = published.read().select(
        *METRIC_KEYS, "metric_value", F.lit(0).alias("count")
    )
    return (
        stored_rows.unionByName(update_counts, allowMissingColumns=True)
        .groupBy(*METRIC_KEYS)
        .agg(
            F.count_if(F.col("count") == 0).alias("total_rows"),
            F.sum("count").alias("updated_rows"),
            F.sum(F.when(is_finite(value), value)).alias("value_sum"),
        )
    )
