"""File ingestion audits for machine assignments, backlog, failures, and missing or duplicate logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.names import (
    LOGGER_PATTERN,
    STAMP_PATTERN,
    first_stamp_of,
    logger_of,
)
from canlake.operators import failures
from canlake.operators.joins import join_lookup
from canlake.operators.machines import join_valid_at, with_logger_and_start
from canlake.operators.series import SeriesSpec
from canlake.operators.worklist import (
    EXTRACTED,
    LOG_SUFFIX,
    PARSED,
    RAW,
    filter_by_suffix,
    get_stage_entries,
    with_file_name,
)
from canlake.workspace import checkpoint

PUBLISHED = "published"
LATER_STAGES = (EXTRACTED, PARSED, PUBLISHED)

DAY_SECONDS = 86_400
LINES_PER_BLOCK = 1 << 16


def assignment_audit(listing: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count the matching assignments and machines for each raw log and classify the result as a `status`."""
    logs = with_logger_and_start(
        filter_by_suffix(get_stage_entries(listing, RAW), LOG_SUFFIX).select(
            "path", "file_name"
        )
    )
    known_loggers = assignments.select(
        F.col("mac_address").alias("mac"), F.lit(True).alias("is_known")
    ).distinct()
    status = (
        F.when(F.col("matches") == 1, "ok")
        .when(F.col("machines") > 1, "ambiguous")
        .when(F.col("matches") > 1, "repeated")
        .when(F.col("mac") == "", "no_logger")
        .when(F.col("log_ts") == 0, "no_start")
        .when(F.col("is_known").isNull(), "unknown_logger")
        .otherwise("unassigned")
    )
    return (
        join_valid_at(logs, assignments, how="left")
        .groupBy(logs.columns)
        .agg(
            F.count("mac_address").alias("matches"),
            F.count_distinct("machine_vin").alias("machines"),
        )
        .join(known_loggers, "mac", "left")
        .select("path", "file_name", "matches", "machines", status.alias("status"))
    )


def stages_reached(listing: DataFrame, published: DataFrame) -> DataFrame:
    """Return one row per `file_name` with a presence flag for each stage downstream of raw."""
    listed = with_file_name(
        listing.filter(F.col("stage").isin(EXTRACTED, PARSED))
    ).select("file_name", "stage")
    file_stages = listed.union(published.select("file_name", F.lit(PUBLISHED)))
    flags = [F.bool_or(F.col("stage") == stage).alias(stage) for stage in LATER_STAGES]
    return file_stages.groupBy("file_name").agg(*flags)


def stage_backlog(listing: DataFrame, published: DataFrame) -> DataFrame:
    """Count the raw logs that reached each stage per project and year, with the backlog's size and oldest arrival."""
    logs = (
        filter_by_suffix(get_stage_entries(listing, RAW), LOG_SUFFIX)
        .groupBy("project_name", "data_year", "file_name")
        .agg(F.max("size").alias("size"), F.min("modified_at").alias("arrived_at"))
    )
    is_pending = ~F.col(EXTRACTED)
    return (
        logs.join(stages_reached(listing, published), "file_name", "left")
        .fillna(False)
        .groupBy("project_name", "data_year")
        .agg(
            F.count("*").alias("raw_files"),
            *[F.count_if(stage).alias(f"{stage}_files") for stage in LATER_STAGES],
            F.sum(F.when(is_pending, F.col("size")).otherwise(0)).alias(
                "waiting_bytes"
            ),
            F.min(F.when(is_pending, F.col("arrived_at"))).alias("oldest_waiting"),
        )
    )


def unresolved_failures(
    ledger: DataFrame, listing: DataFrame, published: DataFrame
) -> DataFrame:
    """Return the recorded failures to retry: those whose file is still missing from the stage that failed."""
    failure_type = F.col("failure_type")
    is_resolved = (
        F.when(failure_type == failures.EXTRACT, F.col(EXTRACTED))
        .when(failure_type == failures.PARSE, F.col(PARSED))
        .when(failure_type == failures.PUBLISH, F.col(PUBLISHED))
    )
    attempts = ledger.groupBy("file_name", "failure_type").agg(
        F.count_distinct("ingest_ts").alias("attempts"),
        F.min("ingest_ts").alias("first_attempt"),
        F.max("ingest_ts").alias("last_attempt"),
    )
    attempts_with_stages = attempts.join(
        stages_reached(listing, published), "file_name", "left"
    )
    return attempts_with_stages.filter(~is_resolved.eqNullSafe(True)).select(
        attempts.columns
    )


def missing_logs(listing: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Return the logs that follow a gap in their logger's file counter, with the number of missing files.

    A counter decrease is treated as a restart. Jumps between logs more than `max_gap_seconds` apart are
    inconclusive and ignored.
    """
    file_name_pattern = rf"\A{LOGGER_PATTERN}{STAMP_PATTERN}_(\d{{5}})_can\.asc\z"
    logs = (
        get_stage_entries(listing, RAW)
        .select("file_name")
        .distinct()
        .select(
            "file_name",
            logger_of("file_name").alias("mac"),
            first_stamp_of("file_name").alias("start"),
            F.regexp_extract("file_name", file_name_pattern, 2)
            .try_cast("int")
            .alias("counter"),
        )
        .filter(F.col("start").isNotNull() & F.col("counter").isNotNull())
    )
    by_logger = SeriesSpec(
        ["mac"], "start", ["counter", "file_name"], max(DAY_SECONDS, max_gap_seconds)
    )
    return (
        by_logger.with_neighbours(logs, max_gap_seconds)
        .select(
            "file_name",
            "mac",
            F.col("previous.file_name").alias("previous_file"),
            (F.col("counter") - F.col("previous.counter") - 1).alias("missing_files"),
        )
        .filter(F.col("missing_files") > 0)
    )


def duplicate_logs(lines: DataFrame) -> DataFrame:
    """Find logs with identical lines in the same order, returning each path with the first path in its group.

    An order-independent checksum rules out nearly all logs without shuffling lines. Only the remaining
    candidates are numbered line by line and compared using 240 bits of SHA-256 over position and text.
    """
    line_count = F.count("*").alias("line_count")
    unordered_checksums = lines.groupBy("path").agg(
        line_count, F.bit_xor(F.xxhash64("value")).alias("checksum")
    )
    candidate_lines = join_lookup(
        lines,
        _filter_duplicate_checksums(unordered_checksums).select("path"),
        ["path"],
        "semi",
    )

    by_path = SeriesSpec(["path"], "line_no", block_width=LINES_PER_BLOCK)
    digest = F.sha2(F.concat_ws(":", "position", "value"), 256)
    digest_words = [
        F.conv(F.substring("digest", 1 + 15 * word, 15), 16, 10).cast("bigint")
        for word in range(4)
    ]
    ordered_checksums = (
        by_path.with_running(candidate_lines, F.sum, position=F.lit(1))
        .withColumn("digest", digest)
        .groupBy("path")
        .agg(line_count, F.array(*map(F.bit_xor, digest_words)).alias("checksum"))
    )
    return _filter_duplicate_checksums(checkpoint(ordered_checksums)).select(
        "path", "original_path", "copies", "line_count"
    )


def _filter_duplicate_checksums(logs: DataFrame) -> DataFrame:
    content_keys = ["line_count", "checksum"]
    groups = logs.groupBy(content_keys).agg(
        F.min("path").alias("original_path"), F.count("*").alias("copies")
    )
    return logs.join(groups.filter(F.col("copies") > 1), content_keys)
