"""J1939 diagnostic trouble codes: active episodes, freeze frames and fault rates per machine build."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.analytics.transport import SENDER_KEYS, multi_packet_messages
from canlake.functions.numeric import all_of, floor_div
from canlake.functions.payload import big_endian, extract_byte
from canlake.functions.times import SECOND_US, epoch_second
from canlake.operators.joins import prefilter_by_key_hash
from canlake.operators.machines import with_machine
from canlake.operators.partitions import aggregate_in_bounded_partitions
from canlake.operators.points import SERIES_KEYS, filter_valid_samples
from canlake.operators.series import SeriesSpec
from canlake.schemas import PAYLOAD_BYTES
from canlake.workspace import checkpoint, materialize

# PGN of the DM1 message, which lists a controller's active codes, and the sentinel SPNs that mean "no code".
ACTIVE_CODES_PGN = 0xFECA
NO_CODE_SPNS = (0, 524287)
# A report is two lamp status bytes followed by four bytes per code. An occurrence count of 127 means "not available".
LAMP_BYTES, CODE_BYTES = 2, 4
OCCURRENCE_COUNT_UNAVAILABLE = 127
# Wider time buckets replicate fewer samples into the next bucket, but join each sample to more out-of-range episodes.
LEAD_WINDOWS_PER_BUCKET = 4

CODE_KEYS = (*SENDER_KEYS, "spn", "fmi")
EPISODE_KEYS = (*CODE_KEYS, "active_ats")
BUILD_KEYS = ("machine_model", "machine_build_version")


def fault_reports(frames: DataFrame) -> DataFrame:
    """Return one row per sender and timestamp with the distinct `codes` (`spn`, `fmi`, `count`) reported."""
    byte_cols = PAYLOAD_BYTES[: LAMP_BYTES + CODE_BYTES]
    is_report = (F.col("pgn") == f"0x{ACTIVE_CODES_PGN:X}") & all_of(
        F.col(name).between(0, 255) for name in byte_cols
    )
    single_frame = frames.filter(is_report & F.col("ats").isNotNull())
    single_frame = single_frame.select(
        *SENDER_KEYS, "ats", big_endian(byte_cols[LAMP_BYTES:]).alias("slot")
    )

    multi_packet = (
        multi_packet_messages(frames)
        .filter(F.col("target_pgn") == ACTIVE_CODES_PGN)
        .dropna(subset="payload_hex")
    )
    hex_codes = F.regexp_extract_all(
        F.substr("payload_hex", F.lit(2 * LAMP_BYTES + 1)),
        F.lit("." * 2 * CODE_BYTES),
        0,
    )
    multi_packet = multi_packet.select(
        *SENDER_KEYS, "ats", F.explode_outer(hex_codes).alias("slot")
    )
    multi_packet = multi_packet.withColumn(
        "slot", F.conv("slot", 16, 10).cast("bigint")
    )
    return (
        single_frame.union(multi_packet)
        .groupBy(*SENDER_KEYS, "ats")
        .agg(F.collect_set(_decode_fault_code(F.col("slot"))).alias("codes"))
    )


def fault_episodes(frames: DataFrame) -> DataFrame:
    """Return one row per run of consecutive reports in which a sender lists a code as active.

    `cleared_ats` is the time of the first report without the code, and `occurrences` is the maximum reported count.
    """
    reports = SeriesSpec(SENDER_KEYS).with_previous(
        materialize(fault_reports(frames), "reports")
    )

    def get_code_ids(codes: str) -> Column:
        return F.transform(codes, lambda code: code.dropFields("count"))

    def to_active_event(code: Column) -> Column:
        was_active = F.array_contains("before", code.dropFields("count")).eqNullSafe(
            True
        )
        return code.withField("listed", F.lit(True)).withField("begins", ~was_active)

    def to_cleared_event(code_id: Column) -> Column:
        code = code_id.withField("count", F.lit(OCCURRENCE_COUNT_UNAVAILABLE))
        return code.withField("listed", F.lit(False)).withField("begins", F.lit(False))

    cleared = F.coalesce(
        F.transform(F.array_except("before", get_code_ids("codes")), to_cleared_event),
        F.array(),
    )
    events = reports.withColumn("before", get_code_ids("previous.codes"))
    events = events.select(
        *SENDER_KEYS,
        "ats",
        F.inline(F.concat(F.transform("codes", to_active_event), cleared)),
    )
    events = events.groupBy(*CODE_KEYS, "ats", "listed", "begins").agg(
        F.max(F.nullif("count", F.lit(OCCURRENCE_COUNT_UNAVAILABLE))).alias("count")
    )
    return (
        SeriesSpec(CODE_KEYS)
        .with_running(events, F.max, active_ats=F.when(F.col("begins"), F.col("ats")))
        .groupBy(*EPISODE_KEYS)
        .agg(
            F.max(F.when(F.col("listed"), F.col("ats"))).alias("last_seen_ats"),
            F.max(F.when(~F.col("listed"), F.col("ats"))).alias("cleared_ats"),
            F.count_if("listed").alias("reports"),
            F.max("count").alias("occurrences"),
        )
    )


def freeze_frames(
    episodes: DataFrame, samples: DataFrame, lead_us: int = 5 * SECOND_US
) -> DataFrame:
    """Return each signal's latest, min and max value in the `lead_us` window ending at each episode's start.

    Samples are joined to episodes by time bucket. Samples near the end of a bucket are replicated into the next,
    so each window is handled by one task and the joined rows are never shuffled. An episode without matching
    samples yields one row with null signal columns.
    """
    episodes = checkpoint(episodes.select(*EPISODE_KEYS))
    join_keys = ["file_name", "cell"]
    bucket_us = LEAD_WINDOWS_PER_BUCKET * lead_us
    onsets = episodes.withColumn("cell", floor_div("active_ats", bucket_us))
    bucket = floor_div("ats", bucket_us)
    is_near_end = F.pmod("ats", F.lit(bucket_us)) > bucket_us - lead_us
    buckets = F.explode(F.sequence(bucket, bucket + is_near_end.cast("int"))).alias(
        "cell"
    )
    candidates = prefilter_by_key_hash(
        filter_valid_samples(samples).select(*SERIES_KEYS, "ats", "value", buckets),
        onsets,
        join_keys,
    )

    def deduplicate_samples(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEYS, "cell", "ats").agg(
            F.max("value").alias("value")
        )

    window_stats = (
        aggregate_in_bounded_partitions(candidates, join_keys, deduplicate_samples)
        .join(onsets.hint("shuffle_hash"), join_keys)
        .withColumn("age_us", F.col("active_ats") - F.col("ats"))
        .filter(F.col("age_us").between(0, lead_us - 1))
        .groupBy(*EPISODE_KEYS, "cell", "common_signal_name")
        .agg(
            F.min_by("value", "age_us").alias("onset_value"),
            F.min("age_us").alias("age_us"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return episodes.join(window_stats.drop("cell"), list(EPISODE_KEYS), "left")


def fault_rates(
    episodes: DataFrame, frames: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute episodes per logged hour and the number of affected machines per model, build and code.

    For each file and code, only the bus with the most episodes counts, to avoid double counting gateway copies.
    """
    logged_seconds = frames.dropna(subset="ats").groupBy("file_name")
    logged_seconds = logged_seconds.agg(
        F.count_distinct(epoch_second("ats")).alias("seconds")
    )
    recordings = with_machine(logged_seconds, assignments).withColumn(
        "build", F.struct(*BUILD_KEYS)
    )
    recordings = checkpoint(
        recordings.select("file_name", "seconds", "machine_vin", "build").distinct()
    )
    build_totals = recordings.groupBy("build").agg(
        F.count_distinct("machine_vin").alias("machines"),
        F.sum("seconds").alias("logged_seconds"),
    )
    fault_keys = ["sa", "spn", "fmi"]
    per_file = (
        episodes.groupBy(*CODE_KEYS)
        .count()
        .groupBy("file_name", *fault_keys)
        .agg(F.max("count").alias("count"))
    )
    return (
        per_file.join(recordings, "file_name")
        .groupBy("build", *fault_keys)
        .agg(
            F.sum("count").alias("episodes"),
            F.count_distinct("machine_vin").alias("affected_machines"),
        )
        .join(build_totals, "build")
        .select(
            "build.*",
            *fault_keys,
            "episodes",
            "affected_machines",
            "machines",
            "logged_seconds",
        )
        .withColumn(
            "episodes_per_hour", 3600 * F.col("episodes") / F.col("logged_seconds")
        )
    )


def _decode_fault_code(packed_code: Column) -> Column:
    """Decode a four-byte trouble code into a (`spn`, `fmi`, `count`) struct, or null for a "no code" sentinel."""
    spn_low, spn_mid, spn_fmi_byte, count_byte = (
        extract_byte(packed_code, index) for index in (3, 2, 1, 0)
    )
    spn = (
        spn_low
        + F.shiftleft(spn_mid, 8)
        + F.shiftleft(F.shiftright(spn_fmi_byte, 5), 16)
    )
    fields = {"spn": spn, "fmi": spn_fmi_byte % 32, "count": count_byte % 128}
    return F.when(
        ~spn.isin(*NO_CODE_SPNS),
        F.struct(*(value.cast("int").alias(name) for name, value in fields.items())),
    )
