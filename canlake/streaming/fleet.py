"""Streams that maintain small summary tables: the file ledger, machine state and work sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canlake.analytics.fleet import valid_measurements, finite_metric_value
from canlake.functions.numeric import floor_div
from canlake.functions.times import SECOND_US
from canlake.operators.worklist import RAW, STAGES, with_file_name, drop_marker_files
from canlake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, make_schema
from canlake.sources.store import KeyedStore
from canlake.streaming.runner import StreamConfig, start, start_upserts
from canlake.workspace import checkpoint

FILE_LEDGER_SCHEMA = make_schema(
    file_name=STRING,
    raw_at=TIMESTAMP,
    extracted_at=TIMESTAMP,
    parsed_at=TIMESTAMP,
    raw_copies=BIGINT,
    furthest_stage=STRING,
)
MACHINE_STATE_SCHEMA = make_schema(
    machine_vin=STRING,
    metric_name=STRING,
    utc_epoch=BIGINT,
    metric_value=DOUBLE,
    file_name=STRING,
)
SESSIONS_SCHEMA = make_schema(
    machine_vin=STRING,
    start_epoch=BIGINT,
    end_epoch=BIGINT,
    sample_rows=BIGINT,
    top_speed=DOUBLE,
)

SESSION_GAP_US = 300 * SECOND_US


def start_file_ledger(
    listing: DataFrame, ledger: KeyedStore, progress: StreamConfig
) -> StreamingQuery:
    """Track when each file first reached each stage. `ledger` uses `FILE_LEDGER_SCHEMA`, keyed by file name."""
    stage = F.col("stage")
    furthest_stage = F.coalesce(
        *[F.when(F.col(f"{name}_at").isNotNull(), name) for name in reversed(STAGES)]
    )
    ledger_entries = (
        drop_marker_files(with_file_name(listing.filter(stage.isin(*STAGES))))
        .groupBy("file_name")
        .agg(
            *[
                F.min(F.when(stage == name, F.col("modified_at"))).alias(f"{name}_at")
                for name in STAGES
            ],
            F.count_if(stage == RAW).alias("raw_copies"),
        )
        .withColumn("furthest_stage", furthest_stage)
    )
    return start_upserts(ledger_entries, ledger, progress)


def start_machine_state(
    published: DataFrame, state: KeyedStore, progress: StreamConfig
) -> StreamingQuery:
    """Track the latest value by event time. `state` uses `MACHINE_STATE_SCHEMA`, keyed by machine and metric."""
    latest_values = (
        valid_measurements(published)
        .groupBy("machine_vin", "metric_name")
        .agg(F.max(F.struct("utc_epoch", "metric_value", "file_name")).alias("latest"))
        .select("machine_vin", "metric_name", "latest.*")
    )
    return start_upserts(latest_values, state, progress)


def start_sessions(
    published: DataFrame,
    sessions: KeyedStore,
    progress: StreamConfig,
    max_gap_us: int = SESSION_GAP_US,
) -> StreamingQuery:
    """Sessionize each machine's activity, ending a session at any gap longer than `max_gap_us`.

    `sessions` uses `SESSIONS_SCHEMA` and is keyed by machine only. Each batch rewrites all sessions of the machines
    it contains, so sessions bridged by a late row are replaced by the merged session.
    """

    def upsert_sessions(batch: DataFrame, token: str) -> None:
        # A time bucket is too short to contain a session gap, so pre-aggregate each one before the per-machine sort.
        buckets = checkpoint(
            _aggregate_sessions(
                batch.withColumn("group", floor_div("start_epoch", max_gap_us))
            )
        )
        sessions.upsert(
            _merge_sessions(
                buckets.unionByName(sessions.read_keys(buckets)), max_gap_us
            ),
            token,
        )

    point_intervals = published.select(
        "machine_vin",
        F.col("utc_epoch").alias("start_epoch"),
        F.col("utc_epoch").alias("end_epoch"),
        F.lit(1).alias("sample_rows"),
        finite_metric_value("ground_speed").alias("top_speed"),
    )
    return start(point_intervals, upsert_sessions, progress)


def _merge_sessions(intervals: DataFrame, max_gap_us: int) -> DataFrame:
    machine_window = Window.partitionBy("machine_vin").orderBy("start_epoch")
    max_prior_end = F.max("end_epoch").over(
        machine_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.try_subtract("start_epoch", max_prior_end) <= max_gap_us
    session_start = F.when(is_same_session, None).otherwise(F.col("start_epoch"))
    return _aggregate_sessions(
        intervals.withColumn("group", F.max(session_start).over(machine_window))
    )


def _aggregate_sessions(intervals: DataFrame) -> DataFrame:
    return (
        intervals.groupBy("machine_vin", "group")
        .agg(
            F.min("start_epoch").alias("start_epoch"),
            F.max("end_epoch").alias("end_epoch"),
            F.sum("sample_rows").alias("sample_rows"),
            F.max("top_speed").alias("top_speed"),
        )
        .drop("group")
    )
