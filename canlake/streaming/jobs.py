"""Streaming job definitions. Each job keeps its stores in its own directory."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from canlake.operators.decode import FleetTables
from canlake.schemas import FRAMES, LISTING, PUBLISHED, SIGNALS
from canlake.sources.logs import LogFiles
from canlake.sources.store import FileStore, KeyedStore, Store
from canlake.sources.tables import stream_table
from canlake.streaming import fleet, frames, signals
from canlake.streaming.runner import StreamConfig


@dataclass(frozen=True)
class StreamJob:
    """A job that streams files from a landing directory and writes its output to the `result` store."""

    folder: str
    follow: Callable[..., StreamingQuery]
    result: Store

    def start(
        self,
        landing: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Stream the files under `landing`, resuming from the last checkpoint. See `StreamConfig` for the options."""
        config = StreamConfig(f"{self.folder}/progress", interval, state_partitions)
        return self.follow(landing, progress=config, files_per_batch=files_per_batch)


def extraction(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> StreamJob:
    """Create a job that extracts frames with absolute timestamps from text logs."""
    store = FileStore(spark, f"{folder}/frames", FRAMES)
    arrivals = KeyedStore(
        spark, f"{folder}/arrivals", frames.ARRIVALS_SCHEMA, keys=["path"]
    )
    start_stream = partial(
        frames.start_extraction,
        arrivals=arrivals,
        frames=store,
        logs=LogFiles(line_end=line_end),
    )
    return StreamJob(folder, start_stream, store)


def deduplication(spark: SparkSession, folder: str) -> StreamJob:
    """Create a job that deduplicates frames."""
    store = FileStore(spark, f"{folder}/frames", FRAMES, time="ats")
    start_query = partial(frames.start_deduplication, distinct_frames=store)
    return _create_table_job(folder, FRAMES, start_query, store)


def decoding(spark: SparkSession, folder: str, tables: FleetTables) -> StreamJob:
    """Create a job that decodes frames into signal samples."""
    store = FileStore(spark, f"{folder}/signals", SIGNALS)
    start_query = partial(frames.start_decoding, fleet=tables, signals=store)
    return _create_table_job(folder, FRAMES, start_query, store)


def downsampling(spark: SparkSession, folder: str) -> StreamJob:
    """Create a job that downsamples each signal to one value per second."""
    partial_aggregates = FileStore(
        spark,
        f"{folder}/tallies",
        signals.PARTIAL_AGGREGATES_SCHEMA,
        time="epoch_second",
    )
    per_second_values = KeyedStore(
        spark,
        f"{folder}/seconds",
        signals.PER_SECOND_VALUES_SCHEMA,
        keys=signals.SECOND_KEYS,
    )
    start_query = partial(
        signals.start_downsampling,
        tallies=partial_aggregates,
        seconds=per_second_values,
    )
    return _create_table_job(folder, SIGNALS, start_query, per_second_values)


def pairing(spark: SparkSession, folder: str) -> StreamJob:
    """Create a job that pairs signal samples into positions."""
    partial_positions = FileStore(
        spark, f"{folder}/halves", signals.PARTIAL_POSITIONS_SCHEMA, time="ats"
    )
    positions = Store(spark, f"{folder}/positions", signals.POSITIONS_SCHEMA)
    start_query = partial(
        signals.start_pairing, halves=partial_positions, positions=positions
    )
    return _create_table_job(folder, SIGNALS, start_query, positions)


def file_ledger(spark: SparkSession, folder: str) -> StreamJob:
    """Create a job that tracks each file's pipeline stage from listing entries."""
    ledger = KeyedStore(
        spark, f"{folder}/ledger", fleet.FILE_LEDGER_SCHEMA, keys=["file_name"]
    )
    start_query = partial(fleet.start_file_ledger, ledger=ledger)
    return _create_table_job(folder, LISTING, start_query, ledger)


def machine_state(spark: SparkSession, folder: str) -> StreamJob:
    """Create a job that tracks the latest value per machine and metric from published rows."""
    state = KeyedStore(
        spark,
        f"{folder}/state",
        fleet.MACHINE_STATE_SCHEMA,
        keys=["machine_vin", "metric_name"],
    )
    start_query = partial(fleet.start_machine_state, state=state)
    return _create_table_job(folder, PUBLISHED, start_query, state)


def work_sessions(spark: SparkSession, folder: str) -> StreamJob:
    """Create a job that groups published rows into work sessions per machine."""
    sessions = KeyedStore(
        spark, f"{folder}/sessions", fleet.SESSIONS_SCHEMA, keys=["machine_vin"]
    )
    start_query = partial(fleet.start_sessions, sessions=sessions)
    return _create_table_job(folder, PUBLISHED, start_query, sessions)


def _create_table_job(
    folder: str,
    schema: StructType,
    start_query: Callable[..., StreamingQuery],
    sink: Store,
) -> StreamJob:
    def start_stream(
        landing: str, progress: StreamConfig, files_per_batch: int | None
    ) -> StreamingQuery:
        return start_query(
            stream_table(sink.spark, landing, schema, files_per_batch),
            progress=progress,
        )

    return StreamJob(folder, start_stream, sink)
