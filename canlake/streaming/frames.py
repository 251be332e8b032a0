"""Streams that extract, deduplicate and decode frames.

Recordings can arrive weeks late, so none of these streams uses a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canlake.operators.clock import ClockConfig, extract_frames
from canlake.operators.decode import FleetTables, decode_frames
from canlake.schemas import STRING, make_schema
from canlake.sources.listing import list_files_recursive
from canlake.sources.logs import LogFiles
from canlake.sources.store import FileStore, KeyedStore, Load, Store
from canlake.sources.text_files import IN_PROGRESS_SUFFIX
from canlake.streaming.runner import StreamConfig, start
from canlake.workspace import checkpoint_and_count

ARRIVALS_SCHEMA = make_schema(path=STRING)


def start_extraction(
    landing: str,
    arrivals: KeyedStore,
    frames: Store,
    progress: StreamConfig,
    logs: LogFiles = LogFiles(),
    clock: ClockConfig = ClockConfig(),
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Extract and append frames from text logs as they arrive under `landing`. Clock offsets are computed per path.

    Spark's file source skips or fails on some file names, so the stream acts only as a polling trigger. Executors list
    the directory, and each batch of new paths is written to `arrivals` (`ARRIVALS_SCHEMA`, keyed by path) before
    its frames are written.
    """

    def extract_pending_load() -> None:
        load = Load(arrivals.last_load())
        if load.number and not frames.has_finished(str(load.number)):
            lines = logs.lines_of(arrivals.read_load(load))
            frames.append(extract_frames(lines, clock, per_path=True), str(load.number))

    def ingest_new_files(tick: DataFrame, token: str) -> None:
        extract_pending_load()
        landed_files = list_files_recursive(arrivals.spark, [landing]).filter(
            ~F.col("path").endswith(IN_PROGRESS_SUFFIX)
        )
        new_files, count = checkpoint_and_count(
            landed_files.join(arrivals.stored_keys(), "path", "anti")
        )
        batch_size = files_per_batch or max(count, 1)
        for offset in range(0, count, batch_size):
            arrivals.append(
                new_files.orderBy("path").offset(offset).limit(batch_size)
                if count > batch_size
                else new_files
            )
            extract_pending_load()

    ticks = (
        arrivals.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(ticks, ingest_new_files, progress)


def start_decoding(
    frames: DataFrame, fleet: FleetTables, signals: Store, progress: StreamConfig
) -> StreamingQuery:
    """Decode streamed frames and append the samples. The stream-static joins to `fleet` need no state or shuffle."""
    return start(decode_frames(frames, fleet), signals.append, progress)


def start_deduplication(
    frames: DataFrame, distinct_frames: FileStore, progress: StreamConfig
) -> StreamingQuery:
    """Append only the first occurrence of each frame, no matter how late its duplicates arrive.

    Streaming state would have to hold a second copy of every frame ever seen. Instead, each batch is deduplicated
    against the target store, reading only the stored frames for the batch's files and time ranges.
    """

    def append_new_frames(batch: DataFrame, token: str) -> None:
        distinct_frames.append(
            deduplicate_and_flag_new(
                batch, distinct_frames.read_overlapping(batch)
            ).filter("is_new"),
            token,
        )

    return start(frames, append_new_frames, progress)


def deduplicate_and_flag_new(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of both DataFrames, with `is_new` flagging those not in `existing`."""
    combined = incoming.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False))
    )
    return combined.groupBy(incoming.columns).agg(F.bool_and("is_new").alias("is_new"))
