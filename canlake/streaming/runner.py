"""Start streaming queries that write micro-batches to stores with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from canlake.sources.store import KeyedStore
from canlake.workspace import scratch

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    Without a trigger `interval`, such as "1 minute", the query processes all available input and then stops.
    For stateful queries, `state_partitions` sets the number of state store partitions and defaults to the number of
    shuffle partitions. Each partition writes files in every batch, and the count is fixed when the query first starts.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None


def start(
    stream: DataFrame,
    write_fn: Callable[[DataFrame, str], object],
    config: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_fn` with each micro-batch and its idempotency token.

    After a restart, Spark replays the unfinished batch with the same token, and a store skips a token that it has
    already committed. Together, these prevent both data loss and duplicate writes.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch(batch.sparkSession):
            write_fn(batch, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", config.folder).start()


def start_upserts(
    aggregate: DataFrame, store: KeyedStore, config: StreamConfig
) -> StreamingQuery:
    """Run a stateful streaming aggregation and upsert the rows updated by each micro-batch."""

    def upsert_batch(updates: DataFrame, token: str) -> None:
        # Spark saves state only when a batch is computed, so an already committed batch must still be executed.
        if store.has_finished(token):
            updates.write.format("noop").mode("append").save()
        else:
            store.upsert(updates, token)

    # There is no separate setting for state partitions, but a query copies the session config when it starts.
    spark_conf = aggregate.sparkSession.conf
    original_partitions = spark_conf.get(_SHUFFLE_PARTITIONS_CONF)
    spark_conf.set(
        _SHUFFLE_PARTITIONS_CONF, config.state_partitions or original_partitions
    )
    try:
        return start(aggregate, upsert_batch, config, "update")
    finally:
        spark_conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)
