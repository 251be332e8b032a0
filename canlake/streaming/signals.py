"""Structured Streaming jobs over signal samples.

Late-arriving samples must be able to update any earlier result, so job state grows with the data. State is
persisted in stores indexed by file and time, and each micro-batch reads only the state that it overlaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canlake.functions.numeric import trunc_div
from canlake.functions.times import SECOND_US
from canlake.operators.downsample import (
    SIGNAL_KEYS,
    merge_partial_aggregates,
    reduce_tallies,
    tally_values,
)
from canlake.operators.points import (
    COORDINATES,
    is_valid_coordinate,
    is_signal,
    filter_valid_samples,
)
from canlake.schemas import BIGINT, DOUBLE, STRING, make_schema
from canlake.sources.store import FileStore, KeyedStore, Store
from canlake.streaming.frames import deduplicate_and_flag_new
from canlake.streaming.runner import StreamConfig, start
from canlake.workspace import checkpoint

SECOND_KEYS = ("epoch_second", "file_name")

_PER_SECOND_KEY_FIELDS = {**dict.fromkeys(SIGNAL_KEYS, STRING), "epoch_second": BIGINT}
PER_SECOND_VALUES_SCHEMA = make_schema(**_PER_SECOND_KEY_FIELDS, value=DOUBLE)
PARTIAL_AGGREGATES_SCHEMA = make_schema(
    **_PER_SECOND_KEY_FIELDS, ats=BIGINT, value=DOUBLE, weight=BIGINT
)
PARTIAL_POSITIONS_SCHEMA = make_schema(
    file_name=STRING, ats=BIGINT, common_signal_name=STRING, value=DOUBLE
)
POSITIONS_SCHEMA = make_schema(
    file_name=STRING, ats=BIGINT, latitude=DOUBLE, longitude=DOUBLE
)


def start_downsampling(
    samples: DataFrame, tallies: FileStore, seconds: KeyedStore, progress: StreamConfig
) -> StreamingQuery:
    """Start a query that downsamples each signal to one value per second using its aggregation mode.

    `tallies` (`PARTIAL_AGGREGATES_SCHEMA`) holds the state, and `seconds` (`PER_SECOND_VALUES_SCHEMA`, keyed by
    `SECOND_KEYS`) is the sink. Each micro-batch upserts all signals for every second that it affects.
    """

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        load = tallies.append(tally_values(batch_df, "epoch_second"), batch_token)
        batch_keys = tallies.read_load(load).select(*SECOND_KEYS)
        partials = tallies.read_overlapping(batch_keys).join(
            batch_keys.distinct(), batch_keys.columns, "semi"
        )
        merged = merge_partial_aggregates(
            partials.repartition("epoch_second", *SIGNAL_KEYS), "epoch_second"
        )
        seconds.upsert(reduce_tallies(merged, "epoch_second"), batch_token)

    timestamped = samples.filter(F.col("ats").isNotNull())
    projected = timestamped.select(
        *SIGNAL_KEYS, "ats", "value", trunc_div("ats", SECOND_US).alias("epoch_second")
    )
    return start(projected, process_batch, progress)


def start_pairing(
    samples: DataFrame, halves: FileStore, positions: Store, progress: StreamConfig
) -> StreamingQuery:
    """Start a query that appends a position once both coordinates have arrived, even in different micro-batches.

    `halves` (`PARTIAL_POSITIONS_SCHEMA`) holds the state, and `positions` (`POSITIONS_SCHEMA`) is the sink.
    """

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        coords = checkpoint(
            deduplicate_and_flag_new(batch_df, halves.read_overlapping(batch_df))
        )
        latitudes, longitudes = (
            coords.filter(is_signal(name)).selectExpr(
                "file_name", "ats", f"value AS {name}", f"is_new AS new_{name}"
            )
            for name in COORDINATES
        )
        # Write positions first: if the job fails between the writes, the retry still sees its coordinates as new.
        positions.append(
            latitudes.join(longitudes, ["file_name", "ats"]).filter(
                "new_latitude OR new_longitude"
            ),
            batch_token,
        )
        halves.append(coords.filter("is_new"), batch_token)

    return start(
        filter_valid_samples(samples.filter(is_valid_coordinate())).select(
            PARTIAL_POSITIONS_SCHEMA.names
        ),
        process_batch,
        progress,
    )
