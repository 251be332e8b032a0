"""Transform signal samples into the long-format metrics table that analysts query."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.times import known_zone, to_local_time
from canlake.operators.joins import join_lookup
from canlake.operators.machines import with_machine
from canlake.operators.zones import resolve_file_time_zones
from canlake.schemas import PUBLISHED

# Maps sample and assignment columns to their published names.
_PUBLISHED_NAMES = {
    "ats": "utc_epoch",
    "tz": "local_tz",
    "mac_address": "logger_mac_address",
    "common_signal_name": "metric_name",
    "value": "metric_value",
    "sa": "source_address",
    "da": "destination_address",
    "native_bus": "bus_number",
    "alias": "bus_alias",
}


def to_published_schema(
    enriched_df: DataFrame,
    data_year: int,
    ingest_ts: datetime | None = None,
    known_tz_col: str | None = None,
) -> DataFrame:
    """Convert samples enriched with machine details and `tz` to the published schema; `ingest_ts` defaults to now.

    `known_tz_col` optionally names a column with the precomputed `known_zone` of `tz`, to skip per-row validation.
    """
    derived_cols = {
        "data_year": F.lit(data_year).cast("int"),
        "utc_ts": F.timestamp_micros("ats"),
        "local_ts": to_local_time(
            "ats", known_tz_col or "tz", is_known=bool(known_tz_col)
        ),
        "metric_value_raw": F.col("raw_value").cast("double"),
        "ingest_ts": F.lit(ingest_ts or datetime.now(UTC)),
    }
    return (
        enriched_df.withColumns(derived_cols)
        .withColumnsRenamed(_PUBLISHED_NAMES)
        .select(PUBLISHED.names)
    )


def published_metrics(
    samples: DataFrame,
    assignments: DataFrame,
    rings: DataFrame,
    data_year: int,
    ingest_ts: datetime | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Enrich the timestamped samples of complete files with machine details, UTC time and the file's local time.

    If the source `files` are given, the machine is looked up once per file instead of once per sample.
    """
    time_zones = resolve_file_time_zones(samples, rings).withColumn(
        "known_tz", known_zone("tz")
    )
    timestamped_df = samples.filter(F.col("ats").isNotNull())
    if files is None:
        enriched_df = with_machine(
            join_lookup(timestamped_df, time_zones, ["file_name"], "left"), assignments
        )
    else:
        file_metadata = with_machine(
            files.select("file_name").distinct(), assignments
        ).join(time_zones, "file_name", "left")
        enriched_df = join_lookup(timestamped_df, file_metadata, ["file_name"])
    return to_published_schema(enriched_df, data_year, ingest_ts, "known_tz")
