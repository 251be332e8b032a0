"""The nightly job that runs new logs through all four pipeline stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.operators.failures import FAILURE_TYPES
from canlake.operators.machines import filter_assigned_files
from canlake.operators.worklist import semi_join_files, get_pending_logs
from canlake.plans import stages
from canlake.plans.lake import Lake, read_fleet
from canlake.sources.logs import LogFiles, LogTable
from canlake.sources.tables import read_table
from canlake.workspace import checkpoint


def run_nightly(
    lake: Lake,
    data_dir: str,
    data_year: int,
    rate: float = 1,
    batch_size: int = 0,
    logs: LogFiles | LogTable = LogFiles(),
    retry_failed: bool = False,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Extract, decode, downsample and publish the pending logs, and return the outcome for each.

    `data_dir` contains the fleet tables, the time zone polygons and, unless `listing` is given, the file listing.
    At most `batch_size` logs are extracted (0 for no limit). Each later stage incrementally processes changes in its
    upstream store, so a run also completes any interrupted run and propagates redeliveries downstream.
    """
    spark = lake.spark
    rate = stages.validate_wide_rate(lake, rate)
    listing = (
        read_table(spark, data_dir, "file_listing")
        if listing is None
        else checkpoint(listing)
    )
    rings = read_table(spark, data_dir, "tz_rings")
    fleet = read_fleet(spark, data_dir)

    pending_logs = checkpoint(
        filter_assigned_files(get_pending_logs(listing), fleet.assignments)
    )
    stages.extract(
        lake, pending_logs, logs, intake=stages.BatchPolicy(batch_size, retry_failed)
    )
    stages.update_downstream(lake, fleet, rings, data_year, rate, listing, retry_failed)
    return semi_join_files(get_file_outcomes(lake), pending_logs)


def get_file_outcomes(lake: Lake) -> DataFrame:
    """Return each attempted file's row counts in the four stores and the first stage that produced no rows."""
    stores = {
        "frame_rows": lake.frames,
        "signal_rows": lake.signals,
        "wide_rows": lake.wide,
        "published_rows": lake.published,
    }
    counts = lake.failures.read().select("file_name")
    for name, store in stores.items():
        counts = counts.unionByName(
            store.files().withColumnRenamed("rows", name), allowMissingColumns=True
        )
    first_empty_stage = F.coalesce(
        *[F.when(F.col(name) == 0, stage) for name, stage in zip(stores, FAILURE_TYPES)]
    )
    totals = (
        counts.fillna(0)
        .groupBy("file_name")
        .agg(*[F.sum(name).alias(name) for name in stores])
    )
    return totals.withColumn("failure_type", first_empty_stage)
