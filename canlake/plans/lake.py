"""The data lake's stores for each pipeline stage, and their storage layout."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from canlake import schemas
from canlake.operators.decode import FleetTables
from canlake.operators.downsample import wide_schema
from canlake.sources.served import PublishedStore
from canlake.sources.store import FileStore, FolderStore, Store
from canlake.sources.tables import read_table

# Default signal columns of the wide table; a run can override them.
WIDE_SIGNALS = (
    "engine_speed",
    "engine_load",
    "fuel_rate",
    "ground_speed",
    "coolant_temp",
    "hydraulic_pressure",
    "torque_mode",
    "gear",
    "pto_state",
    "latitude",
    "longitude",
    "fuel_level",
    "gps_time",
    "crop_moisture",
    "header_height",
)


@dataclass(frozen=True)
class Lake:
    """The output stores under one `root` folder.

    Frames are stored as Parquet; the other stores use `table_format`. One folder per log makes individual logs easy
    to retrieve manually, but fleets with millions of short logs should disable `folder_per_log`.
    If `publish_as` (`database.table`) is set, the published store is plain Parquet, registered in the catalog
    under that name.
    """

    spark: SparkSession
    root: str
    table_format: str = "parquet"
    wide_signals: Sequence[str] = WIDE_SIGNALS
    folder_per_log: bool = True
    publish_as: str | None = None

    @cached_property
    def frames(self) -> FileStore:
        """CAN frames with absolute timestamps."""
        store_cls = FolderStore if self.folder_per_log else FileStore
        return store_cls(self.spark, f"{self.root}/frames", schemas.FRAMES)

    @cached_property
    def signals(self) -> FileStore:
        """Decoded signal samples."""
        return FileStore(
            self.spark, f"{self.root}/signals", schemas.SIGNALS, (), self.table_format
        )

    @cached_property
    def wide(self) -> FileStore:
        """The wide table, with one row per file and time bucket."""
        return FileStore(
            self.spark,
            f"{self.root}/wide",
            wide_schema(self.wide_signals),
            (),
            self.table_format,
        )

    @cached_property
    def published(self) -> FileStore:
        """Samples enriched with machine details and local time."""
        partition_cols = ["project_name", "data_year"]
        if self.publish_as:
            database, _, table = self.publish_as.rpartition(".")
            path = f"{self.root}/served"
            return PublishedStore(
                self.spark,
                path,
                schemas.PUBLISHED,
                partition_cols,
                database=database or "default",
                table=table,
            )
        return FileStore(
            self.spark,
            f"{self.root}/published",
            schemas.PUBLISHED,
            partition_cols,
            self.table_format,
        )

    @cached_property
    def failures(self) -> Store:
        """Records of the files that a stage failed to process."""
        return Store(
            self.spark, f"{self.root}/failures", schemas.FAILURES, (), self.table_format
        )

    def obsolete_folders(self) -> list[str]:
        """Return the folders across all stores that readers no longer use."""
        stores = (self.frames, self.signals, self.wide, self.published, self.failures)
        return [folder for store in stores for folder in store.obsolete_folders()]


def read_fleet(spark: SparkSession, data_dir: str) -> FleetTables:
    """Read the logger assignments, bus aliases and signal dictionary from `data_dir`."""
    return FleetTables(
        assignments=read_table(spark, data_dir, "logger_assignments"),
        bus_aliases=read_table(spark, data_dir, "bus_aliases"),
        dictionary=read_table(spark, data_dir, "signal_dictionary"),
    )
