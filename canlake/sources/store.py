"""Crash-safe tables that jobs write to incrementally.

Every write is a numbered load: a regular Spark output in its own directory, which becomes visible only after
it is committed to a snapshot.

    <path>/_loads/load_no=7/project_name=grain/data_year=2024/part-....parquet
    <path>/_snapshots/14.json

Partial output is therefore never read, replacements are atomic, and nothing is ever deleted. Superseded and
uncommitted loads remain until the lake owner removes them; `obsolete_folders` lists them. The underscore prefix
stops a plain Parquet reader from reading every load as one table; use `served.PublishedStore` for such readers.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from canlake.functions.columns import quoted
from canlake.functions.numeric import LEAST_BIGINT
from canlake.operators.joins import join_lookup, make_values_filter
from canlake.schemas import BIGINT, BOOLEAN, INT, LOAD_COLUMN, make_schema
from canlake.sources.folders import limit_listing_parallelism, write_partitioned_parquet
from canlake.sources.snapshots import Snapshots
from canlake.sources.tables import create_empty_table, write_table
from canlake.workspace import checkpoint_and_aggregate

# Load kinds: append, replace by key, and full overwrite.
ADDED = "added"
REPLACED = "replaced"
FULL = "full"

# Formats with a table-level transaction log. For these, the load number is a partition column of `<path>/table`.
LOGGED_FORMATS = {"delta"}

INDEX_ENTRY_SCHEMA = make_schema(
    rows=BIGINT, earliest=BIGINT, latest=BIGINT, **{LOAD_COLUMN: INT}, replaces=BOOLEAN
)
# Number of index segments in one size tier that are compacted into a single segment of the next tier.
INDEX_FAN_IN = 8


@dataclass(frozen=True)
class Load:
    """A single write and the metadata recorded when it is committed."""

    number: int
    kind: str = field(default=ADDED, compare=False)
    token: str = field(default="", compare=False)
    notes: Mapping = field(default_factory=dict, compare=False)
    cleared: DataFrame | None = field(default=None, compare=False)
    """Keys whose existing rows are removed even if the load has no new rows for them."""
    adopted: str = field(default="", compare=False)


@dataclass
class Store:
    """A single-writer table that is appended to or overwritten one load at a time.

    String columns in `partition_by` must not be null. Extra keyword arguments to a write are stored as `notes`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    table_format: str = "parquet"
    _last_scan: tuple[list[int], DataFrame] | None = field(
        default=None, init=False, repr=False, compare=False
    )
    _adopted_scans: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        return self._own_columns(self._scan(self.loads()))

    def read_load(self, load: Load | None) -> DataFrame:
        """Return the rows of a single load."""
        return self._own_columns(self._scan([load.number] if load else []))

    def append(self, rows: DataFrame, token: str = "", **notes) -> Load:
        """Append rows. A write that repeats the latest non-empty `token` is treated as a retry and skipped."""
        return self._write(rows, ADDED, token, notes)

    def overwrite(self, rows: DataFrame, token: str = "", **notes) -> Load:
        """Replace all rows. The new rows may be derived from the current ones."""
        return self._write(rows, FULL, token, notes)

    def adopt(self, folder: str) -> Load:
        """Register all data files under an external directory as a load, without modifying them. Idempotent."""
        adopted_loads = self._snapshots.latest().adopted
        if folder in adopted_loads:
            return Load(adopted_loads[folder])
        load = Load(self._claim(), adopted=folder)
        self.finish(load)
        return load

    def loads(self) -> list[int]:
        """Return the numbers of the loads that make up the table, oldest first."""
        snapshot = self._snapshots.latest()
        return sorted(
            set(range(snapshot.first, snapshot.last + 1)).difference(snapshot.abandoned)
        )

    def last_load(self) -> int:
        """Return the number of the latest committed load, or 0 if there is none."""
        return self._snapshots.latest().last

    def notes(self) -> Mapping:
        """Return the merged metadata of all committed writes. Later values override earlier ones."""
        return self._snapshots.latest().notes

    def has_finished(self, token: str) -> bool:
        """Return whether `token` is the most recently committed idempotency token."""
        return token in self._snapshots.latest().tokens

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded or abandoned loads, which the lake owner may delete."""
        retained_loads = {
            *self._loads_in_use(),
            *self._snapshots.latest().adopted.values(),
        }
        return [
            self._folder(load_no)
            for load_no in range(1, self.last_load())
            if load_no not in retained_loads
        ]

    def finish(self, load: Load) -> None:
        """Commit a written load, making it visible to readers."""
        snapshot = self._snapshots.latest()
        first_load = (
            load.number if load.kind == FULL or not snapshot.last else snapshot.first
        )
        self._snapshots.advance(
            first=first_load,
            last=load.number,
            abandoned=[
                n
                for n in (*snapshot.abandoned, *range(snapshot.last + 1, load.number))
                if n > first_load
            ],
            last_replacing=(
                load.number if load.kind == REPLACED else snapshot.last_replacing
            ),
            tokens={load.token: load.number} if load.token else snapshot.tokens,
            adopted=snapshot.adopted
            | ({load.adopted: load.number} if load.adopted else {}),
            notes=snapshot.notes | load.notes,
        )

    @cached_property
    def _snapshots(self) -> Snapshots:
        return Snapshots(self.spark, f"{self.path}/_snapshots")

    def _claim(self) -> int:
        load_no = self._snapshots.latest().claimed + 1
        self._snapshots.advance(claimed=load_no)
        return load_no

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        token: str,
        notes: Mapping,
        cleared: DataFrame | None = None,
    ) -> Load:
        if token and self.has_finished(token):
            return Load(self._snapshots.latest().tokens[token])
        load = Load(self._claim(), kind, token, notes, cleared)
        self._write_rows(self._own_columns(rows).to(self.schema), load)
        self.finish(load)
        return load

    def _write_rows(self, rows: DataFrame, load: Load) -> None:
        if self.table_format in LOGGED_FORMATS:
            load_df = rows.withColumn(LOAD_COLUMN, F.lit(load.number))
            mode = "overwrite" if load.kind == FULL else "append"
            write_table(
                load_df,
                f"{self.path}/table",
                [LOAD_COLUMN, *self.partition_by],
                mode,
                self.table_format,
            )
        elif self.table_format == "parquet" and list(self.partition_by) == [
            "file_name"
        ]:
            write_partitioned_parquet(rows, self._folder(load.number), "file_name")
        else:
            write_table(
                rows,
                self._folder(load.number),
                list(self.partition_by),
                "errorifexists",
                self.table_format,
            )

    def _scan(self, loads: list[int]) -> DataFrame:
        """Read the given loads, including the load number column."""
        if loads and self.table_format in LOGGED_FORMATS:
            return self.spark.read.load(
                f"{self.path}/table", format=self.table_format
            ).filter(F.col(LOAD_COLUMN).isin(loads))
        # Loads are immutable, so reuse the last scan to avoid listing the same directories in the job's next step.
        if not self._last_scan or self._last_scan[0] != loads:
            adopted = {
                load_no: folder
                for folder, load_no in self._snapshots.latest().adopted.items()
                if load_no in loads
            }
            rows = self._scan_own(
                [load_no for load_no in loads if load_no not in adopted]
            )
            for load_no, folder in adopted.items():
                rows = rows.unionByName(
                    self._scan_adopted(folder).withColumn(LOAD_COLUMN, F.lit(load_no))
                )
            self._last_scan = loads, rows
        return self._last_scan[1]

    def _scan_own(self, loads: list[int]) -> DataFrame:
        read_schema = StructType([*self.schema.fields, StructField(LOAD_COLUMN, INT)])
        if not loads:
            return create_empty_table(self.spark, read_schema)
        folders = list(map(self._folder, loads))
        base_path = f"{self.path}/_loads"
        with limit_listing_parallelism(self.spark):
            rows = self.spark.read.load(
                folders,
                format=self.table_format,
                schema=read_schema,
                basePath=base_path,
            )
        # Spark writes empty strings to the null partition, so restore them on read.
        return rows.fillna("", list(self.partition_by)) if self.partition_by else rows

    def _scan_adopted(self, folder: str) -> DataFrame:
        if folder not in self._adopted_scans:
            with limit_listing_parallelism(self.spark):
                rows = self.spark.read.load(
                    folder, self.table_format, self.schema, recursiveFileLookup=True
                )
            self._adopted_scans[folder] = rows
        return self._adopted_scans[folder]

    def _loads_in_use(self) -> list[int]:
        return self.loads()

    def _own_columns(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*map(quoted, self.schema.names))

    def _folder(self, load_no: int) -> str:
        return f"{self.path}/_loads/{LOAD_COLUMN}={load_no}"


@dataclass(kw_only=True)
class KeyedStore(Store):
    """A store that supports upserts by key. An update writes only the changed keys.

    An index holds one entry per load and key, with the row count and, if the store has a `time` column, the time
    range. Readers use it to prune loads and skip superseded rows without shuffling the table. The index uses
    size-tiered compaction, so a million loads have at most 49 segments.
    """

    keys: Sequence[str]
    time: str | None = None

    def read(self) -> DataFrame:
        snapshot = self._snapshots.latest()
        return (
            self._read_parts(self._marked(self._parts()))
            if snapshot.last_replacing > snapshot.first
            else super().read()
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on the first key column, scanning only the loads that contain them."""
        return self._read_wanted(keys_df, by_time=False)

    def read_overlapping(self, rows: DataFrame) -> DataFrame:
        """Like `read_keys`, but also prune loads whose time ranges do not overlap those in `rows`.

        This keeps a stream that processes one long file from rereading all of it in every batch.
        """
        return self._read_wanted(rows, by_time=True)

    def upsert(
        self,
        rows: DataFrame,
        token: str = "",
        cleared: DataFrame | None = None,
        **notes,
    ) -> Load:
        """Write `rows`, replacing all existing rows for their keys and for the keys in `cleared`."""
        if not self.has_plain_readers:
            return self._write(rows, REPLACED, token, notes, cleared)
        changed_keys = self._extents(rows, cleared)
        if self._matching(
            self._live_parts().filter("rows > 0"), changed_keys, self.keys, "semi"
        ).isEmpty():
            return self.append(rows, token, **notes)
        unchanged_rows = self._matching(self.read(), changed_keys, self.keys, "anti")
        return self.overwrite(
            unchanged_rows.unionByName(self._own_columns(rows)), token, **notes
        )

    def overwrite(self, rows: DataFrame, token: str = "", **notes) -> Load:
        return self._write(rows, FULL, token, notes, cleared=self._parts())

    def stored_keys(self, load: Load | None = None) -> DataFrame:
        """Return the keys present in the store, or in a single load, with their row counts (`rows`)."""
        entries = (
            self._parts(load.number - 1).filter(F.col(LOAD_COLUMN) == load.number)
            if load
            else self._live_parts()
        )
        return (
            entries.filter("rows > 0")
            .groupBy(*self.keys)
            .agg(F.sum("rows").alias("rows"))
        )

    def changed_since(self, load_no: int) -> DataFrame:
        """Return the keys that had rows appended, replaced or removed after the given load."""
        return self._parts(load_no).select(*self.keys).distinct()

    def finish(self, load: Load) -> None:
        rows = (
            self._scan_adopted(load.adopted)
            if load.adopted
            else self._scan([load.number])
        )
        load_columns = {
            LOAD_COLUMN: F.lit(load.number),
            "replaces": F.lit(load.kind == REPLACED),
        }
        entries = self._extents(rows, load.cleared).withColumns(load_columns)
        prior_loads = [] if load.kind == FULL else self.loads()
        if to_compact := sorted(
            set(_get_index_segments(prior_loads))
            - set(_get_index_segments([*prior_loads, load.number]))
        ):
            entries = entries.unionByName(self._read_segments(to_compact))
            entries = entries.join(
                self._marked(entries).filter("live").select(LOAD_COLUMN).distinct(),
                LOAD_COLUMN,
            )
        write_table(
            entries.sortWithinPartitions(*self.keys),
            f"{self.path}/_index/{load.number}",
            mode="errorifexists",
        )
        super().finish(load)

    @property
    def has_plain_readers(self) -> bool:
        """Whether external readers bypass the index, in which case replacing rows requires a table rewrite."""
        return self.table_format in LOGGED_FORMATS

    def _extents(self, rows: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Compute the row count and time range per key. A missing time is treated as the earliest possible value."""
        key_times = rows.select(
            *self.keys,
            F.coalesce(self.time or F.lit(None), F.lit(LEAST_BIGINT)).alias("_time"),
        )
        if cleared is not None:
            key_times = key_times.unionByName(
                cleared.select(*self.keys), allowMissingColumns=True
            )
        return key_times.groupBy(*self.keys).agg(
            F.count("_time").alias("rows"),
            F.min("_time").alias("earliest"),
            F.max("_time").alias("latest"),
        )

    def _parts(self, after: int = 0) -> DataFrame:
        segments = [
            load_no for load_no in _get_index_segments(self.loads()) if load_no > after
        ]
        return self._read_segments(segments).filter(F.col(LOAD_COLUMN) > after)

    def _read_segments(self, segments: list[int]) -> DataFrame:
        schema = StructType(
            [*(self.schema[key] for key in self.keys), *INDEX_ENTRY_SCHEMA]
        )
        folders = [f"{self.path}/_index/{load_no}" for load_no in segments]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_table(self.spark, schema)
        )

    def _marked(self, entries: DataFrame) -> DataFrame:
        """Add a `live` column that flags index entries not superseded by a later load."""
        cutoff = F.max(F.when(F.col("replaces"), F.col(LOAD_COLUMN)).otherwise(0)).over(
            Window.partitionBy(*self.keys)
        )
        last_replacing_load = self._snapshots.latest().last_replacing
        return entries.withColumn(
            "live", F.col(LOAD_COLUMN) >= cutoff if last_replacing_load else F.lit(True)
        )

    def _live_parts(self) -> DataFrame:
        return self._marked(self._parts()).filter("live")

    def _loads_in_use(self) -> list[int]:
        return (
            self._live_parts()
            .filter("rows > 0")
            .agg(F.collect_set(LOAD_COLUMN))
            .first()[0]
        )

    def _read_wanted(self, keys_df: DataFrame, by_time: bool) -> DataFrame:
        if not self.last_load():
            return self.read()
        key_filter = make_values_filter(keys_df, self.keys[0])
        key = self.keys[0]
        entries = self._marked(key_filter(self._parts()))
        if by_time:
            overlaps = F.expr(
                f"old.{key} = new.{key} AND old.earliest <= new.latest AND new.earliest <= old.latest"
            )
            entries = entries.alias("old").join(
                self._extents(keys_df).alias("new"), overlaps, "semi"
            )
        return self._read_parts(entries, key_filter)

    def _read_parts(
        self,
        entries: DataFrame,
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        summary = F.struct(
            F.collect_set(F.when(F.col("live"), F.col(LOAD_COLUMN))),
            F.count_if(~F.col("live")),
        )
        entries, (live_loads, superseded_count) = checkpoint_and_aggregate(
            entries.filter("rows > 0"), summary
        )
        rows = row_filter(self._scan(sorted(live_loads)))
        if superseded_count:
            rows = self._matching(
                rows, entries.filter(~F.col("live")), [*self.keys, LOAD_COLUMN], "anti"
            )
        return self._own_columns(rows)

    @staticmethod
    def _matching(
        rows: DataFrame, keys_df: DataFrame, columns: Sequence[str], how: str
    ) -> DataFrame:
        """Perform a null-safe semi or anti join by wrapping the join keys in a struct."""
        join_key = F.struct(*columns).alias("_key")
        return join_lookup(
            rows.select("*", join_key), keys_df.select(join_key), ["_key"], how
        ).drop("_key")


@dataclass(kw_only=True)
class FileStore(KeyedStore):
    """A store keyed by source log file, so jobs can list the files it contains without a full table scan."""

    keys: Sequence[str] = ("file_name",)

    def files(self, load: Load | None = None) -> DataFrame:
        """Return the `file_name` and row count (`rows`) of each file in the store, or in a single load."""
        return self.stored_keys(load)

    def read_files(self, files: DataFrame, since: int | None = None) -> DataFrame:
        """Return the rows of the files listed in `files`.

        Pass `since` only if `files` is exactly the result of `changed_since` for that load. Their loads usually
        contain no other files, in which case they are read in full instead of being filtered by file name.
        """
        loads = (
            None
            if since is None or self.has_plain_readers
            else self._loads_filled_by(files, since)
        )
        if loads is None:
            return self.read_keys(files)
        return self._own_columns(self._scan(loads)).filter(
            F.col("file_name").isNotNull()
        )

    def replace_files(
        self, rows: DataFrame, cleared: DataFrame | None = None, **notes
    ) -> Load:
        """Atomically replace whole files. Files listed in `cleared` that have no new rows are removed."""
        return self.upsert(rows, cleared=cleared, **notes)

    def _loads_filled_by(
        self, changed_files: DataFrame, since: int
    ) -> list[int] | None:
        """Return the loads holding the changed files' current rows, or `None` if they may also hold other rows."""
        snapshot = self._snapshots.latest()
        newer_loads = [load_no for load_no in self.loads() if load_no > since]
        if newer_loads in ([snapshot.first], [snapshot.last_replacing]):
            return newer_loads
        entries = self._marked(
            self._parts().join(changed_files.select("file_name"), "file_name", "semi")
        ).filter("rows > 0")
        agg_exprs = [
            F.collect_set(F.when(condition, F.col(LOAD_COLUMN)))
            for condition in (F.col("live"), ~F.col("live"))
        ]
        live_loads, superseded_loads = map(set, entries.agg(*agg_exprs).first())
        return (
            sorted(live_loads)
            if live_loads <= set(newer_loads) - superseded_loads
            else None
        )


@dataclass(kw_only=True)
class FolderStore(FileStore):
    """A Parquet store partitioned by file name.

    Row counts are collected by the write tasks, so indexing a load does not rescan its many partition directories.
    """

    partition_by: Sequence[str] = ("file_name",)
    _counts: DataFrame | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def finish(self, load: Load) -> None:
        try:
            super().finish(load)
        finally:
            self._counts = None

    def _write_rows(self, rows: DataFrame, load: Load) -> None:
        self._counts = write_partitioned_parquet(
            rows, self._folder(load.number), "file_name"
        )

    def _extents(self, rows: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        if self._counts is None or self.time:
            return super()._extents(rows, cleared)
        counts = self._counts.withColumnRenamed("text", "file_name")
        if cleared is not None:
            counts = counts.unionByName(
                cleared.select("file_name", F.lit(0).alias("rows"))
            )
        default_time_range = dict.fromkeys(("earliest", "latest"), F.lit(LEAST_BIGINT))
        return (
            counts.groupBy("file_name")
            .agg(F.sum("rows").alias("rows"))
            .withColumns(default_time_range)
        )


def _get_index_segments(loads: list[int]) -> list[int]:
    """Return the numbers of the loads whose index segments together cover `loads`.

    The n-th load's segment covers the last k loads up to it, where k is the largest power of the fan-in dividing n.
    """
    segments, remaining, span = [], len(loads), 1
    while remaining:
        while remaining % (span * INDEX_FAN_IN) == 0:
            span *= INDEX_FAN_IN
        segments.append(loads[remaining - 1])
        remaining -= span
    return segments
