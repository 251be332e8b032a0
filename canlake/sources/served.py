"""A store that can be read without this library, through a catalog view or as a single folder of plain Parquet."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from canlake.functions.columns import quoted
from canlake.operators.joins import filter_by_values
from canlake.operators.partitions import bounded_row_groups
from canlake.schemas import STRING
from canlake.sources.filesystem import move_data_files
from canlake.sources.store import FileStore, Load
from canlake.sources.tables import register_table, derive_table_name, write_table


@dataclass(kw_only=True)
class PublishedStore(FileStore):
    """A Parquet store that exposes exactly its current rows through `current_folder` and the `database.table` view.

    Appended rows are staged and moved into place once their load is committed; if a job fails during the move, the
    next job completes it. Replacing rows requires a rewrite into a new folder, to which the view switches atomically.

    Partition folder names cannot distinguish an empty string from null, or 007 from 7. The files therefore keep all
    columns and are partitioned by copies of them (`by_project_name=grain`), which the view uses for partition pruning.
    """

    database: str
    table: str
    _served: int = field(default=0, init=False, repr=False, compare=False)

    @property
    def name(self) -> str:
        """The quoted, database-qualified table name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(self.table)}"

    def current_folder(self) -> str:
        """Return the folder that contains exactly the current rows."""
        self._serve()
        return self._folder(self.loads()[0])

    def read(self) -> DataFrame:
        self._serve()
        return self.spark.table(self.name) if self._served else super().read()

    def read_keys(self, keys: DataFrame) -> DataFrame:
        return filter_by_values(self.read(), keys, "file_name")

    def read_load(self, load: Load | None) -> DataFrame:
        """Read the rows of the files in the given load."""
        return self.read_files(self.files(load)) if load else super().read_load(None)

    def files(self, load: Load | None = None) -> DataFrame:
        return (
            super().files(load)
            if load
            else self.read().groupBy("file_name").agg(F.count("*").alias("rows"))
        )

    def finish(self, load: Load) -> None:
        self._serve()
        super().finish(load)
        self._serve()

    @property
    def has_plain_readers(self) -> bool:
        return True

    def _loads_in_use(self) -> list[int]:
        return self.loads()[:1]

    def _write_rows(self, df: DataFrame, load: Load) -> None:
        partition_cols = {f"by_{name}": F.col(name) for name in self.partition_by}
        with bounded_row_groups(self.spark):
            write_table(
                df.withColumns(partition_cols),
                self._folder(load.number),
                list(partition_cols),
                "errorifexists",
            )

    def _serve(self) -> None:
        """Sync the folder and the catalog with the latest committed load. Every step is idempotent."""
        if self._served == self.last_load():
            return
        base_load, *appended_loads = self.loads()
        if appended_loads:
            move_data_files(
                self.spark, self._folder(appended_loads[-1]), self._folder(base_load)
            )
        partition_fields = [
            StructField(f"by_{name}", self.schema[name].dataType)
            for name in self.partition_by
        ]
        backing_table = self._backing_table(base_load)
        register_table(
            self.spark,
            backing_table,
            self._folder(base_load),
            StructType([*self.schema, *partition_fields]),
            len(partition_fields),
        )
        select_exprs = {name: quoted(name) for name in self.schema.names}
        for name, partition_field in zip(self.partition_by, partition_fields):
            expr = (
                f"coalesce({partition_field.name}, '')"
                if partition_field.dataType == STRING
                else partition_field.name
            )
            select_exprs[name] = f"{expr} AS {name}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {', '.join(select_exprs.values())} FROM {backing_table}"
        )
        self._served = self.last_load()

    def _backing_table(self, load_number: int) -> str:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")
        return f"{quoted(self.database)}.{quoted(derive_table_name(self.table, self._folder(load_number)))}"
