"""Helpers for path-based tables in any Spark format and for catalog tables."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canlake import schemas
from canlake.sources.filesystem import resolve
from canlake.workspace import default_setting

MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Maximum open partition writers per task. Beyond this, the task falls back to sorting the remaining rows by partition.
MAX_CONCURRENT_WRITERS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `schemas.TABLES` from `<data_dir>/<name>.parquet`."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or its subdirectories, regardless of file age."""
    # By default, Spark skips files whose modification time is more than a week older than the newest file's.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d"
    ).schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] | str | None = None,
    mode: str = "append",
    table_format: str = "parquet",
) -> str:
    """Write rows to a directory in the given format, such as Parquet or Delta, and return its path."""
    with default_setting(
        rows.sparkSession, MAX_CONCURRENT_WRITERS_CONF, MAX_CONCURRENT_WRITERS
    ):
        rows.write.save(
            path, format=table_format, mode=mode, partitionBy=partition_by or None
        )
    return path


def register_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    num_partition_cols: int = 0,
) -> None:
    """Register or refresh an external Parquet table, partitioned by the schema's last `num_partition_cols` columns."""
    if not spark.catalog.tableExists(name):
        partition_clause = (
            f"PARTITIONED BY ({', '.join(schema.names[-num_partition_cols:])})"
            if num_partition_cols
            else ""
        )
        fs, path = resolve(spark, folder)
        location = (
            fs.makeQualified(path).toString().replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION '{location}'"
        )
    if num_partition_cols:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def derive_table_name(prefix: str, folder: str) -> str:
    """Derive a deterministic table name from a directory path, so registering it again reuses the same table."""
    return f"{prefix}_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def read_distinct_catalog_values(
    spark: SparkSession,
    table: str,
    project_name: str,
    data_year: int,
    column: str = "file_name",
) -> DataFrame:
    """Return the distinct values of a catalog table column for one project and year."""
    predicate = (F.col("project_name") == project_name) & (
        F.col("data_year") == data_year
    )
    return spark.table(table).filter(predicate).select(column).distinct()
