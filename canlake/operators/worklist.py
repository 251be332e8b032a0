"""Select the files that a run needs to process, based on store listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canlake.functions.names import MARKER_NAMES, file_name_of
from canlake.workspace import checkpoint

RAW, EXTRACTED, PARSED = STAGES = ("raw", "extracted", "parsed")
LOG_SUFFIX = ".asc"


def with_file_name(entries: DataFrame) -> DataFrame:
    """Add `file_name`, derived from `path`."""
    return entries.withColumn("file_name", file_name_of("path"))


def drop_marker_files(entries: DataFrame) -> DataFrame:
    """Drop the marker files that writers leave in a folder."""
    return entries.filter(~F.col("file_name").isin(*MARKER_NAMES))


def get_stage_entries(listing: DataFrame, stage: str) -> DataFrame:
    """Return one stage's entries with `file_name` added, including marker files."""
    return with_file_name(listing.filter(F.col("stage") == stage))


def filter_by_suffix(
    entries: DataFrame, suffix: str, literal: bool = False
) -> DataFrame:
    """Keep entries whose file name ends with `suffix`. Unless `literal` is set, `_` and `%` are LIKE wildcards."""
    file_name = F.col("file_name")
    return entries.filter(
        file_name.endswith(suffix) if literal else file_name.like(f"%{suffix}")
    )


def filter_larger_than(entries: DataFrame, size_threshold: int) -> DataFrame:
    """Keep entries strictly larger than `size_threshold` bytes."""
    return entries.filter(F.col("size") > size_threshold)


def anti_join_files(source: DataFrame, target: DataFrame | None) -> DataFrame:
    """Return the source rows whose file is not in the target. Pass `None` if the target does not exist yet."""
    if target is None:
        return source
    return source.join(
        target.select("file_name").distinct(), "file_name", "anti"
    ).select(source.columns)


def semi_join_files(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the source rows whose file is in the target."""
    return source.join(
        target.select("file_name").distinct(), "file_name", "semi"
    ).select(source.columns)


def get_pending_logs(
    listing: DataFrame, suffix: str = LOG_SUFFIX, size_threshold: int = 0
) -> DataFrame:
    """Return the raw entries that match `suffix`, exceed `size_threshold` and have not been extracted to any folder."""
    logs = filter_by_suffix(
        filter_larger_than(
            drop_marker_files(get_stage_entries(listing, RAW)), size_threshold
        ),
        suffix,
    )
    return anti_join_files(logs, get_stage_entries(listing, EXTRACTED))


def get_pending_decode_entries(listing: DataFrame) -> DataFrame:
    """Return the extracted entries that have no parsed output in any folder."""
    return anti_join_files(
        drop_marker_files(get_stage_entries(listing, EXTRACTED)),
        get_stage_entries(listing, PARSED),
    )


def get_unprocessed_entries(listing: DataFrame) -> DataFrame:
    """Return each stage's entries that are missing from the following stage, labelled with that `next_stage`."""
    raw = drop_marker_files(get_stage_entries(listing, RAW))
    to_extract = anti_join_files(raw, get_stage_entries(listing, EXTRACTED)).withColumn(
        "next_stage", F.lit(EXTRACTED)
    )
    to_parse = get_pending_decode_entries(listing).withColumn(
        "next_stage", F.lit(PARSED)
    )
    return to_extract.unionByName(to_parse).select(
        "path", "file_name", "size", "next_stage"
    )


def take_batch(entries: DataFrame, batch_size: int) -> DataFrame:
    """Return the first `batch_size` entries ordered by file name and path, or all entries if `batch_size` <= 0."""
    return (
        entries.orderBy(_batch_sort_columns(entries)).limit(batch_size)
        if batch_size > 0
        else entries
    )


def take_numbered_batch(entries: DataFrame, batch_size: int) -> DataFrame:
    """Return the result of `take_batch` with a 1-based `batch_position` as the first column."""
    order_cols = _batch_sort_columns(entries)
    if batch_size > 0:
        position = F.row_number().over(Window.orderBy(order_cols))
        return take_batch(entries, batch_size).select(
            position.alias("batch_position"), "*"
        )

    # Without a limit, entries are numbered per range partition. Partition boundaries come from random sampling,
    # so checkpoint first to ensure that counting and numbering see the same partitions.
    partitioned_df = checkpoint(
        entries.repartitionByRange(*order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_before"))
    )
    position = F.col("_before") + F.row_number().over(
        Window.partitionBy("_range").orderBy(order_cols)
    )
    return partitioned_df.join(offsets, "_range").select(
        position.cast("int").alias("batch_position"), *entries.columns
    )


def _batch_sort_columns(entries: DataFrame) -> list[str]:
    return [name for name in ("file_name", "path") if name in entries.columns]
