"""Select the stored rows for a worklist of files to process."""

from pyspark.sql import DataFrame

from canlake.operators.joins import join_lookup, filter_by_values
from canlake.workspace import checkpoint

# Columns needed only to validate decoding, not to analyse signals.
RAW_COLUMNS = ("raw_value", "sa", "da", "net", "software_version")


def select_worklist_frames(frames: DataFrame, worklist: DataFrame) -> DataFrame:
    """Join frames to the worklist on file name, adding `software_program`. Frames repeat per matching worklist row."""
    return _join_worklist(frames, worklist.select("file_name", "software_program"))


def select_worklist_signals(
    samples: DataFrame, worklist: DataFrame, keep_raw: bool = False
) -> DataFrame:
    """Return the listed files' samples, once per matching worklist row. Drop `RAW_COLUMNS` unless `keep_raw` is set."""
    projected_samples = samples if keep_raw else samples.drop(*RAW_COLUMNS)
    return _join_worklist(projected_samples, worklist.select("file_name"))


def _join_worklist(rows: DataFrame, worklist: DataFrame) -> DataFrame:
    worklist = checkpoint(worklist)
    return join_lookup(
        filter_by_values(rows, worklist, "file_name"), worklist, ["file_name"]
    )
