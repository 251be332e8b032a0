"""Point-in-time snapshots of the signal dictionary, built from its revision history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.schemas import DICTIONARY


def get_dictionary_as_of(history: DataFrame, epoch_us: int | None = None) -> DataFrame:
    """Return the latest revision of each `definition_id` at or before `epoch_us`, excluding deleted definitions.

    By default the full history is considered.
    """
    revisions = (
        history
        if epoch_us is None
        else history.filter(F.unix_micros("changed_at") <= epoch_us)
    )
    latest_revision = F.max_by(
        F.struct("is_deleted", *DICTIONARY.names), F.struct("changed_at", "revision_id")
    )
    snapshot = (
        revisions.groupBy("definition_id")
        .agg(latest_revision.alias("form"))
        .select("definition_id", "form.*")
    )
    return snapshot.filter(~F.col("is_deleted")).drop("is_deleted")


def diff_definitions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the old and new versions of the definitions that differ between two `get_dictionary_as_of` snapshots."""
    return (
        old_df.unionByName(new_df)
        .groupBy(old_df.columns)
        .count()
        .filter(F.col("count") == 1)
        .select(DICTIONARY.names)
    )
