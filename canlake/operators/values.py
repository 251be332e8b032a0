"""Collect a bounded number of column values to the driver."""

from pyspark.sql import DataFrame


def collect_distinct_values(df: DataFrame, column: str, at_most: int = 100_000) -> list:
    """Collect a column's distinct values in sorted order, for APIs that require a Python list.

    Raises `ValueError` instead of truncating if there are more than `at_most` values.
    """
    values = [
        row[0] for row in df.select(column).distinct().orderBy(column).take(at_most + 1)
    ]
    if len(values) > at_most:
        raise ValueError(f"{column} has more than {at_most} distinct values")
    return values
