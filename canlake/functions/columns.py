"""Helpers for referencing columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark resolves it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unused_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not exist in any of the DataFrames, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. Maps and variants are cast to strings because Spark cannot hash them."""
    columns = [
        (F.col(quoted(name)), "map<" in dtype or "variant" in dtype)
        for name, dtype in df.dtypes
    ]
    return F.xxhash64(
        *(
            column.cast("string") if unhashable else column
            for column, unhashable in columns
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_optimizer_barrier(column: Column) -> Column:
    """Wrap a column in a single-row generator that acts as an optimizer barrier in `withColumn`.

    This has two effects. First, the value is evaluated once, whereas Spark inlines a regular column's expression
    into every filter on it. Second, codegen puts downstream operators in a separate method. This matters because
    the JVM does not JIT-compile methods larger than 8,000 bytes, so they run several times slower.
    """
    return F.explode(F.array(column))
