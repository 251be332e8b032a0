"""Broadcast and salted joins of a fact table to a derived lookup that grows with the data.

Dimension tables do not need these helpers: Spark knows their size on disk and applies its own broadcast
threshold. The size of a derived lookup, such as one row per log file, has to be measured at runtime.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from canlake.functions.columns import quoted, row_hash, unused_name
from canlake.functions.numeric import sum_columns, all_of
from canlake.workspace import checkpoint_and_count, checkpoint_and_aggregate

BROADCAST_LIMIT_SETTING = "spark.canlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 24 * 1024 * 1024

# Maximum number of string literals in an IN predicate that is pushed down to a scan.
MAX_PUSHED_VALUES = 5_000


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join facts to a lookup, broadcasting the lookup if it is small and salting hot keys otherwise.

    `how` is inner, left, semi or anti. The lookup is materialized eagerly; the facts keep their column order.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    lookup, is_small = _materialize_and_check_size(lookup)
    if not is_small:
        return salted_join(facts, lookup, keys, how)
    return facts.join(F.broadcast(lookup), list(keys), how).select(
        _joined_columns(facts, lookup, keys, how)
    )


def filter_by_values(rows: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose value in the string column `column` appears in `values_df`."""
    return make_values_filter(values_df, column)(rows)


def make_values_filter(
    values_df: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that filters a string column to `values_df`, allowing partition and row group pruning.

    Above `MAX_PUSHED_VALUES` values it falls back to a semi join and pushes down only the min/max range.
    """
    values_df = values_df.select(column).dropna().distinct()
    values = [row[0] for row in values_df.take(MAX_PUSHED_VALUES + 1)]
    if len(values) > MAX_PUSHED_VALUES:
        in_range = F.col(column).between(
            *values_df.agg(F.min(column), F.max(column)).first()
        )
        return lambda rows: join_lookup(
            rows.filter(in_range), values_df, [column], "semi"
        )
    # Parsing one SQL expression is much faster than building thousands of literals, and hex needs no escaping.
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return lambda rows: rows.filter(
        f"{quoted(column)} IN ({literals})" if values else F.lit(False)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join with salting: a key with n partitions' worth of fact rows is spread over n salts.

    Use this when the lookup is known to be large. Key frequencies are computed eagerly from `facts`, or from
    `counted` if given, which should have the same keys and be cheaper to read.
    """
    keys, counted = list(keys), facts if counted is None else counted
    num_salts_col, salt_col = (
        unused_name(name, facts, lookup) for name in ("_salts", "_salt")
    )
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = max(counted.count() / num_partitions, 1)
    salts_per_key = counted.groupBy(keys).agg(
        F.ceil(F.count("*") / rows_per_partition).alias(num_salts_col)
    )
    # This table is bounded: fewer than `num_partitions` keys can exceed the average partition size.
    hot_keys, num_hot_keys = checkpoint_and_count(
        salts_per_key.filter(F.col(num_salts_col) > 1).repartition(1)
    )
    columns = _joined_columns(facts, lookup, keys, how)
    if not num_hot_keys:
        return facts.join(lookup, keys, how).select(columns)
    # Null join keys never match, so their rows can be spread across all partitions.
    num_salts = F.coalesce(
        num_salts_col,
        F.when(all_of(F.col(key).isNotNull() for key in keys), 1),
        F.lit(num_partitions),
    )
    # Derive the salt from a row hash so that partitioning is deterministic across task retries.
    salted_facts = facts.join(F.broadcast(hot_keys), keys, "left").withColumn(
        salt_col, F.pmod(row_hash(facts), num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_lookup = (
        lookup.dropna(subset=keys)
        .join(F.broadcast(hot_keys), keys, "left")
        .withColumn(salt_col, all_salts)
    )
    return (
        salted_facts.drop(num_salts_col)
        .join(salted_lookup.drop(num_salts_col), [*keys, salt_col], how)
        .select(columns)
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup and add a broadcast hint if it is within the size limit; otherwise Spark shuffles it."""
    lookup, is_small = _materialize_and_check_size(lookup)
    return F.broadcast(lookup) if is_small else lookup


def prefilter_by_key_hash(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop fact rows whose join key hash is not in the lookup, if the hashes are small enough to broadcast."""
    hash_col = unused_name("_code", facts)
    key_hashes, is_small = _materialize_and_check_size(
        lookup.select(F.xxhash64(*keys).alias(hash_col)).distinct()
    )
    return (
        facts.join(
            F.broadcast(key_hashes), F.xxhash64(*keys) == F.col(hash_col), "semi"
        )
        if is_small
        else facts
    )


def _materialize_and_check_size(lookup: DataFrame) -> tuple[DataFrame, bool]:
    limit_bytes = int(
        lookup.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    lookup, size_bytes = checkpoint_and_aggregate(
        lookup, F.sum(_estimate_row_bytes(lookup))
    )
    return lookup, (size_bytes or 0) <= limit_bytes


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per field, 8 for the null bitmap, plus variable-length data."""
    sizes = [F.lit(8 * (len(rows.columns) + 1))]
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            sizes.append(
                F.coalesce(
                    F.octet_length(F.col(quoted(field.name)).cast("string")), F.lit(0)
                )
            )
    return sum_columns(sizes)


def _joined_columns(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> list[str]:
    lookup_cols = (
        [name for name in lookup.columns if name not in keys]
        if how in ("inner", "left")
        else []
    )
    return [quoted(name) for name in facts.columns + lookup_cols]
