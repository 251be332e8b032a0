"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key gets a weighted pseudo-random score per shard and is assigned to the highest-scoring one. Scores are
independent across shards, so adding, removing or reweighting a shard only moves records into or out of that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canlake.functions.columns import as_column, quoted, row_hash, unused_name

# Either a count of equally weighted shards or a mapping from shard id to weight.
Layout = int | Mapping[int, float]

BLOCKS_PER_PARTITION = 16


def shard_of(key: Column | str, layout: Layout, seed: int = 0) -> Column:
    """Return the shard id for a key, which may be null. Shards get keys in proportion to weight, and none at 0."""
    weights = (
        dict.fromkeys(range(layout), 1.0) if isinstance(layout, int) else dict(layout)
    )
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "weights must be finite, none negative and at least one positive"
        )
    entries = [
        f"struct({int(shard)} AS id, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
        if weight
    ]

    def score_shard(shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), as_column(key), shard["id"]), 12
            )
            + 0.5
        ) / 2**52
        return F.struct(
            (F.log(uniform) / shard["weight"]).alias("score"), shard["id"].alias("id")
        )

    return F.array_max(
        F.transform(F.expr(f"array({', '.join(entries)})"), score_shard)
    )["id"]


def assign_shards(
    df: DataFrame, layout: Layout, key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, a contiguous zero-based index in the shard determined by row hash.

    Rows with the same key share a shard, and duplicate rows get adjacent slots. Existing `shard` and `slot` columns
    are replaced. Slots are numbered within blocks of a shard and then offset, so no task sorts a whole shard or key.
    """
    df = df.withColumn("shard", shard_of(quoted(key_col), layout, seed)).drop("slot")
    hash_col, block_col, offset_col = (
        unused_name(name, df) for name in ("order", "block", "before")
    )
    num_blocks = BLOCKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks_per_shard = math.ceil(
        num_blocks * (1 / layout if isinstance(layout, int) else _largest_share(layout))
    )
    df = df.withColumn(hash_col, row_hash(df)).withColumn(
        block_col, F.pmod(hash_col, F.lit(blocks_per_shard))
    )
    # Safe to broadcast: this table's size is bounded by the layout and the number of shuffle partitions.
    sizes = df.groupBy("shard", block_col).agg(F.count("*").alias(offset_col))
    offsets = sizes.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy("shard").orderBy(block_col))
        - F.col(offset_col),
    )
    ranked = df.withColumn(
        "slot",
        F.row_number().over(Window.partitionBy("shard", block_col).orderBy(hash_col))
        - 1,
    )
    result = ranked.join(F.broadcast(offsets), ["shard", block_col]).withColumn(
        "slot", F.col(offset_col) + F.col("slot")
    )
    return result.select(
        *(quoted(name) for name in df.columns if name not in (hash_col, block_col)),
        "slot",
    )


def moved_rows(
    df: DataFrame, old: Layout, new: Layout, key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Return the rows whose shard differs between two layouts, with their `old_shard` and `new_shard`."""
    key = quoted(key_col)
    assignments = df.withColumns(
        {"old_shard": shard_of(key, old, seed), "new_shard": shard_of(key, new, seed)}
    )
    return assignments.filter(F.col("old_shard") != F.col("new_shard"))


def write_shards(
    df: DataFrame,
    output_dir: str,
    layout: Layout,
    key_col: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write Parquet partitioned by `shard` to a new directory. Large shards are split across tasks and files."""
    sharded = df.withColumn("shard", shard_of(quoted(key_col), layout, seed))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _largest_share(weights: Mapping[int, float]) -> float:
    return max(weights.values()) / sum(weights.values())
