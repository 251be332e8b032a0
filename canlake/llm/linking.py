"""Find connected components of similar items from candidate buckets, without enumerating the pairs within a group.

A bucket of a million near-duplicates has half a trillion pairs, but a million edges are enough to connect it. Each
bucket's members are therefore first compared with a single leader. Pairs connected this way, directly or through other
buckets, are skipped. All remaining pairs are then compared, so the result is identical to an all-pairs comparison
within every bucket. Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.operators.components import connected_components
from canlake.operators.joins import join_lookup, salted_join
from canlake.workspace import (
    checkpoint_and_count,
    checkpoint_and_aggregate,
    materialize,
)

# Another round of leader comparisons is only worth its shuffles above this many pending pairs per member.
PAIRS_PER_MEMBER = 128
# Stop leader comparisons once this many consecutive rounds combined have failed to halve the pending pairs.
MAX_STALLED_ROUNDS = 2
# Members per side of a tile, the unit in which a large bucket's pending pairs are distributed across tasks.
TILE_SIDE = 128
TILE_KEYS = ["bucket", "row", "column"]
PAIRS_PER_TASK = 100_000


class Comparison(NamedTuple):
    """Callbacks and options for deciding whether two items match."""

    plausible: Callable[[Column, Column], Column]
    """Cheap prefilter on the sketches of two items."""
    contents: Callable[[DataFrame], DataFrame]
    """Load the `id` and `content` of the items listed in a DataFrame's `id` column."""
    similar: Callable[[Column, Column], Column]
    """Exact similarity predicate on the contents of two items."""
    in_tiles: bool = False
    """Compare within tiles. Use when false positives make shuffling contents cheaper than materializing pairs."""


def find_similar_groups(
    items: DataFrame, comparison: Comparison, known_edges: DataFrame | None = None
) -> DataFrame:
    """Return each `node` that is connected to a smaller id, with the minimum id in its group as `component`.

    `items` is a materialized table of `id` (any orderable type), `buckets` (an array of keys) and `sketch`. Two items
    are linked if they share a bucket and pass the comparison. `known_edges` (`a`, `b`) are linked without comparison.
    """
    entries = items.select(F.explode("buckets").alias("bucket"), "id", "sketch")
    members = join_lookup(
        entries.drop("sketch"),
        _find_candidate_buckets(entries, comparison),
        ["bucket"],
        "semi",
    )
    members = materialize(members, "members")
    sketches = join_lookup(
        items.select("id", "sketch"), members.select("id").distinct(), ["id"], "semi"
    )
    sketches = materialize(sketches, "sketches")

    members = members.withColumn("group", F.col("id"))
    groups = known_edges
    pair_counts = [math.inf] * MAX_STALLED_ROUNDS
    while True:
        leaders = members.groupBy("bucket").agg(
            F.min(F.struct("id", "group")).alias("leader")
        )
        non_leaders = join_lookup(members, leaders, ["bucket"]).filter(
            F.col("id") != F.col("leader.id")
        )
        groups = _merged(
            groups,
            _leader_candidate_pairs(non_leaders, sketches, comparison),
            comparison,
        )
        members = _update_group_labels(non_leaders, groups)
        multi_group_buckets, (member_count, pair_count) = _find_multi_group_buckets(
            members
        )
        if not member_count:
            return groups
        members = materialize(
            join_lookup(members, multi_group_buckets, ["bucket"]), "members"
        )
        if (
            pair_count <= PAIRS_PER_MEMBER * member_count
            or 2 * pair_count > pair_counts[-MAX_STALLED_ROUNDS]
        ):
            members = join_lookup(members, sketches, ["id"])
            if comparison.in_tiles:
                return _merge_groups_by_tile(groups, members, comparison, pair_count)
            pairs = _cross_group_candidate_pairs(members, comparison)
            return groups if pairs.isEmpty() else _merged(groups, pairs, comparison)
        pair_counts.append(pair_count)


def distinct_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate like `distinct`, but shuffle only the rows with a duplicate key, of which there are usually none."""
    duplicate_keys = rows.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return rows
    deduplicated = materialize(
        join_lookup(rows, duplicate_keys, [key], "semi").distinct(), "repeated"
    )
    return join_lookup(rows, duplicate_keys, [key], "anti").unionByName(deduplicated)


def _find_candidate_buckets(entries: DataFrame, comparison: Comparison) -> DataFrame:
    """Return buckets with multiple members. For bigint sketches, prefilter two-member buckets in the same pass."""
    is_candidate = F.count("*") > 1
    if dict(entries.dtypes)["sketch"] == "bigint":
        is_candidate &= (F.count("*") > 2) | comparison.plausible(
            F.min("sketch"), F.max("sketch")
        )
    return (
        entries.groupBy("bucket")
        .agg(is_candidate.alias("promising"))
        .filter("promising")
        .select("bucket")
    )


def _leader_candidate_pairs(
    non_leaders: DataFrame, sketches: DataFrame, comparison: Comparison
) -> DataFrame:
    unlinked = non_leaders.filter(F.col("group") != F.col("leader.group"))
    pairs = _checkpoint_pairs(
        unlinked.select(
            F.col("leader.id").alias("a"), F.col("id").alias("b")
        ).distinct()
    )
    return _checkpoint_pairs(_filter_pairs(pairs, sketches, comparison.plausible))


def _filter_pairs(
    pairs: DataFrame, values: DataFrame, condition: Callable[[Column, Column], Column]
) -> DataFrame:
    """Keep the pairs whose values, looked up by id, meet `condition`. Joins are salted as a leader can be a hot key."""
    joined = pairs
    for side in "ab":
        joined = salted_join(
            joined, values.toDF(side, f"value_{side}"), [side], counted=pairs
        )
    return joined.filter(condition(F.col("value_a"), F.col("value_b"))).select("a", "b")


def _merged(
    groups: DataFrame | None, pairs: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return the groups after adding an edge for each pair (`a`, `b`) with similar contents."""
    contents = materialize(
        comparison.contents(pairs.select(F.explode(F.array("a", "b")).alias("id"))),
        "candidates",
    )
    edges = _filter_pairs(pairs, contents, comparison.similar)
    return connected_components(edges if groups is None else edges.union(groups))


def _update_group_labels(members: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = join_lookup(
        members.select("bucket", "id"), groups.toDF("id", "group"), ["id"], "left"
    )
    return labelled.withColumn("group", F.coalesce("group", "id"))


def _find_multi_group_buckets(
    members: DataFrame,
) -> tuple[DataFrame, tuple[int | None, float | None]]:
    """Return the buckets that contain multiple groups, with their total counts of members and pending pairs."""
    sizes = members.groupBy("bucket", "group").count()
    buckets = sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "group")).alias("top")
    )
    n_outside_largest = (F.col("size") - F.col("top.count")).alias("outsiders")
    multi_group_buckets = buckets.select(
        "bucket", "size", n_outside_largest, F.col("top.group").alias("largest")
    ).filter("outsiders > 0")
    return checkpoint_and_aggregate(
        multi_group_buckets,
        F.struct(
            F.sum("size"), F.sum(F.col("size").cast("double") * F.col("outsiders"))
        ),
    )


def _cross_group_candidate_pairs(
    members: DataFrame, comparison: Comparison
) -> DataFrame:
    """Pair the members outside a bucket's largest group with the members of its other groups, tile by tile."""
    left, right = _assign_tiles(members)
    pairs = left.join(right, TILE_KEYS).filter(_is_candidate_pair(comparison))
    return _checkpoint_pairs(
        pairs.select(
            F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
        ).distinct()
    )


def _merge_groups_by_tile(
    groups: DataFrame, members: DataFrame, comparison: Comparison, pair_count: float
) -> DataFrame:
    """Merge groups by comparing cross-group pairs within each tile, so only matching pairs are stored or shuffled.

    Two members that share multiple buckets are compared only in the bucket with the smallest key.
    """
    members = materialize(_filter_candidate_members(members, comparison), "members")
    if members.isEmpty():
        return groups
    buckets = members.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    with_content = members.join(buckets, "id").join(
        comparison.contents(members.select("id")), "id"
    )
    n_partitions = max(
        int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        int(pair_count / PAIRS_PER_TASK),
    )
    left, right = (
        side.repartition(n_partitions, *TILE_KEYS)
        for side in _assign_tiles(materialize(with_content, "loaded"))
    )
    is_min_bucket = F.array_min(F.array_intersect("x.buckets", "y.buckets")) == F.col(
        "bucket"
    )
    is_match = F.when(
        _is_candidate_pair(comparison) & is_min_bucket,
        comparison.similar(F.col("x.content"), F.col("y.content")),
    )
    edges = (
        left.join(right, TILE_KEYS)
        .filter(is_match)
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )
    return connected_components(edges.union(groups))


def _filter_candidate_members(members: DataFrame, comparison: Comparison) -> DataFrame:
    """Return the members that belong to at least one pending candidate pair."""
    left, right = (
        side.alias(name) for side, name in zip(_assign_tiles(members), ("one", "other"))
    )
    join_on = [
        *(F.col(f"one.{key}") == F.col(f"other.{key}") for key in TILE_KEYS),
        _is_candidate_pair(comparison),
    ]
    candidates = (
        left.join(right, join_on, "semi")
        .select("x.*")
        .union(right.join(left, join_on, "semi").select("y.*"))
    )
    return candidates.distinct()


def _is_candidate_pair(comparison: Comparison) -> Column:
    """Check whether a tile's `x` and `y` are in different groups and pass the prefilter, counting each pair once."""
    is_canonical_order = (F.col("y.group") == F.col("y.largest")) | (
        F.col("x.group") < F.col("y.group")
    )
    return is_canonical_order & comparison.plausible(
        F.col("x.sketch"), F.col("y.sketch")
    )


def _assign_tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign the members outside each bucket's largest group to tiles as `x`, and all members as `y`.

    Any `x` and `y` from the same bucket share exactly one tile.
    """
    n_rows = F.ceil(F.col("outsiders") / TILE_SIDE)
    n_columns = F.ceil(F.col("size") / TILE_SIDE)

    def hash_to_tile(n_tiles: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n_tiles)

    def explode_tiles(n_tiles: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n_tiles - 1))

    member = F.struct(*members.columns)
    left = members.filter(F.col("group") != F.col("largest"))
    left = left.select(
        "bucket",
        hash_to_tile(n_rows).alias("row"),
        explode_tiles(n_columns).alias("column"),
        member.alias("x"),
    )
    return left, members.select(
        "bucket",
        explode_tiles(n_rows).alias("row"),
        hash_to_tile(n_columns).alias("column"),
        member.alias("y"),
    )


def _checkpoint_pairs(pairs: DataFrame) -> DataFrame:
    """Checkpoint the pairs and coalesce them to a partition count based on the number of pairs."""
    pairs, count = checkpoint_and_count(pairs)
    return pairs.coalesce(1 + count // PAIRS_PER_TASK)
