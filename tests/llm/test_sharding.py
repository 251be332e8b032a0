import math
import zlib
from collections import Counter

import pytest
import xxhash

from canlake.llm import queries
from canlake.llm.sharding import assign_shards, moved_rows, shard_of, write_shards
from tests.llm.support import create_documents_df, add_conflicting_columns
from tests.support import collect_sorted_rows


def reference_shard(key, n_shards):
    seed = xxhash.xxh64_intdigest(
        key.to_bytes(8, "little", signed=True), xxhash.xxh64_intdigest(bytes(4), 42)
    )
    return max(
        range(n_shards),
        key=lambda shard: xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed),
    )


def assert_contiguous_slots(sharded_df):
    slots = collect_sorted_rows(sharded_df, "shard", "slot")
    assert slots == [
        (shard, slot)
        for shard, size in Counter(row[0] for row in slots).items()
        for slot in range(size)
    ]


@pytest.fixture
def keys(spark):
    return spark.range(40_000).toDF("doc_id")


def test_stored_documents_match_brute_force(spark, recorded_dir, stored_texts):
    sharded_df = queries.rendezvous_shards(spark, recorded_dir)
    expected = [
        (
            doc_id,
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
            "key",
            reference_shard(doc_id, 40),
            reference_shard(doc_id, 41),
        )
        for doc_id, text in sorted(stored_texts.items())
    ]
    assert collect_sorted_rows(sharded_df.drop("slot")) == expected
    assert_contiguous_slots(sharded_df)


def test_shard_sizes_are_proportional_to_weights(keys):
    sizes = dict(
        collect_sorted_rows(
            keys.groupBy(shard_of("doc_id", {0: 1, 3: 2.5, 5: 0, 9: 0.5})).count()
        )
    )
    assert sizes == pytest.approx({0: 10_000, 3: 25_000, 9: 5_000}, rel=0.04)


@pytest.mark.parametrize(
    "new, column, shard, share",
    [
        (5, "new_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "old_shard", 1, 1 / 4),
        ({0: 1, 1: 1, 2: 3, 3: 1}, "new_shard", 2, 1 / 4),
    ],
)
def test_resharding_moves_rows_only_into_or_out_of_changed_shard(
    keys, new, column, shard, share
):
    assert collect_sorted_rows(moved_rows(keys, 4, new).groupBy(column).count()) == [
        (shard, pytest.approx(40_000 * share, rel=0.04))
    ]


def test_null_duplicate_and_hot_keys_get_contiguous_slots(spark):
    doc_ids = [None, None, 1, 1, *[7] * 300, *range(100)]
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark, [None, None, "", "", *map(str, range(400))], doc_ids
        ),
        "order",
        "block",
        "SLOT",
    )
    sharded_df = assign_shards(docs_df, 3)
    assert_contiguous_slots(sharded_df)
    assert sharded_df.count() == len(doc_ids) and sharded_df.select(
        "doc_id", "shard", "order"
    ).distinct().count() == len(set(doc_ids))
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []


def test_output_is_partitioned_by_shard(spark, keys, tmp_path):
    write_shards(keys, str(tmp_path / "out"), 4)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))
    ) == collect_sorted_rows(keys, "doc_id", shard_of("doc_id", 4))


@pytest.mark.parametrize("layout", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}])
def test_rejects_layout_with_invalid_weights(spark, layout):
    with pytest.raises(ValueError):
        shard_of("doc_id", layout)
