from itertools import combinations
from unittest import mock

from pyspark.sql import functions as F

from canlake.llm import linking
from tests.llm.support import find_connected_components
from tests.support import collect_sorted_rows


def test_tiled_comparison_matches_brute_force_without_materializing_all_pairs(
    spark, nothing_is_broadcast
):
    buckets = {item_id: [item_id % 2, 2 + item_id % 3] for item_id in range(400)}
    matching_diffs = [150, 203, 333]
    rows = [(item_id, keys, item_id % 7) for item_id, keys in buckets.items()]
    items_df = spark.createDataFrame(rows, "id long, buckets array<long>, sketch long")
    comparison = linking.Comparison(
        plausible=lambda a, b: F.abs(a - b) <= 3,
        contents=lambda ids_df: ids_df.distinct().withColumn("content", F.col("id")),
        similar=lambda a, b: F.abs(a - b).isin(matching_diffs),
        in_tiles=True,
    )
    with mock.patch.object(linking, "_merged", wraps=linking._merged) as merge_spy:
        actual = collect_sorted_rows(linking.find_similar_groups(items_df, comparison))

    candidate_pairs = [
        (a, b)
        for a, b in combinations(buckets, 2)
        if {*buckets[a]} & {*buckets[b]} and abs(a % 7 - b % 7) <= 3
    ]
    components = find_connected_components(
        buckets, [(a, b) for a, b in candidate_pairs if b - a in matching_diffs]
    )
    assert (
        actual
        == [
            (item_id, min_id)
            for item_id, min_id in components.items()
            if item_id != min_id
        ]
        and len(actual) > 100
    )
    assert (
        sum(call.args[1].count() for call in merge_spy.call_args_list)
        < len(candidate_pairs) / 10
    )
