from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from canlake.llm import linking, queries
from canlake.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
    compute_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    create_documents_df,
    replace_random_words,
    find_connected_components,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def shingles(text):
    words = split_on_whitespace(lower_ascii(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_near_duplicates_brute_force(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlap_counts.items()
        if 100 * overlap >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in find_connected_components(shingle_sets, edges).items()
    )


def test_stored_documents_match_brute_force(spark, recorded_dir, stored_texts):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, recorded_dir)
    ) == find_near_duplicates_brute_force(stored_texts)


def test_borderline_transitive_and_edge_case_texts_match_brute_force(
    spark, nothing_is_broadcast, monkeypatch
):
    monkeypatch.setattr(linking, "TILE_SIDE", 4)
    words = generate_text(1, 400).split()
    at_and_below_threshold = [
        " ".join(words[:104]),
        " ".join(words[:79]),
        " ".join(words[200:304]),
        " ".join(words[200:278]),
    ]
    chained_texts = [
        " ".join(generate_text(2, 300).split()[shift : shift + 100])
        for shift in range(200, 0, -10)
    ]
    variants = [
        replace_random_words(generate_text(3, 120), seed, 1 + seed % 5)
        for seed in range(80)
    ]
    long_texts = [
        generate_text(4, 80_000),
        replace_random_words(generate_text(4, 80_000), 1, 500),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_and_below_threshold,
        *chained_texts,
        *variants,
        *long_texts,
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, texts))
    ) == find_near_duplicates_brute_force(dict(enumerate(texts)))


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = create_documents_df(
        spark, ["a b", "a b", "A B", "a b", "c"], ids=[1, 1, 2, None, 3]
    )
    docs_df = add_conflicting_columns(
        docs_df, "id", "kept", "component_id", "signature"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
        (3, "extra"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_sketch_estimation_error_shrinks_as_similarity_increases(spark):
    texts = [
        replace_random_words(generate_text(5, 1000), n_edits, n_edits)
        for n_edits in range(40)
    ]
    signatures_df = compute_signatures(create_documents_df(spark, texts))
    base_sketch = F.lit(signatures_df.filter("id = 0").first()["sketch"])
    for doc_id, estimate in collect_sorted_rows(
        signatures_df,
        "id",
        MinHash().estimated_similarity(base_sketch, F.col("sketch")),
    ):
        a, b = shingles(texts[0]), shingles(texts[doc_id])
        jaccard = len(a & b) / len(a | b)
        assert estimate == pytest.approx(jaccard, abs=0.2 * (1 - jaccard) ** 0.5)


def test_sketch_filter_has_no_false_negatives_and_few_false_positives(spark):
    texts = [
        replace_random_words(generate_text(6, 150), seed, seed % 9)
        for seed in range(300)
    ]
    signatures_df = compute_signatures(create_documents_df(spark, texts)).select(
        "id", F.struct("sketch", "set_sketch", "n_shingles").alias("own")
    )
    base_sketch = F.struct(
        *(
            F.lit(value).alias(name)
            for name, value in signatures_df.filter("id = 0")
            .first()
            .own.asDict()
            .items()
        )
    )
    candidate_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            signatures_df.filter(MinHash().may_be_linked(base_sketch, F.col("own"))),
            "id",
        )
    }
    shingle_sets = list(map(shingles, texts))
    similar_ids = {
        doc_id
        for doc_id, doc_shingles in enumerate(shingle_sets)
        if 4 * len(doc_shingles & shingle_sets[0])
        >= 3 * len(doc_shingles | shingle_sets[0])
    }
    assert similar_ids <= candidate_ids and len(candidate_ids - similar_ids) < 0.1 * (
        len(texts) - len(similar_ids)
    )


def test_large_groups_are_connected_without_comparing_all_pairs(spark):
    """Odd and even items share one bucket. Item 0 matches nothing, so it cannot link items as the bucket leader."""
    items_df = spark.range(3_000).select(
        "id", F.array(F.lit(7)).alias("buckets"), (F.col("id") % 2).alias("sketch")
    )
    comparison_counts = []

    def load_contents(endpoints_df):
        comparison_counts.append(endpoints_df.count() // 2)
        return items_df.select("id", F.col("id").alias("content"))

    comparison = linking.Comparison(
        lambda a, b: a == b, load_contents, lambda a, b: F.least(a, b) > 0
    )
    groups_df = linking.find_similar_groups(items_df, comparison)
    assert collect_sorted_rows(groups_df) == [
        (node, 2 - node % 2) for node in range(3, 3_000)
    ]
    assert sum(comparison_counts) < 10 * 3_000
