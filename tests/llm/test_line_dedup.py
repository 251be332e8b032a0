import random
import re
from itertools import combinations
from pathlib import Path
from unittest import mock

import pytest
import xxhash
from pyspark.sql import functions as F

from canlake.llm import line_dedup, queries
from canlake.llm.line_dedup import (
    LineSimilarity,
    line_fingerprints,
    remove_similar_lines,
    repeated_lines,
)
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    find_connected_components,
    generate_text,
    uses_python_workers,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def normalize_words(line):
    return [word for word in re.findall(r"[^\W_]+", line.lower()) if not word.isdigit()]


def simhash(line):
    votes, words = [0] * 64, {word.encode() for word in normalize_words(line)}
    for word in words:
        word_code = (xxhash.xxh64_intdigest(word, 42) << 4 | min(len(word), 15)) % 2**64
        weight = (
            min(len(word), 15) ** 2 * (2**39 // max(len(words), 128))
            + (word_code >> 32)
        ) >> 32
        hash_bits = xxhash.xxh64_intdigest(word_code.to_bytes(8, "little"), 42)
        votes = [
            vote + (weight if hash_bits >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return sum((vote > 0) << bit for bit, vote in enumerate(votes))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_duplicate_lines_brute_force(texts, similarity):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }

    def is_similar(a, b):
        x, y = (" ".join(normalize_words(lines[line_id])) for line_id in (a, b))
        return 100 * edit_distance(x, y) <= (100 - similarity.min_percent) * max(
            len(x), len(y)
        )

    components = find_connected_components(
        lines, [pair for pair in combinations(lines, 2) if is_similar(*pair)]
    )
    return sorted(
        (*line_id, *min_id)
        for line_id, min_id in components.items()
        if line_id != min_id
    )


def test_fingerprints_match_reference_simhash(spark):
    lines = [
        "One",
        "Two, two; TWO words",
        "x" * 400 + " y",
        generate_text(1, 30),
        generate_text(2, 20_000),
    ]
    actual = collect_sorted_rows(
        line_fingerprints(create_documents_df(spark, ["\n".join(lines)])),
        "line_no",
        "simhash",
    )
    assert [fingerprint % 2**64 for _, fingerprint in actual] == [
        simhash(line) for line in lines
    ]


@pytest.mark.parametrize("blocks, key_blocks", [(5, 2), (6, 3), (4, 1)])
def test_fingerprints_within_hamming_distance_share_a_key(blocks, key_blocks):
    masks = LineSimilarity(blocks=blocks, key_blocks=key_blocks).key_masks()
    for flipped_bits in combinations(range(64), blocks - key_blocks):
        assert not all(sum(1 << bit for bit in flipped_bits) & mask for mask in masks)


def test_within_edits_is_exact_on_typical_lines_and_terminates_on_huge_lines(spark):
    pairs = [
        (
            generate_text(seed, 30),
            replace_random_words(generate_text(seed, 30 - seed % 4), seed, seed % 12),
        )
        for seed in range(60)
    ]
    expected = [5 * edit_distance(a, b) <= max(len(a), len(b)) for a, b in pairs]
    huge_line = generate_text(1, 8_000)
    pairs += [
        (huge_line, "new start " + replace_random_words(huge_line, 1, 50)),
        (huge_line, " ".join(reversed(huge_line.split()))),
    ]
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "n int, a string, b string"
    )
    actual = collect_sorted_rows(
        pairs_df, "n", LineSimilarity().within_edits(pairs_df["a"], pairs_df["b"])
    )
    assert [is_similar for _, is_similar in actual] == [
        *expected,
        True,
        False,
    ] and 10 < sum(expected) < 50


def test_within_edits_is_exact_on_long_lines_with_prefix_removed(spark):
    line = (
        generate_text(1, 150)
        + " "
        + generate_text(2, 600)
        + " "
        + generate_text(1, 1_200)
    )[:12_000]
    rows = [
        (prefix_len, line, line[prefix_len:]) for prefix_len in (1_500, 2_400, 2_401)
    ]
    pairs_df = spark.createDataFrame(rows, "cut int, a string, b string")
    actual = collect_sorted_rows(
        pairs_df, "cut", LineSimilarity().within_edits(pairs_df["a"], pairs_df["b"])
    )
    assert actual == [(1_500, True), (2_400, True), (2_401, False)]


def test_typical_lines_never_use_unbounded_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_edits_by_piece", lambda a, b: F.raise_error(a).cast("int")
    )
    line = generate_text(1, 40)
    variants = [
        replace_random_words(line, 1, 2),
        "new start " + line,
        " ".join(reversed(line.split())),
    ]
    pairs_df = spark.createDataFrame(
        [(i, line, variant) for i, variant in enumerate(variants)],
        "n int, a string, b string",
    )
    actual = collect_sorted_rows(
        pairs_df, "n", LineSimilarity().within_edits(pairs_df["a"], pairs_df["b"])
    )
    assert actual == [(0, True), (1, True), (2, False)]


def test_clear_matches_and_mismatches_skip_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_is_within", lambda a, *_: F.raise_error(a).cast("boolean")
    )
    pairs = []
    for n_words in (60, 150, 400):
        line = generate_text(1, n_words)
        unrelated = generate_text(2, 2 * n_words)
        same_prefix = (line[:100] + unrelated)[: len(line)]
        pairs += [(line, unrelated[: len(line)], False), (line, same_prefix, False)]
        pairs += [
            (line, replace_random_words(line, 1, 3), True),
            (line, "new start " + line, True),
        ]
    pairs_df = spark.createDataFrame(
        [(i, a, b) for i, (a, b, _) in enumerate(pairs)], "n int, a string, b string"
    )
    actual = collect_sorted_rows(
        pairs_df, "n", LineSimilarity().within_edits(pairs_df["a"], pairs_df["b"])
    )
    assert actual == [(i, is_similar) for i, (*_, is_similar) in enumerate(pairs)]


def test_missing_snippet_count_is_lower_bound_on_edit_distance(spark):
    """Use synthetic lines with random edits or with one edit per snippet, which makes the bound tight."""
    rng, alphabet, pairs = random.Random(1), "abcdefghijklmnopqrstuvwxyz é日𝒳?", []
    for trial in range(600):
        line = "".join(rng.choices(alphabet, k=rng.randint(1, 90)))
        edited = list(line)
        prefix_len = rng.randint(0, len(line) // 4)
        for pos in range(len(line) - 1, -1, -rng.randint(3, 9)):
            edited[pos] = (
                rng.choice(["", "#", edited[pos] + rng.choice(alphabet)])
                if trial % 2
                else "#"
            )
        pairs += [
            (line, "".join(edited)),
            (line, line[prefix_len:] + "#" * rng.randint(0, prefix_len)),
        ]
    distances = [(a, b, edit_distance(a, b)) for a, b in pairs]
    pairs_df = spark.createDataFrame(
        [*distances, *((b, a, d) for a, b, d in distances)], "a string, b string, d int"
    )
    exceeds_limit = [
        line_dedup._lacks_snippets(pairs_df["a"], pairs_df["b"], pairs_df["d"] - delta)
        for delta in (0, 1)
    ]
    assert (
        pairs_df.filter(exceeds_limit[0]).isEmpty()
        and pairs_df.filter((pairs_df["d"] > 0) & exceeds_limit[1]).count() > 100
    )


def test_gap_check_alone_accepts_near_duplicates_with_shifted_words(spark, monkeypatch):
    for slow_check in ("_lacks_snippets", "_is_within"):
        monkeypatch.setattr(
            line_dedup, slow_check, lambda a, *_: F.raise_error(a).cast("boolean")
        )
    pairs = [
        (
            generate_text(1, n_words),
            "new start "
            + replace_random_words(generate_text(1, n_words), 1, n_words // 25),
        )
        for n_words in (30, 200, 20_000)
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    assert collect_sorted_rows(
        pairs_df, LineSimilarity().within_edits(pairs_df["a"], pairs_df["b"])
    ) == [(True,)] * len(pairs)


def test_gap_edit_count_is_upper_bound_on_edit_distance(spark):
    """Use synthetic lines of one- to four-byte characters, or from an alphabet so small that chunks repeat."""
    rng, pairs = random.Random(1), []
    for alphabet in ("abcdefghij é日𝒳", "aaaaaaaaaaaé") * 200:
        line = "".join(rng.choices(alphabet, k=rng.randint(1, 120)))
        edited = list(line)
        for pos in rng.choices(range(len(line)), k=rng.randint(0, 6)):
            edited[pos] = "".join(rng.choices(alphabet, k=rng.randint(0, 3)))
        pairs.append((line, "".join(edited), edit_distance(line, "".join(edited))))
    pairs_df = spark.createDataFrame(
        [*pairs, *((b, a, d) for a, b, d in pairs)], "a string, b string, d int"
    )
    within_limit = [
        line_dedup._gaps_within_edit_limit(
            pairs_df["a"], pairs_df["b"], pairs_df["d"] - delta
        )
        for delta in (0, 1)
    ]
    assert (
        pairs_df.filter(within_limit[1]).isEmpty()
        and pairs_df.filter(within_limit[0]).count() > 400
    )


def test_groups_match_brute_force(spark, nothing_is_broadcast):
    variants = [
        replace_random_words(generate_text(seed % 6, 16), seed, seed % 3)
        for seed in range(72)
    ]
    reordered_variants = [" ".join(reversed(line.split())) for line in variants[:12]]
    lines = [
        *reordered_variants,
        *variants,
        *(generate_text(seed, 8) for seed in range(100, 116)),
    ]
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    expected = find_duplicate_lines_brute_force(texts, LineSimilarity())
    assert (
        collect_sorted_rows(repeated_lines(create_documents_df(spark, texts)))
        == expected
    )
    assert len(expected) > len(lines) - len(set(lines))


def test_minhashes_are_not_shuffled_and_keys_use_bigint_ids(spark):
    texts = [replace_random_words(generate_text(1, 30), seed, 1) for seed in range(12)]
    with mock.patch.object(
        line_dedup, "materialize", wraps=line_dedup.materialize
    ) as materialize_spy:
        actual = collect_sorted_rows(repeated_lines(create_documents_df(spark, texts)))
    dfs_by_label = {label: df for (df, label), _ in materialize_spy.call_args_list}
    shuffle_column_counts = re.findall(
        r"Exchange\nInput \[(\d+)\]", get_physical_plan(dfs_by_label["minhashes"])
    )
    assert actual == [(doc_id, 0, 0, 0) for doc_id in range(1, 12)]
    assert (
        max(map(int, shuffle_column_counts)) < 8
        and dict(dfs_by_label["keys"].dtypes)["id"] == "bigint"
    )


def test_minhash_codegen_stays_below_jit_method_size_limit(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    texts_df = line_dedup._texts(
        create_documents_df(spark, [generate_text(1, 30)]), "doc_id", "text"
    )
    minhashes_df = line_dedup._minhashes(
        texts_df, line_dedup._fingerprints(texts_df, LineSimilarity()), LineSimilarity()
    )
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)",
                    get_physical_plan(minhashes_df, "codegen"),
                ),
            )
        )
        < 8000
    )


def test_shuffle_files_are_cleaned_up(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_block_manager.localDirsString()
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    docs_df = create_documents_df(
        spark,
        [replace_random_words(generate_text(1, 30), seed, 1) for seed in range(4)],
    )
    files_before = list_shuffle_files()
    duplicates_df = repeated_lines(docs_df)
    assert list_shuffle_files() <= files_before
    assert collect_sorted_rows(duplicates_df) == [
        (doc_id, 0, 0, 0) for doc_id in range(1, 4)
    ]


def test_shared_keys_are_kept_and_hot_key_is_spread_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = spark.range(20_000).withColumn("length", F.lit(9))
    id_col = F.col("id")
    hot_key = F.lit(-1)
    pair_key = F.shiftright(id_col, 1)
    unique_key = id_col + 10**6
    shared_keys_df = line_dedup._find_shared_keys(
        lines_df, F.array(hot_key, pair_key, unique_key)
    )
    assert collect_sorted_rows(shared_keys_df) == [
        (line_id, 9, key) for line_id in range(20_000) for key in (-1, line_id // 2)
    ]
    assert (
        shared_keys_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10_000
    )


def test_finds_near_duplicates_of_any_length(spark):
    pairs = [
        ("house", "mouse"),
        ("cart", "chart"),
        ("gold medal", "bold metal"),
        ("größere tür", "größte tür"),
    ]
    for seed, n_words in enumerate([7, 8, 16, 30, 55, 100, 420] * 6):
        pairs.append(
            (
                generate_text(seed, n_words),
                replace_random_words(
                    generate_text(seed, n_words), seed, max(n_words // 8, 1)
                ),
            )
        )
    pairs += [
        (
            generate_text(n_chars, 600)[: n_chars + 2],
            generate_text(n_chars, 600)[: n_chars * 9 // 10],
        )
        for n_chars in (50, 400, 3_000)
    ]
    actual = collect_sorted_rows(
        repeated_lines(
            create_documents_df(spark, ["\n".join(lines) for lines in zip(*pairs)])
        )
    )
    assert actual == [(1, line_no, 0, line_no) for line_no in range(len(pairs))]


def test_keeps_first_occurrence_and_handles_edge_cases(spark):
    long_line = generate_text(1, 3_000)
    rows = [
        (
            2,
            "Posted on 12 May.\nSecond thought\n\n---\n42",
            "Second thought\n\n---\n42",
            5,
            1,
        ),
        (
            1,
            "POSTED  on 3 may!\r\n\n---\n42\nposted on 4 May",
            "POSTED  on 3 may!\r\n\n---\n42",
            5,
            1,
        ),
        (3, "Second thought", "", 1, 1),
        (4, None, None, 0, 0),
        (5, "", "", 1, 0),
        *[(6, "Stored repeatedly", "Stored repeatedly", 1, 0)] * 1_000,
        (None, "Second thought", "Second thought", 1, 0),
        (7, long_line, long_line, 1, 0),
        (
            8,
            replace_random_words(long_line, 1, 1) + "\nIts own end",
            "Its own end",
            2,
            1,
        ),
    ]
    doc_ids, texts, *_ = zip(*rows)
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, doc_ids),
        "doc",
        "repeats",
        "line_no",
        "N_LINES",
    )
    result_df = remove_similar_lines(docs_df)
    expected = [(doc_id, *rest, "extra", "extra") for doc_id, _, *rest in rows]
    actual = collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "n_removed", "doc", "repeats"
    )
    assert actual == sorted(expected, key=lambda row: row[0] or 0)
    assert not uses_python_workers(get_physical_plan(result_df))


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(create_documents_df(spark, [])).collect() == []


def test_removes_duplicate_lines_from_stored_documents(
    spark, recorded_dir, stored_texts
):
    cleaned_texts = dict(
        collect_sorted_rows(
            queries.fuzzy_line_dedup(spark, recorded_dir), "doc_id", "text"
        )
    )
    lines_before, lines_after = (
        [line for text in texts.values() for line in text.split("\n") if line]
        for texts in (stored_texts, cleaned_texts)
    )
    assert cleaned_texts.keys() == stored_texts.keys()
    assert len(lines_after) == len(set(lines_after)) and set(lines_after) < set(
        lines_before
    )
    assert len(lines_after) > 0.95 * len(set(lines_before))
