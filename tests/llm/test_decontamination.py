import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from canlake.llm import queries
from canlake.llm.decontamination import (
    MatchLimits,
    SuffixAutomaton,
    decontaminate,
    find_contamination,
)
from canlake.llm.text import alphanumeric, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

TEXTS = st.lists(st.sampled_from("abc"), max_size=25).map(" ".join)


def words_of(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def build_ngram_index(items, limits=MatchLimits()):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        size = limits.window(len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index[words[start : start + size]].add(str(item_id))
    return ngram_index


def find_ngram_matches(text, ngram_index):
    words = words_of(text)
    sizes = {len(ngram) for ngram in ngram_index}
    spans = (
        (start, start + size)
        for size in sizes
        for start in range(len(words) - size + 1)
    )
    return sorted(
        (start, end, ngram_index[words[start:end]])
        for start, end in spans
        if words[start:end] in ngram_index
    )


def summarize_contamination(text, ngram_index):
    matches = find_ngram_matches(text, ngram_index)
    matched_positions = {
        position for start, end, _ in matches for position in range(start, end)
    }
    return (
        len(words_of(text)),
        len(matched_positions),
        sorted({item for *_, items in matches for item in items}),
    )


def create_benchmark_df(spark, items):
    return create_documents_df(
        spark, [text for _, text in items], [item_id for item_id, _ in items]
    ).toDF("item_id", "text")


@settings(deadline=None, max_examples=500)
@given(
    items=st.lists(TEXTS, max_size=6),
    text=TEXTS,
    words=st.integers(1, 6),
    percent=st.sampled_from([40, 100]),
)
def test_suffix_automaton_matches_brute_force_ngram_search(items, text, words, percent):
    limits = MatchLimits(words, percent)
    text = f"{text} other {text}"
    automaton = SuffixAutomaton(
        [str(item_id) for item_id in range(len(items))],
        pa.array(items, pa.string()),
        limits,
    )
    matches = sorted(automaton.matches(split_words(pa.array([text]), alphanumeric)))
    assert matches == find_ngram_matches(
        text, build_ngram_index(enumerate(items), limits)
    )


def test_stored_documents_match_brute_force(spark, recorded_dir, stored_texts):
    items = pq.read_table(f"{recorded_dir}/benchmark.parquet").to_pylist()
    ngram_index = build_ngram_index((item["item_id"], item["text"]) for item in items)
    summaries = (
        (doc_id, *summarize_contamination(text, ngram_index))
        for doc_id, text in sorted(stored_texts.items())
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in summaries
    ]
    assert collect_sorted_rows(
        queries.benchmark_hits(spark, recorded_dir)
    ) == expected and any(row[-1] for row in expected)


def test_edge_case_results_are_independent_of_block_size(spark):
    rng = random.Random(1)
    repetitive_texts = [
        " ".join(rng.choices("ab", k=rng.randint(8, 40))) for _ in range(40)
    ]
    items = [
        *enumerate([*repetitive_texts[:12], None, "", "?!", "ONE", "école"]),
        (3, "two WORDS"),
        (3, "two WORDS"),
    ]
    texts = [
        *repetitive_texts[12:],
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000) + repetitive_texts[0],
    ]
    expected = [
        (doc_id, *summarize_contamination(text, build_ngram_index(items)))
        for doc_id, text in enumerate(texts)
    ]
    for block_bytes in (1 << 20, 300):
        result = find_contamination(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, items),
            block_bytes=block_bytes,
        )
        assert (
            collect_sorted_rows(result, "doc_id", "n_words", "n_hit", "item_ids")
            == expected
        )


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    item_text = generate_text(1, 12)
    clean_text = generate_text(2, 30)
    texts = [
        f"{clean_text} «x» {item_text.replace(' ', ', ')} End.",
        item_text,
        clean_text,
        clean_text,
        None,
        " ".join(item_text.split()[:9]),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, [0, 1, 2, 2, 3, None]),
        "n_hit",
        "found",
        "row",
        "clean_text",
    )
    cleaned = decontaminate(docs, create_benchmark_df(spark, [(None, item_text)]))
    assert cleaned.columns == docs.columns and collect_sorted_rows(
        cleaned.select("n_hit").distinct()
    ) == [("extra",)]
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (None, texts[5]),
        (0, f"{clean_text} «x» . End."),
        (2, clean_text),
        (2, clean_text),
        (3, None),
    ]


def test_removes_matches_created_by_span_removal(spark):
    result = find_contamination(
        create_documents_df(spark, ["x a b a b c d c d y"]),
        create_benchmark_df(spark, [(1, "a b c d")]),
    )
    assert collect_sorted_rows(result, "n_hit", "clean_text") == [(4, "x  y")]


def test_span_removal_leaves_no_matches_across_benchmark_blocks(spark):
    benchmark = create_benchmark_df(spark, list(enumerate(["a b", "c d", "e f"])))
    docs = add_conflicting_columns(
        create_documents_df(spark, ["x a c e f d b y", "x e c a b d f y", "x y", None]),
        "found",
        "again",
    )
    expected = [
        (0, 2, "x  y", "extra"),
        (1, 2, "x  y", "extra"),
        (2, 0, "x y", "extra"),
        (3, 0, None, "extra"),
    ]
    for block_bytes in (1 << 20, 5):
        result = find_contamination(docs, benchmark, block_bytes=block_bytes)
        assert (
            collect_sorted_rows(result, "doc_id", "n_hit", "clean_text", "again")
            == expected
        )


def test_handles_empty_tables_and_avoids_shuffle(spark, recorded_dir):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result = find_contamination(
        queries.read_corpus_table(spark, recorded_dir, "documents"),
        create_benchmark_df(spark, []),
    )
    assert result.filter(
        "n_hit > 0 OR clean_text <> text"
    ).isEmpty() and "Exchange" not in get_physical_plan(result)
