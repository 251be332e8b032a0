import random
from collections import Counter

from canlake.llm import queries
from canlake.llm.quality import clean_documents, first_failed_rule
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    create_documents_df,
    generate_text,
    uses_python_workers,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_stored_documents_match_brute_force_and_labels(
    spark, recorded_dir, stored_texts
):
    result_df = queries.line_quality(spark, recorded_dir)
    assert collect_sorted_rows(result_df, *METRIC_COLUMNS) == [
        (doc_id, *reference_metrics(text))
        for doc_id, text in sorted(stored_texts.items())
    ]
    assert not uses_python_workers(get_physical_plan(result_df))
    labelled_df = result_df.filter("NOT base_failed").join(
        queries.read_corpus_table(spark, recorded_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a", "b", "A", "é#", " ", " ", "\n", "\t", "\r"], k=size))
        for size in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 60_000) + " " + generate_text(1, 100),
        "line\n" * 30_000,
    ]
    result_df = clean_documents(create_documents_df(spark, texts)).filter(
        "kept OR n_repeat_words >= 0"
    )
    assert collect_sorted_rows(result_df, *METRIC_COLUMNS) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_flags_expected_lines(spark):
    expected_rules = {
        "A plain sentence.": None,
        '  She said: "Go home!"\r': None,
        " \t": None,
        "It costs $5, or 3% more than a year ago.": None,
        generate_text(1, 40)[:-1]: None,
        generate_text(1, 60) + " It is licensed under a treaty.": None,
        "Home | Products | About us | Contact.": "navigation",
        "News » World » Europe": "navigation",
        "Read more...": "navigation",
        "This site USES COOKIES.": "boilerplate",
        "© 2020 Somebody. All rights reserved.": "boilerplate",
        "A heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today.": "punctuation",
    }
    docs_df = create_documents_df(spark, list(expected_rules))
    assert (
        dict(collect_sorted_rows(docs_df, "text", first_failed_rule(docs_df["text"])))
        == expected_rules
    )


def test_document_is_kept_when_removed_text_is_within_limit(spark):
    body = generate_text(1, 200)[:699] + "."
    texts = [f"{'m' * 300}\n{body}\n", f"{'m' * 301}\n{body}", "Too short.", None]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts * 2, [0, 1, 2, None] * 2),
        "row",
        "report",
        "KEPT",
    )
    result_df = clean_documents(docs_df)
    expected = [
        (None, "", False),
        (0, f"{body}\n", True),
        (1, body, False),
        (2, "Too short.", False),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "clean_text", "kept") == [
        row for row in expected for _ in range(2)
    ]
    assert set(docs_df.columns) - set(result_df.columns) == {"KEPT"}


def test_empty_input_returns_no_rows(spark):
    assert clean_documents(create_documents_df(spark, [])).collect() == []
