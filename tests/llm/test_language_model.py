import math
import random
import zlib
from collections import Counter
from itertools import product
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pytest

from canlake.llm import queries
from canlake.llm.language_model import (
    FIRST_WORD_UNIT,
    ClassSettings,
    score_texts,
    train_class_model,
)
from canlake.llm.text import split_words
from canlake.llm.word_classes import find_best_classes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    create_documents_df,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

SMALL_SETTINGS = ClassSettings(
    classes=4, clustered_words=5, min_count=1, sweeps=1, broadcast_words=5
)


def tokens(text):
    return [*split_on_whitespace(lower_ascii(text)), None]


def reference_baseline_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_text = [[counts[token] for token in tokens(text)] for text in texts]
    return [
        (
            len(row),
            sum(map(bool, row)),
            sum(math.log10((count + 0.1) / total) for count in row),
        )
        for row in counts_per_text
    ]


def compute_log_likelihood(bigrams, assignment, num_classes):
    one_hot = np.eye(num_classes)[assignment]
    class_bigrams = one_hot.T @ bigrams @ one_hot
    terms = [
        (counts * np.log(np.maximum(counts, 1))).sum()
        for counts in (class_bigrams, class_bigrams.sum(0), class_bigrams.sum(1))
    ]
    return terms[0] - terms[1] - terms[2]


def test_baseline_matches_reference_and_model_outperforms_it(
    spark, recorded_dir, stored_texts
):
    rows = collect_sorted_rows(queries.class_model_scores(spark, recorded_dir))
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in stored_texts
    }
    training_texts = [
        text for doc_id, text in stored_texts.items() if not held_out[doc_id]
    ]
    total_tokens = sum(len(tokens(text)) for text in training_texts)
    expected = zip(
        stored_texts, reference_baseline_scores(training_texts, stored_texts.values())
    )
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (doc_id, held_out[doc_id], n_tokens, n_known, total_tokens, base_score)
            for doc_id, (n_tokens, n_known, base_score) in expected
        ],
    )
    assert sum(row[6] for row in rows if row[1]) > sum(row[5] for row in rows if row[1])


def test_best_class_per_word_matches_brute_force():
    rng = np.random.default_rng(1)
    bigrams = rng.poisson(0.7, (30, 30)) * rng.integers(1, 20, (30, 30)).astype(float)
    assignment = rng.integers(1, 6, 30)
    one_hot = np.eye(6)[assignment]
    best_classes = find_best_classes(
        one_hot.T @ bigrams @ one_hot,
        assignment,
        bigrams @ one_hot,
        bigrams.T @ one_hot,
        bigrams.diagonal(),
    )
    for word in range(30):
        log_likelihoods = [
            compute_log_likelihood(
                bigrams, np.where(np.arange(30) == word, target_class, assignment), 6
            )
            for target_class in range(1, 6)
        ]
        assert log_likelihoods[best_classes[word] - 1] == pytest.approx(
            max(log_likelihoods), abs=1e-5
        )


def test_clustering_separates_parts_of_speech(spark):
    pos_groups = ["the a this that", "cat dog bird fish cow", "runs sleeps eats sings"]
    rng = random.Random(1)
    texts = [
        " ".join(rng.choice(group.split()) for group in pos_groups) for _ in range(400)
    ]
    model = train_class_model(
        create_documents_df(spark, texts), ClassSettings(classes=6)
    )
    words = [word.decode() for word in model.parameters.lexicon.words.to_pylist()]
    class_by_word = dict(zip(words, model.parameters.class_of[FIRST_WORD_UNIT:]))
    classes_per_group = [
        {class_by_word[word] for word in group.split()} for group in pos_groups
    ]
    assert sum(map(len, classes_per_group)) == len(set.union(*classes_per_group))
    (_, fluent_perplexity), (_, shuffled_perplexity) = collect_sorted_rows(
        score_texts(create_documents_df(spark, ["a cow sings", "sings a cow"]), model),
        "doc_id",
        "perplexity",
    )
    assert fluent_perplexity < 5 and shuffled_perplexity > 50


def test_next_token_probabilities_sum_to_one(spark):
    texts = [generate_text(seed % 7, 20 + seed) for seed in range(20)]
    model = train_class_model(create_documents_df(spark, texts), SMALL_SETTINGS)
    parameters = model.parameters
    vocabulary = sorted({word for text in texts for word in text.split()})

    def get_unit_ids(words):
        return parameters.lexicon.look_up(split_words(pa.array(words)))[0]

    oov_words = [
        "unseen" + "".join(suffix)
        for suffix in product(ascii_lowercase + digits, repeat=3)
    ]
    words = vocabulary + list(dict(zip(get_unit_ids(oov_words), oov_words)).values())
    scores = np.array(
        [
            score
            for _, score in collect_sorted_rows(
                score_texts(create_documents_df(spark, [*words, ""]), model),
                "doc_id",
                "score",
            )
        ]
    )
    scores[:-1] -= parameters.transitions[parameters.class_of[get_unit_ids(words)], 0]
    assert (10**scores).sum() == pytest.approx(1, abs=1e-3)


def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    doc_ids = [None, *range(1, len(EDGE_CASE_TEXTS))] * 2 + [99]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, doc_ids), "id", "row", "score", "rare"
    )
    results = []
    for settings in (
        SMALL_SETTINGS,
        ClassSettings(**vars(SMALL_SETTINGS) | {"broadcast_words": 100_000}),
    ):
        results.append(
            collect_sorted_rows(
                score_texts(
                    docs,
                    train_class_model(
                        docs.filter("doc_id IS DISTINCT FROM 5"), settings
                    ),
                )
            )
        )
    expected = reference_baseline_scores(
        [text for doc_id, text in zip(doc_ids, texts) if doc_id != 5], texts
    )
    assert_same_rows(
        [row[:4] for row in results[0]],
        [(doc_id, *row) for doc_id, row in zip(doc_ids, expected)],
    )
    assert_same_rows(*results)


def test_empty_tables(spark):
    model = train_class_model(create_documents_df(spark, []), SMALL_SETTINGS)
    assert score_texts(create_documents_df(spark, []), model).collect() == []
    (row,) = score_texts(create_documents_df(spark, ["two words"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -math.inf < row.score < 0
