"""The insults and their obfuscated spellings in this file are synthetic test data."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from canlake.llm import queries
from canlake.llm.deobfuscation import CharacterModel, count_ngrams, build_lattice
from canlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

INSULTS = ("idiot", "loser", "stupid", "fool", "worthless")
CHARACTER_MODEL = CharacterModel(
    count_ngrams(
        pa.array(
            [generate_text(1, 3_000), *["you are a such an " + " ".join(INSULTS)] * 30]
        )
    )
)
OBFUSCATION_CASES = {
    "You 1d10t!": "you idiot!",
    "10$3r": "loser",
    "$tup!d, f00l.": "stupid, fool.",
    "w0rth1e55": "worthless",
    "st*pid": "stupid",
    "such an i d i o t you are": "such an idiot you are",
    "(l.o.s.e.r)": "(loser)",
    "s-t-u-p-1-d": "stupid",
    "stuuuuupid fooooool": "stupid fool",
    "l0000serrr": "loser",
}


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    texts = [generate_text(seed, 40) for seed in range(600)]
    texts[:100] = [f"{text} {rng.choice(INSULTS)} {text}" for text in texts[:100]]
    texts[70:100] = [f"{generate_text(0, 5)} copied idiot"] * 30
    docs_df = create_documents_df(spark, texts)
    return docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 100) AS toxic")


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples)


def test_restores_obfuscated_text():
    assert CHARACTER_MODEL.restore(pa.array(OBFUSCATION_CASES)).to_pylist() == list(
        OBFUSCATION_CASES.values()
    )


def test_unobfuscated_text_is_unchanged():
    texts = [
        "",
        "it costs $5 (or 10%) in 2024!",
        "a b",
        "1 2 3 4",
        "école\n日本語 fool!",
        "o",
        "o",
        "o",
        generate_text(2, 50),
    ]
    assert CHARACTER_MODEL.restore(pa.array(texts)).to_pylist() == texts


@settings(deadline=None)
@given(stretch=st.text("fol10$*. é", max_size=6).map(str.encode))
def test_decoder_finds_minimum_cost_path(stretch):
    min_costs = {}
    for path in itertools.product(*build_lattice(stretch)):
        total_cost, context = 0, 0
        for output, channel_cost in [*path, (b" ", 0)]:
            cost, context = CHARACTER_MODEL.step(context, output)
            total_cost += cost + channel_cost
        decoded = b"".join(output for output, _ in path)
        min_costs[decoded] = min(total_cost, min_costs.get(decoded, total_cost))
    assert min_costs[CHARACTER_MODEL.decode(stretch)] == pytest.approx(
        min(min_costs.values())
    )


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text("ab1$ .é\n")))
def test_texts_are_restored_independently_as_valid_utf8(texts):
    batch_result = CHARACTER_MODEL.restore(pa.array(texts, pa.string())).to_pylist()
    assert batch_result == [
        CHARACTER_MODEL.restore(pa.array([text])).to_pylist()[0] for text in texts
    ]


def test_detects_obfuscated_insults_unseen_in_training(spark, model):
    toxic_texts = [
        f"{generate_text(1_000, 30)} {obfuscated} {generate_text(1_001, 30)}"
        for obfuscated in OBFUSCATION_CASES
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "an idiom worth a stupor",
        f"{generate_text(0, 5)} copied",
        generate_text(1_002, 50_000),
    ]
    scored_df = score_toxicity(
        create_documents_df(
            spark, [*toxic_texts, f"{clean_texts[-1]} f00l", *clean_texts]
        ),
        model,
    )
    assert [
        row[1] for row in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ] == [1] * (len(toxic_texts) + 1) + [0] * len(clean_texts)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == scored_df.count()


def test_drop_toxic_preserves_clean_rows_and_scores_once(spark, model):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, ["idiot", "fine", "fine", None], [1, 2, 2, None]),
        "score",
        "predicted",
        "row",
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (None, "extra"),
        (2, "extra"),
        (2, "extra"),
    ]
    assert get_physical_plan(filtered_df, "simple").count("ArrowEvalPython") == 1


def test_model_trained_on_capped_sample_predicts_correctly(spark, examples):
    sampled_model = train_toxicity_model(*examples, max_training_rows=300)
    assert collect_sorted_rows(
        score_toxicity(create_documents_df(spark, ["idiot", "fine"]), sampled_model),
        "doc_id",
        "predicted",
    ) == [(0, 1), (1, 0)]


def test_model_trained_without_valid_labels_predicts_non_toxic(spark):
    empty_df = create_documents_df(spark, [])
    model = train_toxicity_model(
        empty_df, spark.sql("VALUES (1L, NULL), (NULL, 1) AS labels(doc_id, toxic)")
    )
    assert score_toxicity(empty_df, model).collect() == []
    assert collect_sorted_rows(
        score_toxicity(create_documents_df(spark, ["1d10t", None]), model), "predicted"
    ) == [(0,), (0,)]


def test_held_out_accuracy_on_stored_documents(spark, large_dir):
    labels_df, docs_df = (
        queries.read_corpus_table(spark, large_dir, name)
        for name in ("labels", "documents")
    )
    held_out_df = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .join(docs_df, "doc_id")
    )
    confusion_matrix = Counter(
        collect_sorted_rows(
            held_out_df.filter("lang = 'en' OR toxic = 0"), "toxic", "predicted"
        )
    )
    assert (
        confusion_matrix[1, 1] > 7 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )
