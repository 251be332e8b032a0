"""Test that batched word splitting and tokenization match per-text reference implementations."""

import re
import tracemalloc
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from canlake.llm import tokens
from canlake.llm.text import alphanumeric, not_blank, iter_chunk_slices, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    reference_token_ids,
    generate_text,
)

EDGE_CASE_TEXT_BATCHES = st.lists(
    st.lists(
        st.sampled_from([*"aZs' \n\t\r.,1é×Σ \x85  \u0301日", "<|endoftext|>"])
    ).map("".join)
)
TOKENIZER_NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def load_encoder(name):
    return tokens.Encoder(
        Path(tokens.tokenizer_path(name)).read_text(encoding="utf-8"), end_id=2
    )


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize(
    "rule, pattern",
    [
        (not_blank, r"[^\x20\x09-\x0D]+"),
        (alphanumeric, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@settings(deadline=None)
@given(texts=EDGE_CASE_TEXT_BATCHES | st.lists(st.text()))
def test_split_words_matches_regex(rule, pattern, texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:], rule)
    flat_words = [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    actual = [
        flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [re.findall(pattern, lower_ascii(text)) for text in texts]


def test_chunk_slices_cover_each_text_once():
    texts = pa.array(["", "abc", "x" * 50, "", "de", "fghij", "k"])
    assert (
        sum(
            (
                texts[chunk_slice].to_pylist()
                for chunk_slice in iter_chunk_slices(texts, 8)
            ),
            [],
        )
        == texts.to_pylist()
    )
    assert len(list(iter_chunk_slices(texts, 8))) > 1


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_fragment_encoding_matches_full_text_encoding(name):
    encoder = load_encoder(name)

    @settings(deadline=None, max_examples=300)
    @given(
        texts=EDGE_CASE_TEXT_BATCHES
        | st.lists(st.text())
        | st.just(EDGE_CASE_TEXTS[1:])
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            reference_token_ids(name, text, 2) for text in texts
        ]

    assert_matches_reference()
    assert encoder._may_cut


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_plain_words_bypass_tokenizer_pipeline(name):
    encoder = load_encoder(name)
    text = " Größe ΟΔΟΣ Москва " + generate_text(1, 500)[:-1]
    encode_texts(encoder, ["warm up"])
    encoder._tokenizer = mock.Mock(wraps=encoder._tokenizer)
    assert encode_texts(encoder, [text]) == [reference_token_ids(name, text, 2)]
    encoder._tokenizer.encode.assert_not_called()


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_two_byte_characters_encode_correctly_at_any_position_in_word(name):
    texts = [
        "x {0} {0}{0}s\n{0}e A{0} e{0}t\nΣ{0}, {0}Σ.".format(chr(code_point))
        for code_point in range(0x800)
    ]
    assert encode_texts(load_encoder(name), texts) == [
        reference_token_ids(name, text, 2) for text in texts
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["olou"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("colour", "color")
        ),
        lambda tokenizer: setattr(
            tokenizer,
            "pre_tokenizer",
            pre_tokenizers.Sequence(
                [pre_tokenizers.Split("olou", "isolated"), tokenizer.pre_tokenizer]
            ),
        ),
    ],
)
def test_tokenizer_with_intra_word_rules_uses_full_pipeline(change):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(TOKENIZER_NAMES[0]))
    text = "a colourful word"
    change(tokenizer)
    (token_ids,) = encode_texts(tokens.Encoder(tokenizer.to_str(), end_id=2), [text])
    assert (
        token_ids
        == [*tokenizer.encode(text).ids, 2]
        != reference_token_ids(TOKENIZER_NAMES[0], text, 2)
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 2_000)
    encoder = load_encoder(TOKENIZER_NAMES[0])
    for seed in range(20):
        assert encode_texts(encoder, [generate_text(seed, 50)]) == [
            reference_token_ids(TOKENIZER_NAMES[0], generate_text(seed, 50), 2)
        ]
    assert len(encoder._fragments) < 200


def test_frequent_fragments_survive_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 2_000)
    encoder = load_encoder(TOKENIZER_NAMES[0])
    for text in [*["so common"] * 10, *(generate_text(seed, 50) for seed in range(10))]:
        assert encode_texts(encoder, [text]) == [
            reference_token_ids(TOKENIZER_NAMES[0], text, 2)
        ]
    assert b" common" in encoder._fragments.to_pylist()


def test_encoding_large_batch_has_bounded_peak_memory():
    encoder = load_encoder(TOKENIZER_NAMES[0])
    text = generate_text(1, 500)
    texts, (token_ids,) = pa.array([text] * 3_000), encode_texts(encoder, [text])
    tracemalloc.start()
    try:
        n_tokens = sum(
            len(encoder.encode(texts[chunk_slice])[0])
            for chunk_slice in iter_chunk_slices(texts)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_tokens == len(token_ids) * len(texts) and peak_bytes < 24 << 20


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(TOKENIZER_NAMES[0]))
    tokenizer.normalizer = normalizers.Prepend("_")
    token_ids, _ = tokens.Encoder(tokenizer.to_str(), end_id=2).encode(
        pa.array(["one two, three"])
    )
    assert np.array_equal(token_ids[:-1], tokenizer.encode("one two, three").ids)
