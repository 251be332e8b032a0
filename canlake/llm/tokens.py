"""Cached tokenization with a `tokenizers` file. Matches whole-text encoding but runs several times faster."""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import compress, pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from canlake.llm.broadcasts import broadcast_model
from canlake.llm.text import (
    between,
    from_bytes_and_offsets,
    lengths_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
)

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
# Per-worker cache size limit, covering fragments and their ids. Above it, the least used fragments are evicted.
MEMORY_BYTES = 8 << 20
# Overhead per cache entry (two offsets and a usage count), and the decay factor applied to counts on each eviction.
ENTRY_BYTES, FADING = 16, 0.95
FRAGMENTS_PER_CALL = 96
# Covers every kind of split point. If splitting changes its token ids, the encoder falls back to whole texts.
PROBE_TEXT = "It's one, two.Three  \n\nfour\n é ñ\tcinq... (6.5%), a-b,c \n end. "
# Latin, Greek and Cyrillic letters. Unicode composition never merges two of them.
LETTERS = [chr(code_point) for code_point in range(0x500) if chr(code_point).isalpha()]
# Normalisers and pre-tokenizers that handle a letter the same way in any word, identified by pattern or else by type.
CHARACTER_LEVEL_STEPS = {
    "NFC",
    "Lowercase",
    "ByteLevel",
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise RuntimeError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return str(Path(folder) / name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast:
    """Broadcast an `Encoder` that each Python worker loads once and reuses, along with its cache, across tasks."""
    return broadcast_model(
        spark, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    )


class Encoder:
    """Encodes texts by splitting them into fragments and caching each fragment's token ids.

    Texts are split only where the tokenizer's own pre-tokenizer splits: before a space or line feed that follows a
    visible character, and before a comma or full stop that follows a letter. Most fragments in a corpus are cache
    hits. Most misses are plain words (one whitespace character followed by letters), which go directly to the
    tokenizer's model, because normalising and pre-tokenizing them would cost more than computing their ids.
    """

    def __init__(self, definition: str, end_id: int):
        self.definition, self.end_id = definition, end_id
        self._fragments = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.float32)
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets of the texts."""
        ids, offsets = self._encode(texts, self._may_cut)
        self._forget_rare()
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _may_cut(self) -> bool:
        ids, _ = self._encode(pa.array([PROBE_TEXT]), cut=True)
        return (
            ids.tolist()
            == self._tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        return str.maketrans(_build_character_map(self._tokenizer))

    @cached_property
    def _plain_word(self) -> re.Pattern:
        spaces, letters = (
            "".join(filter(predicate, map(chr, self._spelling)))
            for predicate in (str.isspace, str.isalpha)
        )
        return re.compile(f"[{spaces}][{letters}]+" if spaces and letters else "(?!)")

    def _forget_rare(self) -> None:
        """If the cache is full, evict the least used fragments down to half capacity and decay the usage counts."""
        if (
            sum(
                array.nbytes
                for array in (self._fragments, self._uses, self._ids, self._bounds)
            )
            <= MEMORY_BYTES
        ):
            return
        order = np.argsort(-self._uses, kind="stable")
        lengths = np.diff(self._bounds)
        sizes = (
            pc.binary_length(self._fragments).to_numpy()
            + lengths * self._ids.itemsize
            + ENTRY_BYTES
        )
        retained = order[np.cumsum(sizes[order]) <= MEMORY_BYTES // 2]
        self._fragments, self._uses = (
            self._fragments.take(retained),
            self._uses[retained] * FADING,
        )
        self._ids, self._bounds = self._ids[
            concat_ranges(self._bounds[retained], lengths[retained])
        ], lengths_to_offsets(lengths[retained])

    def _encode(self, texts: pa.Array, cut: bool) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes_and_offsets(texts)
        is_split = _safe_split_mask(data) if cut else np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        encoded = from_bytes_and_offsets(data, splits).dictionary_encode()
        entries = self._entries_of(encoded.dictionary, cut)
        codes = encoded.indices.to_numpy()
        starts = self._bounds[entries]
        lengths = (self._bounds[entries + 1] - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(splits, text_offsets)],
        )

    def _entries_of(self, fragments: pa.Array, cut: bool) -> np.ndarray:
        """Return the cache index of each distinct fragment, encoding and inserting any cache misses."""
        entries = np.full(len(fragments) + 1, -1)
        entries[pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()] = (
            np.arange(len(self._fragments))
        )
        misses = np.flatnonzero(entries[:-1] < 0)
        decoded = _decode_fragments(fragments.take(misses))
        is_plain = np.fromiter(map(self._plain_word.fullmatch, decoded), bool) & cut
        word_ids, word_lengths = self._encode_words(compress(decoded, is_plain))
        other_ids, other_lengths = self._encode_others(
            fragments.take(misses[~is_plain]), may_join=cut
        )
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        lengths = np.concatenate([word_lengths, other_lengths])
        entries[misses] = len(self._fragments) + np.arange(len(misses))
        self._fragments = pa.concat_arrays([self._fragments, fragments.take(misses)])
        self._ids = np.concatenate([self._ids, word_ids, other_ids])
        self._bounds = np.concatenate(
            [self._bounds, self._bounds[-1] + np.cumsum(lengths)]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[entries[:-1]] += 1
        return entries[:-1]

    def _encode_words(self, words: Iterator[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words, returning the token ids and the token count per word."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids = []
        offsets = [0]
        for word in words:
            ids += [token.id for token in tokenize(word.translate(char_map))]
            offsets.append(len(ids))
        return np.array(ids, "<u4"), np.diff(offsets)

    def _encode_others(
        self, fragments: pa.Array, may_join: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode arbitrary fragments, returning the token ids and the token count per fragment."""
        # The tokenizer is fastest on sentence-length input, so concatenate fragments that meet at a safe split point.
        data, offsets = to_bytes_and_offsets(fragments)
        is_joined = (
            _safe_split_mask(data)[offsets]
            & (np.arange(len(offsets)) % FRAGMENTS_PER_CALL > 0)
            & may_join
        )
        decoded = _decode_fragments(fragments)
        ids = []
        lengths = [np.zeros(0, np.int64)]
        for start, end in pairwise(np.flatnonzero(~is_joined).tolist()):
            encoding = self._tokenizer.encode(
                "".join(decoded[start:end]), add_special_tokens=False
            )
            char_offsets = np.cumsum([0, *map(len, decoded[start : end - 1])])
            fragment_indices = (
                np.searchsorted(
                    char_offsets, [pos for pos, _ in encoding.offsets], "right"
                )
                - 1
            )
            ids += encoding.ids
            lengths.append(np.bincount(fragment_indices, minlength=end - start))
        return np.array(ids, "<u4"), np.concatenate(lengths)


def _decode_fragments(fragments: pa.Array) -> list[str]:
    return [
        fragment.decode(errors="replace")
        for fragment in fragments.to_numpy(zero_copy_only=False)
    ]


def _build_character_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map letters that do not split a word, and whitespace that can prefix one, to their preprocessed form."""
    if not _has_character_level_preprocessing(tokenizer):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    char_map = {}
    for space in " \n":
        match pre_tokenize(f"a{space}a"):
            case ["a", word] if word.endswith("a"):
                char_map[space] = word[:-1]
    for letter in LETTERS:
        match pre_tokenize(f"a{letter}a"):
            case [word] if word[0] == word[-1] == "a":
                char_map[letter] = word[1:-1]
    return char_map


def _has_character_level_preprocessing(tokenizer: Tokenizer) -> bool:
    """Check that all preprocessing steps are known to be character-level and no added token can occur inside a word."""

    def is_supported(step: dict | None) -> bool:
        if step and step["type"] == "Sequence":
            return all(
                map(
                    is_supported,
                    step.get("normalizers") or step.get("pretokenizers") or [],
                )
            )
        return (
            not step
            or step.get("pattern", {}).get("Regex", step["type"])
            in CHARACTER_LEVEL_STEPS
        )

    pipeline = Tokenizer(BPE())
    pipeline.normalizer, pipeline.pre_tokenizer = (
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
    )
    config = json.loads(pipeline.to_str())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not config["pre_tokenizer"] or any(
        set(token.content).isdisjoint(punctuation) for token in added_tokens
    ):
        return False
    return is_supported(config["normalizer"]) and is_supported(config["pre_tokenizer"])


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    before, after = data[:-1], data[1:]
    is_visible = between(before, "!", "~")
    # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
    is_visible[1:] |= between(before[:-1], "\xc3", "\xdf")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_split[1:-1] |= between(before | 0x20, "a", "z") & (
        (after == ord(",")) | (after == ord("."))
    )
    return is_split
