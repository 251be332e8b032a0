"""Deobfuscate words (`1d10t`, `i d i o t`, `idiooot`) with a noisy channel model.

Each character of a suspicious span has a few candidate outputs, each with a channel cost for that obfuscation.
The candidates form a lattice, and Viterbi decoding finds the path that minimizes the channel cost plus the cost under
a character n-gram model of the corpus. Only Latin letters are restored.
"""

import math
import string
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.llm.text import (
    between,
    to_bytes_and_offsets,
    map_text_chunks,
    not_blank,
    text_or_empty,
)

# Maps each leetspeak character to the letters it may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
# Lookalikes that are treated as ordinary punctuation at a word boundary.
INNER_ONLY = "!(*+"
# Separators inserted between letters to obfuscate a word.
SPACERS = " .-_*"

# Channel costs in nats: replacing a lookalike with a letter, or keeping it; dropping a separator, or keeping it; and
# dropping the second of two identical characters. Further repeats are dropped at no cost.
SUBSTITUTION = 1.0
LITERAL = 9.0
JOINING = 0.2
SPLITTING = 2.0
STRETCHING = 1.5

# Model alphabet: the word boundary, a to z, and one symbol for all other letters.
BOUNDARY, OTHER_LETTER, SYMBOL_BITS = 0, 27, 5
SYMBOLS = 1 << SYMBOL_BITS
ORDER = 4
CONTEXTS = SYMBOLS ** (ORDER - 1)
REMEMBERED_STRETCHES = 100_000
REMEMBERED_BYTES = 64

_SYMBOL_OF = np.zeros(256, np.uint8)
_SYMBOL_OF[ord("a") : ord("z") + 1], _SYMBOL_OF[0x80:] = np.arange(1, 27), OTHER_LETTER


class CharacterModel:
    """A character n-gram model of words with Witten-Bell smoothing and a Viterbi decoder."""

    def __init__(self, counts: np.ndarray):
        probabilities = np.full((1, SYMBOLS), 1 / (OTHER_LETTER + 1))
        for order in range(1, ORDER + 1):
            ngram_counts = counts.reshape(-1, SYMBOLS ** (order - 1), SYMBOLS).sum(
                axis=0
            )
            n_successors = np.maximum((ngram_counts > 0).sum(axis=1, keepdims=True), 1)
            backoff = np.tile(
                probabilities, (len(ngram_counts) // len(probabilities), 1)
            )
            probabilities = (ngram_counts + n_successors * backoff) / (
                ngram_counts.sum(axis=1, keepdims=True) + n_successors
            )
        self.costs = -np.log(probabilities).astype(np.float32).ravel()

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters and replace each suspicious span with its most likely decoding."""
        data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
        # Delimit the texts with newlines so that a span cannot cross a text boundary.
        delimiters = offsets + np.arange(len(offsets))
        data = np.insert(data, offsets, ord("\n"))
        starts, ends = _find_suspicious_spans(data)
        content = data.tobytes()
        spans = list(zip(starts.tolist(), ends.tolist()))
        span_offsets = np.searchsorted(starts, delimiters).tolist()
        restored = []
        for text_idx, (cursor, text_end) in enumerate(
            zip((delimiters + 1).tolist(), delimiters[1:].tolist())
        ):
            parts = []
            for start, end in spans[
                span_offsets[text_idx] : span_offsets[text_idx + 1]
            ]:
                decode = (
                    self._remembered if end - start <= REMEMBERED_BYTES else self.decode
                )
                parts += content[cursor:start], decode(content[start:end])
                cursor = end
            restored.append(b"".join([*parts, content[cursor:text_end]]))
        return pa.array(restored, pa.binary()).view(pa.string())

    def decode(self, span: bytes) -> bytes:
        """Return the lowest-cost path through `build_lattice(span)`, using n-gram contexts as Viterbi states."""
        paths = {0: (0.0, None)}
        for candidates in build_lattice(span):
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for output, channel_cost in candidates:
                    model_cost, next_context = self.step(context, output)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (backpointer, output)
            paths = next_paths
        _, backpointer = paths[
            min(
                paths,
                key=lambda context: paths[context][0] + self.step(context, b" ")[0],
            )
        ]
        outputs = []
        while backpointer:
            backpointer, output = backpointer
            outputs.append(output)
        return b"".join(reversed(outputs))

    def step(self, context: int, output: bytes) -> tuple[float, int]:
        """Return the model cost of emitting `output` (one byte or empty) and the next context."""
        if not output or 0x80 <= output[0] < 0xC0:
            return 0.0, context
        symbol = _SYMBOL_OF.item(output[0])
        ngram = context << SYMBOL_BITS | symbol
        if symbol == BOUNDARY:
            return self.costs.item(ngram) if context else 0.0, 0
        return self.costs.item(ngram), ngram % CONTEXTS

    @cached_property
    def _remembered(self):
        return lru_cache(REMEMBERED_STRETCHES)(self.decode)

    def __getstate__(self) -> dict:
        return {"costs": self.costs}


def train_character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Train a character n-gram model on all texts. The alphabet limits it to about a million distinct n-grams."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_ngrams(batch["text"]) for batch in batches), np.zeros(1, np.int64)
        )
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"ngram": ngrams, "count": counts[ngrams]})

    partial_counts = map_text_chunks(
        docs.select(text_or_empty(text_col).alias("text")),
        count_partition,
        "ngram long, count long",
    )
    totals = (
        partial_counts.groupBy("ngram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(SYMBOLS**ORDER)
    counts[totals["ngram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(counts)


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count how often each symbol follows each context. Contexts do not cross word boundaries."""
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    data = np.insert(data, offsets, ord("\n"))
    symbols = _SYMBOL_OF.take(data[~between(data, "\x80", "\xbf")])
    ngrams = symbols[1:].astype(np.int32)
    lagged = symbols
    follows_letter = symbols[:-1] != BOUNDARY
    for lag in range(1, ORDER):
        lagged = np.concatenate([np.zeros(1, np.uint8), lagged[:-1] * follows_letter])
        ngrams |= lagged[1:].astype(np.int32) << SYMBOL_BITS * lag
    counts = np.bincount(ngrams, minlength=SYMBOLS**ORDER)
    counts[BOUNDARY] = 0
    return counts


def build_lattice(span: bytes) -> Iterator[list[tuple[bytes, float]]]:
    """Yield the candidate (output, channel cost) pairs for each byte. An empty output deletes the byte."""
    for pos, byte in enumerate(span):
        character = chr(byte)
        literal = span[pos : pos + 1]
        letters = LOOKALIKES.get(character, "")
        candidates = [
            (letter.encode(), SUBSTITUTION + math.log(len(letters)))
            for letter in letters
        ]
        if character in SPACERS and 0 < pos < len(span) - 1:
            candidates += [
                (b"", JOINING),
                (literal, SPLITTING if not letters else LITERAL),
            ]
        else:
            is_lookalike = letters and (
                character not in INNER_ONLY or 0 < pos < len(span.rstrip(b"!.,?"))
            )
            candidates = (
                [*candidates, (literal, LITERAL)] if is_lookalike else [(literal, 0.0)]
            )
        if (
            pos
            and span[pos - 1] == byte
            and (character in string.ascii_lowercase or len(candidates) > 1)
        ):
            is_triple = pos > 1 and span[pos - 2] == byte
            candidates.append((b"", 0.0 if is_triple else STRETCHING))
            candidates = candidates[-1:] if is_triple and not letters else candidates
        yield candidates


def _find_suspicious_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words with leetspeak, a tripled letter, or separators between letters."""

    def build_lookup(characters) -> np.ndarray:
        table = np.zeros(256, bool)
        table[[ord(character) for character in characters]] = True
        return table

    whitespace = np.flatnonzero(~not_blank(data))
    is_letter = between(data, "a", "z")
    candidates = np.flatnonzero(~is_letter[1:-1] & (data[1:-1] > ord(" "))) + 1
    candidates = candidates[build_lookup(LOOKALIKES)[data[candidates]]]
    is_letter_like = build_lookup(
        {*string.ascii_lowercase, *LOOKALIKES} - set(INNER_ONLY + "|")
    )
    is_inner = (
        is_letter_like[data[candidates - 1]] & is_letter_like[data[candidates + 1]]
    )
    leet = candidates[
        (is_letter[candidates - 1] | is_letter[candidates + 1])
        & (is_inner | ~build_lookup(INNER_ONLY)[data[candidates]])
    ]
    repeated = np.flatnonzero(
        is_letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    )

    is_word_char = (
        is_letter
        | between(data, "0", "9")
        | (data == ord("@"))
        | (data == ord("$"))
        | (data >= 0x80)
    )
    isolated = (
        np.flatnonzero(is_word_char[1:-1] & ~is_word_char[:-2] & ~is_word_char[2:]) + 1
    )
    spaced = isolated[:-2][isolated[2:] - isolated[:-2] == 4]
    spaced = spaced[
        build_lookup(SPACERS)[data[spaced + 1]] & (data[spaced + 1] == data[spaced + 3])
    ]
    spaced = spaced[is_letter[spaced] | is_letter[spaced + 2] | is_letter[spaced + 4]]

    starts = (
        whitespace[
            np.searchsorted(
                whitespace, np.sort(np.concatenate([leet, repeated, spaced]))
            )
            - 1
        ]
        + 1
    )
    ends = whitespace[
        np.searchsorted(
            whitespace, np.sort(np.concatenate([leet, repeated, spaced + 4]))
        )
    ]
    is_disjoint = np.ones(len(starts) + 1, bool)
    is_disjoint[1:-1] = starts[1:] > ends[:-1]
    return starts[is_disjoint[:-1]], ends[is_disjoint[1:]]
