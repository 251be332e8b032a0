"""Vectorized NumPy text utilities for operators that process Arrow batches on executors."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canlake.functions.columns import quoted

# Intermediate arrays take about 20x the size of the input text, so batches are processed in chunks of this many bytes.
TEXT_CHUNK_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(quoted(col_name)).cast("string"), F.lit(""))


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func(texts, *other_columns)` on chunks of bounded size.

    The UDF is marked non-deterministic only to prevent Spark from re-evaluating it in a filter.
    """

    def evaluate(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(col[chunk] for col in columns))
                for chunk in iter_chunk_slices(columns[0])
            ]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(evaluate, return_type).asNondeterministic()


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about `chunk_bytes`. Texts are never split, so a slice's last text may overrun.

    After the final slice, release unused Arrow memory so an idle Python worker does not withhold it from the JVM.
    """
    _, offsets = to_bytes_and_offsets(texts)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes)) + 1).tolist(),
        len(texts),
    ]
    yield from (slice(start, end) for start, end in zip(boundaries, boundaries[1:]))
    pa.default_memory_pool().release_unused()


def map_text_chunks(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, splitting each batch by `iter_chunk_slices` on its `text` column."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[chunk]
            for batch in batches
            if batch.num_rows
            for chunk in iter_chunk_slices(batch["text"])
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(evaluate, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. Spark defaults to 64 MB, and sending a batch to Python makes several copies."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, TEXT_CHUNK_BYTES)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets. Inverse of `to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, digits and all non-ASCII bytes. Expects lowercased text."""
    return between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)


class Words(NamedTuple):
    """Dictionary-encoded words from a chunk of texts, in their original order."""

    vocabulary: pa.Array
    """The distinct words, as bytes."""
    codes: np.ndarray
    """Vocabulary index of each word."""
    bounds: np.ndarray
    """Per-text word offsets: text `t` spans words `bounds[t]` to `bounds[t + 1]` (exclusive)."""
    starts: np.ndarray
    """Start byte offset of each word within the chunk."""
    ends: np.ndarray
    """End byte offset (exclusive) of each word within the chunk."""

    def places_in(self, known_words: pa.Array, missing: int = -1) -> np.ndarray:
        """Map each vocabulary word to its index in `known_words` (which must be distinct), or `missing` if absent."""
        vocab_indices = (
            pc.index_in(known_words, self.vocabulary).fill_null(-1).to_numpy()
        )
        known_indices = np.full(len(self.vocabulary) + 1, missing)
        known_indices[vocab_indices] = np.arange(len(known_words))
        return known_indices[:-1]


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = not_blank
) -> Words:
    """Lowercase ASCII letters and split the texts into words, the maximal runs of bytes matching `is_word_byte`."""
    data, text_offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    in_word = is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = from_bytes_and_offsets(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )
