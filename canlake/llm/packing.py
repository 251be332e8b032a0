"""Pack documents into training sequences using bounded-space online best-fit (Csirik and Johnson, 2001).

Pieces are hash-partitioned on all columns into evenly sized logical partitions, and each is packed as a stream with a
fixed number of open sequences. This keeps memory constant, avoids skew from hot ids or heavily duplicated texts, and
makes task retries deterministic. Only pieces that are equal in every column are guaranteed to share a partition.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from canlake.functions.columns import quoted, row_hash, unused_name
from canlake.llm.text import (
    from_bytes_and_offsets,
    lengths_to_offsets,
    map_text_chunks,
    offsets_to_parent_indices,
    text_or_empty,
)
from canlake.llm.tokens import broadcast_encoder

ID_BYTES = 4
OPEN_BINS = 4096
# Each partition is processed in waves: hash buckets of pieces sorted by descending length. A wave is small enough
# that the bins holding long pieces are still open when the short ones arrive.
WAVES_PER_PARTITION = 2
DOCUMENTS_PER_WAVE_AND_BIN = 1.5
SEQUENCES_PER_PARTITION = 1 << 32


class BestFitPacker:
    """Online best-fit bin packer with at most `limit` open bins. At the limit, opening a bin closes the fullest."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        # Bitmask: bit n is set while any open bin has n tokens of free space.
        self._spaces = 0
        self._bins_by_space: dict[int, list[int]] = {}
        self._open, self._numbers = 0, count()

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fitting open bin, or a new one, and return the bin id and the item's offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self.capacity}"
            )
        fit_mask = self._spaces >> length
        if fit_mask:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self.capacity
            bin_id = next(self._numbers)
        if free_space > length:
            if self._open == self.limit:
                self._take(_lowest_set_bit(self._spaces))
            self._bins_by_space.setdefault(free_space - length, []).append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_id: int = 2,
    open_bins: int = OPEN_BINS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents with `token_pieces` and assign the pieces to sequences with `pack_pieces`."""
    pieces = token_pieces(docs, tokenizer_file, capacity, eos_id, id_col, text_col)
    return pack_pieces(pieces, capacity, open_bins, docs.count())


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents into pieces with columns id, `piece`, `start`, `length` and `ids` (little-endian uint32).

    The EOS token is appended to each document, so a null or empty text yields only that token. Only documents longer
    than `capacity` are split; the first piece holds the remainder and the rest are full. Duplicate rows and rows with
    a null id are included. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, eos_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, doc_offsets = encoder.value.encode(batch["text"])
            token_counts = np.diff(doc_offsets)
            first_piece_indices = lengths_to_offsets(-(-token_counts // capacity))
            doc_indices = offsets_to_parent_indices(first_piece_indices)
            piece_indices = (
                np.arange(len(doc_indices)) - first_piece_indices[doc_indices]
            )
            piece_lengths = np.where(
                piece_indices == 0,
                (token_counts[doc_indices] - 1) % capacity + 1,
                capacity,
            )
            piece_offsets = lengths_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                    "length": piece_lengths,
                    "ids": from_bytes_and_offsets(token_ids, piece_offsets * ID_BYTES),
                }
            )

    texts = docs.select(
        F.col(quoted(id_col)).alias("id"), text_or_empty(text_col).alias("text")
    )
    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return map_text_chunks(texts, tokenize_and_split, schema).withColumnRenamed(
        "id", id_col
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    open_bins: int = OPEN_BINS,
    documents: int | None = None,
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset` in that sequence, preserving its other columns.

    Requires the `piece` and `length` columns. `documents` is the document count used to size the partitions; pass it
    to avoid a count job. Existing `sequence_id` and `offset` columns are replaced.
    """
    if open_bins < 1:
        raise ValueError("at least one bin must be open")
    pieces = pieces.drop("sequence_id", "offset")
    documents = (
        pieces.filter(F.col("piece") == 0).count() if documents is None else documents
    )
    num_waves = max(
        math.ceil(documents / max(DOCUMENTS_PER_WAVE_AND_BIN * open_bins, 1)), 1
    )
    waves_per_partition = WAVES_PER_PARTITION * math.ceil(OPEN_BINS / open_bins)
    hash_col = unused_name("lot", pieces)
    partition_col = unused_name("lane", pieces)
    wave_id = F.pmod(hash_col, F.lit(num_waves))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_partition_id, packer = None, None
        for batch in batches:
            assignments = []
            for partition_id, length in zip(
                batch[partition_col].tolist(), batch["length"].tolist()
            ):
                if partition_id != current_partition_id:
                    current_partition_id = partition_id
                    packer = BestFitPacker(capacity, open_bins)
                assignments.append(packer.place(length))
            sequence_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            sequence_ids = (
                batch[partition_col].to_numpy() * SEQUENCES_PER_PARTITION + sequence_ids
            )
            packed_batch = batch.drop_columns(partition_col).append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield packed_batch.append_column("offset", pa.array(offsets))

    partitioned = (
        pieces.withColumn(hash_col, row_hash(pieces))
        .withColumn(partition_col, F.floor(wave_id / waves_per_partition))
        .repartition(partition_col)
    )
    sorted_pieces = partitioned.sortWithinPartitions(
        partition_col, wave_id, F.desc("length"), hash_col
    ).drop(hash_col)
    new_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    return sorted_pieces.mapInArrow(
        pack_batches, StructType([*pieces.schema, *new_fields])
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and piece start `offsets` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
