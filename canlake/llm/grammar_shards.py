"""Store token ids in shards, each compressed as a Re-Pair grammar (Larsson and Moffat, 2000).

A folder holds Parquet files with one row per shard, so Spark commits, splits and prunes them like any table:

| Column | Content |
| --- | --- |
| `part`, `start_in_part`, `n_tokens` | the writer's partition id, the shard's token offset in it, and its token count |
| `first_id`, `last_id` | the minimum and maximum document id, for shard pruning |
| `doc_ids`, `doc_tokens` | the document ids in order, and the token count of each document |
| `terminals` | symbols below this are token ids; symbol `terminals + n` is rule n |
| `width` | bytes per symbol, 2 or 4, little-endian |
| `rules` | two symbols per rule |
| `expansions` | the number of tokens that each rule expands to, as little-endian uint32 |
| `symbols` | the shard's compressed token sequence, with all rules applied |
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canlake.functions.columns import quoted
from canlake.llm.text import (
    from_bytes_and_offsets,
    lengths_to_offsets,
    map_text_chunks,
    mix64,
    text_or_empty,
)
from canlake.llm.tokens import broadcast_encoder

# A shard is flushed at the first document boundary where it has at least this many tokens.
SHARD_TOKENS = 1 << 20
# With a vocabulary of 50,000, symbols still fit into two bytes.
MAX_RULES = 15_000
PAIRS_PER_PASS = 3_000
# A rule takes as much space as four symbols.
MIN_PAIR_COUNT = 5
TABLE_BITS = 17
# Rows are megabytes long, so check the row group size after every row to keep shards individually readable.
PARQUET_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass
class Grammar:
    """A compressed token sequence, stored as symbols and the rules that expand them."""

    terminals: int
    rules: np.ndarray
    expansions: np.ndarray
    symbols: np.ndarray

    @classmethod
    def from_columns(cls, shard: dict) -> "Grammar":
        dtype = f"<u{shard['width']}"
        rules = np.frombuffer(shard["rules"], dtype).reshape(-1, 2)
        symbols = np.frombuffer(shard["symbols"], dtype)
        return cls(
            shard["terminals"],
            rules,
            np.frombuffer(shard["expansions"], "<u4"),
            symbols,
        )

    def columns(self) -> dict:
        return {
            "terminals": self.terminals,
            "width": self.symbols.itemsize,
            "rules": self.rules.tobytes(),
            "expansions": self.expansions.tobytes(),
            "symbols": self.symbols.tobytes(),
        }

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, expanding only the symbols that overlap this range."""
        first = np.searchsorted(self._places, start, "right") - 1
        end = np.searchsorted(self._places, stop)
        base_offset = self._places[first]
        symbols = self.symbols[first:end]
        offsets = self._places[first:end] - base_offset
        token_ids = np.empty(self._places[end] - base_offset, "<u4")
        while len(symbols):
            token_ids[offsets] = symbols
            nonterminals = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols[nonterminals].astype(np.int64) - self.terminals, axis=0
            ).T
            offsets = offsets[nonterminals]
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self._lengths[left]])
        return token_ids[start - base_offset : stop - base_offset]

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.expansions])

    @cached_property
    def _places(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths.take(self.symbols))


def re_pair(
    token_ids: np.ndarray,
    max_rules: int = MAX_RULES,
    pairs_per_pass: int = PAIRS_PER_PASS,
    min_count: int = MIN_PAIR_COUNT,
) -> Grammar:
    """Replace the most frequent symbol pairs with new symbols until none meets `min_count` or `max_rules` is reached.

    Each pass replaces many pairs at once; where two overlap, the more frequent one takes precedence. With
    `pairs_per_pass=1` this is the original algorithm.
    """
    terminals = int(token_ids.max(initial=0)) + 1
    width = 2 if terminals + max_rules <= 1 << 16 else 4
    symbols = token_ids.astype(f"<u{width}")
    pair_dtype = np.dtype(f"<u{2 * width}")
    rules = np.zeros(0, pair_dtype)
    lengths = np.ones(terminals, "<u4")
    while len(rules) < max_rules and len(symbols) > 1:
        pairs = symbols[1:].astype(pair_dtype) << 8 * width | symbols[:-1]
        limit = min(pairs_per_pass, max_rules - len(rules))
        top_pairs = _most_frequent_pairs(pairs, limit, min_count)
        if not len(top_pairs):
            break
        positions, ranks = _find_pair_occurrences(pairs, top_pairs)
        is_used = np.bincount(ranks, minlength=len(top_pairs)) > 0
        symbols[positions] = (len(lengths) - 1 + np.cumsum(is_used)).take(ranks)
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols.compress(keep_mask)
        rules = np.concatenate([rules, top_pairs[is_used]])
        child_lengths = lengths[top_pairs[is_used].view(symbols.dtype)]
        lengths = np.concatenate([lengths, child_lengths[::2] + child_lengths[1::2]])
        if limit < pairs_per_pass and len(top_pairs) == limit:
            break
    return Grammar(
        terminals,
        rules.view(symbols.dtype).reshape(-1, 2),
        lengths[terminals:],
        symbols,
    )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 1,
    shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new folder in ascending document id order.

    A null or empty text produces only `end_id`. Every row is written: null ids sort first, and duplicate ids are
    ordered by text hash. A document is never split across shards. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered, n_written = [], 0, 0
        for batch in batches:
            token_ids, offsets = encoder.value.encode(batch["text"])
            start = 0
            while start < batch.num_rows:
                end = min(
                    np.searchsorted(
                        offsets, offsets[start] + shard_tokens - n_buffered
                    ),
                    batch.num_rows,
                )
                chunk_offsets = offsets[start : end + 1]
                buffer.append(
                    (
                        batch["id"][start:end],
                        np.diff(chunk_offsets),
                        token_ids[chunk_offsets[0] : chunk_offsets[-1]],
                    )
                )
                start = end
                n_buffered = n_buffered + int(chunk_offsets[-1] - chunk_offsets[0])
                if n_buffered >= shard_tokens:
                    yield _encode_shard(buffer, n_written)
                    buffer, n_buffered, n_written = [], 0, n_written + n_buffered
        if buffer:
            yield _encode_shard(buffer, n_written)

    texts = docs.select(
        F.col(quoted(id_col)).alias("id"), text_or_empty(text_col).alias("text")
    )
    id_type = texts.dtypes[0][1]
    sort_keys = ["id", F.xxhash64("text")]
    schema = (
        f"part long, start_in_part long, n_tokens long, first_id {id_type}, last_id {id_type}, doc_ids array<{id_type}>, "
        "doc_tokens array<long>, terminals long, width long, rules binary, expansions binary, symbols binary"
    )
    shards = map_text_chunks(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        compress_partition,
        schema,
    )
    shards.write.options(**PARQUET_OPTIONS).parquet(folder)


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Sequence | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32).

    Pass a short list of `doc_ids` to read only the shards containing them and expand only those documents' symbols.
    """
    shards = spark.read.parquet(folder)
    # One row per writer partition.
    partitions = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partitions = partitions.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias(
            "part_start"
        ),
    )
    if doc_ids is not None:
        doc_ids = list(doc_ids)
        shard_filter = F.lit(False)
        for doc_id in doc_ids:
            shard_filter |= (F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)
        shards = shards.filter(shard_filter)

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield _decode_shard(batch.slice(row_idx, 1), doc_ids)

    schema = f"doc_id {dict(shards.dtypes)['first_id']}, start long, n_tokens long, ids binary"
    return shards.join(F.broadcast(partitions), "part").mapInArrow(
        decompress_partition, schema
    )


def _most_frequent_pairs(pairs: np.ndarray, limit: int, min_count: int) -> np.ndarray:
    """Return up to `limit` pairs in descending order of frequency.

    Ties are broken by hash: with numeric ordering, an increasing sequence would have only one pair replaced per pass.
    """
    values, counts = _count_repeated_pairs(pairs, min_count)
    is_frequent = counts >= (
        np.partition(counts, -limit)[-limit] if len(counts) > limit else 0
    )
    values = values[is_frequent]
    counts = counts[is_frequent]
    return values[np.lexsort([mix64(values.astype(np.uint64)), -counts])[:limit]]


def _count_repeated_pairs(
    pairs: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs occurring at least `min_count` times and their counts, without enumerating the many rarer pairs."""
    sorted_pairs = np.sort(pairs)
    lag = max(min_count - 1, 0)
    candidates = sorted_pairs[lag:]
    candidates = candidates.compress(candidates == sorted_pairs[: len(candidates)])
    is_run_start = np.ones(len(candidates), bool)
    is_run_start[1:] = candidates[1:] != candidates[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return candidates[run_starts], np.diff(run_starts, append=len(candidates)) + lag


def _find_pair_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping occurrences of `top_pairs` and the rank of the pair at each position."""

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return (
            values * values.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits)
            >> bits - TABLE_BITS
        )

    # On a hash collision, the less frequent pair is deferred to the next pass.
    table = np.zeros(1 << TABLE_BITS, np.int32)
    table[hash_to_slots(top_pairs)[::-1]] = np.arange(len(top_pairs))[::-1]
    candidate_ranks = table.take(hash_to_slots(pairs).astype(np.intp))
    ranks = np.full(len(pairs) + 2, len(top_pairs), np.int32)
    np.maximum(
        candidate_ranks,
        (top_pairs.take(candidate_ranks) != pairs) * np.int32(len(top_pairs)),
        out=ranks[1:-1],
    )
    curr_ranks = ranks[1:-1]
    prev_ranks = ranks[:-2]
    next_ranks = ranks[2:]
    # In a run of identical symbols, skip every second pair because it overlaps its neighbours.
    repeats = np.flatnonzero((curr_ranks == prev_ranks) & (curr_ranks < len(top_pairs)))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-2) > 1, repeats, 0)
    )
    curr_ranks[repeats[(repeats - run_starts) % 2 == 0]] = len(top_pairs)
    positions = np.flatnonzero((curr_ranks < prev_ranks) & (curr_ranks < next_ranks))
    return positions, curr_ranks[positions]


def _encode_shard(
    chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]], start_in_part: int
) -> pa.RecordBatch:
    doc_ids, doc_tokens, token_ids = zip(*chunks)
    doc_ids, token_ids = pa.concat_arrays(doc_ids), np.concatenate(token_ids)
    id_range = pc.min_max(doc_ids)
    columns = {
        "part": [TaskContext.get().partitionId()],
        "start_in_part": [start_in_part],
        "n_tokens": [len(token_ids)],
        "first_id": pa.repeat(id_range["min"], 1),
        "last_id": pa.repeat(id_range["max"], 1),
        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
        "doc_tokens": [np.concatenate(doc_tokens)],
    }
    return pa.record_batch(
        columns
        | {name: [value] for name, value in re_pair(token_ids).columns().items()}
    )


def _decode_shard(
    row: pa.RecordBatch, requested_doc_ids: list | None
) -> pa.RecordBatch:
    doc_ids = row["doc_ids"].flatten()
    lengths = row["doc_tokens"].flatten().to_numpy()
    shard = row.drop_columns(["doc_ids", "doc_tokens"]).to_pylist()[0]
    grammar = Grammar.from_columns(shard)
    starts = lengths_to_offsets(lengths)[:-1]
    if requested_doc_ids is None:
        token_ids = grammar.decode(0, shard["n_tokens"])
    else:
        indices = np.flatnonzero(
            pc.is_in(doc_ids, pa.array(requested_doc_ids, doc_ids.type))
        )
        doc_ids = doc_ids.take(indices)
        starts = starts[indices]
        lengths = lengths[indices]
        token_ids = np.concatenate(
            [np.zeros(0, "<u4"), *map(grammar.decode, starts, starts + lengths)]
        )
    columns = {
        "doc_id": doc_ids,
        "start": starts + shard["part_start"] + shard["start_in_part"],
        "n_tokens": lengths,
        "ids": from_bytes_and_offsets(
            token_ids, lengths_to_offsets(lengths) * token_ids.itemsize
        ),
    }
    return pa.record_batch(columns)
