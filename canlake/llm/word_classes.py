"""Word classes by exchange clustering (Kneser and Ney, 1993), distributed as in Uszkoreit and Brants (2008).

Up to a constant, the log-likelihood of a class bigram model is the sum of n log n over the class bigram counts, minus
the same sums over each class's counts as predecessor and as successor. Each round reassigns a subset of the words to
the classes that increase it most. Each word is evaluated by the task that holds its bigrams.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.llm.text import lengths_to_offsets

NEIGHBOURS_SCHEMA = "word int, neighbours array<int>, counts array<long>"
# Concurrent moves are evaluated independently of each other, so only every third word may move in a round.
ROUNDS_PER_SWEEP = 3
# Class bigram cells and neighbours processed per NumPy call. These bound a task's memory usage.
CELLS_PER_CHUNK = 1 << 18
NEIGHBOURS_PER_CHUNK = 1 << 18


class BigramCounts:
    """Accumulates word bigram counts within one task.

    Each bigram is emitted under both of its words. A neighbour is encoded as twice its word id, plus one if it is a
    predecessor.
    """

    def __init__(self):
        self._pairs: list[np.ndarray] = []
        self.size = 0

    def add(self, first: np.ndarray, second: np.ndarray) -> None:
        """Buffer bigrams for counting. Word ids must be below 65,536."""
        self._pairs.append(first.astype(np.uint32) << 16 | second.astype(np.uint32))
        self.size += len(first)

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Drain the buffer into `NEIGHBOURS_SCHEMA` batches, with at most two rows per word regardless of frequency."""
        if self.size:
            bigrams, counts = np.unique(np.concatenate(self._pairs), return_counts=True)
            self._pairs, self.size = [], 0
            first = (bigrams >> 16).astype(np.uint16)
            second = bigrams.astype(np.uint16)
            yield _build_neighbour_batch(first, second.astype(np.int32) * 2, counts)
            order = np.argsort(second, kind="stable")
            yield _build_neighbour_batch(
                second[order], first[order].astype(np.int32) * 2 + 1, counts[order]
            )


def merge_neighbours(partial_counts: DataFrame, vocab_size: int) -> DataFrame:
    """Aggregate partial `NEIGHBOURS_SCHEMA` counts into one row per word. Row size is bounded by vocabulary size."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_word, totals = None, np.zeros(2 * vocab_size, np.int64)

        def flush_word() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            seen = np.flatnonzero(totals > 0)
            counts, totals[seen] = totals[seen], 0
            return np.full(len(seen), current_word), seen.astype(np.int32), counts

        for batch in _split_batches(batches):
            offsets = lengths_to_offsets(
                pc.list_value_length(batch["counts"]).to_numpy()
            )
            merged = []
            neighbours, counts = (
                batch[name].flatten().to_numpy() for name in ("neighbours", "counts")
            )
            unique_words, first_rows = np.unique(
                batch["word"].to_numpy(), return_index=True
            )
            for word, start, end in zip(
                unique_words,
                offsets[first_rows],
                [*offsets[first_rows[1:]], offsets[-1]],
            ):
                if current_word is not None and word != current_word:
                    merged.append(flush_word())
                current_word = word
                np.add.at(totals, neighbours[start:end], counts[start:end])
            if merged:
                yield _build_neighbour_batch(*map(np.concatenate, zip(*merged)))
        if current_word is not None:
            yield _build_neighbour_batch(*flush_word())

    return (
        partial_counts.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(merge_partition, NEIGHBOURS_SCHEMA)
    )


def exchange_classes(
    neighbours: DataFrame,
    initial_assignment: np.ndarray,
    num_classes: int,
    num_sweeps: int,
) -> np.ndarray:
    """Refine the class assignment by exchange clustering. Word 0 marks text boundaries and stays alone in class 0."""
    assignment = initial_assignment.copy()
    for step in range(num_sweeps * ROUNDS_PER_SWEEP):
        movable = neighbours.filter(
            (F.col("word") % ROUNDS_PER_SWEEP == step % ROUNDS_PER_SWEEP)
            & (F.col("word") > 0)
        )
        moves = _propose_moves(
            movable,
            assignment,
            count_class_bigrams(neighbours, assignment, num_classes),
        )
        assignment[moves["word"].to_numpy()] = moves["target"].to_numpy()
    return assignment


def count_class_bigrams(
    neighbours: DataFrame, assignment: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return a matrix whose entry (i, j) counts how often class i is followed by class j."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_bigrams = np.zeros((num_classes, num_classes))
        for batch in _split_batches(batches):
            np.add.at(
                class_bigrams,
                assignment[batch["word"].to_numpy()],
                _count_contexts(batch, assignment, num_classes)[0],
            )
        cells = np.flatnonzero(class_bigrams)
        yield pa.record_batch({"cell": cells, "count": class_bigrams.ravel()[cells]})

    totals = (
        neighbours.mapInArrow(count_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), num_classes**2
    ).reshape(num_classes, num_classes)


def find_best_classes(
    class_bigrams: np.ndarray,
    current_classes: np.ndarray,
    right: np.ndarray,
    left: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the class that maximises the likelihood for each word, holding all other words fixed.

    `right` and `left` count a word's successors and predecessors by class. `self_loops` counts how often it follows
    itself.
    """
    words = np.arange(len(current_classes))
    num_classes = len(class_bigrams)
    one_hot = np.eye(num_classes)[current_classes]
    right_totals = right.sum(axis=1, keepdims=True)
    left_totals = left.sum(axis=1, keepdims=True)
    right = right - one_hot * self_loops[:, None]
    left = left - one_hot * self_loops[:, None]
    self_loops = self_loops[:, None]
    diagonal = class_bigrams.diagonal() - one_hot * (right + left + self_loops)
    gains = (
        _n_log_n_delta(diagonal, right + left + self_loops)
        - _n_log_n_delta(diagonal, right)
        - _n_log_n_delta(diagonal, left)
    )
    gains -= _n_log_n_delta(
        class_bigrams.sum(axis=1) - one_hot * right_totals, right_totals
    )
    gains -= _n_log_n_delta(
        class_bigrams.sum(axis=0) - one_hot * left_totals, left_totals
    )
    # Context counts are sparse for most words, and only the nonzero entries contribute to the gain.
    for matrix, context, opposite_context in [
        (class_bigrams.T, right, left),
        (class_bigrams, left, right),
    ]:
        word, context_class = np.nonzero(context)
        remaining = matrix[context_class]
        remaining[np.arange(len(word)), current_classes[word]] -= context[
            word, context_class
        ]
        is_current_class = context_class == current_classes[word]
        remaining[is_current_class] -= (opposite_context + one_hot * self_loops)[
            word[is_current_class]
        ]
        if len(word):
            unique_words, starts = np.unique(word, return_index=True)
            gains[unique_words] += np.add.reduceat(
                _n_log_n_delta(remaining, context[word, context_class][:, None]), starts
            )
    gains[words, current_classes] += 1e-6
    return gains[:, 1:].argmax(axis=1) + 1


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    """Return the increase in n log n from adding `increment`, in a form that is numerically stable for large counts."""
    return counts * np.log1p(increment / np.maximum(counts, 1)) + increment * np.log(
        np.maximum(counts + increment, 1)
    )


def _propose_moves(
    neighbours: DataFrame, assignment: np.ndarray, class_bigrams: np.ndarray
) -> pa.Table:
    max_rows = max(CELLS_PER_CHUNK // class_bigrams.size, 1)

    def find_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, max_rows):
            current_classes = assignment[batch["word"].to_numpy()]
            targets = find_best_classes(
                class_bigrams,
                current_classes,
                *_count_contexts(batch, assignment, len(class_bigrams))
            )
            yield pa.record_batch({"word": batch["word"], "target": targets}).filter(
                targets != current_classes
            )

    return neighbours.mapInArrow(find_moves, "word int, target long").toArrow()


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["counts"]).to_numpy()
        chunk_ids = (
            lengths_to_offsets(sizes)[:-1] // NEIGHBOURS_PER_CHUNK
            + np.arange(len(sizes)) // max_rows
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(sizes)]))


def _count_contexts(
    batch: pa.RecordBatch, assignment: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count successors by class, predecessors by class and self-loops for each word in the batch."""
    neighbours, counts = (
        batch[name].flatten().to_numpy() for name in ("neighbours", "counts")
    )
    rows = pc.list_parent_indices(batch["counts"]).to_numpy()
    columns = np.stack([assignment, assignment + num_classes], axis=1).ravel()
    cells = np.bincount(
        rows * 2 * num_classes + columns.take(neighbours),
        counts,
        batch.num_rows * 2 * num_classes,
    )
    is_self_loop = neighbours == (2 * batch["word"].to_numpy()).take(rows)
    right, left = cells.reshape(-1, 2, num_classes).swapaxes(0, 1)
    return (
        right,
        left,
        np.bincount(rows[is_self_loop], counts[is_self_loop], batch.num_rows),
    )


def _build_neighbour_batch(
    words: np.ndarray, neighbours: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    offsets = np.concatenate(
        [[0], np.flatnonzero(words[1:] != words[:-1]) + 1, [len(words)]]
    ).astype(np.int32)
    columns = {
        "word": words[offsets[:-1]].astype(np.int32),
        "neighbours": pa.ListArray.from_arrays(offsets, neighbours),
        "counts": pa.ListArray.from_arrays(offsets, counts),
    }
    return pa.record_batch(columns)
