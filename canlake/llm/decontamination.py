"""Benchmark decontamination using a generalised suffix automaton (Blumer et al., 1985) built from benchmark items.

The automaton accepts every word n-gram of every item. Scanning a document yields, at each word, the longest
n-gram that ends there and occurs in an item. The corpus is never shuffled.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.columns import quoted, unused_name
from canlake.llm.broadcasts import broadcast_model
from canlake.llm.text import (
    Words,
    alphanumeric,
    to_bytes_and_offsets,
    split_words,
    text_or_empty,
    text_udf,
)
from canlake.workspace import materialize

# Approximate bytes of item data per automaton. An automaton needs on the order of 100 times that in worker memory.
BLOCK_BYTES = 2 << 20
FINDINGS = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "clean_text": pa.string(),
    }
)
FINDINGS_TYPE = (
    "struct<n_words: long, n_hit: long, spans: array<struct<first: long, end: long>>, item_ids: array<string>, "
    "clean_text: string>"
)


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds. An n-gram shared with an item counts as contamination if it meets either one."""

    words: int = 10
    item_percent: int = 100
    """Percentage of the item that a match covers. At 100, an item of fewer than `words` words must match in full."""

    def __post_init__(self):
        if self.words < 1 or not 0 < self.item_percent <= 100:
            raise ValueError(
                "words must be positive, and item_percent must lie in 1..100"
            )

    def window(self, item_length: int) -> int:
        """Return the minimum match length that counts as contamination for an item of `item_length` words."""
        return min(self.words, -(-item_length * self.item_percent // 100))


class SuffixAutomaton:
    """Minimal automaton that accepts every word n-gram in a set of benchmark items."""

    def __init__(self, item_ids: list[str], texts: pa.Array, limits: MatchLimits):
        words = split_words(texts, alphanumeric)
        items = [item.tolist() for item in np.split(words.codes, words.bounds[1:-1])]
        self._vocabulary = words.vocabulary
        self._edges: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for item in items:
            state = 0
            for word_id in item:
                state = self._extend(state, word_id)

        # Maps state -> window size -> IDs of the items that contain the state's n-gram of that size.
        self._windows: dict[int, dict[int, set[str]]] = {}
        min_window = [np.iinfo(np.int64).max] * (len(self._vocabulary) + 1)
        for item_id, item in zip(item_ids, items):
            window_size, state = limits.window(len(item)), 0
            for end, word_id in enumerate(item, 1):
                state = self._edges[state][word_id]
                while self._lengths[self._links[state]] >= window_size:
                    state = self._links[state]
                if end >= window_size:
                    self._windows.setdefault(state, {}).setdefault(
                        window_size, set()
                    ).add(item_id)
                    min_window[item[end - window_size]] = min(
                        min_window[item[end - window_size]], window_size
                    )
        self._shortest_window_from = np.array(min_window)
        self._nearest_window = [0] * len(self._links)
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            self._nearest_window[state] = (
                state
                if state in self._windows
                else self._nearest_window[self._links[state]]
            )
        bigrams = [
            first << 32 | second
            for first, state in self._edges[0].items()
            for second in self._edges[state]
        ]
        self._word_pairs = np.sort([*bigrams, np.iinfo(np.int64).max])

    def matches(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """Yield the start word index, exclusive end index and item IDs of each matching window."""
        word_ids = words.places_in(self._vocabulary)[words.codes]
        for start, stop in self._live_stretches(word_ids, words.bounds):
            for end, (state, length) in enumerate(
                self.longest_matches(word_ids[start:stop].tolist()), start + 1
            ):
                while state := self._nearest_window[state]:
                    for window_size, item_ids in self._windows[state].items():
                        if window_size <= length:
                            yield end - window_size, end, item_ids
                    state = self._links[state]

    def longest_matches(self, word_ids: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest n-gram that ends there and occurs in an item."""
        state = length = 0
        for word_id in word_ids:
            while state and word_id not in self._edges[state]:
                state = self._links[state]
                length = self._lengths[state]
            if word_id in self._edges[state]:
                state = self._edges[state][word_id]
                length = length + 1
            yield state, length

    def _live_stretches(
        self, word_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate segments to scan. A match cannot span a bigram that occurs in no item, so the batch
        is split at those bigrams in one vectorised pass, and segments too short for any window are skipped.
        """
        bigrams = word_ids[:-1] << 32 | word_ids[1:]
        in_vocab = np.flatnonzero(bigrams >= 0)
        is_start = np.ones(len(word_ids) + 1, bool)
        is_start[in_vocab + 1] = (
            self._word_pairs[np.searchsorted(self._word_pairs, bigrams[in_vocab])]
            != bigrams[in_vocab]
        )
        is_start[doc_offsets] = True
        starts = np.flatnonzero(is_start)
        segment_ids = np.cumsum(is_start[:-1]) - 1
        candidates = np.unique(
            segment_ids[
                starts[segment_ids + 1] - np.arange(len(word_ids))
                >= self._shortest_window_from[word_ids]
            ]
        )
        return zip(starts[candidates].tolist(), starts[candidates + 1].tolist())

    def _extend(self, last_state: int, word_id: int) -> int:
        if word_id in self._edges[last_state]:
            return self._exact_successor(last_state, word_id)
        new_state = self._add_state({}, 0, self._lengths[last_state] + 1)
        state = last_state
        while state >= 0 and word_id not in self._edges[state]:
            self._edges[state][word_id] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, word_id)
        return new_state

    def _exact_successor(self, state: int, word_id: int) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word_id`, cloning the target if needed."""
        target = self._edges[state][word_id]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._links[target] = self._add_state(
            dict(self._edges[target]), self._links[target], length
        )
        while state >= 0 and self._edges[state].get(word_id) == target:
            self._edges[state][word_id] = clone
            state = self._links[state]
        return clone

    def _add_state(self, edges: dict[int, int], suffix_link: int, length: int) -> int:
        self._edges.append(edges)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._links) - 1


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    limits: MatchLimits = MatchLimits(),
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with `n_words`, `n_hit`, matched word `spans`, sorted `item_ids` and `clean_text`.

    `items_df` must have `item_id` and `text` columns. Words are sequences of ASCII letters, digits and characters
    from other scripts, with A to Z matched case-insensitively. Null text has no words and stays null. Items without
    words match nothing, null item IDs are treated as empty strings, and IDs are deduplicated. Existing columns
    with the same names as the output columns are overwritten.

    Removing a span can join the surrounding text into a new match. These matches are also removed from
    `clean_text`, but are not counted.

    The items are sized and hash-partitioned into blocks of about `block_bytes`. The block size does not affect
    the results, but the corpus is scanned once per block.
    """
    automata = _broadcast_automata(items_df, limits, block_bytes)
    findings_col = unused_name("found", docs_df)
    docs_df = _scan_documents(docs_df, text_or_empty(text_col), findings_col, automata)
    if len(automata) > 1:
        docs_df = _remove_matches_across_blocks(docs_df, findings_col, automata)
    new_cols = {field.name: F.col(findings_col)[field.name] for field in FINDINGS}
    return docs_df.withColumns(
        new_cols | {"clean_text": F.coalesce(new_cols["clean_text"], quoted(text_col))}
    ).drop(findings_col)


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_hit_percent: int = 50,
    text_col: str = "text",
) -> DataFrame:
    """Remove contaminated spans and drop documents that exceed `max_hit_percent`, preserving the input columns."""
    nested_df = docs_df.select(
        F.struct("*").alias("row"), F.col(quoted(text_col)).alias("text")
    )
    filtered_df = find_contamination(nested_df, items_df, limits).filter(
        100 * F.col("n_hit") <= max_hit_percent * F.col("n_words")
    )
    return filtered_df.select(
        F.col("row").withField(quoted(text_col), F.col("clean_text")).alias("row")
    ).select("row.*")


def _broadcast_automata(
    items_df: DataFrame, limits: MatchLimits, block_bytes: int
) -> list[Broadcast]:
    items_df = items_df.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty("text").alias("text")
    )
    total_bytes = items_df.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id") + 1)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def build_automaton(block_id: int) -> SuffixAutomaton:
        block_items = (
            items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            )
            .distinct()
            .toArrow()
        )
        return SuffixAutomaton(
            block_items["item_id"].to_pylist(),
            block_items["text"].combine_chunks(),
            limits,
        )

    return [
        broadcast_model(items_df.sparkSession, build_automaton(block_id))
        for block_id in range(num_blocks)
    ]


def _scan_documents(
    docs_df: DataFrame, text: Column, findings_col: str, automata: list[Broadcast]
) -> DataFrame:
    """Scan `text` and store its `FINDINGS` in `findings_col`. Each worker holds one automaton at a time."""
    docs_df = docs_df.withColumn(findings_col, F.lit(None).cast(FINDINGS_TYPE))
    for block_id, automaton in enumerate(automata):
        docs_df = materialize(docs_df, "scanned") if block_id else docs_df
        scan_udf = _make_scan_udf(automaton, has_all_items=len(automata) == 1)
        docs_df = docs_df.withColumn(
            findings_col,
            scan_udf(
                text, F.col(findings_col)["spans"], F.col(findings_col)["item_ids"]
            ),
        )
    return docs_df


def _remove_matches_across_blocks(
    docs_df: DataFrame, findings_col: str, automata: list[Broadcast]
) -> DataFrame:
    """Rescan modified texts against all blocks, removing new matches until none remain."""
    rescan_col = unused_name("again", docs_df)
    clean_text = F.col(findings_col)["clean_text"]
    has_hits = F.col(rescan_col)["n_hit"] > 0
    updated_findings = F.col(findings_col).withField(
        "clean_text", F.coalesce(F.col(rescan_col)["clean_text"], clean_text)
    )
    scanned_df = materialize(docs_df, "scanned").withColumn(
        rescan_col, F.col(findings_col)
    )
    clean_df = scanned_df.filter(~has_hits)
    while not scanned_df.filter(has_hits).isEmpty():
        scanned_df = materialize(
            _scan_documents(
                scanned_df.filter(has_hits), clean_text, rescan_col, automata
            ).withColumn(findings_col, updated_findings),
            "recut",
        )
        clean_df = clean_df.union(scanned_df.filter(~has_hits))
    return clean_df.drop(rescan_col)


def _make_scan_udf(automaton: Broadcast, has_all_items: bool) -> Callable[..., Column]:
    """Build the scan UDF for one block. With `has_all_items`, it also removes matches created by earlier removals."""

    def scan(
        texts: pa.Array, prior_spans: pa.Array, prior_item_ids: pa.Array
    ) -> pa.Array:
        prior_matches = {
            i: (prior_spans[i].as_py(), ids)
            for i, ids in enumerate(prior_item_ids.tolist())
            if ids
        }
        findings = _compute_findings(automaton.value, texts, prior_matches)
        pending = [row for row in findings if has_all_items and row["n_hit"]]
        while pending:
            rescanned = _compute_findings(
                automaton.value, pa.array([row["clean_text"] for row in pending]), {}
            )
            for row, rescanned_row in zip(pending, rescanned):
                row["clean_text"] = rescanned_row.get("clean_text", row["clean_text"])
            pending = [
                row
                for row, rescanned_row in zip(pending, rescanned)
                if rescanned_row["n_hit"]
            ]
        return pa.array(findings, FINDINGS)

    return text_udf(scan, FINDINGS_TYPE)


def _compute_findings(
    automaton: SuffixAutomaton,
    texts: pa.Array,
    prior_matches: dict[int, tuple[list, list]],
) -> list[dict]:
    """Compute each text's `FINDINGS`, merged with prior spans and item IDs. Only matched texts get a `clean_text`."""
    words = split_words(texts, alphanumeric)
    is_hit = np.zeros(len(words.codes), bool)
    doc_offsets = words.bounds.tolist()
    item_ids = defaultdict(set)
    for doc_idx, (spans, ids) in prior_matches.items():
        item_ids[doc_idx].update(ids)
        for span in spans:
            is_hit[
                doc_offsets[doc_idx]
                + span["first"] : doc_offsets[doc_idx]
                + span["end"]
            ] = True
    for start, end, ids in automaton.matches(words):
        item_ids[bisect_left(doc_offsets, end) - 1].update(ids)
        is_hit[start:end] = True

    findings = [
        {"n_words": count, "n_hit": 0, "spans": [], "item_ids": []}
        for count in np.diff(doc_offsets).tolist()
    ]
    text_bytes, byte_offsets = to_bytes_and_offsets(texts)
    for doc_idx, ids in item_ids.items():
        doc_slice = slice(doc_offsets[doc_idx], doc_offsets[doc_idx + 1])
        starts, ends = (
            np.flatnonzero(np.diff(is_hit[doc_slice], prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        byte_starts = words.starts[doc_slice][starts]
        byte_ends = words.ends[doc_slice][ends - 1]
        clean_ranges = zip(
            [byte_offsets[doc_idx], *byte_ends],
            [*byte_starts, byte_offsets[doc_idx + 1]],
        )
        findings[doc_idx] |= {
            "n_hit": (ends - starts).sum(),
            "spans": [{"first": start, "end": end} for start, end in zip(starts, ends)],
            "item_ids": sorted(ids),
            "clean_text": b"".join(
                text_bytes[start:stop] for start, stop in clean_ranges
            ).decode(errors="replace"),
        }
    return findings
