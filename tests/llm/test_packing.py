import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from canlake.llm import queries
from canlake.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from canlake.llm.tokens import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

TOKENIZER = queries.PACKING_TOKENIZER


def reference_chunks(text, capacity):
    token_ids = reference_token_ids(TOKENIZER, text, 2)
    boundaries = [
        0,
        *range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity),
    ]
    return [
        (i, start, end - start, token_ids[start:end])
        for i, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]


def validate_and_count_sequence_tokens(placements, capacity):
    """Return the token count per sequence, asserting that its chunks are contiguous and fit within capacity."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id] and offset + length <= capacity
        token_counts[sequence_id] += length
    return token_counts


@given(lengths=st.lists(st.integers(1, 20), max_size=200), limit=st.integers(1, 6))
def test_packer_matches_reference_best_fit(lengths, limit):
    packer, fill_levels = BestFitPacker(20, limit), []
    for length in lengths:
        level = max((level for level in fill_levels if level + length <= 20), default=0)
        assert packer.place(length)[1] == level
        if level:
            fill_levels.remove(level)
        if level + length < 20:
            if len(fill_levels) == limit:
                fill_levels.remove(max(fill_levels))
            fill_levels.append(level + length)


def test_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError):
        BestFitPacker(8, 1).place(9)


def test_stored_documents_are_chunked_correctly_and_packed_tightly(
    spark, recorded_dir, stored_texts
):
    rows = collect_sorted_rows(queries.packed_sequences(spark, recorded_dir))
    expected_chunks = [
        (doc_id, *chunk)
        for doc_id, text in sorted(stored_texts.items())
        for chunk in reference_chunks(text, 1024)
    ]
    assert [row[:5] for row in rows] == [
        (*chunk[:4], zlib.crc32(np.array(chunk[4], "<u4"))) for chunk in expected_chunks
    ]
    token_counts = validate_and_count_sequence_tokens(
        [(row[5], row[6], row[3]) for row in rows], 1024
    )
    assert len(token_counts) <= 1.01 * math.ceil(sum(token_counts.values()) / 1024)


def test_sequences_preserve_token_ids_of_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 5_000),
        " a" * 15,
        " a" * 16,
        " a" * 31,
    ]
    doc_ids = [None, *range(1, len(EDGE_CASE_TEXTS))] * 2 + [50, 51, 52, 53]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, doc_ids), "id", "lane", "length", "offset"
    )
    packed_df = pack_documents(
        docs_df, tokenizer_path(TOKENIZER), capacity=16, open_bins=2
    )
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, *chunk)
            for doc_id, text in zip(doc_ids, texts)
            for chunk in reference_chunks(text, 16)
        ],
    )


def test_parallel_packing_is_tight_and_independent_of_input_partitioning(spark):
    chunks_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 900) AS length", "7 AS lane"
    )
    first, second = (
        collect_sorted_rows(
            pack_pieces(chunks_df.repartition(n)),
            "sequence_id",
            "offset",
            "length",
            "doc_id",
        )
        for n in (2, 5)
    )
    token_counts = validate_and_count_sequence_tokens([row[:3] for row in first], 1024)
    assert (
        first == second and len({sequence_id >> 32 for sequence_id in token_counts}) > 2
    )
    assert sum(token_counts.values()) > 0.995 * 1024 * len(token_counts)


def test_chunks_with_same_doc_id_are_distributed_evenly_and_packed_tightly(spark):
    chunks_df = spark.range(60_000).selectExpr(
        "7L AS doc_id",
        "0 AS piece",
        "array(124, 324, 700, 900)[int(id % 4)] AS length",
        "binary(string(id)) AS ids",
    )
    placements = collect_sorted_rows(
        pack_pieces(chunks_df), "sequence_id", "offset", "length"
    )
    token_counts = validate_and_count_sequence_tokens(placements, 1024)
    bucket_sizes = Counter(sequence_id >> 32 for sequence_id, _, _ in placements)
    assert max(bucket_sizes.values()) < 13_000
    assert sum(token_counts.values()) > 0.98 * 1024 * len(token_counts)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), tokenizer_path(TOKENIZER)
        ).collect()
        == []
    )
