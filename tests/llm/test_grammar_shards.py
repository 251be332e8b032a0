import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from canlake.llm import grammar_shards, queries
from canlake.llm.grammar_shards import (
    Grammar,
    re_pair,
    read_token_shards,
    write_token_shards,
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
from tests.support import get_physical_plan, collect_sorted_rows

TOKENIZER = queries.SHARD_TOKENIZER
SEQUENCES = st.lists(st.sampled_from([0, 0, 0, 1, 2, 3]), min_size=1, max_size=300)


def write_test_shards(docs, base_dir, **options):
    write_token_shards(
        docs, str(base_dir / "shards"), tokenizer_path(TOKENIZER), **options
    )
    return str(base_dir / "shards")


@settings(deadline=None)
@given(
    ids=SEQUENCES,
    lowest=st.sampled_from([0, 50_000, 70_000]),
    pairs=st.integers(1, 9),
    data=st.data(),
)
def test_any_range_decodes_to_original_token_ids(ids, lowest, pairs, data):
    ids = np.array(ids * 3, "<u4") + lowest
    grammar = Grammar.from_columns(
        re_pair(ids, pairs_per_pass=pairs, min_count=2).columns()
    )
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert np.array_equal(grammar.decode(0, len(ids)), ids)
    assert np.array_equal(grammar.decode(start, stop), ids[start:stop])


@settings(deadline=None)
@given(ids=SEQUENCES)
def test_one_pair_per_pass_matches_original_re_pair(ids):
    grammar = re_pair(np.array(ids), pairs_per_pass=1, min_count=2)
    for symbol, rule in enumerate(
        map(tuple, grammar.rules.tolist()), grammar.terminals
    ):
        counts, replaced = Counter(pairwise(ids)), []
        assert counts[rule] == max(counts.values())
        for token in ids:
            replaced[-1:] = (
                [symbol] if (*replaced[-1:], token) == rule else [*replaced[-1:], token]
            )
        ids = replaced
    assert (
        ids == grammar.symbols.tolist()
        and max(Counter(pairwise(ids)).values(), default=0) < 2
    )


@settings(deadline=None)
@given(pairs=SEQUENCES, min_count=st.integers(0, 9))
def test_repeated_pairs_are_counted_exactly(pairs, min_count):
    values, counts = grammar_shards._count_repeated_pairs(
        np.array(pairs, "<u4"), min_count
    )
    assert list(zip(values, counts)) == sorted(
        item for item in Counter(pairs).items() if item[1] >= min_count
    )


def test_compresses_runs_and_repeated_sequences():
    for ids in (np.full(100_000, 7), np.tile(np.arange(1_000), 100)):
        grammar = re_pair(ids)
        assert len(grammar.symbols) + grammar.rules.size < 0.03 * len(ids)
        assert np.array_equal(grammar.decode(0, len(ids)), ids)


def test_stored_documents_round_trip_losslessly(spark, recorded_dir, stored_texts):
    tokens_by_doc = {
        doc_id: np.array(reference_token_ids(TOKENIZER, text, 1), "<u4")
        for doc_id, text in sorted(stored_texts.items())
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, token_ids), start in zip(tokens_by_doc.items(), offsets)
    ]
    assert (
        collect_sorted_rows(queries.token_shard_round_trip(spark, recorded_dir))
        == expected
    )


def test_edge_case_rows_round_trip_in_order_across_shards(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(0, 20_000),
        *(generate_text(seed, 30) for seed in range(60)),
    ]
    doc_ids = [None, *range(-5, len(EDGE_CASE_TEXTS) - 6), 20, 20, 21, *range(30, 90)]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, doc_ids), "id", "part", "ids"
    )
    shard_dir = write_test_shards(docs, tmp_path, shard_tokens=200)
    rows = collect_sorted_rows(
        read_token_shards(spark, shard_dir), "start", "doc_id", "ids"
    )
    expected = [reference_token_ids(TOKENIZER, text, 1) for text in texts]
    assert [
        (start, doc_id, unpack_token_ids(packed_ids))
        for start, doc_id, packed_ids in rows
    ] == list(zip(accumulate(map(len, expected), initial=0), doc_ids, expected))
    filtered = read_token_shards(spark, shard_dir, doc_ids=[21, 47, 1_000])
    assert collect_sorted_rows(filtered, "start", "doc_id", "ids") == [
        row for row in rows if row[1] in (21, 47)
    ]
    assert "LessThanOrEqual(first_id,21)" in get_physical_plan(filtered)
    assert spark.read.parquet(shard_dir).count() > 15


def test_empty_table_round_trips(spark, tmp_path):
    assert (
        read_token_shards(
            spark, write_test_shards(create_documents_df(spark, []), tmp_path)
        ).collect()
        == []
    )
