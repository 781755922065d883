"""Test tokenized pieces against the tokenizers library and check bin-packing bounds."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import rows_of
from tests.llm.corpus import create_documents_df, read_texts, with_conflicting_columns
from tests.llm.test_byte_bpe import EDGE_CASE_TEXT_LISTS
from uptake.execution import create_small_df
from uptake.llm.bin_search import best_fit_decreasing, pack_bins
from uptake.llm.packing import (
    _pack_group,
    assemble_sequences,
    tokenize_into_pieces,
    encoder,
    pack_pieces,
)
from uptake.llm.queries import PACKING_TOKENIZER, packed_pieces
from uptake.llm.vocabularies import read_vocabulary, resolve_vocabulary_path

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def count_gapless_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, corpus_dir, ids_of
):
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        ids = np.array([*ids_of(text), 0], "<u4")
        boundaries = sorted({0, *range(len(ids), 0, -2048)})
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = rows_of(packed_pieces(spark, corpus_dir))
    assert [row[:5] for row in rows] == expected
    n_sequences = count_gapless_sequences([(*row[5:], row[3]) for row in rows], 2048)
    assert n_sequences <= 1.005 * sum(row[3] for row in rows) / 2048 + 1


@settings(deadline=None)
@given(EDGE_CASE_TEXT_LISTS)
def test_chunked_encoding_matches_full_text_encoding(ids_of, texts):
    encode = encoder(read_vocabulary(resolve_vocabulary_path(PACKING_TOKENIZER)))
    assert encode(pa.array(texts, pa.string())).to_pylist() == list(map(ids_of, texts))


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_respects_capacity_and_never_reduces_squared_load(sizes):
    sizes = np.array(sizes, np.int64)
    before = np.bincount(best_fit_decreasing(sizes, 30), sizes)
    after = np.bincount(pack_bins(sizes, 30), sizes)
    assert all(0 < load <= 30 for load in after) and len(after) <= len(before)
    assert (after**2).sum() >= (before**2).sum()


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = np.array([5, 4, 4, 3, 2, 2])
    assert best_fit_decreasing(sizes, 10).max() == 2 and pack_bins(sizes, 10).max() == 1
    sizes = np.random.default_rng(1).integers(250, 500, 600)
    assert (
        pack_bins(sizes, 1_000).max() <= 0.96 * best_fit_decreasing(sizes, 1_000).max()
    )


def test_groups_are_independent_of_partitioning(spark):
    pieces = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS piece", "id * id % 97 + 1 AS length"
    )
    first, second = (
        rows_of(pack_pieces(df, capacity=100, group_pieces=200))
        for df in (pieces, pieces.repartition(3))
    )
    assert first == second and len(first) == 900
    count_gapless_sequences([(*row[3:], row[2]) for row in first], 100)


def test_duplicate_row_placement_is_independent_of_input_order():
    group = pa.table(
        {"group": [0] * 6, "draw": [7] * 6, "length": [4] * 6, "serial": range(6)}
    )
    assert rows_of(_pack_group(group, 10)) == rows_of(_pack_group(group[::-1], 10))


def test_distributes_duplicate_keys_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(None, 0, 5)] * 500 + [(1, 0, None), (2, 0, 0), (3, 0, 11)]
    pieces = create_small_df(spark, rows, PIECES_SCHEMA).selectExpr(
        "*", "1 AS group", "2 AS offset"
    )
    packed_rows = rows_of(pack_pieces(pieces, capacity=10, group_pieces=50))
    assert packed_rows[500:] == [(*row, 1, None, None) for row in rows[500:]]
    assert (
        count_gapless_sequences([(*row[4:], row[2]) for row in packed_rows[:500]], 10)
        < 260
    )
    assert len({row[4] >> 32 for row in packed_rows[:500]}) >= 5


def test_assembled_sequences_contain_piece_token_ids(spark, ids_of):
    texts = [None, "one two three four five six seven", "one two", "one two"]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    pieces = tokenize_into_pieces(
        docs, resolve_vocabulary_path(PACKING_TOKENIZER), capacity=4, end_id=9
    )
    sequences = assemble_sequences(pack_pieces(pieces, capacity=4)).collect()
    split_sequences = [
        np.split(np.frombuffer(s.ids, "<u4"), s.offsets[1:]) for s in sequences
    ]
    long_ids = [*ids_of(texts[1]), 9]
    short_ids = [*ids_of(texts[2]), 9]
    expected = sorted([[9], long_ids[:4], long_ids[4:], short_ids, short_ids])
    assert (
        sorted(part.tolist() for parts in split_sequences for part in parts) == expected
    )
    assert sorted(sequence.n_tokens for sequence in sequences) == [3, 4, 4, 4]


def test_empty_input_returns_no_rows(spark):
    pieces = tokenize_into_pieces(
        create_documents_df(spark, []), resolve_vocabulary_path(PACKING_TOKENIZER)
    )
    assert pack_pieces(pieces).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        encoder(read_vocabulary(resolve_vocabulary_path("word_bpe_49k.json")))
