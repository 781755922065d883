"""Test the segment-tree BPE encoder against tiktoken and check the round trip back to bytes."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows_of
from tests.llm.corpus import create_documents_df, read_texts, with_conflicting_columns
from uptake.execution import create_small_df
from uptake.llm import byte_bpe, chunks
from uptake.llm.queries import MULTILINGUAL_RANKS, token_round_trips
from uptake.llm.vocabularies import (
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
    resolve_vocabulary_path,
)

EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("ab'st1.é模🙂 \t\n\r\x0b\x1c\x85\xa0 –　", max_size=30)
)


def build_tiktoken_encoding(content, pattern=SPLIT_PATTERN):
    ranks = parse_ranks(content)
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoders():
    content = read_vocabulary(resolve_vocabulary_path(MULTILINGUAL_RANKS))
    return (
        byte_bpe.encoder(content, SPLIT_PATTERN),
        build_tiktoken_encoding(content).encode_ordinary,
    )


def assert_same_ids(encoders, texts):
    encode, reference_encode = encoders
    assert encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_query_matches_tiktoken(spark, corpus_dir, encoders):
    def digest(data):
        return hashlib.sha256(data).hexdigest()

    expected = [
        (doc_id, len(ids), digest(np.array(ids, "<u4")), digest(text.encode()))
        for doc_id, text in read_texts(corpus_dir).items()
        for ids in [encoders[1](text)]
    ]
    assert rows_of(token_round_trips(spark, corpus_dir)) == expected


@settings(deadline=None)
@given(EDGE_CASE_TEXT_LISTS)
def test_whitespace_and_contraction_splitting_matches_tiktoken(encoders, texts):
    assert_same_ids(encoders, texts)


def test_unicode_splitting_matches_tiktoken(encoders):
    code_points = [cp for cp in range(0x20000) if not 0xD800 <= cp < 0xE000]
    assert_same_ids(encoders, [f"{chr(cp)}'s" for cp in code_points])


def test_long_pieces_and_equal_ranks_merge_left_to_right(encoders):
    letters = "".join(random.Random(1).choices("etaoin", k=5_000))
    assert_same_ids(
        encoders, [letters, " " * 1_025, *("a" * n for n in range(70)), "模" * 700]
    )


def test_chunk_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_KNOWN_CHUNKS", 6)
    for start in range(3):
        assert_same_ids(encoders, [" ".join(map(str, range(start, 20))), "the the the"])


def test_supports_custom_vocabulary_and_pattern(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"b ", b"ab", b"b a", b"xyz"]
    content = b"".join(
        b"%s %d\n" % (base64.b64encode(t), 2 * n) for n, t in enumerate(tokens)
    )
    (path := tmp_path / "ranks").write_bytes(content)
    texts = [None, "ab ab a,xyz,xyzx", "ab ab a,xyz,xyzx"]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    ids = byte_bpe.encode("text", str(path), "[^,]+|,")
    expected = [
        (
            build_tiktoken_encoding(content, "[^,]+|,").encode(t or ""),
            (t or "").encode(),
        )
        for t in texts
    ]
    assert rows_of(docs.select(ids, byte_bpe.decode(ids, str(path)))) == expected
    assert docs.filter("false").select(ids).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [], [64, None], [-1], [10**6], [64, 65]]
    df = create_small_df(spark, list(enumerate(id_lists)), "at long, ids array<int>")
    decoded_df = df.select(
        "at", byte_bpe.decode("ids", resolve_vocabulary_path(MULTILINGUAL_RANKS))
    )
    assert [row[1] for row in rows_of(decoded_df)] == [
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]
