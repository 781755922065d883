"""Tests for relative Lempel-Ziv substring deduplication against a brute-force window lookup."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import executed_plan, rows_of
from tests.llm.corpus import (
    create_documents_df,
    read_texts,
    with_conflicting_columns,
    split_words,
)
from uptake.execution import cached, settings
from uptake.llm.factoring import ReferenceIndex, window_hashes
from uptake.llm.queries import repeated_passages
from uptake.llm.substring_dedup import remove_repeated_passages
from uptake.llm.window_directory import (
    MAX_PAGES,
    plan_shuffle_steps,
    build_window_pages,
)


def sliding_windows(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def get_covered_positions(words, width, is_duplicate):
    starts = [
        i
        for i, window in enumerate(sliding_windows(words, width))
        if is_duplicate(window)
    ]
    return {start + offset for start in starts for offset in range(width)}


def expected_deduplicated_words(rows, width):
    first_doc_ids = {}
    for doc_id, text in sorted(rows, reverse=True):
        first_doc_ids |= dict.fromkeys(
            sliding_windows(split_words(text), width), doc_id
        )
    for doc_id, text in rows:
        removed = get_covered_positions(
            split_words(text), width, lambda window: first_doc_ids[window] < doc_id
        )
        yield [word for i, word in enumerate(split_words(text)) if i not in removed]


def test_query_matches_brute_force(spark, corpus_dir):
    rows = list(read_texts(corpus_dir).items())
    expected = [
        (
            doc_id,
            n,
            n - len(deduped),
            hashlib.sha256(" ".join(deduped).encode()).hexdigest(),
        )
        for (doc_id, text), deduped in zip(rows, expected_deduplicated_words(rows, 13))
        for n in [len(split_words(text))]
    ]
    assert sum(row[2] for row in expected) > 1_000
    assert rows_of(repeated_passages(spark, corpus_dir)) == expected


_CODES = st.lists(st.integers(0, 2), max_size=25)


@given(
    _CODES, st.lists(_CODES, min_size=1, max_size=4), st.integers(1, 5), st.booleans()
)
def test_duplicate_spans_cover_exactly_the_shared_windows(
    doc, blocks, width, force_collisions
):
    codes = np.array(sum(blocks, doc), np.uint64)
    hashes = window_hashes(codes, width) % (2 if force_collisions else 2**63)
    bounds = np.cumsum([len(doc), *map(len, blocks)])
    spans = ReferenceIndex(codes, hashes, bounds, width).duplicate_spans(0, len(doc))
    reference_windows = {
        window for block in blocks for window in sliding_windows(block, width)
    }
    expected = sorted(get_covered_positions(doc, width, reference_windows.__contains__))
    assert [i for span in spans for i in range(*span)] == expected
    assert all(left[1] < right[0] for left, right in zip(spans, spans[1:]))


@pytest.mark.parametrize(
    ("window", "block_windows", "max_pages"),
    [(5, 3, MAX_PAGES), (1, 96, MAX_PAGES), (5, 3, 3)],
)
def test_result_is_independent_of_blocks_buckets_and_shuffle_steps(
    spark, window, block_windows, max_pages
):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randrange(40))))
        for doc_id in range(80)
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rng.sample(rows, 80)),
        window=window,
        block_windows=block_windows,
        bucket_text_bytes=200,
        max_pages=max_pages,
    )
    texts = rows_of(result_df.select("doc_id", "deduplicated.text"))
    assert [split_words(text) for _, text in texts] == list(
        expected_deduplicated_words(rows, window)
    )


@pytest.mark.parametrize(
    ("n_buckets", "expected"),
    [(1, (1, 1)), (4096, (4096, 1)), (4097, (65, 2)), (10**7, (3163, 2))],
)
def test_shuffle_plan_uses_fewest_steps(n_buckets, expected):
    assert plan_shuffle_steps(n_buckets, MAX_PAGES) == expected


def test_window_pages_are_independent_of_row_order_within_partition(spark):
    n_cores = spark.sparkContext.defaultParallelism
    texts_df = spark.range(0, 9 * n_cores, 1, n_cores).selectExpr(
        "id AS doc", "'a b ' || id % 2 AS text"
    )
    reversed_df = texts_df.sortWithinPartitions(-texts_df.doc)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}), cached(
        reversed_df
    ):
        assert rows_of(build_window_pages(reversed_df, 2, 3, 5)) == rows_of(
            build_window_pages(texts_df, 2, 3, 5)
        )


def test_edge_case_rows_preserve_columns_and_whitespace(spark):
    cases = [
        (None, "x y z", "x y z"),
        (1, "a b c", "a b c"),
        (1, "a b c", "a b c"),
        (1, "d a b c", "d a b c"),
        (2, " p\na  b\tc q\n", " p\nq\n"),
        (3, "r\na b c\n", "r"),
        (4, " a b c ", ""),
        (5, None, None),
        (6, "x y z", "x y z"),
        (7, "A b c", "A b c"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    result_df = remove_repeated_passages(docs_df, window=3)
    assert result_df.columns == docs_df.columns
    actual = rows_of(result_df.select("doc_id", "text", "deduplicated.text", "row"))
    assert actual == [(*case, "row") for case in cases]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_texts_are_scanned_once(spark, odd_corpus_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(repeated_passages(spark, odd_corpus_dir))
    assert len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1
