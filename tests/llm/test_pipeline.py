"""Test each stage of the corpus pipeline. The documents and the password are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import executed_plan, rows_of
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    with_conflicting_columns,
    write_table,
)
from uptake.llm.queries import PACKING_TOKENIZER, read_corpus
from uptake.llm.vocabularies import resolve_vocabulary_path

STAGES = dict(corpus_pipeline.STAGES)
LONG_TEXT = random_text(random.Random(9), 20_000)
EDGE_CASE_ROWS = [
    (None, "one two", "xx"),
    (1, None),
    (2, ""),
    *[(3, LONG_TEXT, "xx")] * 2,
    (4, LONG_TEXT),
]


def test_packed_tokens_reflect_all_stages(spark, tmp_path):
    rng = random.Random(1)
    clean, article, passage, prefix, suffix = (
        random_text(rng, n) for n in (80, 3_000, 60, 90, 70)
    )
    cases = {
        1: (clean, clean),
        2: ("12345 !!!", None),
        3: (article, article),
        4: (article, None),
        5: (f"{article} appended", None),
        6: (f"{prefix}\n{passage}", f"{prefix}\n{passage}"),
        7: (f"{passage}\n{suffix}", suffix),
        8: ("my password=hunter22 tari", "my password=[SECRET] tari"),
        9: (passage, None),
    }
    docs = create_documents_df(
        spark, [(doc_id, text, "xx") for doc_id, (text, _) in cases.items()]
    )
    pieces = corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", docs.toArrow())
    )
    tokens_by_doc = {}
    for doc_id, _, data in rows_of(pieces.select("doc_id", "piece", "ids")):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(data, "<u4").tolist())
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PACKING_TOKENIZER))
    decoded = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded == {
        doc_id: expected for doc_id, (_, expected) in cases.items() if expected
    }


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [0, 3, 4, 5]),
        ("simhash_near_dedup", [0, 1, 3]),
        ("substring_dedup", [0, 1, 2, 3, 4]),
        ("secret_scan", [0, 1, 2, 3, 4, 5]),
    ],
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, stage, kept):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    result = STAGES[stage](spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert rows_of(result.select("doc_id", "text")) == [
        EDGE_CASE_ROWS[i][:2] for i in kept
    ]


def test_packing_handles_edge_cases(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    pieces = STAGES["best_fit_packing"](spark, docs, "")
    first_pieces = pieces.filter("piece = 0 AND sequence_id IS NOT NULL").select(
        "doc_id"
    )
    assert rows_of(first_pieces) == [row[:1] for row in EDGE_CASE_ROWS]


@pytest.mark.parametrize("stage", ["simhash_near_dedup", "substring_dedup"])
def test_deduplication_does_not_broadcast(spark, written_plans, stage):
    final_plan = executed_plan(
        STAGES[stage](spark, create_documents_df(spark, EDGE_CASE_ROWS), "")
    )
    assert not any("BroadcastExchange" in plan for plan in [*written_plans, final_plan])


def test_packing_uses_sort_merge_join_for_placements(spark):
    pieces = STAGES["best_fit_packing"](
        spark, create_documents_df(spark, EDGE_CASE_ROWS), ""
    )
    assert "SortMergeJoin [serial#" in executed_plan(pieces)


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark):
    filtered_df = STAGES["language_id"](
        spark, create_documents_df(spark, [(1, "word"), (2, "12"), (3, None)]), ""
    )
    assert rows_of(filtered_df.select("doc_id")) == [(1,)]


def test_drops_unknown_script_even_with_one_dominant_language(spark):
    rng = random.Random(2)
    rows = [
        (1, random_text(rng, 500), "xx"),
        (2, random_text(rng, 20)),
        (3, "это совсем другой язык"),
    ]
    filtered_df = STAGES["language_id"](spark, create_documents_df(spark, rows), "")
    assert rows_of(filtered_df.select("doc_id")) == [(1,), (2,)]


def test_single_file_input_is_repartitioned_before_scoring(spark, small_dir):
    filtered_df = STAGES["language_id"](spark, read_corpus(spark, small_dir), small_dir)
    assert "ArrowEvalPython" in executed_plan(filtered_df).partition("Exchange")[0]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "documents", create_documents_df(spark, []).toArrow()
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
