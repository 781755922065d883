"""Test the forward algorithm against brute-force segmentation and check held-out accuracy."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import rows_of
from tests.llm.corpus import create_documents_df, random_text, with_conflicting_columns
from uptake.llm.language_id import LanguageModel, fit_languages, load_vocabulary_pieces
from uptake.llm.lattice import Lattice, PieceTrie
from uptake.llm.queries import LANGUAGE_PIECES, document_languages
from uptake.llm.vocabularies import read_vocabulary, resolve_vocabulary_path

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b"bbbb",
    "é".encode(),
]


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_lattice_sums_over_all_segmentations():
    words = [b"ababa", b"b", "bbbbbaé".encode(), b"\xff\x00ab"]
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(pa.array(words), PieceTrie(PIECES))
    weights = np.array([3, 1, 2, 1])
    totals = np.array(
        [sum(probs[ids].prod(axis=0) for ids in segmentations(w)) for w in words]
    )
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(totals))

    expected = np.zeros(len(PIECES))
    for word, weight, total in zip(words, weights, totals[:, 0]):
        for ids in segmentations(word):
            np.add.at(expected, ids, weight * probs[ids, 0].prod() / total)
    assert lattice.expected_counts(np.log(probs[:, 0]), weights) == pytest.approx(
        expected
    )


def test_text_chunking_preserves_all_segmentations():
    vocabulary = read_vocabulary(resolve_vocabulary_path(LANGUAGE_PIECES))
    pieces = load_vocabulary_pieces(vocabulary)
    log_probs = np.log(np.random.default_rng(2).dirichlet(np.ones(len(pieces)), 2).T)
    texts = ["the end.", "où étiez-vous? (ici)", "模型模型 x1y2 ...", "a"]
    full_lattice = Lattice(pa.array([f" {text}" for text in texts]), PieceTrie(pieces))
    model = LanguageModel(vocabulary, ("a", "b"), np.zeros(2), log_probs)
    assert model.log_likelihoods(pa.array(texts)) == pytest.approx(
        full_lattice.log_likelihoods(log_probs)
    )


def test_long_word_does_not_underflow():
    lattice = Lattice(pa.array([b"x" * 20_000]), PieceTrie(PIECES))
    assert lattice.log_likelihoods(np.full((len(PIECES), 1), -5.0)).tolist() == [
        [-100_000.0]
    ]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "lang"]
    )
    true_labels = dict(rows_of(labels))
    rows = rows_of(document_languages(spark, sample_dir))
    assert [row[:2] for row in rows] == [
        (k, zlib.crc32(b"%d" % k) % 3 == 1) for k in true_labels
    ]
    assert all(0 <= row[3] <= 1 for row in rows)
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, _ in rows
                if held_out
            ]
        )
        >= 0.97
    )


def test_reloaded_model_handles_edge_cases_and_ties(spark, tmp_path):
    rng = random.Random(1)
    vowel_text = random_text(rng, 200)
    consonant_text = random_text(rng, 200, "krz pst grm strk")
    train_rows = [
        (1, vowel_text, "b"),
        (1, vowel_text, "a"),
        (None, consonant_text, "c"),
        (2, consonant_text, None),
    ]
    train_rows += [(3, consonant_text, "und"), (4, None, "d"), (5, " ", "e")]
    docs = with_conflicting_columns(create_documents_df(spark, train_rows * 2))
    fit_languages(docs, resolve_vocabulary_path(LANGUAGE_PIECES)).save(
        spark, str(tmp_path / "model")
    )
    model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert model.languages == ("a", "b", "c")

    texts = [
        None,
        "",
        "12 !? 🙂",
        "KRZPST grmstrk",
        random_text(rng, 50_000, "krz pst"),
        "模型",
        vowel_text,
    ]
    predictions_df = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", model.predict("text")
    )
    predictions = [tuple(row[1]) for row in sorted(predictions_df.collect())]
    assert predictions[:5] == [("und", 0.0)] * 3 + [("c", pytest.approx(1))] * 2
    assert [score for _, score in predictions[5:]] == pytest.approx(
        [1 / 3, 1 / 2], abs=0.2
    )


def test_tie_resolves_to_first_language():
    vocabulary = read_vocabulary(resolve_vocabulary_path(LANGUAGE_PIECES))
    model = LanguageModel(
        vocabulary, ("a", "b"), np.zeros(2), np.full((33_000, 2), -math.log(9))
    )
    assert model.identify(pa.array(["word"])).to_pylist() == [
        {"lang": "a", "score": 0.5}
    ]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_languages(
        create_documents_df(spark, []), resolve_vocabulary_path(LANGUAGE_PIECES)
    )
    assert create_documents_df(spark, [(1, "word")]).select(
        model.predict("text")
    ).first()[0] == ("und", 0)
