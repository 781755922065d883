"""Language identification with unigram models over a fixed vocabulary.

Each language assigns a probability to every piece of a public SentencePiece vocabulary. The
likelihood of a text is the sum over all its segmentations, computed with the forward algorithm.
That sum factorises at boundaries no piece can span, such as between words. Texts are split into
chunks at these boundaries (the ``stretch`` column), and each distinct chunk is scored once. The
probabilities are fitted by expectation maximisation on the chunks of all labelled texts; the
vocabulary itself is never changed.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from uptake.execution import create_small_df, ensure_parallelism
from uptake.llm.lattice import Lattice, PieceTrie
from uptake.llm.texts import (
    Words,
    byte_view,
    from_byte_view,
    sanitize_text,
    iter_slices,
    iter_text_slices,
)
from uptake.llm.vocabularies import read_vocabulary
from uptake.sources.storage import materialize

UNDETERMINED = "und"
# With 32,000 pieces, this caps the model collected to the driver and sent to tasks at 64 MB.
MAX_LANGUAGES = 250
LATTICE_BYTES = 2**16
# Prior odds against an unknown language, high enough that a few rare words do not outweigh them.
ODDS_AGAINST_UNKNOWN = 1_000


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors and the log probability of each piece (row) per language (column)."""

    vocabulary: bytes
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def predict(self, text: str | Column) -> Column:
        """Return a struct with the full text's most likely ``lang`` and its posterior ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. If a uniform baseline over pieces fits far better than any language, as with an
        unknown script, the most likely language is returned with score 0. Ties go to the language
        that sorts first. The result depends only on the text.
        """

        @arrow_udf("lang string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self.identify(batch) for batch in iter_text_slices(texts)]
            )

        return identify(sanitize_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its vocabulary to a new directory."""
        buffer = io.BytesIO()
        np.savez(buffer, log_priors=self.log_priors, log_probs=self.log_probs)
        row = (self.vocabulary, list(self.languages), buffer.getvalue())
        schema = "vocabulary binary, languages array<string>, arrays binary"
        create_small_df(spark, [row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        vocabulary, languages, arrays = spark.read.parquet(path).first()
        return cls(bytes(vocabulary), tuple(languages), **np.load(io.BytesIO(arrays)))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text (row) under each language (column)."""
        return self._log_likelihoods(texts, self.log_probs)

    def _log_likelihoods(self, texts: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        chunks, codes, chunks_per_text = _split_into_chunks(
            texts, _build_trie(self.vocabulary)
        )
        scores = np.empty((log_probs.shape[1], len(chunks)))
        for span in iter_slices(byte_view(chunks)[1], LATTICE_BYTES):
            lattice = Lattice(chunks[span], _build_trie(self.vocabulary))
            scores[:, span] = lattice.log_likelihoods(log_probs).T
        text_idx = np.repeat(np.arange(len(texts)), chunks_per_text)
        return np.column_stack(
            [np.bincount(text_idx, row[codes], len(texts)) for row in scores]
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Identify the language of each text in an Arrow array without nulls. See ``predict``."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(False)
        if self.languages and has_letters.any():
            n_pieces = len(self.log_probs)
            log_probs = np.column_stack(
                [np.full(n_pieces, -np.log(n_pieces)), self.log_probs]
            )
            likelihoods = self._log_likelihoods(texts.filter(has_letters), log_probs)
            baseline = likelihoods[:, 0]
            joint = likelihoods[:, 1:] + self.log_priors
            is_known = baseline - likelihoods[:, 1:].max(axis=1) <= np.log(
                ODDS_AGAINST_UNKNOWN
            )
            odds = np.exp(joint - joint.max(axis=1, keepdims=True))
            labels[has_letters] = np.array(self.languages, object)[joint.argmax(axis=1)]
            scores[has_letters] = is_known / odds.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )


def fit_languages(
    docs_df: DataFrame,
    vocabulary_path: str,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit on the full labelled texts, using the SentencePiece model at ``vocabulary_path``.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over the
    pieces, so an unseen piece penalises all languages equally. Rows with a null or ``und`` label,
    or null or blank text, are ignored. Duplicate rows count each time, and other columns are
    ignored. Empty input produces a model with no languages.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    lang = col(lang_col).cast("string")
    labelled_df = docs_df.filter(lang != UNDETERMINED).select(
        lang.alias("lang"), sanitize_text(text_col)
    )
    schema = "lang string, stretch binary, n long"
    chunks_df = ensure_parallelism(labelled_df).mapInArrow(
        partial(_count_chunks, vocabulary), schema
    )
    counts_df = materialize(
        chunks_df.groupBy("lang", "stretch").agg(F.sum("n").alias("n")), "counts"
    )
    totals = dict(sorted(counts_df.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1)))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")

    n_pieces = len(load_vocabulary_pieces(vocabulary))
    sizes = np.array(list(totals.values()), float)
    uniform_log_probs = np.full((n_pieces, len(totals)), -np.log(n_pieces))
    model = LanguageModel(
        vocabulary, tuple(totals), np.log(sizes / sizes.sum()), uniform_log_probs
    )
    for _ in range(iterations if totals else 0):
        expected_df = counts_df.mapInArrow(
            partial(_compute_expected_counts, model), "piece long, lang long, n double"
        )
        summed = (
            expected_df.groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
        )
        expected = np.zeros_like(uniform_log_probs)
        expected[summed["piece"], summed["lang"]] = summed["n"]
        probs = (1 - smoothing) * expected / expected.sum(axis=0) + smoothing / n_pieces
        model = LanguageModel(
            vocabulary, model.languages, model.log_priors, np.log(probs)
        )
    return model


def load_vocabulary_pieces(vocabulary: bytes) -> list[bytes]:
    """Return a SentencePiece model's pieces as UTF-8, plus all single bytes for byte fallback."""
    model = SentencePieceProcessor(model_proto=vocabulary)
    regular_pieces = (
        model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    )
    return sorted({*regular_pieces, *(bytes([byte]) for byte in range(256))})


@lru_cache(maxsize=1)
def _build_trie(vocabulary: bytes) -> PieceTrie:
    return PieceTrie(load_vocabulary_pieces(vocabulary))


def _split_into_chunks(
    texts: pa.Array, trie: PieceTrie
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct chunks, each occurrence's dictionary code, and the chunk count per text.

    Texts are lower-cased first, and each word is prefixed with one space to match the vocabulary.
    """
    words = Words.of(pc.utf8_lower(texts))
    word_bytes, offsets = byte_view(words.values)
    data = np.insert(word_bytes, offsets[:-1], 0x20)
    text_offsets = offsets[words.bounds] + words.bounds
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = trie.may_cut(data)
    is_boundary[text_offsets] = True
    encoded = from_byte_view(
        data, splits := np.flatnonzero(is_boundary)
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(splits.searchsorted(text_offsets)),
    )


def _count_chunks(
    vocabulary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial chunk counts for each slice of each language's texts."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for texts in iter_text_slices(
                batch[1].filter(pc.equal(batch["lang"], lang))
            ):
                chunks, codes, _ = _split_into_chunks(texts, _build_trie(vocabulary))
                keys = [pa.repeat(lang, len(chunks)), chunks.cast("binary")]
                yield pa.record_batch(
                    [*keys, np.bincount(codes)], ["lang", "stretch", "n"]
                )


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's expected piece counts under each chunk's language (the E-step)."""
    expected = np.zeros_like(model.log_probs)
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            lang_idx = model.languages.index(lang)
            log_probs = model.log_probs[:, lang_idx].copy()
            for span in iter_slices(byte_view(rows["stretch"])[1], LATTICE_BYTES):
                lattice = Lattice(rows["stretch"][span], _build_trie(model.vocabulary))
                expected[:, lang_idx] += lattice.expected_counts(
                    log_probs, rows["n"][span].to_numpy()
                )
    piece_ids, lang_ids = np.nonzero(expected)
    yield pa.record_batch(
        [piece_ids, lang_ids, expected[piece_ids, lang_ids]], ["piece", "lang", "n"]
    )
