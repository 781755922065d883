"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the previous stage's output. All but the last preserve their input columns,
regardless of column names. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, size, when

from uptake.execution import ensure_parallelism
from uptake.llm.language_id import fit_languages
from uptake.llm.packing import tokenize_into_pieces, pack_pieces
from uptake.llm.queries import (
    LANGUAGE_PIECES,
    PACKING_TOKENIZER,
    SECRET_RANKS,
    read_corpus,
)
from uptake.llm.secret_scan import SecretScanner
from uptake.llm.simhash import drop_near_duplicates
from uptake.llm.substring_dedup import remove_repeated_passages
from uptake.llm.vocabularies import resolve_vocabulary_path
from uptake.session import build_session, distribute_package
from uptake.sources.storage import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop low-confidence documents.

    Null texts, texts without letters and texts in an unknown script are dropped.
    Unlabelled documents are not penalized. If no document is labelled, no classifier can be fitted
    and all texts containing a letter are kept. Duplicate rows are kept or dropped together, and a
    text whose score is split evenly between just two languages is kept.
    """
    distribute_package(spark)
    model = fit_languages(docs, resolve_vocabulary_path(LANGUAGE_PIECES))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_confident = model.predict("text")["score"] >= MIN_LANGUAGE_SCORE
    return ensure_parallelism(docs).withColumn("text", _emit_if(is_confident, "text"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest doc_id per group.

    Null ids sort last. Null and empty texts form a single group.
    """
    distribute_package(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller doc_id.

    Documents with all their words removed are dropped. Null texts, empty texts and rows with a null
    id are unchanged. Rows that share an id are not deduplicated against each other.
    """
    distribute_package(spark)
    deduplicated_df = remove_repeated_passages(docs, output_col="text", window=13)
    is_fully_removed = (size("text.spans") > 0) & (col("text.text") == "")
    return _replace_text(deduplicated_df, _emit_if(~is_fully_removed, "text.text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with ``[SECRET]``, keeping all rows, including duplicates and null texts."""
    distribute_package(spark)
    scanner = SecretScanner.from_file(resolve_vocabulary_path(SECRET_RANKS))
    return _replace_text(docs, scanner.redact("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and position in a 2,048-token sequence.

    A null or empty text yields only the end token. Rows with null or duplicate ids are all packed.
    """
    distribute_package(spark)
    return pack_pieces(
        tokenize_into_pieces(docs, resolve_vocabulary_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each to the checkpoint directory as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _emit_if(condition: Column, column: str) -> Column:
    """Return a generator expression that emits ``column`` only for rows matching ``condition``.

    Unlike a filter, a generator is not subject to predicate pushdown, which would evaluate an
    expensive condition twice or before the rows are repartitioned.
    """
    return explode(when(condition, array(column)))


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars``."""
    return docs.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
