"""Run the operators with production settings on full tables in ``<data_dir>/<name>.parquet``."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from uptake.execution import ensure_parallelism
from uptake.llm import byte_bpe, neighbours
from uptake.llm.language_id import fit_languages
from uptake.llm.packing import tokenize_into_pieces, pack_pieces
from uptake.llm.sharding import assign_shards
from uptake.llm.simhash import near_duplicate_groups
from uptake.llm.substring_dedup import remove_repeated_passages
from uptake.llm.texts import lengths_to_offsets, from_byte_view, sanitize_text
from uptake.llm.vocabularies import resolve_vocabulary_path
from uptake.llm.wrappers import extract_main_text
from uptake.session import distribute_package
from uptake.sources.tables import table_path

LANGUAGE_PIECES = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SECRET_RANKS = "byte_bpe_50k.tiktoken"
N_SHARDS = 256


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, distributing the package first so that executors can import the operators."""
    distribute_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its length in code points."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out)
    model = fit_languages(
        docs.filter(~col("held_out")), resolve_vocabulary_path(LANGUAGE_PIECES)
    )
    texts = ensure_parallelism(docs.select("doc_id", "held_out", "text"))
    predictions = texts.withColumn("best", model.predict("text"))
    return predictions.select(
        "doc_id", "held_out", col("best.lang").alias("lang_pred"), "best.score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and position in a packed sequence."""
    pieces = tokenize_into_pieces(
        read_corpus(spark, data_dir), resolve_vocabulary_path(PACKING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return assign_shards(read_corpus(spark, data_dir), N_SHARDS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose vec_id is divisible by 50.

    The search covers all embeddings except the query itself.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(col("vec_id") % 50 == 0),
        5,
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks_path = resolve_vocabulary_path(MULTILINGUAL_RANKS)
    docs = ensure_parallelism(read_corpus(spark, data_dir).select("doc_id", "text"))
    return docs.select(
        "doc_id", byte_bpe.encode("text", ranks_path).alias("ids")
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(_to_little_endian("ids"), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", ranks_path), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs).select("doc_id", "deduplicated.*")
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    normalized_text = trim(
        regexp_replace(sanitize_text("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _to_little_endian(ids_col: str) -> Column:
    """Serialize each array of ids as little-endian unsigned 32-bit integers."""

    @arrow_udf("binary")
    def serialize_ids(id_lists: pa.Array) -> pa.Array:
        data = id_lists.flatten().to_numpy().astype("<u4").view("u1")
        return from_byte_view(
            data, 4 * lengths_to_offsets(id_lists.value_lengths())
        ).cast(pa.binary())

    return serialize_ids(ids_col)
