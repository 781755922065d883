"""Remove passages duplicated from earlier documents using relative Lempel-Ziv parsing.

The corpus is split into overlapping *reference blocks*. Each document is greedily factorized
against the blocks of earlier documents: a factor is the longest word sequence that starts where the
previous factor ended and occurs in a block. Factors of at least ``window`` words are duplicate
spans. A greedy boundary can split another duplicate, so windows that cross a factor boundary are
also looked up.

A block that shares no window with a document cannot produce a long factor, so an index of window
signatures (see ``window_directory``) selects the candidate blocks for each document. This gives the
same spans as factorizing against every block. The index only selects candidates; factorization
compares the actual words to decide what is removed. Blocks are shuffled to the documents rather
than the reverse, so even a passage that occurs in a third of the corpus does not cause task skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from uptake.llm.factoring import ReferenceIndex, window_hashes
from uptake.llm.joins import sort_merge_join
from uptake.llm.texts import (
    Words,
    lengths_to_offsets,
    byte_view,
    sanitize_text,
    iter_slices,
)
from uptake.llm.window_directory import MAX_PAGES, find_routes
from uptake.sources.storage import materialize

BLOCK_WINDOWS = 96
BUCKET_TEXT_BYTES = 8 * 2**20
# A block is requested by at most about one document per input slice. Salting spreads those
# documents over this many copies of the block.
N_SALTS = 256

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_PARSED_TYPE = pa.struct(
    [("text", pa.string()), ("n_words", pa.int64()), ("spans", pa.list_(_SPAN_TYPE))]
)
_BLOCK_TYPE = pa.struct(
    {"block": pa.int64(), "lanes": pa.list_(pa.int32()), "passage": pa.binary()}
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "deduplicated",
    window: int = 13,
    block_windows: int = BLOCK_WINDOWS,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Add ``output_col``, a struct of the deduplicated ``text``, ``n_words`` and removed ``spans``.

    A word is removed if it is part of ``window`` consecutive words that also occur in an input
    document with a smaller integer id. Words are split on ASCII whitespace and compared without
    normalization. Spans are ``(start, end)`` word offsets into the input, end exclusive, and
    ``n_words`` is the input word count. Whitespace in the remaining text is preserved. The last
    three parameters only tune performance.

    A null text stays null and has no words. Texts are never truncated. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. A row with a null id is left
    unchanged and is never used as a reference. Other columns pass through; an existing
    ``output_col`` is replaced. Empty input returns no rows.

    There are no false positives. A duplicate can be missed only if its 56-bit signature collides
    with that of another window in the same index bucket.
    """
    if min(window, block_windows) < 1:
        raise ValueError("window and block_windows must be positive")
    doc_id = col(id_col).cast("long")
    texts = docs.filter(doc_id.isNotNull()).select(
        doc_id.alias("doc"), sanitize_text(text_col).alias("text")
    )
    lazy_routes = find_routes(
        texts, window, block_windows, bucket_text_bytes, max_pages
    )
    routes = materialize(lazy_routes, "routes")
    # Use a surrogate join key for null ids to avoid sending all those rows to one task.
    join_key = coalesce(doc_id, xxhash64(text_col))
    keyed_docs = docs.select(
        join_key.alias("doc"),
        doc_id.isNull().alias("unnamed"),
        struct("*").alias("row"),
    )
    references = _collect_reference_passages(
        keyed_docs, routes, text_col, window, block_windows
    )

    @arrow_udf("text string, n_words long, spans array<struct<start long, end long>>")
    def deduplicate(texts: pa.Array, passages: pa.Array) -> pa.Array:
        passage_offsets = byte_view(passages.flatten())[1][
            lengths_to_offsets(passages.value_lengths())
        ]
        chunks = iter_slices(byte_view(texts)[1] + passage_offsets)
        return pa.concat_arrays(
            [
                _deduplicate_texts(texts[chunk], passages[chunk], window)
                for chunk in chunks
            ]
        )

    doc_passages = when(~col("unnamed"), col("passages"))
    text = col("row")[text_col]
    deduplicated = sort_merge_join(keyed_docs, references, ["doc"], "left").select(
        "row",
        deduplicate(sanitize_text(text), coalesce(doc_passages, F.array())).alias(
            "parsed"
        ),
    )
    result = col("parsed").withField("text", when(text.isNotNull(), col("parsed.text")))
    return deduplicated.select(
        col("row").withField(output_col, result).alias("row")
    ).select("row.*")


def _collect_reference_passages(
    keyed_docs: DataFrame,
    routes: DataFrame,
    text_col: str,
    window: int,
    block_windows: int,
) -> DataFrame:
    """Return ``(doc, passages)``: each document's reference block texts, at most one per window."""

    def iter_requested_blocks(
        words: Words, row: int, requests: list[dict]
    ) -> Iterator[dict]:
        doc_start, doc_end = words.bounds[row : row + 2]
        for request in requests:
            if (start := doc_start + request["block"] * block_windows) < doc_end:
                end = min(start + block_windows + window - 1, doc_end)
                yield request | {"passage": words.passage(start, end)}

    @arrow_udf("array<struct<block long, lanes array<int>, passage binary>>")
    def extract_blocks(source_rows: pa.Array, block_requests: pa.Array) -> pa.Array:
        texts, blocks = source_rows.field(text_col), []
        for chunk in iter_slices(byte_view(texts)[1]):
            words, row_requests = Words.of(texts[chunk]), enumerate(
                block_requests[chunk].tolist()
            )
            blocks += [
                list(iter_requested_blocks(words, row, requests or []))
                for row, requests in row_requests
            ]
        return pa.array(blocks, pa.list_(_BLOCK_TYPE))

    salted_routes = routes.withColumn("lane", pmod(F.hash("doc"), lit(N_SALTS)))
    block_salts = salted_routes.groupBy("source", "block").agg(
        collect_set("lane").alias("lanes")
    )
    block_requests = block_salts.groupBy(col("source").alias("doc")).agg(
        collect_list(struct("block", "lanes")).alias("requests")
    )
    # Select whole rows so that this join and the final join share one shuffle of the texts.
    source_row = col("row").withField(text_col, sanitize_text(col("row")[text_col]))
    blocks = sort_merge_join(keyed_docs, block_requests, ["doc"]).select(
        col("doc").alias("source"),
        inline(extract_blocks(source_row, when(~col("unnamed"), col("requests")))),
    )
    salted_blocks = blocks.select(
        "source", "block", "passage", explode("lanes").alias("lane")
    )
    doc_passages = sort_merge_join(
        salted_routes, salted_blocks, ["source", "block", "lane"]
    )
    return doc_passages.groupBy("doc").agg(collect_list("passage").alias("passages"))


def _deduplicate_texts(texts: pa.Array, passages: pa.Array, window: int) -> pa.Array:
    """Factorize each text against its reference passages and remove the duplicate spans."""
    binary_arrays = [
        array.cast(pa.large_binary()) for array in (texts, passages.flatten())
    ]
    words = Words.of(pa.concat_arrays(binary_arrays))
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    hashes = window_hashes(word_ids.astype(np.uint64), window)
    passage_offsets = len(texts) + lengths_to_offsets(passages.value_lengths())
    results = []
    for row in range(len(texts)):
        doc_start, doc_end = words.bounds[row : row + 2].tolist()
        block_offsets = words.bounds[
            passage_offsets[row] : passage_offsets[row + 1] + 1
        ]
        spans = []
        if len(block_offsets) > 1:
            spans = ReferenceIndex(
                word_ids, hashes, block_offsets, window
            ).duplicate_spans(doc_start, doc_end)
        relative_spans = [(start - doc_start, end - doc_start) for start, end in spans]
        results.append(
            (_remove_spans(words, row, spans), doc_end - doc_start, relative_spans)
        )
    return pa.array(results, _PARSED_TYPE)


def _remove_spans(words: Words, row: int, spans: list[tuple[int, int]]) -> bytes:
    """Remove each span and its trailing whitespace, plus leading whitespace if it ends the text."""
    retained_offsets = [words.text_bounds[row]]
    for start, end in spans:
        if end < words.bounds[row + 1]:
            retained_offsets += [words.starts[start], words.starts[end]]
        else:
            retained_end = (
                words.ends[start - 1]
                if start > words.bounds[row]
                else retained_offsets[0]
            )
            retained_offsets += [retained_end, words.text_bounds[row + 1]]
    retained_offsets.append(words.text_bounds[row + 1])
    return b"".join(
        words.data[low:high]
        for low, high in zip(retained_offsets[::2], retained_offsets[1::2])
    )
