"""Pack documents into fixed-length token sequences, splitting only those that are too long.

Pieces are hash-partitioned into groups of bounded size, and each task packs one group using best
fit and local search (see ``bin_search``). A group holds thousands of sequences and all groups have
the same length distribution, so packing them independently costs about one extra sequence each.
"""

import math
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from uptake.execution import broadcast_if_small, ensure_parallelism
from uptake.llm.bin_search import pack_bins
from uptake.llm.chunks import ChunkEncoder
from uptake.llm.joins import sort_merge_join
from uptake.llm.texts import (
    lengths_to_offsets,
    byte_view,
    from_byte_view,
    sanitize_text,
    concat_ranges,
    iter_text_slices,
)
from uptake.llm.vocabularies import read_vocabulary
from uptake.sources.storage import materialize

PIECES_PER_GROUP = 20_000
# Tokenise up to this many chunks at a time to amortise the tokenizer's per-call overhead.
CHUNKS_PER_CALL = 64

_PIECES_TYPE = "array<struct<piece int, start long, length long, ids binary>>"


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise documents into ``(id, piece, start, length, ids)`` rows that each fit a sequence.

    The tokenizer must be a byte-level BPE saved by the ``tokenizers`` library; special token
    strings are treated as plain text. ``end_id`` is appended to each document, so a null or empty
    text yields one token. A document longer than ``capacity`` is split into full pieces, with any
    remainder in the first piece. ``ids`` holds little-endian unsigned 32-bit integers. Rows with
    null or duplicate ids are kept. Other columns are ignored, and empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = read_vocabulary(tokenizer_path)

    @arrow_udf(_PIECES_TYPE)
    def tokenize(texts: pa.Array) -> pa.Array:
        encode = encoder(definition)
        return pa.concat_arrays(
            [
                _split_token_ids(encode(t), capacity, end_id)
                for t in iter_text_slices(texts)
            ]
        )

    texts_df = ensure_parallelism(
        docs_df.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    )
    return texts_df.select(col("id").alias(id_col), inline(tokenize("text")))


def pack_pieces(
    pieces_df: DataFrame,
    *,
    keys: tuple[str, ...] = ("doc_id", "piece"),
    length_col: str = "length",
    capacity: int = 2048,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns that pack rows contiguously into sequences.

    Placement depends only on the keys and lengths, not on partitioning; ties in length are broken
    by a hash of the keys. Rows with null or duplicate keys are all packed. A row whose length is
    null or outside ``[1, capacity]`` gets nulls. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and other columns pass through. Empty input produces no rows.
    """
    staged_df = materialize(
        pieces_df.select(
            xxhash64(*keys).alias("draw"),
            monotonically_increasing_id().alias("serial"),
            col(length_col).cast("long").alias("length"),
            struct(pieces_df.drop("sequence_id", "offset")["*"]).alias("row"),
        ),
        "pieces",
    )
    n_groups = max(1, math.ceil(staged_df.count() / group_pieces))
    grouped_df = staged_df.withColumn("group", pmod("draw", lit(n_groups)))
    # Only heavily duplicated keys can skew a group. Salt those groups by row id (``serial``).
    skewed_df = (
        grouped_df.groupBy("group").count().filter(col("count") > 2 * group_pieces)
    )
    salt = pmod(xxhash64("serial"), ceil(col("count") / group_pieces))
    salted_df = grouped_df.join(broadcast_if_small(skewed_df), "group", "left").select(
        (col("group") + n_groups * coalesce(salt, lit(0))).alias("group"),
        "draw",
        "length",
        "serial",
    )
    # Groups carry lengths but no payload columns, so their size does not depend on row width.
    placements_df = salted_df.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity),
        "serial long, sequence_id long, offset long",
    )
    return sort_merge_join(staged_df, placements_df, ["serial"]).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build ``(sequence_id, n_tokens, ids, offsets)`` rows; ``offsets`` marks each piece's start."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed_df.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .select(
            "sequence_id",
            "n_tokens",
            ids.alias("ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Pack one group, using the group id as the upper 32 bits of its sequence ids."""
    lengths = group["length"].fill_null(0).to_numpy()
    invalid = (lengths < 1) | (lengths > capacity)
    # Break ties between duplicate rows by ``serial`` so that task retries are deterministic.
    order = np.lexsort((group["serial"].to_numpy(), group["draw"].to_numpy(), -lengths))
    order = order[~invalid[order]]
    bins = pack_bins(lengths[order], capacity)
    bin_order = np.argsort(bins, kind="stable")
    order, bins = order[bin_order], bins[bin_order]
    starts = lengths_to_offsets(lengths[order])[:-1]

    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence_ids[order] = group["group"][0].as_py() << 32 | bins
    offsets[order] = starts - starts[np.searchsorted(bins, bins)]
    columns = [
        group["serial"],
        pa.array(sequence_ids, mask=invalid),
        pa.array(offsets, mask=invalid),
    ]
    return pa.table(columns, ["serial", "sequence_id", "offset"])


def _split_token_ids(ids: pa.Array, capacity: int, end_id: int) -> pa.Array:
    """Append ``end_id`` to each list of ids and split it into pieces, with any remainder first."""
    counts = ids.value_lengths().to_numpy().astype(np.int64)
    terminated_ids = np.insert(
        ids.flatten().to_numpy().astype("<u4"), np.cumsum(counts), end_id
    )
    n_pieces = counts // capacity + 1
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    first_length = np.repeat(counts % capacity + 1, n_pieces)
    lengths = np.where(piece_idx == 0, first_length, capacity)
    fields = {
        "piece": piece_idx.astype(np.int32),
        "start": first_length + piece_idx * capacity - lengths,
        "length": lengths,
        "ids": from_byte_view(
            terminated_ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
        ).cast(pa.binary()),
    }
    pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(n_pieces).astype(np.int32), pieces
    )


@lru_cache(maxsize=1)
def encoder(definition: bytes) -> ChunkEncoder:
    """Return a callable that encodes text arrays as token ids, cached per Python worker."""
    tokenizer = Tokenizer.from_buffer(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_supported = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = [
        t for t in tokenizer.get_added_tokens_decoder().values() if not t.special
    ]
    if not is_supported or added_tokens or tokenizer.normalizer is not None:
        raise ValueError(
            "packing needs a byte-level tokenizer that neither adds nor changes text"
        )
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return ChunkEncoder(partial(_encode_chunks, tokenizer, token_bytes))


def _encode_chunks(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: pa.Array
) -> pa.Array:
    """Encode chunks as token ids, concatenating them where it is safe to do so.

    A space followed by a visible character always starts a new pre-token, so chunks that begin
    this way can be appended to the previous chunk. Each character of a byte-level token represents
    one byte, so token lengths determine where each chunk's ids end.
    """
    data, offsets = byte_view(chunks)
    first = data[offsets[:-1]]
    second = data.take(offsets[:-1] + 1, mode="clip")
    is_visible = ((second > 0x20) & (second < 0x7F)) | (
        (second > 0xC2) & (second < 0xE1)
    )
    can_merge = (first == 0x20) & is_visible & (np.diff(offsets) > 1)
    can_merge[::CHUNKS_PER_CALL] = False
    runs = (
        from_byte_view(data, offsets[np.append(~can_merge, True)])
        .cast(pa.large_string())
        .to_pylist()
    )
    encoded = (
        tokenizer.encode_batch_fast([run], add_special_tokens=False)[0].ids
        for run in runs
    )
    ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    id_offsets = np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
    return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)
