"""Byte-level BPE encoding and decoding from a rank table, with the same ids as tiktoken.

Each pre-tokenised piece has a segment tree over its byte positions. A leaf stores the rank of the
token pair starting there, and the root stores the leftmost lowest-ranked pair. A merge changes the
pairs at three active positions, each updating one leaf-to-root path, so a piece of ``n`` bytes
takes ``O(n log n)``. Merging is vectorised over pieces of similar length, one tree per NumPy row.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from uptake.llm.chunks import ChunkEncoder, concat_lists
from uptake.llm.texts import (
    lengths_to_offsets,
    byte_view,
    from_byte_view,
    sanitize_text,
    iter_slices,
    iter_text_slices,
)
from uptake.llm.vocabularies import SPLIT_PATTERN, parse_ranks, read_vocabulary

LEAVES_PER_BATCH = 2**17
_NO_PAIR = np.iinfo(np.int64).max
_NO_TOKEN = -1


def encode(text: str | Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Encode text as token ids using the tiktoken file at ``ranks_path``, without special tokens.

    Each match of ``pattern`` is merged independently, with rank ties going to the leftmost pair.
    Null or empty text yields no ids, and text is never truncated. The result depends only on the
    text, so duplicate rows, other columns and empty tables need no special handling.
    """
    ranks = read_vocabulary(ranks_path)

    @arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        encode_texts = encoder(ranks, pattern)
        return pa.concat_arrays(
            [encode_texts(batch) for batch in iter_text_slices(texts)]
        )

    return bpe_encode(sanitize_text(text))


def decode(ids: str | Column, ranks_path: str) -> Column:
    """Decode token ids to bytes; null if the array is null or contains a null or unknown id."""
    ranks = read_vocabulary(ranks_path)

    @arrow_udf("binary")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        batches = iter_slices(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0)), 2**20
        )
        return pa.concat_arrays(
            [_vocabulary(ranks).decode(id_lists[batch]) for batch in batches]
        )

    return bpe_decode(ids)


class Vocabulary:
    """BPE lookup tables from rank to token and from token pair to merged token rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = {
            ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]]: rank
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        }
        self._pairs = pd.Index(list(pairs), dtype=np.int64)
        self._pair_ranks = np.array([*pairs.values(), _NO_TOKEN])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token's rank for each pair, or -1 if the pair cannot be merged."""
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode non-empty pieces. As in tiktoken, a piece in the vocabulary maps to one token."""
        data, offsets = byte_view(pieces)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        ids = self._byte_ranks[data]
        piece_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        in_vocab = piece_ids != _NO_TOKEN
        ids[np.repeat(in_vocab, lengths)] = _NO_TOKEN
        ids[starts[in_vocab]] = piece_ids[in_vocab]

        # Pad to a power of two, leaving at least one empty position to terminate the piece.
        widths = np.where(in_vocab, 0, 2 ** np.frexp(lengths)[1].astype(np.int64))
        for width in np.unique(widths[widths > 0]).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = max(1, LEAVES_PER_BATCH // width)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                mask = np.arange(width) < lengths[batch, None]
                positions = (starts[batch, None] + np.arange(width))[mask]
                padded_ids = np.full(mask.shape, _NO_TOKEN, np.int32)
                padded_ids[mask] = ids[positions]
                ids[positions] = _MergeTrees(padded_ids, self).merge_all()[mask]
        valid = ids != _NO_TOKEN
        return pa.ListArray.from_arrays(
            lengths_to_offsets(valid)[offsets].astype(np.int32), ids[valid]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        n_unknown = np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(False))[offsets]
        )
        data, token_offsets = byte_view(tokens.fill_null(b""))
        decoded = from_byte_view(data, token_offsets[offsets]).cast(pa.binary())
        return pc.if_else(pc.and_(id_lists.is_valid(), n_unknown == 0), decoded, None)


class _MergeTrees:
    """One segment tree per row of a padded token matrix whose width is a power of two.

    Nodes store ``rank * width + position``, so the minimum is the leftmost lowest-ranked pair.
    Active positions form a doubly linked list. The last position of each row is empty and acts as
    a sentinel predecessor for the first token of the next row.
    """

    def __init__(self, tokens: np.ndarray, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._width = tokens.shape[1]
        self._tokens = tokens.ravel()
        idx = np.arange(tokens.size)
        self._next = np.roll(idx, -1)
        self._previous = np.roll(idx, 1)
        trees = np.empty((len(tokens), 2 * self._width), np.int64)
        trees[:, self._width :] = self._pairs_at(idx).reshape(tokens.shape)
        level = self._width
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes, self._heights = (
            trees.ravel(),
            np.arange(self._width.bit_length())[:, None],
        )

    def merge_all(self) -> np.ndarray:
        """Apply all possible merges and return the matrix with each token at its start offset."""
        row_starts = np.arange(0, len(self._tokens), self._width)
        while True:
            roots = self._nodes[2 * row_starts + 1]
            row_starts = row_starts[roots != _NO_PAIR]
            roots = roots[roots != _NO_PAIR]
            if not len(roots):
                return self._tokens.reshape(-1, self._width)
            left = row_starts + roots % self._width
            right = self._next[left]
            prev_idx = self._previous[left]
            next_idx = self._next[right]
            self._tokens[left], self._tokens[right] = roots // self._width, _NO_TOKEN
            self._next[left], self._previous[next_idx] = next_idx, left
            changed = np.stack([prev_idx, left, right])
            for idx, pairs in zip(
                changed, self._pairs_at(changed.ravel()).reshape(3, -1)
            ):
                self._update(idx, pairs)

    def _pairs_at(self, idx: np.ndarray) -> np.ndarray:
        ranks = self._vocabulary.pair_ranks(
            self._tokens[idx], self._tokens[self._next[idx]]
        )
        return np.where(
            ranks == _NO_TOKEN, _NO_PAIR, ranks * self._width + idx % self._width
        )

    def _update(self, idx: np.ndarray, pairs: np.ndarray) -> None:
        """Set one leaf per tree and update its ancestors with a running minimum over siblings."""
        positions = idx % self._width
        paths = 2 * (idx - positions) + ((positions + self._width) >> self._heights)
        values = self._nodes[paths ^ 1]
        values[1:], values[0] = values[:-1], pairs
        self._nodes[paths] = np.minimum.accumulate(values)


@lru_cache(maxsize=1)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(parse_ranks(ranks))


@lru_cache(maxsize=1)
def encoder(ranks: bytes, pattern: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes an array of texts as token ids, cached per Python worker."""
    # This engine uses tiktoken's Unicode tables; the regex module matches letters tiktoken doesn't.
    pre_tokenize = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
    vocabulary = _vocabulary(ranks)

    def encode_texts(texts: pa.Array) -> pa.Array:
        matches, offsets = [], [0]
        for text in texts.cast(pa.large_string()).to_numpy(False):
            matches += [match for match, _ in pre_tokenize(text)]
            offsets.append(len(matches))
        pieces = pa.array(matches, pa.large_binary()).dictionary_encode()
        ids = vocabulary.encode(pieces.dictionary).take(pieces.indices)
        return concat_lists(ids, np.array(offsets))

    return ChunkEncoder(encode_texts) if pattern == SPLIT_PATTERN else encode_texts
