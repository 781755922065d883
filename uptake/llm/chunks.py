"""Cache token ids to avoid re-tokenising repeated words.

With ``SPLIT_PATTERN``, no piece crosses the start of the last whitespace character before a word.
Text can therefore be split there into *chunks* that are tokenised independently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from uptake.llm.texts import byte_view, from_byte_view, is_space

MAX_KNOWN_CHUNKS = 400_000
MAX_CACHED_CHUNK_BYTES = 32

# Lookup table for the UTF-8 lead bytes of all Unicode whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)


class ChunkEncoder:
    """Encodes texts as token ids, using a bounded cache of frequent chunks.

    ``encode_fn`` maps an array of chunks to an array of token id lists.
    """

    def __init__(self, encode_fn: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode_fn
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = byte_view(texts)
        spaces = np.flatnonzero(is_space(data[:-1]))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = is_boundary[
            text_offsets
        ] = True
        offsets = np.flatnonzero(is_boundary)

        n_cached = len(self._chunks)
        chunks = pa.concat_arrays(
            [self._chunks, from_byte_view(data, offsets)]
        ).dictionary_encode()
        indices = chunks.indices.to_numpy()[n_cached:]
        ids = self._ids
        if len(chunks.dictionary) > n_cached:
            ids = pa.concat_arrays([ids, self._encode(chunks.dictionary[n_cached:])])
        self._remember(chunks.dictionary, ids, indices)
        return concat_lists(ids.take(indices), np.searchsorted(offsets, text_offsets))

    def _remember(self, chunks: pa.Array, ids: pa.Array, indices: np.ndarray) -> None:
        counts = np.bincount(indices, minlength=len(chunks))
        counts[: len(self._uses)] += self._uses
        cached = np.flatnonzero(np.diff(byte_view(chunks)[1]) <= MAX_CACHED_CHUNK_BYTES)
        if len(cached) > MAX_KNOWN_CHUNKS:
            target_size = 2 * MAX_KNOWN_CHUNKS // 3
            cached = np.sort(
                cached[np.argpartition(-counts[cached], target_size)[:target_size]]
            )
        self._chunks, self._ids, self._uses = (
            chunks.take(cached),
            ids.take(cached),
            counts[cached],
        )


def concat_lists(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets in ``bounds``."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
