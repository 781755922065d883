"""Utilities for Arrow text arrays, with words represented as offsets into a shared byte buffer."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

# Tasks process text in chunks of this size to bound the memory used by intermediate arrays.
SLICE_BYTES = 4 * 2**20


def sanitize_text(column: str | Column) -> Column:
    """Convert to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array with no nulls."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy array from bytes and any ascending offsets. Inverse of ``byte_view``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(offsets: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of items totalling at most ``max_size``; a larger item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in order, in chunks of about ``chunk_bytes``, without splitting any text."""
    return (texts[chunk] for chunk in iter_slices(byte_view(texts)[1], chunk_bytes))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: U+0020 and U+0009 to U+000D."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words on ASCII whitespace."""

    values: pa.Array
    bounds: np.ndarray
    """Word offsets: text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``, end exclusive."""
    starts: np.ndarray
    ends: np.ndarray
    """Start and end byte offsets of each word in ``data``."""
    data: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The array must not contain nulls."""
        data, text_bounds = byte_view(texts)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        values = from_byte_view(data[in_word], lengths_to_offsets(ends - starts))
        return cls(
            values,
            np.searchsorted(starts, text_bounds),
            starts,
            ends,
            data,
            text_bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each sliding window of ``width`` words and the count per text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), window_counts

    def passage(self, start: int, stop: int) -> bytes:
        """Return words ``start`` to ``stop`` (exclusive), including the whitespace between them."""
        return self.data[self.starts[start] : self.ends[stop - 1]].tobytes()
