"""One-permutation MinHash document fingerprints, using only built-in Spark expressions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash. An empty bin copies the first non-empty bin in its own random probe order, which is the
optimal densification of Shrivastava (2017). Only a few low-order bits of each bin are stored, and
``likeness`` corrects for the resulting chance collisions (b-bit MinHash; Li and König, 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Random probes per empty bin before falling back to ranking all non-empty bins by hash.
PROBES = 8


@dataclass(frozen=True)
class MinHasher:
    """Builds fingerprints of ``bins`` values, ``bits`` bits each, from lower-cased word shingles.

    No shuffle is required and each fingerprint depends only on its text, so duplicate rows, other
    columns and empty input need no special handling.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "bins must be a power of two, and bits one that is at most 32"
            )
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "a fingerprint needs 64 bits or more, and a shingle a word or more"
            )

    def fingerprint(self, text: str | Column) -> Column:
        """Return the fingerprint of the full text, packed into an array of longs.

        Words are split on ASCII whitespace. A text shorter than a shingle is treated as a single
        shingle, so null, empty and blank texts have the same fingerprint.
        """
        lowered = lower(coalesce(text, lit("")))
        words = array_remove(split(lowered, r"[\x20\x09-\x0D]+"), "")
        hashes = _evaluate_once(
            transform(words, lambda word: xxhash64(word)), self._shingle_hashes
        )
        minima = _evaluate_once(sort_array(hashes), self._bin_minima)
        return _evaluate_once(_evaluate_once(minima, self._densified), self._packed)

    def likeness(self, left: str | Column, right: str | Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_mask = _to_signed_int64(
            sum(1 << shift for shift in range(0, 64, self.bits))
        )

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted = [
                shiftrightunsigned(a.bitwiseXOR(b), shift) for shift in range(self.bits)
            ]
            return bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(low_bit_mask)
            )

        counts = zip_with(left, right, count_mismatches)
        match_rate = (
            1 - aggregate(counts, lit(0), lambda total, n: total + n) / self.bins
        )
        collision_prob = 2.0**-self.bits
        corrected = (match_rate - collision_prob) / (1 - collision_prob)
        return _evaluate_once(
            corrected, lambda value: when(value < 0, 0.0).otherwise(value)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        return transform(
            starts, lambda i: xxhash64(F.slice(words, i, self.shingle_words))
        )

    def _bin(self, hashed: Column) -> Column:
        """Map a signed hash to its bin monotonically, so sorting groups hashes by bin, min first."""
        return (shiftright(hashed, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _bin_before(self, hashes: Column, i: Column) -> Column:
        return coalesce(self._bin(get(hashes, i - 1)), lit(-1))

    def _bin_minima(self, hashes: Column) -> Column:
        return F.filter(
            hashes, lambda hashed, i: self._bin(hashed) > self._bin_before(hashes, i)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins to give one hash per bin. Probe order is the same for all texts."""

        def pad_empty_bins(hashed: Column, i: Column) -> Column:
            n_empty = self._bin(hashed) - self._bin_before(minima, i) - 1
            return concat(array_repeat(lit(None).cast("long"), n_empty), array(hashed))

        def get_bin_value(bin_idx: Column, bin_values: Column) -> Column:
            probes = [
                xxhash64(bin_idx, lit(-attempt)) for attempt in range(1, PROBES + 1)
            ]
            probed = [get(bin_values, self._bin(probe)) for probe in probes]
            ranks = transform(
                minima, lambda hashed: xxhash64(bin_idx, self._bin(hashed))
            )
            fallback_pos = _evaluate_once(
                ranks, lambda r: array_position(r, array_min(r)).cast("int")
            )
            return coalesce(
                get(bin_values, bin_idx), *probed, element_at(minima, fallback_pos)
            )

        bins = sequence(lit(0), lit(self.bins - 1))
        return _evaluate_once(
            flatten(transform(minima, pad_empty_bins)),
            lambda bin_values: transform(bins, lambda i: get_bin_value(i, bin_values)),
        )

    def _packed(self, values: Column) -> Column:
        """Bit-pack the values, rehashing each with its bin so that copies collide independently."""
        bins_per_long = 64 // self.bits

        def append(packed: Column, bin_idx: Column) -> Column:
            low_bits = xxhash64(get(values, bin_idx), bin_idx).bitwiseAND(
                2**self.bits - 1
            )
            return shiftleft(packed, self.bits).bitwiseOR(low_bits)

        starts = lit(list(range(0, self.bins, bins_per_long)))
        zero = lit(0).cast("long")
        return transform(
            starts,
            lambda i: aggregate(sequence(i, i + bins_per_long - 1), zero, append),
        )


def to_hex(fingerprint: str | Column) -> Column:
    """Format a packed fingerprint as a lower-case hexadecimal string."""
    digits = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(digits, ""))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func``, evaluating it once per row instead of per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def _to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits
