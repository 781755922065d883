"""Test MinHash fingerprints against a reference implementation and exact Jaccard similarities."""

import random
import re
import struct

import numpy as np
import pytest
import xxhash

from tests.helpers import executed_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    split_words,
)
from uptake.execution import create_small_df
from uptake.llm.minhash import PROBES, MinHasher, to_hex


def chained_hash(*parts):
    """Reproduce Spark's xxhash64, which seeds each value's hash with the previous hash."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - 2**64 * (value >> 63)


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def plain_fingerprint(text):
    pack_int = struct.Struct("<i").pack
    pack_long = struct.Struct("<q").pack
    min_hashes = {}
    for shingle in shingles(text):
        value = chained_hash(
            *(pack_long(chained_hash(word.encode())) for word in shingle)
        )
        min_hashes[(value >> 56) + 128] = min(
            value, min_hashes.get((value >> 56) + 128, value)
        )
    digits = []
    for bin_id in range(256):
        probes = [
            chained_hash(pack_int(bin_id), pack_int(-n)) for n in range(1, PROBES + 1)
        ]
        fallback_bin = min(
            min_hashes, key=lambda b: chained_hash(pack_int(bin_id), pack_int(b))
        )
        probe_order = [bin_id, *((probe >> 56) + 128 for probe in probes), fallback_bin]
        value = next(min_hashes[b] for b in probe_order if b in min_hashes)
        digits.append(f"{chained_hash(pack_long(value), pack_int(bin_id)) & 15:x}")
    return "".join(digits)


def test_fingerprints_match_reference_without_python_udfs(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        *(random_text(rng, n) for n in (5, 6, 30, 300, 20_000)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, list(enumerate(texts)))
    ).repartition(2)
    fingerprints_df = docs.select("doc_id", to_hex(MinHasher().fingerprint("text")))
    assert [row[1] for row in rows_of(fingerprints_df)] == list(
        map(plain_fingerprint, texts)
    )
    assert not re.search("Python|Arrow|Aggregate|Join", executed_plan(fingerprints_df))
    assert fingerprints_df.filter("false").collect() == []


@pytest.mark.parametrize(
    "hasher", [MinHasher(), MinHasher(bins=512, bits=1), MinHasher(bits=32)]
)
def test_similarity_estimate_is_unbiased_for_short_and_long_texts(spark, hasher):
    rng, pairs = random.Random(2), []
    for n_words in [20, 60, 1_000] * 40:
        prefix = random_text(rng, rng.randrange(n_words // 2, n_words))
        pairs.append(
            (len(pairs), *(f"{prefix} {random_text(rng, n_words // 3)}" for _ in "ab"))
        )
    df = create_small_df(spark, pairs, "at long, a string, b string")
    similarity = hasher.likeness(hasher.fingerprint("a"), hasher.fingerprint("b"))
    exact = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for _, a, b in pairs
    ]
    errors = np.array(rows_of(df.select("at", similarity)))[:, 1] - exact
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.05


def test_similarity_of_identical_disjoint_and_null_fingerprints(spark):
    pairs = [(0, [5], [5]), (1, [0], [-1]), (2, None, [5])]
    df = create_small_df(spark, pairs, "at long, a array<long>, b array<long>")
    similarity_df = df.select("at", MinHasher(bins=16).likeness("a", "b"))
    assert rows_of(similarity_df) == [(0, 1.0), (1, 0.0), (2, None)]


def test_rejects_invalid_parameters():
    for params in ({"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            MinHasher(**params)
