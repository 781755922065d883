"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.helpers import executed_plan, rows_of
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    read_texts,
    with_conflicting_columns,
    split_words,
)
from uptake.execution import settings, create_small_df
from uptake.llm.components import connected_components
from uptake.llm.queries import near_duplicates
from uptake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    build_candidate_cell_pairs,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_query_matches_brute_force(spark, corpus_dir, sample_dir):
    hashes = {
        doc_id: fingerprint(text) for doc_id, text in read_texts(corpus_dir).items()
    }
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    assert corpus_dir == sample_dir or any(hashes[a] != hashes[b] for a, b in edges)
    roots = find_component_roots(hashes, edges)
    expected = [(doc_id, f"{hashes[doc_id]:016x}", roots[doc_id]) for doc_id in hashes]
    assert rows_of(near_duplicates(spark, corpus_dir)) == expected


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_skewed_segment_preserves_connectivity(spark, distance):
    rng, values = random.Random(2), set()
    for centre, bits in ((rng.getrandbits(64), range(64)), (2**64 - 1, range(32, 64))):
        for _ in range(150):
            values.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(7)))
            )
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    df = create_small_df(spark, [(value,) for value in signed * 2], "fingerprint long")
    edges = rows_of(link_fingerprints(df, distance, cell_size=16))
    expected = [
        (a, b)
        for a in signed
        for b in signed
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert find_component_roots(signed, edges) == find_component_roots(signed, expected)


def test_fingerprints_with_identical_low_bits_avoid_all_pairs_comparison(spark):
    n = 2**15
    skewed_df = spark.range(n).selectExpr("shiftleft(xxhash64(id), 32) AS fingerprint")
    cell_pairs_df = build_candidate_cell_pairs(skewed_df, 3, cell_size=32)
    stats_df = cell_pairs_df.selectExpr(
        "max(size(members))", "sum(size(members) * size(near_members))"
    )
    max_cell_size, n_comparisons = stats_df.first()
    assert max_cell_size < 64
    assert n_comparisons < 0.2 * n * (n - 1) / 2


def test_cell_verification_order_is_deterministic_across_retries(spark):
    edges_df = link_fingerprints(spark.range(9).toDF("fingerprint"))
    assert re.search(
        r"Sort \[value#.*near#.*cell#.*near_cell#", executed_plan(edges_df)
    )


def test_grouping_does_not_broadcast(spark, odd_corpus_dir, written_plans):
    final_plan = executed_plan(near_duplicates(spark, odd_corpus_dir))
    assert any("wildcard" in plan for plan in written_plans)
    assert not any("BroadcastExchange" in plan for plan in [*written_plans, final_plan])


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (50, 50),
    ]
    roots = connected_components(
        create_small_df(spark, edges * 2, "node long, other long")
    )
    assert dict(rows_of(roots)) == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_keeps_exactly_one_row_per_group(spark):
    first, second, third = (random_text(random.Random(seed), 50) for seed in range(3))
    rows = [
        (None, first),
        (7, first),
        (3, first.upper()),
        (3, first.upper()),
        (3, second),
    ]
    rows += [(None, third), (None, third), (9, None), (8, " ")]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs)
        shuffles = re.findall(
            r"Exchange hashpartitioning\(key#\d+, \d", executed_plan(deduplicated_df)
        )
    assert len(shuffles) == 2, "one shuffle for the leaders and one for the rows"
    assert deduplicated_df.columns == docs.columns
    expected = [(None, third), (3, first.upper()), (3, second), (8, " ")]
    assert rows_of(deduplicated_df.select("doc_id", "text", "key")) == [
        (*row, "key") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
