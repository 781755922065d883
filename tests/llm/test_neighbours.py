"""Test HNSW approximate nearest neighbour search against exact search."""

import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from tests.helpers import rows_of
from tests.llm.corpus import with_conflicting_columns
from uptake.execution import create_small_df
from uptake.llm.neighbours import build_index, search
from uptake.llm.queries import nearest_embeddings
from uptake.llm.small_world import Graph

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(rows, ids, vectors, query_ids):
    """Return recall@5, asserting that results are ranked by exact score and then by id."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    vectors = l2_normalize(vectors)
    hits = 0
    assert [row[:2] for row in rows] == [
        (q, rank) for q in sorted(query_ids) for rank in range(1, 6)
    ]
    for query_id in query_ids:
        scores = (vectors * vectors[index_by_id[query_id]]).sum(axis=1)
        retrieved = [(-score, vec_id) for q, _, vec_id, score in rows if q == query_id]
        assert retrieved == sorted(retrieved)
        assert all(
            abs(neg_score + scores[index_by_id[vec_id]]) < 1e-12
            for neg_score, vec_id in retrieved
        )
        exact = sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )[:5]
        hits += len(
            {vec_id for _, vec_id in exact} & {vec_id for _, vec_id in retrieved}
        )
    return hits / (5 * len(query_ids))


def test_query_meets_recall_threshold(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    rows = rows_of(nearest_embeddings(spark, sample_dir))
    assert (
        compute_recall(
            rows, ids, vectors, [vec_id for vec_id in ids if vec_id % 50 == 0]
        )
        >= 0.98
    )


def test_recall_across_shards_and_blocks_with_clustered_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 32))
    vectors[1::3] = rng.normal(size=(10, 32)).repeat(100, axis=0) + 0.02 * vectors[1::3]
    vectors[::3] = vectors[0]
    df = create_small_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, shard_rows=1_000)
    assert index.agg(count("*"), F.sum(size("ids"))).first() == (3, 3_000)
    neighbours_df = search(index, df.filter("vec_id % 20 = 0"), 5, block_queries=60)
    assert (
        compute_recall(
            rows_of(neighbours_df), range(3_000), vectors, range(0, 3_000, 20)
        )
        >= 0.98
    )


def test_layers_shrink_and_edges_stay_within_each_layer():
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(1_500, 16))).astype(
        np.float32
    )
    graph = Graph.build(vectors, degree=8, beam=32)
    assert [layer.shape for layer in graph.layers] == [
        (1_500, 16),
        (187, 8),
        (23, 8),
        (2, 8),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in row if neighbour >= 0]
            assert (
                neighbours and node not in neighbours and max(neighbours) < len(layer)
            )
            assert len(set(neighbours)) == len(neighbours)
    assert np.mean(graph.search(vectors, beam=16)[:, 0] == np.arange(1_500)) >= 0.99


def test_handles_edge_case_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (3, [1e300, 0.0]), (2, [1e-300, 0.0])]
    rows += [(2, [5.0, 0.0]), (2, [6.0, 0.0]), (3, [1.0, 1.0])]
    rows += [(4, [0.0, 1.0]), (4, [-1.0, 0.0]), (5, [1.0]), (None, [1.0, 0.0])]
    df = with_conflicting_columns(
        create_small_df(spark, rows + list(enumerate(invalid_vectors, 10)), SCHEMA)
    )
    neighbours_df = search(build_index(df), df.filter("vec_id = 1 OR vec_id >= 5"), 5)
    assert rows_of(neighbours_df) == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 0.0)]


def test_empty_input_returns_no_rows(spark):
    df = create_small_df(spark, [], SCHEMA)
    assert search(build_index(df), df, 5).collect() == []
