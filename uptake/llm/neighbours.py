"""Approximate nearest neighbour search by cosine similarity, with a small-world graph per shard.

Rows are hash-partitioned into shards of bounded size, so duplicate vectors do not cause skew. The
index is a DataFrame with one row of flat arrays per shard and can be stored like any other table.
Queries run against every shard in blocks, and the top results from each shard are merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from uptake.execution import get_shuffle_partitions
from uptake.llm.small_world import SEARCHES_PER_BATCH, Graph
from uptake.llm.texts import lengths_to_offsets
from uptake.sources.storage import materialize

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 4096

_SHARD_SCHEMA = (
    "dims int, shard long, degree int, sizes array<int>, neighbours array<int>, "
    "vectors array<double>, ids array<long>, id_bounds array<long>"
)


def build_index(
    rows: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    degree: int = 16,
    beam: int = 64,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Index all valid rows and materialise the shards in the checkpoint directory.

    A row is skipped if its id or vector is null, or if the vector is empty, all zeros, or contains
    a null or non-finite value. Rows are deduplicated. Identical vectors in a shard share one node
    that lists all their ids. Vectors of different dimensions go to separate shards and are never
    compared. Other columns are ignored, and empty input produces an empty index.
    """
    if degree < 2:
        raise ValueError("degree must be 2 or more")
    vectors_df = _partition_vectors(rows, id_col, vector_col, "shard", shard_rows)
    # Shards are expensive to build relative to their byte size, so AQE must not coalesce them.
    shards_df = vectors_df.repartition(
        get_shuffle_partitions(rows.sparkSession), "dims", "shard"
    )
    build = partial(_build_shard, degree, beam)
    index_df = shards_df.groupBy("dims", "shard").applyInArrow(
        lambda shard: build(shard), _SHARD_SCHEMA
    )
    return materialize(index_df, "index")


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = 256,
    skip_own_id: bool = True,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``(query_id, rank, id, score)`` for up to ``k`` nearest neighbours found per query.

    ``score`` is the cosine similarity of the original vectors in double precision. Ranks start at
    1, and ties go to the smaller id. A wider ``beam`` improves recall. Queries are filtered by the
    same rules as indexed rows. An id with several vectors appears once, with its best score.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors_df = _partition_vectors(
        queries_df, id_col, vector_col, "block", block_queries
    )
    query_list = collect_list(struct("id", "vector")).alias("asked")
    blocks_df = vectors_df.groupBy("dims", "block").agg(query_list)
    max_shard = index_df.agg(F.max("shard")).first()[0] or 0
    replicated_df = blocks_df.withColumn(
        "shard", explode(sequence(lit(0), lit(max_shard)))
    )
    candidates_df = replicated_df.join(
        index_df.hint("merge"), ["dims", "shard"]
    ).mapInArrow(
        partial(_search_shards, k, max(beam, k + 1), skip_own_id),
        "query_id long, id long, score double",
    )
    scores_df = candidates_df.groupBy("query_id", "id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked_df = scores_df.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    )
    return ranked_df.filter(col("rank") <= k)


def _partition_vectors(
    rows: DataFrame, id_col: str, vector_col: str, partition_col: str, size: int
) -> DataFrame:
    """Assign distinct valid ``(id, vector, dims)`` rows to partitions of about ``size`` rows."""
    vector = col(vector_col).cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = rows.filter(
        isnotnull(id_col) & is_finite & exists(vector, lambda x: x != 0)
    ).select(col(id_col).cast("long").alias("id"), vector.alias("vector"))
    n_partitions = max(1, math.ceil(rows.count() / size))
    return valid_df.distinct().withColumns(
        {
            "dims": F.size("vector"),
            partition_col: pmod(xxhash64("id", "vector"), lit(n_partitions)),
        }
    )


def _build_shard(degree: int, beam: int, rows: pa.Table) -> pa.Table:
    ids = rows["id"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    unique_vectors, nodes = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.random.default_rng(len(unique_vectors)).permutation(
        len(unique_vectors)
    )
    unique_vectors = unique_vectors[permutation]
    nodes = np.argsort(permutation)[nodes.ravel()]
    graph = Graph.build(_l2_normalize(unique_vectors), degree, beam)
    arrays = {
        "sizes": graph.sizes,
        "neighbours": graph.neighbours,
        "vectors": unique_vectors.ravel(),
        "ids": ids[np.lexsort((ids, nodes))],
        "id_bounds": lengths_to_offsets(np.bincount(nodes)),
    }
    keys = {
        "dims": rows["dims"][:1],
        "shard": rows["shard"][:1],
        "degree": np.int32([degree]),
    }
    return pa.table(keys | {name: pa.array([array]) for name, array in arrays.items()})


def _search_shards(
    k: int, beam: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` ids per query. Each input row pairs a shard with a block of queries."""
    for batch in batches:
        for row in range(len(batch)):
            sizes, neighbours, flat_vectors, ids, id_offsets = (
                batch[name][row].values.to_numpy()
                for name in ("sizes", "neighbours", "vectors", "ids", "id_bounds")
            )
            vectors, block = (
                flat_vectors.reshape(sizes[0], -1),
                batch["asked"][row].values,
            )
            graph = Graph(
                _l2_normalize(vectors), sizes, neighbours, batch["degree"][row].as_py()
            )
            for start in range(0, len(block), SEARCHES_PER_BATCH):
                query_batch = block[start : start + SEARCHES_PER_BATCH]
                query_ids = query_batch.field("id").to_numpy()
                queries = (
                    query_batch.field("vector")
                    .flatten()
                    .to_numpy()
                    .reshape(len(query_batch), -1)
                )
                nodes = graph.search(_l2_normalize(queries), beam)
                scores = np.array(
                    [
                        _cosine_similarities(vectors[n], query)
                        for n, query in zip(nodes, queries)
                    ]
                )

                # Each node's ids are in ascending order, so a query needs at most the first k + 1.
                positions = id_offsets[nodes][:, :, None] + np.arange(k + 1)
                candidate_ids = ids.take(positions, mode="clip")
                valid = (nodes >= 0)[:, :, None] & (
                    positions < id_offsets[nodes + 1][:, :, None]
                )
                if skip_own_id:
                    valid &= candidate_ids != query_ids[:, None, None]
                yield _select_top_k(
                    query_ids,
                    candidate_ids,
                    np.where(valid, scores[:, :, None], -np.inf),
                    k,
                )


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` distinct ids per query. A score of ``-inf`` marks padding."""
    ids = ids.reshape(len(query_ids), -1)
    scores = scores.reshape(len(query_ids), -1)
    rows = np.arange(len(query_ids))[:, None]
    id_order = np.lexsort((-scores, ids), axis=1)
    ids = ids[rows, id_order]
    scores = scores[rows, id_order]
    scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    ids = ids[rows, top_k]
    scores = scores[rows, top_k]
    valid = scores > -np.inf
    columns = [np.repeat(query_ids, valid.sum(axis=1)), ids[valid], scores[valid]]
    return pa.record_batch(columns, ["query_id", "id", "score"])


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by a power of two to keep squares in range without changing cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute cosine similarity by row-wise sums so equal vectors tie exactly across shards."""
    vectors = _rescale(vectors)
    query = _rescale(query)
    norms = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / norms
