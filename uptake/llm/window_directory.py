"""Map each duplicate window in a document to a block of an earlier document that contains it.

Block ``b`` of a document starts at window ``b * block_windows``. Window signatures are partitioned
into buckets of bounded size, and a *route* links a document to the block of an earlier document
with the same signature. There is at most one route per window. Signatures are deduplicated within
each input slice, so a frequent passage does not cause bucket skew.

Signatures and routes are far smaller than a Spark row, so they are shuffled in packed *pages*.
Partitioning a slice directly into millions of buckets would leave one window per page. As in a
radix sort, partitioning therefore runs in steps with a fan-out of at most ``MAX_PAGES``: one step
for up to 32 GiB of text and two for up to 128 TiB.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from uptake.execution import ensure_parallelism
from uptake.llm.factoring import mix64, window_hashes
from uptake.llm.texts import (
    Words,
    lengths_to_offsets,
    byte_view,
    run_starts,
    iter_slices,
)

# Number of low bytes of a window's hash used as its signature. The high bits select its bucket.
SIGNATURE_BYTES = 7
MAX_PAGES = 4096
# With more buckets than this, a task processes several buckets sequentially.
MAX_TASKS = 2**16

# Entries and routes are integer matrices with one row per field.
_ENTRY_FIELDS = ("doc", "block")
_ROUTE_FIELDS = ("doc", "source", "block")


def find_routes(
    df: DataFrame,
    window_size: int,
    block_windows: int,
    bucket_bytes: int,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Return the distinct ``(doc, source, block)`` routes for non-null ``(doc, text)`` rows.

    Each bucket receives the windows of about ``bucket_bytes`` of text.
    """
    n_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_pages, n_steps = plan_shuffle_steps(math.ceil(n_bytes / bucket_bytes), max_pages)
    windows = _shuffle_pages(
        build_window_pages(df, window_size, block_windows, n_pages), n_pages, n_steps
    )
    buckets = windows.repartitionById(
        min(n_pages**n_steps, MAX_TASKS), "bucket"
    ).groupBy("bucket")
    routes = buckets.applyInArrow(
        lambda pages: _partition_routes(_merge_window_pages(pages)[2], n_pages),
        "bucket int, routes binary",
    )
    by_document = _shuffle_pages(routes, n_pages, n_steps).groupBy("bucket")
    return by_document.applyInArrow(_merge_routes, "doc long, source long, block long")


def plan_shuffle_steps(n_buckets: int, max_pages: int) -> tuple[int, int]:
    """Return the fan-out and the minimum number of steps to produce at least ``n_buckets``."""
    if max_pages < 2:
        raise ValueError("max_pages must be 2 or more")
    n_steps = next(steps for steps in count(1) if max_pages**steps >= n_buckets)
    return next(pages for pages in count(1) if pages**n_steps >= n_buckets), n_steps


def build_window_pages(
    df: DataFrame, window_size: int, block_windows: int, n_pages: int
) -> DataFrame:
    """Partition each input slice's windows into pages, resolving its duplicates map-side."""

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(byte_view(batch["text"])[1]):
                hashes, entries = _hash_windows(
                    batch[row_slice], window_size, block_windows
                )
                is_earliest, routes = _resolve_duplicates(hashes, entries)
                hashes = hashes[is_earliest]
                entries = entries[:, is_earliest]
                if buckets := _group_by_bucket(hashes, n_pages):
                    yield from _serialize_window_pages(
                        buckets, hashes, entries, routes
                    ).to_batches()

    # Sort so that a retried task produces the same slices; otherwise routes could be lost.
    sorted_df = ensure_parallelism(df).sortWithinPartitions("doc", "text")
    schema = "bucket int, signatures binary, entries binary, routes binary"
    return sorted_df.mapInArrow(partition_windows, schema)


def _shuffle_pages(pages: DataFrame, n_pages: int, n_steps: int) -> DataFrame:
    """Run the shuffle steps after the first, salting buckets that are still too large."""
    for step in range(1, n_steps):
        salt = pmod(xxhash64(*pages.columns), lit(n_pages ** (n_steps - step)))
        salted_groups = pages.withColumn("lane", salt).groupBy("bucket", "lane")
        pages = salted_groups.applyInArrow(
            _make_page_splitter(n_pages, step), pages.schema
        )
    return pages


def _make_page_splitter(n_pages: int, step: int) -> Callable[[pa.Table], pa.Table]:
    """Build a UDF that merges a bucket's window or route pages and splits them ``n_pages`` ways."""

    def split_bucket(pages: pa.Table) -> pa.Table:
        if "signatures" in pages.column_names:
            signatures, entries, routes = _merge_window_pages(pages)
            order = np.lexsort((signatures, *entries[::-1]))
            signatures = signatures[order]
            entries = entries[:, order]
            buckets = _group_by_bucket(mix64(mix64(signatures) + step), n_pages)
            subpages = _serialize_window_pages(buckets, signatures, entries, routes)
        else:
            subpages = _partition_routes(
                _distinct_columns(
                    _decompress_pages(pages["routes"], len(_ROUTE_FIELDS))
                ),
                n_pages,
                step,
            )
        offset = pages["bucket"][0].as_py() * n_pages
        return subpages.set_column(
            0, "bucket", pa.array(offset + subpages["bucket"].to_numpy())
        )

    return split_bucket


def _serialize_window_pages(
    buckets: dict[int, np.ndarray],
    hashes: np.ndarray,
    entries: np.ndarray,
    routes: np.ndarray,
) -> pa.Table:
    """Serialize one page per bucket, spreading the routes found so far arbitrarily across pages."""
    low_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SIGNATURE_BYTES]
    return pa.table(
        {
            "bucket": pa.array(list(buckets), pa.int32()),
            "signatures": [low_bytes[idx].tobytes() for idx in buckets.values()],
            "entries": [_compress_matrix(entries[:, idx]) for idx in buckets.values()],
            "routes": list(
                map(_compress_matrix, np.array_split(routes, len(buckets), axis=1))
            ),
        }
    )


def _merge_window_pages(pages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a bucket's pages into distinct signatures, their earliest entries, and all routes."""
    entries = _decompress_pages(pages["entries"], len(_ENTRY_FIELDS))
    padded = np.zeros((entries.shape[1], 8), np.uint8)
    low_bytes = byte_view(pages["signatures"].combine_chunks())[0]
    padded[:, :SIGNATURE_BYTES] = low_bytes.reshape(-1, SIGNATURE_BYTES)
    signatures = padded.view("<u8").ravel()
    is_earliest, new_routes = _resolve_duplicates(signatures, entries)
    routes = _distinct_columns(
        np.hstack([new_routes, _decompress_pages(pages["routes"], len(_ROUTE_FIELDS))])
    )
    return signatures[is_earliest], entries[:, is_earliest], routes


def _partition_routes(routes: np.ndarray, n_pages: int, step: int = 0) -> pa.Table:
    """Hash-partition routes into pages by document."""
    buckets = _group_by_bucket(
        mix64(mix64(routes[0].astype(np.uint64)) + step), n_pages
    )
    packed = pa.array(
        [_compress_matrix(routes[:, idx]) for idx in buckets.values()], pa.binary()
    )
    return pa.table({"bucket": pa.array(list(buckets), pa.int32()), "routes": packed})


def _merge_routes(pages: pa.Table) -> pa.Table:
    """Deduplicate routes. A passage's windows span many buckets, which all emit the same route."""
    return pa.table(
        list(_distinct_columns(_decompress_pages(pages["routes"], len(_ROUTE_FIELDS)))),
        _ROUTE_FIELDS,
    )


def _hash_windows(
    docs: pa.RecordBatch, window_size: int, block_windows: int
) -> tuple[np.ndarray, ...]:
    """Return the hash and the ``(doc, block)`` entry of each window."""
    words = Words.of(docs["text"])
    encoded = words.values.dictionary_encode()
    digests = map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False))
    word_hashes = np.fromiter(digests, np.uint64)[encoded.indices.to_numpy()]
    window_starts, windows_per_doc = words.windows(window_size)
    blocks = (
        window_starts - np.repeat(words.bounds[:-1], windows_per_doc)
    ) // block_windows
    entries = np.vstack([np.repeat(docs["doc"].to_numpy(), windows_per_doc), blocks])
    return window_hashes(word_hashes, window_size)[window_starts], entries


def _resolve_duplicates(
    signatures: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each signature's earliest entry, and routes to it from later documents."""
    order, (doc, block) = np.argsort(signatures), entries
    counts = np.diff(run_starts(signatures[order]), append=len(order))
    dup_idx = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    dup_idx = dup_idx[np.lexsort((block[dup_idx], doc[dup_idx], signatures[dup_idx]))]
    source_idx = np.repeat(dup_idx[lengths_to_offsets(counts)[:-1]], counts)
    is_earliest = np.ones(len(signatures), bool)
    is_earliest[dup_idx[dup_idx != source_idx]] = False
    routes = np.vstack([doc[dup_idx], doc[source_idx], block[source_idx]])
    return is_earliest, _distinct_columns(routes[:, routes[0] != routes[1]])


def _distinct_columns(matrix: np.ndarray) -> np.ndarray:
    """Return the distinct columns of a matrix in lexicographic order."""
    ordered = matrix[:, np.lexsort(matrix[::-1])]
    is_new = np.ones(matrix.shape[1], bool)
    is_new[1:] = (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)
    return ordered[:, is_new]


def _group_by_bucket(hashes: np.ndarray, n_buckets: int) -> dict[int, np.ndarray]:
    """Map each non-empty bucket to the indices of its hashes, preserving input order."""
    bucket_ids = ((hashes >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    return dict(zip(bucket_ids[order[starts]].tolist(), np.split(order, starts[1:])))


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress a matrix. Effective as adjacent values are close."""
    deltas = np.diff(matrix, prepend=0).astype("<i8").ravel()
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_pages(pages: pa.ChunkedArray, n_fields: int) -> np.ndarray:
    """Decompress pages and concatenate their matrices horizontally."""
    planes = (
        np.frombuffer(zstandard.decompress(page), np.uint8)
        for page in pages.to_pylist()
    )
    deltas = (
        plane.reshape(8, -1).T.copy().view("<i8").reshape(n_fields, -1)
        for plane in planes
    )
    return np.hstack([np.cumsum(matrix, axis=1) for matrix in deltas])
