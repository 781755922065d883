"""Near-duplicate detection with SimHash and deletion-variant signatures.

For a maximum Hamming distance ``d``, fingerprints are split into ``d // 2 + 1`` segments, so every
matching pair has a segment that differs in at most one bit. Each segment value is indexed by its
variants with one bit replaced by a wildcard, and an equi-join on the variants finds values that are
one bit apart. Fingerprints with equal or neighbouring values are candidates, which are then
verified by their exact Hamming distance.

Large groups do not cause task skew. Identical fingerprints are deduplicated into one node, and a
variant belongs to at most two distinct values. The fingerprints of a hot segment value are
partitioned into *cells* by parities of their remaining bits. Each bit contributes to one parity, so
matching fingerprints fall in cells whose ids differ in at most ``d`` bits, and only those cells are
compared. Verification emits a spanning forest of the matches instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_union,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from uptake.execution import ensure_parallelism
from uptake.llm.components import connected_components, spanning_stars
from uptake.llm.joins import compute_salt, salted_left_join, sort_merge_join
from uptake.llm.texts import (
    Words,
    lengths_to_offsets,
    sanitize_text,
    concat_ranges,
    iter_slices,
    iter_text_slices,
)
from uptake.sources.storage import materialize

BITS = 64
HASH_SEED = 42
CELL_SIZE = 512
COMPARISONS_PER_BATCH = 2**20


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the space-joined shingles, including duplicates. A text with
    fewer than ``shingle_words`` words is one shingle; a null text or one with no words hashes to 0.
    """

    @arrow_udf("long")
    def compute_simhash(texts: pa.Array) -> pa.Array:
        fingerprint_chunks = [
            _compute_fingerprints(chunk, shingle_words)
            for chunk in iter_text_slices(texts, 2**20)
        ]
        return pa.array(np.concatenate(fingerprint_chunks))

    return compute_simhash(sanitize_text(text))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return one ``(id, fingerprint, component_id)`` row for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the document's connected component. Null and empty texts
    share the fingerprint 0 and are matched like any other. Texts are never truncated, and duplicate
    rows are preserved. A row with a null id can connect other rows but never supplies the component
    id. Other columns are ignored, and empty input returns no rows.
    """
    with_representatives = _with_group_representatives(
        docs, id_col, text_col, shingle_words, max_distance
    )
    return with_representatives.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    with_representatives = _with_group_representatives(
        docs, id_col, text_col, shingle_words, max_distance
    )
    # A non-struct join key lets the deduplication and the join share one shuffle of the rows.
    representatives = with_representatives.filter(col("key") == col("leader")).select(
        to_json("key").alias("key")
    )
    join_key = to_json(_row_key(id_col, text_col)).alias("key")
    distinct_docs = docs.select(join_key, struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return sort_merge_join(representatives.distinct(), distinct_docs, ["key"]).select(
        "row.*"
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges that connect all fingerprints within ``max_distance`` bits."""
    cell_pairs = build_candidate_cell_pairs(fingerprints, max_distance, cell_size)
    return cell_pairs.mapInArrow(
        partial(_verify_candidates, max_distance), "node long, other long"
    )


def build_candidate_cell_pairs(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return ``(members, near_members)`` for pairs of cells that may contain matching fingerprints.

    A segment value has ``2 ** width`` cells, averaging at most ``cell_size`` distinct fingerprints.
    Two neighbouring values are both partitioned using the larger of their widths.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    n_segments = max_distance // 2 + 1
    segment_offsets = [
        BITS * segment // n_segments for segment in range(n_segments + 1)
    ]
    segments = _explode_segments(fingerprints, segment_offsets)
    width = greatest(ceil(log2(col("count") / cell_size)), lit(0)).cast("int")
    segment_values = (
        segments.groupBy("segment", "value").count().withColumn("width", width)
    )
    self_pairs = (
        segment_values.filter(col("count") > 1)
        .drop("count")
        .withColumn("near", col("value"))
    )
    value_pairs = materialize(
        self_pairs.unionByName(
            _find_one_bit_neighbours(segment_values, segment_offsets)
        ),
        "values",
    )
    cells = materialize(_cells(segments, value_pairs), "cells")
    near_cells = cells.toDF("segment", "near", "width", "near_cell", "near_members")
    remaining_distance = max_distance - bit_count(col("value").bitwiseXOR(col("near")))
    with_cell_ids = value_pairs.withColumn(
        "cell", explode(expr("sequence(0L, shiftleft(1L, width) - 1)"))
    )
    candidates = (
        sort_merge_join(with_cell_ids, cells, ["segment", "value", "width", "cell"])
        .withColumn("near_cell", explode(_cells_within_distance(remaining_distance)))
        .filter((col("value") != col("near")) | (col("cell") <= col("near_cell")))
    )
    # The spanning forest depends on pair order, so sort to keep task retries deterministic.
    return (
        sort_merge_join(
            candidates, near_cells, ["segment", "near", "width", "near_cell"]
        )
        .repartition("value", "near", "cell", "near_cell")
        .sortWithinPartitions("value", "near", "cell", "near_cell", "segment")
        .select("members", "near_members")
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts by id, with a text hash to distinguish duplicate or null ids."""
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )


def _with_group_representatives(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's minimum key as ``leader``."""
    texts = docs.select(
        _row_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    fingerprints = materialize(
        ensure_parallelism(texts).select(
            "key", simhash("text", shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    with_roots = salted_left_join(
        fingerprints, components.toDF("fingerprint", "root"), ["fingerprint"], ["key"]
    )
    with_roots = with_roots.withColumns(
        {
            "root": coalesce("root", "fingerprint"),
            "lane": compute_salt(fingerprints, "key"),
        }
    )
    groups = with_roots.groupBy("root").agg(
        F.min("key").alias("leader"), collect_set("lane").alias("lanes")
    )
    salted_representatives = groups.select(
        "root", "leader", explode("lanes").alias("lane")
    )
    return sort_merge_join(with_roots, salted_representatives, ["root", "lane"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    word_counts = words.counts
    n_shingles = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    text_ends = np.repeat(words.bounds[1:], n_shingles)
    word_columns = [
        words.values.take(pa.array(starts + k, mask=starts + k >= text_ends))
        for k in range(shingle_words)
    ]
    separator = pa.scalar(b" ", pa.large_binary())
    shingles = pc.binary_join_element_wise(
        *word_columns, separator, null_handling="skip"
    )
    digests = map(xxhash.xxh64_intdigest, shingles.to_numpy(False), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64, len(shingles))

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_rows = np.flatnonzero(word_counts)
    shingle_offsets = lengths_to_offsets(n_shingles)[nonempty_rows]
    thresholds = n_shingles[nonempty_rows] // 2
    for bit in range(BITS):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
        fingerprints[nonempty_rows] |= (bit_counts > thresholds).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def _explode_segments(fingerprints: DataFrame, segment_offsets: list[int]) -> DataFrame:
    """Return one ``(fingerprint, segment, value)`` row per segment of each distinct fingerprint."""
    masks = np.array(
        [2**high - 2**low for low, high in zip(segment_offsets, segment_offsets[1:])],
        np.uint64,
    )
    segment_values = [
        col("fingerprint").bitwiseAND(mask) for mask in masks.view(np.int64).tolist()
    ]
    distinct = fingerprints.select("fingerprint").distinct()
    return distinct.select(
        "fingerprint", posexplode(array(*segment_values)).alias("segment", "value")
    )


def _find_one_bit_neighbours(
    segment_values: DataFrame, segment_offsets: list[int]
) -> DataFrame:
    """Return ``(segment, value, near, width)`` for values that share a one-wildcard variant."""
    segment = col("segment")
    offsets = lit(segment_offsets)
    wildcards = explode(sequence(offsets[segment], offsets[segment + 1] - 1)).alias(
        "wildcard"
    )
    variants = segment_values.select("segment", "value", "width", wildcards).withColumn(
        "variant", expr("value & ~shiftleft(1L, wildcard)")
    )
    is_bit_unset = col("variant") == col("value")
    set_bit_variants = variants.filter(~is_bit_unset).select(
        "wildcard",
        "variant",
        col("value").alias("near"),
        col("width").alias("near_width"),
    )
    width = greatest("width", "near_width").alias("width")
    matches = sort_merge_join(
        variants.filter(is_bit_unset), set_bit_variants, ["wildcard", "variant"]
    )
    return matches.select("segment", "value", "near", width)


def _cells(segments: DataFrame, value_pairs: DataFrame) -> DataFrame:
    """Return ``(segment, value, width, cell, members)`` for each width at which a value is paired.

    The cell id is computed by XOR-folding the bits outside the segment into ``width`` bits.
    """
    paired_values = value_pairs.select(
        "segment", "width", explode(array("value", "near")).alias("value")
    )
    required_widths = paired_values.groupBy("segment", "value").agg(
        collect_set("width").alias("widths")
    )
    parities = expr(
        "aggregate(sequence(0, 63, width), 0L, (bits, at) -> bits ^ ((fingerprint ^ value) >>> at))"
        " & (shiftleft(1L, width) - 1)"
    )
    cell = when(col("width") > 0, parities).otherwise(0).alias("cell")
    return (
        salted_left_join(
            segments, required_widths, ["segment", "value"], ["fingerprint"]
        )
        .withColumn("width", explode("widths"))
        .groupBy("segment", "value", "width", cell)
        .agg(collect_list("fingerprint").alias("members"))
    )


def _cells_within_distance(distance: Column) -> Column:
    """Return all ``width``-bit cell ids that differ from ``cell`` in at most ``distance`` bits."""
    bit_masks = expr("transform(sequence(0, width - 1), bit -> shiftleft(1L, bit))")

    def expand_by_one_bit(cell_ids: Column, _: Column) -> Column:
        neighbours = transform(
            cell_ids,
            lambda cell: transform(bit_masks, lambda mask: cell.bitwiseXOR(mask)),
        )
        return array_union(cell_ids, flatten(neighbours))

    steps = array_repeat(lit(0), least(distance, col("width")))
    return aggregate(steps, array("cell"), expand_by_one_bit)


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of paired cells and yield a spanning forest of the matches."""
    for batch in batches:
        left, right = (column.flatten().to_numpy() for column in batch.columns)
        n_left, n_right = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        right_starts = np.repeat(lengths_to_offsets(n_right)[:-1], n_left)
        n_candidates = np.repeat(n_right, n_left)
        for chunk in iter_slices(
            lengths_to_offsets(n_candidates), COMPARISONS_PER_BATCH
        ):
            nodes = np.repeat(left[chunk], n_candidates[chunk])
            candidates = right[concat_ranges(right_starts[chunk], n_candidates[chunk])]
            is_match = (
                np.bitwise_count((nodes ^ candidates).view(np.uint64)) <= max_distance
            )
            edges = spanning_stars(nodes[is_match], candidates[is_match])
            yield pa.record_batch(list(edges), ["node", "other"])
