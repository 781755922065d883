"""Test shard assignment and the balance and stability of its lookup table."""

import re
import struct
from collections import Counter

import pytest
import xxhash

from tests.helpers import assert_same_rows, executed_plan, rows_of
from tests.llm.corpus import create_documents_df, read_texts, with_conflicting_columns
from uptake.llm.queries import N_SHARDS, document_shards
from uptake.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)


def test_slots_are_assigned_round_robin_by_shard_preference():
    def get_preferred_slots(shard):
        offset, skip = (
            xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
        )
        return [(offset + step * (skip % 100 + 1)) % 101 for step in range(101)]

    table = {}
    for i in range(101):
        shard = (2, 5, 9)[i % 3]
        table[[slot for slot in get_preferred_slots(shard) if slot not in table][0]] = (
            shard
        )
    assert build_lookup_table([9, 2, 5], 101) == [table[slot] for slot in range(101)]


def test_shards_are_balanced_and_removal_reassigns_few_slots():
    before = build_lookup_table(100)
    after = build_lookup_table([shard for shard in range(100) if shard != 17])
    assert set(Counter(before).values()) == {655, 656}
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 101), (102, 101), (3, 100), (1, 1), (3, 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_parameters(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_query_assigns_shards_without_shuffle_or_python_udfs(spark, corpus_dir):
    def compute_slot(doc_id):
        digest = xxhash.xxh64(struct.pack("<q", doc_id), 42).digest()
        return int.from_bytes(digest, signed=True) % TABLE_SIZE

    sharded_df = document_shards(spark, corpus_dir)
    table = build_lookup_table(N_SHARDS)
    expected = [
        (doc_id, table[compute_slot(doc_id)]) for doc_id in read_texts(corpus_dir)
    ]
    assert rows_of(sharded_df.select("doc_id", "shard")) == expected
    plan = executed_plan(sharded_df)
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|RDD|Exchange hash", plan
    )


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    rows = [(None, None), (None, ""), *[(1, "a" * 10**6)] * 2]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    sharded_df = assign_shards(docs, 4, table_size=101)
    assert_same_rows(sharded_df.drop("shard"), docs.drop("shard"))
    assert sharded_df.select("doc_id", "shard").distinct().count() == 2
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), sharded_df)
    assert (
        assign_shards(create_documents_df(spark, []), 4, table_size=101).collect() == []
    )
