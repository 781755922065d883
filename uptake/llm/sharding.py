"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Shards fill a prime-sized lookup table round-robin, each taking the first empty slot in its own
permutation of the slots. Slot counts differ by at most one between shards, and adding or removing
a shard reassigns few of the other shards' slots. The table depends only on the parameters. It is
broadcast, so assigning a row takes one hash and one lookup, using built-in Spark functions and no
shuffle.
"""

import math
from collections.abc import Sequence
from itertools import count, cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2_000_003


def build_lookup_table(
    shards: int | Sequence[int], size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard table. ``shards`` is a shard count or shard ids in any order."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= size <= MAX_TABLE_SIZE or not all(
        size % n for n in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 1 <= len(shard_ids) <= size:
        raise ValueError(f"a table of {size} slots takes from 1 to {size} shards")

    def iter_preferred_slots(shard: int):
        offset, skip = (xxhash.xxh64_intdigest(b"%d" % shard, seed) for seed in (0, 1))
        return (
            position % size for position in count(offset % size, skip % (size - 1) + 1)
        )

    table: list = [None] * size
    for shard, slots in islice(
        cycle([(shard, iter_preferred_slots(shard)) for shard in shard_ids]), size
    ):
        table[next(slot for slot in slots if table[slot] is None)] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[int],
    *,
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
    output_col: str = "shard",
) -> DataFrame:
    """Assign each row a shard based only on its ``keys`` columns.

    Keep ``table_size`` fixed when adding or removing shards, and at least 100 times the shard count
    to balance shards within one percent. Rows with equal keys share a shard, and null is a valid
    key value. Other columns pass through regardless of size; an existing ``output_col`` is
    replaced. Empty input returns no rows.
    """
    slot_shards = split(
        lit(",".join(map(str, build_lookup_table(shards, table_size)))), ","
    )
    lookup_table = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(slot_shards.cast("array<int>")).alias("slot", "shard")
    )
    slot = pmod(xxhash64(*keys), lit(table_size)).cast("int")
    with_slots = df.select(
        slot.alias("slot"), struct(df.drop(output_col)["*"]).alias("row")
    )
    with_shards = with_slots.join(broadcast(lookup_table), "slot")
    return with_shards.select("row.*", col("shard").alias(output_col))


def write_shards(df: DataFrame, output_dir: str, shard_col: str = "shard") -> None:
    """Write Parquet partitioned by shard to a new directory, splitting large shards across tasks."""
    df.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(output_dir)
