"""Parquet tables and numbered folders that persist across batches. Each has a single writer.

Batch writes are atomic and idempotent.
"""

import json
import math
import re
from bisect import bisect_left
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.types import StructType

from uptake.execution import create_small_df
from uptake.operators.grouping import latest_per_key
from uptake.sources.storage import (
    FolderPublisher,
    exists,
    list_names,
    publishing,
    read_text,
    size_in_bytes,
    write_text,
)

# Each upsert may rewrite this much existing data to keep the table in a single segment.
CHEAP_REWRITE_BYTES = 256 * 2**20
_RANGES_FILE = "_ranges.json"


class NumberedFolders:
    """Manages the ``<kind>=<number>`` subfolders of a folder, such as model versions."""

    def __init__(self, spark: SparkSession, folder: str, kind: str) -> None:
        self._spark = spark
        self._folder = folder
        self._kind = kind

    def numbers(self) -> list[int]:
        """Return the published numbers in ascending order."""
        names = list_names(self._spark, self._folder)
        return sorted(
            int(m[1]) for n in names if (m := re.fullmatch(rf"{self._kind}=(\d+)", n))
        )

    def latest(self) -> int:
        """Return the highest published number."""
        if numbers := self.numbers():
            return numbers[-1]
        raise FileNotFoundError(f"no {self._kind} has been saved in {self._folder}")

    def next_number(self) -> int:
        """Return the highest published number plus one, or 1 if there is none."""
        return max(self.numbers(), default=0) + 1

    def path(self, number: int) -> str:
        """Return the path of the subfolder with this number."""
        return f"{self._folder}/{self._kind}={number}"

    def publishing(self, number: int) -> AbstractContextManager[str]:
        """Yield a staging path that is renamed to the numbered subfolder if the block succeeds."""
        return publishing(self._spark, self._folder, f"{self._kind}={number}")


class AppendTable:
    """An append-only table of ``batch=<number>`` partitions, readable by any Parquet reader.

    Each batch stores min/max statistics for the integer columns in ``stats_cols``. A writer loads
    these statistics once and uses them to prune batches during lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        stats_cols: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._ranged = stats_cols
        self._batches = NumberedFolders(spark, folder, "batch")

    def batches(self, before: float = math.inf) -> list[int]:
        """Return the stored batch numbers, optionally only those less than ``before``."""
        return [number for number in self._batches.numbers() if number < before]

    def append(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as the given ``batch``, unless that batch already exists."""
        if exists(self._spark, self._batches.path(batch)):
            return
        with self._batches.publishing(batch) as staging:
            df.to(self._schema).write.parquet(staging)
            if self._ranged:
                ranges = self._measure(staging)
                write_text(self._spark, f"{staging}/{_RANGES_FILE}", json.dumps(ranges))
        if self._ranged:
            self._ranges[batch] = ranges

    def new_in(self, df: DataFrame, key: str, batch: int) -> DataFrame:
        """Deduplicate ``df`` and drop rows whose ``key`` appears in a batch before ``batch``.

        ``key`` must be in ``stats_cols``, and rows with equal keys are assumed to be identical.
        If keys increase in arrival order, only batches that contain a duplicate are scanned.
        """
        if not (candidate_batches := self.batches_near(df, key, batch)):
            return df.distinct()
        # Find duplicates first so a small batch can be broadcast, avoiding a shuffle of history.
        duplicates = self.read(candidate_batches).join(
            df.select(key).distinct(), key, "semi"
        )
        return df.distinct().join(duplicates, key, "anti")

    def batches_near(
        self, df: DataFrame, column: str, before: int, below: int = 0, above: int = 0
    ) -> list[int]:
        """Return the earlier batches whose min/max range of ``column`` is near a value in ``df``.

        A range is near a value if it overlaps ``[value - below, value + above]``.
        """
        batch_bounds = {
            number: (ranges[column][0] - above, ranges[column][1] + below)
            for number, ranges in self._ranges.items()
            if number < before and ranges[column][0] is not None
        }
        if not batch_bounds:
            return []
        # Bucket the values at the batch bounds, so only about two rows per batch are collected.
        edges = {
            e
            for low, high in batch_bounds.values()
            for e in (low, math.nextafter(high, math.inf))
        }
        splits = sorted({-math.inf, *map(float, edges), math.inf})
        bucketed = Bucketizer(
            splits=splits, inputCol=column, outputCol="_stretch"
        ).transform(df)
        buckets = bucketed.dropna(subset=column).groupBy("_stretch")
        bucket_ranges = sorted(
            row[1:] for row in buckets.agg(F.min(column), F.max(column)).collect()
        )

        def has_overlap(low: int, high: int) -> bool:
            index = bisect_left(
                bucket_ranges, low, key=lambda bucket_range: bucket_range[1]
            )
            return index < len(bucket_ranges) and bucket_ranges[index][0] <= high

        return sorted(
            number for number, bounds in batch_bounds.items() if has_overlap(*bounds)
        )

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        numbers = self.batches() if batches is None else batches
        return _scan(
            self._spark,
            [self._batches.path(number) for number in numbers],
            self._schema,
        )

    @cached_property
    def _ranges(self) -> dict[int, dict[str, list]]:
        """Min/max statistics per batch, computed from the data if the stats file is missing."""
        ranges = {}
        for number in self.batches():
            path = self._batches.path(number)
            if exists(self._spark, stats_path := f"{path}/{_RANGES_FILE}"):
                ranges[number] = json.loads(read_text(self._spark, stats_path))
            else:
                ranges[number] = self._measure(path)
        return ranges

    def _measure(self, path: str) -> dict[str, list]:
        min_max_exprs = [
            array(F.min(name), F.max(name)).alias(name) for name in self._ranged
        ]
        return (
            _scan(self._spark, [path], self._schema)
            .agg(*min_max_exprs)
            .first()
            .asDict()
        )


class _MergedSegment(NamedTuple):
    """The merged result of batches ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"loads_{self.first}_{self.last}"


class UpsertTable:
    """A table that holds the latest row for each key.

    Each batch is merged with existing segments into a new segment that supersedes them.
    Rewriting a huge table for each small batch would not scale, so a large segment is compacted
    only once later batches add up to its size. Segment sizes thus decrease geometrically: a row is
    rewritten only a logarithmic number of times, and ``read`` has only a few segments to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str],
        cheap_rewrite_bytes: int = CHEAP_REWRITE_BYTES,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._keys, self._newest_by = keys, newest_by
        self._cheap_rewrite_bytes = cheap_rewrite_bytes
        self._written = FolderPublisher(spark, folder)

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys, and update existing keys where the incoming row is newer."""
        segments = self._pieces()
        to_merge = self._due_for_merge(segments)
        batch = segments[-1].last + 1 if segments else 1
        combined = self._scan(to_merge).union(df.to(self._schema))
        new_segment = _MergedSegment(to_merge[0].first if to_merge else batch, batch)
        with self._written.publishing(new_segment.name) as staging:
            latest_per_key(combined, self._keys, self._newest_by).write.parquet(staging)
        # Retain superseded segments for one more batch so that in-flight reads can finish.
        self._written.remove_all_but(
            {segment.name for segment in segments + self._pieces()}
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        segments = self._pieces()
        df = self._scan(segments)
        return (
            latest_per_key(df, self._keys, self._newest_by) if len(segments) > 1 else df
        )

    def _scan(self, segments: Sequence[_MergedSegment]) -> DataFrame:
        paths = [f"{self._folder}/{segment.name}" for segment in segments]
        return _scan(self._spark, paths, self._schema)

    def _pieces(self) -> list[_MergedSegment]:
        """Return the segments that have not been superseded, oldest first."""
        names = list_names(self._spark, self._folder)
        matches = [re.fullmatch(r"loads_(\d+)_(\d+)", name) for name in names]
        segments = [
            _MergedSegment(int(match[1]), int(match[2])) for match in matches if match
        ]
        active = []
        for segment in sorted(segments, key=lambda segment: segment.last, reverse=True):
            if not active or segment.last < active[-1].first:
                active.append(segment)
        return active[::-1]

    def _due_for_merge(self, segments: list[_MergedSegment]) -> list[_MergedSegment]:
        sizes = [
            size_in_bytes(self._spark, f"{self._folder}/{segment.name}")
            for segment in segments
        ]
        for i, size in enumerate(sizes):
            if size <= self._cheap_rewrite_bytes + sum(sizes[i + 1 :]):
                return segments[i:]
        return []


def _scan(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_df(spark, [], schema)
    )
