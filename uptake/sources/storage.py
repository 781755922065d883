"""Utilities for folders and small files on the cluster's shared file system.

Output is written to a staging path and then renamed, so an interrupted job leaves no partial
output. Like Structured Streaming checkpoints, this requires a file system with atomic renames.
Output from earlier runs is never deleted.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from uptake.execution import is_local


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = f"{_checkpoint_root(spark)}/uptake-{purpose}-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a folder from ``create_temp_folder`` and delete it when the block exits."""
    folder = create_temp_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that survives executor loss."""
    spark = rows.sparkSession
    table_path = f"{create_temp_folder(spark, purpose)}/rows"
    rows.write.parquet(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``rows`` for the duration of the block, preserving partitioning and row order."""
    spark = rows.sparkSession
    root = _checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    checkpointed_df = rows.checkpoint()
    try:
        yield checkpointed_df
    finally:
        # Delete this DataFrame's checkpoint subfolder, which Spark would otherwise leave behind.
        fs, path = _get_fs_and_path(
            spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        fs.delete(path, True)


def with_surrogate_key(rows: DataFrame, key: str) -> DataFrame:
    """Add a unique surrogate ``key`` column for splitting and sampling a table that has no key.

    The result is materialized so that recomputation cannot assign different keys.
    """
    return materialize(rows.withColumn(key, monotonically_increasing_id()), "keyed")


@contextmanager
def publishing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``folder/name`` if the block succeeds.

    Existing output with that name is archived under ``folder/_replaced``, where
    ``resolve_published_path`` finds it if the job is interrupted between the two renames.
    """
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    staging = f"{folder}/_staging/{version}"
    fs, staging_path = _get_fs_and_path(spark, staging)
    try:
        yield staging
    except Exception:
        fs.delete(staging_path, True)
        raise
    if exists(spark, f"{folder}/{name}"):
        _move(spark, f"{folder}/{name}", f"{folder}/_replaced/{version}/{name}")
    _move(spark, staging, f"{folder}/{name}")


def resolve_published_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the latest complete ``publishing`` output, even after a failed rerun."""
    if exists(spark, f"{folder}/{name}"):
        return f"{folder}/{name}"
    for version in reversed(list_names(spark, f"{folder}/_replaced")):
        if exists(spark, archived_path := f"{folder}/_replaced/{version}/{name}"):
            return archived_path
    raise FileNotFoundError(f"no {name} has been written to {folder}")


def publish_table(rows: DataFrame, folder: str, name: str) -> None:
    """Write ``rows`` as the Parquet table ``folder/name``, replacing any existing table."""
    with publishing(rows.sparkSession, folder, name) as staging:
        rows.write.parquet(staging)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(path) if fs.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class FolderPublisher:
    """Publishes subfolders of one folder and tracks them for later cleanup."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._names = set()

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Wrap the module-level ``publishing`` and track ``name`` on success."""
        with publishing(self._spark, self._folder, name) as staging:
            yield staging
        self._names.add(name)

    def remove_all_but(self, names: set[str]) -> None:
        """Delete the subfolders published by this instance, except for ``names``."""
        for name in self._names - names:
            fs, path = _get_fs_and_path(self._spark, f"{self._folder}/{name}")
            fs.delete(path, True)
        self._names &= names


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="uptake-"))
    return sc.getCheckpointDir()


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, parent = _get_fs_and_path(spark, posixpath.dirname(target))
    fs.mkdirs(parent)
    if not fs.rename(
        _get_fs_and_path(spark, source)[1], _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
