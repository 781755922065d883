"""SparkSession setup for the CLI and tests. The library works with any session."""

import io
from collections.abc import Mapping
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from uptake.sources.storage import create_temp_folder, write_bytes

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of each column doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With per-session class loaders, codegen makes a remote call for each class name.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single training job generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_ARCHIVE = "uptake.zip"
_DISTRIBUTION_LOCK = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("uptake").config(map=options).getOrCreate()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors so tasks can import it without installation. Idempotent."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _DISTRIBUTION_LOCK:
        if not package_dir.is_dir() or any(
            f.endswith(f"/{_ARCHIVE}") for f in sc.listFiles
        ):
            return
        with ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = f"{create_temp_folder(spark, 'code')}/{_ARCHIVE}"
        write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
