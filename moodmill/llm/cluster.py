"""Helpers to distribute this library and read-only files to executors, and to clean up shuffle files."""

from __future__ import annotations

import io
import uuid
import zipfile
from contextlib import AbstractContextManager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from moodmill.session import default_settings
from moodmill.storage.filesystem import TemporaryFolder, write_new_file
from moodmill.storage.scratch import get_checkpoint_folder

_contexts_with_library: WeakSet = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make this package importable on executors without installing it. Runs once per SparkContext."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        spark.sparkContext.addPyFile(
            _write_shared_file(spark, f"{package_dir.name}.zip", buffer.getvalue())
        )
    _contexts_with_library.add(spark.sparkContext)


def distribute_file(spark: SparkSession, base_name: str, content: bytes) -> str:
    """Distribute ``content`` to every executor as a local file and return its name for ``SparkFiles.get``."""
    path = _write_shared_file(spark, base_name, content)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Enable eager shuffle file cleanup in a ``with`` block. Each job in it should end by writing a table."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _write_shared_file(spark: SparkSession, base_name: str, content: bytes) -> str:
    """Write a file that outlives all scratch scopes, so executors that start later can still fetch it."""
    file_id = uuid.uuid4().hex
    folder = f"{get_checkpoint_folder(spark)}/moodmill-file-{file_id}"
    TemporaryFolder(spark, folder)
    write_new_file(spark, f"{folder}/{file_id}-{base_name}", content)
    return f"{folder}/{file_id}-{base_name}"
