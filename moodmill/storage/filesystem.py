"""Filesystem operations that the DataFrame API lacks, for any Hadoop-compatible filesystem."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession


def _get_hadoop_fs(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` for ``path`` and the Hadoop ``Path`` class."""
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    return path_cls(path).getFileSystem(spark._jsc.hadoopConfiguration()), path_cls


def _read_bytes(fs, path) -> bytes:
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the ``paths`` that exist. All paths must be on the same filesystem."""
    if not paths:
        return []
    fs, path_cls = _get_hadoop_fs(spark, paths[0])
    return [path for path in paths if fs.exists(path_cls(path))]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path_cls = _get_hadoop_fs(spark, pattern)
    return [
        status.getPath().toString() for status in fs.globStatus(path_cls(pattern)) or ()
    ]


def read_skipped_files(
    spark: SparkSession, folder: str, max_bytes: int
) -> Iterator[tuple[str, int, bytes | None]]:
    """Yield the path, modification time in milliseconds and content of each file that Spark's readers skip.

    Spark skips empty files and hidden files or directories (names starting with a dot or an underscore).
    The content is None for files larger than ``max_bytes``.
    """
    fs, path_cls = _get_hadoop_fs(spark, folder)
    pending_dirs = [(path_cls(folder), False)]
    while pending_dirs:
        parent, is_parent_hidden = pending_dirs.pop()
        for status in fs.listStatus(parent):
            path = status.getPath()
            name = path.getName()
            is_hidden = (
                is_parent_hidden
                or name[0] == "."
                or (name[0] == "_" and "=" not in name)
            )
            if status.isDirectory():
                pending_dirs.append((path, is_hidden))
            elif is_hidden or not status.getLen():
                content = (
                    _read_bytes(fs, path) if status.getLen() <= max_bytes else None
                )
                yield path.toString(), status.getModificationTime(), content


def read_small_file(spark: SparkSession, path: str) -> bytes | None:
    """Return a file's content, or None if the file does not exist."""
    fs, path_cls = _get_hadoop_fs(spark, path)
    return _read_bytes(fs, path_cls(path)) if fs.exists(path_cls(path)) else None


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path_cls = _get_hadoop_fs(spark, path)
    stream = fs.create(path_cls(path), False)
    try:
        stream.write(content)
    finally:
        stream.close()


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the query planner's size estimate for a scan, based on its existing file listing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class OwnedFolder:
    """A directory created by this instance, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, path_cls = _get_hadoop_fs(spark, path)
        self._folder = path_cls(path)
        if self._system.exists(self._folder):
            raise FileExistsError(path)
        self._system.mkdirs(self._folder)

    def remove(self) -> None:
        self._system.delete(self._folder, True)


class TemporaryFolder(OwnedFolder):
    """A new directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._system.deleteOnExit(self._folder)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._folder)
