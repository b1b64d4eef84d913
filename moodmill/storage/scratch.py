"""Materialization of intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodmill.storage.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a local temp directory only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    root = TemporaryFolder(
        spark, f"file:{tempfile.gettempdir()}/moodmill-{uuid.uuid4().hex}"
    )
    sc.setCheckpointDir(root.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory on shared storage that is deleted when its scope exits, or else on application exit."""
    return _create_temp_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they don't accumulate in long-running jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return that table.

    Besides truncating lineage, this gives the planner accurate size statistics: in a join, the
    table is broadcast only if it fits the session's broadcast threshold, and is otherwise shuffled
    in a way that lets adaptive query execution split skewed keys.
    """
    return _write_table(rows, create_scratch_folder(rows.sparkSession, "stage"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate scratch tables it created."""
    return IterationMaterializer().advance(spark, compute)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also evaluate SQL ``aggregates`` as observed metrics during the write."""
    return IterationMaterializer().write(rows, **aggregates)


class IterationMaterializer:
    """Materializes each iteration of a loop, deleting the previous table once the next is written."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def advance(
        self, spark: SparkSession, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Materialize the next iteration, as in :func:`materialize_result`."""
        previous_folder, self._latest = self._latest, _create_temp_folder(
            spark, "stage"
        )
        with scratch_scope():
            materialized = _write_table(compute(), self._latest.path)
        if previous_folder:
            previous_folder.remove()
        return materialized

    def write(self, rows: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
        """Materialize the next iteration and collect metrics, as in :func:`materialize_with_metrics`."""
        observation = Observation()
        metrics = (F.expr(sql).alias(name) for name, sql in aggregates.items())
        return (
            self.advance(
                rows.sparkSession, lambda: rows.observe(observation, *metrics)
            ),
            observation.get,
        )


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(
        spark, f"{get_checkpoint_folder(spark)}/moodmill-{label}-{uuid.uuid4().hex}"
    )
    _scope.get([]).append(folder)
    return folder


def _write_table(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
