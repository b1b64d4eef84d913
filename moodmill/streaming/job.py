"""Base class and helpers for streaming jobs.

After a failure, Spark replays the last batch with the same rows and batch id. Every job's ``apply``
must therefore be idempotent, which together with checkpointing gives exactly-once semantics.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.operators.scoring import Scorer
from moodmill.session import default_settings, override_settings
from moodmill.storage.scratch import scratch_scope
from moodmill.storage.store import Store
from moodmill.storage.table import PartitionLayout
from moodmill.storage.upserts import StagedMergeTable

# Without a watermark, state grows with the number of posts and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job with its own checkpoint and tables under ``streams/<name>`` in a store."""

    name: str
    input_schema: str

    def __init__(self, store: Store, scorer: Scorer) -> None:
        self.store = store
        self.scorer = scorer

    def read_landing(self, landing_dir: str, **options: str) -> DataFrame:
        """Read the Parquet files arriving in ``landing_dir`` as a stream."""
        return (
            self.store.spark.readStream.schema(self.input_schema)
            .options(**options)
            .parquet(landing_dir)
        )

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger``, process all available data and stop."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option(
                "checkpointLocation",
                f"{self.store.root}/streams/{self.name}/checkpoint",
            )
            .trigger(**(trigger or {"availableNow": True}))
        )
        with default_settings(self.store.spark, STATE_SETTINGS):
            return writer.start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to :meth:`apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def table(
        self, name: str, schema: str, layout: PartitionLayout, key: Sequence[str] = ()
    ) -> StagedMergeTable:
        """Return a table stored under this job's directory."""
        return self.store.merged(f"streams/{self.name}/{name}", schema, layout, key)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Stateful streaming disables adaptive query execution (AQE). The streaming plan is already
        # fixed here, so re-enable it: later steps need AQE to split skewed keys and large partitions.
        aqe_settings = {"spark.sql.adaptive.enabled": "true"}
        with scratch_scope(), override_settings(batch.sparkSession, aqe_settings):
            self.apply(batch, batch_id)


def update_running_totals(
    table: StagedMergeTable, increments: DataFrame, batch_id: int, *agg_exprs: Column
) -> None:
    """Merge a batch's ``increments`` into the table's per-key running totals exactly once.

    ``agg_exprs`` aggregate the union of existing rows and increments. Each stored row records
    the last batch id applied to it, so increments from a replayed batch are skipped.
    """

    def merge_increments(existing: DataFrame, batch: DataFrame) -> DataFrame:
        unapplied = batch.join(
            existing.filter(f"batch_id >= {batch_id}"), list(table.key), "left_anti"
        )
        return (
            existing.unionByName(unapplied)
            .groupBy(*table.key)
            .agg(*agg_exprs, F.max("batch_id").alias("batch_id"))
        )

    table.merge(increments.withColumn("batch_id", F.lit(batch_id)), merge_increments)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]
