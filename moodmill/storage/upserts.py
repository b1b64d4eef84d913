"""Tables that merge incoming rows into the partitions they belong to."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.operators.ranking import get_latest_records
from moodmill.storage.filesystem import (
    OwnedFolder,
    filter_existing_paths,
    glob_paths,
    write_new_file,
)
from moodmill.storage.scratch import materialize, scratch_scope
from moodmill.storage.table import PartitionValues, Table


@dataclass(frozen=True)
class StagedMergeTable(Table):
    """A table that merges into existing partitions through a staging directory.

    Spark overwrites a partition with a non-atomic delete and rename. Merged rows are therefore staged
    in ``<path>.staged`` until every partition has been swapped. If a run is killed mid-swap, reads
    use the staged rows for the affected partitions, and the next write completes the swap.
    """

    def merge(
        self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite only the partitions present in ``batch`` with ``combine(existing, batch)``.

        The first batch of a new table is written unchanged. ``batch`` is evaluated once.
        """
        for pending_path in self._unswapped():
            self._write(self._read_staged(pending_path), "overwrite")
            write_new_file(self.spark, f"{pending_path}/_SWAPPED", b"")
        if not self.exists():
            self._write(batch, "overwrite")
            return
        staging_dir = OwnedFolder(self.spark, f"{self.path}.staged/{uuid.uuid4().hex}")
        try:
            with scratch_scope():
                batch = materialize(batch.select(*self.columns).to(self._struct))
                combine(self.read_folders_of(batch), batch).write.parquet(
                    f"{staging_dir.path}/rows"
                )
        except Exception:
            staging_dir.remove()
            raise
        write_new_file(self.spark, f"{staging_dir.path}/_STAGED", b"")
        self._write(self._read_staged(staging_dir.path), "overwrite")
        write_new_file(self.spark, f"{staging_dir.path}/_SWAPPED", b"")
        staging_dir.remove()

    def _unswapped(self) -> list[str]:
        staged_paths = (
            marker.rpartition("/")[0]
            for marker in glob_paths(self.spark, f"{self.path}.staged/*/_STAGED")
        )
        return [
            path
            for path in staged_paths
            if not filter_existing_paths(self.spark, [f"{path}/_SWAPPED"])
        ]

    def _read_staged(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{path}/rows")

    def _read(self, partitions: Sequence[PartitionValues] | None) -> DataFrame:
        df = super()._read(partitions)
        for pending_path in self._unswapped():
            staged_df = self._read_staged(pending_path)
            if partitions is not None:
                partition_prefix = self._folder_name(
                    levels=max(map(len, partitions), default=0)
                )
                staged_df = staged_df.filter(
                    partition_prefix.isin(["/".join(values) for values in partitions])
                )
            staged_partitions = [
                name
                for (name,) in staged_df.select(self._folder_name())
                .distinct()
                .collect()
            ]
            df = df.filter(~self._folder_name().isin(staged_partitions)).union(
                staged_df
            )
        return df

    def _folder_name(self, levels: int | None = None) -> Column:
        return F.concat_ws(
            "/", *map(F.expr, list(self.layout.folders.values())[:levels])
        )


@dataclass(frozen=True)
class UpsertTable(StagedMergeTable):
    """A table that keeps the row with the highest ``version`` for each key."""

    version: Sequence[str] = ("seq",)

    def upsert(self, batch: DataFrame, unique_keys: bool = False) -> None:
        """Upsert whole rows, keeping the latest per key and preferring the incoming row on ties.

        The operation is idempotent and independent of batch boundaries. Set ``unique_keys`` to
        skip the deduplication shuffle when the batch is known to have no duplicate keys.
        """
        self.merge(
            batch if unique_keys else get_latest_records(batch, self.key, self.version),
            self._winners,
        )

    def _winners(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the latest row per key, ranking only the batch's keys to limit the shuffle."""
        key = list(self.key)
        matched = existing.join(batch, key, "left_semi").withColumn(
            "_incoming", F.lit(False)
        )
        candidates = matched.unionByName(batch.withColumn("_incoming", F.lit(True)))
        latest = get_latest_records(candidates, key, [*self.version, "_incoming"]).drop(
            "_incoming"
        )
        return existing.join(batch, key, "left_anti").unionByName(latest)


@dataclass(frozen=True)
class BucketedTopicTable(StagedMergeTable):
    """A table that buckets topics because there are too many for one partition each."""

    def replace(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the topics in ``df``, preserving all others, even in the same partitions.

        Merging with existing rows always repartitions the data, so ``regroup`` is ignored.
        """
        self.merge(
            df,
            lambda existing, new: new.unionByName(
                existing.join(_distinct_topics(new), "topic", "left_anti")
            ),
        )


def _distinct_topics(df: DataFrame) -> DataFrame:
    return materialize(df.select("topic").distinct())
