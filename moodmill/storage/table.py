"""Partitioned Parquet tables with the write modes that the jobs need.

Every write uses Spark's commit protocol, so executor failures and task retries never leave
partial or duplicate output in a table. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.session import default_settings
from moodmill.storage.filesystem import filter_existing_paths, estimate_scan_bytes
from moodmill.storage.scratch import materialize

MIN_TASK_BYTES = 512 * 2**10
MAX_TASK_BYTES = 128 * 2**20
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# One value per partition column.
PartitionValues = Sequence[str]


@dataclass(frozen=True)
class PartitionLayout:
    """A table's physical layout: a SQL expression per partition column, and the sort order within each file.

    Readers filter on the first ``named_levels`` partition columns (all by default); the rest are only for bucketing.
    """

    folders: Mapping[str, str]
    order: Sequence[str] = ()
    named_levels: int | None = None

    def bucketed(
        self, order: Sequence[str] = (), **bucket_exprs: str
    ) -> PartitionLayout:
        return PartitionLayout(
            {**self.folders, **bucket_exprs}, order, len(self.folders)
        )


# Topics are free text, so the partition value is a readable ASCII slug plus a hash. This is safe on every
# filesystem and keeps "007", "a/b #c", the empty topic and topics that differ only in case distinct.
BY_TOPIC = PartitionLayout(
    {
        "topic_key": "concat(left(regexp_replace(topic, '[^A-Za-z0-9]+', '_'), 32),"
        " '-', hex(xxhash64(topic)))"
    }
)
# File names are too high-cardinality to partition by; within a bucket, Parquet statistics allow skipping by name.
BY_FILE = PartitionLayout(
    {"file_format": "format", "name_bucket": "pmod(xxhash64(file_name), 8)"},
    order=("file_name", "upload_id"),
)
# User-entered keywords are also too high-cardinality to partition by.
BY_TOPIC_BUCKET = PartitionLayout(
    {"topic_bucket": "pmod(xxhash64(topic), 64)"}, order=("topic",)
)
SINGLE_PARTITION = PartitionLayout({"part": "'all'"})


def by_id_range(
    ids_per_partition: int, parent_layout: PartitionLayout = PartitionLayout({})
) -> PartitionLayout:
    """Partition by id range. Ids increase over time, so new rows go to a few recent partitions."""
    return parent_layout.bucketed(
        order=("id",), id_range=f"id div {ids_per_partition}L"
    )


def by_day(timestamp_col: str) -> PartitionLayout:
    """Partition by calendar day."""
    return PartitionLayout({"day": f"to_date({timestamp_col})"})


def by_week(timestamp_col: str) -> PartitionLayout:
    """Partition by calendar week, so late-arriving rows rewrite only the affected weeks."""
    return PartitionLayout({"week": f"trunc(to_date({timestamp_col}), 'week')"})


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema. A table that has never been written reads as empty.

    ``key`` identifies a row. Rows with the same key must map to the same partition.
    """

    spark: SparkSession
    path: str
    schema: str
    layout: PartitionLayout
    key: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return self._struct.fieldNames()

    def exists(self) -> bool:
        return bool(filter_existing_paths(self.spark, [self.path]))

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._read(None)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_struct = F.lit(None).cast(self._struct).alias("row")
        return self.spark.range(0).filter("false").select(null_struct).select("row.*")

    def read_where(self, **values: object) -> DataFrame:
        """Read rows matching ``values``, which must determine a partition prefix. Other partitions are not listed."""
        filter_df = self.spark.sql("VALUES (0)").select(
            *(F.lit(value).alias(name) for name, value in values.items())
        )
        df = self._read(
            [
                filter_df.selectExpr(
                    *self._folder_columns[: self.layout.named_levels]
                ).first()
            ]
        )
        for name, value in values.items():
            df = df.filter(F.col(name) == value)
        return df

    def read_folders_of(self, df: DataFrame) -> DataFrame:
        """Read all existing rows in the partitions that ``df`` maps to."""
        if self.layout is SINGLE_PARTITION or not self.exists():
            return self.read()
        return self._read(df.selectExpr(*self._folder_columns).distinct().collect())

    def read_keys_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows whose keys appear in ``df``. Evaluates ``df`` twice."""
        return self._read_near(df).join(df, list(self.key), "left_semi")

    def append(self, df: DataFrame, regroup: bool = True) -> None:
        """Append rows. Set ``regroup=False`` to skip the shuffle when they all map to one partition."""
        self._write(df, "append", regroup)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table yet. Evaluates ``df`` twice."""
        if not self.exists():
            return df
        existing = self._read_near(df)
        return (
            df if existing.isEmpty() else df.join(existing, list(self.key), "left_anti")
        )

    def append_missing(self, df: DataFrame) -> None:
        """Append only the rows whose keys are not in the table yet, making the call idempotent."""
        self.append(self.missing(df))

    def replace(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite only the partitions that ``df`` maps to. An empty ``df`` is a no-op.

        Set ``regroup=False`` to skip the shuffle when each task already holds rows for only a few partitions.
        """
        self._write(df, "overwrite", regroup)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite a single-partition table with ``df``. An empty ``df`` truncates the table."""
        self._write(df, "overwrite", scope="static" if df.isEmpty() else "dynamic")

    def newer_than_stored(self, df: DataFrame, version: Column) -> DataFrame:
        """Return each topic's rows with the highest ``version``, unless the table already has a higher one.

        Overwriting topics with the result never replaces newer data with stale data. Evaluates ``df`` three times.
        """
        incoming, existing = (
            side.withColumn("_version", version)
            for side in (df, self.read_folders_of(df))
        )
        versions = incoming.select("topic", "_version").union(
            existing.select("topic", "_version")
        )
        latest_versions = materialize(
            versions.groupBy("topic").agg(F.max("_version").alias("_version"))
        )
        return incoming.join(latest_versions, ["topic", "_version"], "left_semi").drop(
            "_version"
        )

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _folder_columns(self) -> list[str]:
        return [
            f"CAST({sql} AS STRING) AS {name}"
            for name, sql in self.layout.folders.items()
        ]

    def _path_of(self, partition: PartitionValues) -> str:
        segments = (
            f"{name}={value}" for name, value in zip(self.layout.folders, partition)
        )
        return "/".join([self.path, *segments])

    def _read(self, partitions: Sequence[PartitionValues] | None) -> DataFrame:
        """Read the given partitions, or the full table if ``partitions`` is None."""
        paths = filter_existing_paths(
            self.spark,
            [self.path] if partitions is None else [*map(self._path_of, partitions)],
        )
        if not paths:
            return self.empty()
        partition_schema = ", ".join(f"{name} string" for name in self.layout.folders)
        reader = self.spark.read.schema(f"{self.schema}, {partition_schema}").option(
            "basePath", self.path
        )
        # By default Spark starts one listing task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(self.spark, {LISTING_TASKS_SETTING: parallelism}):
            return reader.parquet(*paths).drop(*self.layout.folders)

    def _read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` maps to, filtered to its min/max range on the leading key column.

        When that column increases over time, Parquet statistics let the scan skip nearly the whole table.
        """
        leading_key = self.key[0]
        partitioned = df.selectExpr(
            f"struct({', '.join(self._folder_columns)}) AS folder", leading_key
        )
        key_ranges = (
            partitioned.groupBy("folder")
            .agg(F.min(leading_key), F.max(leading_key))
            .collect()
        )
        if not key_ranges:
            return self.empty()
        partitions, min_keys, max_keys = zip(*key_ranges)
        return self._read(partitions).filter(
            F.col(leading_key).between(min(min_keys), max(max_keys))
        )

    def _write(
        self, df: DataFrame, mode: str, regroup: bool = True, scope: str = "dynamic"
    ) -> None:
        partition_columns = list(self.layout.folders)
        # A new table has nothing to overwrite, so append to avoid Spark swapping partition directories one by one.
        mode = mode if self.exists() else "append"
        output_df = (
            df.select(*self.columns)
            .to(self._struct)
            .selectExpr("*", *self._folder_columns)
        )
        if regroup:
            # Rebalancing co-locates each partition's rows but splits large partitions across multiple tasks.
            output_df = output_df.hint("rebalance", *partition_columns)
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *self.layout.order
            )
        with default_settings(df.sparkSession, _task_size_settings(df)):
            writer = output_df.write.mode(mode).option("partitionOverwriteMode", scope)
            writer.partitionBy(*partition_columns).parquet(self.path)


def _task_size_settings(df: DataFrame) -> dict[str, str]:
    """Return AQE settings that spread a write of any size across all cores, even with partition skew."""
    bytes_per_core = (
        estimate_scan_bytes(df) // df.sparkSession.sparkContext.defaultParallelism
    )
    task_bytes = min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
