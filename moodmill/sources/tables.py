"""Readers for landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources.schemas import BY_TABLE_NAME
from moodmill.storage.filesystem import estimate_scan_bytes

USUAL_ROW_GROUP_BYTES = 128 * 2**20
# A task is a straggler if it reads more than this many bytes and more than this multiple of the per-core average.
LARGE_TASK_BYTES = 256 * 2**20
MAX_TASK_SKEW_RATIO = 1.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(BY_TABLE_NAME[name]).parquet(f"{folder}/{name}.parquet")


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that may have too few row groups to parallelise text processing across all cores.

    A row group is read by a single task regardless of file splits, and some writers produce
    multi-gigabyte row groups. Large scans are therefore checked for skew by counting rows per
    partition. Input with at least one typical row group or file per core is shuffled only if one
    task would be a straggler.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    scan_bytes = estimate_scan_bytes(df)
    num_files = len(df.inputFiles())
    if scan_bytes < num_cores * USUAL_ROW_GROUP_BYTES and num_files < num_cores:
        return df.repartition(num_cores)
    skew_threshold = max(LARGE_TASK_BYTES, MAX_TASK_SKEW_RATIO * scan_bytes / num_cores)
    if (
        num_files
        and scan_bytes > skew_threshold
        and scan_bytes * _max_partition_fraction(df) > skew_threshold
    ):
        return df.repartition(
            max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
        )
    return df


def _max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_counts = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_counts.agg(F.max("count") / F.sum("count")).first()[0] or 0
