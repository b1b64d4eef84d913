"""Detect and isolate hot keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_HASH_BUCKETS = 1024
# A key is hot if its row count exceeds both this minimum and this fraction of the average rows per task.
HOT_KEY_MIN_ROWS = 1000
HOT_KEY_TASK_FRACTION = 0.25


@dataclass(frozen=True)
class KeySplit:
    """An input split into ``usual`` and ``hot`` rows, with all rows of a key on the same side.

    ``rows_per_key`` estimates the average number of rows per non-hot key within one input partition.
    """

    usual: DataFrame
    hot: DataFrame
    rows_per_key: float


def split_hot_keys(df: DataFrame, keys: Sequence[str], tasks: int) -> KeySplit:
    """Separate the rows that would overload one of ``tasks`` tasks in a shuffle by ``keys``.

    Eagerly scans the key columns and counts rows in a fixed number of hash buckets. A hot key pushes
    its bucket's count above the median, and every key in that bucket is then treated as hot. If no
    key is hot, Spark prunes the hot side from the plan without scanning it.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(NUM_HASH_BUCKETS))
    bucket_stats = (
        df.select(
            bucket.alias("bucket"),
            F.xxhash64(F.spark_partition_id(), *keys).alias("key_in_split"),
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_rows"),
            F.approx_count_distinct("key_in_split", rsd=0.2).alias("n_keys"),
        )
        .collect()
    )
    bucket_sizes = [row.n_rows for row in bucket_stats] + [0] * (
        NUM_HASH_BUCKETS - len(bucket_stats)
    )
    hot_threshold = median(bucket_sizes) + max(
        HOT_KEY_MIN_ROWS, HOT_KEY_TASK_FRACTION * sum(bucket_sizes) / tasks
    )
    is_hot = bucket.isin(
        [row.bucket for row in bucket_stats if row.n_rows > hot_threshold]
    )
    non_hot_stats = [row for row in bucket_stats if row.n_rows <= hot_threshold]
    rows_per_key = sum(row.n_rows for row in non_hot_stats) / max(
        sum(row.n_keys for row in non_hot_stats), 1
    )
    return KeySplit(df.filter(~is_hot), df.filter(is_hot), rows_per_key)
