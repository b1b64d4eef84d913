"""Deterministic fixed-size sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.operators.ranking import top_k
from moodmill.storage.scratch import materialize


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` rows per group (all rows if fewer), adding the group size as ``n``.

    Keeps the rows with the lowest hash of ``key``, which must be unique within its group. A
    histogram of hash bit lengths bounds the hashes that can be selected, so only about twice
    ``size`` rows per group are sorted. ``df`` is scanned twice.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by, key), 1)
    hashed_df = df.withColumn("_ticket", row_hash).withColumn(
        "_digits", F.length(F.bin("_ticket"))
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_digits").rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidate_buckets = (
        hashed_df.groupBy(*by, "_digits")
        .count()
        .withColumns(
            {
                "n": F.sum("count").over(group_window),
                "ahead": F.sum("count").over(preceding_window),
            }
        )
        .filter(F.zeroifnull("ahead") < size)
        .drop("count", "ahead")
    )
    candidates_df = hashed_df.join(materialize(candidate_buckets), [*by, "_digits"])
    sampled_df = top_k(candidates_df, by, ["_ticket", key], size, "_place")
    return sampled_df.drop("_ticket", "_digits", "_place")
