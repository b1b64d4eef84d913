"""Salted joins for skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner join that salts ``skewed_df`` by ``spread_by`` across all cores and replicates ``lookup_df`` per salt."""
    num_salts = skewed_df.sparkSession.sparkContext.defaultParallelism
    salted_df = skewed_df.withColumn(
        "_lane", F.pmod(F.hash(spread_by), F.lit(num_salts))
    )
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [join_key, "_lane"]).drop("_lane")
