"""Ordered window functions that scale to groups of any size.

A regular window sorts an entire group in one task. Here the rows are first range-partitioned into
slices of roughly equal size, regardless of group boundaries. Windows are evaluated within each
slice, and one carry-over value per slice propagates a group's state from its earlier slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodmill.storage.scratch import materialize


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must be unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices: int | None = None,
    ) -> Sequences:
        """Range-partition ``df`` into ``slices`` partitions, defaulting to the session's shuffle settings."""
        # Materialize before and after: range partitioning scans twice and its bounds are nondeterministic.
        partition_args = [*keys, *order] if slices is None else [slices, *keys, *order]
        partitioned_df = materialize(df).repartitionByRange(*partition_args)
        return cls(
            materialize(partitioned_df.withColumn("_slice", F.spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def with_previous(self, value_col: str, into: str) -> Sequences:
        """Add the lag of the non-null column ``value_col`` as ``into``; null for a group's first row."""
        last_value = F.max_by(value_col, F.struct(*self.order))
        df = self._with_carry(last_value, F.lag("_edge").over(self._across_slices))
        previous = F.coalesce(F.lag(value_col).over(self._within_slice), "_carry")
        return replace(self, sliced=df.withColumn(into, previous).drop("_carry"))

    def with_running_sum(self, value: Column, into: str) -> Sequences:
        """Add the per-group running sum of ``value``, including the current row, as ``into``."""
        preceding_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_slice.rowsBetween(Window.unboundedPreceding, 0)
        df = self._with_carry(F.sum(value), F.sum("_edge").over(preceding_slices))
        running_sum = F.sum(value).over(running_window) + F.zeroifnull("_carry")
        return replace(self, sliced=df.withColumn(into, running_sum).drop("_carry"))

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _with_carry(self, slice_agg: Column, carry: Column) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        aggregated_df = self.sliced.groupBy(*slice_keys).agg(slice_agg.alias("_edge"))
        carry_df = aggregated_df.select(*slice_keys, carry.alias("_carry")).filter(
            "_carry IS NOT NULL"
        )
        # Safe to broadcast: only a slice's first group can start earlier, so there is at most one row per slice.
        return self.sliced.join(F.broadcast(carry_df), slice_keys, "left")
