"""Partition groups of any size into bounded tiles, and merge the tiles' links into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ["left_part", "right_part"]


def tiles(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    capacity: int,
    few_groups: bool = False,
) -> DataFrame:
    """Replicate rows across tiles so that each left-right pair in a group appears in exactly one tile.

    Both inputs must have the same columns, including ``id`` and ``weight``. A tile is identified by
    ``keys`` and :data:`TILE_KEYS`. Each side, flagged by ``is_left``, has a total weight of at most roughly
    ``capacity``. Groups with an empty side are dropped. Set ``few_groups`` to broadcast the per-group
    partition counts when the number of groups is known to be small.
    """
    combined = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    partition_counts = combined.groupBy(*keys).agg(
        F.expr(f"int(ceil(sum(weight) FILTER (WHERE is_left) / {capacity})) AS lefts"),
        F.expr(
            f"int(ceil(sum(weight) FILTER (WHERE NOT is_left) / {capacity})) AS rights"
        ),
    )
    partition_counts = partition_counts.filter("lefts > 0 AND rights > 0")
    return (
        combined.join(
            F.broadcast(partition_counts) if few_groups else partition_counts, keys
        )
        .withColumn(
            "own", F.expr("pmod(hash(id, is_left), IF(is_left, lefts, rights))")
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, IF(is_left, rights, lefts) - 1))")
        )
        .selectExpr(
            *combined.columns,
            "IF(is_left, own, other) AS left_part",
            "IF(is_left, other, own) AS right_part",
        )
    )


class UnionFind:
    """Disjoint sets over ``range(size)``, each rooted at its smallest member."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets containing ``a[i]`` and ``b[i]`` for all ``i``, with full path compression."""
        while True:
            a, b = self.roots[a], self.roots[b]
            roots_differ = a != b
            if not roots_differ.any():
                return
            a, b = a[roots_differ], b[roots_differ]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
