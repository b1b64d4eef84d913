"""Split a backlog into ordered batches."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_ordered_batches(
    df: DataFrame, order_column: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by consecutive ranges of the non-null ``order_column``.

    Every row belongs to exactly one batch, and rows with the same ``order_column`` value stay together.
    """
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        df.agg(F.percentile_approx(order_column, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        return [df]
    value = F.col(order_column)
    inner_conditions = [
        (value > low) & (value <= high) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(condition)
        for condition in (
            value <= boundaries[0],
            *inner_conditions,
            value > boundaries[-1],
        )
    ]
