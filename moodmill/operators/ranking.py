"""Top-k selection within groups.

Each operator filters on a row number, which Spark plans as a window group limit on both sides of
the shuffle, so a task emits at most ``k`` rows per group regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, ranked from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest record per key by ``order_by``. List the highest-cardinality key first."""
    return top_k(df, keys, [F.desc(name) for name in order_by], 1, "_age").drop("_age")


def top_and_bottom_k(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    tie_breakers: Sequence[Column | str],
    k: int,
    label_col: str = "polarity",
    labels: tuple[str, str] = ("positive", "negative"),
) -> DataFrame:
    """Return each group's ``k`` highest positive and ``k`` lowest negative rows by ``value_col``.

    ``label_col`` marks the two sets with ``labels``, and ``rank`` numbers the rows within each.
    """
    labelled_df = df.filter(f"{value_col} != 0").withColumn(
        label_col, F.expr(f"IF({value_col} > 0, '{labels[0]}', '{labels[1]}')")
    )
    return top_k(
        labelled_df, [*by, label_col], [F.abs(value_col).desc(), *tie_breakers], k
    )
