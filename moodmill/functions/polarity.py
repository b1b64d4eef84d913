"""Polarity classification and aggregate expressions for sentiment reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLARITIES = ("positive", "negative", "neutral")
SCORE_COLUMNS = ("compound_score", "positive_score", "negative_score")
COUNT_COLUMNS = tuple(f"n_{name}" for name in POLARITIES)

# Compound scores have four decimals, so scaling them to integers makes sums exact in any order.
POINTS_PER_SCORE = 10_000


def polarity(score_col: str = "compound_score") -> Column:
    """Classify a score by its sign. Only exactly zero is neutral, and a null score yields null."""
    return F.expr(
        f"CASE WHEN {score_col} > 0 THEN 'positive' WHEN {score_col} < 0 THEN 'negative'"
        f" WHEN {score_col} = 0 THEN 'neutral' END"
    )


def points(score_col: str = "compound_score") -> Column:
    """Convert a compound score to a fixed-point integer in ten-thousandths."""
    return F.expr(f"bigint(rint({score_col} * {POINTS_PER_SCORE}))")


def mean_score(score_col: str = "compound_score") -> Column:
    """Return an aggregate for the mean compound score that is deterministic regardless of partitioning."""
    return F.avg(points(score_col)) / POINTS_PER_SCORE


def class_counts(label_col: str = "polarity") -> list[Column]:
    """Return aggregates for ``n_positive``, ``n_negative`` and ``n_neutral``."""
    return [
        F.expr(f"count_if({label_col} = '{name}') AS n_{name}") for name in POLARITIES
    ]


def sentiment_aggregates() -> list[Column]:
    """Return aggregates for the three class counts and ``mean_compound``."""
    return [*class_counts(), mean_score().alias("mean_compound")]


def percent(numerator: str, denominator: str) -> Column:
    """Compute an integer percentage, rounding half to even."""
    return F.expr(f"int(bround(try_divide(100 * {numerator}, {denominator})))")
