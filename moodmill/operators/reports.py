"""Sentiment report aggregations over scored rows, grouped by the columns in ``by``.

Unscored rows, which come from null text, have no polarity class and only count towards ``n_unscored``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import COUNT_COLUMNS, POLARITIES, class_counts, percent
from moodmill.operators.ranking import top_and_bottom_k

TOP_EXAMPLES = 5


@dataclass(frozen=True)
class ReportSubject:
    """Display settings for a record type: its plural noun, tie-breaker and output columns."""

    noun: str
    tie_break: str
    columns: tuple[str, ...]


POSTS = ReportSubject(
    "Tweets", "id", ("id", "full_text", "user", "retweet_count", "favorite_count")
)
VIDEOS = ReportSubject(
    "Videos", "video_id", ("video_id", "video_title", "channel_title", "description")
)
TEXTS = ReportSubject("Sentences", "text", ("text",))


def polarity_counts(scored_df: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Count rows per polarity class (zero if absent), and unscored rows as ``n_unscored``."""
    unscored_count = F.expr("count_if(polarity IS NULL) AS n_unscored")
    return scored_df.groupBy(*by).agg(*class_counts(), unscored_count)


def polarity_shares(
    scored_df: DataFrame, subject: ReportSubject, by: Sequence[str] = ("topic",)
) -> DataFrame:
    """Return pie chart data: one numbered, labelled slice per non-empty polarity class."""
    slices = ", ".join(
        f"named_struct('polarity', '{name}', 'n', n_{name})" for name in POLARITIES
    )
    counts_df = scored_df.groupBy(*by).agg(*class_counts())
    slices_df = counts_df.selectExpr(
        *by,
        f"{' + '.join(COUNT_COLUMNS)} AS total",
        f"posexplode(filter(array({slices}), slice -> slice.n > 0)) AS (place, slice)",
    )
    return slices_df.select(
        *by,
        "slice.polarity",
        F.expr("place + 1 AS slice_no"),
        F.concat_ws(" ", F.initcap("slice.polarity"), F.lit(subject.noun)).alias(
            "label"
        ),
        "slice.n",
        percent("slice.n", "total").alias("share_pct"),
    )


def score_histogram(scored_df: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Return the row count ``n`` for each distinct compound score."""
    return _count_scored(scored_df, [*by, "compound_score"])


def score_points(scored_df: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Return scatter plot data: the row count ``n`` for each pair of positive and negative scores."""
    return _count_scored(scored_df, [*by, "positive_score", "negative_score"])


def top_examples(
    scored_df: DataFrame,
    subject: ReportSubject,
    by: Sequence[str] = ("topic",),
    k: int = TOP_EXAMPLES,
) -> DataFrame:
    """Return the ``k`` most positive and ``k`` most negative rows, with all columns plus ``rank``."""
    return top_and_bottom_k(scored_df, by, "compound_score", [subject.tie_break], k)


def strongest_texts() -> list[Column]:
    """Return aggregates for the ``most_positive`` and ``most_negative`` text, breaking ties by text order."""
    return [
        F.expr(
            f"(min(struct(-abs(compound_score), text)) FILTER (WHERE polarity = '{name}')).text AS most_{name}"
        )
        for name in ("positive", "negative")
    ]


def summary(
    scored_df: DataFrame,
    subject: ReportSubject,
    by: Sequence[str] = ("topic",),
    k: int = TOP_EXAMPLES,
) -> DataFrame:
    """Join polarity shares with top examples. The neutral class gets one row with rank 0 and no example."""
    example_cols = [*subject.columns, "compound_score"]
    examples_df = top_examples(scored_df, subject, by, k).select(
        *by, "polarity", "rank", *example_cols
    )
    joined_df = polarity_shares(scored_df, subject, by).join(
        examples_df, [*by, "polarity"], "left"
    )
    rank = F.expr("coalesce(rank, 0) AS rank")
    return joined_df.select(
        *by, "polarity", "label", "n", "share_pct", rank, *example_cols
    )


def _count_scored(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        scored_df.filter("compound_score IS NOT NULL")
        .groupBy(*keys)
        .agg(F.count("*").alias("n"))
    )
