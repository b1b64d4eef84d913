"""Author-level sentiment analytics. Authors are keyed by ``screen_name``; posts without one are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.analytics.trends import filter_dated_posts
from moodmill.functions.polarity import POINTS_PER_SCORE, points
from moodmill.operators.ranking import top_and_bottom_k
from moodmill.operators.sequences import Sequences


def advocates_and_critics(scored: DataFrame, k: int = 5) -> DataFrame:
    """Return the top and bottom ``k`` authors per topic by total compound score."""
    totals = (
        scored.filter("full_text IS NOT NULL AND screen_name IS NOT NULL")
        .groupBy("topic", "screen_name")
        .agg(
            F.count("*").alias("n"),
            (F.sum(points()) / POINTS_PER_SCORE).alias("total_compound"),
        )
    )
    ranked = top_and_bottom_k(
        totals,
        ["topic"],
        "total_compound",
        ["screen_name"],
        k,
        "side",
        ("advocate", "critic"),
    )
    return ranked.select("topic", "side", "rank", "screen_name", "n", "total_compound")


def opinion_shifts(scored: DataFrame) -> DataFrame:
    """Compute per-topic polarity transition counts and probabilities between an author's consecutive posts."""
    posts = filter_dated_posts(scored).filter("screen_name IS NOT NULL")
    partition_cols = ["screen_name", "topic"]
    order_cols = ["created_at", "id"]
    sequences = Sequences.of(
        posts.select(*partition_cols, *order_cols, "polarity"),
        partition_cols,
        order_cols,
    )
    transitions = (
        sequences.with_previous("polarity", "from_polarity")
        .rows.filter("from_polarity IS NOT NULL")
        .groupBy("topic", "from_polarity", F.col("polarity").alias("to_polarity"))
        .agg(
            F.count("*").alias("n_steps"),
            F.count_distinct("screen_name").alias("n_authors"),
        )
    )
    from_polarity_window = Window.partitionBy("topic", "from_polarity")
    return transitions.withColumn(
        "share", F.col("n_steps") / F.sum("n_steps").over(from_polarity_window)
    )
