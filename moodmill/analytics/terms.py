"""Term-level sentiment analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.operators.ranking import top_and_bottom_k, top_k
from moodmill.operators.scoring import Scorer


def top_sentiment_words(posts: DataFrame, scorer: Scorer, k: int = 10) -> DataFrame:
    """Return the top and bottom ``k`` lexicon words per topic by total valence, after all context rules."""
    totals = (
        scorer.explain(posts.select("topic", "full_text"), "full_text")
        .groupBy("topic", F.lower("token").alias("token"))
        .agg(F.count("*").alias("n"), F.sum("valence").alias("total"))
    )
    ranked = top_and_bottom_k(
        totals, ["topic"], "total", ["token"], k, "direction", ("up", "down")
    )
    return ranked.selectExpr(
        "topic", "direction", "rank", "token", "n", "double(total) AS total_valence"
    )


def complaint_terms(
    posts: DataFrame, scorer: Scorer, k: int = 20, min_posts: int = 3
) -> DataFrame:
    """Return the top ``k`` non-sentiment terms per topic by smoothed ratio of negative to other posts."""
    counts = (
        scorer.score_with_terms(posts, "full_text")
        .select("topic", "polarity", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("topic", "term")
        .agg(
            F.expr("count_if(polarity = 'negative') AS n_negative"),
            F.expr("count_if(polarity != 'negative') AS n_other"),
        )
        .filter(f"n_negative >= {min_posts}")
        .withColumn("ratio", F.expr("(n_negative + 1) / (n_other + 1)"))
    )
    ranked = top_k(
        counts, ["topic"], [F.desc("ratio"), F.desc("n_negative"), "term"], k
    )
    return ranked.select("topic", "rank", "term", "n_negative", "n_other", "ratio")
