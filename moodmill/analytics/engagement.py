"""Engagement-weighted sentiment and growth in reposts and likes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import POINTS_PER_SCORE, mean_score, points, polarity
from moodmill.operators.ranking import get_latest_records
from moodmill.operators.scoring import Scorer
from moodmill.operators.skew import split_hot_keys
from moodmill.sources.posts import POST_KEY

SECONDS_PER_HOUR = 3_600


def weighted_sentiment(scored: DataFrame) -> DataFrame:
    """Aggregate sentiment per topic, weighting each post by one plus its reposts and likes."""
    weight = F.expr("1 + greatest(retweet_count, 0L) + greatest(favorite_count, 0L)")
    weighted_points = F.sum(F.col("weight").cast("decimal(11)") * points()).cast(
        "double"
    )
    return (
        scored.filter("full_text IS NOT NULL")
        .withColumn("weight", weight)
        .groupBy("topic")
        .agg(
            F.count("*").alias("n"),
            F.sum("weight").alias("total_weight"),
            mean_score().alias("mean_compound"),
            (weighted_points / F.sum("weight") / POINTS_PER_SCORE).alias(
                "weighted_compound"
            ),
            F.expr(
                "sum(IF(polarity = 'negative', weight, 0)) / sum(weight) AS negative_weight_share"
            ),
        )
    )


def engagement_growth(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each post's engagement gain between its first and last fetch, and its polarity at both.

    ``posts`` contains every delivery and is scanned more than once. Posts with only one fetch timestamp
    are excluded. Deduplication and the first/last aggregation share a single shuffle on the post key.
    Hot keys skip that repartition to avoid skew, and only their partial aggregates are merged.
    """
    num_partitions = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = split_hot_keys(posts, POST_KEY, num_partitions)
    deltas = (
        _first_and_last_fetches(split.usual.repartition(*POST_KEY))
        .union(_first_and_last_fetches(split.hot))
        .filter("first.fetched_at < last.fetched_at")
        .selectExpr(
            "topic",
            "id",
            "n_fetches",
            "bigint(last.retweet_count) - first.retweet_count AS retweet_gain",
            "bigint(last.favorite_count) - first.favorite_count AS favorite_gain",
            "double(CAST(last.fetched_at - first.fetched_at AS DECIMAL(20, 6))) AS seconds",
            "first.full_text AS first_text",
            "last.full_text AS last_text",
        )
    )
    scored = scorer.compound(
        scorer.compound(deltas, "first_text", "first_score"), "last_text", "last_score"
    )
    return scored.select(
        "topic",
        "id",
        "n_fetches",
        "retweet_gain",
        "favorite_gain",
        F.expr(f"favorite_gain / (seconds / {SECONDS_PER_HOUR}) AS favorites_per_hour"),
        polarity("first_score").alias("first_polarity"),
        polarity("last_score").alias("last_polarity"),
    )


def _first_and_last_fetches(deliveries: DataFrame) -> DataFrame:
    """Deduplicate each post's fetches by ``seq`` and return ``n_fetches`` and the ``first`` and ``last`` fetch."""
    fetch = F.struct(
        "fetched_at", "seq", "retweet_count", "favorite_count", "full_text"
    )
    return (
        get_latest_records(deliveries, [*POST_KEY, "seq"])
        .groupBy(*POST_KEY)
        .agg(
            F.count("*").alias("n_fetches"),
            F.min(fetch).alias("first"),
            F.max(fetch).alias("last"),
        )
    )
