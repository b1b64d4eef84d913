"""Hashtag sentiment analytics. Hashtags are lowercased and deduplicated within each post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.analytics.trends import (
    DAYS_PER_WEEK,
    calendar_day_window,
    filter_dated_posts,
)
from moodmill.functions.polarity import mean_score, sentiment_aggregates
from moodmill.operators.ranking import top_k
from moodmill.storage.scratch import materialize


def normalized_hashtags() -> Column:
    """Return a post's distinct, non-empty hashtags in lowercase."""
    return F.expr(
        "array_distinct(transform(filter(hashtags, tag -> tag != ''), tag -> lower(tag)))"
    )


def _explode_hashtags(scored: DataFrame) -> DataFrame:
    tagged = scored.filter("full_text IS NOT NULL AND size(hashtags) > 0")
    return tagged.withColumn("hashtag", F.explode(normalized_hashtags()))


def hashtag_sentiment(scored: DataFrame) -> DataFrame:
    """Compute counts and mean score per topic and hashtag."""
    return (
        _explode_hashtags(scored)
        .groupBy("topic", "hashtag")
        .agg(*sentiment_aggregates())
    )


def trending_hashtags(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` hashtags by usage relative to the previous seven days."""
    daily = (
        _explode_hashtags(filter_dated_posts(scored))
        .groupBy("day", "hashtag")
        .agg(F.count("*").alias("n"), mean_score().alias("mean_compound"))
        .withColumn(
            "n_before",
            F.sum("n").over(calendar_day_window("hashtag", -DAYS_PER_WEEK, -1)),
        )
        .fillna({"n_before": 0})
        .withColumn("surge", F.expr("n / (n_before + 1)"))
    )
    ranked = top_k(daily, ["day"], [F.desc("surge"), F.desc("n"), "hashtag"], k)
    return ranked.select(
        "day", "rank", "hashtag", "n", "n_before", "surge", "mean_compound"
    )


def propagate_valences(
    posts: DataFrame, lexicon: DataFrame, iterations: int = 10
) -> DataFrame:
    """Assign each hashtag missing from the lexicon the mean valence of its co-occurring hashtags.

    Hashtags in the lexicon keep their valence; the others start at zero and are all updated in
    each iteration. To avoid generating pairs, a hashtag's neighbour sum is computed as the post's
    total minus its own valence. Posts with identical tag sets are aggregated first.
    """
    tag_sets = posts.select(F.sort_array(normalized_hashtags()).alias("tags")).filter(
        "size(tags) > 1"
    )
    tag_set_members = materialize(
        tag_sets.groupBy("tags")
        .count()
        .withColumn("tag_set", F.monotonically_increasing_id())
        .selectExpr("tag_set", "count AS posts", "explode(tags) AS hashtag")
    )
    valences = materialize(
        tag_set_members.select("hashtag")
        .distinct()
        .join(lexicon.selectExpr("token AS hashtag", "valence"), "hashtag", "left")
        .selectExpr(
            "hashtag",
            "valence IS NOT NULL AS in_lexicon",
            "coalesce(valence, 0) AS valence",
        )
    )
    for _ in range(iterations):
        valences = materialize(_propagate_once(tag_set_members, valences))
    return valences


def _propagate_once(tag_set_members: DataFrame, valences: DataFrame) -> DataFrame:
    neighbour_mean_sql = "sum(posts * (total - valence)) / sum(posts * neighbours)"
    return (
        tag_set_members.join(valences, "hashtag")
        .groupBy("tag_set", "posts")
        .agg(
            F.sum("valence").alias("total"),
            F.collect_list(F.struct("hashtag", "in_lexicon", "valence")).alias("tags"),
        )
        .selectExpr("posts", "total", "size(tags) - 1 AS neighbours", "inline(tags)")
        .groupBy("hashtag", "in_lexicon")
        .agg(F.expr(f"IF(in_lexicon, max(valence), {neighbour_mean_sql}) AS valence"))
    )
