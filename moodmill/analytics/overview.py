"""Dashboard aggregates by topic, language, sector and source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.analytics.mentions import union_sources
from moodmill.analytics.trends import filter_dated_posts
from moodmill.functions.polarity import (
    COUNT_COLUMNS,
    POINTS_PER_SCORE,
    class_counts,
    points,
    sentiment_aggregates,
)
from moodmill.operators.matching import Watchlist
from moodmill.operators.reports import polarity_counts
from moodmill.operators.scoring import Scorer

_LANGUAGE = "coalesce(lang, 'und') AS lang"
_MONTH = "trunc(to_date(created_at), 'month') AS month"


def watched_polarity_counts(scored: DataFrame, topics: DataFrame) -> DataFrame:
    """Return polarity counts for topics that are on the watchlist (flagged ``watched``) or have posts."""
    watched = topics.selectExpr("topic", "true AS watched")
    counts = watched.join(polarity_counts(scored), "topic", "full").filter(
        "topic != ''"
    )
    return counts.fillna(0).fillna(False)


def sentiment_rollup(scored: DataFrame) -> DataFrame:
    """Compute a cube of counts and mean score by topic, language and month; null marks a subtotal.

    A post under two topics counts twice, except in ``n_distinct_posts``. Posts are unique within a
    topic. For each cross-topic grouping set, one row per post is flagged, so distinct counts can
    be summed instead of shuffling the posts once per subtotal.
    """
    grouping_sets = {
        "once": [],
        "once_per_month": ["month"],
        "once_per_lang": ["lang"],
        "once_per_both": ["lang", "month"],
    }
    posts = filter_dated_posts(scored).selectExpr(
        "id", "topic", _LANGUAGE, _MONTH, "polarity", "compound_score"
    )
    for flag_col, keys in grouping_sets.items():
        row_number = F.row_number().over(
            Window.partitionBy("id", *keys).orderBy("topic")
        )
        posts = posts.withColumn(flag_col, row_number == 1)
    base_aggregates = posts.groupBy("topic", "lang", "month").agg(
        *class_counts(),
        F.count("*").alias("n"),
        F.sum(points()).alias("points"),
        *(F.count_if(flag_col).alias(flag_col) for flag_col in grouping_sets),
    )
    distinct_posts_sql = """CASE
        WHEN grouping(topic) = 0 THEN sum(n)
        WHEN grouping(lang) = 0 AND grouping(month) = 0 THEN sum(once_per_both)
        WHEN grouping(lang) = 0 THEN sum(once_per_lang)
        WHEN grouping(month) = 0 THEN sum(once_per_month)
        ELSE sum(once) END AS n_distinct_posts"""
    return base_aggregates.cube("topic", "lang", "month").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.expr(distinct_posts_sql),
        F.expr(f"sum(points) / sum(n) / {POINTS_PER_SCORE} AS mean_compound"),
    )


def share_of_voice(scored: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute each brand's monthly share of total, positive and negative posts in its sector."""
    monthly = (
        filter_dated_posts(scored)
        .groupBy("topic", F.expr(_MONTH))
        .agg(F.count("*").alias("n"), *class_counts())
    )
    sector_month_window = Window.partitionBy("sector", "month")
    shares = {
        "voice_share": "n",
        "positive_share": "n_positive",
        "negative_share": "n_negative",
    }
    return monthly.join(topics.filter("sector IS NOT NULL"), "topic").select(
        "topic",
        "month",
        "sector",
        "n",
        *(
            F.try_divide(count, F.sum(count).over(sector_month_window)).alias(name)
            for name, count in shares.items()
        ),
    )


def source_comparison(
    feeds: Mapping[str, DataFrame],
    datasets: Mapping[str, DataFrame],
    watchlist: Watchlist,
    scorer: Scorer,
) -> DataFrame:
    """Compute counts and mean score per keyword and source, with zero counts where no texts match.

    A feed has two columns, topic and text. A dataset has only a text column; each text is scored
    once and counted for every keyword it mentions.
    """
    feed_texts = union_sources(feeds, "topic", "text").selectExpr(
        "text", "source", "array(topic) AS topics"
    )
    dataset_matches = watchlist.tag(union_sources(datasets, "text"), "text").filter(
        "size(topics) > 0"
    )
    aggregates = (
        scorer.score(feed_texts.unionByName(dataset_matches))
        .withColumn("topic", F.explode("topics"))
        .groupBy("topic", "source")
        .agg(*sentiment_aggregates())
    )
    topic_source_pairs = watchlist.topics.withColumn(
        "source", F.explode(F.lit([*feeds, *datasets]))
    )
    return topic_source_pairs.join(aggregates, ["topic", "source"], "left").fillna(
        0, list(COUNT_COLUMNS)
    )


def lexicon_coverage(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Count tokens found in the lexicon and posts with no lexicon matches, per language."""
    coverage = scorer.coverage(posts.filter("full_text IS NOT NULL"), "full_text")
    return coverage.groupBy(F.expr(_LANGUAGE)).agg(
        F.count("*").alias("n_posts"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.expr("count_if(n_known = 0) AS n_blind"),
    )
